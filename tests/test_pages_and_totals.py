import random
from itertools import accumulate

import pytest

from phiscope.operators import cleaning
from phiscope.operators.ordering import running_totals


@pytest.mark.parametrize("step", [1, 1_000_003])
def test_late_pages_hold_the_rows_in_order(spark, monkeypatch, step):
    monkeypatch.setattr(cleaning, "PAGE_ROWS", 20)
    monkeypatch.setattr(cleaning, "PAGE_RANGES", 7)
    ids = [i * step for i in range(-50, 150)] + [10_000 * step] * 30 + [None] * 5
    random.Random(1).shuffle(ids)
    table = spark.createDataFrame([(i,) for i in ids], "id long")
    ordered = sorted(ids, key=lambda i: (i is not None, i))
    for page in (0, 2, 12, 15, 40):
        found = [r.id for r in cleaning.page_rows(table, page, 15, columns=["id"]).collect()]
        assert found == ordered[page * 15:(page + 1) * 15]
    assert cleaning.page_rows(table.limit(0), 3, 15, columns=["id"]).count() == 0


def test_running_totals_across_ranges(spark):
    rng = random.Random(2)
    rows = [(g, v, rng.randrange(9)) for g, n in (("a", 500), ("b", 3)) for v in rng.sample(range(10_000), n)]
    table = spark.createDataFrame(rows, "g string, v long, n long").repartition(8)
    for descending in (True, False):
        found = {(r.g, r.v): (r.step, r.cum_n, r.next_n) for r in running_totals(table, ["g"], "v", ["n"], descending).collect()}
        for group in "ab":
            own = sorted((r for r in rows if r[0] == group), key=lambda r: r[1], reverse=descending)
            following = [r[2] for r in own[1:]] + [None]
            for i, (row, total, after) in enumerate(zip(own, accumulate(r[2] for r in own), following)):
                assert found[group, row[1]] == (i, total, after)
