"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math

import duckdb
import pytest

from phiscope.plans import evaluation as ev
from phiscope.plans import exploration as ex
from phiscope.plans import extraction as xt

PAIRS = [
    (ex.race_gender_counts, ex.RACE_GENDER_COUNTS_SQL),
    (ex.category_counts, ex.RACE_COUNTS_SQL),
    (ex.score_mean_by_group, ex.SCORE_MEAN_BY_GENDER_SQL),
    (ex.complete_size_rows, ex.COMPLETE_SIZE_ROWS_SQL),
    (ex.feature_set, ex.SIZE_FEATURES_SQL),
    (ex.melted_ratios, ex.MELTED_RATIOS_SQL),
    (ex.table_page, ex.FIRST_PAGE_SQL),
    (ex.size_free_ratios, ex.SIZE_FREE_RATIOS_SQL),
    (ex.score_quantiles, ex.SCORE_QUANTILES_SQL),
    (ex.first_row_per_name, ex.FIRST_ROW_PER_NAME_SQL),
    (ex.ranked_rows, ex.RANKED_ROWS_SQL),
    (ex.category_levels, ex.NAME_LEVELS_SQL),
    (ex.score_codes, ex.SCORE_CODES_SQL),
    (ex.regression_split, ex.REGRESSION_SPLIT_SQL),
    (ev.tercile_accuracy, ev.TERCILE_ACCURACY_SQL),
    (ev.tercile_confusion, ev.TERCILE_CONFUSION_SQL),
    (xt.photo_scan, xt.PHOTO_SCAN_SQL),
    (xt.photo_union, xt.PHOTO_UNION_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(request, data_root):
    base = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["measurements", "roster", "image_files", "landmarks"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield base, con
    con.close()


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, db, job, sql):
    base, con = db
    got = job(spark, base)
    cols = got.columns
    want = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    rows = [tuple(norm(v) for v in r) for r in got.collect()]
    want = [tuple(norm(v) for v in r) for r in want]
    assert sorted(rows, key=key) == sorted(want, key=key)
