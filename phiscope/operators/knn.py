"""Exact k-nearest-neighbour search and distance-weighted voting.

Search runs per *problem* (a training set and its query rows, e.g. one fold
of a grid search), so many searches share one Spark job.

1. Space is cut into boxes with about ``BOX`` training rows each. A sample of these rows
   only tells where to cut; every row takes part in the search.
2. A query row goes to the box it lies in, a training row also to boxes that are closer to
   it than their margin, which is a little more than the distance of a k-th neighbour there.
   So each box is searched on its own, and gives one list for each of its query rows.
3. A query row whose k-th distance is below the margin has its exact answer. The few others
   search again, in all boxes that are closer than the k-th distance found so far.

Distances are Euclidean over the whole feature vector; ties are broken by
the smaller training id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phiscope.session import kept

#: Training rows in a box of a large table, and the least number in one of a small table.
BOX = 40_000
SMALL_BOX = 1_000
#: Boxes that share the work on a table, if it has enough rows.
BOXES = 64
#: Sampled training rows for each box.
SAMPLE = 64
#: Training rows that are compared at once with the query rows among them, and the most such query rows.
LEAF = 128
QUERY_BLOCK = 256

_NEAR = "array<struct<dist:double,tid:bigint,cls:int>>"
_TRAIN = "box long, tid long, cls int, x array<double>"
_QUERY = "box long, row long, problem int, qid long, x array<double>, reach double, most double"
_FOUND = f"row long, problem int, qid long, x array<double>, reach double, near {_NEAR}"


class Box(NamedTuple):
    """A part of space: cut in two at ``cut`` on ``axis``, or a box to search, if it has no parts."""

    low: np.ndarray
    high: np.ndarray
    margin: float  # the largest of its parts
    number: int = 0  # the first of ``slices`` numbers
    slices: int = 1  # more than 1 where so many rows lie in one place that no cut parts them
    axis: int = 0
    cut: float = 0.0
    parts: tuple = ()


def _cut(points: np.ndarray) -> tuple[int, float] | None:
    """Axis and place of a wide gap that parts the points, or else of the middle of their widest side."""
    ranked = np.sort(points, axis=0)
    spread = ranked[-1] - ranked[0] if len(points) else np.zeros(1)
    if not spread.max() > 0:
        return None
    steps = np.diff(ranked, axis=0)
    at, axis = np.unravel_index((steps / np.where(spread > 0, spread, 1)).argmax(), steps.shape)
    if steps[at, axis] < 0.3 * spread[axis]:
        axis = int(spread.argmax())
        places = np.flatnonzero(steps[:, axis] > 0)
        at = places[np.abs(places + 1 - len(points) / 2).argmin()]
    below, above = ranked[at:at + 2, axis]
    middle = (below + above) / 2
    return int(axis), float(middle if below < middle else above)


def _margin(points: np.ndarray, each: float, k: int) -> float:
    """Somewhat more than the usual distance of a k-th neighbour, where each point stands for ``each`` rows."""
    if len(points) < 2:
        return 0.0
    rank = min(4, len(points) - 1)
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    dims = max(sum(len(np.unique(side)) > 2 for side in points.T), 1)
    return 1.4 * float(np.median(np.partition(apart, rank, axis=1)[:, rank])) * (k / (rank * each)) ** (1 / dims)


def _divide(points: np.ndarray, each: float, size: float, k: int, low: np.ndarray, high: np.ndarray, numbers: list,
            every: np.ndarray) -> Box:
    """Cut space until a box holds at most ``size`` rows; ``numbers`` holds the next free number.

    A margin never takes in more than twice the box's own rows, as told by ``every`` sampled row.
    """
    place = _cut(points) if len(points) * each > size else None
    if place is None:
        slices = max(int(len(points) * each / size), 1)
        numbers[0] += slices
        if not (np.isfinite(low).any() or np.isfinite(high).any()):
            return Box(low, high, np.inf, numbers[0] - slices, slices)
        widest = np.append(np.sort(_gap(low, high, every, every)), np.inf)[min(3 * len(points) + 1, len(every))]
        return Box(low, high, max(min(_margin(points[:4 * SAMPLE], each, k), widest), 1e-6), numbers[0] - slices, slices)
    axis, cut = place
    left, right = high.copy(), low.copy()
    left[axis] = right[axis] = cut
    below = points[:, axis] < cut
    parts = (_divide(points[below], each, size, k, low, left, numbers, every),
             _divide(points[~below], each, size, k, right, high, numbers, every))
    return Box(low, high, max(p.margin for p in parts), axis=axis, cut=cut, parts=parts)


def _visits(x: np.ndarray, rows: np.ndarray, own: np.ndarray, reach: np.ndarray, box: Box, margins: bool) -> Iterator[tuple[Box, np.ndarray]]:
    """The boxes and the rows that lie in them (``own``) or closer than the row's reach or the box's margin."""
    limit = np.maximum(reach[rows], box.margin) if margins else reach[rows]
    at = x[rows]
    near = own | (_gap(box.low, box.high, at, at) < limit)
    rows, own = rows[near], own[near]
    if not len(rows):
        return
    if not box.parts:
        yield box, rows
        return
    below = x[rows, box.axis] < box.cut
    yield from _visits(x, rows, own & below, reach, box.parts[0], margins)
    yield from _visits(x, rows, own & ~below, reach, box.parts[1], margins)


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)


def _first_copies(x: np.ndarray, tid: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that have k copies with smaller ids: these are never among the k nearest."""
    order = np.lexsort((tid, *x.T))
    fresh = np.concatenate([[True], (x[order[1:]] != x[order[:-1]]).any(axis=1)])
    start = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return np.sort(order[np.arange(len(order)) - start < k])


def _sent(held, k: int, dims: int, margins: bool, visited: set | None = None):
    """Training rows (problem, tid, cls, x) with the boxes that they go to: all, or those ``visited``."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problem, tid = batch.column("problem").to_numpy(), batch.column("tid").to_numpy(zero_copy_only=False)
            x = _matrix(batch.column("x"), dims)
            boxes, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for p in np.unique(problem):
                own = np.flatnonzero(problem == p)
                for box, at in _visits(x, own, np.ones(len(own), bool), np.zeros(len(x)), held.value[p], margins):
                    if box.slices > 1:
                        at = at[_first_copies(x[at], tid[at], k)]
                    for number in range(box.number, box.number + box.slices):
                        if visited is None or number in visited:
                            boxes.append(np.full(len(at), number))
                            rows.append(at)
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(boxes)), *[batch.column(c).take(at) for c in ("tid", "cls", "x")]],
                                             ["box", "tid", "cls", "x"])
    return send


def _asked(held, dims: int):
    """Query rows (row, problem, qid, x, reach) with the boxes that they search; a reach of 0 becomes their own box's margin."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problem, number = batch.column("problem").to_numpy(), batch.column("row").to_numpy()
            x, reach = _matrix(batch.column("x"), dims), batch.column("reach").to_numpy()
            boxes, rows, reaches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
            for p in np.unique(problem):
                own = np.flatnonzero(problem == p)
                for box, at in _visits(x, own, np.ones(len(own), bool), reach, held.value[p], False) if p in held.value else ():
                    boxes.append(box.number + number[at] % box.slices)
                    rows.append(at)
                    reaches.append(np.where(reach[at] == 0, box.margin, reach[at]))
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(boxes)), *[batch.column(c).take(at) for c in ("row", "problem", "qid", "x")],
                 pa.array(np.concatenate(reaches)), pa.array(np.where(reach == 0, np.inf, reach)).take(at)],
                ["box", "row", "problem", "qid", "x", "reach", "most"])
    return ask


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``; features in which all agree are passed over."""
    varied = np.flatnonzero((a != b[0]).any(axis=0) | (b != b[0]).any(axis=0))
    total = np.zeros((len(a), len(b)))
    for i in varied:
        apart = a[:, i, None] - b[:, i]
        total += apart * apart
    return np.sqrt(total)


def _gap(low: np.ndarray, high: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance between boxes from ``low`` to ``high`` and from ``start`` to ``end``."""
    return np.sqrt((np.maximum(np.maximum(low - end, start - high), 0) ** 2).sum(axis=-1))


def _leaves(xt: np.ndarray, xq: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training rows in groups of at most ``size`` that lie close together, each with the query rows among them."""
    found, waiting = [], [(np.arange(len(xt)), np.arange(len(xq)))]
    while waiting:
        t, q = waiting.pop()
        place = _cut(xt[t]) if len(t) > size else None
        if place is None:
            found.append((t, q))
        else:
            axis, cut = place
            left, below = xt[t, axis] < cut, xq[q, axis] < cut
            waiting += [(t[left], q[below]), (t[~left], q[~below])]
    return found


def nearest_rows(xt: np.ndarray, tid: np.ndarray, xq: np.ndarray, k: int,
                 most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query rows, training rows and distances of all k nearest pairs, in order within each query row.

    Pairs further apart than the query row's ``most`` may be left out.
    """
    use = _first_copies(xt, tid, k)
    xt, tid = xt[use], tid[use]
    leaves = _leaves(xt, xq, max(LEAF, 2 * k))
    low, high = (np.array([f(xt[t], axis=0) for t, _ in leaves]) for f in (np.min, np.max))
    sizes = np.array([len(t) for t, _ in leaves])
    bounds, free = most.copy(), np.isinf(most)
    for t, queries in leaves:
        queries = queries[free[queries]]
        for s in range(0, len(queries) if len(t) >= k else 0, QUERY_BLOCK):
            q = queries[s:s + QUERY_BLOCK]
            bounds[q] = np.partition(_distances(xq[q], xt[t]), k - 1, axis=1)[:, k - 1]
    usual = 2 * np.median(bounds)
    for _, queries in leaves:
        queries = queries[np.argsort(bounds[queries])]
        s = 0
        while s < len(queries):
            # Query rows with similar bounds go together; a lonely one goes alone, so that its search stays narrow.
            near = np.searchsorted(bounds[queries], min(2 * bounds[queries[s]], usual), "right")
            end = min(s + QUERY_BLOCK, max(near, s + 1)) if free[queries[s:near]].all() else s + 1
            q, bound = queries[s:end], bounds[queries[end - 1]]
            s = end
            if free[q[0]] and (bound > usual or np.isinf(bound)):
                order = np.argsort(_gap(low, high, xq[q[0]], xq[q[0]]))
                enough = np.searchsorted(np.cumsum(sizes[order]), k) + 1
                d = _distances(xq[q], xt[np.concatenate([leaves[i][0] for i in order[:enough]])])
                bound = min(bound, np.partition(d[0], k - 1)[k - 1] if d.shape[1] >= k else np.inf)
            x = xq[q]
            sides, reach = (x.min(axis=0), x.max(axis=0)), bound * (1 + 1e-9)
            close = np.flatnonzero(~(_gap(low, high, *sides) > reach))
            others = np.concatenate([np.zeros(0, np.int64), *[leaves[i][0] for i in close]])
            others = others[~(_gap(xt[others], xt[others], *sides) > reach)]
            if not len(others):
                continue
            d = _distances(x, xt[others])
            last = min(k, len(others)) - 1
            # Everything up to the k-th distance, ties included; then the first k of each row.
            row, at = np.nonzero(d <= np.partition(d, last, axis=1)[:, last, None])
            order = np.lexsort((tid[others[at]], d[row, at], row))
            row, at = row[order], at[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, at = row[first], at[first]
            yield q[row], use[others[at]], d[row, at]


def _search(train: DataFrame, query: DataFrame, keys: Sequence[str], k: int, dims: int) -> DataFrame:
    """The k nearest training rows that share ``keys`` with a query row, as one list for each query row."""
    def kernel(t: pa.Table, q: pa.Table) -> pa.Table:
        tid, cls = t.column("tid").to_numpy(), t.column("cls").to_numpy()
        pairs = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(t) and len(q):
            pairs += nearest_rows(_matrix(t.column("x"), dims), tid, _matrix(q.column("x"), dims), k, q.column("most").to_numpy())
        row, at, dist = map(np.concatenate, zip(*pairs))
        order = np.argsort(row, kind="stable")
        row, at, dist = row[order], at[order], dist[order]
        near = pa.StructArray.from_arrays([pa.array(dist), pa.array(tid[at], pa.int64()), pa.array(cls[at], pa.int32())], ["dist", "tid", "cls"])
        starts = np.searchsorted(row, np.arange(len(q) + 1)).astype(np.int32)
        return q.select(["row", "problem", "qid", "x", "reach"]).append_column("near", pa.ListArray.from_arrays(starts, near))

    return train.groupBy(*keys).cogroup(query.groupBy(*keys)).applyInArrow(kernel, _FOUND)


def fresh_columns(df: DataFrame) -> DataFrame:
    """The same frame with new column identities, so it can be joined to its own descendants."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _boxes(train: DataFrame, k: int, dims: int) -> dict[int, Box]:
    """Space cut into boxes for every problem with training rows."""
    counts = {r[0]: r[1] for r in train.groupBy("problem").count().collect()}
    size = min(BOX, max(sum(counts.values()) // BOXES, SMALL_BOX))
    share = min(SAMPLE / size, 1.0)
    drawn = F.pmod(F.xxhash64("problem", "tid"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = train.where(drawn).select("problem", "x").toArrow()
    problem, x, numbers, found = sample.column("problem").to_numpy(), _matrix(sample.column("x"), dims), [0], {}
    for p, n in sorted(counts.items()):
        own = x[problem == p] if n > size else x[:0]
        sides = np.full(dims, np.inf)
        found[p] = _divide(own, 1 / share, size, k, -sides, sides, numbers, own)
    return found


def nearest_lists(train: DataFrame, query: DataFrame, k: int, exact: bool = True, answer: Column | None = None) -> DataFrame:
    """The k nearest training rows of every query row, per problem, as one list for each.

    ``train``: (problem, tid, cls, x array<double>); ``query``: (problem, qid, x). Returns (problem, qid,
    near), where ``near`` holds (dist, tid, cls), nearest first. An ``answer`` computed from ``near`` is
    returned in its place, under its own name, and the lists are not stored. With ``exact=False`` the first
    search also decides where the k-th distance is up to twice the margin. A problem with fewer than k
    training rows gives them all; one without any gives no rows.
    """
    answer = F.col("near") if answer is None else answer
    one = train.select(F.size("x")).first()
    dims = one[0] if one else 1
    held = train.sparkSession.sparkContext.broadcast(_boxes(train, k, dims))
    train = train.select("problem", "tid", "cls", "x")
    query = query.select(F.monotonically_increasing_id().alias("row"), "problem", "qid", "x", F.lit(0.0).alias("reach"))
    found = _search(train.mapInArrow(_sent(held, k, dims, True), _TRAIN), query.mapInArrow(_asked(held, dims), _QUERY), ["box"], k, dims)
    furthest = F.when(F.size("near") >= k, F.element_at("near", -1)["dist"]).otherwise(F.lit(float("inf")))
    final = (F.col("reach") == float("inf")) | (furthest < F.col("reach") * (1 if exact else 2))
    state = found.select("problem", "qid", F.when(final, F.struct(answer)).alias("answer"),
                         F.when(~final, F.struct("row", "x", (furthest * (1 + 1e-9) + 1e-300).alias("reach"))).alias("open"))
    state = kept(state, "neighbours")
    settled = state.where("open is null").select("problem", "qid", "answer.*")
    waiting = state.where("open is not null").select("open.row", "problem", "qid", "open.x", "open.reach")
    if waiting.isEmpty():
        return settled
    asked = kept(waiting.mapInArrow(_asked(held, dims), _QUERY), "asked")
    visited = {r[0] for r in asked.select("box").distinct().collect()}
    again = _search(train.mapInArrow(_sent(held, k, dims, False, visited), _TRAIN), asked, ["box"], k, dims)
    within = F.filter("near", lambda one: one["dist"] <= F.col("reach"))
    merged = again.select("row", "problem", "qid", within.alias("near")).groupBy("row", "problem", "qid").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return settled.unionByName(kept(merged.select("problem", "qid", F.struct(answer).alias("answer")), "neighbours").select(
        "problem", "qid", "answer.*"))


def nearest(train: DataFrame, query: DataFrame, k: int, exact: bool = True) -> DataFrame:
    """As :func:`nearest_lists`, with a row for each neighbour: (problem, qid, tid, dist, cls, rank 1..k)."""
    lists = nearest_lists(train, query, k, exact)
    return lists.select("problem", "qid", F.posexplode("near").alias("at", "one")).select(
        "problem", "qid", "one.tid", "one.dist", "one.cls", (F.col("at") + 1).alias("rank"))


def winner(near: str, k: int, n_classes: int) -> Column:
    """The class that a distance-weighted vote of the first k neighbours in a list elects.

    Weight 1/distance; if any of the k is at distance 0, only those vote with
    equal weight. Ties go to the smaller class.
    """
    exact = F.col(near)[0]["dist"] == 0

    def weight(c: int) -> Column:
        return F.aggregate(F.slice(near, 1, k), F.lit(0.0), lambda total, one: total + F.when(
            one["cls"] != c, 0.0).when(exact, (one["dist"] == 0).cast("double")).otherwise(1.0 / one["dist"]))

    weights = F.array(*map(weight, range(n_classes)))
    return (F.array_position(weights, F.array_max(weights)) - 1).cast("int")


def vote(neighbours: DataFrame, k: int, n_classes: int) -> DataFrame:
    """The :func:`winner` for each query row of :func:`nearest`. Returns (problem, qid, predicted)."""
    lists = neighbours.where(F.col("rank") <= k).groupBy("problem", "qid").agg(
        F.array_sort(F.collect_list(F.struct("dist", "tid", "cls"))).alias("near"))
    return lists.select("problem", "qid", winner("near", k, n_classes).alias("predicted"))
