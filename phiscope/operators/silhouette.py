"""Mean silhouettes of all rows without comparing every two of them.

Space is cut into cubes, halved level by level until each holds few positions. Distances
to the rows of neighbouring cubes are summed one by one. The rows of a cube further
away act through weights on a small grid of nodes in that cube, and the sums they make
are known at the nodes of the cube that receives them; polynomials lead from rows to
nodes and back. Each pair of cubes meets on the coarsest level where they are apart, so
work grows with the rows and not with their square.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nodes along each edge of a cube.
ORDER = 6
#: Positions that a cube of the last level may hold.
LARGEST = 2_000
#: As LARGEST, times the root of the number of clusters: fewer clusters make distant cubes cheaper.
ROOM = 250
#: Halvings at most; outliers stretch the space, so that most rows lie in a small part of it.
DEEPEST = 30
#: Rows and others whose distances are held at once, few enough for a processor's cache.
STEP = (16, 4096)
_NODES = np.cos((np.arange(ORDER) + 0.5) * np.pi / ORDER)
_CELLS = "cell array<int>, values array<double>"


def _basis(at: np.ndarray) -> np.ndarray:
    """The value of each node's polynomial at positions in a cube from -1 to 1."""
    degrees = np.arange(1, ORDER)
    out = np.ones((len(at), 1))
    for axis in np.clip(at, -1, 1).T:
        angles = np.arccos(axis)[:, None] * degrees
        line = (1 + 2 * np.cos(angles) @ np.cos(np.arccos(_NODES)[:, None] * degrees).T) / ORDER
        out = (out[:, :, None] * line[:, None, :]).reshape(len(at), -1)
    return out


@lru_cache
def _grid(dims: int) -> np.ndarray:
    return np.stack(np.meshgrid(*[_NODES] * dims, indexing="ij"), axis=-1).reshape(-1, dims)


@lru_cache(512)
def _between(offset: tuple[int, ...]) -> np.ndarray:
    """Distances from the nodes of a cube with edge 1 to those of the cube ``offset`` away."""
    nodes = _grid(len(offset)) / 2
    return np.linalg.norm(nodes[:, None] - nodes - np.array(offset), axis=2)


@lru_cache
def _from_parent(half: tuple[int, ...]) -> np.ndarray:
    """Polynomials of a cube at the nodes of one of its parts; ``half`` is 0 or 1 by axis."""
    return _basis(_grid(len(half)) / 2 + np.array(half) - 0.5)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _cells(cells: list, values: list[np.ndarray]) -> pa.Table:
    return pa.table({"cell": pa.array([list(map(int, c)) for c in cells], pa.list_(pa.int32())),
                     "values": pa.array([v.ravel() for v in values], pa.list_(pa.float64()))})


def _parent(cell: str) -> Column:
    return F.transform(cell, lambda c: F.shiftright(c, 1))


def _to_blocks(rows: DataFrame, cell: Column, dims: int) -> DataFrame:
    """Each row once for every block ``to`` of two cubes along each edge that holds its cube or an adjacent one."""
    steps = np.stack(np.meshgrid(*[[0, 1]] * dims), axis=-1).reshape(-1, dims).tolist()
    beside = F.zip_with(cell, "step", lambda a, b: F.shiftright(a, 1) + b * (2 * a.bitwiseAND(F.lit(1)) - 1))
    return rows.withColumn("step", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))).withColumn(
        "to", beside).drop("step")


def _distance_sums(x: np.ndarray, others: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances from each row to all others, summed with each column of weights."""
    sums = np.zeros((len(x), weights.shape[1]))
    for j in range(0, len(others), STEP[1]):
        part, weight = others[j:j + STEP[1]].T.copy(), weights[j:j + STEP[1]]
        for i in range(0, len(x), STEP[0]):
            square = np.zeros((len(x[i:i + STEP[0]]), len(weight)))
            for mine, theirs in zip(x[i:i + STEP[0]].T, part):
                apart = mine[:, None] - theirs
                square += np.multiply(apart, apart, out=apart)
            sums[i:i + STEP[0]] += np.sqrt(square, out=square) @ weight
    return sums


def _depth(finest: DataFrame, largest: float) -> int:
    """The first level on which no cube holds more than ``largest`` of the positions counted in ``finest``."""
    levels = range(0, DEEPEST + 1, 6)
    for _ in range(2):
        level = F.explode(F.array(*map(F.lit, levels)))
        counts = finest.withColumn("level", level).groupBy(
            "level", F.transform("cell", lambda c: F.call_function("shiftright", c, DEEPEST - F.col("level"))).alias("at")
        ).agg(F.sum("n").alias("n")).groupBy("level").agg(F.max("n").alias("n"))
        fitting = min((r["level"] for r in counts.where(F.col("n") <= largest).collect()), default=DEEPEST)
        levels = range(max(fitting - 5, 0), fitting + 1)
    return fitting


def silhouette_sums(points: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Number of rows and sum of their silhouettes for every cluster of every labeling.

    ``points`` has ``x``, an array of coordinates, and ``labels``: labels[i] is the row's
    cluster under labeling i, which has ks[i] clusters. Returns (labeling, cluster, n,
    total). Repeated positions are compared once. A row alone in its cluster, and every
    row of a labeling with one cluster, has silhouette 0. Without points there are no rows.
    """
    out = "labeling int, cluster int, n long, total double"
    places = points.groupBy("x", "labels").agg(F.count("*").alias("copies")).checkpoint(eager=True)
    first = places.select("x").first()
    if not first:
        return points.sparkSession.createDataFrame([], out)
    dims = len(first["x"])
    box = places.agg(*[f(F.col("x")[i]) for f in (F.min, F.max) for i in range(dims)]).first()
    low = np.array(box[:dims], float)
    span = float(max(np.array(box[dims:]) - low)) * (1 + 1e-9) or 1.0
    starts = np.concatenate([[0], np.cumsum(ks)])
    sizes = np.zeros(starts[-1])
    for r in places.select("copies", F.posexplode("labels")).groupBy("pos", "col").agg(F.sum("copies").alias("n")).collect():
        sizes[starts[r["pos"]] + r["col"]] = r["n"]

    def located(level: int) -> Column:
        return F.zip_with("x", F.array(*map(F.lit, low.tolist())),
                          lambda a, b: F.floor((a - b) / F.lit(span) * F.lit(2 ** level)).cast("int"))

    depth = _depth(places.groupBy(located(DEEPEST).alias("cell")).agg(F.count("*").alias("n")), min(LARGEST, ROOM * len(sizes) ** 0.5))
    placed = places.withColumn("cell", located(depth))

    def members(rows: pa.Table) -> np.ndarray:
        """Copies of each row under each of its clusters."""
        labels = _matrix(rows.column("labels"), len(rows))
        found = np.zeros((len(rows), len(sizes)))
        found[np.arange(len(rows))[:, None], labels + starts[:-1]] = rows.column("copies").to_numpy()[:, None]
        return found

    def inside(rows: pa.Table, cell: np.ndarray) -> np.ndarray:
        return _basis(2 * ((_matrix(rows.column("x"), len(rows)) - low) / span * 2 ** depth - cell) - 1)

    def weigh(rows: pa.Table) -> pa.Table:
        cell = rows.column("cell")[0].as_py()
        return _cells([cell], [inside(rows, np.array(cell)).T @ members(rows)])

    def gather(rows: pa.Table) -> pa.Table:
        cells = _matrix(rows.column("cell"), len(rows))
        weights = _matrix(rows.column("values"), len(rows)).reshape(len(rows), -1, len(sizes))
        return _cells([cells[0] >> 1], [sum(_from_parent(tuple(c & 1)).T @ w for c, w in zip(cells, weights))])

    def receive(level: int):
        def run(rows: pa.Table) -> pa.Table:
            to = np.array(rows.column("to")[0].as_py())
            values = _matrix(rows.column("values"), len(rows)).reshape(len(rows), -1, len(sizes))
            cells, above = _matrix(rows.column("cell"), len(rows)), rows.column("above").to_numpy()
            coarse = dict(zip(map(tuple, cells[above]), values[above]))
            cells, values = cells[~above], values[~above]
            own = cells[(cells >> 2 == to).all(axis=1)]
            fields = np.zeros((len(own), *values.shape[1:]))
            if coarse:
                for field, cell in zip(fields, own):
                    field += _from_parent(tuple(cell & 1)) @ coarse[tuple(cell >> 1)]
            offsets = cells - own[:, None]
            apart = (np.abs(offsets).max(axis=2) > 1) & (np.abs((cells >> 1) - (own >> 1)[:, None]).max(axis=2) < 2)
            at, source = np.nonzero(apart)
            steps, which = np.unique(offsets[apart], axis=0, return_inverse=True)
            for n, step in enumerate(steps):
                pairs = np.flatnonzero(which.ravel() == n)
                weights = values[source[pairs]].transpose(1, 0, 2)
                moved = _between(tuple(step)) @ weights.reshape(len(weights), -1) * (span / 2 ** level)
                fields[at[pairs]] += moved.reshape(weights.shape).transpose(1, 0, 2)
            return _cells(list(own), list(fields))
        return run

    def judge(rows: pa.Table) -> pa.Table:
        to, cells = np.array(rows.column("to")[0].as_py()), _matrix(rows.column("cell"), len(rows))
        field = rows.column("field").to_numpy()
        found = []
        for cell in np.unique(cells[~field & (cells >> 1 == to).all(axis=1)], axis=0):
            away = np.abs(cells - cell).max(axis=1)
            own, near, fields = (rows.filter(pa.array(kind)) for kind in (~field & (away == 0), ~field & (away < 2), field & (away == 0)))
            found += judge_cell(cell, own, near, fields.column("values"))
        names = ["labeling", "cluster", "n", "total"]
        return pa.table(dict(zip(names, map(list, zip(*found)))) or {n: [] for n in names}).cast(
            pa.schema([("labeling", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.float64())]))

    def judge_cell(cell: np.ndarray, own: pa.Table, near: pa.Table, fields: pa.ChunkedArray) -> list[tuple]:
        x = _matrix(own.column("x"), len(own))
        sums = _distance_sums(x, _matrix(near.column("x"), len(near)), members(near))
        for field in fields:
            sums += inside(own, cell) @ np.array(field.as_py()).reshape(-1, len(sizes))
        labels, copies = _matrix(own.column("labels"), len(own)), own.column("copies").to_numpy()
        found = []
        for k, (start, end) in enumerate(zip(starts, starts[1:])):
            size, at, row = sizes[start:end], labels[:, k], np.arange(len(own))
            means = np.where(size > 0, sums[:, start:end] / np.maximum(size, 1), np.inf)
            within = sums[row, start + at] / np.maximum(size[at] - 1, 1)
            means[row, at] = np.inf
            other = means.min(axis=1)
            top = np.maximum(within, other)
            usable = (size[at] > 1) & np.isfinite(other) & (top > 0)
            value = np.where(usable, np.where(usable, other - within, 0) / np.where(usable, top, 1), 0) * copies
            found += [(k, int(c), int(copies[at == c].sum()), float(value[at == c].sum())) for c in np.unique(at)]
        return found

    empty = F.lit(None).cast("array<double>")
    fields = None
    if depth > 1:
        weights = {depth: placed.groupBy("cell").applyInArrow(weigh, _CELLS).checkpoint(eager=True)}
        for level in range(depth - 1, 1, -1):
            finer = weights[level + 1]
            weights[level] = finer.groupBy(_parent("cell").alias("to")).applyInArrow(gather, _CELLS).checkpoint(eager=True)
        for level in range(2, depth + 1):
            sources = _to_blocks(weights[level], _parent("cell"), dims).withColumn("above", F.lit(False))
            if fields is not None:
                sources = sources.unionByName(fields.withColumn("to", _parent("cell")).withColumn("above", F.lit(True)))
            fields = sources.groupBy("to").applyInArrow(receive(level), _CELLS).checkpoint(eager=True)
    rows = _to_blocks(placed, F.col("cell"), dims).select(
        "to", "cell", F.lit(False).alias("field"), "x", "labels", "copies", empty.alias("values"))
    if fields is not None:
        rows = rows.unionByName(fields.select(_parent("cell").alias("to"), "cell", F.lit(True).alias("field"), "values"), allowMissingColumns=True)
    return rows.groupBy("to").applyInArrow(judge, out).groupBy("labeling", "cluster").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
