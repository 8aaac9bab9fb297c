"""K-means with seeded k-means++ restarts, and exact or sampled silhouettes.

K-means runs many *problems* at once (every restart of every k): in each pass
over the points, tasks assign theirs for every active problem and send only the
sums of each cluster's members. Centres are a few numbers per problem and travel
with the task. k-means++ seeding picks each next centre with probability ∝ D² by
an exponential race on a hashed uniform, so it is exact, seeded and needs one pass
per centre. Restarts over a large table run on small cells, each weighing as much as
its points; the best run of every k then goes on over the points themselves. There,
points far from a border between clusters are summed once, for as long as no centre
has moved far enough to win them, and only the others are assigned in every pass.

Silhouettes need every pairwise distance. Points are cut into blocks; each
(query block, target block) pair meets in one cogrouped NumPy call that sums
distances per target cluster, and only those sums leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest move of a centre at which a run has converged, and at which restarts are compared.
TOLERANCE = 1e-9
ROUGH_TOLERANCE = 1e-3
#: Largest move at which the best runs leave the cells for the points.
CELL_TOLERANCE = 1e-5
#: How far centres may move before all points are assigned anew; less for more than FEW_POINTS * 20.
REACH = 0.01
#: Points near borders up to which the driver goes over them itself.
FEW_NEAR_BORDERS = 1_000_000
RESTARTS = 10
#: Points up to which restarts use them one by one, and the least number of cells that stand for more.
FEW_POINTS = 50_000
ENOUGH_CELLS = 10_000
#: Edge of a cell, in standard deviations.
CELL = 1 / 8
#: Points that are compared with all centres at once.
STEP = 8192

#: Target and query rows per block of the silhouette kernel, and query rows per NumPy step.
TARGET_BLOCK = 16384
QUERY_BLOCK = 2048
QUERY_STEP = 256


def standardize(df: DataFrame, columns: Sequence[str], key: str = "id", keep: Sequence[Column] = ()) -> tuple[DataFrame, dict]:
    """(key, z array) with population σ scaling (σ = 0 → 1) and the columns ``keep``, and the fitted statistics."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    stats = {c: (row[f"{c}__m"], row[f"{c}__s"] or 1.0) for c in columns}
    z = F.array(*[(F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in columns])
    return df.select(key, z.alias("z"), *keep), stats


def _nearest(d: list[Column]) -> tuple[Column, Column]:
    """(index of the smallest distance, ties to the first; the smallest distance)."""
    m = F.least(*d) if len(d) > 1 else d[0]
    idx = F.lit(None).cast("int")
    for j in reversed(range(len(d))):
        idx = F.when(d[j] == m, F.lit(j)).otherwise(idx)
    return idx, m


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, coordinates and weights of bounded runs of points."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        z = batch.column("z").flatten().to_numpy().reshape(len(ids), -1) if len(ids) else np.zeros((0, 1))
        for i in range(0, len(ids), STEP):
            yield ids[i:i + STEP], z[i:i + STEP], batch.column("weight").to_numpy()[i:i + STEP]


def _squares(z: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return sum((z[:, i, None] - centres[:, i]) ** 2 for i in range(centres.shape[1]))


def _uniform(ids: np.ndarray, *salt: int) -> np.ndarray:
    """A seeded number in (0, 1) for each id."""
    x = ids.astype(np.uint64)
    for s in (*salt, 1):
        x = (x ^ (x >> np.uint64(29)) ^ np.uint64(s * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return ((x >> np.uint64(12)).astype(float) + 0.5) / 2**52


def _first_to_arrive(batches: Iterator[pa.RecordBatch], problems: dict, centres: dict, step: int) -> Iterator[pa.RecordBatch]:
    """A task's winner of each problem's race for the next centre."""
    best: dict = {}
    for ids, z, weight in _blocks(batches):
        for p, (_, seed) in problems.items():
            time = _uniform(ids, seed, p, step)
            if step:
                apart = _squares(z, np.array(centres[p])).min(axis=1)
                with np.errstate(divide="ignore"):
                    time = -np.log(time) / (apart * weight)
            else:
                time = -np.log1p(-time) / weight
            i = np.lexsort((ids, time))[0]
            best[p] = min(best.get(p, (np.inf, np.inf, [])), (time[i], ids[i], z[i].tolist()))
    columns = [list(c) for c in zip(*[(p, t, z) for p, (t, _, z) in best.items() if z])] or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.float64()),
                                      pa.array(columns[2], pa.list_(pa.float64()))], ["pid", "time", "z"])


def weighted(points: DataFrame) -> DataFrame:
    return points.select("id", "z", F.col("weight") if "weight" in points.columns else F.lit(1.0).alias("weight"))


def cells(points: DataFrame) -> DataFrame:
    """The means of the points in small cells, weighing as much as these points; few points stay as they are.

    Where most points share few cells, these are cut finer, down to single positions.
    """
    if points.count() <= FEW_POINTS:
        return points
    dims = len(points.select("z").first()["z"])
    edge = CELL
    while True:
        place = F.transform("z", lambda v: F.floor(v / edge)) if edge > 1e-9 else F.col("z")
        found = points.groupBy(place.alias("place")).agg(
            F.min("id").alias("id"), F.array(*[F.avg(F.col("z")[i]) for i in range(dims)]).alias("z"),
            F.count("*").cast("double").alias("weight")).drop("place").persist()
        if edge <= 1e-9 or found.count() >= ENOUGH_CELLS:
            return found
        found.unpersist()
        edge /= 16


def kmeans_plus_plus(points: DataFrame, problems: dict) -> dict:
    """Seeded k-means++ centres for each problem ``{pid: (k, seed)}``."""
    centres: dict = {p: [] for p in problems}
    for step in range(max(k for k, _ in problems.values())):
        active = {p: (k, seed) for p, (k, seed) in problems.items() if k > step}
        first = weighted(points).mapInArrow(
            lambda batches, n=step: _first_to_arrive(batches, active, centres, n), "pid int, time double, z array<double>")
        for r in first.groupBy("pid").agg(F.min(F.struct("time", "z")).alias("first")).collect():
            centres[r["pid"]].append(list(r["first"]["z"]))
    return centres


def _member_sums(batches: Iterator[pa.RecordBatch], state: dict) -> Iterator[pa.RecordBatch]:
    """Per problem and cluster: number, squared distances and coordinate sums of a task's points."""
    centres = {p: np.array(cs) for p, cs in state.items()}
    total = {p: np.zeros((len(cs), 2 + cs.shape[1])) for p, cs in centres.items()}
    for _, z, weight in _blocks(batches):
        for p, cs in centres.items():
            d2 = _squares(z, cs)
            own = d2.argmin(axis=1)
            for i, part in enumerate((1, d2[np.arange(len(z)), own], *z.T)):
                total[p][:, i] += np.bincount(own, weight * part, len(cs))
    rows = [(p, j, row.tolist()) for p, sums in total.items() for j, row in enumerate(sums) if row[0]]
    columns = [list(c) for c in zip(*rows)] or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
                                      pa.array(columns[2], pa.list_(pa.float64()))], ["pid", "cluster", "sums"])


def lloyd(points: DataFrame, centres: dict, tol: float = TOLERANCE, trace: list | None = None) -> dict:
    """Lloyd iterations for every problem until its centres stop moving or its inertia stops falling.

    Returns ``{pid: (centres, inertia, sizes)}`` for the final assignment. A pass sends one row per
    task, problem and cluster.
    """
    state = {p: [list(c) for c in cs] for p, cs in centres.items()}
    width = 2 + len(next(iter(state.values()))[0])
    result: dict = {}
    active = list(state)
    while active:
        sums = weighted(points).mapInArrow(
            lambda batches, now={p: state[p] for p in active}: _member_sums(batches, now),
            "pid int, cluster int, sums array<double>")
        grouped: dict = {p: {} for p in active}
        for r in sums.groupBy("pid", "cluster").agg(*[F.sum(F.col("sums")[i]) for i in range(width)]).collect():
            grouped[r[0]][r[1]] = r[2:]
        still = []
        for p in active:
            found = grouped[p]
            new = [[v / found[j][0] for v in found[j][2:]] if j in found else c for j, c in enumerate(state[p])]
            sizes = [int(found[j][0]) if j in found else 0 for j in range(len(new))]
            inertia = sum(v[1] for v in found.values())
            shift = max(abs(a - b) for c0, c1 in zip(state[p], new) for a, b in zip(c0, c1))
            falling = p not in result or inertia < result[p][1] * (1 - 1e-14)
            state[p] = new
            result[p] = (new, inertia, sizes)
            if shift > tol and falling:
                still.append(p)
        active = still
        if trace is not None:
            trace.append(len(active))
    return result


def _part(batches: Iterator[pa.RecordBatch], state: dict, reach: float) -> Iterator[pa.RecordBatch]:
    """Points that another centre may win within ``reach`` (cluster -1), and sums of the others relative to their centres."""
    total = {p: np.zeros((len(cs), 2 + cs.shape[1])) for p, cs in state.items()}
    for _, z, weight in _blocks(batches):
        for p, cs in state.items():
            apart = np.sqrt(_squares(z, cs))
            own, row = apart.argmin(axis=1), np.arange(len(z))
            nearest = apart[row, own]
            apart[row, own] = np.inf
            sure = apart.min(axis=1) - nearest > 2.001 * reach
            mine, away = own[sure], (z - cs[own])[sure]
            for i, part in enumerate((1, nearest[sure] ** 2, *away.T)):
                total[p][:, i] += np.bincount(mine, weight[sure] * part, len(cs))
            yield _parted([p] * int((~sure).sum()), -1, weight[~sure], z[~sure])
    for p, sums in total.items():
        for j, row in enumerate(sums):
            yield _parted([p], j, row[:1], row[None, 1:])


def _parted(pids: list[int], cluster: int, weight: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(pids, pa.int32()), pa.array([cluster] * len(pids), pa.int32()), pa.array(weight, pa.float64()),
         pa.ListArray.from_arrays(offsets, values.ravel())], ["pid", "cluster", "weight", "z"])


def _border_sums(batches: Iterator[pa.RecordBatch], state: dict) -> Iterator[pa.RecordBatch]:
    """As :func:`_member_sums`, for points that each belong to one problem."""
    for batch in batches:
        pids = batch.column("pid").to_numpy()
        for p in np.unique(pids):
            if p in state:
                yield from _member_sums(iter([batch.filter(pa.array(pids == p))]), {int(p): state[p]})


def settle(points: DataFrame, centres: dict, tol: float = TOLERANCE, trace: list | None = None) -> dict:
    """The result of :func:`lloyd` with few passes over all points.

    A point whose two nearest centres differ by more than twice the reach in distance stays
    with its own while no centre has moved further than that. If the others are few,
    only they are collected; their passes then need no jobs.
    """
    reach = REACH * min(1.0, FEW_POINTS * 20 / max(points.count(), 1))
    state = {p: np.array(cs, float) for p, cs in centres.items()}
    width = 2 + len(next(iter(state.values()))[0])
    result: dict = {}
    active = set(state)
    while active:
        start = {p: state[p] for p in active}
        parted = weighted(points).mapInArrow(
            lambda batches, now=start: _part(batches, now, reach), "pid int, cluster int, weight double, z array<double>").persist()
        sure = {p: np.zeros((len(cs), width)) for p, cs in start.items()}
        for r in parted.where("cluster >= 0").groupBy("pid", "cluster").agg(
                F.sum("weight"), *[F.sum(F.col("z")[i]) for i in range(width - 1)]).collect():
            sure[r[0]][r[1]] = r[2:]
        border = parted.where("cluster < 0").select("pid", F.lit(0).alias("id"), "z", "weight")
        few = None
        if border.count() <= FEW_NEAR_BORDERS:
            held = border.toArrow().combine_chunks()
            pids = held.column("pid").to_numpy()
            few = [b for p in active for b in held.filter(pa.array(pids == p)).combine_chunks().to_batches()]
        moving = set(active)
        while moving:
            now = {p: state[p] for p in moving}
            found = {p: np.zeros((len(state[p]), width)) for p in moving}
            if few is not None:
                for part in _border_sums(iter(few), now):
                    for p, j, row in zip(*[c.to_pylist() for c in part.columns]):
                        found[p][j] += row
            else:
                sums = border.mapInArrow(lambda batches, now=now: _border_sums(batches, now),
                                         "pid int, cluster int, sums array<double>")
                for r in sums.groupBy("pid", "cluster").agg(*[F.sum(F.col("sums")[i]) for i in range(width)]).collect():
                    found[r[0]][r[1]] = r[2:]
            for p in sorted(moving):
                number, squares, away = sure[p][:, 0], sure[p][:, 1], sure[p][:, 2:]
                moved = state[p] - start[p]
                sizes = number + found[p][:, 0]
                inertia = float((squares - 2 * (moved * away).sum(axis=1) + number * (moved ** 2).sum(axis=1)
                                 + found[p][:, 1]).sum())
                total = away + number[:, None] * start[p] + found[p][:, 2:]
                new = np.where(sizes[:, None] > 0, total / np.maximum(sizes, 1)[:, None], state[p])
                shift = np.abs(new - state[p]).max()
                falling = p not in result or inertia < result[p][1] * (1 - 1e-14)
                state[p] = new
                result[p] = (new.tolist(), inertia, [int(n) for n in sizes])
                if shift <= tol or not falling:
                    active.discard(p)
                    moving.discard(p)
                elif np.linalg.norm(new - start[p], axis=1).max() > reach:
                    moving.discard(p)
        parted.unpersist()
        if trace is not None:
            trace.append(len(active))
    return result


def order_centres(centres: list) -> list:
    """Centres sorted ascending, comparing coordinates in order."""
    return sorted(centres, key=lambda c: tuple(c))


def best_runs(results: dict, problems: dict) -> dict:
    """Per k, the lowest-inertia run with no empty cluster (lowest pid on ties)."""
    best: dict = {}
    for p, (cs, inertia, sizes) in sorted(results.items()):
        k = problems[p][0]
        empty = any(s == 0 for s in sizes)
        cand = (empty, inertia, p)
        if k not in best or cand < best[k][0]:
            best[k] = (cand, cs, inertia)
    return {k: (order_centres(cs), inertia) for k, (_, cs, inertia) in best.items()}


def fit(points: DataFrame, ks: Sequence[int], restarts: int = RESTARTS, seed: int = 123) -> dict:
    """Best-of-``restarts`` k-means per k on (id, z) points: ``{k: (centres, inertia)}``.

    Restarts run over :func:`cells` until their centres hardly move; only the best one of each k
    is carried on, at last over all points, until every centre is the mean of its members. No points, no fits.
    """
    if points.isEmpty():
        return {}
    problems = {}
    for k in ks:
        for r in range(restarts):
            problems[len(problems)] = (k, seed * 1000 + r)
    summary = cells(points)
    rough = best_runs(lloyd(summary, kmeans_plus_plus(summary, problems), ROUGH_TOLERANCE), problems)
    best = {k: centres for k, (centres, _) in rough.items()}
    if summary is not points:
        best = {k: centres for k, (centres, _, _) in lloyd(summary, best, CELL_TOLERANCE).items()}
    final = settle(points, best)
    return {k: (order_centres(centres), inertia) for k, (centres, inertia, _) in final.items()}


def assign(points: DataFrame, centres: list, name: str = "cluster") -> DataFrame:
    """Nearest centre (ties to the smaller number) for every point."""
    d = []
    for c in centres:
        terms = [(F.col("z")[i] - F.lit(float(v))) * (F.col("z")[i] - F.lit(float(v))) for i, v in enumerate(c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        d.append(total)
    idx, _ = _nearest(d)
    return points.withColumn(name, idx.cast("int"))


# ---------------------------------------------------------------------------
# Silhouette

SUMS = T.StructType([T.StructField("qid", T.LongType()), T.StructField("slot", T.IntegerType()),
                     T.StructField("s", T.DoubleType()), T.StructField("c", T.LongType())])


def _sums_kernel(slots: list[tuple[int, int]], dims: int, n_labelings: int):
    """slots[j] = (labeling, cluster); returns per query row the distance sum and count per slot."""
    lab_of = np.array([l for l, _ in slots])
    cl_of = np.array([c for _, c in slots])

    def kernel(targets: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if targets.empty or queries.empty:
            return pd.DataFrame({"qid": pd.Series(dtype="int64"), "slot": pd.Series(dtype="int32"),
                                 "s": pd.Series(dtype="float64"), "c": pd.Series(dtype="int64")})
        xt = targets[[f"x{i}" for i in range(dims)]].to_numpy(dtype=np.float64)
        lt = targets[[f"l{i}" for i in range(n_labelings)]].to_numpy(dtype=np.int64)
        onehot = (lt[:, lab_of] == cl_of[None, :]).astype(np.float64)
        counts = onehot.sum(axis=0).astype(np.int64)
        xq = queries[[f"x{i}" for i in range(dims)]].to_numpy(dtype=np.float64)
        qid = queries["qid"].to_numpy(dtype=np.int64)
        out = []
        for s in range(0, len(qid), QUERY_STEP):
            diff = xq[s:s + QUERY_STEP, None, :] - xt[None, :, :]
            d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
            sums = d @ onehot
            q = np.repeat(qid[s:s + QUERY_STEP], len(slots))
            out.append(pd.DataFrame({"qid": q, "slot": np.tile(np.arange(len(slots), dtype=np.int32), len(d)),
                                     "s": sums.ravel(), "c": np.tile(counts, len(d))}))
        return pd.concat(out, ignore_index=True)
    return kernel


def silhouettes(points: DataFrame, queries: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Per query row and labeling: its own cluster and silhouette value s.

    ``points``: (id, x array, labels array) — labels[i] is the cluster under
    labeling i, which has ks[i] clusters; ``queries`` is a subset of points
    (all of them for the exact value). Returns (id, labeling, cluster, s).
    """
    spark = points.sparkSession
    slots = [(li, c) for li, k in enumerate(ks) for c in range(k)]
    n = points.count()
    nq_rows = queries.count()
    nb = max(1, math.ceil(n / TARGET_BLOCK))
    nq = max(1, math.ceil(nq_rows / QUERY_BLOCK))
    # Targets are cut into nb blocks and queries into nq blocks; every
    # (target block, query block) pair is one kernel call.
    first = points.select("x").first()
    dims = len(first[0]) if first else 0
    if not first:
        return points.select("id", F.lit(0).alias("labeling"), F.lit(0).alias("cluster"), F.lit(0.0).alias("s"))
    xs = [F.col("x")[i].alias(f"x{i}") for i in range(dims)]
    ls = [F.col("labels")[i].alias(f"l{i}") for i in range(len(ks))]
    tgt = points.select(*xs, *ls, F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int").alias("_tb"),
                        F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("_qb"))
    qry = queries.select(F.col("id").alias("qid"), *xs, F.pmod(F.xxhash64("id"), F.lit(nq)).cast("int").alias("_qb"),
                         F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("_tb"))
    sums = tgt.groupBy("_tb", "_qb").cogroup(qry.groupBy("_tb", "_qb")).applyInPandas(_sums_kernel(slots, dims, len(ks)), SUMS)
    total = sums.groupBy("qid", "slot").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    slot_map = spark.createDataFrame([(j, li, c) for j, (li, c) in enumerate(slots)],
                                     "slot int, labeling int, cluster int")
    total = total.join(F.broadcast(slot_map), "slot")
    own = queries.select(F.col("id").alias("qid"), F.posexplode("labels").alias("labeling", "own"))
    joined = total.join(own, ["qid", "labeling"])
    per = joined.groupBy("qid", "labeling", "own").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("c"))).alias("n_own"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("s"))).alias("s_own"),
        F.min(F.when((F.col("cluster") != F.col("own")) & (F.col("c") > 0), F.col("s") / F.col("c"))).alias("b"))
    a = F.col("s_own") / (F.col("n_own") - 1)
    top = F.greatest(a, F.col("b"))
    value = F.when((F.col("n_own") <= 1) | F.col("b").isNull(), 0.0).when(top == 0, 0.0) \
        .otherwise((F.col("b") - a) / top)
    return per.select(F.col("qid").alias("id"), "labeling", F.col("own").alias("cluster"), value.alias("s"))
