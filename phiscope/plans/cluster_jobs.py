"""Clustering tab: k-means of three ratios, elbow and silhouette, and cluster profiles.

K-means runs in the space of face_ratio, eye_ratio and mouth_nose_ratio
standardised over the complete rows; silhouettes are measured on the
unscaled ratios. Clusters are numbered by ascending centre.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.functions.text import normalize_category, trim_ws
from phiscope.operators import cleaning, cluster
from phiscope.operators.cleaning import complete_rows
from phiscope.operators.silhouette import silhouette_sums
from phiscope.operators.stats import box_stats, crosstab_counts
from phiscope.session import work_path
from phiscope.sources.tables import CLUSTER_RATIOS, measurements

#: Fixed centres (face_ratio, eye_ratio, mouth_nose_ratio) of the silhouette's stand-in assignment.
FIXED_CENTRES = [(1.15, 2.2, 0.95), (1.25, 2.35, 1.1), (1.35, 2.55, 1.2)]
SEED = 123


def complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return measurements(spark, base_dir).where(complete_rows(CLUSTER_RATIOS))


def scaled_points(rows: DataFrame, *keep: Column) -> DataFrame:
    """Standardised points, checkpointed (short lineage) and kept for the many k-means passes."""
    points, _ = cluster.standardize(rows, CLUSTER_RATIOS, keep=keep)
    return points.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def labels_for(points: DataFrame, k: int) -> DataFrame:
    fits = cluster.fit(points, [k], seed=SEED)
    if not fits:
        return points.select("id", F.lit(0).alias("cluster"))
    centres, _ = fits[k]
    return cluster.assign(points, centres).select("id", "cluster")


def kmeans_fit(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Cluster 0..k−1 of every complete row, best of ten seeded k-means++ runs."""
    return labels_for(scaled_points(complete(spark, base_dir)), k)


def _k1_inertia(rows: DataFrame) -> float:
    r = rows.agg(F.count(F.lit(1)).alias("n"), *[F.stddev_pop(c).alias(c) for c in CLUSTER_RATIOS]).first()
    return float(r["n"] * sum(1 for c in CLUSTER_RATIOS if r[c]))


def elbow_values(rows: DataFrame, points: DataFrame, kmax: int = 10) -> tuple[list, dict]:
    fits = cluster.fit(points, list(range(2, kmax + 1)), seed=SEED)
    if not fits:
        return [], {}
    out = [(1, _k1_inertia(rows))] + [(k, fits[k][1]) for k in range(2, kmax + 1)]
    return out, fits


def kmeans_elbow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 in the standardised space."""
    rows = complete(spark, base_dir)
    values, _ = elbow_values(rows, scaled_points(rows))
    return spark.createDataFrame(values, "k int, inertia double")


def unscaled() -> Column:
    return F.array(*[F.col(c) for c in CLUSTER_RATIOS]).alias("x")


def _raw_points(rows: DataFrame) -> DataFrame:
    return rows.select("id", unscaled(), unscaled().alias("z"))


def fixed_assignment(rows: DataFrame) -> DataFrame:
    """Nearest of the fixed centres on the unscaled ratios (ties to the first)."""
    pts = cluster.assign(_raw_points(rows), [list(c) for c in FIXED_CENTRES])
    return pts.select("id", "x", F.array("cluster").alias("labels"))


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette per cluster and overall (cluster NULL) of the fixed assignment; no rows for one cluster."""
    sums = silhouette_sums(fixed_assignment(complete(spark, base_dir)), [len(FIXED_CENTRES)]).checkpoint(eager=True)
    per_cluster = sums.select("cluster", "n", (F.col("total") / F.col("n")).alias("mean_silhouette"))
    overall = sums.groupBy(F.lit(None).cast("int").alias("cluster")).agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_silhouette"))
    return per_cluster.union(overall) if sums.count() > 1 else per_cluster.limit(0)


def silhouette_sampled(spark: SparkSession, base_dir: str, m: int = 10000, seed: int = 42) -> DataFrame:
    """Mean silhouette of a seeded sample of m rows (all, if fewer), each against all rows."""
    pts = fixed_assignment(complete(spark, base_dir)).checkpoint(eager=True)
    sample = pts.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(m)
    values = cluster.silhouettes(pts, sample, [len(FIXED_CENTRES)])
    return values.agg(F.count(F.lit(1)).alias("sampled"), F.avg("s").alias("mean_silhouette"))


def cluster_count_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inertia for k = 1..10 and mean silhouette (unscaled ratios) for k = 2..10."""
    rows = complete(spark, base_dir)
    points = scaled_points(rows, unscaled())
    values, fits = elbow_values(rows, points)
    if not fits:
        return spark.createDataFrame([], "k int, inertia double, silhouette double")
    ks = list(range(2, 11))
    labelled = points
    for k in ks:
        labelled = cluster.assign(labelled, fits[k][0], name=f"c{k}")
    raw = labelled.select("id", "x", F.array(*[F.col(f"c{k}") for k in ks]).alias("labels"))
    sil = silhouette_sums(raw, ks).groupBy("labeling").agg((F.sum("total") / F.sum("n")).alias("s")).collect()
    by_k = {ks[r["labeling"]]: r["s"] for r in sil}
    return spark.createDataFrame([(k, inertia, by_k.get(k)) for k, inertia in values],
                                 "k int, inertia double, silhouette double")


def kmeans_centres(spark: SparkSession, base_dir: str, kmax: int = 8) -> DataFrame:
    """Size and mean ratios of every cluster for k = 2..kmax, in original units."""
    points = scaled_points(complete(spark, base_dir), *CLUSTER_RATIOS)
    fits = cluster.fit(points, list(range(2, kmax + 1)), seed=SEED)
    for k, (centres, _) in fits.items():
        points = cluster.assign(points, centres, f"in_{k}")
    labels = points.select(*CLUSTER_RATIOS, F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"in_{k}").alias("cluster")) for k in fits]).cast(
            "array<struct<k:int,cluster:int>>")).alias("at")).select(*CLUSTER_RATIOS, "at.*")
    sizes = labels.groupBy("k", "cluster").agg(
        F.count("*").alias("n"), *[F.avg(c).alias(c) for c in ["face_ratio", "eye_ratio", "mouth_nose_ratio"]])
    filled = sizes.groupBy("k").count().where("count = k").select("k")
    return sizes.join(filled, "k")


def score_boxes(spark: SparkSession, base_dir: str, k: int = 2, output: str | None = None) -> DataFrame:
    """Box-plot numbers of the score per cluster (gender null) and per cluster and gender.

    Each clustered row's id and cluster are written as Parquet under ``output`` (or the work folder).
    """
    rows = complete(spark, base_dir)
    path = output or work_path(spark, "clustered_rows")
    labels_for(scaled_points(rows), k).write.mode("errorifexists").parquet(path)
    scored = rows.join(spark.read.parquet(path), "id").where("golden_score is not null")
    own = F.col("cluster").cast("string")
    groups = F.array_compact(F.array(own, F.concat(own, F.lit(":"), normalize_category("gender"))))
    scored = scored.select("golden_score", F.explode(groups).alias("group_value")).checkpoint(eager=True)
    boxes = box_stats(scored, F.col("group_value"), "golden_score")
    sizes = scored.groupBy("group_value").agg(F.count("*").alias("n"))
    parts = F.split("group_value", ":", 2)
    return boxes.join(sizes, "group_value").select(
        parts[0].cast("int").alias("cluster"), F.get(parts, F.lit(1)).alias("gender"), "n", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers")


def _shares(counts: DataFrame, within: str) -> DataFrame:
    totals = counts.groupBy(within).agg(F.sum("count").alias("_t"))
    share = F.when(F.col("_t") > 0, F.col("count") / F.col("_t")).otherwise(0.0)
    return counts.join(totals, within).withColumn("share", F.bround(share, 2))


def _display(df: DataFrame) -> DataFrame:
    pct = F.bround(F.col("share") * 100, 1)
    return df.withColumn("percentage", pct).withColumn(
        "bar_text", F.concat(F.bround(pct, 0).cast("long").cast("string"), F.lit("%")))


def cluster_profile(spark: SparkSession, base_dir: str, k: int = 3, output: str | None = None) -> DataFrame:
    """Gender share within each cluster and cluster share within each race, one row per person.

    People are the smallest-id complete row per name; the per-person
    assignment is written as Parquet under ``output`` (or the work folder).
    """
    rows = complete(spark, base_dir)
    labels = labels_for(scaled_points(rows), k)
    people = cleaning.dedup_keep_first(rows.join(labels, "id"), ["name"], ["race", "gender", "cluster"])
    # People without a gender are a level of their own.
    people = people.withColumn("gender", F.coalesce(trim_ws("gender"), F.lit("nan"))).checkpoint(eager=True)
    people.write.mode("errorifexists").parquet(output or work_path(spark, "cluster_people"))
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    gender = _display(_shares(crosstab_counts(people, "cluster", "gender", rows=clusters), "cluster")).select(
        F.lit("gender").alias("kind"), "cluster", F.col("gender").alias("level"), "share", "percentage", "bar_text")
    race = _display(_shares(crosstab_counts(people, "race", "cluster", cols=clusters), "race")).select(
        F.lit("race").alias("kind"), "cluster", F.col("race").alias("level"), "share", "percentage", "bar_text")
    return gender.unionByName(race)
