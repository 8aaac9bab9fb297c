"""Exploration jobs over the measurement table.

Each job takes ``(spark, base_dir, **params)``, reads the tables under
``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.functions.measures import golden_score as golden_expr
from phiscope.functions.text import normalize_category, trim_ws
from phiscope.operators import binning, cleaning, features, stats
from phiscope.operators import splits as split_ops
from phiscope.plans.cohorts import regression_rows, success_rows, tercile_rows
from phiscope.sources.tables import MEASURES, RATIOS, SIZE, measurements

#: Default probabilities of the quantile report.
DEFAULT_PROBS = [0.2, 0.4, 0.5, 0.6, 0.8]


def describe_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every measure."""
    return stats.describe(measurements(spark, base_dir), MEASURES)


def score_quantiles(spark: SparkSession, base_dir: str, probs=DEFAULT_PROBS) -> DataFrame:
    """Exact interpolated quantiles of the proportion score."""
    return stats.quantiles(measurements(spark, base_dir), "golden_score", probs)


def score_quantiles_approx(spark: SparkSession, base_dir: str, probs=DEFAULT_PROBS) -> DataFrame:
    """One-pass sketch quantiles of the score (rank error ≤ n/10000)."""
    return stats.quantiles_approx(measurements(spark, base_dir), "golden_score", probs)


def category_counts(spark: SparkSession, base_dir: str, column: str = "race") -> DataFrame:
    """Count and share of each value of race, gender or status."""
    return stats.value_counts(measurements(spark, base_dir), column)


def race_gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (race, gender) pair as stored."""
    return stats.grouped_counts(measurements(spark, base_dir), ["race", "gender"])


def score_histogram(spark: SparkSession, base_dir: str, bins: int = 12) -> DataFrame:
    """Twelve equal-width score bins with counts."""
    return stats.histogram(measurements(spark, base_dir), "golden_score", bins)


def score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of the score on 200 points, scaled to the histogram."""
    return stats.kde(measurements(spark, base_dir), "golden_score")


def score_mean_by_group(spark: SparkSession, base_dir: str, group: str = "gender") -> DataFrame:
    """Mean score and its standard error per gender or race."""
    return stats.group_mean_se(measurements(spark, base_dir), group, "golden_score")


def score_boxes(spark: SparkSession, base_dir: str, group: str = "gender") -> DataFrame:
    """Box-plot numbers of the score per trimmed gender or race."""
    return stats.box_stats(measurements(spark, base_dir), trim_ws(group), "golden_score")


def gender_share_by_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each trimmed gender within each race, all pairs present."""
    m = measurements(spark, base_dir).select(trim_ws("gender").alias("gender"), "race")
    return stats.crosstab_share(m, "gender", "race").select("gender", "race", "count", "share")


def size_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covariance of the standardised face lengths (the PCA input)."""
    return stats.covariance_matrix(measurements(spark, base_dir), SIZE)


def status_percent_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display shares of each status: 2 places, percent to 1 place, integer percent text."""
    shares = stats.value_counts(measurements(spark, base_dir), "status")
    return stats.percent_labels(shares.withColumnRenamed("value", "status"), "status")


def feature_set(spark: SparkSession, base_dir: str, set_name: str = "Size") -> DataFrame:
    """Id plus the Size or Ratios feature set as f1..f4."""
    return cleaning.select_features(measurements(spark, base_dir), set_name)


def column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric or categorical group of each measurement column."""
    return cleaning.select_by_type(measurements(spark, base_dir))


def complete_size_rows(spark: SparkSession, base_dir: str,
                       columns=("face_width", "face_height", "golden_score")) -> DataFrame:
    """Rows complete in the columns a model needs."""
    m = measurements(spark, base_dir)
    return cleaning.drop_incomplete(m, list(columns)).select("id", *columns)


def normalized_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender and race trimmed and lower-cased."""
    return cleaning.normalize_categories(measurements(spark, base_dir), ["gender", "race"])


def ranked_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's position by score descending, name, id."""
    return cleaning.sort_rows(measurements(spark, base_dir))


def table_page(spark: SparkSession, base_dir: str, page: int = 0, size: int = 10) -> DataFrame:
    """One page of the table view ordered by id."""
    return cleaning.page_rows(measurements(spark, base_dir), page, size)


def melted_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratios and score in long form: one row per row and measure."""
    return cleaning.melt(measurements(spark, base_dir), ["id"],
                         ["face_ratio", "mouth_nose_ratio", "eye_ratio", "golden_score"])


def category_levels(spark: SparkSession, base_dir: str, column: str = "name") -> DataFrame:
    """Sorted distinct values of a category column with ranks."""
    return cleaning.distinct_sorted(measurements(spark, base_dir), column)


def first_row_per_name(spark: SparkSession, base_dir: str, keys=("name",)) -> DataFrame:
    """The smallest-id row per key."""
    m = measurements(spark, base_dir)
    out = cleaning.dedup_keep_first(m, list(keys), ["race", "gender", "golden_score"])
    return out.select(*keys, "id", "race", "gender", "golden_score")


def centred_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score minus the mean score of the complete rows, aligned back to every row by id."""
    m = measurements(spark, base_dir)
    subset = cleaning.drop_incomplete(m, ["face_ratio", "eye_ratio", "mouth_nose_ratio", "golden_score"])
    mean = subset.agg(F.avg("golden_score")).first()[0]
    derived = subset.select("id", (F.col("golden_score") - F.lit(mean)).alias("row_score"))
    return cleaning.attach_results(m.select("id", "name"), derived)


def score_check(spark: SparkSession, base_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Recompute each row's score from its ratios and flag disagreement with the stored one."""
    m = measurements(spark, base_dir)
    score = golden_expr(F.col("face_ratio"), F.col("mouth_nose_ratio"))
    sc, st = F.col("score"), F.col("stored")
    close = F.abs(sc - st) <= F.lit(tolerance) * F.greatest(F.abs(sc), F.abs(st))
    return m.select("id", score.alias("score"), F.col("golden_score").alias("stored")).withColumn(
        "agrees", F.when(F.col("score").isNotNull() & F.col("stored").isNotNull(), close))


def size_free_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Face ratio and nose and mouth widths relative to face width."""
    out = features.relative_ratios(measurements(spark, base_dir))
    return out.select("id", "face_ratio", "nose_to_face_ratio", "mouth_to_face_ratio")


def imputed_ratios(spark: SparkSession, base_dir: str, strategy: str = "median") -> DataFrame:
    """Ratios with NULLs filled by the column median or mean."""
    m = measurements(spark, base_dir)
    cols = ["face_ratio", "mouth_nose_ratio", "eye_ratio"]
    fills = features.fill_values(m, cols, strategy)
    return features.impute_numeric(m, cols, fills).select("id", *cols)


def imputed_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race and gender with NULLs filled by the most frequent value."""
    m = measurements(spark, base_dir)
    fills = features.modes(m, ["race", "gender"])
    return features.impute_mode(m, ["race", "gender"], fills).select("id", "race", "gender")


def gender_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot indicators of the normalised gender levels."""
    m = measurements(spark, base_dir).withColumn("gender", normalize_category("gender"))
    return features.one_hot(m, "gender", m)


def score_codes(spark: SparkSession, base_dir: str, q: int = 3) -> DataFrame:
    """Right-closed quantile codes 0..q−1 of the score."""
    return binning.qcut_codes(measurements(spark, base_dir), "golden_score", q).select("id", "code")


def score_labels(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """The dashboard's quantile labels of the score."""
    rows = success_rows(measurements(spark, base_dir))
    return binning.quantile_labels(rows, "golden_score", bins).select("id", "bin", "label")


def score_quintile_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The notebook's left-closed quintile labels with their thresholds."""
    rows = success_rows(measurements(spark, base_dir))
    return binning.threshold_labels(rows).select("id", "label", "t20", "t40", "t60", "t80")


def score_label_indicators(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """One-vs-rest indicators of the five dashboard labels, classes sorted alphabetically."""
    rows = success_rows(measurements(spark, base_dir))
    labelled = binning.quantile_labels(rows, "golden_score", bins)
    classes = sorted(binning.DASHBOARD_LABELS[bins])
    return binning.label_binarize(labelled, "label", classes)


def person_bin(spark: SparkSession, base_dir: str, name: str | None = None, bins: int = 5) -> DataFrame:
    """Label of one person's first row after binning the whole cohort.

    Without a name, the person of the smallest-id eligible row is looked up.
    """
    rows = success_rows(measurements(spark, base_dir))
    labelled = binning.quantile_labels(rows, "golden_score", bins)
    if name is None:
        first = rows.orderBy("id").select("name").first()
        name = first["name"] if first else ""
    hit = labelled.where(F.col("name") == F.lit(name)).orderBy("id").select("label").limit(1).collect()
    label = hit[0]["label"] if hit else None
    message = f"{name} is in the '{label}' bin" if hit else f"No data found for {name}"
    return spark.createDataFrame([(name, label, message)], "name string, label string, message string")


def regression_split(spark: SparkSession, base_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Seeded hold-out split of the regression rows (here all measurement rows)."""
    m = measurements(spark, base_dir)
    return split_ops.train_test_split(m, fraction, seed).select("id", "split")


def tercile_split(spark: SparkSession, base_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Stratified split of the scored rows by score tercile."""
    rows = tercile_rows(measurements(spark, base_dir))
    return split_ops.stratified_split(rows, "class", fraction, seed).select("id", "class", "split")


def fold_numbers(spark: SparkSession, base_dir: str, stratified: bool = False, seed: int = 42) -> DataFrame:
    """Cross-validation folds of the training rows: 5 plain, or 4 stratified by tercile."""
    m = measurements(spark, base_dir)
    if stratified:
        rows = split_ops.stratified_split(tercile_rows(m), "class", 0.25, seed).where(F.col("split") == "train")
        return split_ops.cv_folds(rows, 4, seed, by=["class"]).select("id", "fold")
    rows = split_ops.train_test_split(regression_rows(m), 0.25, seed).where(F.col("split") == "train")
    return split_ops.cv_folds(rows, 5, seed).select("id", "fold")


def scaled_lengths(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Face lengths standardised with training-row statistics, for all regression rows."""
    rows = split_ops.train_test_split(regression_rows(measurements(spark, base_dir)), 0.25, seed)
    fit = features.fit_scaler(rows.where(F.col("split") == "train"), SIZE)
    out = features.standard_scale(rows, SIZE, fit, prefix="z_")
    return out.select("id", "split", *[f"z_{c}" for c in SIZE])


def exploration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notebook exploration in long form: level counts, race × gender counts,
    score histogram and quintile thresholds, as (section, level, sublevel, value)."""
    m = measurements(spark, base_dir)
    parts = []
    for col in ("race", "gender", "status"):
        vc = stats.value_counts(m, col)
        parts.append(vc.select(F.lit(f"{col}_count").alias("section"), F.col("value").alias("level"),
                               F.lit(None).cast("string").alias("sublevel"),
                               F.col("count").cast("double").alias("value")))
    gc = stats.grouped_counts(m, ["race", "gender"])
    parts.append(gc.select(F.lit("race_gender").alias("section"), F.col("race").alias("level"),
                           F.col("gender").alias("sublevel"), F.col("count").cast("double").alias("value")))
    hist = stats.histogram(m, "golden_score")
    parts.append(hist.select(F.lit("histogram").alias("section"), F.col("bin").cast("string").alias("level"),
                             F.lit(None).cast("string").alias("sublevel"), F.col("count").cast("double").alias("value")))
    t = binning.quintile_thresholds(success_rows(m))
    parts.append(spark.createDataFrame([("threshold", n, None, v) for n, v in zip(["t20", "t40", "t60", "t80"], t)],
                                       "section string, level string, sublevel string, value double"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of these jobs return; the tests compare the jobs with them.

RACE_GENDER_COUNTS_SQL = """
SELECT race, gender, count(*) AS count
FROM measurements WHERE race IS NOT NULL AND gender IS NOT NULL
GROUP BY race, gender
"""

RACE_COUNTS_SQL = """
SELECT race AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM measurements WHERE race IS NOT NULL GROUP BY race
"""

SCORE_MEAN_BY_GENDER_SQL = """
SELECT gender AS group_value, count(*) AS n, avg(golden_score) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(golden_score) / sqrt(count(*)) END AS se
FROM measurements WHERE gender IS NOT NULL AND golden_score IS NOT NULL GROUP BY gender
"""

COMPLETE_SIZE_ROWS_SQL = """
SELECT id, face_width, face_height, golden_score FROM measurements
WHERE face_width IS NOT NULL AND face_height IS NOT NULL AND golden_score IS NOT NULL
  AND NOT isnan(face_width) AND NOT isnan(face_height) AND NOT isnan(golden_score)
"""

SIZE_FEATURES_SQL = """
SELECT id, CAST(face_height AS DOUBLE) AS f1, CAST(face_width AS DOUBLE) AS f2,
       CAST(nose_width AS DOUBLE) AS f3, CAST(mouth_width AS DOUBLE) AS f4
FROM measurements
"""

MELTED_RATIOS_SQL = """
SELECT id, 'face_ratio' AS variable, face_ratio AS value FROM measurements
UNION ALL SELECT id, 'mouth_nose_ratio', mouth_nose_ratio FROM measurements
UNION ALL SELECT id, 'eye_ratio', eye_ratio FROM measurements
UNION ALL SELECT id, 'golden_score', golden_score FROM measurements
"""

FIRST_PAGE_SQL = """
SELECT id, filename, name, status, golden_score FROM measurements ORDER BY id LIMIT 10 OFFSET 0
"""

SIZE_FREE_RATIOS_SQL = """
SELECT id,
       CASE WHEN face_width <> 0 THEN face_height / face_width END AS face_ratio,
       CASE WHEN face_width <> 0 THEN nose_width / face_width END AS nose_to_face_ratio,
       CASE WHEN face_width <> 0 THEN mouth_width / face_width END AS mouth_to_face_ratio
FROM measurements
"""

SCORE_QUANTILES_SQL = """
SELECT 0.2::DOUBLE AS p, quantile_cont(golden_score, 0.2) AS value FROM measurements
UNION ALL SELECT 0.4, quantile_cont(golden_score, 0.4) FROM measurements
UNION ALL SELECT 0.5, quantile_cont(golden_score, 0.5) FROM measurements
UNION ALL SELECT 0.6, quantile_cont(golden_score, 0.6) FROM measurements
UNION ALL SELECT 0.8, quantile_cont(golden_score, 0.8) FROM measurements
"""

FIRST_ROW_PER_NAME_SQL = """
WITH first AS (SELECT min(id) AS id FROM measurements GROUP BY name)
SELECT m.name, m.id, m.race, m.gender, m.golden_score FROM measurements m JOIN first USING (id)
"""

RANKED_ROWS_SQL = """
SELECT id, golden_score, name,
       row_number() OVER (ORDER BY golden_score DESC NULLS LAST, name ASC NULLS LAST, id) AS position
FROM measurements
"""

NAME_LEVELS_SQL = """
SELECT value, row_number() OVER (ORDER BY value) AS rank
FROM (SELECT DISTINCT name AS value FROM measurements WHERE name IS NOT NULL)
"""

SCORE_CODES_SQL = """
WITH e AS (SELECT quantile_cont(golden_score, 1/3) AS e1, quantile_cont(golden_score, 2/3) AS e2
           FROM measurements)
SELECT id, CASE WHEN golden_score IS NOT NULL
                THEN CAST(golden_score > e1 AS INTEGER) + CAST(golden_score > e2 AS INTEGER) END AS code
FROM measurements, e
"""

REGRESSION_SPLIT_SQL = """
WITH o AS (SELECT id, row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS r,
                  count(*) OVER () AS n FROM measurements)
SELECT id, CASE WHEN r <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM o
"""
