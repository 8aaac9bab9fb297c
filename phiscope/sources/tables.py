"""Schemas of the cohort tables and their readers.

Tables are read with explicit schemas, so a drifted file fails loudly instead
of silently changing types. NaN in a measure column is turned into NULL when
the measurement table is loaded, because Spark aggregates do not skip NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROSTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("completion_time", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("headshot_url", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("gender", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("head", T.BinaryType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

LANDMARKS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("landmarks", T.ArrayType(POINT)),
])

#: The eight measure columns of the measurement table, in table order.
MEASURES = ["golden_score", "face_ratio", "mouth_nose_ratio", "eye_ratio",
            "face_height", "face_width", "nose_width", "mouth_width"]

#: The text columns of the measurement table after id, in table order.
MEASUREMENT_TEXT = ["filename", "name", "email", "race", "gender", "status"]

MEASUREMENTS = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MEASUREMENT_TEXT]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)

#: The extraction job's output: one row per photo, keyed by path.
EXTRACTED = T.StructType(
    [T.StructField("path", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in MEASUREMENT_TEXT]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)

SCHEMAS = {
    "roster": ROSTER,
    "image_files": IMAGE_FILES,
    "landmarks": LANDMARKS,
    "measurements": MEASUREMENTS,
}

#: Named feature sets of the analysis jobs.
SIZE = ["face_height", "face_width", "nose_width", "mouth_width"]
RATIOS = ["face_ratio", "mouth_nose_ratio", "eye_ratio", "golden_score"]
CLUSTER_RATIOS = ["face_ratio", "eye_ratio", "mouth_nose_ratio"]
FEATURE_SETS = {"Size": SIZE, "Ratios": RATIOS}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one cohort table from ``<base_dir>/<name>.parquet`` with its schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    if name == "measurements":
        df = df.select(
            *[c for c in ["id"] + MEASUREMENT_TEXT],
            *[F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
              for c in MEASURES],
        )
    return df


def measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "measurements")


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "roster")


def image_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "image_files")


def landmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landmarks")
