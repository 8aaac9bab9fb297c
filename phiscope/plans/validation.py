"""Validation of exported measurement rows, and the table sinks.

Each row gets the first failing check as its reason; valid rows go to a clean
table and the rest, with their reason, to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.functions.measures import golden_score
from phiscope.functions.text import lower_text
from phiscope.session import work_path
from phiscope.sources import csv_io
from phiscope.sources.tables import MEASURES, MEASUREMENTS, MEASUREMENT_TEXT, measurements

STATUSES = ["Success", "No Face Detected", "Corrupt File"]
SCORE_TOLERANCE = 1e-9


def repeat_flags(df: DataFrame, key: str = "id") -> DataFrame:
    """(key, repeat): true when an equal row (in all other columns) has a smaller key.

    Equal rows are grouped by a SHA-256 digest of the row, and the digest's
    smallest key joins back; a group of copies of any size costs one partial
    aggregate row per task.
    """
    cols = [c for c in df.columns if c != key]
    digest = F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
    tagged = df.select(key, digest.alias("_d"))
    first = tagged.groupBy("_d").agg(F.min(key).alias("_first"))
    return tagged.join(first, "_d").select(key, (F.col(key) > F.col("_first")).alias("repeat"))


def validate(df: DataFrame) -> DataFrame:
    """(id, valid, reason) per row, reason being the first failing check or NULL."""
    any_measure = F.lit(False)
    for c in MEASURES:
        any_measure = any_measure | F.col(c).isNotNull()
    all_measures = F.lit(True)
    for c in MEASURES:
        all_measures = all_measures & F.col(c).isNotNull()
    score = golden_score(F.col("face_ratio"), F.col("mouth_nose_ratio"))
    mismatch = F.abs(score - F.col("golden_score")) > F.lit(SCORE_TOLERANCE) * F.greatest(
        F.abs(score), F.abs(F.col("golden_score")))
    named = (F.col("name") != "Unknown") & ~lower_text("filename").contains(lower_text("name"))
    flagged = df.join(repeat_flags(df), "id")
    reason = (F.when(~F.col("status").isin(STATUSES), "bad status")
              .when((F.col("status") != "Success") & any_measure, "measures on failure")
              .when((F.col("status") == "Success") & ~all_measures, "missing measure")
              .when(F.coalesce(mismatch, F.lit(False)), "score mismatch")
              .when(F.coalesce(named, F.lit(False)), "name not in file")
              .when(F.col("repeat"), "repeat"))
    return flagged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def measurements_validate(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Validate the table, write clean and quarantine tables, return (id, valid, reason)."""
    checked = validate(measurements(spark, base_dir)).checkpoint(eager=True)
    out = output or work_path(spark, "measurements_validated")
    cols = ["id"] + MEASUREMENT_TEXT + MEASURES
    checked.where("valid").select(*cols).write.mode("errorifexists").parquet(f"{out}/clean")
    checked.where(~F.col("valid")).select(*cols, "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked.select("id", "valid", "reason")


def csv_round_trip(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the measurement table as CSV and return what reads back."""
    path = csv_io.write_csv(measurements(spark, base_dir), output or work_path(spark, "measurements_csv"))
    return csv_io.read_csv(spark, path, MEASUREMENTS)


def records_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Each row as a JSON record keyed by id, also written as JSON lines."""
    records = csv_io.json_records(measurements(spark, base_dir)).checkpoint(eager=True)
    csv_io.write_json_lines(records, output or work_path(spark, "measurement_records"))
    return records
