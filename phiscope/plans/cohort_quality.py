"""Jobs on the state of a cohort: coverage of the roster, placement of new photos, repeatability of the measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.operators.binning import DASHBOARD_LABELS, inner_edges, label_of, right_closed_code
from phiscope.operators.ordering import running_totals
from phiscope.operators.stats import repeatability
from phiscope.plans import extraction
from phiscope.plans.cohorts import success_rows
from phiscope.sources.tables import MEASUREMENT_TEXT, MEASURES, landmarks, measurements

#: The proportions that should depend on the person and not on the photo.
PROPORTIONS = ["golden_score", "face_ratio", "mouth_nose_ratio", "eye_ratio"]


def _linked_photos(spark: SparkSession, base_dir: str, people: DataFrame) -> DataFrame:
    photos = extraction.photos(spark, base_dir)
    return extraction.linked_measures(photos, extraction.status_table(photos, landmarks(spark, base_dir)), people)


def roster_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Photos and measured photos of each roster person, to see who still needs a usable photo.

    A last row without a name gives the same numbers for the photos that match nobody.
    """
    people = extraction.people(spark, base_dir)
    counts = _linked_photos(spark, base_dir, people).groupBy("roster_ord").agg(
        F.count(F.lit(1)).alias("photos"), F.count_if(F.col("status") == "Success").alias("measured"),
        F.avg("golden_score").alias("mean_score")).checkpoint(eager=True)
    state = (F.when(F.col("photos") == 0, "no photo").when(F.col("measured") == 0, "not measured")
             .otherwise("measured"))
    covered = people.join(counts, "roster_ord", "left").fillna(0, ["photos", "measured"]).select(
        "name", "email", "photos", "measured", "mean_score", state.alias("state"))
    # At most one row has no person; the aggregate gives a row even without it.
    nobody = counts.where("roster_ord is null").agg(
        F.sum("photos").alias("photos"), F.sum("measured").alias("measured"), F.max("mean_score").alias("mean_score"))
    missing = F.lit(None).cast("string")
    return covered.unionByName(nobody.fillna(0, ["photos", "measured"]).select(
        missing.alias("name"), missing.alias("email"), "*", F.lit("unmatched").alias("state")))


def share_below(values: DataFrame, cohort: DataFrame, column: str) -> DataFrame:
    """For each distinct value of ``column`` in ``values``, the share of ``cohort`` rows with a smaller one.

    Both tables are reduced to distinct values first; running totals over all of them
    then give every count at once. With an empty cohort the share is null.
    """
    both = cohort.select(column, F.lit(1).alias("known")).unionByName(values.select(column, F.lit(0).alias("known")))
    counts = both.groupBy(column).agg(F.sum("known").alias("known"), F.min("known").alias("asked"))
    size = cohort.count()
    below = running_totals(counts, [], column, ["known"], descending=False)
    share = F.when(F.lit(size > 0), (F.col("cum_known") - F.col("known")) / F.lit(max(size, 1)))
    return below.where("asked = 0").select(column, share.alias("share_below"))


def photo_placement(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """Place every measured photo in the exported cohort: its score label and the share of the cohort below it.

    The cohort alone sets the edges of the labels, so new photos never move each other.
    """
    cohort = success_rows(measurements(spark, base_dir)).select("golden_score")
    photos = _linked_photos(spark, base_dir, extraction.people(spark, base_dir))
    photos = photos.where("golden_score is not null").select("path", "name", "golden_score").checkpoint(eager=True)
    edges = inner_edges(cohort, "golden_score", bins)
    label = F.lit(None).cast("string") if edges is None else label_of(
        right_closed_code(F.col("golden_score"), edges), DASHBOARD_LABELS[bins])
    return photos.join(share_below(photos, cohort, "golden_score"), "golden_score").select(
        "path", "name", "golden_score", label.alias("label"), "share_below")


def measurement_repeatability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each proportion tells people apart: variance between people against variance between their photos.

    Re-exported rows count once; photos without a known person are left out.
    """
    rows = measurements(spark, base_dir).where("status = 'Success' and name <> 'Unknown'")
    return repeatability(rows.select(*MEASUREMENT_TEXT, *MEASURES).distinct(), "name", PROPORTIONS)
