"""Extraction jobs: photo listing, roster cleaning, name matching, landmark
measures and the per-photo measurement table.

The measurement table has one row per listed photo (keyed by path): the
matched person, a status ('Success', 'No Face Detected' or 'Corrupt File')
and, for successful photos, four pixel lengths, three ratios and the
golden-ratio score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.functions import measures as M
from phiscope.functions.text import stem_lower
from phiscope.operators import cleaning, linkage
from phiscope.session import work_path
from phiscope.sources import csv_io, images, photo_folder
from phiscope.sources.tables import image_files, landmarks, roster

#: Failure reasons in the order they are checked.
REASONS = ["unreadable", "no face", "missing points", "zero eye width", "zero nose width"]


def photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed photos: accepted extensions, hidden files skipped."""
    return images.image_file_scan(image_files(spark, base_dir))


def points_present(lm: Column) -> Column:
    """Every landmark the measures read has both coordinates."""
    cond = F.lit(True)
    for i in M.USED_POINTS:
        p = M.point(lm, i)
        cond = cond & p.isNotNull() & p["x"].isNotNull() & p["y"].isNotNull()
    return cond


def detection_measures(lm_rows: DataFrame) -> DataFrame:
    """Per detector run: the six lengths and the failure reason it implies (NULL if fine)."""
    lengths = M.landmark_lengths()
    lm = F.col("landmarks")
    reason = (F.when(lm.isNull(), "no face")
              .when(F.size(lm) < M.MIN_POINTS, "missing points")
              .when(~points_present(lm), "missing points")
              .when(F.col("eye_width") == 0, "zero eye width")
              .when(F.col("nose_width") == 0, "zero nose width"))
    with_lengths = lm_rows.select("path", "detected_at", *[v.alias(k) for k, v in lengths.items()], "landmarks")
    return with_lengths.withColumn("reason", reason).drop("landmarks")


def latest_detection(lm_rows: DataFrame) -> DataFrame:
    """Each photo's most recent detector run, reduced to its measures before the shuffle."""
    return latest_measures(detection_measures(lm_rows))


def latest_measures(measures: DataFrame) -> DataFrame:
    """The most recent of each photo's detector runs that are already reduced to measures."""
    cols = [c for c in measures.columns if c != "path"]
    latest = measures.groupBy("path").agg(F.max_by(F.struct(*cols), F.col("detected_at")).alias("_d"))
    return latest.select("path", "_d.*")


def status_table(photo_rows: DataFrame, lm_rows: DataFrame) -> DataFrame:
    """Photos with their latest detection's measures, status and reason."""
    return status_from_latest(photo_rows, latest_detection(lm_rows))


def status_from_latest(photo_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """As :func:`status_table`, from a table of each photo's latest detection measures."""
    joined = photo_rows.join(latest, "path", "left")
    reason = F.when(F.col("detected_at").isNull(), "unreadable").otherwise(F.col("reason"))
    status = (F.when(F.col("detected_at").isNull(), "Corrupt File")
              .when(F.col("reason").isNotNull(), "No Face Detected").otherwise("Success"))
    return joined.withColumn("reason", reason).withColumn("status", status)


def extraction_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome per listed photo with the first failing check as reason."""
    return status_table(photos(spark, base_dir), landmarks(spark, base_dir)).select("path", "status", "reason")


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Photos per site folder and status, with each status's share of the site."""
    st = status_table(photos(spark, base_dir), landmarks(spark, base_dir))
    site = F.regexp_extract("path", r"^/mnt/cohort/([^/]+)", 1)
    counts = st.groupBy(site.alias("site"), "status").agg(F.count(F.lit(1)).alias("photos"))
    totals = counts.groupBy("site").agg(F.sum("photos").alias("_t"))
    return counts.join(totals, "site").select("site", "status", "photos", (F.col("photos") / F.col("_t")).alias("share"))


def landmark_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixel lengths per distinct detector run (rows written twice count once)."""
    lengths = [v.alias(k) for k, v in M.landmark_lengths().items()]
    return landmarks(spark, base_dir).select("path", "detected_at", *lengths).dropDuplicates(["path", "detected_at"])


def proportion_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratios and golden-ratio score per distinct detector run, with zero guards."""
    d = landmark_distances(spark, base_dir)
    cols = M.proportion_columns(*[F.col(c) for c in ["face_height", "face_width", "pupil_dist",
                                                       "eye_width", "nose_width", "mouth_width"]])
    return d.select("path", "detected_at", *[v.alias(k) for k, v in cols.items()])


def cleaned_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with usable names, trimmed and with defaults filled."""
    return cleaning.roster_clean(roster(spark, base_dir))


def people(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per cleaned name: first position, latest details."""
    return cleaning.dedup_keep_last(cleaned_roster(spark, base_dir))


def matched_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first roster person whose lower-cased name occurs in each photo's stem."""
    ph = photos(spark, base_dir).withColumn("stem_lower", stem_lower("filename"))
    return linkage.name_containment_join(ph, people(spark, base_dir)).drop("roster_ord")


def measurement_rows(photo_rows: DataFrame, lm_rows: DataFrame, people_rows: DataFrame) -> DataFrame:
    """The measurement table: person, status and (for successful photos) measures."""
    return measurement_rows_from_latest(photo_rows, latest_detection(lm_rows), people_rows)


def measurement_rows_from_latest(photo_rows: DataFrame, latest: DataFrame, people_rows: DataFrame) -> DataFrame:
    """As :func:`measurement_rows`, from each photo's latest detection measures."""
    return linked_measures(photo_rows, status_from_latest(photo_rows, latest), people_rows).drop("roster_ord")


def linked_measures(photo_rows: DataFrame, statuses: DataFrame, people_rows: DataFrame) -> DataFrame:
    """Photos with a status, their person (``roster_ord`` is null for nobody) and, if successful, their measures."""
    named = linkage.name_containment_join(photo_rows.withColumn("stem_lower", stem_lower("filename")), people_rows)
    ok = F.col("status") == "Success"
    ratios = M.proportion_columns(*[F.col(c) for c in ["face_height", "face_width", "pupil_dist",
                                                         "eye_width", "nose_width", "mouth_width"]])
    values = {
        "golden_score": ratios["golden_score"], "face_ratio": ratios["face_ratio"],
        "mouth_nose_ratio": ratios["mouth_nose_ratio"], "eye_ratio": ratios["eye_ratio"],
        "face_height": F.col("face_height"), "face_width": F.col("face_width"),
        "nose_width": F.col("nose_width"), "mouth_width": F.col("mouth_width"),
    }
    return statuses.join(named, "path").select(
        "path", "filename", "name", "email", "race", "gender", "status",
        *[F.when(ok, v).alias(k) for k, v in values.items()], "roster_ord")


def build_measurements(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Extraction job: list photos, match people, measure, and write the table as CSV.

    The table is checkpointed once, written under ``output`` (a fresh folder
    under the checkpoint folder by default) and returned.
    """
    people_rows = people(spark, base_dir)
    table = measurement_rows(photos(spark, base_dir), landmarks(spark, base_dir), people_rows)
    table = table.checkpoint(eager=True)
    csv_io.write_csv(table, output or work_path(spark, "measurements_csv"))
    return table


def measure_folder(spark: SparkSession, root: str, people_rows: DataFrame, lm_rows: DataFrame) -> DataFrame:
    """The extraction job on the photo folder tree under ``root``, with each photo's size from its own bytes.

    A file without a readable image header is a 'Corrupt File' even if the detector saw
    it; a readable one that the detector never saw has 'No Face Detected'.
    """
    found = images.image_file_scan(photo_folder.list_tree(spark, root))
    sized = found.join(photo_folder.read_sizes(found, root), "path").checkpoint(eager=True)
    statuses = status_table(sized, lm_rows).withColumn(
        "status", F.when(F.col("format").isNull(), "Corrupt File")
        .when(F.col("detected_at").isNull(), "No Face Detected").otherwise(F.col("status")))
    measured = linked_measures(sized, statuses, people_rows).drop("filename", "roster_ord")
    return sized.drop("modification_time").join(measured, "path")


def photo_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return photos(spark, base_dir)


def photo_path_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return images.path_parts(image_files(spark, base_dir))


def photo_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve per-extension listings combined without repeats."""
    return images.union_listings(images.extension_listings(image_files(spark, base_dir)))


def photo_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    return images.image_probe(image_files(spark, base_dir))


# Reference SQL (DuckDB dialect) of the listing filters.
_PHOTO_FILTER = r"""
regexp_extract(path, '[^/]*$') NOT LIKE '.%'
AND regexp_matches(regexp_extract(path, '[^/]*$'), '\.(jpg|jpeg|png|bmp|tiff|webp|JPG|JPEG|PNG|BMP|TIFF|WEBP)$')
"""

PHOTO_SCAN_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS filename, modification_time, length
FROM image_files WHERE {_PHOTO_FILTER}
"""

PHOTO_UNION_SQL = r"""
SELECT DISTINCT path FROM image_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '\.(jpg|jpeg|png|bmp|tiff|webp|JPG|JPEG|PNG|BMP|TIFF|WEBP)$')
"""
