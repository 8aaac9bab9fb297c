"""The extraction job as a stream: one current measurement row per photo.

Photos and detector output arrive in any order and are merged in micro-batches.
A batch writes only what it brings: its photos, its detections, and new
measurement rows for the photos that either of them touches. Readers take each
photo's row from its latest batch, so nothing stored is ever rewritten. A batch
counts once its marker is written; a batch that broke off starts over in folders
of its own, and one that is repeated after its marker changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phiscope.plans import extraction
from phiscope.sources import images
from phiscope.sources.tables import EXTRACTED, IMAGE_FILES, LANDMARKS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, output: str) -> list[str]:
    """Folder names of the finished batches, in order."""
    fs, p = _fs(spark, f"{output}/_commits")
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def committed_batches(spark: SparkSession, output: str) -> list[int]:
    return [int(name.split("-")[0]) for name in _committed(spark, output)]


def _read(spark: SparkSession, output: str, table: str, parts: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{output}/{table}/{part}" for part in parts])


def measurement_table(spark: SparkSession, output: str) -> DataFrame:
    """The stream's current measurement table (empty before the first commit)."""
    parts = _committed(spark, output)
    if not parts:
        return spark.createDataFrame([], EXTRACTED)
    rows = _read(spark, output, "table", parts)
    row = F.struct(*[c for c in rows.columns if c != "batch"])
    return rows.groupBy("path").agg(F.max_by(row, "batch").alias("row")).select("row.*")


def _merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str, people: DataFrame) -> None:
    if batch_id in committed_batches(spark, output):
        return
    part = f"{batch_id:010d}-{uuid.uuid4().hex}"
    parts = [*_committed(spark, output), part]
    batch = batch.persist()
    images.image_file_scan(batch.where(F.col("_kind") == "photo").select(
        "path", "modification_time", "length", "head")).write.parquet(f"{output}/photos/{part}")
    extraction.latest_detection(batch.where(F.col("_kind") == "landmarks").select(
        "path", "detected_at", "width", "height", "landmarks")).write.parquet(f"{output}/detections/{part}")
    batch.unpersist()

    touched = _read(spark, output, "photos", [part]).select("path").unionByName(
        _read(spark, output, "detections", [part]).select("path")).distinct()
    photos = _read(spark, output, "photos", parts).join(touched, "path", "left_semi").dropDuplicates(["path"])
    detections = _read(spark, output, "detections", parts).join(touched, "path", "left_semi")
    latest = extraction.latest_measures(detections)
    fresh = extraction.measurement_rows_from_latest(photos, latest, people)
    fresh.withColumn("batch", F.lit(batch_id)).write.parquet(f"{output}/table/{part}")
    fs, p = _fs(spark, f"{output}/_commits/{part}")
    fs.create(p, False).close()


def start(spark: SparkSession, photos_dir: str, landmarks_dir: str, people: DataFrame, output: str,
          checkpoint: str, files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream over two folders of Parquet files.

    ``people`` is the cleaned, de-duplicated roster used for name matching. An
    output that was begun under another checkpoint is refused: a new checkpoint
    numbers its batches from 0 again, and they would pass for finished ones.
    """
    fs, metadata = _fs(spark, f"{checkpoint}/metadata")
    if committed_batches(spark, output) and not fs.exists(metadata):
        raise ValueError(f"{output} holds batches of another checkpoint than {checkpoint}")
    photo_stream = spark.readStream.schema(IMAGE_FILES).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(photos_dir)
    lm_stream = spark.readStream.schema(LANDMARKS).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(landmarks_dir)
    photo_rows = photo_stream.select(
        F.lit("photo").alias("_kind"), "path", "modification_time", "length", "head",
        F.lit(None).cast("timestamp").alias("detected_at"), F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("int").alias("height"), F.lit(None).cast(LANDMARKS["landmarks"].dataType).alias("landmarks"))
    lm_rows = lm_stream.select(
        F.lit("landmarks").alias("_kind"), "path", F.lit(None).cast("timestamp").alias("modification_time"),
        F.lit(None).cast("long").alias("length"), F.lit(None).cast("binary").alias("head"),
        "detected_at", "width", "height", "landmarks")
    people = people.checkpoint(eager=True)
    writer = photo_rows.unionByName(lm_rows).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, bid: _merge_batch(spark, df, bid, output, people))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
