"""Photo folders: a distributed listing of a folder tree and image sizes read from the files themselves.

Spark's own file source skips names that start with '_', which cameras use, and loads
whole files. Here tasks list folders and read only the header bytes that they need,
through Arrow's file systems (local or shared mounts, HDFS, S3, GCS).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from phiscope.session import ensure_checkpoint_dir
from phiscope.sources.images import image_size

#: Bytes fetched at once when a header is read.
BUFFER = 16 * 1024
_ENTRY = pa.schema({"path": pa.string(), "is_folder": pa.bool_(), "length": pa.int64(), "modified_us": pa.int64()})
_SIZE = pa.schema({"path": pa.string(), "format": pa.string(), "width": pa.int32(), "height": pa.int32()})


def _list_folders(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                yield pa.RecordBatch.from_pylist([
                    {"path": f"{folder}/{f.base_name}", "is_folder": f.type == fs.FileType.Directory, "length": f.size,
                     "modified_us": f.mtime_ns and f.mtime_ns // 1000}
                    for f in files.get_file_info(fs.FileSelector(base + folder))], _ENTRY)

    return run


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: path (from '/', relative to ``root``), modification_time and length.

    One job lists all folders of one depth, so no task or driver holds the whole tree.
    """
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while folders.limit(1).count():
        found = folders.repartition(parts, "path").mapInArrow(_list_folders(root), from_arrow_schema(_ENTRY))
        found = found.checkpoint(eager=True)
        levels.append(found.where("not is_folder").select(
            "path", F.timestamp_micros("modified_us").alias("modification_time"), "length"))
        folders = found.where("is_folder").select("path")
    return reduce(DataFrame.union, levels)


def read_sizes(photos: DataFrame, root: str) -> DataFrame:
    """The format, width and height of each photo ``path`` below ``root``; nulls if it is unreadable."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                with BufferedReader(files.open_input_file(base + path), BUFFER) as file:
                    rows.append(dict(zip(_SIZE.names, (path, *(image_size(file) or (None, None, None))))))
            yield pa.RecordBatch.from_pylist(rows, _SIZE)

    return photos.select("path").mapInArrow(run, from_arrow_schema(_SIZE))
