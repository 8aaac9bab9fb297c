"""Photo listings: extension filtering, path parts and header-byte probing.

A listing has ``path``, ``modification_time``, ``length`` and ``head`` (the
first bytes of the file). The probe reads image sizes from these bytes, so no
codec runs per file. ``photo_folder`` lists real folders and reads sizes that
lie further in.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import reduce
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from phiscope.functions.text import base_name, extension, stem_lower

#: Accepted photo extensions; each is accepted in all-lower or all-upper case.
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "bmp", "tiff", "webp"]

def _extension_pattern(exts) -> str:
    alts = [e for e in exts] + [e.upper() for e in exts]
    return r"(?s)\.(" + "|".join(alts) + r")\z"


def is_photo_name(filename: Column, exts=IMAGE_EXTENSIONS) -> Column:
    """Not hidden, and ending in an accepted extension written all lower or all upper case."""
    return ~filename.startswith(".") & filename.rlike(_extension_pattern(exts))


def image_file_scan(listing: DataFrame) -> DataFrame:
    """Photos of a listing: path, base name, modification time and length."""
    named = listing.withColumn("filename", base_name("path"))
    return named.where(is_photo_name(F.col("filename"))).select(
        "path", "filename", "modification_time", "length")


def path_parts(listing: DataFrame) -> DataFrame:
    """Base name, lower-cased stem (last extension dropped) and extension of each path."""
    fn = base_name("path")
    return listing.select("path", fn.alias("filename"), stem_lower(fn).alias("stem_lower"),
                          extension(fn).alias("extension"))


def extension_listings(listing: DataFrame, exts=IMAGE_EXTENSIONS) -> list[DataFrame]:
    """One listing of paths per accepted extension spelling (lower and upper case)."""
    fn = base_name("path")
    out = []
    for e in exts:
        for spelled in (e, e.upper()):
            out.append(listing.where(fn.endswith("." + spelled)).select("path"))
    return out


def union_listings(listings: list[DataFrame]) -> DataFrame:
    """Union of per-extension listings with each path once."""
    return reduce(DataFrame.unionByName, listings).distinct()


# ---------------------------------------------------------------------------
# Header probing

#: JPEG start-of-frame markers that carry the image size.
SOF_MARKERS = [0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF]
_PROBED = pa.schema({"path": pa.string(), "format": pa.string(), "width": pa.int32(), "height": pa.int32(),
                     "readable": pa.bool_()})


def image_size(file: BinaryIO) -> tuple[str, int, int] | None:
    """Format, width and height from a file's headers, however far in they lie; None if it is no readable image."""
    def read(at: int, layout: str) -> tuple:
        file.seek(at)
        return struct.unpack(layout, file.read(struct.calcsize(layout)))

    try:
        file.seek(0)
        start = file.read(16)
        if start.startswith(b"\x89PNG\r\n\x1a\n") and start[12:] == b"IHDR":
            found = "png", *read(16, ">II")
        elif start.startswith(b"\xff\xd8"):
            found = "jpeg", *_jpeg_size(read)
        elif start.startswith(b"BM"):
            width, height = read(18, "<ii")
            found = "bmp", width, abs(height)
        elif start.startswith((b"II*\0", b"MM\0*")):
            found = "tiff", *_tiff_size(read, "<" if start[:1] == b"I" else ">")
        elif start.startswith(b"RIFF") and start[8:] == b"WEBPVP8 ":
            found = "webp", *(side & 0x3FFF for side in read(26, "<HH"))
        else:
            return None
    except struct.error:  # the file ends before its size
        return None
    return found if 0 < min(found[1:]) and max(found[1:]) < 2**31 else None  # no side is beyond an int


def _jpeg_size(read) -> tuple[int, int]:
    at = 2
    while True:
        lead, marker, length = read(at, ">BBH")
        if lead != 0xFF:
            return 0, 0
        if marker in SOF_MARKERS:
            height, width = read(at + 5, ">HH")
            return width, height
        at += 2 + length


def _tiff_size(read, order: str) -> tuple[int, int]:
    (directory,) = read(4, order + "I")
    (entries,) = read(directory, order + "H")
    sides = {}
    for at in range(directory + 2, directory + 2 + 12 * entries, 12):
        tag, kind = read(at, order + "HH")
        if tag in (256, 257) and kind in (3, 4):
            sides.setdefault(tag, read(at + 8, order + {3: "H", 4: "I"}[kind])[0])
        if len(sides) == 2:
            break  # later entries may lie beyond the bytes at hand
    return sides.get(256, 0), sides.get(257, 0)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [image_size(BytesIO(head.as_py() or b"")) for head in batch.column("head")]
        sides = zip(*[size or (None, None, None) for size in sizes]) if sizes else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), *[pa.array(side, kind) for side, kind in zip(sides, _PROBED.types[1:4])],
             pa.array([size is not None for size in sizes], pa.bool_())], _PROBED.names)


def image_probe(listing: DataFrame) -> DataFrame:
    """Per file: detected format, width and height from the header, and readability.

    A file is readable when a format is recognised, every needed field lies
    inside the head, and both sizes are positive; otherwise the format and
    sizes are NULL. Bad files stay as rows.
    """
    return listing.select("path", "head").mapInArrow(_probe, from_arrow_schema(_PROBED))
