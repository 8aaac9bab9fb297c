"""Listing and reading of photo folders. All files are made up for the test: headers without pixels."""

import struct
from io import BytesIO

import pytest

from phiscope.sources import images, photo_folder


def segment(marker, body):
    return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body


FRAME = segment(0xC2, b"\x08" + struct.pack(">HH", 30, 40) + b"\x03")
THUMBNAIL = b"\xff\xd8" + segment(0xC0, b"\x08" + struct.pack(">HH", 3, 4))
JPEG = b"\xff\xd8" + segment(0xE1, THUMBNAIL + bytes(60_000)) + segment(0xE2, bytes(500)) * 40 + FRAME


def tiff(order, mark):
    entries = [(256, 3, 1, struct.pack(order + "HH", 40, 0)), (257, 4, 1, struct.pack(order + "I", 30))]
    directory = struct.pack(order + "H", 2) + b"".join(struct.pack(order + "HHI", *e[:3]) + e[3] for e in entries)
    return mark + struct.pack(order + "I", 1000) + bytes(992) + directory


@pytest.mark.parametrize("content, found", [
    (b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + struct.pack(">II", 40, 30), ("png", 40, 30)),
    (JPEG, ("jpeg", 40, 30)),
    (JPEG[:-4], None),
    (b"\xff\xd8" + bytes(100), None),
    (b"BM" + bytes(16) + struct.pack("<ii", 40, -30), ("bmp", 40, 30)),
    (tiff("<", b"II*\0"), ("tiff", 40, 30)),
    (tiff(">", b"MM\0*"), ("tiff", 40, 30)),
    (tiff(">", b"MM\0*")[:-20], None),
    (b"RIFF\0\0\0\0WEBPVP8 " + bytes(10) + struct.pack("<HH", 40 | 0x4000, 30), ("webp", 40, 30)),
    (b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + struct.pack(">II", 0, 30), None),
    (b"", None), (b"text", None),
])
def test_sizes_of_headers(content, found):
    assert photo_folder.image_size(BytesIO(content)) == found


def test_tree_is_listed_at_every_depth(spark, tmp_path):
    files = {"/a b/c/_MG_1.JPG": JPEG, "/a b/é%20.png": b"", "/.hidden/x.bmp": b"BM", "/top.txt": b"text"}
    for path, content in files.items():
        (tmp_path / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path[1:]).write_bytes(content)
    (tmp_path / "empty").mkdir()
    for root in (str(tmp_path), f"file://{tmp_path}"):
        listed = photo_folder.list_tree(spark, root)
        assert {r.path: r.length for r in listed.collect()} == {p: len(c) for p, c in files.items()}
    sizes = {r.path: r[1:] for r in photo_folder.read_sizes(listed, root).collect()}
    assert sizes.pop("/a b/c/_MG_1.JPG") == ("jpeg", 40, 30)
    assert set(sizes.values()) == {(None, None, None)}


def test_sides_beyond_an_int_make_a_file_unreadable(spark):
    entries = struct.pack("<HHHII", 9, 256, 4, 1, 40) + struct.pack("<HHII", 257, 4, 1, 30)
    heads = {"/huge.png": b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + struct.pack(">II", 2**32 - 1, 30),
             "/huge.bmp": b"BM" + bytes(16) + struct.pack("<iI", 40, 2**31),
             "/far.tiff": b"II*\0" + struct.pack("<I", 2**32 - 1), "/none.jpg": None,
             "/cut.tiff": b"II*\0" + struct.pack("<I", 8) + entries}
    listing = spark.createDataFrame(list(heads.items()), "path string, head binary")
    found = {r.path: r[1:] for r in images.image_probe(listing).collect()}
    assert found.pop("/cut.tiff") == ("tiff", 40, 30, True)
    assert len(found) == 4 and set(found.values()) == {(None, None, None, False)}
