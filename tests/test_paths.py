"""URI keys, folders, extensions and the scan rule, on a real folder too."""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from imagelake.functions.paths import extension, file_uri, folder_of, glob_to_regex
from imagelake.sources.files import list_images, scan_images, scan_listing

NAMES = ["file:/lake/a b.jpg", "file:/lake/x#1.jpg", "file:/lake/100% crop.jpg",
         "file:/lake/été/写真.jpg", "file:/lake/q?[x]{y}|z^`.jpg", 'file:/lake/"<>\\.jpg',
         "file:/lake/k=1/p.jpg"]


def test_uri_form_round_trips(spark):
    rows = spark.createDataFrame([(n,) for n in NAMES], "path string").select(
        "path", file_uri("path").alias("uri")).collect()
    for r in rows:
        assert r.uri.startswith("file:///")
        assert not re.search(r"[ #\"<>?\[\]\\^`{|}]", r.uri)
        assert "file:/" + unquote(r.uri[len("file:///"):]) == r.path
    by = {r.path: r.uri for r in rows}
    assert by["file:/lake/a b.jpg"] == "file:///lake/a%20b.jpg"
    assert by["file:/lake/100% crop.jpg"] == "file:///lake/100%25%20crop.jpg"
    assert by["file:/lake/été/写真.jpg"] == "file:///lake/été/写真.jpg"


def test_folder_and_extension(spark):
    rows = spark.createDataFrame(
        [("file:/a/b/c.JPG",), ("file:/a/.DS_Store",), ("file:/a/_SUCCESS",), ("file:/a/x.",),
         ("file:/a/n_notes.txt",), ("file:/a/b.tar.gz",)], "path string").select(
        folder_of("path").alias("f"), extension("path").alias("e")).collect()
    assert [r.f for r in rows] == ["file:/a/b"] + ["file:/a"] * 5
    assert [r.e for r in rows] == ["jpg", "", "", "", "txt", "gz"]


def test_glob_translation():
    assert re.match(glob_to_regex("*.jpg").replace("(?s)", ""), "a.jpg")
    assert not re.match(glob_to_regex("*.jpg").replace("(?s)", ""), "a.JPG")
    assert re.match(glob_to_regex("*.{jpg,png}").replace("(?s)", ""), "a.png")
    assert re.match(glob_to_regex("img?.jpg").replace("(?s)", ""), "img1.jpg")


def _write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("images"))
    made_up = {  # made-up files for the test; bytes need not be images
        "a.jpg": b"a", "sub/a.jpg": b"b", "k=1/p.jpg": b"c", "sp ace.jpg": b"d",
        "B.JPG": b"e", "c.jpeg": b"f", "_h.jpg": b"g", ".d.jpg": b"h", "empty.jpg": b"",
        "_tmp/x.jpg": b"i", ".thumbs/y.jpg": b"j", "notes.txt": b"k", "sub/deeper/z.jpg": b"l",
    }
    for rel, data in made_up.items():
        _write(root, rel, data)
    return root


def test_real_scan_equals_listing_rule(spark, folder):
    root = "file:" + folder + "/"
    scanned = scan_images(spark, root)
    got = sorted(r.path for r in scanned.collect())
    # The same rule applied to a listing of every file.
    everything = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    ruled = sorted(r.path for r in scan_listing(everything, root).collect())
    rel = sorted(p[len(root):] for p in got)
    assert rel == ["a.jpg", "k=1/p.jpg", "sp ace.jpg", "sub/a.jpg", "sub/deeper/z.jpg"]
    assert ruled == got
    assert "k" not in scanned.columns          # no partition column from k=1
    assert scanned.columns == ["path", "modificationTime", "length", "content"]


def test_input_file_name_equals_uri_key(spark, folder):
    root = "file:" + folder + "/"
    rows = (scan_images(spark, root).select(F.input_file_name().alias("fp"),
                                            file_uri("path").alias("uri")).collect())
    assert rows and all(r.fp == r.uri for r in rows)


def test_listing_reads_no_bytes(spark, folder):
    root = "file:" + folder + "/"
    df = list_images(spark, root)
    assert sorted(p[len(root):] for p in (r.path for r in df.collect())) == ["a.jpg", "sp ace.jpg"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_image_source_gives_rgb_like_the_bytes_decoder(spark, tmp_path):
    import numpy as np

    from imagelake.operators.codecs import decode_image, encode_png
    from imagelake.sources.files import read_images

    px = np.zeros((2, 3, 3), dtype=np.uint8)
    px[..., 0], px[..., 1], px[..., 2] = 10, 20, 30
    grey = np.arange(12, dtype=np.uint8).reshape(3, 4, 1) * 20
    (tmp_path / "rgb.jpg").write_bytes(encode_png(px))        # PNG bytes under a .jpg name
    (tmp_path / "grey.jpg").write_bytes(encode_png(grey))
    (tmp_path / "bad.jpg").write_bytes(b"made-up junk, not an image")
    rows = {r.path.rsplit("/", 1)[-1]: r for r in read_images(spark, "file:" + str(tmp_path)).collect()}
    for name in ("rgb.jpg", "grey.jpg"):
        want, stored = decode_image((tmp_path / name).read_bytes())
        assert rows[name].pixels == want.tobytes() and rows[name].channels == stored
    assert rows["bad.jpg"].pixels is None and rows["bad.jpg"].error
