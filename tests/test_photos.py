"""Photo folders: JPEGs written by the JVM, with broken files among them."""

from __future__ import annotations

import numpy as np
import pytest

from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.codecs import encode_png
from imagelake.operators.photos import decode_photos, embed_photo_folder, jpeg_fault, photo_fault, require_decoder


SIDE = 32


def jpeg(spark, colours: np.ndarray) -> bytes:
    """Squares of the given colours as a JPEG file, encoded by the JVM."""
    jvm = spark._jvm
    picture = jvm.java.awt.image.BufferedImage(SIDE * colours.shape[1], SIDE * colours.shape[0], 1)
    brush = picture.createGraphics()
    for y, row in enumerate(colours.tolist()):
        for x, colour in enumerate(row):
            brush.setColor(jvm.java.awt.Color(*colour))
            brush.fillRect(x * SIDE, y * SIDE, SIDE, SIDE)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(picture, "jpg", out)
    return bytes(out.toByteArray())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Photos made up for the test: squares of one colour each."""
    rng = np.random.default_rng(5)
    colours = rng.integers(0, 256, (4, 4, 3)).astype(np.uint8)
    rgb = np.repeat(np.repeat(colours, SIDE, axis=0), SIDE, axis=1)
    photo, root = jpeg(spark, colours), tmp_path_factory.mktemp("photos")
    files = {"a b#1.jpg": photo, "more/100%/é.jpg": photo + b"\0\0", "cut.jpg": photo[:-200], "png.jpg": encode_png(rgb),
             "grey.jpg": encode_png(rgb[:, :, 0]), "page.jpg": b"<html>not found</html>", "empty.jpg": b"", "_hidden.jpg": photo,
             ".tmp/x.jpg": photo, "other.JPG": photo, "half.jpg": encode_png(rgb)[:-20]}
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return rgb, photo, f"file:{root}"


def test_folder_to_table(spark, folder, tmp_path):
    rgb, _, root = folder
    saved = embed_photo_folder(spark, root, "photo_test.embeddings", published_root="file:/lake/p", schema_location=str(tmp_path / "db"))
    rows = {r.file_path.removeprefix("file:///lake/p/"): r for r in saved.collect()}
    assert set(rows) == {"a%20b%231.jpg", "more/100%25/é.jpg", "cut.jpg", "png.jpg", "grey.jpg", "page.jpg", "half.jpg"}
    assert len({r.id for r in rows.values()}) == len(rows)
    wanted = np.array(GridMeanEncoder().embed(rgb))
    for name in ("a%20b%231.jpg", "more/100%25/é.jpg"):
        assert np.abs(np.array(rows[name].clip_embeddings) - wanted).max() < 0.04  # colour is stored at half the size
    assert np.allclose(rows["png.jpg"].clip_embeddings, wanted)
    assert np.allclose(rows["grey.jpg"].clip_embeddings, np.repeat(wanted[::3], 3))
    assert all(rows[n].clip_embeddings is None for n in ("cut.jpg", "page.jpg", "half.jpg"))
    assert {r.file_path.rsplit("/")[-1] for r in spark.table("photo_test.embeddings_errors").collect()} == {"cut.jpg", "page.jpg", "half.jpg"}
    assert tuple(spark.table("photo_test.embeddings_counts").first()) == (7, 7, 7, 7)
    with pytest.raises(Exception, match="already exists"):
        embed_photo_folder(spark, root, "photo_test.embeddings")


def test_decoded_files(spark, folder):
    rgb, _, root = folder
    rows = {r.file_path.rsplit("/")[-1]: r for r in decode_photos(spark, root).collect()}
    assert set(rows) == {"a%20b%231.jpg", "é.jpg", "cut.jpg", "png.jpg", "grey.jpg", "half.jpg", "other.JPG"}
    assert rows["png.jpg"][1:] == ("png", 128, 128, 3, rgb[:, :, ::-1].tobytes(), 0)
    assert rows["grey.jpg"][1:] == ("png", 128, 128, 1, rgb[:, :, 0].tobytes(), 0)
    assert rows["cut.jpg"][1:] == ("jpeg", None, None, None, None, None) and rows["half.jpg"][1:] == ("png", None, None, None, None, None)
    found = np.frombuffer(rows["other.JPG"].data, np.uint8).reshape(128, 128, 3)[:, :, ::-1]
    assert np.abs(found.astype(int) - rgb).mean() < 4


def test_complete_files(folder):
    _, photo, _ = folder
    assert photo_fault(photo) is None and photo_fault(photo + b"more") is None
    preview = photo[:2] + b"\xff\xe1" + (len(photo) + 2).to_bytes(2, "big") + photo + photo[2:]
    assert jpeg_fault(preview) is None
    for size in range(3, len(photo) - 1, 7):
        assert jpeg_fault(photo[:size])
    assert jpeg_fault(preview[:len(photo) + 40])  # the preview is whole, the photo is not
    assert photo_fault(None) and photo_fault(b"") and photo_fault(b"\xff\xd8\xff\xd9")


def test_missing_decoder_fails(spark):
    require_decoder(spark)
    with pytest.raises(RuntimeError):
        require_decoder(spark, "no such format")
