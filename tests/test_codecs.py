"""Image decoding: exact round trips and every kind of bad input."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from imagelake.operators.codecs import (PNG_SIGNATURE, DecodeError, decode_image, encode_png,
                                        encode_ppm, looks_like_image, sniff_format)


def _raster(h, w, ch, seed=0):
    return np.random.default_rng(seed).integers(0, 256, size=(h, w, ch), dtype=np.uint8)


@pytest.mark.parametrize("filter_type", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("channels", [1, 3, 4])
def test_png_round_trip_every_filter_and_colour_type(filter_type, channels):
    px = _raster(7, 11, channels, seed=filter_type * 10 + channels)
    rgb, stored = decode_image(encode_png(px, filter_type))
    assert stored == channels
    if channels == 1:
        want = np.repeat(px, 3, axis=2)      # grey copied to three channels
    else:
        want = px[:, :, :3]                   # alpha dropped
    assert rgb.shape == (7, 11, 3)
    assert np.array_equal(rgb, want)


@settings(max_examples=25, deadline=None)
@given(h=st.integers(1, 9), w=st.integers(1, 9), ch=st.sampled_from([1, 3, 4]),
       f=st.integers(0, 4), seed=st.integers(0, 1000))
def test_png_round_trip_property(h, w, ch, f, seed):
    px = _raster(h, w, ch, seed)
    rgb, _ = decode_image(encode_png(px, f))
    want = np.repeat(px, 3, axis=2) if ch == 1 else px[:, :, :3]
    assert np.array_equal(rgb, want)


def test_ppm_round_trip_and_comment():
    px = _raster(5, 4, 3)
    assert np.array_equal(decode_image(encode_ppm(px))[0], px)
    with_comment = b"P6\n# a comment line\n4 5\n255\n" + px.tobytes()
    assert np.array_equal(decode_image(with_comment)[0], px)
    longer = encode_ppm(px) + b"trailing"
    assert np.array_equal(decode_image(longer)[0], px)


def _chunk(ctype, body):
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body))


def _png(ihdr, data, end=True):
    out = PNG_SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(data))
    return out + (_chunk(b"IEND", b"") if end else b"")


BAD = {
    "empty": b"",
    "html": b"<html><body>error</body></html>",
    "text": b"shoot notes\n",
    "junk": bytes(range(200)),
    "cut_png": encode_png(_raster(8, 8, 3))[:40],
    "png_no_iend": _png(struct.pack(">IIBBBBB", 2, 2, 8, 2, 0, 0, 0), b"\x00" * 14, end=False),
    "png_short_data": _png(struct.pack(">IIBBBBB", 2, 2, 8, 2, 0, 0, 0), b"\x00" * 10),
    "png_long_data": _png(struct.pack(">IIBBBBB", 2, 2, 8, 2, 0, 0, 0), b"\x00" * 20),
    "png_16_bit": _png(struct.pack(">IIBBBBB", 2, 2, 16, 2, 0, 0, 0), b"\x00" * 26),
    "png_palette": _png(struct.pack(">IIBBBBB", 2, 2, 8, 3, 0, 0, 0), b"\x00" * 6),
    "png_interlaced": _png(struct.pack(">IIBBBBB", 2, 2, 8, 2, 0, 0, 1), b"\x00" * 14),
    "ppm_cut": encode_ppm(_raster(4, 4, 3))[:30],
    "ppm_maxval": b"P6\n2 2\n65535\n" + b"\x00" * 24,
    "ppm_ascii": b"P3\n1 1\n255\n1 2 3\n",
}


@pytest.mark.parametrize("name", sorted(BAD))
def test_bad_bytes_raise(name):
    with pytest.raises(DecodeError):
        decode_image(BAD[name])


def test_bad_checksum_raises():
    good = bytearray(encode_png(_raster(3, 3, 3)))
    good[-20] ^= 0xFF                         # flip a byte inside the image data
    with pytest.raises(DecodeError):
        decode_image(bytes(good))


def test_format_sniffing():
    assert sniff_format(b"") == "empty"
    assert sniff_format(encode_png(_raster(2, 2, 3))) == "png"
    assert sniff_format(b"P6 1 1 255 abc") == "ppm"
    assert sniff_format(b"P6x") == "other"
    assert looks_like_image(BAD["cut_png"]) and looks_like_image(BAD["ppm_cut"])
    assert not looks_like_image(BAD["html"])
