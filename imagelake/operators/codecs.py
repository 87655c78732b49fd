"""Per-image decoding helpers (run inside Arrow-batched UDFs).

Supported without any imaging library:

- PNG, 8-bit, non-interlaced, colour type grey (0), RGB (2) or RGBA (6); the
  file must be complete: valid chunk checksums, an IHDR first, image data that
  inflates to exactly the needed size, and an IEND chunk.
- Binary PPM ``P6`` with maxval 255 and at least 3·width·height pixel bytes.

The format is decided by the bytes, never by the file name.  Pillow, when
installed, is used for anything else (for example JPEG).  A decoded image is an
``(height, width, 3)`` uint8 RGB array; grey is copied to all three channels and
alpha is dropped.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

_PNG_CHANNELS = {0: 1, 2: 3, 6: 4}


class DecodeError(ValueError):
    """The bytes are not a complete image in a supported format."""


def sniff_format(data: bytes | None) -> str:
    """'empty', 'png', 'ppm' or 'other', from the leading bytes."""
    if not data:
        return "empty"
    if data[:8] == PNG_SIGNATURE:
        return "png"
    if data[:2] == b"P6" and len(data) > 2 and data[2:3].isspace():
        return "ppm"
    return "other"


def looks_like_image(data: bytes | None) -> bool:
    """Starts like a PNG or a PPM (used to tell cut-short images from junk)."""
    return bool(data) and (data[:8] == PNG_SIGNATURE or data[:2] == b"P6")


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    buf = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    for y in range(height):
        ftype = int(buf[y, 0])
        line = buf[y, 1:]
        if ftype == 0:
            cur = line.copy()
        elif ftype == 1:
            cur = (np.cumsum(line.reshape(width, bpp).astype(np.int64), axis=0) % 256
                   ).astype(np.uint8).reshape(stride)
        elif ftype == 2:
            cur = (line.astype(np.uint16) + prior).astype(np.uint8)
        elif ftype in (3, 4):
            cur_l = line.tolist()
            up = prior.tolist()
            for i in range(stride):
                left = cur_l[i - bpp] if i >= bpp else 0
                if ftype == 3:
                    cur_l[i] = (cur_l[i] + ((left + up[i]) >> 1)) & 0xFF
                else:
                    ul = up[i - bpp] if i >= bpp else 0
                    cur_l[i] = (cur_l[i] + _paeth(left, up[i], ul)) & 0xFF
            cur = np.asarray(cur_l, dtype=np.uint8)
        else:
            raise DecodeError(f"PNG row {y} has unknown filter type {ftype}")
        out[y] = cur
        prior = cur
    return out


def decode_png(data: bytes) -> tuple[np.ndarray, int]:
    """Decode a complete 8-bit PNG; returns (RGB array, stored channels)."""
    if data[:8] != PNG_SIGNATURE:
        raise DecodeError("not a PNG")
    pos, n = 8, len(data)
    header = None
    idat = []
    ended = False
    while pos < n:
        if pos + 8 > n:
            raise DecodeError("PNG chunk header cut short")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length + 4
        if end > n:
            raise DecodeError(f"PNG chunk {ctype!r} cut short")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise DecodeError(f"PNG chunk {ctype!r} has a bad checksum")
        if header is None and ctype != b"IHDR":
            raise DecodeError("PNG does not start with IHDR")
        if ctype == b"IHDR":
            if length != 13:
                raise DecodeError("PNG IHDR has the wrong size")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos = end
    if header is None:
        raise DecodeError("PNG has no IHDR")
    if not ended:
        raise DecodeError("PNG has no IEND chunk")
    width, height, depth, colour, compression, filtering, interlace = header
    if width == 0 or height == 0:
        raise DecodeError("PNG has an empty raster")
    if depth != 8:
        raise DecodeError(f"PNG bit depth {depth} is not supported")
    if colour not in _PNG_CHANNELS:
        raise DecodeError(f"PNG colour type {colour} is not supported")
    if compression != 0 or filtering != 0:
        raise DecodeError("PNG uses an unknown compression or filter method")
    if interlace != 0:
        raise DecodeError("interlaced PNG is not supported")
    channels = _PNG_CHANNELS[colour]
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(f"PNG image data does not inflate: {exc}") from None
    need = height * (width * channels + 1)
    if len(raw) != need:
        raise DecodeError(f"PNG image data inflates to {len(raw)} bytes, expected {need}")
    pixels = _unfilter(raw, height, width, channels).reshape(height, width, channels)
    if channels == 1:
        rgb = np.repeat(pixels, 3, axis=2)
    else:
        rgb = pixels[:, :, :3]
    return np.ascontiguousarray(rgb), channels


def _ppm_tokens(data: bytes, count: int) -> tuple[list[int], int]:
    """Read ``count`` header integers after the magic; returns them and the
    offset just past the single white-space byte that ends the header."""
    pos, n = 2, len(data)
    values = []
    while len(values) < count:
        while pos < n and (data[pos:pos + 1].isspace() or data[pos:pos + 1] == b"#"):
            if data[pos:pos + 1] == b"#":
                while pos < n and data[pos:pos + 1] not in (b"\n", b"\r"):
                    pos += 1
            else:
                pos += 1
        start = pos
        while pos < n and data[pos:pos + 1].isdigit():
            pos += 1
        if start == pos:
            raise DecodeError("PPM header is malformed")
        values.append(int(data[start:pos]))
    if pos >= n or not data[pos:pos + 1].isspace():
        raise DecodeError("PPM header is cut short")
    return values, pos + 1


def decode_ppm(data: bytes) -> np.ndarray:
    if data[:2] != b"P6" or not data[2:3].isspace():
        raise DecodeError("not a binary PPM")
    (width, height, maxval), offset = _ppm_tokens(data, 3)
    if maxval != 255:
        raise DecodeError(f"PPM maxval {maxval} is not supported")
    if width == 0 or height == 0:
        raise DecodeError("PPM has an empty raster")
    need = 3 * width * height
    if len(data) - offset < need:
        raise DecodeError(f"PPM has {len(data) - offset} pixel bytes, expected {need}")
    pixels = np.frombuffer(data, dtype=np.uint8, count=need, offset=offset)
    return pixels.reshape(height, width, 3).copy()


def decode_image(data: bytes | None) -> tuple[np.ndarray, int]:
    """Decode bytes to (RGB uint8 array, stored channels) or raise DecodeError."""
    if data is None or len(data) == 0:
        raise DecodeError("empty input")
    data = bytes(data)
    kind = sniff_format(data)
    if kind == "png":
        return decode_png(data)
    if data[:2] == b"P6":
        return decode_ppm(data), 3
    return _decode_with_pillow(data)


def _decode_with_pillow(data: bytes) -> tuple[np.ndarray, int]:
    try:
        from PIL import Image  # optional dependency
    except ImportError:
        raise DecodeError("unsupported image format") from None
    import io
    try:
        img = Image.open(io.BytesIO(data))
        channels = len(img.getbands())
        return np.asarray(img.convert("RGB"), dtype=np.uint8), channels
    except Exception as exc:  # Pillow raises many exception types
        raise DecodeError(f"not a decodable image: {exc}") from None


# --- encoders, used to write fixtures and exports -------------------------

def _png_chunk(ctype: bytes, body: bytes) -> bytes:
    return (struct.pack(">I", len(body)) + ctype + body
            + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF))


def encode_png(pixels: np.ndarray, filter_type: int = 0) -> bytes:
    """Encode an (h, w), (h, w, 3) or (h, w, 4) uint8 array as a PNG with one
    filter type on every row (0 none, 1 sub, 2 up, 3 average, 4 paeth)."""
    arr = np.asarray(pixels, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    h, w, ch = arr.shape
    colour = {1: 0, 3: 2, 4: 6}[ch]
    rows = arr.reshape(h, w * ch).astype(np.int64)
    out = bytearray()
    prior = np.zeros(w * ch, dtype=np.int64)
    for y in range(h):
        cur = rows[y]
        left = np.concatenate([np.zeros(ch, dtype=np.int64), cur[:-ch]])
        upleft = np.concatenate([np.zeros(ch, dtype=np.int64), prior[:-ch]])
        if filter_type == 0:
            f = cur
        elif filter_type == 1:
            f = cur - left
        elif filter_type == 2:
            f = cur - prior
        elif filter_type == 3:
            f = cur - (left + prior) // 2
        else:
            pred = np.array([_paeth(int(a), int(b), int(c)) for a, b, c in zip(left, prior, upleft)],
                            dtype=np.int64)
            f = cur - pred
        out.append(filter_type)
        out.extend((f % 256).astype(np.uint8).tobytes())
        prior = cur
    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return (PNG_SIGNATURE + _png_chunk(b"IHDR", ihdr)
            + _png_chunk(b"IDAT", zlib.compress(bytes(out)))
            + _png_chunk(b"IEND", b""))


def encode_ppm(pixels: np.ndarray) -> bytes:
    arr = np.asarray(pixels, dtype=np.uint8)
    h, w, _ = arr.shape
    return f"P6\n{w} {h}\n255\n".encode() + arr[:, :, :3].tobytes()
