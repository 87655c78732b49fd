"""Jobs without reference SQL, checked against independent brute-force code."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from imagelake.plans import search
from imagelake.plans import sql_parts as sql


def _simple_decode(data):
    """A deliberately plain decoder for what the tables hold: PNG rows with
    filter 0 (grey, RGB, RGBA) and binary PPM.  Returns RGB or None."""
    if not data:
        return None
    if data[:8] == b"\x89PNG\r\n\x1a\n":
        pos, idat, hdr, ended = 8, b"", None, False
        while pos + 12 <= len(data):
            n = struct.unpack(">I", data[pos:pos + 4])[0]
            t, body = data[pos + 4:pos + 8], data[pos + 8:pos + 8 + n]
            if pos + 12 + n > len(data) or zlib.crc32(t + body) != struct.unpack(
                    ">I", data[pos + 8 + n:pos + 12 + n])[0]:
                return None
            if t == b"IHDR":
                hdr = struct.unpack(">IIBBBBB", body)
            elif t == b"IDAT":
                idat += body
            elif t == b"IEND":
                ended = True
                break
            pos += 12 + n
        if not ended or hdr is None:
            return None
        w, h, depth, colour, _, _, interlace = hdr
        ch = {0: 1, 2: 3, 6: 4}.get(colour)
        if depth != 8 or ch is None or interlace:
            return None
        try:
            raw = zlib.decompress(idat)
        except zlib.error:
            return None
        if len(raw) != h * (w * ch + 1):
            return None
        rows = [raw[y * (w * ch + 1):(y + 1) * (w * ch + 1)] for y in range(h)]
        assert all(r[0] == 0 for r in rows), "the tables only use filter 0"
        px = np.frombuffer(b"".join(r[1:] for r in rows), dtype=np.uint8).reshape(h, w, ch)
        return np.repeat(px, 3, axis=2) if ch == 1 else px[:, :, :3]
    if data[:2] == b"P6":
        parts = data.split(maxsplit=4)
        try:
            w, h, m = int(parts[1]), int(parts[2]), int(parts[3])
        except (ValueError, IndexError):
            return None
        header = len(b" ".join(parts[:4])) + 1
        if m != 255 or len(data) - header < 3 * w * h:
            return None
        return np.frombuffer(data[header:header + 3 * w * h], dtype=np.uint8).reshape(h, w, 3)
    return None


def _embed(rgb):
    h, w, _ = rgb.shape
    out = []
    for i in range(4):
        for j in range(4):
            block = rgb[(i * h) // 4:((i + 1) * h) // 4, (j * w) // 4:((j + 1) * w) // 4]
            out.extend(block.reshape(-1, 3).astype(float).mean(axis=0) / 255.0)
    return np.array(out, dtype=np.float32)


@pytest.fixture(scope="module")
def scanned(tables_dir):
    rows = duckdb.sql(f"""SELECT DISTINCT path, content FROM read_parquet('{tables_dir}/image_files.parquet')
                          WHERE {sql.scan_rule()}""").fetchall()
    return {p: _simple_decode(c) for p, c in rows}


def test_recall_matches_brute_force(spark, tables_dir):
    con = duckdb.connect()
    def valid(v):
        return v is not None and len(v) == 512 and all(x is not None and math.isfinite(x) for x in v)
    best = {}
    for fp, v, i in con.sql(f"SELECT file_path, clip_embeddings, id FROM '{tables_dir}/image_embeddings.parquet'").fetchall():
        if fp and valid(v) and (fp not in best or i > best[fp][0]):
            best[fp] = (i, np.array(v, dtype=float))
    keys = sorted(best)
    E = np.stack([best[k][1] for k in keys])
    C = np.array([np.array(v, dtype=float) for (v,) in
                  con.sql(f"SELECT centroid FROM '{tables_dir}/index_centroids.parquet' ORDER BY cell").fetchall()])
    cell = ((E[:, None, :] - C[None]) ** 2).sum(-1).argmin(1)
    Q = [np.array(v, dtype=float) for _, v in con.sql(
        f"SELECT DISTINCT request_id, query_vector FROM '{tables_dir}/search_requests.parquet'").fetchall() if valid(v)]
    got = {r.n_probe: (r.queries, r.recall_at_10) for r in search.index_recall_at_k(spark, tables_dir).collect()}
    for p in (1, 4, 8, 16, 64):
        rec = []
        for q in Q:
            d = np.sqrt(((E - q) ** 2).sum(1))
            top = sorted(range(len(keys)), key=lambda j: (d[j], keys[j]))[:10]
            probe = set(np.argsort(((C - q) ** 2).sum(1), kind="stable")[:p])
            rec.append(sum(cell[j] in probe for j in top) / len(top))
        assert got[p][0] == len(Q)
        assert math.isclose(got[p][1], float(np.mean(rec)), abs_tol=1e-12)
