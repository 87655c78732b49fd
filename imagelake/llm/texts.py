"""Shared parts of the text operators: reading, saving, and hashing words in bulk.

Python stages receive Arrow batches.  A batch's texts are one run of UTF-8
bytes with an offset per document, so words and character windows of many
documents are hashed together by numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.session import work_path
from imagelake.sources.tables import read_parquet

# Texts are hashed in runs of about this many bytes, which bounds the memory of
# a task; a longer text is a run of its own.
RUN_BYTES = 1 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, tables_dir, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so that
    later jobs and lost executors start from the files."""
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(0))
                   .cast("string")) % 5 == 0


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [None if t is None else len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True)
                  for t in (text.as_buffer() for text in batch[1])]
        yield columns([("doc_id", pa.int64()), ("text", pa.binary())], batch[0], packed)


def squeezed(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with each text compressed, to be shuffled at about half its
    size; ``whole`` gives a batch of them back."""
    return docs.select("doc_id", "text").mapInArrow(_squeeze, "doc_id long, text binary")


def whole(column: pa.Array) -> pa.Array:
    """The UTF-8 bytes of ``squeezed`` texts."""
    texts = (text.as_buffer() for text in column)
    return pa.array([None if t is None else pa.decompress(t.slice(8), int.from_bytes(t.slice(0, 8).to_pybytes(), "little"), "zstd",
                                                          asbytes=True) for t in texts], pa.large_binary())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offsets of its rows; null counts as empty."""
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def runs(data: np.ndarray, offsets: np.ndarray,
         size: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch between rows: ``(first row, row after the last, bytes, offsets
    from 0)`` of runs of about ``size`` bytes."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(rows, max(row + 1, end))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, 2^bits of each."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.ones(1, np.uint64)
        for _ in range(bits):
            p = np.concatenate([p, p * np.uint64(base)])
            base = base * base % (1 << 64)
        out.append(p)
    return out[0], out[1]


# Letters, digits and every byte of a multi-byte character make up words.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
LOWER_VALUES = BYTE_VALUES[LOWER]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a run, A-Z lower-cased, and each document's
    first word index (one more entry than documents)."""
    index = data.astype(np.intp)
    inside = WORD_BYTES[index]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]] | inside & fresh[:-1])
    ends = np.flatnonzero(inside & (np.r_[~inside[1:], True] | fresh[1:])) + 1
    up, down = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    values = LOWER_VALUES[index]
    values *= up[:len(data)]
    np.cumsum(values, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of 64-bit ``values``, of any length."""
    up, down = _powers(max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbouring 64-bit values, by doubling."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    part, length, power = values.astype(np.uint64), 1, BASE
    out, used = None, 0
    while True:
        if size & length:
            if out is None:
                out = part
            else:
                n = len(values) - used - length + 1
                out = out[:n] * np.uint64(power) + part[used:used + n]
            used += length
        if 2 * length > size:
            return mixed(out)
        n = len(part) - length
        part = part[:n] * np.uint64(power) + part[length:length + n]
        power, length = power * power % (1 << 64), 2 * length


def columns(batch_fields: list[tuple[str, pa.DataType]], *values) -> pa.RecordBatch:
    """A record batch from numpy arrays, lists or Arrow arrays in field order."""
    arrays = [v if isinstance(v, pa.Array) else pa.array(v, t)
              for v, (_, t) in zip(values, batch_fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(batch_fields))


def summed(partials: DataFrame) -> dict[int, np.ndarray]:
    """Sums of ``partials(slot int, numbers binary)``, arrays of doubles, by slot.
    The partial sums of a slot stream through one task, which holds one array for
    each of its slots, however many partial sums there are."""
    out = [("slot", pa.int32()), ("numbers", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, numbers in zip(batch[0].to_pylist(), batch[1]):
                part = np.frombuffer(numbers.as_buffer(), np.float64)
                sums[slot] = sums[slot] + part if slot in sums else part.copy()
        yield columns(out, list(sums), [s.tobytes() for s in sums.values()])

    rows = partials.repartition("slot").mapInArrow(run, "slot int, numbers binary").collect()
    return {r.slot: np.frombuffer(r.numbers, np.float64) for r in rows}


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions of values that are the smallest of some ``span`` neighbours.  Any
    ``span`` neighbours hold one, and equal stretches hold the same ones."""
    def slide(x: np.ndarray, best: np.ufunc) -> np.ndarray:
        length = 1
        while 2 * length <= span:
            x, length = best(x[:-length], x[length:]), 2 * length
        return best(x[:len(x) - (span - length)], x[span - length:]) if length < span else x

    if len(hashes) < span:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.empty(0, np.int64)
    edge = np.zeros(span - 1, hashes.dtype)
    return np.flatnonzero(slide(np.r_[edge, slide(hashes, np.minimum), edge], np.maximum) == hashes)
