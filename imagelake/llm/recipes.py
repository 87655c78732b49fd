"""Exact duplicate documents through content-defined chunk recipes.

Every text is cut where a hash of its last bytes says so, so equal texts are cut
alike.  Chunks are deduplicated by their content: a chunk's identifier is its
64-bit fingerprint, and where two different contents share a fingerprint they get
different variants of it.  Texts are then equal exactly if their ordered
identifier lists are.  A text's bytes are shuffled once, in chunks, however many
copies it has; everything after that moves identifiers alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import BYTE_VALUES, columns, runs, saved, utf8, windows

WINDOW = 16                # bytes that decide on a cut
LEAST, MOST = 512, 65536   # bytes of a chunk, but for a text's last one
EVERY = 2048               # one byte in so many ends a chunk
# Different chunks that share a 64-bit fingerprint: about n^2 / 2^65 of n chunks,
# so a few hundred among 10^11.
MOST_VARIANTS = 100_000


def cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """For each text of a run, where its chunks begin, and its end."""
    ends = np.flatnonzero(windows(BYTE_VALUES[data], WINDOW) % np.uint64(EVERY) == 0) + WINDOW
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        at = [start]
        while end - at[-1] > LEAST:
            next_cut = int(np.searchsorted(ends, at[-1] + LEAST))
            cut = int(ends[next_cut]) if next_cut < len(ends) else end
            at.append(min(cut, at[-1] + MOST, end))
        if at[-1] < end:
            at.append(end)
        yield at


def chunks(column: pa.Array) -> Iterator[tuple[memoryview, list[memoryview]]]:
    """Each text of a column with its chunks."""
    data, offsets = utf8(column)
    for _, _, part, rows in runs(data, offsets):
        view = memoryview(part)
        for at in cuts(part, rows):
            yield view[at[0]:at[-1]], [view[a:b] for a, b in zip(at, at[1:])]


def _fingerprint(chunk: memoryview, bits: int) -> int:
    return xxhash.xxh3_64_intdigest(chunk) % (1 << bits) - (1 << 63 if bits == 64 else 0)


def _contents(bits: int):
    out = [("fingerprint", pa.int64()), ("content", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {(_fingerprint(c, bits), c) for _, cs in chunks(batch[0]) for c in map(bytes, cs)}
            yield columns(out, [f for f, _ in seen], [c for _, c in seen])

    return run


def _recipes(bits: int, variants: dict[tuple[int, bytes], int]):
    out = [("doc_id", pa.int64()), ("text_sha256", pa.string()), ("recipe", pa.list_(pa.int64())),
           ("variants", pa.list_(pa.int64()))]
    shared = {f for f, _ in variants}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, recipes, others = [], [], []
            for text, parts in chunks(batch[1]):
                recipe = [_fingerprint(c, bits) for c in parts]
                digests.append(hashlib.sha256(text).hexdigest())
                recipes.append(recipe)
                others.append([variants[f, bytes(c)] for f, c in zip(recipe, parts) if f in shared])
            yield columns(out, batch[0], digests, recipes, others)

    return run


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     fingerprint_bits: int = 64) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: one row per row of ``docs``.

    Texts are equal when their bytes are; null counts as empty.  Of equal texts
    the row with the largest id is kept.  A row without id is kept only if no
    equal text has one, and then ``keep_id`` is null.  Rows that repeat an id and
    a text are counted and marked alike.  Other columns are ignored.
    ``fingerprint_bits`` below 64 only makes shared fingerprints common, for tests.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    contents = (docs.select("text").mapInArrow(_contents(fingerprint_bits), "fingerprint long, content binary")
                .distinct())
    shared = saved(contents.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    recipes = saved(docs.mapInArrow(
        _recipes(fingerprint_bits, _variants(contents, shared)),
        "doc_id long, text_sha256 string, recipe array<long>, variants array<long>"), "recipes")
    groups = saved(recipes.groupBy("recipe", "variants")
                   .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size")).where("size > 1"), "groups")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (recipes.join(groups, ["recipe", "variants"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def _variants(contents: DataFrame, shared: DataFrame) -> dict[tuple[int, bytes], int]:
    """Numbers the contents behind each shared fingerprint."""
    if shared.isEmpty():
        return {}
    rows = contents.join(shared, "fingerprint", "left_semi").limit(MOST_VARIANTS + 1).collect()
    if len(rows) > MOST_VARIANTS:
        raise ValueError(f"more than {MOST_VARIANTS} different chunks share fingerprints")
    return {(r.fingerprint, bytes(r.content)): i for i, r in enumerate(rows)}
