"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits: the majority vote of the hashes of its
word shingles.  Two fingerprints are linked when they differ in at most
``distance`` bits.  Linked pairs are found without comparing all pairs: every bit
position gets a random non-zero vector of ``distance + 1`` bits, and each
non-zero ``v`` of that length selects the positions whose vector is not
orthogonal to it.  For any ``distance`` positions some ``v`` is orthogonal to all
their vectors, so a linked pair always agrees on all bits of some mask and meets
in that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.components import components
from imagelake.llm.texts import columns, saved

SEED = 42
# A bucket with more fingerprints is cut into smaller ones (see near_duplicates).
BUCKET = 2048
SLICE = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: A-Z lower-cased, words between ASCII white space,
    a bit set if over half the shingle hashes have it; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < shingle:
        tokens = [b" ".join(tokens)]
        shingle = 1
    set_bits, count = np.zeros(64, np.int64), len(tokens) - shingle + 1
    for at in range(0, count, SLICE):
        part = tokens[at:min(at + SLICE, count) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
        set_bits += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, bits)``: one row per row of ``docs``; a null text counts as empty."""
    out = [("doc_id", pa.int64()), ("bits", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch[1]),
                               np.uint64, batch.num_rows)
            yield columns(out, batch[0], bits.view(np.int64))

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
            .mapInArrow(run, "doc_id long, bits long"))


def covering_masks(distance: int, seed: int = SEED) -> list[int]:
    """Masks such that any ``distance`` bit positions all lie outside some mask."""
    vectors = np.random.default_rng(seed).integers(1, 2 ** (distance + 1), 64)
    return [sum(1 << i for i, m in enumerate(vectors) if bin(int(m) & v).count("1") % 2)
            for v in range(1, 2 ** (distance + 1))]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _parts(mask: int, pieces: int) -> list[int]:
    """The bits outside a mask, dealt into ``pieces`` masks."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [sum(1 << i for i in free[p::pieces]) for p in range(pieces)]


def linked_roots(bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the index of the first one it is connected to.
    Walks from each fingerprint to those within the distance, so that no pair is
    kept and memory stays in proportion to the fingerprints."""
    roots = np.zeros(len(bits), np.int64)
    left = np.arange(len(bits))
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(bits[left] ^ bits[queue.pop()]) <= distance
            if near.any():
                roots[left[near]] = root
                queue.extend(left[near])
                left = left[~near]
        roots[root] = root
    return roots


def _links(distance: int):
    out = [("node", pa.int64()), ("other", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.r_[0, np.cumsum(batch[0].value_lengths().to_numpy(zero_copy_only=False))]
            bits = batch[0].flatten().to_numpy().view(np.uint64)
            nodes = batch[1].flatten().to_numpy()
            roots = np.concatenate([a + linked_roots(bits[a:b], distance) for a, b in zip(ends, ends[1:])]
                                   or [np.empty(0, np.int64)])
            apart = roots != np.arange(len(roots))
            yield columns(out, nodes[apart], nodes[roots[apart]])

    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, distance: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id that
    links lead to, the document's own included.  Documents without words have
    fingerprint zero and link like any other.  A row without id keeps its null id
    and takes the component of its fingerprint, null if no row with an id has it.
    Repeated rows are returned as often as they occur; other columns are ignored.

    Equal fingerprints are one node, so copies never meet in pairs.  A bucket of
    over ``BUCKET`` fingerprints is cut by the bits outside its mask, dealt into
    ``distance + 1`` parts: a linked pair differs in ``distance`` of them at most,
    so it agrees on one part and meets again there.
    """
    prints = saved(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    nodes = saved(prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")),
                  "nodes")
    masks = covering_masks(distance)
    keys = F.array(*(F.struct(F.lit(t).alias("mask"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for t, m in enumerate(masks)))
    members = nodes.select("bits", "node", F.inline(keys))
    crowded = saved(members.groupBy("mask", "key").count().where("count > 1"), "buckets")
    pieces = F.array(*(F.array(*(F.lit(_signed(p)) for p in _parts(m, distance + 1))) for m in masks))
    cut = F.when(F.col("count") > BUCKET,
                 F.transform(F.element_at(pieces, F.col("mask") + 1),
                             lambda p, i: F.struct(i.alias("part"), F.col("bits").bitwiseAND(p).alias("rest"))))
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("rest")))
    buckets = (members.join(crowded, ["mask", "key"])
               .select("mask", "key", "bits", "node", F.inline(F.coalesce(cut, whole)))
               .groupBy("mask", "key", "part", "rest")
               .agg(F.collect_list(F.struct("bits", "node")).alias("members")).where(F.size("members") > 1))
    links = (buckets.select("members.bits", "members.node")
             .mapInArrow(_links(distance), "node long, other long"))
    found = saved(components(links), "components")
    labels = saved(nodes.join(found, "node", "left")
                   .select("bits", F.coalesce("root", "node").alias("component_id")), "labels")
    return (prints.join(labels, "bits", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
