"""Exact repeated substrings, removed by suffix arrays over shards of the corpus.

A string of ``length`` bytes holds at least one anchor: a short run of bytes whose
hash is the smallest around it.  Equal strings hold the same anchors, so sorting
the anchors brings all places of a repeated string together.  An anchor's
surroundings are the strings of which it is the smallest anchor.  Where these
are equal too, the later document's are repeated as a whole.  Where
an anchor has several surroundings, these go to one shard; its suffix array and
common prefixes show which strings in them an earlier document holds.  An anchor
with more surroundings than a shard takes, such as one in a very common line, is
taken apart into its strings, of which Spark finds the first holders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.suffixes import permuted_common_prefixes, suffix_array
from imagelake.llm.texts import BYTE_VALUES, anchors, columns, runs, saved, stretches, utf8, windows

SIDE = 1 << 16      # more than the bytes from an anchor to either end of its surroundings
ANCHOR = 19         # bytes; shorter ones recur by chance, each time with other bytes around
SHARD = 1 << 20     # bytes of a suffix array; the last anchor's surroundings may add as many


def _strings_of(hashes: np.ndarray, at: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before each anchor the first and the last string start whose
    smallest anchor (of equal ones the leftmost) it is."""
    edge = np.zeros(2 * span, hashes.dtype)
    # The least of each place's next 1, 2, 4 and so on hashes.
    least, at = [np.r_[edge, hashes, edge]], at + 2 * span
    while 2 ** len(least) < span:
        width = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1][:-width], least[-1][width:]))
    low, before, after = least[0][at], np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for power in range(len(least) - 1, -1, -1):
        before += (least[power][at - before - 2 ** power] > low) << power
        after += (least[power][at + after + 1] >= low) << power
    return np.minimum(before, span - 1), span - 1 - np.minimum(after, span - 1)


def _packed(at: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """An anchor's place, and how far its surroundings reach before and after it."""
    return at * SIDE * SIDE + (at - first) * SIDE + (end - at)


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = places // (SIDE * SIDE)
    return at, at - places // SIDE % SIDE, at + places % SIDE


def _surroundings(length: int):
    """``(anchor, around, doc_id, place)``: hashes of each anchor and of its
    surroundings, the bytes of all strings whose smallest anchor it is."""
    out = [("anchor", pa.int64()), ("around", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch[1])
            for first, _, part, rows in runs(data, offsets):
                hashes = windows(BYTE_VALUES[part], ANCHOR)
                at = anchors(hashes, length - ANCHOR + 1)
                most, least = _strings_of(hashes, at, length - ANCHOR + 1)
                doc = np.searchsorted(rows, at, "right") - 1
                start = np.maximum(at - most, rows[doc])
                end = np.minimum(at - least, rows[doc + 1] - length) + length
                held = end - start >= length
                at, doc, start, end = at[held], doc[held], start[held], end[held]
                begin = rows[doc]
                yield columns(out, hashes[at].view(np.int64), stretches(BYTE_VALUES[part], start, end).view(np.int64),
                              batch[0].slice(first, len(rows) - 1).to_numpy()[doc], _packed(at - begin, start - begin, end - begin))

    return run


def _sort_out(most: int):
    """From rows in the order (anchor, around, doc_id): places whose surroundings an
    earlier document holds too, and first holders' places (``open``) of anchors
    with more than one surroundings.  An anchor with more than ``most`` open places
    is named once, as the place of a row without id.  Between batches only places
    of one document are kept."""
    out = [("doc_id", pa.int64()), ("place", pa.int64()), ("open", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last surroundings' first holder, and the open places told of its anchor.
        kept, told = np.empty((4, 0), np.int64), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.c_[kept, np.stack([c.to_numpy() for c in batch.columns])]
            anchor, around, doc, place = rows
            fresh = np.r_[True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])]
            first = doc[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            later = doc > first
            yield columns(out, doc[later], place[later], np.zeros(int(later.sum()), bool))
            begin = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            several = np.minimum.reduceat(around, begin) != np.maximum.reduceat(around, begin)
            several[0] |= told > 0
            opened = ~later & np.repeat(several, np.diff(np.r_[begin, len(anchor)]))
            if told:
                opened[:kept.shape[1]] = False
            yield columns(out, doc[opened], place[opened], np.ones(int(opened.sum()), bool))
            before = np.zeros(len(begin), np.int64)
            before[0] = told
            total = before + np.add.reduceat(opened.astype(np.int64), begin)
            many = anchor[begin][(before <= most) & (total > most)]
            yield columns(out, pa.nulls(len(many), pa.int64()), many, np.ones(len(many), bool))
            told = int(total[-1])
            kept = rows[:, ~later & (anchor == anchor[-1]) & (around == around[-1])]
            if told:
                kept = kept[:, :1]

    return run


def _anchor_hashes(text: memoryview, places: np.ndarray) -> np.ndarray:
    return windows(BYTE_VALUES[np.frombuffer(text, np.uint8)], ANCHOR)[places].view(np.int64)


def _cut_surroundings(common: np.ndarray):
    """The surroundings of each open place, but for places of the ``common`` anchors."""
    out = [("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("around", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch[0].to_pylist(), batch[1], batch[2]):
                text = memoryview(text.as_buffer())
                at, start, end = _unpacked(np.sort(places.values.to_numpy()))
                if len(common):
                    rare = ~np.isin(_anchor_hashes(text, at), common)
                    at, start, end = at[rare], start[rare], end[rare]
                for p, a, b in zip(at.tolist(), start.tolist(), end.tolist()):
                    key = xxhash.xxh3_64_intdigest(text[p:p + ANCHOR]) - (1 << 63)
                    rows.append((key, doc, a, bytes(text[a:b])))
            yield columns(out, *(zip(*rows) if rows else [[]] * 4))

    return run


def _strings(length: int, common: np.ndarray):
    """``(string, doc_id, start)``: hashes of all strings of ``length`` bytes in the
    surroundings of ``common`` anchors at open places."""
    out = [("string", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(batch[0].to_pylist(), batch[1], batch[2]):
                text, (at, first, end) = text.as_buffer(), _unpacked(places.values.to_numpy())
                held = np.isin(_anchor_hashes(text, at), common)
                if held.any():
                    strings = windows(BYTE_VALUES[np.frombuffer(text, np.uint8)], length)
                    count = end[held] - length + 1 - first[held]
                    starts = np.arange(count.sum()) + np.repeat(first[held] - np.cumsum(count) + count, count)
                    yield columns(out, strings[starts].view(np.int64), np.full(len(starts), doc), starts)

    return run


def repeated_starts(docs: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, place)`` of every string of ``length`` bytes in ``texts`` that
    also starts in a text of a smaller document."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # Byte values count from 2; 1 ends a text and 0 the shard.
    joined = np.r_[np.frombuffer(b"\0".join(texts), np.uint8).astype(np.int64) + 2, 0]
    ends = np.cumsum(sizes + 1) - 1
    joined[ends[:-1]] = 1
    order = suffix_array(joined)
    prefixes = permuted_common_prefixes(joined, order)
    # Only strings that a neighbour in the order shares are looked at.
    shared = prefixes[order] >= length
    held = shared | np.r_[shared[1:], False]
    order, fresh = order[held], ~shared[held]
    owner = np.searchsorted(ends, order)
    inside = ends[np.minimum(owner, len(ends) - 1)] - order >= length
    order, fresh, owner = order[inside], fresh[inside], owner[inside]
    if not len(order):
        return order, order
    lowest = np.minimum.reduceat(docs[owner], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    later = docs[owner] > lowest
    return owner[later], order[later] - (ends - sizes)[owner[later]]


def _search(length: int):
    out = [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        _, docs, starts, texts = zip(*rows)
        owner, place = repeated_starts(np.array(docs), list(texts), length)
        begin = np.array(starts)[owner] + place
        by = np.lexsort((begin, owner))
        owner, begin = owner[by], begin[by]
        edge = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (begin[1:] - begin[:-1] > length)]) if len(owner) else owner
        last = np.r_[edge[1:], len(owner)] - 1 if len(owner) else owner
        return columns(out, np.array(docs)[owner[edge]], begin[edge], begin[last] + length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield shard(rows)

    return run


def _keep():
    out = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
           ("kept_sha256", pa.string()), ("kept", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places, starts, ends in zip(*batch.columns[1:]):
                text = text.as_py() or b""
                _, first, last = _unpacked(np.array(places.as_py() or [], np.int64))
                begin = np.r_[first, np.array(starts.as_py() or [], np.int64)]
                end = np.r_[last, np.array(ends.as_py() or [], np.int64)]
                change = np.bincount(begin, minlength=len(text) + 1) - np.bincount(end, minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield columns(out, batch[0], *(zip(*rows) if rows else [[]] * 5))

    return run


def remove_repeated(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``: one row per row of ``docs``.

    Removed is every byte inside a string of ``length`` bytes that also starts in a
    document with a smaller id, judged on the texts as given; ``kept`` holds the
    other bytes, which may cut a character.  A null text counts as empty.  Ids
    should name one text each: rows that repeat an id and its text get the same
    result.  Nothing is removed from a row without id, nor because of it.  Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    places = (known.mapInArrow(_surroundings(length), "anchor long, around long, doc_id long, place long")
              .repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id")
              .mapInArrow(_sort_out(SHARD // (2 * length)), "doc_id long, place long, open boolean"))
    places = saved(places.groupBy("doc_id").agg(F.collect_set(F.when(~F.col("open"), F.col("place"))).alias("places"),
                                                F.collect_set(F.when(F.col("open"), F.col("place"))).alias("opened")), "places")
    common = np.array([r.anchor for r in places.where("doc_id IS NULL").select(F.explode("opened").alias("anchor")).collect()], np.int64)
    opened = known.join(places.where(F.size("opened") > 0).select("doc_id", "opened"), "doc_id")
    spans = (opened.mapInArrow(_cut_surroundings(common), "anchor long, doc_id long, start long, around binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_search(length), "doc_id long, start long, end long"))
    if len(common):
        strings = opened.mapInArrow(_strings(length, common), "string long, doc_id long, start long")
        first = strings.groupBy("string").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
        spans = spans.unionByName(strings.join(first, "string").where("doc_id > first_id")
                                  .select("doc_id", "start", (F.col("start") + length).alias("end")))
    spans = saved(spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "spans")
    found = saved(places.select("doc_id", "places").join(spans, "doc_id", "full")
                  .where("size(places) > 0 OR starts IS NOT NULL"), "found")
    return (docs.join(found, "doc_id", "left").select("doc_id", "text", "places", "starts", "ends")
            .mapInArrow(_keep(), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
