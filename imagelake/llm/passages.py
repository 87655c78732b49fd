"""Passages that documents share, with small changes, by collinear chaining.

Seeds are runs of ``SEED_WORDS`` words.  Each seed of a document is matched with its
first occurrence in the corpus (the smallest id), so a seed that very many
documents hold gives one match in each, not one for every pair.  The seeds of one
passage may first occur in different documents, none of which holds all of it.  So
two seeds some way apart are also matched, as a pair, with the first document that
holds both.  A document's
matches with one earlier document are chained in order, at a cost for gaps; the
words under each chain are then aligned.

Seeds outnumber all else, so they are shuffled once, and packed.  Documents are sorted
by id and cut into runs.  A run sends one block of sorted seeds to each bucket of
seeds.  A bucket takes its blocks in order of id: whatever comes first is the first
occurrence, and only first occurrences are kept in memory.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.decontamination import _places, common_words
from imagelake.llm.texts import BASE, columns, mixed, runs, saved, squeezed, utf8, whole, windows, words

SEED_WORDS = 5
EDGE = 16         # words at each end of a passage that changes may keep out of all seeds
GAP_COST = 0.05   # for each word between two matches of a chain, in both texts
LONGEST_GAP = 40  # words between two matches of a chain
PLACES = 1 << 31  # more than the words of any text
STEPS = 64        # more than the words from one seed of a pair to the other
PART_BYTES = 1 << 22    # text in a run of documents
BUCKET_BYTES = 1 << 21  # text whose seeds would fill a bucket
WAITING = 1 << 18       # occurrences that a bucket gathers, at least, before it looks for the first ones

BLOCK = "bucket int, run long, numbers binary"
MATCHES = "run long, numbers binary"


def packed(*rows: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed with the lowest bytes of all numbers first,
    then the next, and so on: the upper ones are mostly alike and take up almost
    nothing.  The first 8 bytes tell the size."""
    numbers = np.stack([r.view(np.int64) for r in rows]).view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1)
    return numbers.size.to_bytes(8, "little") + pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, rows: int) -> np.ndarray:
    data = data.as_buffer()
    numbers = np.frombuffer(pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8).to_pybytes(), "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(numbers.reshape(rows, 8, -1).transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _matches(data: pa.Scalar) -> np.ndarray:
    """Ids and places of matches here, and there."""
    found = unpacked(data, 4)
    found[3] += found[1]
    return found


def _packed_matches(ids: np.ndarray, places: np.ndarray, others: np.ndarray, other_places: np.ndarray) -> bytes:
    # Neighbours in one passage are equally far apart in both texts.
    return packed(ids, places, others, other_places - places)


def _grouped(batches: Iterator[pa.RecordBatch]):
    """Rows by their first column, by which they are sorted."""
    rows = (row for batch in batches for row in zip(*(c if pa.types.is_binary(c.type) else c.to_pylist() for c in batch.columns)))
    return groupby(rows, lambda row: row[0])


def _cuts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted ``keys`` begins, and the end."""
    fresh = np.ones(len(keys[0]) + 1, bool)
    fresh[1:-1] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(fresh)


def _blocks(run: int, keys: np.ndarray, ids: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A run's occurrences, given in order of id and place, as a block for each bucket.
    Of each key 56 bits are sent, as the distance from the key before it.  Should two
    keys be alike in these, the words under the match settle it."""
    order = np.argsort(keys, kind="stable")
    keys, ids, places = keys[order], ids[order] - run, places[order]
    bucket = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)
    at = _cuts(bucket)
    return columns([("bucket", pa.int32()), ("run", pa.int64()), ("numbers", pa.binary())],
                   bucket[at[:-1]], [run] * (len(at) - 1),
                   [packed(np.diff(keys[a:b] >> np.uint64(8), prepend=np.uint64(0)), ids[a:b], places[a:b]) for a, b in zip(at, at[1:])])


def _seeds(buckets: int):
    """Blocks of all seeds of documents that come sorted by id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(whole(batch[1]))
            ids = batch[0].to_numpy(zero_copy_only=False)
            found, size, start = [], 0, 0
            for first, last, part, rows in runs(data, offsets):
                hashes, at = words(part, rows)
                seeds = windows(hashes, SEED_WORDS)
                doc = np.repeat(np.arange(last - first), np.diff(at))[:len(seeds)]
                inside = np.flatnonzero(np.arange(SEED_WORDS, len(seeds) + SEED_WORDS) <= at[doc + 1])
                doc = doc[inside]
                found.append((seeds[inside], ids[first:last][doc], inside - at[doc]))
                size += len(part)
                if size >= PART_BYTES or last == len(ids):
                    yield _blocks(int(ids[start]), *(np.concatenate(x) for x in zip(*found)), buckets)
                    found, size, start = [], 0, last

    return run


def _first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match every occurrence in a bucket with the first one of the same key."""
    out = [("run", pa.int64()), ("numbers", pa.binary())]

    def by_run(run, ids, places, others, other_places) -> pa.RecordBatch:
        order = np.lexsort((places, ids, run))
        rows = [x[order] for x in (run, ids, places, others, other_places)]
        at = _cuts(rows[0])
        return columns(out, rows[0][at[:-1]], [_packed_matches(*(x[a:b] for x in rows[1:])) for a, b in zip(at, at[1:])])

    for _, blocks in _grouped(batches):
        # Rows are key, run, id, place, and whether other documents hold the key.
        held, waiting = np.empty((5, 0), np.int64), []
        for block in (*blocks, None):
            if block is not None:
                keys, ids, places = unpacked(block[2], 3)
                keys = np.cumsum(keys)
                waiting.append(np.stack([keys, np.full(len(keys), block[1]), ids + block[1], places, np.zeros_like(keys)]))
                if sum(w.shape[1] for w in waiting) < max(WAITING, held.shape[1]):
                    continue
            if not waiting:
                continue
            rows = np.hstack([held, *waiting])
            rows = rows[:, np.argsort(rows[0], kind="stable")]
            at = _cuts(rows[0])
            first = np.repeat(at[:-1], np.diff(at))
            later = np.flatnonzero(first != np.arange(len(first)))
            yield by_run(*rows[1:4, later], *rows[2:4, first[later]])
            held, waiting = rows[:, at[:-1]], []
            held[4] |= held[2] != rows[2, at[1:] - 1]
        _, run, ids, places, _ = held[:, held[4] > 0]
        yield by_run(run, ids, places, ids, places)


def first_occurrences(blocks: DataFrame) -> DataFrame:
    """``(run, numbers)``: each occurrence's id and place, and those of the first
    occurrence of its key.  First ones are matched with themselves, if other
    documents hold the key too."""
    return blocks.repartition("bucket").sortWithinPartitions("bucket", "run").mapInArrow(_first, MATCHES)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All matches of each run in one row, in order of id and place, each once."""
    for run, rows in _grouped(batches):
        found = np.hstack([_matches(row[1]) for row in rows])
        found = found[:, np.lexsort(found[::-1])]
        yield columns([("run", pa.int64()), ("numbers", pa.binary())], [run], [_packed_matches(*found[:, _cuts(*found)[:-1]])])


def _pairs(least: int, buckets: int):
    """Blocks of pairs of seeds so far apart that a passage of ``least``
    words just holds both, or up to a third less; the place is the first seed's times
    ``STEPS`` plus the words to the other.  Left out are pairs that the first document
    of both seeds holds in the same order and near each other: there, the seeds' own
    matches do."""
    most = max(1, min(least, LONGEST_GAP + 2 * SEED_WORDS) - SEED_WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, numbers in zip(batch[0].to_pylist(), batch[1]):
                ids, place, other, there = _matches(numbers)
                at = np.cumsum(np.r_[0, ids[1:] != ids[:-1]]) * PLACES + place
                seed = mixed(other.view(np.uint64) * np.uint64(BASE) + there.view(np.uint64))
                found = []
                for step in range(most - most // 3, most + 1):
                    two = np.searchsorted(at, at + step)
                    one = np.flatnonzero(at[np.minimum(two, len(at) - 1)] == at + step)
                    two = two[one]
                    ahead = there[two] - there[one]
                    apart = (other[one] != other[two]) | (ahead <= 0) | (ahead > most)
                    found.append((one[apart], two[apart], np.full(int(apart.sum()), step)))
                one, two, step = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(one, kind="stable")
                one, two, step = one[order], two[order], step[order]
                yield _blocks(start, mixed(seed[one] * np.uint64(BASE) + seed[two]), ids[one], place[one] * STEPS + step, buckets)

    return run


def stretches(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(first, last)`` places here and there of matches that follow each other at
    the same distance in both texts without a word between."""
    order = np.lexsort((here, there - here))
    here, there = here[order].astype(np.int64), there[order].astype(np.int64)
    step = np.diff(here)
    fresh = np.r_[True, (step != np.diff(there)) | (step > SEED_WORDS)]
    first = np.flatnonzero(fresh)
    last = np.r_[first[1:], len(here)] - 1
    return sorted(zip(here[first].tolist(), here[last].tolist(), there[first].tolist(), there[last].tolist()))


class Best:
    """The best of the values at some places, for any range of places: a Fenwick tree
    of maxima whose values can also be taken back."""

    def __init__(self, size: int) -> None:
        self.own, self.best = [NOTHING] * (size + 1), [NOTHING] * (size + 1)

    def put(self, at: int, value: tuple[float, int]) -> None:
        self.own[at] = value
        while at < len(self.own):
            top, step = self.own[at], 1
            while step < at & -at:
                top = max(top, self.best[at - step])
                step *= 2
            self.best[at] = top
            at += at & -at

    def among(self, first: int, last: int) -> tuple[float, int]:
        top = NOTHING
        while last >= first:
            if last - (last & -last) + 1 >= first:
                top = max(top, self.best[last])
                last -= last & -last
            else:
                top = max(top, self.own[last])
                last -= 1
        return top


NOTHING = (float("-inf"), -1)


def chains(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best chains of matches that move forward in both texts, as ``(first, last)``
    places here and there.  A match is in one chain at most.

    Matches are chained by the stretches they make up.  A stretch adds the words it
    covers and pays ``GAP_COST`` for each word from the stretch it follows, in both
    texts.  It may follow any that ends at most ``LONGEST_GAP`` words before it in
    both.  A tree over the ends there holds the scores of stretches that end within
    this distance here, each raised by the cost up to its own end."""
    parts = stretches(here, there)
    score, before = [float(b - a + SEED_WORDS) for a, b, _, _ in parts], [-1] * len(parts)
    reach = LONGEST_GAP + SEED_WORDS
    if len(parts) > 1:
        ended = sorted(range(len(parts)), key=lambda i: parts[i][1])
        ends = sorted((parts[i][3], i) for i in ended)
        place = {i: at for at, (_, i) in enumerate(ends, 1)}
        tree, fresh, stale = Best(len(parts)), 0, 0
        for i, (a, _, c, _) in enumerate(parts):
            while fresh < len(parts) and parts[ended[fresh]][1] < a:
                j = ended[fresh]
                tree.put(place[j], (score[j] + GAP_COST * (parts[j][1] + parts[j][3]), j))
                fresh += 1
            while stale < fresh and parts[ended[stale]][1] < a - reach:
                tree.put(place[ended[stale]], NOTHING)
                stale += 1
            top, j = tree.among(bisect_left(ends, (c - reach, -1)) + 1, bisect_left(ends, (c, -1)))
            if top > GAP_COST * (a + c):
                score[i], before[i] = score[i] + top - GAP_COST * (a + c), j
    found, used = [], set()
    for end in sorted(range(len(parts)), key=lambda i: -score[i]):
        if end in used:
            continue
        start = end
        used.add(start)
        while before[start] >= 0 and before[start] not in used:
            start = before[start]
            used.add(start)
        found.append((parts[start][0], parts[end][1], parts[start][2], parts[end][3]))
    return found


def _chained(least: int):
    out = [(n, t) for n, t in zip(("doc_id", "start", "end", "head", "other_id", "other_start", "other_end", "other_head"),
                                  (pa.int64(), pa.int32(), pa.int32(), pa.int32()) * 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in _grouped(batches):
            found = []
            for _, numbers, paired in blocks:
                ids, place, other, there = _matches(numbers)
                if paired:
                    found.append(np.stack([ids, other, place // STEPS, there // STEPS]))
                    place, there = place // STEPS + place % STEPS, there // STEPS + there % STEPS
                found.append(np.stack([ids, other, place, there]))
            found = np.hstack(found)
            found = found[:, found[1] < found[0]]
            found = found[:, np.lexsort(found[::-1])]
            ids, other, here, there = found[:, _cuts(*found)[:-1]]
            at, rows = _cuts(ids, other), []
            # Up to EDGE words at each end may lie outside the outer seeds.
            short = least - SEED_WORDS - 2 * EDGE
            for i in np.flatnonzero((np.diff(at) > 1) & (here[at[1:] - 1] - here[at[:-1]] >= short)) if len(ids) else ():
                part = slice(at[i], at[i + 1])
                rows += [(ids[at[i]], max(0, a - EDGE), b + SEED_WORDS + EDGE, min(a, EDGE),
                          other[at[i]], max(0, c - EDGE), d + SEED_WORDS + EDGE, min(c, EDGE))
                         for a, b, c, d in chains(here[part], there[part]) if b - a >= short]
            yield columns(out, *(zip(*rows) if rows else [[]] * 8))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words, as 32-bit hashes, of the asked spans of each text."""
    out = [("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.binary())]
    for batch in batches:
        data, offsets = utf8(whole(batch[1]))
        for first, _, part, texts in runs(data, offsets):
            hashes, at = words(part, texts)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            rows = [(batch[0][first + i].as_py(), s["start"], s["end"], short[a:b][s["start"]:s["end"]].tobytes())
                    for i, (a, b) in enumerate(zip(at, at[1:])) for s in batch[2][first + i].as_py()]
            yield columns(out, *(zip(*rows) if rows else [[]] * 4))


def reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts go on alike, changed words allowed where as many
    equal ones follow."""
    size = min(len(a), len(b))
    gain = np.cumsum(np.where(a[:size] == b[:size], 1, -1))
    return size - int(np.argmax(gain[::-1])) if size and gain.max() >= 0 else 0


def align(a: np.ndarray, b: np.ndarray, inner: tuple[int, int, int, int]) -> tuple[int, int, int, int, float]:
    """Grow a chain, ``inner`` being its begin and end in each word list, at both
    ends, and align its words: the new bounds and the aligned share of the longer side."""
    i, k, j, m = inner
    before, after = reach(a[:i][::-1], b[:j][::-1]), reach(a[k:], b[m:])
    i, j, k, m = i - before, j - before, k + after, m + after
    words = a[i:k].tolist()
    same = common_words(_places(words), len(words), b[j:m].tolist()).bit_count()
    return i, k, j, m, same / max(k - i, m - j)


def _aligned(least: int, likeness: float):
    out = [(n, t) for n, t in zip(("doc_id", "start", "end", "other_id", "other_start", "other_end"),
                                  (pa.int64(), pa.int32(), pa.int32()) * 2)] + [("similarity", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, start, end, head, other, other_start, other_end, other_head, *texts in zip(
                    *(c.to_pylist() for c in batch.columns)):
                inner = head, end - EDGE - start, other_head, other_end - EDGE - other_start
                a, b, c, d, same = align(*(np.frombuffer(t, np.uint32) for t in texts), inner)
                if b - a >= least and same >= likeness:
                    rows.append((doc, start + a, start + b, other, other_start + c, other_start + d, same))
            yield columns(out, *(zip(*rows) if rows else [[]] * 7))

    return run


def shared_passages(docs: DataFrame, least_words: int = 50, likeness: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, start, end, other_id, other_start, other_end, similarity)``: every
    passage of ``least_words`` words and more that an earlier document (with a
    smaller id) holds too.

    Places are word numbers from 0, ends excluded; words are runs of letters and
    digits, and A-Z counts as a-z.  ``similarity`` is the share of the longer side
    that aligns, ``likeness`` at least.  A document's passages may overlap if they
    come from different documents.  Rows without id or text have no passages; rows
    that repeat an id are parts of one document, of which equal places count once.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).dropna()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    packed_docs = squeezed(docs)
    found = packed_docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_seeds(buckets), BLOCK)
    known = saved(first_occurrences(found).repartition("run").sortWithinPartitions("run").mapInArrow(_merged, MATCHES), "matches")
    pairs = first_occurrences(known.mapInArrow(_pairs(least_words, buckets), BLOCK))
    matches = known.withColumn("paired", F.lit(False)).unionByName(pairs.withColumn("paired", F.lit(True)))
    links = saved(matches.repartition("run").sortWithinPartitions("run").mapInArrow(
        _chained(least_words), "doc_id long, start int, end int, head int, other_id long, other_start int, other_end int, other_head int"),
                  "chains")
    asked = (links.select("doc_id", "start", "end").unionByName(
        links.select(F.col("other_id").alias("doc_id"), F.col("other_start").alias("start"), F.col("other_end").alias("end")))
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    cut = saved(packed_docs.join(asked, "doc_id").mapInArrow(_cut, "doc_id long, start int, end int, words binary")
                .dropDuplicates(["doc_id", "start", "end"]), "spans")
    other = cut.select(F.col("doc_id").alias("other_id"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
                       F.col("words").alias("other_words"))
    return (links.join(cut, ["doc_id", "start", "end"]).join(other, ["other_id", "other_start", "other_end"])
            .select(*links.columns, "words", "other_words")
            .mapInArrow(_aligned(least_words, likeness),
                        "doc_id long, start int, end int, other_id long, other_start int, other_end int, similarity double"))
