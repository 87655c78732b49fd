"""Documents that hold benchmark items, found by latent semantic retrieval.

Documents and items are compared as passages of ``PASSAGE`` words.  A singular value
decomposition of the TF-IDF vectors of the whole corpus, over hashed words, gives every
passage a short latent vector.  The strongest directions
tell languages apart rather than passages, so they are left out where there are many.  Where a document's
passage points the same way as an item's, the two texts are compared word by word:
the longest common subsequence must cover most of the item, or a good part of it
and its answer.  Items shorter than a passage are compared with passages of about
their own length, so that the words around them count for little.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import RUN_BYTES, columns, runs, summed, utf8, words

PASSAGE, STEP = 32, 8    # words of a passage, and between a document's passages
ITEM_STEP = 4            # words between an item's passages
SHORT_STEP = 4           # words between a document's passages of the lengths in SHORT
SHORT = 12, 16, 20, 28   # for items of up to so many words, but more than TINY
TINY = 8                 # items of up to so many words are compared at every word
LONG = 128               # words of the longer passages that the decomposition is made from
TERMS = 1024             # hashed words
COMMON, RANK = 8, 128    # directions left out, and kept
SLOTS = 32               # parts in which sums over the terms travel
# Vectors of the passages of so many bytes of text stay in a processor's cache.
CACHED_BYTES = 1 << 16
# The items go to every task.
MOST_ITEM_BYTES = 64 << 20


def _terms(column: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, word hashes, first word of each row)`` of a column's runs."""
    data, offsets = utf8(column)
    for first, _, part, rows in runs(data, offsets, size):
        hashes, at = words(part, rows)
        yield first, hashes, at


def every(at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``step`` apart from each row's first word on, and their rows."""
    sizes = -(-np.diff(at) // step)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return at[:-1][rows] + place * step, rows


def _term_products(texts: DataFrame) -> np.ndarray:
    """Over all long passages: for two terms the sum of the products of their counts, and in
    two more rows how many passages hold each term, and how many there are.  Empty without texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS + 2, TERMS))
        for batch in batches:
            for _, hashes, at in _terms(batch[0]):
                starts = every(at, LONG)[0]
                for block in range(0, len(starts), 4096):
                    ends = np.r_[starts, len(hashes)][block:block + 4097]
                    terms = (hashes[ends[0]:ends[-1]] % np.uint64(TERMS)).astype(np.int64)
                    passage = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                    counts = np.bincount(passage * TERMS + terms, minlength=(len(ends) - 1) * TERMS)
                    counts = counts.reshape(-1, TERMS).astype(np.float32)
                    total[:TERMS] += counts.T @ counts
                    total[TERMS] += np.count_nonzero(counts, axis=0)
                    total[TERMS + 1] += len(counts)
        if total[-1, 0]:
            yield columns([("slot", pa.int32()), ("numbers", pa.binary())], range(SLOTS),
                          [p.tobytes() for p in np.split(total.ravel(), SLOTS)])

    sums = summed(texts.mapInArrow(run, "slot int, numbers binary"))
    return np.concatenate([sums[s] for s in range(SLOTS)]).reshape(-1, TERMS) if sums else np.zeros((0, TERMS))


def latent_terms(texts: DataFrame) -> np.ndarray:
    """A latent vector for every term, such that a passage's is the sum of its
    terms'.  Latent dimensions are scaled to the same spread over the corpus.

    One pass over all texts sums the products of term counts, whose eigenvectors are the
    right singular vectors of the passages' matrix."""
    sums = _term_products(texts)
    if not len(sums):
        return np.zeros((TERMS, RANK), np.float32)
    products, held, passages = sums[:TERMS], sums[TERMS], sums[TERMS + 1, 0]
    weight = np.log((passages + 1) / (held + 1))
    values, vectors = np.linalg.eigh(weight[:, None] * products * weight)
    real = values > 1e-6 * values[-1]
    common = min(COMMON, int(real.sum()) // 4)  # a small table has few directions in all
    chosen = slice(-1 - common, -1 - common - RANK, -1)
    real = real[chosen]
    scale = np.where(real, np.sqrt(passages / np.where(real, values[chosen], 1)), 0)
    return (weight[:, None] * vectors[:, chosen] * scale).astype(np.float32)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """The vectors' lengths, in one column; never 0."""
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.float32(1e-12))[:, None]


def _passages(latent: np.ndarray, hashes: np.ndarray, at: np.ndarray, step: int,
              lengths: Collection[int] = (PASSAGE,)) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """``(first word, row, (length, latent vectors) of each length)`` of passages ``step`` words
    apart.  The vectors of one length are overwritten by those of the next."""
    starts, rows = every(at, step)
    place = starts[:, None] + np.arange(step)
    terms = np.r_[hashes % np.uint64(TERMS), np.uint64(TERMS)].astype(np.int64)
    terms = terms[np.where(place < at[1:][rows][:, None], place, len(hashes))]
    padded = np.r_[latent, np.zeros((1, latent.shape[1]), np.float32)]
    sums = padded[terms[:, 0]]
    for k in range(1, step):
        sums += padded[terms[:, k]]

    def found() -> Iterator[tuple[int, np.ndarray]]:
        whole = sums.copy()
        for k in range(1, max(lengths) // step + 1):
            if k * step in lengths:
                yield k * step, whole
            if k < len(sums):
                ended = np.flatnonzero(rows[k:] != rows[:-k])
                kept = whole[ended]
                whole[:-k] += sums[k:]
                whole[ended] = kept

    return starts, rows, found()


def passage_length(size: int) -> int:
    """Words of the document passages that an item of ``size`` words is compared with."""
    if size <= TINY:
        return size
    return next((n for n in SHORT if size <= n), SHORT[-1] if size < PASSAGE else PASSAGE)


def common_words(places: dict[int, int], size: int, text: list[int]) -> int:
    """Bits of the item's words in a longest common subsequence with ``text``.
    ``places``: for each word of the item, a number with a bit set where it stands."""
    full = open_bits = (1 << size) - 1
    for word in text:
        match = open_bits & places.get(word, 0)
        open_bits = (open_bits + match | open_bits - match) & full
    return full & ~open_bits


def _hashed_words(known: list[list[int]]) -> np.ndarray:
    """Which of the ``TERMS`` hashed words each item holds."""
    held = np.zeros((len(known), TERMS), bool)
    for item, words in enumerate(known):
        held[item, [word % TERMS for word in words]] = True
    return held


def _stretches(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each ``low`` to its ``high``, one after another, and where each ends."""
    sizes = high - low
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes), ends


def most_common(held: np.ndarray, items: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each of ``items`` at least as many words as it has in common with the text from
    word ``low`` to ``high``: those of the text whose hashed word the item holds."""
    most = np.zeros(len(items), np.int64)
    step = max(1, (1 << 16) // int((high - low).max(initial=1)))
    for s in range(0, len(items), step):
        part = slice(s, s + step)
        place, ends = _stretches(low[part], high[part])
        cells = terms.take(place) + np.repeat(items[part] * TERMS, high[part] - low[part])
        inside = np.flatnonzero(held.ravel().take(cells))
        most[part] = np.diff(np.searchsorted(inside, ends), prepend=0)
    return most


def shared_words(terms: np.ndarray, low: np.ndarray, high: np.ndarray,
                 other: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """At least as many words as two texts have in common, for the stretches ``low`` to ``high``
    of each: every hashed word as often as both hold it."""
    def counts(terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        cells = np.repeat(np.arange(len(low)) * TERMS, high - low) + terms[_stretches(low, high)[0]]
        return np.bincount(cells, minlength=len(low) * TERMS).reshape(-1, TERMS)

    shared = np.zeros(len(low), np.int64)
    longest = max((high - low).max(initial=1), (other_high - other_low).max(initial=1))
    step = max(1, (1 << 18) // max(TERMS, int(longest)))
    for s in range(0, len(low), step):
        part = slice(s, s + step)
        shared[part] = np.minimum(counts(terms, low[part], high[part]),
                                  counts(other, other_low[part], other_high[part])).sum(1)
    return shared


def _places(item: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    return places


def find_leaks(docs: DataFrame, items: DataFrame, likeness: float = 0.5, copied: float = 0.8, paraphrased: float = 0.6,
               id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id",
               item_text_column: str = "text", answer_column: str | None = None) -> DataFrame:
    """``(doc_id, item_id, overlap, answer_found)`` for every item found in a document.

    An item counts as found if words in its order make up ``copied`` of it
    (``overlap``), or ``paraphrased`` of it and ``copied`` of its answer.  The
    answer is ``answer_column``, looked for after the item too, or else the last
    quarter of the item.  Case and punctuation do not matter.  Only passages whose
    latent vectors have a cosine of ``likeness`` or more are compared word by word.  These
    vectors are fitted on all documents.

    Null or wordless texts and items match nothing; repeated rows are reported as
    often as they occur, an item repeated under one id once.  The items must fit in
    ``MOST_ITEM_BYTES``; look for larger sets in parts.
    """
    answer = F.col(answer_column) if answer_column else F.lit(None)
    items = items.select(F.col(item_id_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"),
                         answer.cast("string").alias("answer")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the items have {size} bytes; look for {MOST_ITEM_BYTES} at most at a time")
    wanted = items.toArrow().combine_chunks()
    latent = latent_terms(docs.select(F.col(text_column).alias("text")).where("text IS NOT NULL"))
    known, vectors, segments = [], [], []  # segments: (item, first word in it)
    for first, hashes, at in _terms(wanted["text"].combine_chunks()):
        starts, rows, found = _passages(latent, hashes, at, ITEM_STEP)
        # Only passages that lie in the item, and the first one of a short item.
        fits = (starts + PASSAGE <= at[1:][rows]) | (starts == at[:-1][rows])
        vectors += [passages[fits] / _norms(passages[fits]) for _, passages in found]
        segments += [(first + r, s - at[r]) for s, r in zip(starts[fits].tolist(), rows[fits].tolist())]
        known += [hashes[a:b].tolist() for a, b in zip(at, at[1:])]
    answers = [hashes[a:b].tolist() for _, hashes, at in _terms(wanted["answer"].combine_chunks()) for a, b in zip(at, at[1:])]
    lengths = np.array([passage_length(len(known[item])) for item, _ in segments], np.int64)
    shipped = docs.sparkSession.sparkContext.broadcast((
        latent, np.concatenate(vectors) if vectors else np.zeros((0, RANK), np.float32), np.array(segments, np.int64).reshape(-1, 2),
        wanted["item_id"].to_pylist(), known, [_places(k) for k in known], answers))
    least = min(copied, paraphrased)
    out = [("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64()), ("answer_found", pa.bool_())]

    def compare(item: int, begin: int, text: list[int]) -> tuple[float, bool]:
        _, _, _, _, known, places, answers = shipped.value
        size, slack = len(known[item]), STEP
        end = begin + size + slack
        bits = common_words(places[item], size, text[max(0, begin - slack):max(0, end)])
        if answers[item]:
            rest = text[max(0, begin - slack):max(0, end + 2 * len(answers[item]))]
            answered = common_words(_places(answers[item]), len(answers[item]), rest).bit_count() / len(answers[item])
        else:
            last = max(1, size // 4)
            answered = (bits >> size - last).bit_count() / last
        return bits.bit_count() / size, answered >= copied

    def alike(latent: np.ndarray, vectors: np.ndarray, segments: np.ndarray, hashes: np.ndarray,
              at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, the words at which an item would begin in them, and the items."""
        wanted = set(lengths.tolist())
        # In a very small table all passages may hold an item's words, which then tell nothing.
        blank = ~vectors.any(1)
        for step, some in ((1, {n for n in wanted if n <= TINY}), (SHORT_STEP, {n for n in wanted if n > TINY})):
            if not some:
                continue
            starts, rows, found = _passages(latent, hashes, at, step, some)
            for length, passages in found:
                which = np.flatnonzero(lengths == length)
                taken = np.arange(len(starts))
                if length == PASSAGE:
                    taken = np.flatnonzero((starts - at[rows]) % STEP == 0)
                    passages = passages[taken]
                wanted_vectors, always = vectors[which].T, np.flatnonzero(blank[which])
                least_product = np.float32(likeness) * _norms(passages)
                for block in range(0, len(taken), 4096):
                    close = passages[block:block + 4096] @ wanted_vectors >= least_product[block:block + 4096]
                    close[:, always] = True
                    near, item = np.divmod(np.flatnonzero(close), len(which))
                    near, item = taken[near + block], which[item]
                    yield rows[near], starts[near] - at[rows[near]] - segments[item, 1], segments[item, 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, vectors, segments, ids, known, *_ = shipped.value
        held, sizes = _hashed_words(known), np.array([len(k) for k in known], np.int64)
        item_terms = np.array([word % TERMS for k in known for word in k], np.int64)
        item_ends = np.cumsum(sizes)
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for first, hashes, at in _terms(batch[1], CACHED_BYTES):
                terms = (hashes % np.uint64(TERMS)).astype(np.int64)
                for rows, begins, items in alike(latent, vectors, segments, hashes, at):
                    low = at[rows] + np.maximum(0, begins - STEP)
                    high = np.maximum(low, np.minimum(at[rows + 1], at[rows] + begins + sizes[items] + STEP))
                    # Most pairs have too few words in common, in whatever order.
                    close = np.flatnonzero(most_common(held, items, terms, low, high) / sizes[items] >= least)
                    some = items[close]
                    shared = shared_words(terms, low[close], high[close], item_terms, item_ends[some] - sizes[some], item_ends[some])
                    close = close[shared / sizes[some] >= least]
                    for row, item, begin in np.unique(np.c_[rows, items, begins][close], axis=0).tolist():
                        key = first + row, item
                        if best.get(key, (0,))[0] < 1:
                            low = max(0, begin - STEP)
                            text = hashes[at[row] + low:min(at[row + 1], at[row] + begin + reach(item))].tolist()
                            best[key] = max(best.get(key, (0.0, False)), compare(item, begin - low, text))
            hits = [(r, i, *v) for (r, i), v in sorted(best.items()) if v[0] >= copied or v[0] >= paraphrased and v[1]]
            yield columns(out, batch[0].take(pa.array([h[0] for h in hits], pa.int64())), [ids[h[1]] for h in hits],
                          [h[2] for h in hits], [h[3] for h in hits])

    def reach(item: int) -> int:
        return len(shipped.value[4][item]) + STEP + 2 * len(shipped.value[6][item])

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(run, "doc_id long, item_id long, overlap double, answer_found boolean"))
