"""Ranked lexical search with per-term geometric blocking.

Documents are held in shards.  In a shard every term of the queries has its list of
documents; each list is laid in an order that puts similar documents together and cut
into blocks, and each block has a summary: for every term the most it adds in any of the
block's documents.  No document of a block can score more than the query scores on the
summary.  A block is left out only where that is too little for the best ``k``, so the
result is that of scoring everything.

A query's least useful terms, whose lists together can't carry a document into the
best ``k``, are not looked up; they still count in the scores of documents found through
other terms.  The ``k``-th best score within a part of the documents, scored first, is
what blocks are measured by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imagelake.llm.texts import columns, runs, saved, utf8, words

BLOCK = 32            # documents in a block
CELLS = 1 << 22       # numbers in the largest array of a task
QUERY_BYTES = 1 << 20  # queries are answered in blocks of about so much text
FIRST_PART = 64       # one document in so many is scored first
PROFILE = 24          # numbers that stand for a document when similar ones are sought


def _looked_up(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(doc_id, length, terms, counts)``: a document's number of terms, and which of the
    sorted ``terms`` it holds how often.  Terms are told apart by 64-bit hashes."""
    out = [("doc_id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch[1])
            for first, last, part, rows in runs(data, offsets):
                hashes, at = words(part, rows)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                owner = np.repeat(np.arange(last - first), np.diff(at))[known]
                pairs, counts = np.unique(owner * len(terms) + place[known], return_counts=True)
                ends = np.searchsorted(pairs // len(terms), np.arange(last - first + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % len(terms), counts)]
                yield columns(out, batch[0][first:last], np.diff(at).astype(np.int64), *lists)

    return docs.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


class Scorer:
    """Scores of documents for all queries at once.

    ``weights`` has a row for each term and a column for each query: the term's weight
    if the query holds it, else 0.  All numbers are whole and below 2^53, so sums of
    doubles are exact."""

    def __init__(self, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.weights, self.n_docs, self.n_terms, self.k = weights, n_docs, n_terms, k

    def shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some documents, and what each term adds in each before it is weighed."""
        size = max(BLOCK, CELLS // len(self.weights))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                terms, counts = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                # Python's whole numbers, as long texts in a large corpus exceed 64 bits.
                rest = np.array([10 + 90 * n * self.n_docs // self.n_terms for n in part["length"].to_pylist()], np.int64)
                added = np.zeros((len(part), len(self.weights)), np.float32)
                added[owner, terms] = 1_000_000_000 * counts // (1000 * counts + 8 * rest[owner])
                yield part["doc_id"].to_numpy(), added

    def best(self, ids: np.ndarray, added: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """``(query, doc_id, score)`` of each query's best documents, among those ``wanted``
        (a column for each query)."""
        scores = added.astype(np.float64) @ self.weights
        if wanted is not None:
            scores[~wanted] = 0
        found = []
        for query, column in enumerate(scores.T):
            hits = np.flatnonzero(column)
            if len(hits) > self.k:
                hits = hits[column[hits] >= np.partition(column[hits], -self.k)[-self.k]]
            hits = hits[np.lexsort((ids[hits], -column[hits]))][:self.k]
            found.append((np.full(len(hits), query), ids[hits], column[hits].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def useful(self, most: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which terms of which query must be looked up: the others add less than
        ``least`` in all, each as much as in the document where it adds ``most``."""
        gains = most[:, None] * self.weights
        order = np.argsort(gains, axis=0)
        enough = np.cumsum(np.take_along_axis(gains, order, 0), axis=0) >= np.maximum(least, 1)
        out = np.zeros(gains.shape, bool)
        np.put_along_axis(out, order, enough, 0)
        return out & (gains > 0)

    def candidates(self, added: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which documents to score for which query: those in blocks whose summary
        scores ``least`` or more."""
        wanted = np.zeros((len(added), self.weights.shape[1]), bool)
        useful = self.useful(added.max(0).astype(np.float64), least)
        listed = np.flatnonzero(useful.any(1))
        term, doc = np.nonzero(added.T[listed])
        if not len(term):
            return wanted
        place = similar_order(added)
        order = np.lexsort((place[doc], term))
        term, doc = term[order], doc[order]
        within = np.arange(len(term)) - np.searchsorted(term, term)
        starts = np.flatnonzero(within % BLOCK == 0)
        ends = np.r_[starts[1:], len(term)]
        step = max(1, CELLS // added.shape[1] // BLOCK)
        for first in range(0, len(starts), step):
            some = slice(first, first + step)
            low, high = starts[some][0], ends[some][-1]
            summaries = np.maximum.reduceat(added[doc[low:high]], starts[some] - low, axis=0)
            # Single precision here; a thousandth more than its rounding errors are.
            enough = summaries @ self.weights.astype(np.float32) * 1.001 >= least
            block, query = np.nonzero(enough & useful[listed[term[starts[some]]]])
            sizes = (ends - starts)[some][block]
            member = np.repeat(starts[some][block] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            wanted[doc[member], np.repeat(query, sizes)] = True
        return wanted


def similar_order(added: np.ndarray) -> np.ndarray:
    """A place for each document, similar ones close together: each joins the most
    similar of some leading documents, and leaders stand in the order of their profiles."""
    signs = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (added.shape[1], PROFILE))
    profiles = added @ signs
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    leaders = profiles[::BLOCK]
    leaders = leaders[np.lexsort(leaders.T)]
    out = np.empty(len(added), np.int64)
    out[np.argsort((profiles @ leaders.T).argmax(1), kind="stable")] = np.arange(len(added))
    return out


def _answers(found: DataFrame, scorer: Scorer, least: np.ndarray | None) -> DataFrame:
    """``(query, rank, doc_id, score)`` of each query's best documents in ``found``."""
    out = [("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, added in scorer.shards(batches):
            wanted = None if least is None else scorer.candidates(added, least)
            if wanted is None or wanted.any():
                yield columns(out, *scorer.best(ids, added, wanted))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.where(F.size("terms") > 0).mapInArrow(run, "query int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= scorer.k))


def _rank(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The answers for some items, ``(item_id, text)``."""
    hashes, at = words(*utf8(items["text"].combine_chunks()))
    terms = np.unique(hashes)
    if not len(terms):
        terms = np.zeros(1, np.uint64)
    found = saved(_looked_up(docs, terms), "looked-up")
    n_docs, n_terms = found.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    holding = np.zeros(len(terms))
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        holding[row.term] = row.n
    weights = np.zeros((len(terms), len(items)))
    weights[np.searchsorted(terms, hashes), np.repeat(np.arange(len(items)), np.diff(at))] = 1
    weights *= np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1)))[:, None]
    scorer = Scorer(weights, n_docs, max(n_terms or 0, 1), k)

    first = _answers(found.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0), scorer, None)
    least = np.zeros(len(items))
    for row in first.where(F.col("rank") == k).collect():
        least[row.query] = row.score
    ids = docs.sparkSession.createDataFrame(
        pa.table({"query": pa.array(np.arange(len(items)), pa.int32()), "item_id": items["item_id"]}))
    return (_answers(found, scorer, least).join(F.broadcast(ids), "query")
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for each
    row of ``items``, equal scores by ascending id; only scores above 0.

    Terms are runs of letters and digits, A-Z lower-cased; every character beyond ASCII
    is a letter.  A term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` with ``df`` of
    ``N`` documents holding it, and adds its weight times ``10^9 * tf div (1000 * tf + 8 * m)``, where
    ``m`` is 10 and 90 times the document's length over the mean length.  Null texts have no
    terms.  Documents without an id can't be named and are left out.  Of several items
    with one id the text that sorts first counts.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id IS NOT NULL")
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    items = saved(items.groupBy("item_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text")), "items")
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    answers = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        found = _rank(docs, some, k)
        answers = found if answers is None else answers.unionByName(found)
    return answers
