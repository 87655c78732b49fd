"""Language identification for texts that may mix languages.

Every language has a distribution over hashed letter trigrams.  A document's
trigrams are taken as drawn from a mixture of these; expectation-maximisation
estimates the share of each language, and the set of languages is the one whose
likelihood, less a penalty per language, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import columns, runs, utf8

TRIGRAMS = 1 << 16
SMOOTHING = 0.5
MOST_LANGUAGES = 1000
UNDETERMINED = "und"
# Lower-case ASCII letters and all bytes of other alphabets stay; the rest is space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256)], np.uint8)


def trigrams(column: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each text's bytes and its hashed letter trigrams, those about white space left out."""
    data, offsets = utf8(column)
    for _, _, part, rows in runs(data, offsets):
        count = len(rows) - 1
        spaced = np.full(len(part) + count + 2, 32, np.uint32)  # a space around every text
        spaced[np.arange(len(part)) + np.repeat(np.arange(1, count + 1), np.diff(rows))] = LETTERS[part]
        a, b, c = spaced[:-2], spaced[1:-1], spaced[2:]
        hashed = (a * 0x01000193 + b * 0x9E3779B1 + c * 0x85EBCA6B) >> 9 & TRIGRAMS - 1
        plain = (b != 32) | (a != 32) & (c != 32)
        view = memoryview(part)
        for i, (start, end) in enumerate(zip(rows.tolist(), rows[1:].tolist())):
            at = slice(start + i, end + i)
            yield view[start:end], hashed[at][plain[at]]


def train(docs: DataFrame, text: str, lang: str, per_language: int) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram probabilities, from about ``per_language`` of
    each language's rows (all, if it has fewer), picked by a hash of the text."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    if not sizes:
        return [], np.zeros((TRIGRAMS, 0))
    names = sorted(r.lang for r in sizes)
    parts = {r.lang: per_language / r["count"] for r in sizes}
    share = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[F.col("lang")]
    out = [("lang", pa.string()), ("counts", pa.list_(pa.int64()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, (_, grams) in zip(batch[1].to_pylist(), trigrams(batch[0])):
                counts.setdefault(name, np.zeros(TRIGRAMS, np.int64))[:] += np.bincount(grams, minlength=TRIGRAMS)
        for name, found in counts.items():
            yield columns(out, [name], [found])

    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    table = np.full((TRIGRAMS, len(names)), SMOOTHING)
    for row in picked.repartition(4).mapInArrow(run, "lang string, counts array<long>").toLocalIterator():
        table[:, names.index(row.lang)] += row.counts
    return names, table / table.sum(0)


def mixture(chances: np.ndarray, counts: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns of ``chances``) and the log-likelihood."""
    shares, total = np.full(chances.shape[1], 1 / chances.shape[1]), counts.sum()
    for _ in range(rounds if len(shares) > 1 else 0):
        each = chances * shares
        new = (counts / each.sum(1)) @ each / total
        done = np.abs(new - shares).max() < 2e-3
        shares = new
        if done:
            break
    return shares, float(counts @ np.log(chances @ shares))


def language_set(table: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Languages (column numbers) of one text and their shares, largest first."""
    seen, counts = np.unique(grams, return_counts=True)
    chances = table[seen]
    order = np.argsort(-mixture(chances, counts)[0], kind="stable")
    best, best_value = (order[:1], np.ones(1)), mixture(chances[:, order[:1]], counts)[1]
    # A letter is in three trigrams, so the likelihood counts it three times.
    penalty = 3 * np.log(len(grams) + 1)
    for size in range(2, len(order) + 1):
        shares, value = mixture(chances[:, order[:size]], counts)
        value -= penalty * (size - 1)
        if value <= best_value:
            break
        rank = np.argsort(-shares, kind="stable")
        best, best_value = (order[rank], shares[rank]), value
    return best


def identify_languages(docs: DataFrame, learn: Column, per_language: int = 5000, id_column: str = "doc_id",
                       text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``(doc_id, languages, lang_pred, score)``: one row per row of ``docs``.

    ``languages`` lists the text's languages with their shares, largest first;
    ``lang_pred`` is the first and ``score`` its share.  A text that is null or
    has no letter is ``und`` with score 0.  The trigram distributions are learned
    from rows where ``learn`` holds and text and language are not null, about
    ``per_language`` of each language; with no such row all texts are ``und``.
    Scores depend on the text alone, so repeated rows and other columns change nothing.
    """
    names, table = train(docs.where(learn), text_column, lang_column, per_language)
    shipped = docs.sparkSession.sparkContext.broadcast(table)
    out = [("doc_id", pa.int64()), ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, grams in trigrams(batch[1]):
                known = names and len(grams) and any(map(str.isalpha, str(text, "utf-8")))
                found.append([{"lang": names[i], "share": min(1.0, float(s))}
                              for i, s in zip(*language_set(shipped.value, grams))] if known else [])
            yield columns(out, batch[0], found)

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(run, "doc_id long, languages array<struct<lang: string, share: double>>")
            .withColumn("lang_pred", F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNDETERMINED)))
            .withColumn("score", F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0))))
