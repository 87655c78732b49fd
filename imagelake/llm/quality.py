"""Text quality by positive-unlabelled learning.

A logistic model over writing-style measures is fitted to trusted good texts and
unlabelled web texts.  With a share ``prior`` of good texts among the unlabelled
ones, the risk of calling bad texts good is their risk as negatives less that of
the good ones among them; it can't be below zero, and where a batch makes it so,
the step goes the other way (the non-negative unbiased estimate).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import columns, runs, saved, utf8, words

# Kinds of bytes: small and capital letters, digits, other alphabets, and every
# other ASCII character by itself.
KINDS = np.array([0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b >= 128 else 4 + b % 64
                  for b in range(256)])
MEASURES = 68 + 4


def style(column: pa.Array) -> np.ndarray:
    """Measures of each text: how often each kind of byte occurs, the words'
    length, and how many words repeat the last, the last but one, or any earlier word."""
    data, offsets = utf8(column)
    found = np.zeros((len(column), MEASURES), np.float32)
    for first, last, part, rows in runs(data, offsets):
        count, sizes = last - first, np.diff(rows)
        owner = np.repeat(np.arange(count), sizes)
        kinds = np.bincount(owner * 68 + KINDS[part], minlength=count * 68).reshape(count, 68)
        found[first:last, :68] = np.log1p(200 * kinds / np.maximum(sizes, 1)[:, None])
        hashes, at = words(part, rows)
        number = np.diff(at)
        owner = np.repeat(np.arange(count), number)
        share = lambda where: np.bincount(owner[where], minlength=count) / np.maximum(number, 1)
        found[first:last, 68] = np.log1p(sizes / np.maximum(number, 1))
        for k in (1, 2):
            found[first:last, 68 + k] = 4 * share(np.flatnonzero(
                np.r_[np.zeros(min(k, len(hashes)), bool), (hashes[k:] == hashes[:-k]) & (owner[k:] == owner[:-k])]))
        order = np.lexsort((hashes, owner))
        same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        found[first:last, 71] = share(order[1:][same])
    return found


@dataclass
class Model:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        logit = (measures - self.centre) / self.spread @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05,
        decay: float = 1e-4) -> Model:
    """Minimise the non-negative risk by Adam over all rows at once."""
    both = np.concatenate([good, unlabelled]).astype(np.float64)
    centre, spread = both.mean(0), both.std(0) + 0.05
    good, unlabelled = ((x - centre) / spread for x in (good, unlabelled))
    good, unlabelled = (np.c_[x, np.ones(len(x))] for x in (good, unlabelled))
    w = np.zeros(good.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = 1 / (1 + np.exp(-np.clip(good @ w, -50, 50))), 1 / (1 + np.exp(-np.clip(unlabelled @ w, -50, 50)))
        # Logistic losses: -log p where called good, -log(1 - p) where called bad.
        as_bad = np.mean(-np.log1p(-u + 1e-12)) - prior * np.mean(-np.log1p(-p + 1e-12))
        bad = unlabelled.T @ u / len(u) - prior * (good.T @ p) / len(p)
        slope = prior * (good.T @ (p - 1)) / len(p) + bad if as_bad >= 0 else -bad
        slope = slope + decay * np.r_[w[:-1], 0]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(centre, spread, w[:-1], w[-1])


def calibrated(model: Model, good: np.ndarray, bad: np.ndarray) -> Model:
    """Stretch and shift a model's logits so that its scores are probabilities:
    a logistic curve over texts known to be good and bad, with Platt's targets,
    which keep the curve finite when the two are apart."""
    logit = np.concatenate([(x - model.centre) / model.spread @ model.weights + model.bias for x in (good, bad)])
    target = np.repeat([(len(good) + 1) / (len(good) + 2), 1 / (len(bad) + 2)], [len(good), len(bad)])
    x, w = np.c_[logit, np.ones(len(logit))], np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        return float(np.sum(np.logaddexp(0, x @ w) - target * (x @ w)))

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        while loss(w - step) > loss(w) + 1e-9 and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return Model(model.centre, model.spread, w[0] * model.weights, w[0] * model.bias + w[1])


def _sample(docs: DataFrame, classes: DataFrame, rows: int) -> dict[int, np.ndarray]:
    """Measures of about ``rows`` documents of each class, by class.

    ``classes(doc_id, class)`` holds no text.  The ids are picked from it by a hash, so
    that no more than some ``rows`` of a class are sent to the tasks and no text is
    shuffled.  Of rows that share an id one counts."""
    shares = {r["class"]: min(1.0, rows / r["n"]) for r in classes.groupBy("class").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return {}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    wanted = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("class")]
    picked = F.broadcast(classes.where(draw < wanted))
    out = [("doc_id", pa.int64()), ("class", pa.int32()), ("measures", pa.list_(pa.float32()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield columns(out, batch[0], batch[1], list(style(batch[2])))

    found = (docs.join(picked, "doc_id").select("doc_id", "class", "text")
             .mapInArrow(run, "doc_id long, class int, measures array<float>").dropDuplicates(["doc_id"]).toArrow())
    of, values = np.asarray(found["class"]), np.array(found["measures"].to_pylist(), np.float32).reshape(-1, MEASURES)
    return {c: values[of == c] for c in shares}


GOOD, BAD, UNLABELLED = 1, 0, 2


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 20_000) -> Model:
    """Fit from ``docs(doc_id, text)`` and ``labels(doc_id, label)`` where ``learn``
    holds: about ``rows`` texts labelled 1 and as many without a label.  The prior
    is the share of 1 among all labels there, and texts labelled 0 serve only to
    turn the fitted model's scores into probabilities.  Without texts of either
    kind to fit, the model gives the prior (0.5 without labels).  Rows without an id
    are not learned from."""
    labels = labels.where(learn).dropna().dropDuplicates(["doc_id"])
    prior = labels.agg(F.avg("label")).first()[0]
    classes = saved(docs.where(learn).select("doc_id").dropna().distinct().join(labels, "doc_id", "left")
                    .select("doc_id", F.coalesce("label", F.lit(UNLABELLED)).alias("class")), "classes")
    found = _sample(docs, classes, rows)
    good, bad, unlabelled = (found.get(c, ()) for c in (GOOD, BAD, UNLABELLED))
    if not len(good) or not len(unlabelled):
        level = 0.5 if prior is None else min(max(prior, 1e-6), 1 - 1e-6)
        return Model(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES), float(np.log(level / (1 - level))))
    model = fit(good, unlabelled, float(prior))
    return calibrated(model, good, bad) if len(bad) else model


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 20_000, threshold: float = 0.3,
                   id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """``(doc_id, score, predicted)``: one row per row of ``docs``.

    ``score`` is between 0 and 1, higher for texts more like those labelled 1;
    ``predicted`` is 1 from ``threshold`` on.  A null text counts as empty and is
    scored too.  Labels are used only where ``learn``, a condition on ``doc_id``,
    holds (see :func:`learn_quality`).  A score depends on the text alone.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    labels = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label"))
    model = learn_quality(docs, labels, learn, rows)
    out = [("doc_id", pa.int64()), ("score", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield columns(out, batch[0], model.score(style(batch[1])))

    return (docs.mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
