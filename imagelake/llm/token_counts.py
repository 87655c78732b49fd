"""Token counts under a byte-level BPE vocabulary, by merging ragged arrays.

Texts are cut into pre-tokens by the vocabulary's pattern.  The different
pre-tokens of a batch are held as one flat numpy array of symbols.  In every
round each sequence's lowest-ranked neighbouring pair is merged, in all
sequences at once, until no pair has a rank; the symbols that are left are the
tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import columns

# The pre-token pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNRANKED = np.iinfo(np.int64).max
# Counts of pre-tokens that a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary's JSON file:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks over symbol numbers, from the text of a tokenizer's JSON file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        ids = model["vocab"]
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.of_byte[byte] = ids[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.pattern = regex.compile(PATTERN)
        # Special strings inside a text are one token each, wherever they stand.
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.lengths: dict[str, int] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], UNRANKED)

    def count_symbols(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty piece has once nothing more merges."""
        counts = np.array([len(p) for p in pieces], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        while len(symbols) > 1:
            ranks = np.where(owner[:-1] == owner[1:], self.pair_ranks(symbols[:-1], symbols[1:]), UNRANKED)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[ranks, UNRANKED], first)
            active = lowest < UNRANKED
            if not active.any():
                break
            sizes = np.diff(np.r_[first, len(owner)])
            chosen = np.flatnonzero((ranks == np.repeat(lowest, sizes)[:-1]) & (ranks < UNRANKED))
            # Of overlapping pairs (as in "aaa") every other one merges, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(chosen) != 1])
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            counts -= np.bincount(owner[chosen], minlength=len(counts))
            left = np.repeat(active, sizes)
            left[chosen + 1] = False
            symbols, owner = symbols[left], owner[left]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split, extra = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            extra.append(len(parts) - 1)
            split.append([t for p in parts for t in self.pattern.findall(p)])
        if len(self.lengths) > REMEMBERED:
            self.lengths.clear()
        new = list({t for tokens in split for t in tokens if t not in self.lengths})
        if new:
            self.lengths.update(zip(new, self.count_symbols([t.encode() for t in new]).tolist()))
        return [n + sum(map(self.lengths.__getitem__, tokens)) for n, tokens in zip(extra, split)]


@lru_cache(maxsize=1)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def token_counts(docs: DataFrame, vocabulary: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``: one row per row of ``docs``.

    ``vocabulary`` is the text of a byte-level BPE tokenizer's JSON file (a few
    MB, sent to every executor).  A null text counts as empty, with 0 tokens;
    special strings inside a text count as one token each; no begin or end token
    is added.  ``over_limit``: more than ``limit`` tokens.  Other columns and
    repeated rows change nothing.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    out = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _vocabulary(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part[1].fill_null("").to_pylist()
                yield columns(out, part[0], part[2].fill_null(0), counter.count(texts))

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column),
                        F.octet_length(text_column).cast("long"))
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
