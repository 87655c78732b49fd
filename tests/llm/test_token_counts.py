"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from imagelake.llm.token_counts import Vocabulary, token_counts

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def library_counts(vocabulary, texts):
    library = tokenizers.Tokenizer.from_str(vocabulary)
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_documents(odd_docs, vocabulary):
    rows, docs = odd_docs
    want = library_counts(vocabulary, [t or "" for _, t in rows])
    got = token_counts(docs, vocabulary, 30)
    assert sorted(map(tuple, got.collect())) == sorted(
        (i, len((t or "").encode()), n, n > 30) for (i, t), n in zip(rows, want))


def test_table_texts(vocabulary):
    texts = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))["text"]
    texts = texts.fill_null("").to_pylist()
    assert Vocabulary(vocabulary).count(texts) == library_counts(vocabulary, texts)


@pytest.mark.parametrize("text", [
    "a" * 5001, "ab" * 3000, "!!!!!!!!!! ======", " \n \n\n  x ", "it's we'LL don't", "<|endoftext|>",
    "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|", "日本語 текст 😀😀😀 e\u0301", "\x00\x7f\x85\xa0 x\u2028y",
    "12345 6789½ ²³", "   ", "\t\t\tif x:\r\n"])
def test_odd_texts(vocabulary, text):
    assert Vocabulary(vocabulary).count([text]) == library_counts(vocabulary, [text])


def test_no_rows(no_docs, vocabulary):
    assert token_counts(no_docs, vocabulary, 5).collect() == []
