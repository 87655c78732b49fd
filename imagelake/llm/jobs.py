"""The text operators applied to a folder's ``documents`` table.

Every job takes ``(spark, tables_dir)``, reads whole tables and returns one row
per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.decontamination import find_leaks
from imagelake.llm.hosts import filter_urls
from imagelake.llm.languages import identify_languages
from imagelake.llm.mixing import mix
from imagelake.llm.passages import shared_passages
from imagelake.llm.quality import quality_scores
from imagelake.llm.ranking import rank_documents
from imagelake.llm.recipes import exact_duplicates
from imagelake.llm.simhash import near_duplicates
from imagelake.llm.spellings import spelling_variants
from imagelake.llm.substrings import remove_repeated
from imagelake.llm.surrogates import replace_personal_data
from imagelake.llm.texts import documents, held_out
from imagelake.llm.token_counts import token_counts
from imagelake.sources.tables import read_parquet

# The general crawl is a domain of its own; all other sources are chosen sites.
CRAWL = "src0"
# Target shares: paths in the tree of domain, language and source, weighed among
# siblings; what is not named weighs 1.
TARGETS = {
    ("crawl",): 0.35, ("sites",): 0.65,
    **{(domain, lang): share for domain in ("crawl", "sites")
       for lang, share in {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}.items()},
}
MOST_EPOCHS = 4
# Which hosts, and on them which paths, the crawl may keep.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# One in so many words is misspelt on purpose, to measure how variants are grouped.
SLIP = 31


def domain() -> Column:
    return F.when(F.col("source") == CRAWL, "crawl").otherwise("sites")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of three-word shingles, linked at two differing bits or fewer."""
    return near_duplicates(documents(spark, tables_dir), shingle=3, distance=2)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds: a row for each pair."""
    return find_leaks(documents(spark, tables_dir), read_parquet(spark, tables_dir, "benchmark"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal, and which of them stays."""
    return exact_duplicates(documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed 512.
    The vocabulary is ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` if no path is given."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_counts(documents(spark, tables_dir), file.read(), limit=512)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many words as the table has, mixed to the target shares: a row each time
    a document is taken."""
    return mix(documents(spark, tables_dir), [domain(), "lang", "source"], TARGETS, epochs=MOST_EPOCHS)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier ones."""
    return remove_repeated(documents(spark, tables_dir), length=50).drop("kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document holds too, small
    changes allowed: a row for each passage."""
    return shared_passages(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is kept out of learning."""
    scores = quality_scores(documents(spark, tables_dir), read_parquet(spark, tables_dir, "labels"), ~held_out("doc_id"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = "imagelake") -> DataFrame:
    """Every document's text with surrogates for personal data.  Give a secret
    ``key`` where the originals must not be found by trying."""
    return replace_personal_data(documents(spark, tables_dir), key)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document and all it mixes; a fifth is kept out of learning."""
    found = identify_languages(documents(spark, tables_dir), ~held_out("doc_id"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "languages")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each of the ``pages`` may be kept: by rules for its address, else by the
    standing of its host."""
    return filter_urls(read_parquet(spark, tables_dir, "pages"), URL_RULES)


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, tables_dir), read_parquet(spark, tables_dir, "benchmark"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of seven letters and more with the spelling it is a variant of."""
    return spelling_variants(documents(spark, tables_dir), slip=SLIP)
