"""Saving and reading managed tables; the embedding-table step; samples; audits."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from imagelake.models.standins import GridMeanEncoder
from imagelake.operators.audit import key_counts, reconcile
from imagelake.operators.codecs import encode_png
from imagelake.operators.tables_ops import distinct_keys, embedding_table, sample_inputs
from imagelake.sources.tables import (CHANGE_FEED_PROPERTY, read_table, save_table,
                                      table_properties)


@pytest.fixture()
def name():
    return f"imagelake_test_{uuid.uuid4().hex[:8]}.embeddings"


def _rows(spark):
    return spark.createDataFrame(
        [("file:///a.jpg", [1.0, float("nan")], 1), ("file:///a.jpg", None, 2),
         ("file:///b%20c.jpg", [0.5], 3)],
        "file_path string, clip_embeddings array<float>, id bigint")


def test_save_modes_and_properties(spark, name):
    df = _rows(spark)
    save_table(df, name, properties={CHANGE_FEED_PROPERTY: "true"})
    assert table_properties(spark, name)[CHANGE_FEED_PROPERTY] == "true"
    back = read_table(spark, name)
    assert back.schema == df.schema
    got = sorted((r.file_path, str(r.clip_embeddings), r.id) for r in back.collect())
    assert got == sorted((r.file_path, str(r.clip_embeddings), r.id) for r in df.collect())
    with pytest.raises(Exception):
        save_table(df, name)                  # the default mode refuses to replace a table
    save_table(df, name, mode="append")
    assert read_table(spark, name).count() == 6
    save_table(df, name, mode="overwrite")
    assert read_table(spark, name).count() == 3


def test_key_counts_count_null_once_and_empty_input(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    r = key_counts(df, "k").collect()[0]
    assert (r.total_rows, r.unique_keys, r.repeated_keys, r.repeated_rows) == (5, 3, 2, 4)
    empty = key_counts(df.where(F.lit(False)), "k").collect()[0]
    assert tuple(empty) == (0, 0, 0, 0)
    rec = reconcile(df, df.where(F.col("k") == "a"), "k", "k").collect()[0]
    assert tuple(rec) == (5, 3, 2, 1)


def test_embedding_table_keeps_failures_and_ids_unique(spark):
    # Made-up image bytes for the test.
    import numpy as np
    good = encode_png(np.full((8, 8, 3), 128, dtype=np.uint8))
    df = spark.createDataFrame([("file:///x.jpg", good), ("file:///y.jpg", b"junk")],
                               "file_path string, content binary")
    out = embedding_table(df, GridMeanEncoder()).collect()
    assert len(out) == 2 and len({r.id for r in out}) == 2
    by = {r.file_path: r.clip_embeddings for r in out}
    assert by["file:///y.jpg"] is None and len(by["file:///x.jpg"]) == 48
    assert "content" not in embedding_table(df, GridMeanEncoder()).columns


def test_repeatable_sample_and_distinct_keys(spark):
    df = spark.createDataFrame([("c",), ("a",), ("b",), ("a",)], "path string").repartition(3)
    assert [r.path for r in sample_inputs(df, 2, "path").collect()] == ["a", "a"]
    assert sorted(r.path for r in distinct_keys(df, "path").collect()) == ["a", "b", "c"]
