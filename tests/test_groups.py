"""Linked groups against a plain search, and labels with the vectors of their time."""

from __future__ import annotations

import random
from datetime import datetime

from imagelake.operators.groups import linked_groups
from imagelake.operators.labels import vectors_when_labelled


def test_groups_match_a_plain_search(spark):
    """Made-up links: a long chain in mixed order, a star, random ones, repeats and self-links."""
    rng = random.Random(1)
    chain = rng.sample(range(100, 200), 60)
    pairs = [*zip(chain, chain[1:]), *((300, n) for n in range(301, 340)), (7, 7), (1, 2), (2, 1), (1, 2),
             *((rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(40))]
    group = {n: n for pair in pairs if pair[0] != pair[1] for n in pair}
    for _ in group:
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    sizes = list(group.values())
    got = linked_groups(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, got)) == sorted((n, g, sizes.count(g)) for n, g in group.items())
    assert linked_groups(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_vector_of_the_moment(spark):
    """Made-up acts before, at and after changes of one file."""
    day = [None, *(datetime(2026, 1, d) for d in range(1, 9))]
    labels = spark.createDataFrame([("f", " Cat", day[d], "ann") for d in (1, 2, 3, 5, 7, 7)],
                                   "file_path string, label string, labeled_at timestamp, labeled_by string")
    feed = spark.createDataFrame(
        [("f", [2.0], 9, "insert", 1, day[2]), ("f", [0.0], 9, "update_preimage", 2, day[4]), ("f", None, 9, "delete", 2, day[4]),
         ("f", [3.0], 9, "insert", 3, day[6]), ("f", [4.0], 9, "update_postimage", 4, day[8])],
        "file_path string, clip_embeddings array<float>, id long, _change_type string, _commit_version long, _commit_timestamp timestamp")
    stored = spark.createDataFrame([("f", [1.0])], "file_path string, clip_embeddings array<float>")
    got = vectors_when_labelled(labels, feed, stored, dim=1).orderBy("labeled_at").collect()
    assert [(r.label, r.labeled_at.day, r._commit_version, r.clip_embeddings) for r in got] == [
        ("cat", 1, None, [1.0]), ("cat", 2, 1, [2.0]), ("cat", 3, 1, [2.0]), ("cat", 7, 3, [3.0])]
