"""Segment embeddings and the comparison of encoders against plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from imagelake.models.segments import RegionGridEncoder, SegmentEncoder
from imagelake.models.standins import GridMeanEncoder, ThresholdSegmenter
from imagelake.operators.codecs import decode_image
from imagelake.plans import learn
from imagelake.plans import sql_parts as sql


def decoded(content: bytes) -> np.ndarray | None:
    try:
        return decode_image(content)[0]
    except ValueError:
        return None


def test_whole_image_and_other_encoders():
    """A rectangle as large as the image has the image's own embedding, and encoders that
    know no regions get cut-out images."""
    rgb = np.random.default_rng(1).integers(0, 256, (9, 7, 3)).astype(np.uint8)
    assert (RegionGridEncoder().embed_regions(rgb, np.array([[0, 0, 7, 9]]))[0] == GridMeanEncoder().embed(rgb)).all()
    one, other = (SegmentEncoder(ThresholdSegmenter((0, 766)), e).predict([rgb]) for e in (RegionGridEncoder(), GridMeanEncoder()))
    assert one == other and len(one[0]) == 1


def test_compared_models(spark, duck, tables_dir):
    rows = duck.execute(f"""SELECT c.file_path, s.label, c.clip_embeddings, f.content FROM ({sql.CORPUS}) c JOIN ({learn.SETTLED_LABELS_SQL}) s USING (file_path)
                            JOIN (SELECT DISTINCT {sql.uri('path')} AS file_path, content FROM image_files) f USING (file_path) ORDER BY 1""").fetchall()
    rows = [(p, label, v, decoded(c)) for p, label, v, c in rows]
    rows = [r for r in rows if r[3] is not None]
    labels, wanted = [r[1] for r in rows], {}
    for model, vectors in (("current", [r[2] for r in rows]), ("new", [GridMeanEncoder().embed(r[3]) for r in rows])):
        X = np.array(vectors, float)
        shares = defaultdict(list)
        for i, x in enumerate(X):
            order = [j for j in np.argsort(np.sqrt(((X - x)**2).sum(1)), kind="stable") if j != i][:10]
            shares[labels[i]].append(np.mean([labels[j] == labels[i] for j in order]))
        wanted |= {(model, label): (len(s), np.mean(s)) for label, s in shares.items()}
    found = {(r.model, r.label): (r.images, r.precision_at_10) for r in learn.compare_embedding_models(spark, tables_dir).collect()}
    assert found.keys() == wanted.keys() and found
    assert all(found[x][0] == n and abs(found[x][1] - share) < 1e-9 for x, (n, share) in wanted.items())
