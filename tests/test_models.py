"""Stand-in models against brute-force definitions."""

from __future__ import annotations

import numpy as np
import pytest

from imagelake.models.standins import GridMeanEncoder, ThresholdSegmenter, band_edges


@pytest.mark.parametrize("n,bands", [(8, 4), (9, 4), (13, 4), (120, 4), (5, 5)])
def test_bands_cover_every_row_once(n, bands):
    covered = [i for lo, hi in band_edges(n, bands) for i in range(lo, hi)]
    assert covered == list(range(n))


def test_grid_mean_encoder_matches_loops():
    rgb = np.random.default_rng(3).integers(0, 256, size=(13, 10, 3), dtype=np.uint8)
    got = GridMeanEncoder().embed(rgb)
    want = []
    for i in range(4):
        r0, r1 = (i * 13) // 4, ((i + 1) * 13) // 4
        for j in range(4):
            c0, c1 = (j * 10) // 4, ((j + 1) * 10) // 4
            for ch in range(3):
                vals = [int(rgb[r, c, ch]) for r in range(r0, r1) for c in range(c0, c1)]
                want.append(sum(vals) / len(vals) / 255.0)
    assert got.dtype == np.float32 and len(got) == 48
    assert np.array_equal(got, np.array(want, dtype=np.float32))


def test_threshold_masks_bits_and_areas():
    rgb = np.random.default_rng(5).integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    masks = ThresholdSegmenter().segment(rgb)
    total = rgb.astype(int).sum(axis=2)
    assert [m["mask_id"] for m in masks] == [0, 1, 2]
    for m, t in zip(masks, (256, 384, 512)):
        want = total >= t
        bits = np.unpackbits(np.frombuffer(m["bits"], dtype=np.uint8))
        assert len(m["bits"]) == (5 * 7 + 7) // 8
        assert np.array_equal(bits[:35].reshape(5, 7).astype(bool), want)
        assert not bits[35:].any()             # padding bits are zero
        assert m["area"] == int(want.sum()) and (m["height"], m["width"]) == (5, 7)
