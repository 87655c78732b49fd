"""Suffix arrays against plain sorting."""

from __future__ import annotations

import os

import numpy as np
import pytest

from imagelake.llm.suffixes import common_prefixes, permuted_common_prefixes, suffix_array


@pytest.mark.parametrize("symbols", [1, 2, 3, 30])
def test_suffix_array(symbols):
    rng = np.random.default_rng(symbols)
    for size in [0, 1, 2, 3, 5, 8, 20, 60, 300] * 4:
        text = np.r_[rng.integers(1, symbols + 1, size), 0]
        if size > 50:  # repeated stretches
            text[30:50] = text[5:25]
        plain = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        order = suffix_array(text)
        assert order.tolist() == plain
        prefixes = permuted_common_prefixes(text, order)
        for a, b in zip(plain, plain[1:]):
            assert prefixes[b] == len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()]))
        assert prefixes[plain[0]] == 0


def test_common_prefixes():
    text = np.array([1, 2, 1, 2, 1, 3, 0])
    assert common_prefixes(text, np.array([0, 0, 6]), np.array([2, 1, 5]), 9).tolist() == [3, 0, 0]
    assert common_prefixes(text, np.array([0]), np.array([2]), 2).tolist() == [2]
