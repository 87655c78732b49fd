"""Suffix arrays by induced sorting, in whole-array steps of numpy."""

from __future__ import annotations

import numpy as np

BITS = 15  # of a symbol, so that four fit into 64


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one."""
    last = np.r_[np.flatnonzero(text[1:] != text[:-1]), len(text) - 1]
    smaller = np.r_[text[last[:-1]] < text[last[:-1] + 1], True]
    return np.repeat(smaller, np.diff(np.r_[-1, last]))


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from sorted leftmost-smaller ones (``seeds``).

    Larger suffixes take their places from the left: each bucket (first symbol)
    hands on the suffixes one symbol longer, in waves while these fall into the
    bucket itself.  Then smaller ones do the same from the right."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    order = np.full(len(text), -1)
    seed_symbols = text[seeds]
    first = np.searchsorted(seed_symbols, np.arange(len(sizes) + 1))

    def hand_on(suffixes: np.ndarray, to_small: bool) -> None:
        longer = suffixes[suffixes > 0] - 1
        longer = longer[small[longer] == to_small]
        if not len(longer):
            return
        symbols = text[longer]
        by = np.argsort(symbols, kind="stable")
        longer, symbols = longer[by], symbols[by]
        begin = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        counts = np.diff(np.r_[begin, len(symbols)])
        place = np.arange(len(symbols)) - np.repeat(begin, counts)
        found = symbols[begin]
        order[free[symbols] - 1 - place if to_small else free[symbols] + place] = longer
        free[found] += -counts if to_small else counts

    free = ends - sizes
    for symbol in np.flatnonzero(sizes):
        done = ends[symbol] - sizes[symbol]
        while done < free[symbol]:
            done, now = free[symbol], order[done:free[symbol]]
            hand_on(now, False)
        hand_on(seeds[first[symbol]:first[symbol + 1]], False)
    larger, free = free, ends.copy()
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol]
        while done > free[symbol]:
            done, now = free[symbol], order[free[symbol]:done]
            hand_on(now[::-1], True)
        hand_on(order[ends[symbol] - sizes[symbol]:larger[symbol]][::-1], True)
    order[0] = len(text) - 1
    return order


def _packed(text: np.ndarray) -> np.ndarray:
    """The next four symbols of each place as one number; zeros follow the text."""
    text = np.r_[text, 0, 0, 0].astype(np.int64)
    two = text[:-1] << BITS | text[1:]
    return two[:-2] << 2 * BITS | two[2:]


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int | None = None) -> np.ndarray:
    """Length of the common prefix of different suffixes ``a`` and ``b``, up to ``most``."""
    packed, most = _packed(text), len(text) if most is None else most
    length, rows, done = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(rows) and done < most:
        differ = packed[a + done] ^ packed[b + done]
        length[rows] += sum((differ >> k * BITS) == 0 for k in range(4))
        same = np.flatnonzero(differ == 0)
        rows, a, b, done = rows[same], a[same], b[same], done + 4
    return np.minimum(length, most)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of ``text``, how long its suffix and the one before it in
    ``order`` are alike.

    Where the same symbol stands before both, the place before has the same
    neighbour one symbol earlier, so its prefix is one longer.  Only the others are
    compared."""
    places = np.arange(len(text))
    before = np.empty(len(text), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    fresh = (before < 1) | (places == 0)
    fresh |= text[places - 1] != text[np.maximum(before, 1) - 1]
    asked = np.flatnonzero(fresh & (before >= 0))
    length = np.zeros(len(text), np.int64)
    length[asked] = common_prefixes(text, asked, before[asked])
    last = np.maximum.accumulate(np.where(fresh, places, 0))
    return length[last] - (places - last)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order.

    ``text`` holds numbers below 2^15, and ends in 0, which occurs nowhere else."""
    text = text.astype(np.uint16)  # numpy sorts 16 bits in linear time
    small = _types(text)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(left) < 2:
        return _induce(text, small, left)
    guess = _induce(text, small, left[np.argsort(text[left], kind="stable")])
    is_left = np.zeros(len(text), bool)
    is_left[left] = True
    ordered = guess[is_left[guess]]
    # Name the substrings between leftmost-smaller places; equal ones share a name.
    size = np.zeros(len(text), np.int64)
    size[left] = np.diff(np.r_[left, len(text) - 1]) + 1
    one, two = ordered[:-1], ordered[1:]
    new = (size[one] != size[two]) | (common_prefixes(text, one, two, int(size.max())) < size[one])
    names = np.zeros(len(text), np.int64)
    names[ordered] = np.r_[0, np.cumsum(new)]
    # Each round sorts the shorter text of names by twice as many of them.
    rank, width = names[left], 1
    while rank.max() < len(left) - 1:
        pair = rank * (len(left) + 1) + np.r_[rank[width:] + 1, np.zeros(min(width, len(left)), np.int64)][:len(left)]
        _, rank = np.unique(pair, return_inverse=True)
        width *= 2
    return _induce(text, small, left[np.argsort(rank, kind="stable")])
