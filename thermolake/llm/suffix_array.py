"""Suffix arrays by induced sorting, and permuted common prefixes.

A suffix is small if it sorts before the one that starts a place later, else
large. The small suffixes that follow a large one are sorted first: their
texts up to the next such place are named in order, and the string of names is
sorted by the same method. All other suffixes follow from them in two passes.
"""

from __future__ import annotations

import numpy as np


# With more suffixes than this per symbol, a bucket is worth a vectorised step.
BUCKET_SIZE = 500


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` have in common, counted
    up to ``most`` for each pair."""
    length = np.zeros(len(a), np.int64)
    open_pairs = np.flatnonzero(a != b)
    at = 0
    while len(open_pairs):
        x, y = a[open_pairs] + at, b[open_pairs] + at
        inside = np.maximum(x, y) < len(text)
        open_pairs, x, y = open_pairs[inside], x[inside], y[inside]
        open_pairs = open_pairs[text[x] == text[y]]
        at += 1
        length[open_pairs] = at
        if most is not None:
            open_pairs = open_pairs[most[open_pairs] > at]
    return length


def _fill_buckets(text: np.ndarray, kind: np.ndarray, order: np.ndarray, bounds: np.ndarray, from_end: bool = False) -> None:
    """One pass over ``order``, a bucket of equal first symbols at a time: the
    suffix that starts a place before each one found, if it is of the ``kind``,
    takes the next slot of its bucket. The pass from the end is the same one
    over the reversed order."""
    symbols = len(bounds) - 1
    if from_end:
        order, bounds = order[::-1], len(text) - bounds[::-1]
    free = bounds[:-1].copy()

    def spread(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[kind[before]]
        bucket = text[before]
        if from_end:
            bucket = symbols - 1 - bucket
        by_bucket = np.argsort(bucket.astype(np.uint16), kind="stable")
        bucket = bucket[by_bucket]
        order[free[bucket] + np.arange(len(bucket)) - np.searchsorted(bucket, bucket)] = before[by_bucket]
        free[:] += np.bincount(bucket, minlength=symbols)

    for k in range(symbols):
        at = bounds[k]
        while at < free[k]:
            at, start = free[k], at
            spread(order[start:at])
        spread(order[at : bounds[k + 1]])


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes, sorted as far as the order of ``seeds``, the small
    suffixes that follow a large one, tells."""
    bounds = np.r_[0, np.cumsum(np.bincount(text))]
    by_symbol = np.argsort(text[seeds], kind="stable")
    symbols = text[seeds][by_symbol]
    from_end = np.searchsorted(symbols, symbols, side="right") - np.arange(len(symbols))
    # Place 0 stands for an empty slot: no suffix comes before it.
    slots = np.zeros(len(text), np.int64)
    slots[bounds[symbols + 1] - from_end] = seeds[by_symbol]
    if len(text) > BUCKET_SIZE * len(bounds):
        _fill_buckets(text, ~small, slots, bounds)
        _fill_buckets(text, small, slots, bounds, from_end=True)
        return slots
    order, symbol = slots.tolist(), text.tolist()

    large = (~small).tolist()
    free = bounds[:-1].tolist()
    for place in order:
        if large[place - 1]:
            found = symbol[place - 1]
            order[free[found]] = place - 1
            free[found] += 1

    is_small = small.tolist()
    is_small[-1] = False
    free = (bounds[1:] - 1).tolist()
    for place in reversed(order):
        if is_small[place - 1]:
            found = symbol[place - 1]
            order[free[found]] = place - 1
            free[found] -= 1
    return np.array(order, np.int64)


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of a text that ends in its only 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    steps = np.diff(text)
    turns = np.flatnonzero(steps)
    small = np.r_[steps[turns[np.searchsorted(turns, np.arange(len(steps)))]] > 0, True]
    seed = np.r_[False, small[1:] & ~small[:-1]]
    seeds = np.flatnonzero(seed)

    order = _induced(text, small, seeds)
    order = order[seed[order]]
    size = np.zeros(len(text), np.int64)
    size[seeds] = np.diff(np.r_[seeds, len(text) - 1]) + 1
    before, after = order[:-1], order[1:]
    alike = np.flatnonzero(size[before] == size[after])
    same = np.zeros(len(before), bool)
    same[alike] = _common(text, before[alike], after[alike], size[before[alike]]) == size[before[alike]]
    names = np.zeros(len(text), np.int64)
    names[order] = np.r_[0, np.cumsum(~same)]
    if same.any():
        order = seeds[_sorted_suffixes(names[seeds])]
    return _induced(text, small, order)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The places of ``text``, an array of integers from 0, in the order of the
    suffixes that start there."""
    return _sorted_suffixes(np.r_[text.astype(np.int64) + 1, 0])[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of ``text``, how many symbols its suffix shares with the
    one before it in ``order``. Where the symbols in front of both are equal,
    the number is one less than at the place before, so only the rest is
    compared."""
    if not len(text):
        return np.zeros(0, np.int64)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    follows = before > 0
    follows[0] = False
    at = np.flatnonzero(follows)
    follows[at] = text[at - 1] == text[before[at] - 1]
    heads = np.flatnonzero(~follows)
    shared = np.zeros(len(heads), np.int64)
    real = before[heads] >= 0
    shared[real] = _common(text, heads[real], before[heads[real]])
    head = np.cumsum(~follows) - 1
    return shared[head] - (np.arange(len(text)) - heads[head])
