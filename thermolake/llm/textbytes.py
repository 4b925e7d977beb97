"""Vectorised work on a batch of texts, seen as one run of UTF-8 bytes.

The operators that need every word, line or byte of a text run inside Spark
tasks on Arrow batches. They look at a batch as one byte array with document
offsets, so a step costs a few numpy passes and no Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

# An odd multiplier has an inverse modulo 2**64, which lets one prefix table
# give the hash of any span.
_BASE = 0x9E3779B97F4A7C15 | 3


def byte_class(chars: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``chars``."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


IS_SPACE = byte_class(SPACES)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and where each text begins, with
    the total length at the end. A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string()).cast(pa.large_binary())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_slices(batch: pa.RecordBatch, text: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``most`` bytes of text, so that working
    memory follows the piece and not the batch. A longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(sizes, dtype=np.int64) - 1).clip(0) // most
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; no run crosses from
    one text into the next."""
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before[edges] = False
    after[edges[1:] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Starts, ends and text numbers of the ``\n``-split lines, in order. A
    text without a line break is one line, an empty text one empty line."""
    breaks = np.flatnonzero(data == 10)
    count = np.searchsorted(breaks, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(count) + 1)
    first = np.zeros(len(owner), bool)
    first[(count[:-1] + np.arange(len(offsets) - 1))] = True
    starts, ends = np.empty(len(owner), np.int64), np.empty(len(owner), np.int64)
    starts[first], starts[~first] = offsets[:-1], breaks + 1
    last = np.roll(first, -1)
    ends[last], ends[~last] = offsets[1:], breaks
    return starts, ends, owner


def running(flags: np.ndarray) -> np.ndarray:
    """How many true values, or what sum, lies before each place."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def mixed(keys: np.ndarray) -> np.ndarray:
    """The 64-bit keys with every input bit spread over every output bit."""
    keys = keys.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(factor)
    keys ^= keys >> np.uint64(33)
    return keys


@lru_cache(maxsize=2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        powers.append(np.multiply.accumulate(table))
    return powers[0], powers[1]


class SpanHashes:
    """64-bit hashes of any span of a sequence from one prefix table. Equal
    spans hash equal wherever they stand, also in other batches."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(10, int(len(values)).bit_length())
        powers, self._inverse = _power_table(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        if values.dtype == np.uint8:
            values = _BYTE_KEYS[values]
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mixed(sums + (ends - starts).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))


    def without(self, starts: np.ndarray, ends: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """What ``of`` gives for the spans if the value at ``left_out`` were not
        there."""
        sums = (self._sums[left_out] - self._sums[starts]) * self._inverse[starts]
        sums += (self._sums[ends] - self._sums[left_out + 1]) * self._inverse[starts + 1]
        return mixed(sums + (ends - starts - 1).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))


_BYTE_KEYS = mixed(np.arange(1, 257, dtype=np.uint64))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs twice or more, and whether it occurred
    earlier in the array."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    often[order[1:]] |= same
    often[order[:-1]] |= same
    return often, again
