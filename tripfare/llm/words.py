"""Word and shingle hashes of whole texts, computed for an Arrow column at a time.

A word is a run of characters other than space and the controls 9 to 13, and A-Z
count as a-z, unless the caller says otherwise. All functions work on the UTF-8 bytes of many texts at once, so
the cost per word is a few vector operations and no Python object is made for
it. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_U = np.uint64
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[65:91] += 32
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U(27))
    h = h * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_STEP))
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64) * _U(_STEP)) | _U(1)
_powers = {_STEP: np.ones(1, np.uint64), _STEP_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


class TextBlock(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a column; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of a string column in blocks of about ``max_bytes``; a longer text is a block of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Hashes and byte spans of the words of a block; text i has words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def gram_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[starts[i]:ends[i]] for every i, from running sums that are shifted back to the start."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power_table(_STEP, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_STEP_INVERSE, len(data) + 1)[starts])


def block_words(block: TextBlock, separators: np.ndarray = SPACE, case: np.ndarray = LOWER_CASE) -> Words:
    """The words of every text of a block; ``separators`` flags the bytes between words, ``case`` replaces each byte."""
    data, offsets = block.data, block.offsets
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros_like(offsets))
    space = separators[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < n]] = True
    after[offsets[1:] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    hashes, lower, i = np.empty(len(starts), np.uint64), case[data], 0
    while i < len(starts):  # a long text is hashed a stretch at a time, to bound the running sums
        j = int(np.searchsorted(starts, starts[i] + BLOCK_BYTES))
        hashes[i:j] = gram_sums(lower[starts[i] : ends[j - 1]], starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def block_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the offsets of each text's among them.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h, n = words.hashes, len(words.hashes)
    lengths = np.diff(words.offsets)
    sums = np.full(n, _U(size))
    for k in range(min(size, n)):
        sums[: n - k] += h[k:] * _PLACE[k]
    keep = np.ones(n, bool)
    tail = words.offsets[1:, None] - 1 - np.arange(size - 1)
    keep[tail[tail >= words.offsets[:-1, None]]] = False
    for i in np.flatnonzero((lengths > 0) & (lengths < size)):
        first, length = words.offsets[i], int(lengths[i])
        sums[first] = (h[first : first + length] * _PLACE[:length]).sum() + _U(length)
        keep[first] = True
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(counts)])


def distinct_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text of a column, its distinct shingle hashes in ascending order."""
    for block in text_blocks(column):
        shingles, offsets = block_shingles(block_words(block), size)
        for i in range(len(offsets) - 1):
            yield np.unique(shingles[offsets[i] : offsets[i + 1]])
