"""Removal of repeated runs of words, found with compressed full-text indexes.

Every task indexes its share of the texts (see ``repeats``): the words that
precede each suffix, in the order of suffixes, held in a wavelet tree of packed
bits. Texts are then read backwards against the index. For each end, the search
goes on to the left for as long as the words read so far occur more than once; stretches
that are matched over the whole ``length`` are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.repeats import Strings, repeated_spans, text_key
from tripfare.llm.words import SAME_CASE, TextBlock, block_words, mix, text_blocks

GRAM_WORDS = 8

_U = np.uint64


class WaveletTree:
    """A sequence of numbers below 2 ** levels as one bit vector for each level, with counts of ones by 64 bits."""

    def __init__(self, values: np.ndarray, levels: int) -> None:
        self.levels = []
        for level in reversed(range(levels)):
            bits = (values >> level) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, ones, len(bits) - int(ones[-1])))
            values = np.concatenate([values[~bits], values[bits]])

    def follow(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Where a boundary ``position`` of the sequence comes to lie at the leaf of ``value``."""
        for level, packed, ones, zeros in self.levels:
            word = position >> 6
            below = (_U(1) << (position & 63).astype(np.uint64)) - _U(1)
            rank = ones[word] + np.bitwise_count(packed[word] & below)
            position = np.where((value >> level) & 1, zeros + rank, position - rank)
        return position


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the compared length. Some suffix must differ from all others."""
    rank, width, n = np.unique(symbols, return_inverse=True)[1], 1, len(symbols)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: n - width] = rank[width:] + 1
        pair = rank * (n + 1) + ahead
        order = np.argsort(pair)
        steps = np.append(False, pair[order][1:] != pair[order][:-1])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(steps)
        width *= 2
        if rank[order[-1]] == n - 1:
            return order


class FmIndex:
    """Index over stretches of symbols; numbers from 1 on stand for the symbols, 0 for the end of a stretch."""

    def __init__(self, stretches: list[np.ndarray], copies: np.ndarray) -> None:
        sizes = np.array([len(s) for s in stretches])
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        inner = np.ones(int(self.ends[-1]) + 1, bool)
        inner[self.ends] = False
        different, numbers = np.unique(np.concatenate(stretches), return_inverse=True)
        self.text = np.zeros(len(inner), np.int64)
        self.text[inner] = numbers + 1
        ordered = self.text + len(stretches)
        ordered[self.ends] = np.arange(len(stretches))  # each end counts as a symbol of its own
        order = suffix_order(ordered)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(different) + 1))])
        self.tree = WaveletTree(self.text[order - 1], int(len(different)).bit_length())
        every = np.arange(len(different) + 1)
        self.leaf = self.tree.follow(every, np.zeros_like(every))
        self.weight = np.concatenate([[0], np.cumsum(np.repeat(copies, sizes + 1)[order])])

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the suffixes that start with ``symbol`` and go on as those between ``low`` and ``high``."""
        both = self.tree.follow(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        base = self.first[symbol] - self.leaf[symbol]
        return base + both[: len(low)], base + both[len(low) :]


def repeated_windows(stretches: list[np.ndarray], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, which of its strings of ``length`` symbols occur more than once, a stretch counting ``copies`` times.

    All stretches are searched at once, each from its end. When a match breaks
    off before symbol b, all strings not judged yet hold the symbols from b to
    the end of the first string. If these do not repeat together, the stretch is done.
    """
    index = FmIndex(stretches, copies)
    start, shortest = index.starts, index.starts + length  # the first string ends at ``shortest``
    marks = np.zeros(len(index.text) + 1, np.int64)
    active = np.arange(len(stretches))
    end, at = index.ends.copy(), index.ends.copy()
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(index.text))
    common, resume = np.full(len(active), -1), np.zeros(len(active), np.int64)  # while the shared part is tested: its start, and the end to go on with
    while len(active):
        new_low, new_high = index.extend(index.text[at[active] - 1], low[active], high[active])
        goes_on = index.weight[new_high] - index.weight[new_low] > 1
        on, off = active[goes_on], active[~goes_on]
        low[on], high[on] = new_low[goes_on], new_high[goes_on]
        at[on] -= 1
        testing = common[on] >= 0
        shared = on[testing & (at[on] == common[on])]  # the shared part repeats: go on string by string
        done = on[~testing & (at[on] == start[on])]
        broken = off[common[off] < 0]  # a shared part that breaks off ends its stretch
        whole = np.concatenate([done, broken])
        whole = whole[end[whole] - at[whole] >= length]
        np.add.at(marks, at[whole], 1)
        np.add.at(marks, end[whole] - length + 1, -1)

        following = np.minimum(end[broken] - 1, at[broken] - 1 + length)
        broken, following = broken[following >= shortest[broken]], following[following >= shortest[broken]]
        resume[broken] = following
        test = at[broken] - 1 < shortest[broken]
        common[broken[test]] = at[broken[test]] - 1
        end[broken] = np.where(test, shortest[broken], following)
        end[shared], common[shared] = resume[shared], -1
        again = np.concatenate([broken, shared])
        at[again], low[again], high[again] = end[again], 0, len(index.text)
        active = np.concatenate([np.setdiff1d(on, np.concatenate([done, shared]), assume_unique=True), again])
    flags = np.cumsum(marks) > 0
    return [flags[a : b - length + 1] for a, b in zip(index.starts, index.ends)]


def _symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    words = block_words(block, case=SAME_CASE)
    return words.hashes, words.offsets


def _gram_hashes(words: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(words) - GRAM_WORDS + 1, np.uint64)
    for k in range(GRAM_WORDS):
        sums = sums * _U(0x9E3779B97F4A7C15) + words[k : k + len(sums)]
    return mix(sums)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, spans) batches to the words that are left of each text."""
    for batch in batches:
        spans = batch.column(2).to_pylist()
        for block in text_blocks(batch.column(1)):
            words, texts = block_words(block, case=SAME_CASE), len(block.offsets) - 1
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            for i in range(texts):
                for span in spans[block.first + i] or ():
                    marks[words.offsets[i] + span["low"]] += 1
                    marks[words.offsets[i] + span["high"]] -= 1
            kept = np.flatnonzero(np.cumsum(marks[:-1]) == 0)
            text = np.searchsorted(words.offsets, kept, "right") - 1
            follows = np.append(False, text[1:] == text[:-1]) if len(kept) else np.zeros(0, bool)
            data, used = block.data.copy(), np.zeros(len(block.data) + 1, np.int64)
            data[words.starts[kept[follows]] - 1] = 0x20
            np.add.at(used, words.starts[kept] - follows, 1)
            np.add.at(used, words.ends[kept], -1)
            used = np.cumsum(used[:-1]) > 0
            bounds = np.concatenate([[0], np.cumsum(used)])[block.offsets].astype(np.int32)
            left = pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(bounds), pa.py_buffer(data[used])])
            n_words = np.diff(words.offsets)
            removed = n_words - np.bincount(text, minlength=texts)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, texts), left, pa.array(n_words, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``docs`` (doc_id, text, ...).

    A word goes if it is covered by ``length`` (at least 9) words in a row that also start
    anywhere else, in the same or another row; they are judged on the input.
    Words are separated by spaces and the controls 9 to 13; ``text`` joins
    those left by single spaces. A null text is empty. Rows may repeat, and so
    may ids; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text_key(text).alias("key"))
    spans = repeated_spans(source, Strings(np.dtype(np.uint64), length, GRAM_WORDS, 2, _symbols, _gram_hashes, repeated_windows))
    return source.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")

