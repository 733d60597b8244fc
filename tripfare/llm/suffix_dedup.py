"""Removal of repeated passages, found with suffix arrays.

Every byte goes that is covered by a string of ``length`` bytes that starts
anywhere else too, in the same or another text. Strings are judged on the input.

Every task gets its share of the texts (see ``repeats``) and sorts their
suffixes in two stages: suffixes smaller than their successors are sorted
directly, the others follow from them in one scan over the buckets of first
bytes. Common prefixes of neighbours in that order tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.repeats import Strings, repeated_spans, text_key
from tripfare.llm.words import BLOCK_BYTES, TextBlock, gram_sums

GRAM_BYTES = 64


def suffix_order(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The positions ``wanted`` in the order of their suffixes, exact for the first ``length`` bytes.

    ``text`` must go on for ``length`` bytes after the last wanted position.
    """
    n = len(text) - length
    step = text[1 : n + 1].astype(np.int16) - text[:n]
    change = np.where(step != 0, np.arange(n), n - 1)
    change = np.minimum.accumulate(change[::-1])[::-1]
    larger = step[change] < 0  # than the successor; a run of one byte is as its end
    next_smaller = np.minimum.accumulate(np.where(larger, n - 1, np.arange(n))[::-1])[::-1]
    larger[n - 1] = False
    needed = np.zeros(n + 1, np.int32)
    np.add.at(needed, wanted, 1)
    np.add.at(needed, next_smaller[wanted] + 1, -1)
    needed = np.cumsum(needed)[:n] > 0

    direct = np.flatnonzero(needed & ~larger)
    keys = sliding_window_view(text, length)[direct].view(f"S{length}").ravel()
    direct = direct[np.argsort(keys)]
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced = needed & larger
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = waiting[byte]
        run = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        while len(run):
            run = run[run > 0] - 1
            run = run[induced[run] & (text[run] == byte)]
            bucket.append(run)
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        placed = np.concatenate(bucket)
        order.append(placed)
        before = placed[placed > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            first = text[before]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(before, cuts):
                waiting[text[part[0]]].append(part)
    order = np.concatenate(order)
    keep = np.zeros(n, bool)
    keep[wanted] = True
    return order[keep[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, up to ``length`` bytes; 0 for the first."""
    windows, found = sliding_window_view(text, length), np.zeros(len(order), np.int64)
    for low in range(1, len(order), 1 << 15):
        part = slice(low, low + (1 << 15))
        differ = windows[order[part]] != windows[order[low - 1 : part.stop - 1][: len(order[part])]]
        found[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    return found


def repeated_strings(stretches: list[np.ndarray], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, which of its strings of ``length`` bytes occur more than once, a stretch counting ``copies`` times."""
    text = np.concatenate([*stretches, np.zeros(length + 1, np.uint8)])
    sizes = np.array([len(s) for s in stretches])
    counts = sizes - length + 1
    ends = np.cumsum(counts)
    stretch = np.repeat(np.arange(len(sizes)), counts)
    wanted = np.arange(ends[-1]) + stretch * (length - 1)
    order = suffix_order(text, wanted, length)
    group = np.cumsum(common_prefixes(text, order, length) < length)
    place = order - np.searchsorted(np.cumsum(sizes), order, "right") * (length - 1)
    total = np.bincount(group, weights=copies[stretch[place]])
    repeated = np.zeros(len(wanted), bool)
    repeated[place] = total[group] > 1
    return np.split(repeated, ends[:-1])


def _symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    return block.data, block.offsets


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    grams = np.empty(len(data) - GRAM_BYTES + 1, np.uint64)
    for low in range(0, len(grams), BLOCK_BYTES):
        places = np.arange(min(BLOCK_BYTES, len(grams) - low))
        grams[low : low + len(places)] = gram_sums(data[low : low + len(places) + GRAM_BYTES - 1], places, places + GRAM_BYTES)
    return grams


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, spans) batches to what is left of each text."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            text = text.as_buffer().to_pybytes()
            pieces, end, n_spans = [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["low"]):
                if span["low"] > end or not n_spans:
                    pieces.append(text[end : span["low"]])
                    n_spans += 1
                end = max(end, span["high"])
            pieces.append(text[end:])
            kept.append(b"".join(pieces))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n_spans)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) for every row of ``docs`` (doc_id, text, ...).

    ``kept`` holds the remaining UTF-8 bytes, which can cut a character in two;
    ``n_spans`` counts maximal removed runs. ``length`` is at least 65. Null
    texts count as empty; texts shorter than ``length`` stay whole. Rows may
    repeat, and so may ids; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text_key(text).alias("key"))
    spans = repeated_spans(source, Strings(np.dtype(np.uint8), length, GRAM_BYTES, 8, _symbols, _gram_hashes, repeated_strings))
    return source.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long")
