"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over consecutive words that looks at some positions and
ignores the rest, so a replaced word hides only the seeds that look at it. Seeds
of benchmark items and of training texts are joined by hash. Around each hit the
two texts are laid over each other and the best common stretch is measured, with
replaced words allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.bits import bit_table, may_hold
from tripfare.llm.tables import stored
from tripfare.llm.words import Words, block_words, mix, text_blocks

#: Word positions that the seeds look at; each finds overlaps that the others can miss.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 6, 8, 9), (0, 1, 5, 7, 8, 10))

_U = np.uint64
_PLACES = mix(np.arange(1, 7, dtype=np.uint64)) | _U(1)


def seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash, first word) of every seed of a block, by mask; masks never reach across texts."""
    n = len(words.hashes)
    last = np.repeat(words.offsets[1:], np.diff(words.offsets))
    for number, mask in enumerate(MASKS):
        count = max(n - mask[-1], 0)
        sums = np.full(count, _U(number))
        for place, k in zip(_PLACES, mask):
            sums += words.hashes[k : k + count] * place
        inside = np.flatnonzero(np.arange(count) + mask[-1] < last[:count])
        yield mix(sums[inside]), inside


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, text) to (item, words, seeds)."""
    for batch in batches:
        yield from _seed_rows(batch, None, ["item", "item_words", "seeds"])


def _seed_rows(batch: pa.RecordBatch, wanted: np.ndarray | None, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each text's words and its seeds that ``wanted`` lets pass; with ``wanted``, only texts that keep a seed."""
    for block in text_blocks(batch.column(1)):
        words, found, at = block_words(block), [], []
        for hashes, first in seeds(words):
            if wanted is not None:
                hit = may_hold(wanted, hashes)
                hashes, first = hashes[hit], first[hit]
            found.append(hashes)
            at.append(first)
        found, at = np.concatenate(found), np.concatenate(at)
        text = np.searchsorted(words.offsets, at, "right") - 1
        order = np.argsort(text, kind="stable")
        found, at, text = found[order], at[order], text[order]
        rows = np.unique(text) if wanted is not None else np.arange(len(block.offsets) - 1)
        columns = [[], []]
        for row in rows:
            low, high = np.searchsorted(text, [row, row + 1])
            start, end = words.offsets[row], words.offsets[row + 1]
            columns[0].append(words.hashes[start:end].view(np.int64))
            columns[1].append([{"hash": int(h), "at": int(a)} for h, a in zip(found[low:high].view(np.int64), at[low:high] - start)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(block.first + rows)), pa.array(columns[0], pa.list_(pa.int64())), pa.array(columns[1], pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int64())])))], names
        )


def best_stretch(text: np.ndarray, item: np.ndarray, shift: int, min_words: int, min_share: float) -> tuple[int, int, int] | None:
    """(start in text, length, equal words) of the best common stretch when item word 0 lies on text word ``shift``.

    An equal word gains what a replaced one costs at ``min_share`` equal words,
    so a stretch keeps that share if it loses nothing. Of those with at least
    ``min_words`` equal words the one with the greatest gain is the best. Gains
    are whole numbers: a stretch with exactly that share counts.
    """
    low, high = max(shift, 0), min(shift + len(item), len(text))
    equal = text[low:high] == item[low - shift : high - shift]
    share = Fraction(min_share).limit_denominator(1_000_000)
    gain = np.concatenate([[0], np.cumsum(np.where(equal, share.denominator - share.numerator, -share.numerator))])
    count = np.concatenate([[0], np.cumsum(equal)])
    last = np.searchsorted(count, count - min_words, "right") - 1  # the latest start with enough equal words, by end
    ends = np.flatnonzero(last >= 0)
    if not len(ends):
        return None
    least = np.minimum.accumulate(gain)[last[ends]]
    best = int(np.argmax(gain[ends] - least))
    end = int(ends[best])
    if gain[end] < least[best]:
        return None
    start = int(np.flatnonzero(gain[: last[end] + 1] == least[best])[-1])
    return low + start, end - start, int(count[end] - count[start])


def _overlaps(min_words: int, min_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, shift, words, item_words in zip(*(c.to_pylist() if i < 3 else c for i, c in enumerate(batch.columns))):
                text, item = words.values.to_numpy(), item_words.values.to_numpy()
                found = best_stretch(text, item, min(shift, 0), min(min_words, len(item)), min_share)
                if found:
                    start, length, equal = found
                    rows.append({"doc_id": doc_id, "item_id": item_id, "start_word": start + max(shift, 0), "n_words": length, "n_equal": equal})
            schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "item_id", "start_word", "n_words", "n_equal")])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_share: float = 0.8) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text, ...) with ``benchmark`` (item_id, text, ...).

    One row per document and item that share a stretch with at least
    ``min_words`` equal words (all words of a shorter item) and at least
    ``min_share`` equal words in it: doc_id, item_id, start_word, n_words,
    n_equal of the best one. Items of fewer words than the shortest mask spans
    are not looked for. Null and empty texts overlap with nothing, rows without
    an id are left out, and repeated rows add nothing. Different texts under one
    item id are all looked for.
    """
    seed_type = "array<struct<hash:long,at:long>>"
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    items = items.select(F.struct("item_id", F.monotonically_increasing_id().alias("number")).alias("item"), "text")
    items = stored(items.mapInArrow(_item_seeds, f"item struct<item_id:long,number:long>, item_words array<long>, seeds {seed_type}"), "benchmark-seeds")
    items = items.select("item.item_id", F.col("item.number").alias("item_text"), "item_words", "seeds")
    item_seeds = items.select("item_text", F.explode("seeds").alias("seed")).select("item_text", "seed.hash", F.col("seed.at").alias("item_at"))

    shared = docs.sparkSession.sparkContext.broadcast(bit_table(item_seeds, "hash"))

    def text_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _seed_rows(batch, shared.value, ["doc_id", "words", "seeds"])

    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = stored(source.mapInArrow(text_seeds, f"doc_id long, words array<long>, seeds {seed_type}"), "text-seeds")
    text_hits = texts.select("doc_id", F.explode("seeds").alias("seed")).select("doc_id", "seed.hash", F.col("seed.at").alias("text_at"))
    hits = text_hits.join(item_seeds, "hash").select("doc_id", "item_text", (F.col("text_at") - F.col("item_at")).alias("shift")).distinct()
    laid_over = hits.join(texts.select("doc_id", "words"), "doc_id").join(items.select("item_text", "item_id", "item_words"), "item_text")
    under_item = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.size("item_words"))
    overlaps = laid_over.select("doc_id", "item_id", "shift", under_item.alias("words"), "item_words").mapInArrow(
        _overlaps(min_words, min_share), "doc_id long, item_id long, start_word long, n_words long, n_equal long"
    )
    best = F.max(F.struct("n_equal", (-F.col("start_word")).alias("place"), "n_words"))
    return overlaps.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("start_word"), "best.n_words", "best.n_equal"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that overlap with the benchmark; see ``benchmark_overlaps``."""
    found = stored(benchmark_overlaps(docs, benchmark, min_words, min_share).select("doc_id").distinct(), "contaminated-ids")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
