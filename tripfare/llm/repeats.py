"""Strings of a fixed length that start at more than one place, over all texts.

Texts are sequences of symbols, such as bytes or words. The work is dealt out by
content, so that equal strings meet in one task:

1. Each string belongs to its anchor: the short gram in it with the least hash.
   Equal strings have equal anchors at equal places, so only strings whose
   anchor occurs again can repeat.
2. Strings next to each other with one anchor form a stretch. Different
   stretches go to the task of their anchor once, with their number of copies.
   Where an anchor has very many places, its stretches are first cut into
   pieces, which go by the symbols that all strings of a piece share.
3. An index over the stretches of a task, which the caller supplies, tells which
   of their strings repeat.

Whole texts that occur several times are looked at twice in a task: that is
enough to make all their strings repeat.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.llm.bits import bit_table, may_match
from tripfare.llm.tables import stored
from tripfare.llm.words import TextBlock, text_blocks

#: Places from which an anchor's stretches are cut into pieces.
COMMON_PLACES = 8192
#: Symbols that a task indexes at a time, unless one anchor has more.
INDEXED_SYMBOLS = 1 << 20

_U = np.uint64


class Strings(NamedTuple):
    """What texts are made of, and how to tell which strings repeat.

    ``symbols`` gives the symbols of a block and where each text starts among
    them; ``hashes`` a hash of the ``gram`` symbols from each position on.
    ``repeated`` takes stretches, the copies of each and ``length``, and flags
    the strings that occur more than once. Strings of common anchors go apart by ``piece``.
    """

    symbol: np.dtype
    length: int
    gram: int
    piece: int
    symbols: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]]
    hashes: Callable[[np.ndarray], np.ndarray]
    repeated: Callable[[list[np.ndarray], np.ndarray, int], list[np.ndarray]]


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of values[i:i + width] for every i."""
    rows = -(-len(values) // width)
    table = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    table[: len(values)] = values
    table = table.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def anchors(symbols: np.ndarray, offsets: np.ndarray, kind: Strings) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram hash, first string, number of strings, place of the gram after the first) for each stretch of a block."""
    count = len(symbols) - kind.length + 1
    if count < 1:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    grams = kind.hashes(symbols)
    bits = _U(len(grams).bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # ties go to the leftmost
    anchor = (_sliding_min(ranked, kind.length - kind.gram + 1) & ((_U(1) << bits) - _U(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    valid = text[:count] == text[kind.length - 1 :]
    opens = np.ones(count, bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1] | (text[1:count] != text[: count - 1])
    first = np.flatnonzero(opens & valid)
    closed = np.flatnonzero(np.append(opens | ~valid, True))
    return grams[anchor[first]], first, closed[np.searchsorted(closed, first, "right")] - first, anchor[first] - first


def _profiles(kind: Strings):
    """(key, text) batches to the anchors of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1)):
                symbols, offsets = kind.symbols(block)
                grams, first, n, lead = anchors(symbols, offsets, kind)
                text = np.searchsorted(offsets, first, "right") - 1
                own = np.array(keys[block.first : block.first + len(offsets) - 1], object)
                late = np.zeros(len(own), bool)
                for i, key in enumerate(own):
                    seen[key] += 1
                    late[i] = seen[key] > 2
                kept = np.flatnonzero(~late[text])
                found = pa.StructArray.from_arrays([pa.array(grams[kept].view(np.int64)), pa.array(first[kept] - offsets[text[kept]]), pa.array(n[kept], pa.int32()), pa.array(lead[kept], pa.int32())], ["gram", "first", "n", "lead"])
                texts, starts = np.unique(text[kept], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(kept)), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([pa.array(own[texts], pa.binary()), lists], ["key", "anchors"])

    return run


def _stretches(kind: Strings):
    """(key, text, anchors) batches to stretches; a task passes on the symbols of equal stretches once."""
    names = ["unit", "stretch", "key", "first", "lead", "common", "symbols"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sent = Counter(), set()
        for batch in batches:
            keys, found = batch.column(0).to_pylist(), batch.column(2)
            for block in text_blocks(batch.column(1)):
                rows = []
                symbols, offsets = kind.symbols(block)
                for i, start in enumerate(offsets[:-1].tolist(), block.first):
                    key = keys[i]
                    seen[key] += 1
                    if seen[key] > 2:
                        continue
                    for a in found[i].as_py():
                        low = start + a["first"]
                        piece = symbols[low : low + a["n"] + kind.length - 1].tobytes()
                        name = xxhash.xxh3_64_intdigest(piece) - (1 << 63)
                        new = (a["gram"], name) not in sent
                        sent.add((a["gram"], name))
                        rows.append((a["gram"], name, key if seen[key] == 1 else None, a["first"], a["lead"], a["common"], piece if new else None))
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _dealt(kind: Strings):
    """Different stretches of common anchors to pieces for tasks: (task, unit, stretch, start, copies, symbols)."""
    names = ["task", "unit", "stretch", "start", "copies", "symbols"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                stretch, lead = np.frombuffer(row["symbols"], kind.symbol), row["lead"]
                low, count = 0, len(stretch) - kind.length + 1
                while low < count:
                    last = lead - (lead - low) // kind.piece * kind.piece  # the piece's last string, in this stretch or a longer one
                    shared = stretch[last : last - kind.piece + 1 + kind.length]
                    high = min(last + 1, count)
                    task = (xxhash.xxh3_64_intdigest(shared.tobytes()) - (1 << 63)) ^ row["unit"]
                    rows.append((task, row["unit"], row["stretch"], low, row["copies"], stretch[low : high - 1 + kind.length].tobytes()))
                    low = high
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def runs_of(flags: np.ndarray) -> np.ndarray:
    """(first, past the last) of each run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]))).reshape(-1, 2)


def _judged(kind: Strings):
    """Rows in the order of tasks to (unit, stretch, low, high): the runs of repeated strings of each stretch."""

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        flags = kind.repeated([np.frombuffer(r[5], kind.symbol) for r in rows], np.array([r[4] for r in rows]), kind.length)
        found = [(row[1], row[2], row[3] + int(a), row[3] + int(b)) for row, flag in zip(rows, flags) for a, b in runs_of(flag)]
        columns = zip(*found) if found else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["unit", "stretch", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, symbols = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if symbols >= INDEXED_SYMBOLS and row[0] != held[-1][0]:
                    yield judged(held)
                    held, symbols = [], 0
                held.append(row)
                symbols += len(row[5]) // kind.symbol.itemsize
        if held:
            yield judged(held)

    return run


def repeated_spans(texts: DataFrame, kind: Strings) -> DataFrame:
    """(key, spans) for the texts that hold repeated strings; a span (low, high) covers such strings, in symbols.

    ``texts`` has the columns key, made by ``text_key``, and text. Spans can overlap.
    """
    texts = texts.select("key", "text")
    profiles = stored(texts.mapInArrow(_profiles(kind), "key binary, anchors array<struct<gram:long,first:long,n:int,lead:int>>"), "repeat-anchors")
    places = profiles.select("key", F.explode("anchors").alias("at")).select("key", "at.*")
    again = places.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1")
    anchor = F.struct("gram", "first", "n", "lead", (F.col("places") >= COMMON_PLACES).alias("common"))
    wanted = stored(places.join(again, "gram").groupBy("key").agg(F.collect_set(anchor).alias("anchors")), "repeat-candidates")
    around = texts.where(may_match(bit_table(wanted, F.xxhash64("key")), F.xxhash64("key"))).join(wanted, "key").select("key", "text", "anchors")
    schema = "unit long, stretch long, key binary, first long, lead int, common boolean, symbols binary"
    stretches = stored(around.mapInArrow(_stretches(kind), schema), "repeat-stretches")

    counted = [F.count("*").alias("copies"), F.max("symbols").alias("symbols")]
    few = stretches.where("not common").select("unit", "stretch", "symbols").repartition("unit")  # shuffled once: equal stretches have equal anchors
    whole = few.groupBy("unit", "stretch").agg(*counted).select(F.col("unit").alias("task"), "unit", "stretch", F.lit(0).alias("start"), "copies", "symbols")
    common = stretches.where("common").groupBy("unit", "stretch").agg(*counted, F.max("lead").alias("lead"))
    pieces = common.mapInArrow(_dealt(kind), "task long, unit long, stretch long, start int, copies long, symbols binary").repartition("task")
    runs_type = "unit long, stretch long, low long, high long"
    judged = reduce(DataFrame.unionAll, [rows.sortWithinPartitions("task").mapInArrow(_judged(kind), runs_type) for rows in (whole, pieces)])
    runs = judged.groupBy("unit", "stretch").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    found = stretches.where("key is not null").select("key", "unit", "stretch", "first").join(runs, ["unit", "stretch"])
    spans = F.transform("runs", lambda r: F.struct((F.col("first") + r["low"]).alias("low"), (F.col("first") + r["high"] + (kind.length - 1)).alias("high")))
    return found.select("key", spans.alias("spans")).groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
