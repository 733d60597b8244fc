"""Phrases whose words occur together much more often than apart.

Phrases of two words are counted first, then longer ones from those that are
frequent, one more word at a time:

1. The most frequent words get ranks. Pairs of ranked words fall into square
   tiles of ranks. A tile with many pairs is counted in a dense table, indexed
   by the pair; all other pairs are sorted and their runs counted.
2. Frequent pairs are ranked in turn and count as the left half of three-word
   phrases, and so on.

Tasks count their own texts and Spark adds up what they found. Ranks only speed
up the counting: words and pairs without one are counted all the same. A filter of
fixed size keeps phrases with a rare part from being counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.bits import bit_table, may_hold
from tripfare.llm.tables import stored
from tripfare.llm.words import SPACE, block_words, mix, text_blocks

BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
#: Words or phrases with a rank; bounds what every task holds.
RANKED = 1 << 15
TILE = 256
#: Pairs from which a tile is counted in a dense table.
DENSE_PAIRS = TILE * TILE // 8
#: Pairs that a task counts at a time.
COUNTED_PAIRS = 1 << 21
#: Shares of a language's phrases that are ranked apart before the final order.
RANKING_SHARES = 64

_U = np.uint64


class Ranked(NamedTuple):
    """The most frequent phrases of one length: keys in ascending order, the rank of each, and the words by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    words: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], -1)


def _phrase_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A key for the ``size`` words from each position on, as ``_phrase_key`` makes it."""
    keys = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        turn, part = _U(21 * k % 64), words[k : len(words) - size + 1 + k]
        keys ^= (part << turn) | (part >> (_U(64) - turn))
    return keys


def _phrase_key(size: int) -> Column:
    turned = [F.col("w0")]
    for k in range(1, size):
        turn = 21 * k % 64
        turned.append(F.shiftleft(f"w{k}", turn).bitwiseOR(F.shiftrightunsigned(f"w{k}", 64 - turn)))
    return reduce(Column.bitwiseXOR, turned)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(lang, text) batches to (texts, languages, words, whether each word's piece goes on with the next) by block."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        seeds = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in langs], np.uint64)
        for block in text_blocks(batch.column(1)):
            words = block_words(block, SPACE | BREAKS)
            if not len(words.hashes):
                continue
            text = np.repeat(np.arange(block.first, block.first + len(block.offsets) - 1), np.diff(words.offsets))
            piece = np.cumsum(BREAKS[block.data])[words.starts]
            goes_on = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)
            yield block, langs, text, words._replace(hashes=mix(words.hashes ^ seeds[text])), goes_on


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) batches to (w0, lang, word, n), with a null word for all words of a language."""
    for block, langs, text, words, _ in _texts(batches):
        hashes, example, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        spelled = [block.data[words.starts[i] : words.ends[i]].tobytes().lower() for i in example]
        totals = np.bincount(text)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(hashes, np.zeros(len(found), np.uint64)).view(np.int64)),
                pa.array([langs[text[i]] for i in example] + [langs[i] for i in found]),
                pa.array([*spelled, *[None] * len(found)], pa.binary()).cast(pa.string()),
                pa.array(np.append(counts, totals[found]), pa.int64()),
            ],
            ["w0", "lang", "word", "n"],
        )


def count_pairs(left: np.ndarray, right: np.ndarray, left_rank: np.ndarray, right_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of an example, number) for each different pair (left[i], right[i]); ranks are -1 where there is none."""
    examples, counts = [], []
    ranked = np.flatnonzero((left_rank >= 0) & (right_rank >= 0))
    tile = (left_rank[ranked] // TILE) * (RANKED // TILE) + right_rank[ranked] // TILE
    dense = np.bincount(tile, minlength=1) >= DENSE_PAIRS
    sparse = np.ones(len(left), bool)
    sparse[ranked[dense[tile]]] = False
    in_dense = ranked[dense[tile]]
    order = in_dense[np.argsort(tile[dense[tile]], kind="stable")]
    sizes = np.bincount(tile, minlength=1)[dense]
    for members in np.split(order, np.cumsum(sizes)[:-1]) if len(sizes) else []:
        cell = (left_rank[members] % TILE) * TILE + right_rank[members] % TILE
        table, example = np.bincount(cell, minlength=TILE * TILE), np.zeros(TILE * TILE, np.int64)
        example[cell] = members
        found = np.flatnonzero(table)
        examples.append(example[found])
        counts.append(table[found])
    rest = np.flatnonzero(sparse)
    rest = rest[np.lexsort((right[rest], left[rest]))]
    first = np.ones(len(rest), bool)
    first[1:] = (left[rest][1:] != left[rest][:-1]) | (right[rest][1:] != right[rest][:-1])
    first = np.flatnonzero(first)
    examples.append(rest[first])
    counts.append(np.diff(np.append(first, len(rest))))
    return np.concatenate(examples), np.concatenate(counts)


def _count_phrases(size: int, frequent: np.ndarray, ranked: Ranked, ranked_words: Ranked) -> Callable:
    """(lang, text) batches to (w0, w1, ..., n) for phrases of ``size`` words, whose parts of one word less may be frequent."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(held)
        left = _phrase_keys(words.ravel(), size - 1)[::size]
        example, n = count_pairs(left, words[:, -1], ranked.find(left), ranked_words.find(words[:, -1]))
        columns = [pa.array(np.ascontiguousarray(words[example, k]).view(np.int64)) for k in range(size)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64())], [*[f"w{k}" for k in range(size)], "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs = [], 0
        for _, _, _, words, goes_on in _texts(batches):
            places = len(words.hashes) - size + 1
            if places < 1:
                continue
            part = may_hold(frequent, _phrase_keys(words.hashes, size - 1))
            together = np.logical_and.reduce([goes_on[k : places + k] for k in range(size - 1)])
            found = np.flatnonzero(together & part[:places] & part[1 : places + 1])
            held.append(np.stack([words.hashes[found + k] for k in range(size)], axis=1))
            pairs += len(found)
            if pairs >= COUNTED_PAIRS:
                yield counted(held)
                held, pairs = [], 0
        if pairs:
            yield counted(held)

    return run


def _most_frequent(phrases: DataFrame, size: int) -> Ranked:
    """The ``RANKED`` most frequent phrases of a table of counts."""
    names = [f"w{k}" for k in range(size)]
    top = phrases.orderBy(F.desc("n"), *names).limit(RANKED).select(*names).toArrow()
    words = np.stack([top.column(name).to_numpy() for name in names], axis=1).astype(np.int64).view(np.uint64)
    keys = _phrase_keys(words.ravel(), size)[::size] if len(words) else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    return Ranked(keys[order], order, words)


def _counts_of(phrases: dict[int, DataFrame], first: int, last: int, name: str) -> DataFrame:
    """Counts of the phrases that stand at words ``first`` to ``last`` of a longer one, as column ``name``."""
    size = last - first + 1
    return phrases[size].select(*[F.col(f"w{k}").alias(f"w{first + k}") for k in range(size)], F.col("n").alias(name))


def _scored(phrases: dict[int, DataFrame], size: int) -> DataFrame:
    """(w0, word0, ..., lang, a, l, r, score) for the phrases of one length, by their weakest cut."""
    names = [f"w{k}" for k in range(size)]
    rows = phrases[size].withColumnRenamed("n", "a")
    for k, name in enumerate(names):
        of_word = phrases[1].select(F.col("w0").alias(name), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}_{k}"), *([] if k else ["lang"]))
        rows = rows.join(of_word, name)
    cuts = []
    for k in range(1, size):
        for first, last in ((0, k - 1), (k, size - 1)):
            if last > first:
                rows = rows.join(_counts_of(phrases, first, last, f"n{first}_{last}"), names[first : last + 1])
        a, l, r = (F.col(c).cast("decimal(38,0)") for c in ("a", f"n0_{k - 1}", f"n{k}_{size - 1}"))
        score = F.call_function("div", a * a * 1_000_000, l * r)
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"n0_{k - 1}").alias("l"), F.col(f"n{k}_{size - 1}").alias("r")))
    weakest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    phrase = F.concat_ws(" ", *[f"word{k}" for k in range(size)])
    return rows.select(*names, "lang", phrase.alias("phrase"), "a", weakest.alias("cut")).select(*names, "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _outside_longer(rows: DataFrame, longer: DataFrame, size: int, percent: int) -> DataFrame:
    """``rows`` without the phrases that ``percent`` of the time stand in one and the same longer phrase."""
    names = [f"w{k}" for k in range(size)]
    parts = [longer.select(*[F.col(f"w{k + start}").alias(name) for k, name in enumerate(names)], "n") for start in (0, 1)]
    most = parts[0].union(parts[1]).groupBy(*names).agg(F.max("n").alias("longer"))
    return rows.join(most, names, "left").where(f"longer is null or 100 * longer < {percent} * a").drop("longer")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, longer_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts of ``docs`` (text, lang, ...) are cut into pieces at ``.,;:!?`` and
    line ends and A-Z count as a-z. A phrase is ``2`` to ``max_words``
    neighbouring words of a piece, seen ``a`` >= ``min_count`` times. Cut in
    two, its halves are seen ``l`` and ``r`` times; the score is
    floor(1000000 * a * a / (l * r)) at the cut that makes it lowest. A phrase
    goes if a longer one that holds it is seen at least ``longer_percent`` % as
    often. ``n`` counts all words of the language. Equal scores go by
    ``a``, then by the phrase's bytes.

    A null text is empty, a null language is ``und``; repeated rows count each
    time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "w0 long, lang string, word string, n long").groupBy("w0", "lang", "word").agg(F.sum("n").alias("n"))
    words = stored(counted.where(f"word is null or n >= {min_count}"), "phrase-words")
    phrases = {1: words.where("word is not null")}
    ranked_words = ranked = _most_frequent(phrases[1], 1)
    for size in range(2, max_words + 1):
        names = [f"w{k}" for k in range(size)]
        count = _count_phrases(size, bit_table(phrases[size - 1], _phrase_key(size - 1)), ranked, ranked_words)
        found = texts.mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"]))
        phrases[size] = stored(found.groupBy(*names).agg(F.sum("n").alias("n")).where(f"n >= {min_count}"), "phrase-counts")
        if size < max_words:
            ranked = _most_frequent(phrases[size], size)

    kept = []
    for size in range(2, max_words + 1):
        rows = _scored(phrases, size)
        if size < max_words:
            rows = _outside_longer(rows, phrases[size + 1], size, longer_percent)
        kept.append(rows.select("lang", "phrase", "a", "l", "r", "score", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SHARES)).alias("share")))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    rows = reduce(DataFrame.union, kept)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(f"rank <= {top}")
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(f"rank <= {top}")
    totals = words.where("word is null").select("lang", F.col("n").alias("n"))
    return rows.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
