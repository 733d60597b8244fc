"""Document fingerprints: bottom-k sketches of word shingles, as Spark expressions.

A sketch is the ascending array of the ``k`` least distinct shingle hashes of a
text. It estimates the resemblance and containment of two texts and the number
of distinct shingles, and the sketch of a whole is computed from the sketches of
its parts. Words are runs of characters other than white space (space and the
controls 9 to 13), with A-Z in lower case. A text with fewer words than a
shingle has its word sequence as its only shingle; null, empty and blank texts
have an empty sketch.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 256
SHINGLE_WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of a text, an ascending array<bigint> without repeats."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.filter(F.split(folded, "[ \\x09-\\x0D]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        at = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, shingle_words)]))
        count = F.when(F.size(w) == 0, 0).otherwise(F.greatest(F.size(w) - (shingle_words - 1), F.lit(1)))
        return F.slice(F.sort_array(F.array_distinct(F.slice(at, F.lit(1), count))), 1, k)

    return _let(words, hashes)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles taken together, from their sketches."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two sketched shingle sets; 1 if both are empty."""
    shared = _let(merged(a, b, k), lambda m: F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = F.element_at(a, -1) / F.lit(2.0**64) + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too, between 0 and 1; 1 if a is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def fingerprint_string(a: Column) -> Column:
    """A sketch as text: base64 of its hashes, 8 bytes each; empty for an empty sketch."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def merge_sketches(sketches: DataFrame, keys: list[str], column: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of ``keys`` over any number of rows, for example of all documents of a source.

    Repeated hashes are dropped before the shuffle, and each task passes on at
    most ``k`` hashes per group, so large groups are no burden. Groups without
    any shingle have an empty sketch; null keys form a group.
    """
    hashes = sketches.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    least = Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())
    rows = hashes.withColumn("_rank", F.row_number().over(least)).where(F.col("_rank") <= k)
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))
