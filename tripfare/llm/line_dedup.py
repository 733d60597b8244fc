"""Removal of lines that repeat across documents, in DataFrame operations only.

Texts are split at line feeds. Lines are compared by a key: the line without
white space (space and the controls 9 to 13) at its ends and with A-Z in lower
case. Lines whose key is empty are never dropped.

Only 128-bit hashes of the keys are shuffled. They are range-partitioned by
hash and document section, with a secondary sort by document and position, so
that first occurrences stream by in order and a line that a large share of the
documents hold is spread over many partitions. The result is one small row per
document that loses lines: a bitmap of the lines it keeps.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.tables import stored

#: Document ids per section; bounds the rows that one hash brings to one window.
SECTION_IDS = 4096

WHITE_SPACE = " \t\n\x0b\f\r"


def split_lines(text: str | Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def line_keep_bitmaps(docs: DataFrame, min_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_dropped, keep) for each of ``docs`` (doc_id, text, ...) that loses lines.

    A key found in at least ``min_documents`` documents loses its lines; with
    ``keep_first``, the first one by document id and position stays.
    ``min_documents=1`` with ``keep_first`` also drops repeats inside one
    document. ``keep`` maps a block of 64 lines to their keep bits; blocks that
    keep every line are left out. Rows with a null id are never changed;
    repeated rows count as one document and keep the same lines.
    """
    lines = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.posexplode(split_lines(F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase))).alias("position", "line"),
    )
    key = F.btrim("line", F.lit(WHITE_SPACE))
    hashes = stored(
        lines.where(key != "").select("doc_id", "position", F.xxhash64(key).alias("hash"), F.xxhash64(key, F.lit(1)).alias("check")), "line-hashes"
    )

    line = ["hash", "check"]
    ordered = Window.partitionBy(*line, "section").orderBy("doc_id", "position")
    stream = (
        hashes.withColumn("section", F.floor(F.col("doc_id") / SECTION_IDS))
        .repartitionByRange(*line, "section")
        .withColumns({"previous": F.lag("doc_id").over(ordered), "first": F.rank().over(ordered) == 1})
    )
    opens = F.col("previous").isNull()
    documents = F.count(F.when(opens | (F.col("previous") != F.col("doc_id")), 1))
    counts = stream.groupBy(*line).agg(documents.alias("documents"), F.count("*").alias("lines"), F.min("section").alias("first_section"))
    repeated = counts.where((F.col("documents") >= min_documents) & (F.col("lines") > (1 if keep_first else 0)))
    dropped = stream.join(repeated, line)
    if keep_first:
        dropped = dropped.where(~(F.col("first") & (F.col("section") == F.col("first_section"))))

    block = F.floor(F.col("position") / 64).cast("int")
    lost = F.bit_or(F.expr("shiftleft(1L, position % 64)"))
    blocks = dropped.groupBy("doc_id", block.alias("block")).agg(lost.alias("lost"))
    return blocks.groupBy("doc_id").agg(
        F.sum(F.bit_count("lost")).alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("lost").alias("bits")))).alias("keep")
    )


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Kept lines stay in order, joined by line feeds. Documents that lose nothing
    keep their text as it is, null included. See ``line_keep_bitmaps``.
    """
    bitmaps = line_keep_bitmaps(docs, min_documents, keep_first).select(F.col("doc_id").alias("_id"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))

    def kept(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("_keep", F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(bits, i % 64) == 1

    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    text = F.when(F.col("_keep").isNull(), F.col("text")).otherwise(F.array_join(F.filter(split_lines("text"), kept), "\n"))
    return docs.join(bitmaps, F.col("doc_id") == F.col("_id"), "left").select(
        *columns, text.alias("text"), F.size(split_lines("text")).cast("long").alias("n_lines"), F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped")
    )
