"""Similarity join of documents on word shingles, by partition signatures.

Two documents are linked when their shingle sets have a Jaccard similarity of
at least ``min_percent`` / 100; the join finds every link and returns the groups
that links connect.

Candidates come from partition enumeration. The shingle domain is hashed into
``n`` parts. A set of ``s`` shingles and a linked one differ in at most
``k = s * (100 - p) // p`` shingles, so they agree on all but ``k`` parts. Both
rank their parts in one order that depends only on the parts' content (fullest
first) and sign the first ``k + 1``: the best part on which they agree has at
most ``k`` others above it in either ranking, so both sign it. Empty parts are
not signed: a set that fills too few parts for that also signs another partition
of the domain, and so on until one spreads it enough. ``n`` is common
to all sets of a size band; bands overlap by the factor that linked sizes can
differ by. Documents with equal sets count as one throughout.

Sets that share a signature are compared in turns. First each set meets one
other, the one that most of its signatures name; that connects most near-copies.
Only pairs under one signature whose sets are still unconnected follow, and of the
pairs between the same two groups a few are compared at a time, as one link
connects them. So chains of chance matches never put many documents into one unit
of work. An outline of 128 bytes, which tells how many shingles two sets differ in
at least, rules out most pairs before whole sets are shuffled.

Many variants of one text share signatures, though only some of them are linked.
Pairs under such a signature are not listed: blocks of outlines are compared, and
only pairs that may be links become rows. The comparisons still grow with the square
of the number of variants, at 128 bytes each and in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.bits import bit_table, may_hold
from tripfare.llm.components import connected_components
from tripfare.llm.tables import stored
from tripfare.llm.words import distinct_shingles, mix

#: Sets that are compared with one other set at a time.
BLOCK_SETS = 512
#: Bits of an outline; sets of more than twice as many shingles are hardly told apart by it.
OUTLINE_BITS = 1024
#: Pairs that are first compared between two groups; each later turn takes eight times as many.
FIRST_PAIRS = 8

#: Sets under one signature from which on their pairs are no longer listed but compared in blocks.
LISTED_SETS = 64
#: Sets of such a block.
BLOCK_OUTLINES = 8192

_U = np.uint64


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a whole set; equal sets have equal keys."""
    return int(mix(np.array([mix(shingles).sum() + _U(len(shingles))], np.uint64)).view(np.int64)[0])


def signatures(shingles: np.ndarray, min_percent: int) -> np.ndarray:
    """Signatures of one set of distinct hashes; any two linked, unequal sets share at least one."""
    size = len(shingles)
    differ = size * (100 - min_percent) // min_percent
    if not differ:
        return np.zeros(0, np.int64)
    own = size.bit_length() - 1
    bands = [own, own - 1] if size * min_percent <= 100 << own else [own]
    found = []
    for band in bands:
        largest = (100 << (band + 1)) // min_percent
        most = largest * (100 - min_percent) // min_percent
        parts = most + most // 3 + 2
        filled, partition = 0, 0
        while filled <= differ:  # a linked set goes on as long, or shares a part before
            partition += 1
            spread = mix(shingles ^ _U(0x5851F42D4C957F2D * partition % (1 << 64)))
            part = ((spread >> _U(32)) * _U(parts)) >> _U(32)
            order = np.argsort(part)
            counts = np.bincount(part.astype(np.int64), minlength=parts)
            filled = np.count_nonzero(counts)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread[order])])
            ends = np.cumsum(counts)
            content = sums[ends] - sums[ends - counts]
            best = np.lexsort((content, counts))[-min(differ + 1, filled) :]
            found.append(mix(content[best] + mix(best.astype(np.uint64) * _U(64) + _U(band))))
    return np.concatenate(found).view(np.int64)


def outline(shingles: np.ndarray) -> bytes:
    """For each of ``OUTLINE_BITS`` parts of the domain, whether the set has an odd number of shingles there."""
    part = (mix(shingles) % _U(OUTLINE_BITS)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=OUTLINE_BITS) & 1).tobytes()


def may_link(a: Column, b: Column, sizes: Column, min_percent: int) -> Column:
    """Whether sets with outlines ``a`` and ``b`` can be linked; ``sizes`` is the sum of their sizes.

    Every odd part in which the outlines differ holds a shingle of one set only,
    so no link is ruled out.
    """

    def run(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(side.to_pylist()), np.uint64).reshape(len(side), -1) for side in (a, b))
        differ = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
        return pa.array(differ * (100 + min_percent) <= sizes.to_numpy() * (100 - min_percent))

    run.__annotations__ = {"a": pa.Array, "b": pa.Array, "sizes": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "boolean")(a, b, sizes)


def _profiles(size: int, min_percent: int):
    """(id, text) batches to the size, key, outline and signatures of each text's set; a task signs equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = set()
        for batch in batches:
            counts, keys, outlines, signs = [], [], [], []
            for shingles in distinct_shingles(batch.column(1), size):
                key = set_key(shingles) if len(shingles) else None
                new = key is not None and key not in signed
                counts.append(len(shingles))
                keys.append(key)
                outlines.append(outline(shingles) if new else None)
                signs.append(signatures(shingles, min_percent) if new else None)
                signed.add(key)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(outlines, pa.binary()), pa.array(signs, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "outline", "signatures"])

    return run


def _sets(size: int, wanted: Broadcast[np.ndarray]):
    """(id, text) batches to the keys and packed sets of the texts whose id can be ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(0)))
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column(0).to_numpy())))
            sets = list(distinct_shingles(batch.column(1), size))
            keys, packed = pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, packed], ["id", "set_key", "shingles"])

    return run


def linked_pairs(keys: np.ndarray, sets: list[np.ndarray], left: np.ndarray, min_percent: int) -> list[tuple[int, int]]:
    """Links from the sets marked ``left`` to all others, less those that earlier links already connect."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marks, root, found = np.zeros(len(values), np.int32), np.arange(len(sets)), []
    for i in np.flatnonzero(left):
        own = codes[starts[i] : starts[i] + sizes[i]]
        marks[own] = 1
        shared = np.add.reduceat(marks[codes], starts)
        marks[own] = 0
        for j in np.flatnonzero((100 * shared >= min_percent * (sizes + sizes[i] - shared)) & (root != root[i])):
            if root[j] != root[i]:
                found.append((int(keys[i]), int(keys[j])))
                root[root == root[j]] = root[i]
    return found


def _close(min_percent: int):
    """Pairs of unconnected sets from two blocks (or within one) that their outlines let be links."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # The largest group comes last, so that its sets are not compared with each other.
        rows = rows.iloc[np.argsort(rows.groupby("root")["root"].transform("size").to_numpy(), kind="stable")]
        keys, roots, blocks, sizes = (rows[c].to_numpy() for c in ("set_key", "root", "block", "n_shingles"))
        outlines = np.frombuffer(b"".join(rows["outline"]), np.uint64).reshape(len(rows), -1)
        found = [np.zeros((0, 2), np.int64)]
        for i in np.flatnonzero(roots != roots[-1]):
            fit = (roots[i + 1 :] != roots[i]) & ((blocks[i + 1 :] != blocks[i]) | (key[1] == key[2]))
            fit &= 100 * np.minimum(sizes[i + 1 :], sizes[i]) >= min_percent * np.maximum(sizes[i + 1 :], sizes[i])
            others = i + 1 + np.flatnonzero(fit)
            differ = np.bitwise_count(outlines[others] ^ outlines[i]).sum(axis=1, dtype=np.int64)
            near = keys[others[differ * (100 + min_percent) <= (sizes[others] + sizes[i]) * (100 - min_percent)]]
            found.append(np.column_stack([np.minimum(near, keys[i]), np.maximum(near, keys[i])]))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return run


def _links(min_percent: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        pairs = linked_pairs(rows["set_key"].to_numpy(), sets, (rows["set_key"] == key[0]).to_numpy(), min_percent)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return run


def _apart(rows: DataFrame, group: str) -> DataFrame:
    """The ``rows`` of signatures under which more than one ``group`` is left."""
    same = Window.partitionBy("signature")
    return rows.withColumns({"low": F.min(group).over(same), "high": F.max(group).over(same)}).where("low != high").drop("low", "high")


def _met(shared: DataFrame) -> DataFrame:
    """(a, b): for each set another one that most of its signatures name.

    Each names the set that shares most signatures with others: of the variants
    of a text, the one with the fewest changes of its own.
    """
    known = shared.withColumn("known", F.count("*").over(Window.partitionBy("set_key")))
    named = known.withColumn("b", F.max_by("set_key", F.struct("known", "set_key")).over(Window.partitionBy("signature"))).where("set_key != b")
    counts = named.groupBy(F.col("set_key").alias("a"), "b").count()
    return counts.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _near(pairs: DataFrame, keepers: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set keys that their outlines let be links."""
    for end in "ab":
        pairs = pairs.join(keepers.select(F.col("set_key").alias(end), F.col("n_shingles").alias(f"{end}_size"), F.col("outline").alias(f"{end}_outline")), end)
    return pairs.where(may_link(F.col("a_outline"), F.col("b_outline"), F.col("a_size") + F.col("b_size"), min_percent)).select("a", "b")


def _verified(pairs: DataFrame, source: DataFrame, keepers: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links among the stored ``pairs`` (a, b) that connect the same sets as all of theirs, by comparison of whole sets."""
    # All sets that meet set b are one unit of work, or several if they are many.
    units = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("units"))
    met = pairs.join(units, "b").select("b", F.pmod(F.xxhash64("a"), F.col("units")).cast("int").alias("unit"), F.col("a").alias("set_key"))
    places = met.union(met.select("b", "unit", F.col("b").alias("set_key")).distinct())
    wanted = stored(places.join(keepers.select("set_key", "id"), "set_key"), "similar-candidates")
    ids = source.sparkSession.sparkContext.broadcast(bit_table(wanted, "id"))
    sets = source.mapInArrow(_sets(shingle_words, ids), "id long, set_key long, shingles binary").join(wanted, ["id", "set_key"])
    return stored(sets.groupBy("b", "unit").applyInPandas(_links(min_percent), "a long, b long"), "similar-links")


def _with_root(rows: DataFrame, roots: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the group of the set ``key`` as column ``name``; a set without links is its own."""
    found = roots.select(F.col("node").alias(key), F.col("root").alias("_root"))
    return rows.join(found, key, "left").withColumn(name, F.coalesce("_root", key)).drop("_root")


def _near_apart(apart: DataFrame, keepers: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a signature in ``apart``, have different roots and may be links."""
    counted = apart.withColumn("sets", F.count("*").over(Window.partitionBy("signature")))
    sized = counted.join(keepers.select("set_key", "n_shingles", "outline"), "set_key")
    few = sized.where(F.col("sets") < LISTED_SETS)
    a, b = (few.select("signature", *[F.col(c).alias(f"{end}_{c}") for c in ("set_key", "n_shingles", "root")]) for end in "ab")
    alike = 100 * F.least("a_n_shingles", "b_n_shingles") >= min_percent * F.greatest("a_n_shingles", "b_n_shingles")
    pairs = a.join(b, "signature").where((F.col("a_set_key") < F.col("b_set_key")) & (F.col("a_root") != F.col("b_root")) & alike)
    listed = _near(pairs.select(F.col("a_set_key").alias("a"), F.col("b_set_key").alias("b")).distinct(), keepers, min_percent)

    # Each pair of blocks is one unit of work; a set goes to every unit that its block is part of.
    blocks = F.ceil(F.col("sets") / BLOCK_OUTLINES).cast("int")
    many = sized.where(F.col("sets") >= LISTED_SETS).withColumn("block", F.pmod(F.xxhash64("set_key"), blocks).cast("int"))
    units = many.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    units = units.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return listed.union(units.groupBy("signature", "low", "high").applyInPandas(_close(min_percent), "a long, b long")).distinct()


def _all_links(signed: DataFrame, source: DataFrame, keepers: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links (a, b) that connect the same sets as all links; ``signed`` has a row for each set and signature."""
    shared = stored(_apart(signed, "set_key").distinct(), "signatures-shared")
    met = stored(_near(_met(shared), keepers, min_percent), "similar-pairs")
    links = _verified(met, source, keepers, shingle_words, min_percent)
    roots = stored(connected_components(links), "similar-roots")
    apart = stored(_apart(_with_root(shared, roots, "set_key", "root"), "root"), "signatures-apart")

    left = _near_apart(apart, keepers, min_percent)
    most = FIRST_PAIRS
    groups = Window.partitionBy(F.least("a_root", "b_root"), F.greatest("a_root", "b_root")).orderBy(F.xxhash64("a", "b"), "a", "b")
    while True:
        left = _with_root(_with_root(left, roots, "a", "a_root"), roots, "b", "b_root").where("a_root != b_root")
        left = stored(left.select("a", "b", F.row_number().over(groups).alias("place")), "similar-pairs")
        if left.isEmpty():
            return links
        links = links.union(_verified(left.where(F.col("place") <= most), source, keepers, shingle_words, min_percent))
        roots = stored(connected_components(links), "similar-roots")
        left, most = left.where(F.col("place") > most).select("a", "b"), most * 8


def similar_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    ``n_shingles`` is the number of distinct shingles; ``component_id`` is the
    least doc_id that links reach from the document, itself included. A text
    with fewer words than a shingle has its word sequence as its only shingle.
    Null, empty and blank texts have none and are linked with nothing; rows
    with a null id keep a null component. Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    profiles = stored(
        source.mapInArrow(_profiles(shingle_words, min_percent), "id long, n_shingles long, set_key long, outline binary, signatures array<long>"), "shingle-profiles"
    )
    keepers = profiles.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.max("outline").alias("outline"))
    keepers = stored(keepers, "shingle-sets")

    signed = profiles.select("set_key", F.explode("signatures").alias("signature"))
    links = _all_links(signed, source, keepers, shingle_words, min_percent)
    linked = connected_components(links).withColumnRenamed("node", "set_key").join(keepers, "set_key")
    least = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    components = stored(linked.join(least, "root").select("set_key", "component_id"), "similar-components")
    alone = keepers.join(components, "set_key", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    return profiles.join(alone, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
