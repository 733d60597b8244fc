"""Centroid clustering (Lloyd's rounds) with the columns of the vectors dealt out to shards.

Vectors are stored as tiles: some thousand vectors by a block of columns. The
tasks of a block hold only that slice of the centroids. In each round

1. every tile gives exact partial distances to its slices,
2. ``reduceByKey`` adds the blocks of the same vectors and takes the nearest centroid,
3. the choice goes back to the tiles, one small number for each vector, and
   every shard averages its own columns into its new slice.

Tiles are shuffled once, to where they stay for all rounds. All arithmetic is on
integers, so results don't depend on the order of rows or on the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.tables import stored

TILE_VECTORS = 4096
BLOCK_COLUMNS = 32


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, point) batches to one row for each tile and block of columns; the first block carries the ids."""
    tile = TaskContext.get().partitionId() << 32
    for batch in batches:
        for low in range(0, len(batch), TILE_VECTORS):
            part = batch.slice(low, TILE_VECTORS)
            points = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            starts = range(0, points.shape[1], BLOCK_COLUMNS)
            ids = pa.array([part.column(0).to_pylist()] + [None] * (len(starts) - 1), pa.list_(pa.int64()))
            values = [np.ascontiguousarray(points[:, s : s + BLOCK_COLUMNS].T).tobytes() for s in starts]
            columns = [pa.array([tile] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()), ids, pa.array([len(part)] * len(starts), pa.int32()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["tile", "block", "ids", "n", "points"])
            tile += 1


def _partial_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances (centroid, vector) over one block; ``points`` is (column, vector)."""
    return np.stack([((points - c[:, None]) ** 2).sum(axis=0) for c in centroids])


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nearest = distances.argmin(axis=0)  # the first of equals
    return nearest.astype(np.min_scalar_type(len(distances))), distances.min(axis=0)


def _sums(points: np.ndarray, nearest: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster, the sum of each column and, last, the number of vectors."""
    sums = np.zeros((clusters, len(points) + 1), np.int64)
    for c in np.unique(nearest):
        members = nearest == c
        sums[c, :-1], sums[c, -1] = points[:, members].sum(axis=1), members.sum()
    return sums


def _new_slice(sums: np.ndarray, old: np.ndarray) -> np.ndarray:
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), old)


def _assign(tiles: RDD, slices: list[np.ndarray], partitions: int) -> RDD:
    """(tile, (nearest centroid, distance)) with an array entry for each vector."""
    partial = tiles.map(lambda t: (t[0][0], _partial_distances(t[1][0], slices[t[0][1]])))
    return partial.reduceByKey(add, partitions).mapValues(_nearest)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, dimensions: int = 64, rounds: int = 10, seed: int = 3, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable row of ``vectors``.

    A row is used if its vector has ``dimensions`` components, none null, NaN
    or infinite; components count as floor(``scale`` * x). The first centroids
    are the vectors whose ids have the least SHA-256 of "<seed>:<id>". A
    cluster that loses all members keeps its centroid. Repeated rows count each
    time; a null id counts as "". With fewer vectors than ``clusters``
    there are fewer clusters, and without any the result is empty. Squared
    distances and sums over a cluster must fit 64 bits.
    """
    x = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), x.alias("x")).where(F.size("x") == dimensions)
    usable = usable.where(F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))  # NaN is above infinity here
    points = usable.select("id", F.transform("x", lambda v: F.floor(v * scale)).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = np.array([r.point for r in points.select("point", order.alias("order")).orderBy("order", "point").limit(clusters).collect()], np.int64)
    slices = [first[:, s : s + BLOCK_COLUMNS] for s in range(0, dimensions, BLOCK_COLUMNS)] if len(first) else []

    table = stored(points.mapInArrow(_tiles, "tile long, block int, ids array<long>, n int, points binary"), "cluster-tiles")
    rows = table.rdd.map(lambda r: ((r.tile, r.block), (np.frombuffer(r.points, np.int64).reshape(-1, r.n), r.ids)))
    partitions = rows.getNumPartitions() or 1
    tiles = rows.partitionBy(partitions)  # later rounds read this shuffle again
    for _ in range(rounds if slices else 0):
        blocks, old = range(len(slices)), slices
        choice = _assign(tiles, old, partitions).flatMap(lambda t: [((t[0], b), t[1][0]) for b in blocks])
        sums = tiles.join(choice.partitionBy(partitions), partitions).map(lambda t: (t[0][1], _sums(t[1][0][0], t[1][1], len(old[0]))))
        new = sums.reduceByKey(add, len(slices)).map(lambda t: (t[0], _new_slice(t[1], old[t[0]]))).collectAsMap()
        slices = [new[b] for b in blocks]

    ids = tiles.filter(lambda t: t[0][1] == 0).map(lambda t: (t[0][0], t[1][1]))
    found = ids.join(_assign(tiles, slices, partitions), partitions).map(lambda t: (t[1][0], t[1][1][0].tolist(), t[1][1][1].tolist()))
    lists = vectors.sparkSession.createDataFrame(found, "vec_id array<long>, cluster array<int>, distance array<long>")
    members = stored(lists.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance"))), "cluster-members")

    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in np.concatenate(slices, axis=1).tolist()] if slices else []
    by_cluster = F.array(*[F.struct(F.lit(inertia.get(c, 0)).cast("long").alias("inertia"), F.lit(d).alias("digest")) for c, d in enumerate(digests)] or [F.struct(F.lit(0).cast("long").alias("inertia"), F.lit("").alias("digest"))])
    own = F.get(by_cluster, F.col("cluster"))
    return members.select("vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), own["digest"].alias("centroid_sha256"))
