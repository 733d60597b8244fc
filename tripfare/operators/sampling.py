"""Key-hashed sampling and train/test splitting.

Choices are pure functions of the row key, so they are the same on every
rerun and every cluster size, copies of a record are kept or dropped
together, and the sample is a plain filter that Spark can push and fuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfare.functions.hashing import md5_prefix_hash, md5_unit

# Seeds of the fare charts and of the distance-fare scatter chart.
FARE_SAMPLE_SEED = 36
SCATTER_SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.1
# Trips drawn from each zone by the balanced sample.
BALANCED_SIZE = 100
BALANCED_SEED = 7
# Train/test split: 80% training rows, three folds, seed 42.
TRAIN_FRACTION = 0.8
SPLIT_SEED = 42
FOLDS = 3


def key_sample(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = FARE_SAMPLE_SEED, key: str = "trip_id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its key alone."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(in_key_sample(fraction, seed, key))


def in_key_sample(fraction: float = SAMPLE_FRACTION, seed: int = FARE_SAMPLE_SEED, key: str = "trip_id") -> F.Column:
    """The sampling decision of :func:`key_sample`: md5('sample:<seed>:<key>') below ``fraction``."""
    return md5_unit("sample", seed, key) < F.lit(fraction)


def split_side(train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED, key: str = "trip_id") -> F.Column:
    """'train' when md5('split:<seed>:<key>') falls below ``train_fraction``, else 'test'."""
    return F.when(md5_unit("split", seed, key) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def split_fold(side: F.Column, folds: int = FOLDS, seed: int = SPLIT_SEED, key: str = "trip_id") -> F.Column:
    """Fold of a training row: md5('fold:<seed>:<key>') mod ``folds``; NULL for test rows."""
    return F.when(side == F.lit("train"), F.pmod(md5_prefix_hash("fold", seed, key), F.lit(folds)).cast("int"))


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
    folds: int = FOLDS,
    key: str = "trip_id",
) -> DataFrame:
    """Tag each row with its side ('train' or 'test') and, for training rows, a fold."""
    side = split_side(train_fraction, seed, key)
    return df.withColumn("side", side).withColumn("fold", split_fold(F.col("side"), folds, seed, key))


def balanced_sample(df: DataFrame, group: str, size: int = BALANCED_SIZE, seed: int = BALANCED_SEED, key: str = "trip_id") -> DataFrame:
    """From each group the ``size`` rows whose keys hash lowest, or all if there are fewer, with their ``weight``.

    Keys must be unique. The weights of a group add up to its number of rows. Every
    task cuts its own share of a group before the shuffle, so a group of any size
    sends ``size`` rows per task.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), F.col(key)), key)
    drawn = df.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")
    weights = df.groupBy(group).agg((F.count(F.lit(1)) / F.least(F.count(F.lit(1)), F.lit(size))).alias("weight"))
    return drawn.join(weights, group)
