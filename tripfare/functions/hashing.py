"""Reproducible per-key randomness.

A seeded ``sample`` or ``randomSplit`` depends on how the input is
partitioned, so reruns on a resized cluster pick other rows. Here every
choice is a pure function of the row key: copies of a record always fall
together, and the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripfare.functions.columns import col

TWO_POW_32 = 4294967296.0


def md5_prefix_hash(purpose: str, seed: int, key: str | Column) -> Column:
    """First 8 hex digits of md5('<purpose>:<seed>:<key>') as an unsigned integer.

    The text form makes the value easy to reproduce in any SQL engine, which
    is why samples, the train/test split and the folds all use it.
    """
    text = F.concat(F.lit(f"{purpose}:{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_unit(purpose: str, seed: int, key: str | Column) -> Column:
    """``md5_prefix_hash`` scaled to [0, 1)."""
    return md5_prefix_hash(purpose, seed, key) / F.lit(TWO_POW_32)
