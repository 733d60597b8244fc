"""A bit table of keys: a filter of fixed size that every task can hold.

Each key sets two bits. The table lets through every key that went in, and few
others while the keys are few compared with its bits. A join behind it then shuffles only rows that can match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB; also bounds the rows that come to the driver, one per 64 bits.
TABLE_BITS = 1 << 26


def bit_table(rows: DataFrame, key: str | Column) -> np.ndarray:
    """The table of a bigint key; nulls are left out."""
    key = F.col(key) if isinstance(key, str) else key
    slots = F.array(*[F.pmod(part, F.lit(TABLE_BITS)) for part in (key, F.shiftrightunsigned(key, 32))])
    words = rows.select(F.explode(slots).alias("slot")).where("slot is not null").groupBy(F.floor(F.col("slot") / 64).alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` can be in the table."""
    keys, found = keys.view(np.uint64), np.ones(len(keys), bool)
    for part in (keys, keys >> np.uint64(32)):
        slot = part % np.uint64(TABLE_BITS)
        found &= (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return found


def may_match(table: np.ndarray, key: Column) -> Column:
    """Whether a bigint column can be in the table."""

    def run(keys: pa.Array) -> pa.Array:
        return pa.array(may_hold(table, keys.to_numpy(zero_copy_only=False)))

    run.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "boolean")(key)
