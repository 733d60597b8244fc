"""Preference formatting: a chosen and a rejected conversation as one prompt and two completions.

The turns that both conversations share from the start become the prompt, which
is rendered once. What follows is each side's completion, cut into segments that
say whether to train on them: text of the assistant is trained on, text of
others and the role headers are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|start|>", "<|end|>"
TRAINED_ROLE = "assistant"


def _header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """(pair_id, n_shared, prompt, chosen, rejected) for ``pairs`` (pair_id, side, turn, role, text, ...).

    ``side`` is "chosen" or "rejected"; other sides are ignored. Turns are
    compared by position, whatever number a side starts from: they stand in the
    order of ``turn``, then role and text. Rows that repeat a turn count once.
    ``n_shared`` is the length of the longest common prefix in
    turns. The prompt is null when nothing is shared; ``chosen`` and
    ``rejected`` are arrays of (text, trained), empty for a side that ends with
    the prompt or is missing. Null roles and texts count as empty, and rows
    without pair_id or turn are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = pairs.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
    turns = turns.select("pair_id", "side", "turn", role.alias("role"), text.alias("text")).distinct()

    def said(side: str) -> Column:
        numbered = F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("turn", "role", "text"))))
        return F.transform(numbered, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias(side)

    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    change = F.array_position(same, False)
    rows = turns.groupBy("pair_id").agg(said("chosen"), said("rejected"))
    rows = rows.withColumn("n_shared", F.when(change == 0, F.size(same)).otherwise(change - 1).cast("int"))

    def segments(side: str) -> Column:
        rest = F.slice(side, F.col("n_shared") + 1, F.size(side))

        def parts(x: Column) -> Column:
            trained = x["role"] == TRAINED_ROLE
            return F.array(
                F.struct(_header(x["role"]).alias("text"), F.lit(False).alias("trained")),
                F.struct(F.concat(x["text"], F.lit(TURN_END)).alias("text"), trained.alias("trained")),
            )

        return F.flatten(F.transform(rest, parts))

    common = F.slice("chosen", F.lit(1), F.col("n_shared"))
    prompt = F.array_join(F.transform(common, lambda x: F.concat(_header(x["role"]), x["text"], F.lit(TURN_END))), "")
    return rows.select(
        "pair_id",
        "n_shared",
        F.when(F.col("n_shared") > 0, prompt).alias("prompt"),
        segments("chosen").alias("chosen"),
        segments("rejected").alias("rejected"),
    )
