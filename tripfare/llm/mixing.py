"""Mix sources to target weights under a token budget.

The budget flows down a tree, for example domain, language, source. At every
node the children share it by their weights. A child that cannot use its share
(its documents, repeated for at most ``max_epochs`` epochs, hold fewer tokens)
takes what it can, and the rest goes to its siblings; only what no sibling can
take is missing one level up, where that node's siblings have received it
already, because each node is offered no more than its subtree can hold.

Each leaf then takes whole epochs of its documents plus a prefix of one more,
every epoch in an order of its own set by the seed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.llm.tables import stored

#: Ranges of the hashed order over which a leaf's tokens are summed before single documents are looked at.
ORDER_RANGES = 1024


def _share(children: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget``: the parent's ``offer`` split by ``weight``, no child above its ``capacity``.

    Children are taken in the order in which they fill up. One fills up if its
    capacity is below its part of what the fuller ones leave.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "name")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("offer") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    filled = children.withColumn("level", level).withColumn("full", F.col("capacity") <= F.col("weight") * F.col("level"))
    # The first child that does not fill up sets the level for all after it.
    water = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    budget = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * water)
    return filled.withColumn("budget", budget).drop("level", "full", "offer")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the ``levels``, tokens) plus ``budget``, the tokens each may take.

    ``weights[level][value]`` is a node's weight among its siblings, 1 if not
    given; a weight of 0 shuts the node out.
    """
    offered = None
    for depth, level in enumerate(levels):
        path, parent = levels[: depth + 1], levels[:depth]
        given = weights.get(level) or {}
        pairs = [x for name, weight in given.items() for x in (F.lit(name), F.lit(float(weight)))]
        weight = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(level)), F.lit(1.0)) if pairs else F.lit(1.0)
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        nodes = nodes.withColumns({"weight": weight, "name": F.col(level)}).where("weight > 0")
        nodes = nodes.withColumn("offer", F.lit(float(budget))) if offered is None else nodes.join(offered, parent)
        offered = _share(nodes, parent or [F.lit(0)]).select(*path, F.col("budget").alias("offer"))
    return leaves.join(offered.withColumnRenamed("offer", "budget"), levels)


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    tokens: Column,
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs`` (doc_id, ...) chosen for the mix, plus ``epoch`` from 0; a document repeats once per epoch.

    ``levels`` names the tree from the root down; a null value is a node named
    "". ``tokens`` counts a document's tokens. ``budget_share`` is the budget as
    a share of all tokens. The last document of a leaf is the one with which it
    reaches its budget. Documents without tokens or without an id are not
    chosen; other columns pass through.

    Only token sums per range of the hashed order are shuffled for all rows; a
    leaf's cut inside one range is found on ids alone, so a leaf may hold any
    share of the rows.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    nodes = {name: F.coalesce(c.cast("string"), F.lit("")) for name, c in zip(names, levels.values())}
    # The row travels as one column, so that its names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", *[c.alias(name) for name, c in nodes.items()], tokens.cast("long").alias("_tokens"))
    known = rows.where("doc_id is not null and _tokens > 0")
    sizes = stored(known.select("doc_id", *names, "_tokens"), "mix-sizes")
    leaves = stored(sizes.groupBy(*names).agg(F.sum("_tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    by_level = {name: weights.get(level, {}) for name, level in zip(names, levels)}
    plan = leaf_budgets(leaves, names, by_level, budget_share * total, max_epochs)
    plan = plan.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    plan = stored(plan.select(*names, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")), "mix-plan")

    def order(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))

    place = F.shiftright(order(F.col("epochs")), 64 - ORDER_RANGES.bit_length() + 1)
    ids = sizes.join(plan.where("rest >= 0.5"), names).withColumn("range", place)
    sums = ids.groupBy(*names, "range", "rest").agg(F.sum("_tokens").alias("tokens"))
    before = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = sums.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = last.where("before < rest and before + tokens >= rest").select(*names, "range", "before")
    inside = ids.join(stored(last, "mix-ranges"), [*names, "range"]).withColumn("order", order(F.col("epochs")))
    before = Window.partitionBy(*names).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.col("before") + F.coalesce(F.sum("_tokens").over(before), F.lit(0))).where("before < rest")
    cuts = stored(inside.groupBy(*names).agg(F.max(F.struct("order", "doc_id")).alias("cut")), "mix-cuts")

    chosen = stored(plan.join(cuts, names, "left"), "mix-choice")
    extra = F.struct(order(F.col("epochs")).alias("order"), F.col("doc_id")) <= F.col("cut")
    copies = F.col("epochs") + F.when(extra, 1).otherwise(0)
    return (
        known.join(chosen, names)
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "epoch"], "epoch")
    )
