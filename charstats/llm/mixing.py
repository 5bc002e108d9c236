"""Mixing a corpus to target weights under one token budget.

Documents hang in a tree: each level is a column, each leaf a combination of
values. The budget flows down by weight. A branch that cannot use its share
passes the rest to its siblings, and only what all of them together cannot use
goes to the level above. Each leaf then reads its documents epoch after epoch,
every epoch in a fresh seeded order, until its share is spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from charstats.llm.stored import stored


def count_words(col: Column | str) -> Column:
    """The number of runs of non-space characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(col, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float] | None) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for value, weight in weights.items() for x in (value, float(weight))])
    return F.coalesce(known[F.col(level)], F.lit(float(min(weights.values()))))


def share_budget(nodes: DataFrame, parent: Sequence[str], level: str, weight: Column) -> DataFrame:
    """Split the ``budget`` that siblings have in common among them by weight, none above its ``capacity``.

    What a full node leaves over goes to its siblings by their weights. Nodes
    fill up in order of capacity per weight: a node is full exactly if the
    share it would get once those before it are full covers its capacity.
    Nodes of weight 0 get nothing.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
    left = F.col("budget") - F.sum("capacity").over(order) + F.col("capacity")
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = (
        nodes.withColumn("weight", weight)
        .where("weight > 0 and capacity > 0")
        .withColumn("rate", left / weight_left)
        .withColumn("full", F.col("capacity") <= F.col("weight") * F.col("rate"))
        # Those that stay below capacity all get the rate that the first of them meets.
        .withColumn("rate", F.max(F.when(~F.col("full"), F.struct(-F.col("capacity") / F.col("weight"), "rate"))).over(siblings)["rate"])
    )
    share = F.when(F.col("full"), F.col("capacity")).otherwise(F.floor(F.col("weight") * F.col("rate")))
    return rated.select(*parent, level, share.cast("long").alias("budget"))


def leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = 1,
) -> DataFrame:
    """``(levels..., tokens, budget)`` of the leaves ``(levels..., tokens)`` that get a budget.

    The budget is a share of all tokens. Leaves with a weight of 0 on any level
    get none of it, and are no room for it either.
    """
    budgets = None
    leaves = leaves.withColumn("_all", F.sum("tokens").over(Window.partitionBy()))
    for level in levels:
        leaves = leaves.where(_weight(level, weights.get(level)) > 0)
    for depth, level in enumerate(levels):
        parent = list(levels[:depth])
        nodes = leaves.groupBy(*parent, level).agg(F.sum("tokens").alias("tokens"), F.max("_all").alias("_all")).withColumn("capacity", F.col("tokens") * F.lit(max_epochs))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.floor(F.col("_all") * F.lit(budget_share)).cast("long"))
        else:
            nodes = nodes.join(budgets, parent)
        budgets = share_budget(nodes, parent, level, _weight(level, weights.get(level)))
    return leaves.drop("_all").join(budgets, list(levels))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that make up the mix, with a column ``epoch`` (from 1) in place of any of that name.

    ``levels`` names the levels of the tree from the top, each with its column;
    a NULL value is a branch of its own, named ''. ``weights`` holds a weight
    per value for some of the levels (values it leaves out weigh as little as
    the least of those it holds); siblings on the other levels weigh the same.
    Words are counted as tokens. The mix holds ``budget_share`` times the tokens of ``docs``, and no document
    more than ``max_epochs`` times. A leaf stops before the document that would
    exceed its budget, so it falls short by less than one document. Rows with
    equal ids are taken or left together; texts without words are never taken.
    """
    names = [f"_mix_{name}" for name in levels]
    branch = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    sized = stored(docs.select(*branch, F.col(doc_id).alias("id"), count_words(text).alias("tokens")).where("tokens > 0"), "sizes")
    leaves = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, {f"_mix_{name}": w for name, w in weights.items()}, budget_share, max_epochs)
    plan = budgets.select(*names, F.expr("budget div tokens").alias("_mix_epochs"), F.expr("budget % tokens").alias("_mix_rest"))
    plan = stored(plan, "budgets")

    def place(id_column: str) -> Column:
        """A document's place in the order of its leaf's last, partial epoch."""
        return F.xxhash64(F.lit(seed), "_mix_epochs", id_column)

    # The partial epoch ends at one place of the order. Totals of 4,096 parts of
    # the order find the part it lies in; only that part is then walked.
    placed = sized.join(plan.where("_mix_rest > 0"), names).withColumn("place", place("id")).withColumn("part", F.shiftright("place", 52))
    upto = Window.partitionBy(*names)
    parts = placed.groupBy(*names, "_mix_rest", "part").agg(F.sum("tokens").alias("n"))
    parts = parts.withColumn("before", F.sum("n").over(upto.orderBy("part")) - F.col("n"))
    last = parts.where("before <= _mix_rest and before + n > _mix_rest").select(*names, "part", "before")
    walked = placed.join(last, [*names, "part"]).withColumn("before", F.col("before") + F.sum("tokens").over(upto.orderBy("place")))
    cuts = walked.groupBy(*names, F.col("part").alias("_mix_part")).agg(F.max(F.when(F.col("before") <= F.col("_mix_rest"), F.col("place"))).alias("_mix_cut"))
    plan = stored(plan.join(cuts, names, "left"), "plan")

    keyed = docs.select("*", *branch).where(F.col(text).rlike(r"\S")).join(plan, names)
    at = place(doc_id)
    partial = F.coalesce((F.shiftright(at, 52) < F.col("_mix_part")) | (at <= F.col("_mix_cut")), F.lit(False))
    times = F.col("_mix_epochs") + partial.cast("int")
    epochs = F.explode(F.sequence(F.lit(1), F.col("_mix_times").cast("int"))).alias("epoch")
    return keyed.withColumn("_mix_times", times).where("_mix_times > 0").select(*[c for c in docs.columns if c != "epoch"], epochs)
