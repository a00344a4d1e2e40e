"""Choosing documents so that a corpus follows target weights.

The weights stand in a tree, for example domain, language and source. Each node
shares its token budget among its children by weight. A child that has too few
tokens leaves its shortage to its siblings; only what a whole subtree cannot
give goes back to the siblings of its ancestors. Each leaf then takes documents
in a seeded random order up to its budget, and begins a new order, an epoch,
when it has used them all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import fresh, written

SLICES = 4096  # parts of a leaf's random order that are summed before single documents are


def _path(levels: Sequence[Column]) -> Column:
    """A node's path as text; a null level is a node of its own."""
    return F.to_json(F.array(*[x.cast("string") for x in levels]))


def share_budget(nodes: DataFrame, parent: str = "parent") -> DataFrame:
    """Add ``budget``: each parent's ``available`` tokens shared among its children.

    A child gets its share by ``weight``, but never more than its ``capacity``;
    what it leaves is shared among the others in the same way.
    """
    by_fullness = Window.partitionBy(parent).orderBy(F.expr("capacity / nullif(weight, 0)").asc_nulls_last(), "node")
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fullness.rowsBetween(0, Window.unboundedFollowing)
    # Children fill up in the order of capacity to weight. The level per unit of
    # weight rises until the first child that does not fill up, and falls after it.
    level = ((F.col("available") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
             / F.expr("nullif(left_weight, 0)"))
    return (nodes.withColumn("left_weight", F.sum("weight").over(rest)).withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy(parent)))
            .withColumn("budget", F.least("capacity", F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))))
            .drop("left_weight", "level"))


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple, float], share: float,
                 max_epochs: float) -> DataFrame:
    """Budgets of the leaves, which have ``path1`` to ``path{depth}`` and their ``supply`` of tokens."""
    spark = leaves.sparkSession
    given = spark.createDataFrame([("[]", 0.0), *((_json(k), float(w)) for k, w in weights.items())],
                                  "node string, weight double")
    weighted = leaves
    for d in range(1, depth + 1):
        weighted = (weighted.join(given.select(F.col("node").alias(f"path{d}"), F.col("weight").alias(f"w{d}")),
                                  f"path{d}", "left").fillna(1.0, [f"w{d}"]))
    usable = F.forall(F.array(*[f"w{d}" for d in range(1, depth + 1)]), lambda w: w > 0)
    weighted = weighted.withColumn("capacity", F.when(usable, F.col("supply") * float(max_epochs)).otherwise(0.0))
    parents = weighted.agg((F.sum("supply") * share).alias("budget")).select(F.lit("[]").alias("node"), "budget")
    for d in range(1, depth + 1):
        parent = f"path{d - 1}" if d > 1 else F.lit("[]")
        parent = F.col(parent) if isinstance(parent, str) else parent
        nodes = weighted.groupBy(parent.alias("parent"), F.col(f"path{d}").alias("node")).agg(
            F.first(f"w{d}").alias("weight"), F.sum("capacity").alias("capacity"))
        parents = share_budget(nodes.join(parents.select(F.col("node").alias("parent"),
                                                         F.col("budget").alias("available")), "parent")
                               ).select("node", "budget")
    return leaves.join(parents.withColumnRenamed("node", f"path{depth}"), f"path{depth}")


def _json(path: tuple) -> str:
    import json

    return json.dumps([None if x is None else str(x) for x in path], ensure_ascii=False, separators=(",", ":"))


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], share: float = 1.0,
                max_epochs: int = 2, tokens: Column | str | None = None, id_col: str = "doc_id",
                text_col: str = "text", seed: int = 11, epoch_col: str = "epoch") -> DataFrame:
    """Choose documents so that their tokens follow ``weights``; adds the column ``epoch_col``.

    ``levels`` are the columns of the tree from the top. ``weights`` maps the
    path of a node, such as ``("web", "en")``, to its weight among its siblings;
    a node without an entry weighs 1, and one of weight 0 gives nothing. The
    budget is ``share`` times the tokens of ``docs``. A document comes at most
    ``max_epochs`` times, once per epoch, numbered from 0. ``tokens`` counts a
    document's tokens; by default these are the words between white space.

    A leaf never exceeds its budget, so it can miss it by less than one
    document. Null levels form nodes of their own. A document without tokens
    costs nothing and comes with its neighbours in the order. Repeated rows
    have equal places in the order and are taken or left together. An empty
    table gives an empty one. A column named ``epoch_col`` is replaced.
    """
    depth = len(levels)
    docs = docs.drop(epoch_col)
    if tokens is None:
        trimmed = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\t-\r]", " "))
        tokens = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, " +")))
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    leaf, place = fresh(docs.columns, "leaf"), fresh(docs.columns, "place")
    keyed = docs.withColumn(leaf, _path([F.col(x) for x in levels])).withColumn(
        place, F.xxhash64(F.lit(seed), F.col(id_col)))

    light = written(keyed.select(*[_path([F.col(x) for x in levels[:d]]).alias(f"path{d}") for d in range(1, depth + 1)],
                                 F.col(place).alias("place"), tokens.cast("double").alias("tokens")), "token-counts")
    leaves = light.groupBy(*[f"path{d}" for d in range(1, depth + 1)]).agg(F.sum("tokens").alias("supply"))
    budgets = leaf_budgets(leaves, depth, weights, share, max_epochs).select(
        F.col(f"path{depth}").alias("leaf"), "budget",
        F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(1).cast("int")
        .alias("whole"), "supply")
    budgets = written(budgets.withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply")), "budgets")

    # The last, partial epoch of each leaf ends at a place in its order. Sums over
    # slices of the order find the slice, and only that one is summed by document.
    order = F.xxhash64("place", "whole")
    ordered = light.select(F.col(f"path{depth}").alias("leaf"), "place", "tokens").join(
        budgets.where("rest > 0"), "leaf").select("leaf", "rest", "tokens", order.alias("at"),
                                                  F.shiftright(order, 52).alias("slice"))
    slices = ordered.groupBy("leaf", "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slice"))
    cut = slices.withColumn("before", upto - F.col("tokens")).where(
        (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    single = ordered.join(cut.select("leaf", "slice", "before"), ["leaf", "slice"]).withColumn(
        "upto", F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf", "slice").orderBy("at")))
    # The first place that no longer fits; a leaf whose rest takes all documents has none.
    ends = single.where("upto > rest").groupBy("leaf").agg(F.min("at").alias("end"))
    plan = written(budgets.join(ends, "leaf", "left").select(F.col("leaf").alias(leaf), F.struct(
        "whole", "end", (F.col("rest") > 0).alias("partial")).alias("plan_")), "mixing-plan")

    chosen = keyed.join(plan.withColumnRenamed("plan_", fresh(docs.columns, "plan")), leaf)
    plan_col = F.col(fresh(docs.columns, "plan"))
    fits = plan_col["partial"] & F.coalesce(F.xxhash64(F.col(place), plan_col["whole"]) < plan_col["end"], F.lit(True))
    epochs = plan_col["whole"] + F.when(fits, 1).otherwise(0)
    return (chosen.where(epochs > 0).withColumn(epoch_col, F.explode(F.sequence(F.lit(0), epochs - 1)))
            .select(*docs.columns, epoch_col))
