"""Mixing of sources to target weights by hierarchical budgets.

Sources form a tree (for example domain, language, source). A token budget is
handed down the tree by weight. A branch that cannot use its share, because its
texts would repeat too often, leaves the rest to its siblings, and only what no
sibling can use goes back up. Each leaf then reads its texts in seeded order:
whole epochs first, then the part of one more epoch that fits its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.tables import stored

MAX_EPOCHS = 4
BUCKET_BITS = 12  # a leaf's order is cut into this many bits' worth of buckets


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")).cast("long")


def leaf_weights(leaves: DataFrame, levels: Sequence[str], targets: Mapping[str, Mapping[str, float]], smoothing: float) -> DataFrame:
    """Add ``w1``, ``w2``, ... : each branch's share among its siblings.

    A level named in ``targets`` has stated weights. Values not stated, null
    among them, keep the share of tokens they have beside the stated ones; if
    none are stated, all weigh alike. Any other level weighs a branch by its
    tokens to the power of ``smoothing``, so that small branches get more than
    their share."""
    for depth, level in enumerate(levels, 1):
        if targets.get(level):
            stated = F.create_map(*[F.lit(x) for value, w in targets[level].items() for x in (value, float(w))])
            leaves = leaves.withColumn("stated", F.try_element_at(stated, F.col(level)))
            siblings, branch = Window.partitionBy(*levels[: depth - 1]), F.sum("tokens").over(Window.partitionBy(*levels[:depth]))
            leaves = leaves.withColumn("branch", branch)
            held = F.sum(F.when(F.col("stated").isNotNull(), F.col("tokens"))).over(siblings)
            # A branch's leaves add up to its weight.
            given = F.sum(F.col("stated") * F.col("tokens") / F.col("branch")).over(siblings)
            leaves = leaves.withColumn("per_token", F.coalesce(given / held, F.lit(1.0)))
            weight = F.coalesce("stated", F.col("branch") * F.col("per_token"))
        elif level in targets:
            weight = F.lit(1.0)
        else:
            weight = F.pow(F.sum("tokens").over(Window.partitionBy(*levels[:depth])), F.lit(smoothing))
        leaves = leaves.withColumn(f"raw{depth}", weight)
        # Each sibling counts once, however many leaves it has.
        per_branch = F.col(f"raw{depth}") / F.count("*").over(Window.partitionBy(*levels[:depth]))
        leaves = leaves.withColumn("part", per_branch)
        siblings = F.sum("part").over(Window.partitionBy(*levels[: depth - 1]))
        leaves = leaves.withColumn(f"w{depth}", F.col(f"raw{depth}") / siblings).drop(f"raw{depth}", "part", "stated", "branch", "per_token")
    return leaves


def fitting_budget(leaves: DataFrame, levels: Sequence[str], targets: Mapping[str, Mapping[str, float]], max_epochs: float) -> DataFrame:
    """Add ``budget``, the smallest total with which every leaf is read once, but
    no more than lets all branches of the levels in ``targets`` reach their
    weights within ``max_epochs``; plentiful leaves are then read in part. It is
    never less than all tokens, so a tiny branch that cannot reach its weight
    does not shrink the mixture."""
    everything = Window.partitionBy()
    depth = max((i for i, level in enumerate(levels, 1) if level in targets), default=0)
    weights = [F.col(f"w{i}") for i in range(1, len(levels) + 1)]
    leaves = leaves.withColumn("branch", F.sum("tokens").over(Window.partitionBy(*levels[:depth])))
    once = F.max(F.col("tokens") / reduce(mul, weights)).over(everything)
    reached = F.min(F.col("branch") * max_epochs / reduce(mul, weights[:depth], F.lit(1.0))).over(everything)
    return leaves.withColumn("budget", F.greatest(F.sum("tokens").over(everything), F.least(once, reached))).drop("branch")


def share_budget(leaves: DataFrame, levels: Sequence[str], max_epochs: float) -> DataFrame:
    """Replace the total ``budget`` by the tokens each leaf reads, at most
    ``max_epochs`` times what it has."""
    for depth, level in enumerate(levels, 1):
        parent, weight = list(levels[: depth - 1]), f"w{depth}"
        branches = leaves.groupBy(*levels[:depth]).agg(
            F.first(weight).alias("weight"), F.first("budget").alias("given"), (F.sum("tokens") * max_epochs).alias("room")
        )
        # Siblings fill up in the order of room by weight; the first that does
        # not fill up sets the rate for itself and all after it.
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), level)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.greatest(F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        branches = branches.withColumn("rate", left / rest)
        rate = F.min(F.when(F.col("rate") * F.col("weight") < F.col("room"), F.struct(F.col("room") / F.col("weight"), level, "rate")))
        branches = branches.withColumn("open", rate.over(Window.partitionBy(*parent)))
        got = F.when(F.col("open").isNull(), F.col("room")).otherwise(F.least("room", F.col("open.rate") * F.col("weight")))
        branches = branches.select(*[F.col(x).alias(f"_{x}") for x in levels[:depth]], got.alias("got"))
        same = F.lit(True)
        for x in levels[:depth]:
            same = same & F.col(x).eqNullSafe(F.col(f"_{x}"))
        leaves = leaves.join(branches, same).select(*[c for c in leaves.columns if c != "budget"], F.col("got").alias("budget"))
    return leaves


def _seeded(key: str, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), F.col(key))


def plan_mixture(
    documents: DataFrame, key: str, levels: Mapping[str, Column], tokens: Column, targets: Mapping[str, Mapping[str, float]],
    budget: float | None = None, max_epochs: int = MAX_EPOCHS, smoothing: float = 0.9, seed: int = 1,
) -> DataFrame:
    """One row per leaf: its tokens, budget, whole ``epochs``, and ``cut``, the
    largest order number that the part of the next epoch takes (null: none)."""
    names = list(levels)
    rows = stored(documents.select(F.col(key).alias("key"), *[c.alias(n) for n, c in levels.items()], tokens.alias("size")), "mixture-rows")
    leaves = rows.groupBy(*names).agg(F.sum("size").alias("tokens")).where("tokens > 0")
    leaves = leaf_weights(leaves, names, targets, smoothing)
    leaves = fitting_budget(leaves, names, targets, max_epochs) if budget is None else leaves.withColumn("budget", F.lit(float(budget)))
    leaves = share_budget(leaves, names, max_epochs)
    leaves = leaves.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    leaves = stored(leaves.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "mixture-leaves")
    # The cut: find its bucket from bucket totals, then its row inside that bucket.
    ordered = _with_leaf(rows, names, leaves).withColumn("order", _seeded("key", F.col("epochs"), seed))
    ordered = ordered.withColumn("bucket", F.shiftright("order", 64 - BUCKET_BITS))
    filled = ordered.groupBy(*names, "rest", "bucket").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy(*names).orderBy("bucket"))
    filled = filled.withColumn("upto", upto).where("upto > rest").groupBy(*names).agg(
        F.min("bucket").alias("last"), F.min_by(F.col("upto") - F.col("size"), "bucket").alias("before")
    )
    inside = _with_leaf(ordered, names, stored(filled, "mixture-buckets")).where("bucket = last")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy(*names).orderBy("order"))
    cut = inside.withColumn("upto", upto).groupBy(*names, "last").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("order"))).alias("cut"))
    # Without a fitting row in its bucket, the cut lies just below the bucket.
    below = F.shiftleft(F.col("last"), 64 - BUCKET_BITS)
    cut = cut.select(*names, F.coalesce("cut", F.when(below > F.lit(-(2**63)), below - 1)).alias("cut"))
    return stored(_with_leaf(leaves, names, cut, "left"), "mixture-plan")


def _with_leaf(rows: DataFrame, names: Sequence[str], leaves: DataFrame, how: str = "inner") -> DataFrame:
    """Join a per-leaf table; a null level is a value like any other."""
    other = leaves.select(*[F.col(n).alias(f"leaf_{n}") for n in names], *[c for c in leaves.columns if c not in {*names, *rows.columns}])
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"leaf_{n}"))
    return rows.join(other, same, how).drop(*[f"leaf_{n}" for n in names])


def mix(documents: DataFrame, plan: DataFrame, key: str, levels: Mapping[str, Column], seed: int = 1) -> DataFrame:
    """Struct column ``row`` of every document, with ``copies``, how often the
    mixture reads it (0: not at all), and ``leaf``, its line of the plan.

    Documents of a leaf without tokens have no copies and a null leaf. Repeated
    rows share their order number, and so their fate. The decision needs no
    shuffle of texts beyond the join with the per-leaf plan.
    """
    names = list(levels)
    leaf = plan.select(F.struct(*plan.columns).alias("leaf"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(key).alias("key"), F.struct(*[c.alias(n) for n, c in levels.items()]).alias("at"))
    same = F.lit(True)
    for n in names:
        same = same & F.col(f"at.{n}").eqNullSafe(F.col(f"leaf.{n}"))
    more = _seeded("key", F.col("leaf.epochs"), seed) <= F.col("leaf.cut")
    copies = F.coalesce(F.col("leaf.epochs").cast("int") + F.coalesce(more, F.lit(False)).cast("int"), F.lit(0))
    return rows.join(leaf, same, "left").select("row", copies.alias("copies"), "leaf")
