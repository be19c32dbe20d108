"""Trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share a path from the root, so the
trie shows how much text a prefix cache or a packed training batch would save.

Subtree totals come from tree contraction. Every round adds the totals of all
leaves to their parents (rake) and takes nodes with a single child out of their
chain (compress), so even one very long conversation is gone after a number of
rounds that grows with the logarithm of its length. Expansion then goes back
through the rounds and gives every node taken out its own value plus the total
of its child.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.tables import stored

CHUNK = 4096  # turn numbers, or conversation ids, that are sorted together
FREQUENT = 1000  # parents of more than 1 / FREQUENT of all nodes are joined by broadcast
WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ("n_leaves", "saved_tokens")


def positions(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation from zero in a column ``position``.

    Turns are in the order of ``turn`` (null first), then ``role`` and ``text``.
    Only turns with numbers close to each other are sorted together, so a very
    long conversation is spread over many tasks.
    """
    rows = turns.withColumn("_chunk", F.coalesce(F.expr(f"turn div {CHUNK}"), F.lit(-(1 << 62))))
    local = F.row_number().over(Window.partitionBy("conv_id", "_chunk").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    earlier = Window.partitionBy("conv_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "_chunk").agg(F.count("*").alias("_size"))
    before = before.select("conv_id", "_chunk", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return rows.withColumn("_local", local).join(before, ["conv_id", "_chunk"]).withColumn("position", F.col("_before") + F.col("_local") - 1).drop("_chunk", "_local", "_before")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn the prefix that ends with it: ``node``, its ``parent`` and ``depth``.

    A prefix is known by 128 bits: the hashes of its turns with their positions,
    united by exclusive or. Taking out the last one gives the parent.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = positions(filled).select(
        "conv_id", F.floor(F.col("position") / CHUNK).alias("chunk"), "position", F.regexp_count("text", F.lit(WORD)).alias("words"),
        F.xxhash64("position", "role", "text").alias("a"), F.xxhash64("text", "position", "role").alias("b"),
    )
    along = Window.partitionBy("conv_id", "chunk").orderBy("position")
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("conv_id", "chunk").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = before.select("conv_id", "chunk", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"])
    running = placed.select("*", *[F.bit_xor(c).over(along).alias(f"{c}1") for c in "ab"]).join(before, ["conv_id", "chunk"])
    node = {c: F.col(f"{c}0").bitwiseXOR(F.col(f"{c}1")) for c in "ab"}
    return running.select(
        "conv_id", (F.col("position") + 1).alias("depth"), "words",
        F.struct(*[node[c].alias(c) for c in "ab"]).alias("node"), F.struct(*[node[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent"),
    )


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per ``node`` of the ascending ``conv_id`` of its rows, joined by
    commas. The ids reach the hash in packed pieces, one after the other, so any
    number of them fits."""
    packed = ends.groupBy("node", F.floor(F.col("conv_id") / CHUNK).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

        for batch in batches:
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == now:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    yield row()
                now, state = node, hashlib.sha256(ids.encode())
        if state is not None:
            yield row()

    ordered = packed.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(digest, "node struct<a: long, b: long>, ends_sha256 string")


def _bit(value: str, number: int) -> Column:
    return F.shiftright(value, number).bitwiseAND(1)


def subtree_totals(tree: DataFrame, totals: tuple[str, ...]) -> DataFrame:
    """Sum the columns ``totals`` of ``tree(node, parent, depth, ...)`` over the
    subtree of every node. The root's parent is null, and a child is deeper than
    its parent.

    A node also carries what was taken out between it and its parent (``passed``),
    which goes to the parent together with its own total.
    """
    left = tree.select("node", "parent", "depth", *totals, *[F.lit(0).cast("long").alias(f"{c}_passed") for c in totals])
    left, deepest = stored(left, "trie"), tree.agg(F.max("depth")).first()[0] or 0
    rounds = []
    while not left.isEmpty():
        bit = len(rounds) % max(1, deepest.bit_length())
        children = left.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.min("node").alias("child"), F.min("depth").alias("child_depth"), *[F.min(f"{c}_passed").alias(f"{c}_between") for c in totals])
        # No two neighbours leave a chain at once: the child's bit is set, the node's is not.
        lone = (F.col("children") == 1) & F.col("parent").isNotNull() & (_bit("depth", bit) == 0) & (_bit("child_depth", bit) == 1)
        state = stored(left.join(children, "node", "left").withColumn("leaves", F.coalesce(lone, F.lit(False))), "trie-round")
        out = state.where("leaves")
        rest = state.where("not leaves").drop("child").join(out.select(F.col("child").alias("node"), F.col("parent").alias("above"), *[(F.col(c) + F.col(f"{c}_passed")).alias(f"{c}_more") for c in totals]), "node", "left")
        passed = [(F.col(f"{c}_passed") + F.coalesce(f"{c}_more", F.lit(0))).alias(f"{c}_passed") for c in totals]
        rest = rest.select("node", F.coalesce("above", "parent").alias("parent"), "depth", "children", *totals, *passed)
        raked = rest.where("children is null").groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(c) + F.col(f"{c}_passed")).alias(f"{c}_more") for c in totals])
        grown = rest.where("children is not null").join(raked, "node", "left")
        left = stored(grown.select("node", "parent", "depth", *[(F.col(c) + F.coalesce(f"{c}_more", F.lit(0))).alias(c) for c in totals], *[f"{c}_passed" for c in totals]), "trie")
        rounds.append(state)
    known = None
    for state in reversed(rounds):
        found = state.where("children is null").select("node", *totals)
        known = found if known is None else known.unionByName(found)
        below = known.select(F.col("node").alias("child"), *[F.col(c).alias(f"{c}_below") for c in totals])
        back = state.where("leaves").join(below, "child").select("node", *[(F.col(c) + F.col(f"{c}_between") + F.col(f"{c}_below")).alias(c) for c in totals])
        known = stored(known.unionByName(back), "trie-totals")
    return tree.select("node", *totals) if known is None else known


def _with_parents(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Join ``parents(parent, n_children, ...)`` to their children. The few that
    have a large share of all nodes as children are broadcast."""
    often = F.broadcast(stored(parents.where(F.col("n_children") * FREQUENT > parents.count()), "frequent-parents").drop("n_children"))
    return nodes.join(often, "parent").unionByName(nodes.join(often, "parent", "left_anti").join(parents.drop("n_children"), "parent", "left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns(conv_id, turn, role, text)``.

    A node stands for a sequence of first turns (role and text; null is empty) and
    is returned with ``conv_id``, the smallest conversation that begins with it,
    and its ``depth``; the root has depth 0. Further: ``parent_conv_id`` (null for
    the root), ``n_convs`` (conversations beginning so), ``n_children``,
    ``n_leaves`` of its subtree, ``saved_tokens``, the words that its subtree
    repeats beyond their first conversation, and ``ends_sha256``, a digest of the
    conversations that end here.

    Turns are taken as ``positions`` orders them; equal rows are turns of their
    own, and rows without ``conv_id`` are left out. ``conversations(conv_id)`` may
    name conversations without any turn, which belong to the root alone. Without
    any conversation there are no nodes. Other columns are ignored.
    """
    turns = turns.where("conv_id is not null")
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id").where("conv_id is not null"))
    paths = stored(_prefixes(turns), "conversation-prefixes")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    ends = named.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node"))
    ends = stored(ends, "conversation-ends")
    group = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    top = ends.agg(*group).where("n_convs > 0").select(root.alias("node"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).alias("words"))
    nodes = paths.groupBy("node", "depth").agg(F.min("parent").alias("parent"), *group, F.max("words").alias("words")).unionByName(top)
    children = paths.select("parent", "node").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").join(_digests(ends), "node", "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    totals = subtree_totals(nodes.select("node", "parent", "depth", *[own[c].alias(c) for c in TOTALS]), TOTALS)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    nothing = F.sha2(F.lit(""), 256)
    return _with_parents(nodes.join(totals, "node"), parents).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS, F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )
