"""The trie of conversation prefixes, with totals over every subtree.

Conversations that begin alike share a path.  Nodes are found by grouping prefix
digests; subtree totals come from parallel tree contraction: each round first
rakes the leaves into their parents and then compresses chains of nodes with one
child.  Going back through the rounds gives the contracted nodes their totals,
so even a path as long as the table takes few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplayer.llm.common import stored

#: Turns of a conversation whose digests one task joins.
BLOCK_TURNS = 1024
#: Levels of a path that one task compresses in the first round; each round takes so many times more.
CHAIN_LEVELS, CHAIN_GROWTH = 256, 16
#: Consecutive identifiers that are joined to one text before hashing.
END_IDS = 1 << 16


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role``, ``text``: the turns of each conversation in order.

    Turns go by ``turn`` (null first), then by role and text.  Null roles and texts
    become empty; turns without ``conv_id`` are left out.  A sort over the whole
    table numbers them, so a conversation of any length is spread over tasks.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = stored(rows.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "sorted-turns")
    rows = rows.withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select("conv_id", "part", "first", "before"), "turn-parts")
    return rows.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("place") - F.col("first") + F.col("before") + 1).alias("position"), "role", "text")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's prefixes: ``depth``, digest (``a``, ``b``), the digest without the last turn, its length, ``ends``.

    A prefix digest is the exclusive or of 128-bit digests of its turns with their
    positions, so that tasks can digest parts of a conversation and join them.
    """
    content = F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)
    rows = turns.select("conv_id", F.col("position").alias("depth"), F.char_length("text").cast("long").alias("chars"),
                        F.xxhash64(F.substring(content, 1, 32), "position").alias("own_a"), F.xxhash64(F.substring(content, 33, 32), "position").alias("own_b"))
    none = F.lit(0).cast("long")
    roots = conversations.select("conv_id", none.alias("depth"), none.alias("chars"), none.alias("own_a"), none.alias("own_b"))
    rows = stored(rows.unionByName(roots).withColumn("block", F.floor(F.col("depth") / BLOCK_TURNS)), "turn-digests")
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"), F.max("depth").alias("last"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}")
    last = F.max("last").over(Window.partitionBy("conv_id"))
    blocks = stored(blocks.select("conv_id", "block", before("a"), before("b"), last.alias("last")), "turn-blocks")
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digest = lambda c: F.bit_xor(f"own_{c}").over(within).bitwiseXOR(F.col(f"before_{c}"))
    return rows.join(blocks, ["conv_id", "block"]).select("conv_id", "depth", "chars", digest("a").alias("a"), digest("b").alias("b"), "own_a", "own_b", "last") \
        .select("conv_id", "depth", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"),
                (F.col("depth") == F.col("last")).alias("ends"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``path``, ``depth`` and the sums of ``values`` over each node's subtree, by tree contraction.

    ``tree`` has a row per node: ``path`` and ``depth`` name it, ``up_path`` and ``up_depth``
    its parent (null for a root), and ``kids`` counts its children.  Chains are
    compressed along nodes of one ``path``, so paths should be long.

    While a tree is contracted, a node's total is its own value, plus that of
    each child left and what the child carries for nodes removed between them.
    """
    node = ["path", "depth"]
    carried, levels, rounds = [f"carried_{v}" for v in values], CHAIN_LEVELS, []
    left = tree.select(*node, "up_path", "up_depth", "kids", *values, *[F.lit(0).cast("long").alias(c) for c in carried])
    while True:
        # Rake: a node without children has its total, which its parent takes over.
        gains = left.where("kids = 0 and up_path is not null").groupBy(F.col("up_path").alias("path"), F.col("up_depth").alias("depth")) \
            .agg(F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(c)).alias(f"gain_{v}") for v, c in zip(values, carried)])
        rows = left.withColumn("raked", F.col("kids") == 0).join(gains, node, "left") \
            .select(*node, "up_path", "up_depth", "raked", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
                    *[(F.col(v) + F.coalesce(f"gain_{v}", F.lit(0))).alias(v) for v in values], *carried)
        # Compress: a node goes when its only child follows on the same path within the same levels.
        chain = Window.partitionBy("path", F.floor(F.col("depth") / levels), "raked")
        down, up = chain.orderBy("depth"), chain.orderBy(F.desc("depth"))
        follows = (F.lead("up_path").over(down) == F.col("path")) & (F.lead("up_depth").over(down) == F.col("depth"))
        rows = rows.withColumn("spliced", ~F.col("raked") & (F.col("kids") == 1) & F.coalesce(follows, F.lit(False)))
        so_far = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
        # The sum from here down, with what is carried below here only; its difference to the next node that stays is all that lies between.
        below = {v: F.sum(F.col(v) + F.col(c)).over(so_far(up)) - F.col(c) for v, c in zip(values, carried)}
        above = {v: F.sum(F.col(v) + F.col(c)).over(so_far(down)) for v, c in zip(values, carried)}
        rows = rows.select("*", *[x.alias(f"below_{v}") for v, x in below.items()], *[x.alias(f"above_{v}") for v, x in above.items()],
                           F.coalesce(F.lag("spliced").over(down), F.lit(False)).alias("continues"))
        stays = lambda c: F.when(~F.col("spliced"), F.col(c))
        to = F.last(stays("depth"), ignorenulls=True).over(so_far(up))
        top = lambda c: F.last(F.when(~F.col("continues"), F.col(c)), ignorenulls=True).over(so_far(down))
        earlier = down.rowsBetween(Window.unboundedPreceding, -1)
        moved = {v: F.when(F.col("spliced"), F.col(f"below_{v}") - F.last(stays(f"below_{v}"), ignorenulls=True).over(so_far(up))).otherwise(F.col(v)) for v in values}
        carries = {c: F.when(F.col("continues"), F.col(f"above_{v}") - F.col(v) - F.coalesce(F.last(stays(f"above_{v}"), ignorenulls=True).over(earlier), F.lit(0)))
                   .otherwise(F.col(c)) for v, c in zip(values, carried)}
        rows = rows.select(*node, top("up_path").alias("up_path"), top("up_depth").alias("up_depth"), "kids", "raked", "spliced", to.alias("to"),
                           *[x.alias(v) for v, x in moved.items()], *[x.alias(c) for c, x in carries.items()])
        rows = stored(rows, "contraction")
        rounds.append(rows)
        left, levels = rows.where("not raked and not spliced").drop("raked", "spliced", "to"), levels * CHAIN_GROWTH
        if left.isEmpty():
            break
    totals = None
    for rows in reversed(rounds):
        done = rows.where("raked").select(*node, *values)
        if totals is not None:
            later = totals.select("path", F.col("depth").alias("to"), *[F.col(v).alias(f"to_{v}") for v in values])
            expanded = rows.where("spliced").join(later, ["path", "to"]).select(*node, *[(F.col(v) + F.col(f"to_{v}")).alias(v) for v in values])
            done = stored(done.unionByName(expanded), "expansion").unionByName(totals)
        totals = done
    return totals


def end_digests(ends: DataFrame, node: list[str]) -> DataFrame:
    """SHA-256 of the ``conv_id`` of each ``node``, as decimals in order with commas between.

    Identifiers are joined in stretches, so a node at which a large share of all
    conversations ends is never in one list; its digest reads the stretches in order.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    stretches = ends.groupBy(*node, F.floor(F.col("conv_id") / END_IDS).alias("stretch")).agg(F.array_join(ids, ",").alias("ids"))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, digest = None, None
        for frame in frames:
            done = []
            for *key, ids in zip(*[frame[c] for c in node], frame["ids"]):
                if key == last:
                    digest.update(b"," + ids.encode())
                else:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*node, "ends_sha256"])
        if last:
            yield pd.DataFrame([(*last, digest.hexdigest())], columns=[*node, "ends_sha256"])

    ordered = stretches.repartition(*node).sortWithinPartitions(*node, "stretch").select(*node, "ids")
    return ordered.mapInPandas(hashed, ", ".join(f"{c} long" for c in node) + ", ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of conversations, from the root (no turns) down.

    ``conv_id`` is the smallest member, that is conversation beginning with the
    prefix; with ``depth`` it names the node.  ``parent_conv_id`` names the parent
    (null for the root), ``n_convs`` counts members, ``n_children`` children and
    ``n_leaves`` childless nodes in the subtree.  ``saved_tokens`` sums, over the
    subtree, the characters of a node's last text times the members after the
    first: what a cache of prefixes saves.  ``ends_sha256`` is the digest of the
    conversations that end here.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``numbered_turns`` says how turns are
    ordered and nulls read.  Repeated turns count each.  ``conversations`` may add
    identifiers without turns, which are members of the root.  An empty table has no nodes.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    rows = stored(prefixes(numbered_turns(turns), known.where("conv_id is not null").distinct()), "prefixes")
    key = ["depth", "a", "b"]
    # Down the trie, the member with the smallest hash seldom changes, so it names long paths.
    mixed = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("c"))
    nodes = stored(rows.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.min(mixed("conv_id"))["c"].alias("path"), F.count("*").alias("n_convs"),
                                          F.min("chars").alias("chars"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b")), "trie-nodes")
    up = (F.col("depth") - 1).alias("depth")
    kids = nodes.where("depth > 0").groupBy(up, F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("kids"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("path").alias("up_path"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    tree = stored(nodes.join(kids, key, "left").withColumn("kids", number("kids")), "trie-nodes") \
        .join(parents, ["depth", "up_a", "up_b"], "left") \
        .select(*key, "conv_id", "path", "parent_conv_id", "up_path", F.when(F.col("up_path").isNotNull(), F.col("depth") - 1).alias("up_depth"), "n_convs", "kids",
                (F.col("kids") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    tree = stored(tree, "trie")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    ends = end_digests(rows.where("ends"), key)
    return tree.drop("n_leaves", "saved_tokens").join(totals, ["path", "depth"]).join(ends, key, "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
