"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors are normalised and rotated, and their coordinates cut into blocks.  When
two vectors are within a squared distance, at least one block is within its
proportional share of it.  Each block is range-joined on its first coordinate
under that share; what all blocks together let through is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.llm.common import connected_groups, stored, whole_groups
from shoplayer.llm.simhash import spanning

#: Vectors of one range that meet in one task; larger ranges are cut into pairs of such parts.
PART_ROWS = 8192
#: Rows compared with others at a time in a task.
STRIP = 512


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same in every task."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return turned * np.sign(np.diag(upper))


def similar_in_block(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, turn: np.ndarray, blocks: np.ndarray,
                     block: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (one of ``left``, one of ``right``) with cosine >= ``least`` whose first block within its share is ``block``.

    ``left`` and ``right`` are positions in ``vectors``; in a pair of a range with itself each pair comes once.
    """
    bound = 2 - 2 * least
    shares = bound * np.diff(blocks) / blocks[-1] * (1 + 1e-9) + 1e-12
    turned = vectors @ turn
    own = turned[:, blocks[block]:blocks[block + 1]]
    lengths = (own * own).sum(axis=1)
    same = left is right
    for k in range(0, len(left), STRIP):
        rows = left[k:k + STRIP]
        others = right[k:] if same else right
        near = lengths[rows][:, None] + lengths[others][None, :] - 2 * (own[rows] @ own[others].T) <= shares[block] + 1e-9
        if same:
            near &= np.arange(len(rows))[:, None] < np.arange(len(others))[None, :]
        a, b = near.nonzero()
        for j in range(0, len(a), 100_000):
            x, y = rows[a[j:j + 100_000]], others[b[j:j + 100_000]]
            alike = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= least
            x, y = x[alike], y[alike]
            parts = np.add.reduceat((turned[x] - turned[y]) ** 2, blocks[:-1], axis=1) <= shares
            first = parts.argmax(axis=1) == block
            if first.any():
                yield x[first], y[first]


def similar_groups(vectors: DataFrame, least: float = 0.95, n_blocks: int = 4) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their cosine, in double precision, is at least ``least``;
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest
    identifier reachable.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing; so do vectors of different
    lengths.  Copies of a vector are compared once and counted each.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select("vec_id", F.when(~F.exists("embedding", lambda x: x.isNull()), values).alias("values"))
    whole = F.col("values").isNotNull() & F.forall("values", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("values", lambda x: x != 0)
    rows = stored(rows.withColumn("values", F.when(whole, F.transform("values", lambda x: x + 0.0))), "vectors")
    distinct = stored(rows.where("values is not null").groupBy("values").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    @F.pandas_udf("array<int>")
    def ranges(batch: pd.Series) -> pd.Series:
        """For each block, the range in which its first coordinate lies; ranges are as wide as near blocks can be apart."""
        out = []
        for v in batch:
            unit = np.asarray(v) / np.linalg.norm(v)
            edges = block_edges(len(unit), n_blocks)
            reach = 1.001 * np.sqrt((2 - 2 * least) * np.diff(edges).max() / len(unit)) + 1e-6
            out.append(np.floor(unit @ rotation_of(len(unit))[:, edges[:-1]] / reach).astype(int))
        return pd.Series(out)

    cells = stored(distinct.select("node", "values", "copies", F.size("values").alias("width"),
                                   F.posexplode(ranges("values")).alias("block", "cell")), "ranges")
    # First coordinates lie between -1 and 1, so there are few ranges.
    parts = cells.groupBy("width", "block", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parts = stored(parts, "range-parts")
    here, there = parts.alias("h"), parts.toDF("width", "block", "next", "next_parts").alias("t")
    met = here.join(there, (F.col("h.width") == F.col("t.width")) & (F.col("h.block") == F.col("t.block"))
                    & F.col("next").isin(F.col("cell"), F.col("cell") + 1))
    tiles = met.select("h.width", "h.block", "cell", "next", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "next_parts") \
        .select("*", F.explode(F.sequence(F.when(F.col("cell") == F.col("next"), F.col("part")).otherwise(0), F.col("next_parts") - 1)).alias("next_part"))
    tiles = tiles.withColumn("tile", F.xxhash64("width", "block", "cell", "part", "next", "next_part"))
    once = (F.col("cell") == F.col("next")) & (F.col("part") == F.col("next_part"))
    sides = stored(tiles.select("width", "block", "cell", "part", "tile", F.when(once, 2).otherwise(0).alias("side"))
                   .unionByName(tiles.where(~once).select("width", "block", F.col("next").alias("cell"), F.col("next_part").alias("part"), "tile", F.lit(1).alias("side"))), "tiles")
    cells = cells.join(parts, ["width", "block", "cell"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = cells.join(sides, ["width", "block", "cell", "part"]).select("tile", "side", "block", "node", "copies", "values")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, "tile"):
            for _, tile in group.groupby("tile", sort=False):
                units = np.stack(tile["values"].to_numpy())
                units = units / np.linalg.norm(units, axis=1, keepdims=True)
                side, copies, node = (tile[c].to_numpy() for c in ("side", "copies", "node"))
                left = np.flatnonzero(side != 1)
                right = left if side[0] == 2 else np.flatnonzero(side == 1)
                found = np.zeros(len(tile), dtype=np.int64)

                def counted():
                    for a, b in similar_in_block(units, left, right, rotation_of(units.shape[1]), block_edges(units.shape[1], n_blocks),
                                                 int(tile["block"].iloc[0]), least):
                        np.add.at(found, a, copies[b])
                        np.add.at(found, b, copies[a])
                        yield a, b

                a, b = spanning(len(tile), counted())
                linked = np.flatnonzero(found)
                yield pd.DataFrame({"a": np.r_[node[linked], node[a]], "b": np.r_[node[linked], node[b]],
                                    "n": np.r_[found[linked], np.zeros(len(a), dtype=np.int64)]})

    links = stored(dealt.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long, n long"), "similar")
    counts = links.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    hubs = connected_groups(links.where("n = 0"))
    nodes = stored(distinct.join(counts, "node", "left").join(hubs, "node", "left")
                   .select("values", "first", F.coalesce("hub", "node").alias("hub"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    firsts = stored(nodes.groupBy("hub").agg(F.min("first").alias("component_id")), "vector-groups")
    groups = stored(nodes.join(firsts, "hub").select("values", "n_links", "component_id"), "vector-groups")
    linked = rows.join(groups, "values", "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         (F.col("vec_id") == component).alias("kept"))


def block_edges(size: int, n_blocks: int) -> np.ndarray:
    return np.unique(np.linspace(0, size, min(size, n_blocks) + 1).astype(int))


ROTATIONS: dict[int, np.ndarray] = {}


def rotation_of(size: int) -> np.ndarray:
    if size not in ROTATIONS:
        ROTATIONS[size] = rotation(size)
    return ROTATIONS[size]


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are nearly the same, and which stands for each group."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
