"""What several corpus operators share: row keys, written intermediate tables, connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.session import materialize

#: Column that names one stored row: its file and its position in that file.
ROW = "__stored_row_position"
ROW_TYPE = "struct<file:string,row:bigint>"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back; a lost executor rereads it."""
    return materialize(df, df.sparkSession, label)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds within the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def one_time_shuffles(spark: SparkSession):
    """Within it, shuffle files go once a table is written, so that rounds don't pile them up."""
    return setting(spark, CLEANUP, "true")


def large_rows(spark: SparkSession):
    """Within it, Python tasks get a few rows at a time: for rows that hold megabytes each."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "8")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, which tells rows apart even where identifiers repeat or are null.

    A table read from Parquet has such positions already.  Any other input (a
    join, an aggregate, rows made in memory) is written once to get them.
    """
    if ROW in docs.columns:
        if docs.schema[ROW].dataType.simpleString() == ROW_TYPE:
            return docs
        docs = docs.drop(ROW)  # says nothing about positions
    for table in (lambda: docs, lambda: stored(docs, "rows")):
        df = table()
        try:
            place = df.metadataColumn("_metadata")
            keyed = df.select("*", F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")).alias(ROW))
            keyed.schema
            return keyed
        except AnalysisException:
            continue
    raise ValueError("the stored rows have no positions")


def with_own_places(rows: DataFrame, place: str = "place") -> DataFrame:
    """Rows equal in ``place``, a hash of identifier and text, get places of their own by ``ROW``; all others keep theirs."""
    repeated = stored(rows.groupBy(place).agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-rows")
    if repeated.isEmpty():
        return rows
    own = F.when(F.col("copies").isNotNull(), F.xxhash64(place, ROW)).otherwise(F.col(place))
    return stored(rows.join(repeated, place, "left").withColumn(place, own).drop("copies"), "own-places")


#: Words of 64 bits in the largest filter; it is broadcast, so this bounds its size.
FILTER_WORDS = 1 << 20
MAYBE = "__maybe"


def marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``MAYBE``: true for every row whose ``key`` is in ``keys`` and for few others.  No row moves.

    The filter has a word of 64 bits for each key until it reaches its full
    size; beyond that more other rows are marked.  Callers decide on the marked
    rows exactly.
    """
    words = min(FILTER_WORDS, max(1, keys.count()))
    word, bit = f"pmod(xxhash64({key}), {words})", f"cast(pmod(xxhash64({key}, 1), 64) as int)"
    filled = stored(keys.groupBy(F.expr(word).alias("__word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("__bits")), "key-filter")
    return rows.withColumn("__word", F.expr(word)).join(F.broadcast(filled), "__word", "left") \
        .withColumn(MAYBE, F.coalesce(F.expr(f"getbit(__bits, {bit}) = 1"), F.lit(False))).drop("__word", "__bits")


def without_rows(keyed_docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``ROW`` is not in ``dropped``, with their own columns only.

    Only documents that a filter marks are joined; all others stay where they are.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in keyed_docs.columns if c != ROW]).alias("document")  # apart from what is added here
    rows = marked(keyed_docs.select(ROW, own), dropped.select(ROW), ROW)
    unsure = rows.where(MAYBE).join(dropped.select(ROW), ROW, "left_anti")
    return rows.where(f"not {MAYBE}").unionByName(unsure).select("document.*")


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted Arrow batches so that no group of ``key`` is cut; holds a batch and one group."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = frame[key].iloc[-1]
        cut = int((frame[key] != last).to_numpy().nonzero()[0].max(initial=-1)) + 1
        if cut or (rest and rest[0][key].iloc[-1] != last):
            yield pd.concat([*rest, frame.iloc[:cut]], ignore_index=True)
            rest = []
        rest.append(frame.iloc[cut:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def connected_groups(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected links (``a``, ``b``): ``node``, ``hub``, the same hub within a group.

    Each round every node joins its first neighbour in a mixed order (or stays,
    when it comes first), and the links are rewritten between the nodes joined.
    At least a constant share of the nodes goes in each round, whatever the
    shape of the groups.  All tables stay distributed; nodes without links to
    others have no row.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        place = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("h"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        hubs = stored(hubs.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("hub")), "hubs")
        steps.append(hubs)
        links = stored(links.join(hubs.toDF("a", "a_hub"), "a").join(hubs.toDF("b", "b_hub"), "b")
                       .where("a_hub <> b_hub").select(F.least("a_hub", "b_hub").alias("a"), F.greatest("a_hub", "b_hub").alias("b"))
                       .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("hub"))
    groups = steps.pop()
    while steps:
        inner = steps.pop().withColumnRenamed("hub", "via")
        groups = stored(inner.join(groups.withColumnRenamed("node", "via"), "via", "left")
                        .select("node", F.coalesce("hub", "via").alias("hub")), "groups")
    return groups
