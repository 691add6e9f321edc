"""Sharding over fixed virtual slots.

Records hash into a fixed number of slots.  A versioned table says which shard
holds which slot; rebalancing edits that table and moves whole slots, so most
records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplayer.llm.common import ROW, stored, with_own_places, with_row_key
from shoplayer.session import new_run_dir

SLOTS = 4096


def assign_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.001) -> DataFrame:
    """Give every slot a shard so that the shards hold nearly the same number of bytes.

    ``sizes`` has one row per slot (``virtual_slot``, ``bytes``): a bounded table, folded in
    one row.  Slots are dealt from the largest down.  One that ``previous`` puts
    into a shard stays there while the shard is within ``slack`` of the mean;
    all others go to the emptiest shard.
    """
    if previous is None:
        sizes = sizes.withColumn("was", F.lit(-1))
    else:
        sizes = sizes.join(F.broadcast(previous.select("virtual_slot", F.col("shard").alias("was"))), "virtual_slot", "left")
    dealt = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", F.coalesce("was", F.lit(-1)).cast("int").alias("was"))), asc=False)
    whole = sizes.agg(dealt.alias("dealt"), (F.sum("bytes") / shards * (1 + slack)).alias("full"))
    fold = f"""aggregate(dealt,
        named_struct('loads', array_repeat(0L, {shards}), 'map', cast(array() as array<struct<virtual_slot:int,shard:int>>)),
        (s, x) -> transform(
            array(if(x.was between 0 and {shards - 1} and s.loads[greatest(x.was, 0)] + x.bytes <= full,
                     x.was, cast(array_position(s.loads, array_min(s.loads)) - 1 as int))),
            k -> named_struct('loads', transform(s.loads, (v, i) -> if(i = k, v + x.bytes, v)),
                              'map', array_append(s.map, named_struct('virtual_slot', x.virtual_slot, 'shard', k))))[0],
        s -> s.map)"""
    return whole.where("full is not null").select(F.inline(F.expr(fold)))


def shard(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_dir: str | None = None) -> DataFrame:
    """One row per document: ``ROW``, ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``slot``, ``version``.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` the document's place in its
    shard (from 0, without gaps).  The slot table goes to ``map_dir`` as a new
    version; if the folder has one already, its latest version is edited.  A
    null text has no bytes; repeated rows each get a place.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(with_row_key(docs).select(
        ROW, "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("place")), "shard-rows")
    rows = with_own_places(rows).withColumn("virtual_slot", F.pmod("place", F.lit(slots)).cast("int")).drop("place")
    sizes = stored(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "shard-slots")
    map_dir = map_dir or f"{new_run_dir(spark, 'slot-map')}/versions"
    earlier = latest_map(spark, map_dir)
    version = 1 if earlier is None else earlier.agg(F.max("version")).first()[0] + 1
    ahead = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = assign_slots(sizes.select("virtual_slot", "bytes"), shards, earlier).join(sizes, "virtual_slot") \
        .withColumn("first_slot", F.coalesce(F.sum("rows").over(ahead), F.lit(0)))
    placed.coalesce(1).write.parquet(f"{map_dir}/version={version}")
    place = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", ROW)
    return (rows.join(F.broadcast(latest_map(spark, map_dir).select("virtual_slot", "shard", "first_slot", "version")), "virtual_slot")
            .withColumn("slot", F.col("first_slot") + F.row_number().over(place) - 1).drop("first_slot"))


def latest_map(spark: SparkSession, map_dir: str) -> DataFrame | None:
    """The newest version of the slot table in ``map_dir``, or None where there is none yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(map_dir)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    kind = "virtual_slot int, shard int, bytes long, rows long, first_slot long, version int"
    versions = spark.read.schema(kind).parquet(map_dir)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread the corpus over 16 shards of nearly equal bytes."""
    placed = shard(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version")
