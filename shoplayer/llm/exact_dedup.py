"""Exact deduplication with a keyed state on disk.

Documents are equal when their texts are identical after white space is removed.
A stream keeps one state entry per content digest and never expires it: the
digest, the identifier of the document that stays, and where its content lies.
A document that hits an entry is then compared with that content byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.llm.common import MAYBE, ROW, marked, stored, with_row_key, without_rows
from shoplayer.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
#: State on the executors' disks.  Without preallocated files, many small partitions take no more room than they fill.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def keyed_state(records: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Run ``records`` through the stream; return them as stored, and the state: ``digest``, ``best``, ``group_size``.

    ``best`` is the least of the records' ``place`` values.  The state lies in
    RocksDB with its checkpoint in the shared folder, so a restarted or moved
    task goes on from there.
    """
    spark = records.sparkSession
    base = new_run_dir(spark, label)
    records.write.parquet(f"{base}/records")
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (spark.readStream.schema(records.schema).parquet(f"{base}/records")
         .groupBy("digest").agg(F.min("place").alias("best"), F.count("*").alias("group_size"))
         .writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True)
         .foreachBatch(lambda changed, batch: changed.withColumn("batch", F.lit(batch))
                       .write.mode("overwrite").parquet(f"{base}/state/part={batch}"))
         .start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    kind = records.schema["place"].dataType.simpleString()
    entries = spark.read.schema(f"digest string, best {kind}, group_size long, batch long").parquet(f"{base}/state*")
    latest = entries.groupBy("digest").agg(F.max_by(F.struct("best", "group_size"), "batch").alias("entry"))
    return spark.read.parquet(f"{base}/records"), stored(latest.select("digest", "entry.*"), label)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: its ``ROW``, ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of equal texts the one with the most characters stays, then the smallest
    identifier (null last), then the first stored row.  A null text counts as
    empty, and empty texts equal one another.  Repeated rows are documents of
    their own, and exactly one document of each group is kept.  Other columns
    are ignored.  Texts whose digests clash without being equal are told apart
    by their full text.
    """
    rows = with_row_key(docs).select(ROW, F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    content = F.translate("text", WHITE_SPACE, "")
    place = F.struct((-F.char_length("text")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW)
    records = rows.select(place.alias("place"), digest(content).alias("digest"))
    records, state = keyed_state(records, "exact-dedup")

    repeated = stored(state.where("group_size > 1"), "repeated")
    texts = rows.select(place.alias("place"), content.alias("content"), digest(content).alias("digest"))
    hits = stored(marked(texts, repeated, "digest").where(MAYBE).drop(MAYBE), "hits")
    held = repeated.select("digest", F.col("best").alias("place")).join(hits, ["digest", "place"]).select("digest", F.col("content").alias("held"))
    # Written before they are made distinct, so that Spark may split the join of a text with very many copies.
    clashes = stored(hits.join(stored(held, "held"), "digest").where("content <> held").select("digest"), "clashes").distinct()

    found = records.join(state, "digest")
    if not clashes.isEmpty():
        apart = hits.join(clashes, "digest")
        groups = apart.groupBy("digest", "content").agg(F.min("place").alias("best"), F.count("*").alias("group_size"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            apart.join(stored(groups, "apart"), ["digest", "content"]).drop("content"))
    return found.select(F.col(f"place.{ROW}").alias(ROW), "place.doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                        (F.col(f"place.{ROW}") == F.col(f"best.{ROW}")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts, with their own columns."""
    keyed = with_row_key(docs)
    return without_rows(keyed, stored(exact_duplicates(keyed).where("not kept"), "dropped"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus repeat an earlier text, and which document stands for each."""
    found = exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
