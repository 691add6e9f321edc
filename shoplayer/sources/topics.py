"""Topics, upsert topics, serving tables and the raw archive, as file-backed sinks.

A topic is a folder of Parquet files with ``key, value, topic, offset``
columns (``value`` is JSON text), the same shape a Kafka source yields, so the
jobs run offline and switch to ``format("kafka")`` by changing the reader.
Writes are keyed by a batch id and overwrite that batch's folder, so a
replayed batch writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplayer.session import new_run_dir

TOPIC_SCHEMA = "key string, value string, topic string, offset bigint, batch_id bigint"


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def as_records(df: DataFrame, key: Sequence[str] | None = None, topic: Column | str | None = None,
               offset: Column | str | None = None) -> DataFrame:
    """Rows as topic records: JSON value (and JSON key), topic name and offset."""
    value_cols = [c for c in df.columns if c != "_topic"]
    key_col = F.to_json(F.struct(*key)) if key else F.lit(None).cast("string")
    topic_col = (F.col(topic) if isinstance(topic, str) else topic) if topic is not None else F.lit(None)
    off = (F.col(offset) if isinstance(offset, str) else offset) if offset is not None else F.lit(None)
    return df.select(key_col.alias("key"), F.to_json(F.struct(*value_cols)).alias("value"),
                     topic_col.cast("string").alias("topic"), off.cast("bigint").alias("offset"))


def write_topic(df: DataFrame, path: str, batch_id: int = 0, key: Sequence[str] | None = None,
                topic: Column | str | None = None, offset: Column | str | None = None) -> None:
    """Append rows as JSON records to a topic folder (one sub-folder per topic name).

    The batch's folder is overwritten, so replaying a batch id is idempotent.
    """
    records = as_records(df, key, topic, offset)
    (records.write.mode("overwrite").partitionBy("topic")
     .parquet(_batch_path(path, batch_id)))


def read_topic(spark: SparkSession, path: str, schema: StructType | str | None = None,
               topic: str | None = None) -> DataFrame:
    """Read a topic back; with a schema, the JSON values are parsed into columns."""
    raw = spark.read.schema(TOPIC_SCHEMA).parquet(path) if schema is None else spark.read.parquet(path)
    if topic is not None:
        raw = raw.where(F.col("topic") == topic)
    if schema is None:
        return raw
    return raw.select("key", "offset", "batch_id", F.from_json("value", schema).alias("v")).select(
        "key", "offset", "batch_id", "v.*")


def compact(records: DataFrame, key: str = "key", offset: str = "offset", value: str = "value") -> DataFrame:
    """Compact an upsert topic: per key the highest offset wins; a null value deletes the key."""
    latest = records.groupBy(key).agg(F.max_by(F.struct(F.col(offset).alias("offset"),
                                                        F.col(value).alias("value")),
                                               F.col(offset)).alias("w"))
    return latest.where(F.col("w.value").isNotNull()).select(
        key, F.col("w.offset").alias(offset), F.col("w.value").alias(value))


def write_serving(df: DataFrame, path: str, batch_id: int = 0, drop: Sequence[str] = ()) -> None:
    """Load rows into a serving table as snake_case JSON lines, without helper fields.

    Column names are already snake_case; ``drop`` removes helper columns.  The
    batch folder is overwritten, so a replayed batch is written once.
    """
    out = df.drop(*drop)
    out.select(F.to_json(F.struct(*out.columns)).alias("value")).write.mode("overwrite").text(
        _batch_path(path, batch_id))


def read_serving(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a serving table of JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path).drop("batch_id")


def through_topic(spark: SparkSession, facts: DataFrame, label: str, key: Sequence[str],
                  offset: str | None = None) -> DataFrame:
    """Write fact rows to a keyed topic (JSON key and value) and return them read back from it."""
    path = f"{new_run_dir(spark, label)}/topic"
    write_topic(facts, path, batch_id=0, key=key, offset=offset)
    return read_topic(spark, path, facts.schema).select(*facts.columns)


def through_serving(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Load rows into a serving table and return them read back from it."""
    path = f"{new_run_dir(spark, label)}/serving"
    write_serving(rows, path)
    return read_serving(spark, path, rows.schema).select(*rows.columns)


def write_day_partitioned(df: DataFrame, path: str, bucket: str = "bucket", text: str = "line",
                          file_bytes: int = 128 * 1024 * 1024) -> None:
    """Archive text lines under one folder per bucket, in files of about ``file_bytes`` each.

    The bytes of each bucket are summed first, which says how many files it
    takes; its lines are then dealt evenly over them, one task to a file.  So a
    large day is written by many tasks, and a small one gives one file.  A
    single line longer than a file still stays whole.  ``df`` is read twice:
    pass a stored table.
    """
    lines = df.select(F.col(text).alias("value"), F.col(bucket).alias("bucket"))
    sizes = lines.groupBy("bucket").agg(F.ceil(F.sum(F.octet_length("value") + F.lit(1)) / F.lit(file_bytes)).alias("files"))
    # One row a day: few enough for a window without keys and for a broadcast.
    sizes = sizes.select("bucket", "files", (F.sum("files").over(Window.orderBy("bucket")) - F.col("files")).alias("first")).persist()
    total = sizes.agg(F.sum("files")).first()[0] or 1
    dealt = lines.withColumn("place", F.monotonically_increasing_id()).join(F.broadcast(sizes), "bucket") \
        .withColumn("file", (F.col("first") + F.pmod(F.xxhash64("place"), F.col("files"))).cast("int"))
    dealt.repartitionById(int(total), "file").select("value", "bucket").write.mode("append").partitionBy("bucket").text(path)
    sizes.unpersist()


def read_day_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines with their bucket and source file, byte for byte.

    Files are read whole and split on line ends: a line reader would drop a
    byte-order mark that happens to open a file.
    """
    files = (spark.read.format("binaryFile").option("basePath", path).option("pathGlobFilter", "*.txt")
             .load(f"{path.rstrip('/')}/*/*"))
    lines = files.select("bucket", "source_file", F.explode(F.split(
        F.regexp_replace(F.decode("content", "UTF-8"), "\\n\\z", ""), "\\n")).alias("line"))
    return lines.select(F.col("bucket").cast("string").alias("bucket"), "line",
                        F.col("source_file").cast("string").alias("file_name"))

