"""Stream sources: arriving files of log lines or changes, and Kafka when installed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.sources.applog import parse_records
from shoplayer.session import SHOP_ZONE

CHANGE_SCHEMA = ("seq bigint, op string, before map<string,string>, after map<string,string>, "
                 "source map<string,string>, ts_ms bigint")
LOG_SCHEMA = "file_name string, received_at timestamp, line string"


def file_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """New files under ``path`` as a stream; each micro-batch takes up to ``files_per_trigger`` files."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Message values of a topic as UTF-8 text; tombstones (null values) are skipped."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.where(F.col("value").isNotNull()).select(F.col("value").cast("string").alias("value"), "topic")


def first_arrivals(changes: DataFrame) -> DataFrame:
    """Each change when it first arrives; copies in the same or any later micro-batch are dropped.

    The state holds a change's log and position, not its row, and is kept for good.
    """
    log = {"_server": F.col("source")["server_id"], "_db": F.col("source")["db"]}
    return changes.withColumns(log).dropDuplicates([*log, "seq"]).drop(*log)


def timed_changes(changes: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Changes with event time from ``ts_ms`` and a watermark, replayed copies removed.

    The replay key includes the event time, so state for it is dropped once
    the watermark passes.
    """
    timed = changes.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
    return timed.dropDuplicates(["seq", "event_time"])


def timed_log(lines: DataFrame, delay: str = "0 seconds", zone: str = SHOP_ZONE) -> DataFrame:
    """Clean timed log records of a device, with event time, calendar day number and a watermark."""
    parsed = parse_records(lines, zone, with_rid=False)
    timed = parsed.where(~F.col("is_dirty") & F.col("event_ms").isNotNull() & F.col("mid").isNotNull())
    timed = timed.withColumn("event_time", F.timestamp_millis("event_ms"))
    timed = timed.withColumn("day_no", F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")))
    return timed.withWatermark("event_time", delay)
