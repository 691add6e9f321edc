"""The three layered flows end to end, each stage writing what the next one reads.

Click log to traffic summary; change log to province totals; change log to
review verdicts.  Every stage writes into its own folder with overwrite (or
through a checkpointed stream), so running a stage again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.operators import moderation, trade, traffic, windows
from shoplayer.plans import dim_jobs, ods_jobs
from shoplayer.session import materialize, new_run_dir
from shoplayer.sources import applog
from shoplayer.sources.changelog import read_table
from shoplayer.sources.topics import read_serving, read_topic, write_serving, write_topic
from shoplayer.streaming import upserts
from shoplayer.streaming.sources import LOG_SCHEMA, file_stream

CHANGE_JSON = "op string, before map<string,string>, after map<string,string>, source map<string,string>, ts_ms bigint"

TRAFFIC_SCHEMA = ("stt string, edt string, cur_date string, vc string, ch string, ar string, is_new string, "
                  "uv_ct bigint, sv_ct bigint, pv_ct bigint, dur_sum bigint")
PROVINCE_SCHEMA = ("stt string, edt string, cur_date string, province_id string, province_name string, "
                   "order_count bigint, order_amount decimal(16,2)")


# Click log to traffic summary ------------------------------------------------------

def ingest_log(spark: SparkSession, log: str, raw_topic: str, checkpoint: str) -> None:
    """Stage 1: forward the log's files to the raw log topic (checkpointed).

    ``log`` is one file or a folder of files.  It is passed on as a pattern, as
    a stream takes a plain path for a folder.
    """
    folder, name = log.rstrip("/").rsplit("/", 1)
    source = file_stream(spark, f"{folder}/{{{name}}}", LOG_SCHEMA)
    upserts.start_log_ingest(source, raw_topic, checkpoint).awaitTermination()


def run_log_job(spark: SparkSession, raw_lines: DataFrame, out: str) -> None:
    """Stage 2: parse, quarantine, repair ``is_new`` by event time, and write every branch topic.

    The parsed log is written once and read by both the device pass and the
    split, instead of being parsed twice.
    """
    parsed = materialize(applog.parse_records(raw_lines), spark, "parsed-log")
    devices = materialize(traffic.first_days(parsed), spark, "device-days").withColumnRenamed("_fmid", "mid")
    upserts.branch_rows(parsed, devices).write.mode("overwrite").partitionBy("branch").parquet(out)


PAGE_RECORD = applog.RECORD


def page_views_from_topic(spark: SparkSession, topics: str) -> DataFrame:
    """Page views read back from the page topic, in the shape the traffic summary takes."""
    pages = spark.read.parquet(topics).where(F.col("branch") == "page")
    rec = F.from_json("value", PAGE_RECORD)
    rows = pages.select(rec.alias("rec")).withColumn("rid", F.monotonically_increasing_id())
    rows = rows.withColumn("event_ms", applog.to_millis(applog.integer_text(F.col("rec.ts"))))
    rows = rows.withColumn("mid", F.col("rec.common.mid")).withColumn("day", applog.local_date(F.col("event_ms")))
    views = rows.where(F.col("event_ms").isNotNull() & F.col("mid").isNotNull() & F.col("rec.page").isNotNull())
    c, p = F.col("rec.common"), F.col("rec.page")
    return views.select("mid", "day", "event_ms", "rid", c["vc"].alias("vc"), c["ch"].alias("ch"),
                        c["ar"].alias("ar"), c["is_new"].alias("is_new"), p["last_page_id"].alias("last_page_id"),
                        p["page_id"].alias("page_id"), p["during_time"].try_cast("bigint").alias("during_time"))


def traffic_summary_chain(spark: SparkSession, base: str) -> DataFrame:
    """Raw log topic, log job topics, traffic summary; returns the serving table."""
    run = new_run_dir(spark, "traffic-chain")
    ingest_log(spark, f"{base}/app_log.parquet", f"{run}/raw_log", f"{run}/ingest_checkpoint")
    run_log_job(spark, spark.read.schema(LOG_SCHEMA).parquet(f"{run}/raw_log"), f"{run}/log_topics")
    summary = windows.traffic_window(page_views_from_topic(spark, f"{run}/log_topics"))
    write_serving(summary, f"{run}/serving", batch_id=0)
    return read_serving(spark, f"{run}/serving", TRAFFIC_SCHEMA)


# Change log to province totals -------------------------------------------------------

def raw_changes(spark: SparkSession, topic: str, tables: list[str]) -> DataFrame:
    """Change rows read back from the raw change topic; only the named tables' folders are read."""
    raw = spark.read.parquet(topic).where(F.col("table_name").isin(tables))
    return raw.select("seq", F.from_json("value", CHANGE_JSON).alias("c")).select("seq", "c.*")


LINE_TOPIC_SCHEMA = ("id string, order_id string, user_id string, sku_id string, sku_name string, province_id string, "
                     "activity_id string, activity_rule_id string, coupon_id string, date_id string, "
                     "create_time string, sku_num string, split_original_amount decimal(16,2), "
                     "split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2), "
                     "split_total_amount decimal(16,2), ts_ms bigint, seq bigint")


def dimension_table(spark: SparkSession, store: str, sink_table: str, columns: list[str]) -> DataFrame:
    """One dimension table of the store as rows: ``key`` and the named columns."""
    cells = spark.read.parquet(store).where(F.col("sink_table") == sink_table)
    return cells.groupBy(F.col("key_value").alias("key")).agg(
        *[F.max(F.when(F.col("col") == c, F.col("value"))).alias(c) for c in columns])


def province_totals_chain(spark: SparkSession, base: str) -> DataFrame:
    """Raw change topic, order-line upsert topic, province dimension, province totals; returns the serving table."""
    run = new_run_dir(spark, "province-chain")
    ods_jobs.write_raw_changes(ods_jobs.captured_changes(spark, base), f"{run}/raw_changes")
    changes = raw_changes(spark, f"{run}/raw_changes", ["order_detail", "order_info", "order_detail_activity",
                                                        "order_detail_coupon"])
    write_topic(trade.order_detail(changes), f"{run}/order_lines", 0, key=["id"], offset="seq")
    dim_changes = raw_changes(spark, f"{run}/raw_changes", ["base_province"])
    cells = dim_jobs.upkeep_cells(read_table(spark, base, "rule_changes"), dim_changes)
    cells.write.mode("overwrite").partitionBy("sink_table").parquet(f"{run}/dim_store")
    lines = read_topic(spark, f"{run}/order_lines", LINE_TOPIC_SCHEMA).dropDuplicates(["id", "seq"])
    for c in ("split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount"):
        lines = lines.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("decimal(16,2)")))
    signed = trade.retract_revisions(lines, carry=("order_id", "province_id", "sku_id"))
    names = dimension_table(spark, f"{run}/dim_store", "dim_base_province", ["name"]).withColumnRenamed("key", "id")
    write_serving(windows.province_order_window(signed, names), f"{run}/serving", batch_id=0)
    return read_serving(spark, f"{run}/serving", PROVINCE_SCHEMA)


# Change log to review verdicts ---------------------------------------------------------

def moderation_chain(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary dimension, stored word list, joined review topic, verdicts; returns the serving table."""
    from shoplayer.plans.moderation_jobs import VERDICT_SCHEMA

    run = new_run_dir(spark, "moderation-chain")
    db = read_table(spark, base, "db_changes")
    cells = dim_jobs.upkeep_cells(read_table(spark, base, "rule_changes"), read_table(spark, base, "dim_changes"))
    cells.write.mode("overwrite").partitionBy("sink_table").parquet(f"{run}/dim_store")
    moderation.build_lexicon(read_table(spark, base, "word_files")).write.mode("overwrite").parquet(f"{run}/lexicon")
    dic = dimension_table(spark, f"{run}/dim_store", "dim_base_dic", ["dic_name"]).select(
        F.col("key").alias("code"), F.col("dic_name").alias("name"))
    joined = moderation.comment_with_order(db, dic)
    joined.write.mode("overwrite").parquet(f"{run}/joined_reviews")
    lexicon = spark.read.parquet(f"{run}/lexicon")
    verdicts = moderation.moderate(spark.read.parquet(f"{run}/joined_reviews"), lexicon)
    write_serving(verdicts.select("order_id", "user_id", "consignee", "ts_ms", "ds", "msg",
                                  *moderation.VERDICT_COLUMNS), f"{run}/serving", batch_id=0)
    return read_serving(spark, f"{run}/serving", VERDICT_SCHEMA)
