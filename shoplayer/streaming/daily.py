"""Streamed window summaries that depend on what a device or user did before.

Each micro-batch is reduced to one row per key and day.  A stored table knows
every key's last day, so joining the two tells which days are new.  Window
counts are added up over batches, and a window goes to the serving table once
event time has passed its end.  All of it is native aggregation, so a device
with a large share of the rows is counted in parts.

With ``write`` repeated for a batch, nothing counts twice: every table is read as
it was before that batch.  Records below the greatest event time of earlier
batches are late and left out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import local_date, window_labels, window_start
from shoplayer.operators.traffic import is_login
from shoplayer.operators.trade import cart_add
from shoplayer.operators.windows import TRAFFIC_KEYS
from shoplayer.session import SHOP_ZONE, materialize
from shoplayer.sources.keyed_store import KeyedStore, key_range, path_exists
from shoplayer.sources.topics import write_serving

MARK = "highest bigint, batch_id bigint"


def new_days(daily: DataFrame, key: Sequence[str], path: str, batch_id: int) -> DataFrame:
    """Rows of ``daily`` (``key``, ``day`` and ``first``, one per key and day) whose day is new for the key, with ``prior_day``.

    ``path`` keeps each key's last day for good.
    """
    spark = daily.sparkSession
    daily, store = materialize(daily, spark, "daily"), KeyedStore(spark, path)
    known, rows = store.read(before=batch_id), daily
    if known is not None:
        rows = rows.unionByName(known.join(daily.select(*key).distinct(), list(key), "left_semi"), allowMissingColumns=True)
    store.merge(daily.select(*key, "day"), key_range(key[0]), lambda days: days.groupBy(*key).agg(F.max("day").alias("day")), batch_id)
    prior = F.lag("day").over(W.partitionBy(*key).orderBy("day", F.col("first").isNotNull()))
    return rows.withColumn("prior_day", prior).where("first is not null and (prior_day is null or prior_day < day)")


def summary_writer(path: str, serving: str, size_ms: int, keys: Sequence[str], measures: Sequence[str],
                   count: Callable[[DataFrame, str, int], DataFrame], zone: str = SHOP_ZONE, delay_ms: int = 0):
    """A batch writer for a window summary.

    ``count`` gets the batch's records that are on time (with ``event_ms``), a folder for
    its tables and the batch's number, and returns ``_stt``, ``keys`` and ``measures``; rows
    of one window are added up.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, marks = batch.sparkSession, f"{path}/marks"
        last = None
        if path_exists(spark, marks):
            earlier = spark.read.schema(MARK).parquet(marks).where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max(F.struct("batch_id", "highest")).alias("m")).first().m
        batch = materialize(batch if last is None else batch.where(F.col("event_ms") >= last.highest - delay_ms), spark, "records-on-time")
        highest = max(batch.agg(F.max("event_ms")).first()[0] or 0, last.highest if last else 0)
        counted = count(batch, path, batch_id).select("_stt", *keys, *[F.col(m).cast("bigint").alias(m) for m in measures])
        if last is not None:
            counted = counted.unionByName(spark.read.schema(counted.schema).parquet(f"{path}/open/{last.batch_id}"))
        totals = materialize(counted.groupBy("_stt", *keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]), spark, "window-totals")
        closed = F.col("_stt") + size_ms <= highest - delay_ms
        totals.where(~closed).write.mode("overwrite").parquet(f"{path}/open/{batch_id}")
        write_serving(totals.where(closed).select(*window_labels("_stt", size_ms, zone), *keys, *measures), serving, batch_id)
        spark.createDataFrame([(highest,)], "highest bigint").coalesce(1).write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")
    return write


def _views(records: DataFrame) -> DataFrame:
    return records.where(F.col("rec.page").isNotNull() & F.col("rec.start").isNull())


def _per_window(rows: DataFrame, size_ms: int, keys: Sequence[str], **measures: Column) -> DataFrame:
    return rows.groupBy(window_start("event_ms", size_ms).alias("_stt"), *keys).agg(*[m.alias(name) for name, m in measures.items()])


def traffic_writer(path: str, serving: str, size_ms: int = 10_000, zone: str = SHOP_ZONE):
    """Page views, sessions, visit time and daily new devices per window, the new-visitor flag repaired."""
    def count(records: DataFrame, path: str, batch_id: int) -> DataFrame:
        c, p = F.col("rec.common"), F.col("rec.page")
        firsts = records.groupBy("mid").agg(F.min(F.struct("event_ms", F.when(c["is_new"] == "1", 0).otherwise(1).alias("back"), F.col("day_no").alias("day"))).alias("first"))
        devices = KeyedStore(records.sparkSession, f"{path}/devices")
        devices.merge(firsts, key_range("mid"), lambda rows: rows.groupBy("mid").agg(F.min("first").alias("first")), batch_id)
        first_days = devices.read(before=batch_id + 1).select("mid", (F.col("first.day") - F.col("first.back")).alias("first_day"))
        views = _views(records).select("mid", "event_ms", F.col("day_no").alias("day"), c["vc"].alias("vc"), c["ch"].alias("ch"), c["ar"].alias("ar"), c["is_new"].alias("is_new"),
                                       p["last_page_id"].alias("last_page_id"), p["during_time"].try_cast("bigint").alias("during_time"))
        # Only records that claim to be new can change, so the others are not joined.
        claims = views.where("is_new = '1'").join(first_days, "mid").withColumn("is_new", F.when(F.col("day") == F.col("first_day"), "1").otherwise("0")).drop("first_day")
        views = materialize(views.where("is_new is null or is_new <> '1'").unionByName(claims), records.sparkSession, "views")
        daily = new_days(views.groupBy("mid", "day").agg(F.min(F.struct("event_ms", *TRAFFIC_KEYS)).alias("first")), ["mid"], f"{path}/days", batch_id)
        last, none = F.col("last_page_id"), F.lit(0)
        counts = _per_window(views, size_ms, TRAFFIC_KEYS, uv_ct=F.max(none), sv_ct=F.count_if(last.isNull() | (last == "")), pv_ct=F.count("*"), dur_sum=F.sum("during_time"))
        return counts.unionByName(_per_window(daily.select("first.*"), size_ms, TRAFFIC_KEYS, uv_ct=F.count("*"), sv_ct=F.max(none), pv_ct=F.max(none), dur_sum=F.max(none)))
    return summary_writer(path, serving, size_ms, TRAFFIC_KEYS, ["uv_ct", "sv_ct", "pv_ct", "dur_sum"], count, zone)


def home_detail_writer(path: str, serving: str, size_ms: int = 3_000, zone: str = SHOP_ZONE):
    """Daily first home and product-detail visits per window."""
    def count(records: DataFrame, path: str, batch_id: int) -> DataFrame:
        visits = _views(records).select("mid", F.col("rec.page.page_id").alias("page_id"), F.col("day_no").alias("day"), "event_ms").where("page_id in ('home', 'good_detail')")
        daily = new_days(visits.groupBy("mid", "page_id", "day").agg(F.min(F.struct("event_ms")).alias("first")), ["mid", "page_id"], f"{path}/days", batch_id)
        return _per_window(daily.select("page_id", "first.*"), size_ms, [], home_uv_ct=F.count_if(F.col("page_id") == "home"), good_detail_uv_ct=F.count_if(F.col("page_id") == "good_detail"))
    return summary_writer(path, serving, size_ms, [], ["home_uv_ct", "good_detail_uv_ct"], count, zone)


def login_writer(path: str, serving: str, size_ms: int = 10_000, zone: str = SHOP_ZONE, back_days: int = 8):
    """Daily first logins and users returning after ``back_days`` or more, per window."""
    def count(records: DataFrame, path: str, batch_id: int) -> DataFrame:
        views = _views(records)
        logins = views.where(is_login(views)).select(F.col("rec.common.uid").alias("uid"), F.col("day_no").alias("day"), "event_ms")
        daily = new_days(logins.groupBy("uid", "day").agg(F.min(F.struct("event_ms")).alias("first")), ["uid"], f"{path}/days", batch_id)
        return _per_window(daily.select("day", "prior_day", "first.*"), size_ms, [], back_ct=F.count_if(F.col("day") - F.col("prior_day") >= back_days), uu_ct=F.count("*"))
    return summary_writer(path, serving, size_ms, [], ["back_ct", "uu_ct"], count, zone)


def cart_add_writer(path: str, serving: str, size_ms: int = 3_000, zone: str = SHOP_ZONE):
    """Users making their first cart addition of the day, per window, from changes with ``event_ms``."""
    def count(changes: DataFrame, path: str, batch_id: int) -> DataFrame:
        adds = cart_add(changes).where("user_id is not null").select("user_id", F.unix_date(local_date("ts", zone)).alias("day"), F.col("ts").alias("event_ms"))
        daily = new_days(adds.groupBy("user_id", "day").agg(F.min(F.struct("event_ms")).alias("first")), ["user_id"], f"{path}/days", batch_id)
        return _per_window(daily.select("first.*"), size_ms, [], cart_add_uu_ct=F.count("*"))
    return summary_writer(path, serving, size_ms, [], ["cart_add_uu_ct"], count, zone)
