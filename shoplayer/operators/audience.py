"""Who visits, returns, buys and pays: counts of distinct devices and users over several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import DATE, format_ms, local_date
from shoplayer.operators.trade import PAYMENT_SUCCESS, cart_add
from shoplayer.session import SHOP_ZONE, materialize
from shoplayer.sources.applog import to_millis
from shoplayer.sources.changelog import of_tables, transitions


def stored_page_views(page_topic: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Page views from the log job's page records, whose new-visitor flag is repaired already.

    ``rid`` is the record's position in the topic.
    """
    c, p = F.col("common"), F.col("page")
    rows = page_topic.where(p.isNotNull() & c["mid"].isNotNull()).withColumn("event_ms", to_millis(F.col("ts"))).where("event_ms is not null")
    return rows.select(c["mid"].alias("mid"), local_date("event_ms", zone).alias("day"), "event_ms", F.col("topic_offset").alias("rid"),
                       *[c[k].alias(k) for k in ("vc", "ch", "ar", "is_new")], *[p[k].alias(k) for k in ("page_id", "last_page_id", "item", "item_type", "during_time")])


def device_retention(views: DataFrame) -> DataFrame:
    """How many of the devices first seen on a day come back on each later day.

    A device's first day is that of its earliest view as a new visitor.  Each
    device is reduced to its set of active days, which is as short as the span.
    """
    devices = views.groupBy("mid").agg(F.min(F.when(F.col("is_new") == "1", F.col("day"))).alias("first"), F.collect_set("day").alias("days"))
    active = devices.select("first", F.explode("days").alias("day")).where("day >= first") \
        .groupBy("first", F.datediff("day", "first").alias("day_no")).agg(F.count("*").alias("active_devices"))
    # Every device is active on its first day.
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("active_devices"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", cohort) \
        .select(F.date_format("first", DATE).alias("first_day"), "day_no", "cohort_size", "active_devices", (F.col("active_devices") / F.col("cohort_size")).alias("retention"))


def sku_conversion(views: DataFrame, cdc: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Per day and SKU, the distinct visitors of its page and the users adding it to the cart, ordering it and paying for it.

    The four sources are tagged and put together, repeats go once for all, and one
    aggregation counts them, so a hot SKU is counted in parts.
    """
    a = F.col("after")
    step = lambda rows, name, day, who: rows.select(day.alias("dt"), "sku_id", F.lit(name).alias("step"), F.col(who).alias("who"))
    on = lambda ms: format_ms(ms, DATE, zone)
    pages = views.where("page_id = 'good_detail' and item_type = 'sku_id'").withColumnRenamed("item", "sku_id")
    inserts = cdc.where((F.col("op") == "c") & a.isNotNull())
    lines = inserts.where(of_tables(cdc, ["order_detail"])).select(a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"), "ts_ms")
    buyers = inserts.where(of_tables(cdc, ["order_info"])).select(a["id"].alias("order_id"), a["user_id"].alias("user_id"))
    ordered = materialize(lines.distinct().join(buyers.distinct(), "order_id"), cdc.sparkSession, "ordered-skus")
    paid = transitions(cdc, "payment_info", "payment_status", PAYMENT_SUCCESS, a["order_id"].alias("order_id"), F.col("ts_ms").alias("paid_ms"))
    steps = [step(pages, "visitors", F.date_format("day", DATE), "mid"),
             step(cart_add(cdc), "cart_users", on("ts"), "user_id"),
             step(ordered, "order_users", on("ts_ms"), "user_id"),
             step(ordered.join(paid, "order_id"), "paid_users", on("paid_ms"), "user_id")]
    every = steps[0]
    for rows in steps[1:]:
        every = every.unionByName(rows)
    counts = [F.count_if(F.col("step") == name).alias(name) for name in ("visitors", "cart_users", "order_users", "paid_users")]
    return every.where("sku_id is not null and who is not null and dt is not null").distinct().groupBy("dt", "sku_id").agg(*counts)


def first_payments(cdc: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Each user's first successful payment of each day (``ts``), and whether it is the first day (``is_new``)."""
    paid = transitions(cdc, "payment_info", "payment_status", PAYMENT_SUCCESS, F.col("after")["user_id"].alias("user_id"), F.col("ts_ms").alias("ts"))
    daily = paid.where("user_id is not null").groupBy("user_id", local_date("ts", zone).alias("day")).agg(F.min("ts").alias("ts"))
    # One row per user and day is left, so a user's window is short.
    first = F.min("day").over(Window.partitionBy("user_id"))
    return daily.withColumn("is_new", F.col("day") == first)
