"""Stream forms of the fact joins: watermarked stream-stream joins with time bounds.

Every side comes from one timed change stream (see ``timed_changes``), so a
join keeps state only within its time bound past the watermark.  Left joins
emit their null-padded rows once the bound has passed.  Dictionary lookups
join the static side re-read by each micro-batch's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import DAY_KEY, format_ms, text_ms_date
from shoplayer.operators.trade import PAYMENT_SUCCESS
from shoplayer.session import SHOP_ZONE, small_side
from shoplayer.sources.changelog import amount, line_product, source_table


def _ms(ms: int):
    return F.expr(f"INTERVAL {ms} MILLISECONDS")


def _within(a: str, b: str, before_ms: int, after_ms: int):
    return F.col(a).between(F.col(b) - _ms(before_ms), F.col(b) + _ms(after_ms))


def order_line_stream(changes: DataFrame, bound_ms: int = 10_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Order lines joined to their order insert, activity and coupon, each within ``bound_ms``."""
    a = F.col("after")
    lines = changes.where((source_table() == "order_detail") & a.isNotNull()).select(
        a["id"].alias("id"), a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"),
        a["sku_name"].alias("sku_name"), a["create_time"].alias("create_time"), a["sku_num"].alias("sku_num"),
        line_product(a["sku_num"], a["order_price"]).alias("split_original_amount"),
        amount(a["split_activity_amount"]).alias("split_activity_amount"),
        amount(a["split_coupon_amount"]).alias("split_coupon_amount"),
        amount(a["split_total_amount"]).alias("split_total_amount"), "ts_ms", "seq",
        F.col("event_time").alias("l_time"))
    orders = changes.where((source_table() == "order_info") & (F.col("op") == "c") & a.isNotNull()).select(
        a["id"].alias("o_order"), a["user_id"].alias("user_id"), a["province_id"].alias("province_id"),
        F.col("event_time").alias("o_time"))
    activity = changes.where((source_table() == "order_detail_activity") & (F.col("op") == "c") & a.isNotNull()).select(
        a["order_detail_id"].alias("a_line"), a["activity_id"].alias("activity_id"),
        a["activity_rule_id"].alias("activity_rule_id"), F.col("event_time").alias("a_time"))
    coupon = changes.where((source_table() == "order_detail_coupon") & (F.col("op") == "c") & a.isNotNull()).select(
        a["order_detail_id"].alias("c_line"), a["coupon_id"].alias("coupon_id"), F.col("event_time").alias("c_time"))
    joined = lines.join(orders, (F.col("order_id") == F.col("o_order"))
                        & _within("l_time", "o_time", bound_ms, bound_ms), "inner")
    joined = joined.join(activity, (F.col("id") == F.col("a_line"))
                         & _within("a_time", "l_time", bound_ms, bound_ms), "leftOuter")
    joined = joined.join(coupon, (F.col("id") == F.col("c_line"))
                         & _within("c_time", "l_time", bound_ms, bound_ms), "leftOuter")
    return joined.withColumn("date_id", text_ms_date("create_time", zone))


def payment_success_stream(changes: DataFrame, dic: DataFrame, line_bound_ms: int = 600_000,
                           before_ms: int = 30 * 60 * 1000, after_ms: int = 5000) -> DataFrame:
    """Payments reaching success joined to their order's lines within ``[pay - 30 min, pay + 5 s]``."""
    a = F.col("after")
    lines = order_line_stream(changes, line_bound_ms)
    pays = changes.where((source_table() == "payment_info") & (F.col("op") == "u")
                         & (a["payment_status"] == PAYMENT_SUCCESS)
                         & F.col("before")["payment_status"].isNotNull()).select(
        a["order_id"].alias("p_order"), a["payment_type"].alias("p_type"), a["callback_time"].alias("callback_time"),
        F.col("ts_ms").alias("p_ts"), F.col("event_time").alias("p_time"))
    paired = lines.join(pays, (F.col("order_id") == F.col("p_order"))
                        & _within("l_time", "p_time", before_ms, after_ms), "inner")
    named = paired.join(small_side(dic), F.col("p_type") == F.col("code"), "inner")
    return named.select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id",
        F.col("code").alias("payment_type_code"), F.col("name").alias("payment_type_name"), "callback_time",
        F.col("split_total_amount").alias("split_payment_amount"), F.col("p_ts").alias("ts_ms"))


def comment_with_order_stream(changes: DataFrame, dic: DataFrame, window_ms: int = 60_000,
                              zone: str = SHOP_ZONE) -> DataFrame:
    """Reviews paired with every change of their order within ``window_ms`` (both sides watermarked)."""
    a = F.col("after")
    reviews = changes.where((source_table() == "comment_info") & a.isNotNull()).select(
        a["id"].alias("id"), a["order_id"].alias("order_id"), a["user_id"].alias("user_id"),
        a["appraise"].alias("appraise"), a["comment_txt"].alias("comment_txt"), "ts_ms",
        F.col("seq").alias("review_seq"), F.col("event_time").alias("r_time"))
    orders = changes.where((source_table() == "order_info") & a.isNotNull()).select(
        a["id"].alias("_oid"), F.col("op").alias("info_op"), F.col("ts_ms").alias("info_ts_ms"),
        a["consignee"].alias("info_consignee"), F.col("seq").alias("info_seq"), F.col("event_time").alias("o_time"))
    pairs = reviews.join(orders, (F.col("order_id") == F.col("_oid"))
                         & _within("o_time", "r_time", window_ms, window_ms), "inner")
    names = small_side(dic.select(F.col("code").alias("_code"), F.col("name").alias("dic_name")))
    named = pairs.join(names, F.col("appraise") == F.col("_code"), "left")
    return named.select("id", "order_id", "user_id", "appraise",
                        F.coalesce("dic_name", F.lit("N/A")).alias("dic_name"), "comment_txt", "ts_ms",
                        format_ms("ts_ms", DAY_KEY, zone).alias("ds"), "info_op", "info_ts_ms", "info_consignee",
                        "review_seq", "info_seq", "r_time")


def moderation_stream(joined: DataFrame) -> DataFrame:
    """Exactly deduplicated joined reviews (state kept for good), to be graded in each micro-batch.

    Pass ``moderation.grade`` with the word list as the writer's transform.
    """
    kept = joined.dropDuplicates(["order_id", "ts_ms"])
    return kept.select("order_id", "user_id", F.col("info_consignee").alias("consignee"), "ts_ms", "ds",
                       F.coalesce("comment_txt", F.lit("")).alias("msg"))
