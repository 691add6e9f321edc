"""Trade detail facts built from the change log.

Every fact is an equi-join of change subsets on an order or line id, with a
time range where the business process bounds it.  Order and line ids are not
skewed; a hot user or SKU only skews later groupings, which aggregate
partially before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import text_ms_date
from shoplayer.session import SHOP_ZONE, small_side
from shoplayer.sources.changelog import (AMOUNT, amount, changes_of, keyed_distinct, line_product, of_tables,
                                         transitions)

LINE_COLUMNS = ["id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
                "activity_rule_id", "coupon_id", "date_id", "create_time", "sku_num",
                "split_original_amount", "split_activity_amount", "split_coupon_amount",
                "split_total_amount", "ts_ms", "seq"]

# Tables that an order line is joined from.
LINE_TABLES = ["order_detail", "order_info", "order_detail_activity", "order_detail_coupon"]

# Status codes of the shop's order, payment and refund processes.
ORDER_UNPAID, ORDER_CANCELLED, ORDER_REFUND_REQUESTED, ORDER_REFUNDED = "1001", "1003", "1005", "1006"
PAYMENT_SUCCESS = "1602"
REFUND_FINISHED = "0705"


def order_inserts(cdc: DataFrame, admit_snapshot: bool = False) -> DataFrame:
    """Inserted orders: ``order_id, user_id, province_id`` and the insert's after image."""
    ops = ["c", "r"] if admit_snapshot else ["c"]
    a = F.col("after")
    return changes_of(cdc, "order_info", ops, with_after=True).select(
        a["id"].alias("order_id"), a["user_id"].alias("user_id"),
        a["province_id"].alias("province_id"), a["consignee"].alias("consignee"))


def line_versions(cdc: DataFrame) -> DataFrame:
    """Every version of every order line, typed; text that is not a number gives null."""
    a = F.col("after")
    return changes_of(cdc, "order_detail", with_after=True).select(
        a["id"].alias("id"), a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"),
        a["sku_name"].alias("sku_name"), a["create_time"].alias("create_time"),
        a["sku_num"].alias("sku_num"),
        line_product(a["sku_num"], a["order_price"]).alias("split_original_amount"),
        amount(a["split_activity_amount"]).alias("split_activity_amount"),
        amount(a["split_coupon_amount"]).alias("split_coupon_amount"),
        amount(a["split_total_amount"]).alias("split_total_amount"),
        "ts_ms", "seq")


def order_lines_core(cdc: DataFrame, admit_snapshot: bool = False) -> DataFrame:
    """Order lines joined to every inserted order of their ``order_id``, partitioned by order id.

    Lines and orders are each hash-partitioned once by order id; replay
    removal and the inner join reuse that partitioning, so later joins on
    the order id (payments, cancels) need no further shuffle of the lines.
    """
    a = F.col("after")
    ops = ["c", "r"] if admit_snapshot else ["c"]
    lines = keyed_distinct(_rows(
        cdc, "order_detail", None, a["id"].alias("id"), a["order_id"].alias("order_id"),
        a["sku_id"].alias("sku_id"), a["sku_name"].alias("sku_name"), a["create_time"].alias("create_time"),
        a["sku_num"].alias("sku_num"), line_product(a["sku_num"], a["order_price"]).alias("split_original_amount"),
        amount(a["split_activity_amount"]).alias("split_activity_amount"),
        amount(a["split_coupon_amount"]).alias("split_coupon_amount"),
        amount(a["split_total_amount"]).alias("split_total_amount"), "ts_ms"), "order_id")
    orders = keyed_distinct(_rows(cdc, "order_info", ops, a["id"].alias("order_id"), a["user_id"].alias("user_id"),
                                  a["province_id"].alias("province_id")), "order_id").drop("seq")
    return lines.join(orders, "order_id", "inner")


def attach_promotions(lines: DataFrame, cdc: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Left-join activity and coupon inserts on the line id (several matches give several rows)."""
    a = F.col("after")
    activity = keyed_distinct(_rows(cdc, "order_detail_activity", ["c"], a["order_detail_id"].alias("a_line"),
                                    a["activity_id"].alias("activity_id"),
                                    a["activity_rule_id"].alias("activity_rule_id")), "a_line").drop("seq")
    coupon = keyed_distinct(_rows(cdc, "order_detail_coupon", ["c"], a["order_detail_id"].alias("c_line"),
                                  a["coupon_id"].alias("coupon_id")), "c_line").drop("seq")
    joined = (lines.join(activity, F.col("id") == F.col("a_line"), "left")
              .join(coupon, F.col("id") == F.col("c_line"), "left").drop("a_line", "c_line"))
    return joined.withColumn("date_id", text_ms_date("create_time", zone))


def _rows(cdc: DataFrame, table: str, only_ops, *cols) -> DataFrame:
    cond = of_tables(cdc, [table]) & F.col("after").isNotNull()
    if only_ops is not None:
        cond = cond & F.col("op").isin(only_ops)
    return cdc.where(cond).select(*cols, "seq")


def order_detail(cdc: DataFrame, admit_snapshot: bool = False, zone: str = SHOP_ZONE) -> DataFrame:
    """Order lines joined to their inserted order and to their activity and coupon rows.

    Lines of any operation with an after image join every inserted order of
    their ``order_id`` (inner), then activity and coupon inserts on the line id
    (left; several matches give several rows).  Lines and orders are
    partitioned once by order id, activity and coupon rows once by line id;
    replay removal and the joins reuse those partitionings.
    """
    return attach_promotions(order_lines_core(cdc, admit_snapshot), cdc, zone).select(*LINE_COLUMNS)


def paid_lines(cdc: DataFrame, dic: DataFrame, before_ms: int = 30 * 60 * 1000, after_ms: int = 5000) -> DataFrame:
    """Order lines paid successfully, meeting payments on the lines' order-id partitioning.

    A line pairs when its ``ts_ms`` lies in ``[pay - before_ms, pay + after_ms]``
    (ends included); pairs whose payment type is not in the dictionary drop.
    The payment join runs before the activity and coupon left joins, so the
    lines are not shuffled again for it.
    """
    core = order_lines_core(cdc)
    pays = transitions(
        cdc, "payment_info", "payment_status", PAYMENT_SUCCESS,
        F.col("after")["order_id"].alias("order_id"), F.col("after")["payment_type"].alias("p_type"),
        F.col("after")["callback_time"].alias("callback_time"), F.col("ts_ms").alias("p_ts"))
    cond = ["order_id"]
    paired = core.join(pays, cond, "inner").where(
        F.col("ts_ms").between(F.col("p_ts") - F.lit(before_ms), F.col("p_ts") + F.lit(after_ms)))
    full = attach_promotions(paired, cdc)
    named = full.join(small_side(dic), F.col("p_type") == F.col("code"), "inner")
    return named.select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id", "sku_name",
        "province_id", "activity_id", "activity_rule_id", "coupon_id",
        F.col("code").alias("payment_type_code"), F.col("name").alias("payment_type_name"),
        "callback_time", "sku_num", "split_original_amount", "split_activity_amount",
        "split_coupon_amount", "split_total_amount",
        F.col("split_total_amount").alias("split_payment_amount"), F.col("p_ts").alias("ts_ms"))


def latest_line_rows(lines: DataFrame) -> DataFrame:
    """Rows of each line id's latest version (by ``seq``); a line has few versions."""
    w = Window.partitionBy("id")
    return lines.withColumn("_max", F.max("seq").over(w)).where(F.col("seq") == F.col("_max")).drop("_max")


def order_cancel(cdc: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest order-line rows of orders cancelled from the unpaid state, with the cancel time."""
    cancels = transitions(
        cdc, "order_info", "order_status", ORDER_CANCELLED, F.col("after")["id"].alias("order_id"),
        F.col("after")["operate_time"].alias("cancel_time"), F.col("ts_ms").alias("cancel_ts"), from_=ORDER_UNPAID)
    latest = latest_line_rows(lines).drop("ts_ms", "create_time", "seq")
    joined = latest.join(cancels, "order_id", "inner")
    cols = [c for c in LINE_COLUMNS if c not in ("create_time", "ts_ms", "seq")]
    out = joined.select(*cols, "cancel_time", F.col("cancel_ts").alias("ts_ms"))
    order = ["id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
             "activity_rule_id", "coupon_id", "date_id", "cancel_time", "sku_num",
             "split_original_amount", "split_activity_amount", "split_coupon_amount",
             "split_total_amount", "ts_ms"]
    return out.select(*order)


def cancelled_lines(cdc: DataFrame) -> DataFrame:
    """Latest order-line rows of orders cancelled while unpaid, on the lines' order-id partitioning.

    Same result as :func:`order_cancel` over :func:`order_detail`: the latest
    version per line is found by a window over ``(order_id, id)`` and the
    cancels are joined on the order id, both without shuffling the lines
    again; activities and coupons are attached last.
    """
    core = order_lines_core(cdc)
    latest = core.withColumn("_max", F.max("seq").over(Window.partitionBy("order_id", "id"))).where(
        F.col("seq") == F.col("_max")).drop("_max", "ts_ms")
    cancels = transitions(
        cdc, "order_info", "order_status", ORDER_CANCELLED, F.col("after")["id"].alias("order_id"),
        F.col("after")["operate_time"].alias("cancel_time"), F.col("ts_ms"), from_=ORDER_UNPAID)
    joined = attach_promotions(latest.join(cancels, "order_id", "inner"), cdc)
    return joined.select("id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
                         "activity_rule_id", "coupon_id", "date_id", "cancel_time", "sku_num",
                         "split_original_amount", "split_activity_amount", "split_coupon_amount",
                         "split_total_amount", "ts_ms")


def order_refund(cdc: DataFrame, dic: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Refund requests joined to their order's move to refund-requested, with type and reason names."""
    a = F.col("after")
    refunds = changes_of(cdc, "order_refund_info", ["c"], with_after=True).select(
        a["id"].alias("id"), a["user_id"].alias("user_id"), a["order_id"].alias("order_id"),
        a["sku_id"].alias("sku_id"), a["create_time"].alias("create_time"),
        a["refund_type"].alias("refund_type_code"), a["refund_reason_type"].alias("refund_reason_type_code"),
        a["refund_reason_txt"].alias("refund_reason_txt"), a["refund_num"].alias("refund_num"),
        amount(a["refund_amount"]).alias("refund_amount"), "ts_ms")
    orders = transitions(cdc, "order_info", "order_status", ORDER_REFUND_REQUESTED,
                         a["id"].alias("o_id"), a["province_id"].alias("province_id"))
    dic = small_side(dic)
    types = dic.select(F.col("code").alias("t_code"), F.col("name").alias("refund_type_name"))
    reasons = dic.select(F.col("code").alias("r_code"), F.col("name").alias("refund_reason_type_name"))
    joined = (refunds.join(orders, F.col("order_id") == F.col("o_id"), "inner")
              .join(types, F.col("refund_type_code") == F.col("t_code"), "inner")
              .join(reasons, F.col("refund_reason_type_code") == F.col("r_code"), "inner"))
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id",
        text_ms_date("create_time", zone).alias("date_id"), "create_time",
        "refund_type_code", "refund_type_name", "refund_reason_type_code", "refund_reason_type_name",
        "refund_reason_txt", "refund_num", "refund_amount", "ts_ms")


def refund_payment(cdc: DataFrame, dic: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Successful refund payments joined to the finished refund and the refunded order."""
    a = F.col("after")
    pays = transitions(
        cdc, "refund_payment", "refund_status", PAYMENT_SUCCESS, a["id"].alias("id"), a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"),
        a["payment_type"].alias("payment_type"), a["callback_time"].alias("callback_time"),
        F.col("ts_ms").alias("ts"))
    refunds = transitions(
        cdc, "order_refund_info", "refund_status", REFUND_FINISHED, a["order_id"].alias("r_order"), a["sku_id"].alias("r_sku"), a["user_id"].alias("user_id"),
        a["refund_num"].alias("refund_num"), amount(a["refund_amount"]).alias("refund_amount"))
    orders = transitions(cdc, "order_info", "order_status", ORDER_REFUNDED,
                         a["id"].alias("o_id"), a["province_id"].alias("province_id"))
    joined = (pays.join(refunds, (F.col("order_id") == F.col("r_order"))
                        & (F.col("sku_id") == F.col("r_sku")), "inner")
              .join(orders, F.col("order_id") == F.col("o_id"), "inner")
              .join(small_side(dic), F.col("payment_type") == F.col("code"), "inner"))
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id",
        F.col("code").alias("payment_type_code"), F.col("name").alias("payment_type_name"),
        text_ms_date("callback_time", zone).alias("date_id"), "callback_time",
        "refund_num", "refund_amount", "ts")


def comment_info(cdc: DataFrame, dic: DataFrame) -> DataFrame:
    """Review facts with the grade name; reviews whose grade code is unknown drop."""
    a = F.col("after")
    reviews = changes_of(cdc, "comment_info", with_after=True).select(
        a["id"].alias("id"), a["user_id"].alias("user_id"), a["sku_id"].alias("sku_id"),
        a["appraise"].alias("appraise"), a["comment_txt"].alias("comment_txt"), "ts_ms")
    joined = reviews.join(small_side(dic), F.col("appraise") == F.col("code"), "inner")
    return joined.select("id", "user_id", "sku_id", "appraise", F.col("name").alias("appraise_name"),
                         "comment_txt", "ts_ms")


def cart_add(cdc: DataFrame) -> DataFrame:
    """Cart additions: inserts give their quantity as it stands, updates that raise it give the increase."""
    before_n = F.col("before")["sku_num"].try_cast("bigint")
    after_n = F.col("after")["sku_num"].try_cast("bigint")
    carts = changes_of(cdc, "cart_info", ["c", "u"], with_after=True)
    is_insert = F.col("op") == "c"
    is_raise = ((F.col("op") == "u") & F.col("before")["sku_num"].isNotNull()
                & before_n.isNotNull() & after_n.isNotNull() & (after_n > before_n))
    kept = carts.where(is_insert | is_raise)
    return kept.select(
        F.col("after")["id"].alias("id"), F.col("after")["user_id"].alias("user_id"),
        F.col("after")["sku_id"].alias("sku_id"),
        F.when(F.col("op") == "c", F.col("after")["sku_num"])
         .otherwise((after_n - before_n).cast("string")).alias("sku_num"),
        F.col("ts_ms").alias("ts"))


def revision_lines(cdc: DataFrame) -> DataFrame:
    """Line versions whose order was inserted, with the province of that order.

    Both sides are hash-partitioned once by ``order_id``: replayed copies
    (which share their order id) are removed on ``(order_id, seq)``, orders
    are reduced to one row per id, and the join, as well as a later window
    over ``(order_id, id)``, reuse that partitioning without another shuffle.
    """
    a = F.col("after")
    orders = (cdc.where((of_tables(cdc, ["order_info"])) & (F.col("op") == "c") & a.isNotNull())
              .select(a["id"].alias("order_id"), a["province_id"].alias("province_id"), "seq")
              .transform(lambda df: keyed_distinct(df, "order_id"))
              .groupBy("order_id").agg(F.min_by("province_id", "seq").alias("province_id")))
    lines = (cdc.where((of_tables(cdc, ["order_detail"])) & a.isNotNull())
             .select(a["id"].alias("id"), a["order_id"].alias("order_id"), a["sku_id"].alias("sku_id"),
                     line_product(a["sku_num"], a["order_price"]).alias("split_original_amount"),
                     amount(a["split_activity_amount"]).alias("split_activity_amount"),
                     amount(a["split_coupon_amount"]).alias("split_coupon_amount"),
                     amount(a["split_total_amount"]).alias("split_total_amount"), "ts_ms", "seq")
             .transform(lambda df: keyed_distinct(df, "order_id")))
    return lines.join(orders, "order_id", "inner")


def retract_revisions(versions: DataFrame, key: str = "id",
                      measures: tuple[str, ...] = ("split_original_amount", "split_activity_amount",
                                                   "split_coupon_amount", "split_total_amount"),
                      carry: tuple[str, ...] = ("order_id",), cluster: tuple[str, ...] = ()) -> DataFrame:
    """Signed rows whose sums equal the latest version of each line.

    Per ``key`` in ``seq`` order each version gives a row with sign 1 at its
    own ``ts_ms``; each later version also repeats its predecessor with sign -1
    and negated measures at the predecessor's (old) ``ts_ms``.  ``cluster``
    names columns the key determines (such as the line's order id) to lead
    the window's partitioning, so input already partitioned by them is not
    shuffled again.
    """
    w = Window.partitionBy(*cluster, key).orderBy("seq")
    fields = [key, *carry, "ts_ms", "seq", *measures]
    prev = F.lag(F.struct(*[F.col(c) for c in fields])).over(w)
    own = F.struct(F.lit(1).alias("sign"), *[F.col(c) for c in fields])
    back = F.struct(F.lit(-1).alias("sign"),
                    *[(-F.col(f"_prev.{c}")).cast(AMOUNT).alias(c)
                      if c in measures else F.col(f"_prev.{c}").alias(c) for c in fields])
    rows = versions.select(*fields).withColumn("_prev", prev)
    signed = rows.select(F.explode(F.when(F.col("_prev").isNull(), F.array(own))
                                   .otherwise(F.array(own, back))).alias("r"))
    out = signed.select("r.*")
    return out.select(key, *carry, F.col("sign").cast("int").alias("sign"), "ts_ms", *measures,
                      F.col("seq").alias("version_seq"))
