"""Current rows of the business tables, and what they say about orders and users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import local_date
from shoplayer.operators.trade import PAYMENT_SUCCESS
from shoplayer.session import SHOP_ZONE
from shoplayer.sources.applog import to_millis
from shoplayer.sources.changelog import AMOUNT, amount_or_zero, nonempty, of_tables, source_table

REFUND_PAID = "1602"
REFUND_DONE = "0705"
#: Status of orders that were paid, whatever came after.
PAID_ORDERS = ["1002", "1004", "1005", "1006"]
#: Amounts this close together differ by rounding alone.
ROUNDING = "0.50"


def current_rows(cdc: DataFrame, tables: list[str]) -> DataFrame:
    """``table_name``, ``id`` and ``row`` of every row that ``tables`` hold after all changes.

    The change with the greatest time counts, the later in the log if equal; a
    row whose last change is a delete is gone.  One aggregation serves all tables,
    and repeated changes alter nothing.
    """
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    changes = cdc.where(of_tables(cdc, tables)).select(source_table().alias("table_name"), img["id"].alias("id"), "op", "ts_ms", "seq", img.alias("row"))
    last = changes.where("id is not null").groupBy("table_name", "id").agg(F.max_by(F.struct("op", "row"), F.struct("ts_ms", "seq")).alias("last"))
    return last.where("last.op != 'd'").select("table_name", "id", "last.row")


def total(table: str, value: Column, only: Column | None = None) -> Column:
    """Sum of an amount over the current rows of one table; 0 without rows."""
    mine = F.col("table_name") == table
    part = F.sum(F.when(mine if only is None else mine & only, amount_or_zero(value)))
    return F.coalesce(part, F.lit(0)).try_cast(AMOUNT)


def order_issues(cdc: DataFrame) -> DataFrame:
    """One row per order and disagreement between its total, lines, payments and refunds.

    ``no_order``: lines or money without an order.  ``lines``: the lines don't add
    up to the order.  ``payment``: an order that counts as paid isn't paid in full,
    or another one is paid at all.  ``refund``: more was refunded than paid.
    """
    row, name = F.col("row"), F.col("table_name")
    rows = current_rows(cdc, ["order_info", "order_detail", "payment_info", "refund_payment"])
    is_order = name == "order_info"
    orders = rows.withColumn("order_id", F.when(is_order, F.col("id")).otherwise(row["order_id"])).where("order_id is not null") \
        .groupBy("order_id").agg(
            F.max(is_order).alias("known"), F.max(F.when(is_order, row["order_status"])).alias("order_status"),
            total("order_info", row["total_amount"]).alias("order_amount"),
            total("order_detail", row["split_total_amount"]).alias("line_amount"),
            total("payment_info", row["total_amount"], row["payment_status"] == PAYMENT_SUCCESS).alias("paid_amount"),
            total("refund_payment", row["total_amount"], row["refund_status"] == REFUND_PAID).alias("refunded_amount"))
    due = F.when(F.col("order_status").isin(PAID_ORDERS), F.col("order_amount")).otherwise(F.lit(0))
    beyond = lambda difference: difference > F.lit(ROUNDING).cast(AMOUNT)
    checks = {"lines": beyond(F.abs(F.col("line_amount") - F.col("order_amount"))),
              "payment": beyond(F.abs(F.col("paid_amount") - due)),
              "refund": beyond(F.col("refunded_amount") - F.col("paid_amount"))}
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(issue)) for issue, wrong in checks.items()]))
    issues = F.when(F.col("known"), found).otherwise(F.array(F.lit("no_order")))
    return orders.select("order_id", F.explode(issues).alias("issue"), "order_status",
                         F.when(F.col("known"), F.col("order_amount")).alias("order_amount"), "line_amount", "paid_amount", "refunded_amount")


def user_profiles(cdc: DataFrame, page_topic: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """One row per user of any source: the current profile, orders, money, reviews, favourites and days with a visit.

    Visits are reduced to one row per user and day first, so that a user with a
    large share of them is counted in parts.
    """
    row, name = F.col("row"), F.col("table_name")
    tables = ["user_info", "order_info", "payment_info", "order_refund_info", "comment_info", "favor_info"]
    rows = current_rows(cdc, tables).withColumn("user_id", F.when(name == "user_info", F.col("id")).otherwise(row["user_id"]))
    uid = F.col("common")["uid"]
    visits = page_topic.where(nonempty(uid)).select(uid.alias("user_id"), local_date(to_millis(F.col("ts")), zone).alias("day")).distinct()
    both = rows.where("user_id is not null").unionByName(visits, allowMissingColumns=True)
    of = lambda table, value: F.when(name == table, value)
    created = of("order_info", row["create_time"].try_cast("bigint"))
    return both.groupBy("user_id").agg(
        F.max(of("user_info", row["nick_name"])).alias("nick_name"), F.max(of("user_info", row["user_level"])).alias("user_level"),
        F.count_if(name == "order_info").alias("orders"), F.min(created).alias("first_order_ms"), F.max(created).alias("last_order_ms"),
        total("payment_info", row["total_amount"], row["payment_status"] == PAYMENT_SUCCESS).alias("paid_amount"),
        total("order_refund_info", row["refund_amount"], row["refund_status"] == REFUND_DONE).alias("refunded_amount"),
        F.count_if(name == "comment_info").alias("reviews"),
        F.count_if((name == "favor_info") & (row["is_cancel"] == "0")).alias("favourites"), F.count("day").alias("visit_days"))
