"""One row per order with the time at which it reached each milestone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplayer.sources.changelog import amount, of_tables

#: Order status codes and the milestone that each one marks.
MILESTONES = {"1002": "paid_ms", "1003": "cancelled_ms", "1004": "finished_ms", "1005": "refund_requested_ms", "1006": "refunded_ms"}


def order_states(cdc: DataFrame) -> DataFrame:
    """What a batch of changes says of each order: its newest fields (with their ``seq``) and first milestone times.

    An insert or update reaches a status that the row did not have before; a
    snapshot read shows a status reached at an unknown time.
    """
    a, before = F.col("after"), F.col("before")["order_status"]
    newest = F.struct("seq", a["user_id"].alias("user_id"), a["province_id"].alias("province_id"), a["order_status"].alias("order_status"),
                      amount(a["total_amount"]).alias("total_amount"), a["create_time"].try_cast("bigint").alias("placed_ms"))
    reached = F.when(F.col("op").isin("c", "u") & ~before.eqNullSafe(a["order_status"]), a["order_status"])
    orders = cdc.where(of_tables(cdc, ["order_info"]) & (F.col("op") != "d") & a.isNotNull() & a["id"].isNotNull())
    return orders.select(a["id"].alias("order_id"), newest.alias("newest"), reached.alias("reached"), "ts_ms") \
        .groupBy("order_id").agg(F.max("newest").alias("newest"), *[F.min(F.when(F.col("reached") == code, F.col("ts_ms"))).alias(name) for code, name in MILESTONES.items()])


def merge_states(states: DataFrame) -> DataFrame:
    """One state per order, whatever the order and cuts of the batches and however often one repeats."""
    return states.groupBy("order_id").agg(F.max("newest").alias("newest"), *[F.min(name).alias(name) for name in MILESTONES.values()])


def order_rows(states: DataFrame) -> DataFrame:
    return states.select("order_id", "newest.*", *MILESTONES.values()).drop("seq")
