"""Trade jobs over stored change-log tables.

Each function takes a session and the folder holding the tables
(``db_changes``, ``dim_changes``, ``rule_changes`` ...) and returns the job's
result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import add_time_columns
from shoplayer.operators import accounts, audience, dims, journeys, lookups, trade, windows
from shoplayer.session import materialize, new_run_dir
from shoplayer.sources import changelog
from shoplayer.sources.changelog import AMOUNT, by_source_table, read_table
from shoplayer.sources.topics import compact, through_serving, through_topic
from shoplayer.streaming import upserts


def _db(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "db_changes")


def _tables(spark: SparkSession, base: str, *tables: str) -> DataFrame:
    """Changes of the named tables, for jobs that join several of them: one scan of the log feeds all."""
    return by_source_table(_db(spark, base), tables)


def _dim(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dim_changes")


def select_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Inserts and updates of ``order_info`` with the order's key fields as text."""
    return changelog.select_changes(_db(spark, base), "order_info", ["c", "u"],
                                    ["id", "user_id", "province_id", "order_status", "operate_time"])


def row_images(spark: SparkSession, base: str) -> DataFrame:
    """Every change flattened to the row it describes."""
    return changelog.row_image(_db(spark, base))


def payment_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Payment updates reaching the success status."""
    return changelog.status_transition(_db(spark, base), "payment_info", "payment_status",
                                       trade.PAYMENT_SUCCESS)


def order_detail_facts(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with their order's user and province and their activity and coupon, via the upsert topic."""
    return through_topic(spark, trade.order_detail(_tables(spark, base, *trade.LINE_TABLES)), "order-lines", ["id"], "seq")


def order_cancel_facts(spark: SparkSession, base: str) -> DataFrame:
    """Latest order lines of orders cancelled while unpaid, with the cancel time."""
    return through_topic(spark, trade.cancelled_lines(_tables(spark, base, *trade.LINE_TABLES)), "order-cancels", ["id"])


def payment_success_facts(spark: SparkSession, base: str) -> DataFrame:
    """Order lines paid successfully, with the payment type name."""
    facts = trade.paid_lines(_tables(spark, base, *trade.LINE_TABLES, "payment_info"),
                             dims.dictionary(_dim(spark, base)))
    return through_topic(spark, facts, "paid-lines", ["order_detail_id"])


def order_refund_facts(spark: SparkSession, base: str) -> DataFrame:
    """Refund requests with refund type and reason names."""
    facts = trade.order_refund(_db(spark, base), dims.dictionary(_dim(spark, base)))
    return through_topic(spark, facts, "order-refunds", ["id"])


def refund_payment_facts(spark: SparkSession, base: str) -> DataFrame:
    """Successful refund payments with the refund, the order's province and the payment type."""
    facts = trade.refund_payment(_tables(spark, base, "refund_payment", "order_refund_info", "order_info"),
                                 dims.dictionary(_dim(spark, base)))
    return through_topic(spark, facts, "refund-payments", ["id"])


def comment_info_facts(spark: SparkSession, base: str) -> DataFrame:
    """Review facts with the grade name from the current dictionary."""
    facts = trade.comment_info(_db(spark, base), dims.dictionary(_dim(spark, base)))
    return through_topic(spark, facts, "review-facts", ["id"])


def cart_add_facts(spark: SparkSession, base: str) -> DataFrame:
    """Cart additions: new cart rows and quantity increases."""
    return through_topic(spark, trade.cart_add(_db(spark, base)), "cart-adds", ["id"])


def signed_line_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Revised order lines as signed rows whose sums equal each line's latest version."""
    versions = trade.line_versions(_db(spark, base)).join(
        trade.order_inserts(_db(spark, base)).select("order_id").distinct(), "order_id", "left_semi")
    return trade.retract_revisions(versions)


def order_province_names(spark: SparkSession, base: str) -> DataFrame:
    """Each inserted order with its province name ('' when unknown)."""
    orders = trade.order_inserts(_db(spark, base)).select("order_id", "province_id")
    return lookups.lookup_enrich(orders, dims.provinces(_dim(spark, base)), "province_id", "id",
                                 {"name": "province_name"}, default="")


def sku_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Current product hierarchy per SKU."""
    return lookups.sku_hierarchy(_dim(spark, base))


def province_signed_rows(db: DataFrame) -> DataFrame:
    """Signed line versions (non-numbers as 0) with the province of their order."""
    versions = trade.revision_lines(db)
    for c in ("split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount"):
        versions = versions.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(AMOUNT)))
    return trade.retract_revisions(versions, carry=("order_id", "province_id", "sku_id"), cluster=("order_id",))


def province_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order amount and distinct orders per province per 10-second window, with names."""
    signed = province_signed_rows(_db(spark, base))
    totals = windows.province_order_window(signed, dims.provinces(_dim(spark, base)))
    return through_serving(spark, totals, "province-totals")


def sku_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order amounts per SKU per 1-second window with the product hierarchy."""
    signed = province_signed_rows(_db(spark, base))
    hierarchy = materialize(lookups.sku_hierarchy(_dim(spark, base)), spark, "sku-hierarchy")
    return through_serving(spark, windows.sku_order_window(signed, hierarchy), "sku-totals")


def change_time_columns(spark: SparkSession, base: str) -> DataFrame:
    """Calendar columns of every change's time in the shop's zone."""
    changes = changelog.distinct_changes(_db(spark, base)).select("seq", "ts_ms")
    return add_time_columns(changes)


def compacted_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """The order-line upsert topic compacted: latest value per line id, deletes removed."""
    lines = changelog.changes_of(_db(spark, base), "order_detail")
    records = lines.select(
        F.coalesce(F.col("after")["id"], F.col("before")["id"]).alias("key"),
        F.col("seq").alias("offset"),
        F.when(F.col("op") == "d", F.lit(None)).otherwise(F.col("after")).alias("value"))
    latest = compact(records.where(F.col("key").isNotNull()))
    v = F.col("value")
    return latest.select(F.col("key").alias("id"), F.col("offset").alias("seq"),
                         v["sku_id"].alias("sku_id"), v["sku_num"].alias("sku_num"),
                         changelog.amount(v["split_total_amount"]).alias("split_total_amount"))


def province_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order amount and distinct orders per province per shop calendar day, with names."""
    signed = province_signed_rows(_db(spark, base))
    return windows.province_daily_totals(signed, dims.provinces(_dim(spark, base)))


def paying_users(spark: SparkSession, base: str) -> DataFrame:
    """Users paying for the first time that day, and for the first time ever, per 10-second window."""
    return through_serving(spark, windows.payment_user_window(audience.first_payments(_db(spark, base))), "paying-users")


def order_milestones(spark: SparkSession, base: str) -> DataFrame:
    """The stored table of orders, each with the time it reached every milestone."""
    path = f"{new_run_dir(spark, 'orders')}/table"
    upserts.lifecycle_writer(path)(_db(spark, base), 0)
    return upserts.read_lifecycle(spark, path)


def sku_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Daily visitors, cart users, order users and paying users of each SKU."""
    views = audience.stored_page_views(read_table(spark, base, "page_topic"))
    return audience.sku_conversion(views, _tables(spark, base, "cart_info", "order_info", "order_detail", "payment_info"))


def order_issues(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose total, lines, payments and refunds disagree, with what is wrong."""
    return accounts.order_issues(_db(spark, base))


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One row per user with the current profile and all activity so far."""
    return accounts.user_profiles(_db(spark, base), read_table(spark, base, "page_topic"))


def order_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each new order with the visit that brought it: channel, landing page and search keyword."""
    return journeys.order_attribution(_db(spark, base), read_table(spark, base, "page_topic"))
