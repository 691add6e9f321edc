"""Tumbling event-time window summaries.

Every window is epoch-aligned and half-open; a row's window start is
``ts - pmod(ts, size)``, an arithmetic column that stays inside generated
code, so the batch form needs no window struct.  Results start with ``stt``,
``edt`` and ``cur_date`` in the shop's zone; empty windows give no row.
Groupings aggregate partially before the shuffle, so a hot key (one device,
user or SKU with a large share of rows) only adds rows to a map-side buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import window_labels, window_start
from shoplayer.operators.lookups import SKU_HIERARCHY, enrich_sku
from shoplayer.session import SHOP_ZONE, small_side
from shoplayer.sources.changelog import AMOUNT


def province_order_window(signed: DataFrame, province_names: DataFrame, size_ms: int = 10_000,
                          zone: str = SHOP_ZONE) -> DataFrame:
    """Order amount and distinct orders per province and window, then the province name.

    ``signed`` are retracted line versions (see ``retract_revisions``) carrying
    ``province_id``; retraction rows hold negated amounts, so plain sums count
    each line at its latest version, while distinct orders count every version.  Names are looked up
    after aggregating, on the (small) aggregated side; a miss gives ''.
    """
    rows = signed.withColumn("_stt", window_start("ts_ms", size_ms))
    agg = rows.groupBy("_stt", "province_id").agg(
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"),
        F.count_distinct(F.when(F.col("sign") == 1, F.col("order_id"))).alias("order_count"))
    names = small_side(province_names.select(F.col("id").alias("_pid"), F.col("name").alias("province_name")))
    named = agg.join(names, agg["province_id"] == names["_pid"], "left")
    return named.select(*window_labels("_stt", size_ms, zone), "province_id",
                        F.coalesce(F.col("province_name"), F.lit("")).alias("province_name"),
                        F.col("order_count").cast("bigint").alias("order_count"), "order_amount")


SKU_AMOUNTS = {"split_original_amount": "original_amount",
               "split_activity_amount": "activity_reduce_amount",
               "split_coupon_amount": "coupon_reduce_amount",
               "split_total_amount": "order_amount"}


def sku_order_window(signed: DataFrame, hierarchy: DataFrame, size_ms: int = 1_000,
                     zone: str = SHOP_ZONE) -> DataFrame:
    """Original, discount and final amounts per SKU and window, then the product hierarchy."""
    rows = signed.withColumn("_stt", window_start("ts_ms", size_ms))
    agg = rows.groupBy("_stt", "sku_id").agg(
        *[F.coalesce(F.sum(src), F.lit(0)).cast(AMOUNT).alias(dst)
          for src, dst in SKU_AMOUNTS.items()])
    named = enrich_sku(agg, small_side(hierarchy), "sku_id")
    return named.select(*window_labels("_stt", size_ms, zone), *SKU_HIERARCHY,
                        *SKU_AMOUNTS.values())


def count_window(rows: DataFrame, ts: str, size_ms: int, measures: dict[str, F.Column],
                 keys: tuple[str, ...] = (), zone: str = SHOP_ZONE) -> DataFrame:
    """Generic tumbling-window aggregation of ``measures`` per window and ``keys``."""
    w = rows.withColumn("_stt", window_start(ts, size_ms))
    agg = w.groupBy("_stt", *keys).agg(*[m.alias(n) for n, m in measures.items()])
    return agg.select(*window_labels("_stt", size_ms, zone), *keys, *measures.keys())


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def keyword_window(tokens: DataFrame, size_ms: int = 2_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Token occurrences per keyword per window."""
    return count_window(tokens, "event_ms", size_ms, {"keyword_count": F.count(F.lit(1))},
                        ("keyword",), zone)


TRAFFIC_KEYS = ["vc", "ch", "ar", "is_new"]


def traffic_window(views: DataFrame, size_ms: int = 10_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Page views, sessions, visit time and daily new devices per version, channel, area, is_new.

    ``views`` are page views with columns ``vc, ch, ar, is_new`` (repaired),
    ``last_page_id``, ``during_time``, ``mid``, ``day``, ``event_ms`` and
    ``rid``.  Two partial aggregations: counts over all views, and unique
    visitors over each device's earliest view of the day (one row per device
    and day); they meet in a join of aggregated rows, null keys matching.
    """
    w = views.withColumn("_stt", window_start("event_ms", size_ms))
    last = F.col("last_page_id")
    counts = w.groupBy("_stt", *TRAFFIC_KEYS).agg(
        F.count(F.lit(1)).alias("pv_ct"),
        F.count_if(last.isNull() | (last == "")).alias("sv_ct"),
        F.coalesce(F.sum(F.col("during_time")), F.lit(0)).alias("dur_sum"))
    firsts = (views.groupBy("mid", "day").agg(F.min(F.struct("event_ms", "rid", *TRAFFIC_KEYS)).alias("f"))
              .select(window_start(F.col("f.event_ms"), size_ms).alias("_stt"),
                      *[F.col(f"f.{k}").alias(k) for k in TRAFFIC_KEYS]))
    uv = firsts.groupBy("_stt", *TRAFFIC_KEYS).agg(F.count(F.lit(1)).alias("uv_ct"))
    joined = _null_safe_join(counts, uv, ["_stt", *TRAFFIC_KEYS])
    return joined.select(*window_labels("_stt", size_ms, zone), *TRAFFIC_KEYS,
                         F.coalesce(F.col("uv_ct"), F.lit(0)).cast("bigint").alias("uv_ct"),
                         F.col("sv_ct").cast("bigint").alias("sv_ct"),
                         F.col("pv_ct").cast("bigint").alias("pv_ct"),
                         F.col("dur_sum").cast("bigint").alias("dur_sum"))


def home_detail_uv_window(views: DataFrame, size_ms: int = 3_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Daily first home and product-detail visits per device, counted per window."""
    visits = (views.where(F.col("page_id").isin("home", "good_detail"))
              .groupBy("mid", "page_id", "day").agg(F.min("event_ms").alias("event_ms")))
    return count_window(visits, "event_ms", size_ms, {
        "home_uv_ct": F.count_if(F.col("page_id") == "home").cast("bigint"),
        "good_detail_uv_ct": F.count_if(F.col("page_id") == "good_detail").cast("bigint")}, (), zone)


def login_window(logins: DataFrame, size_ms: int = 10_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Daily first logins (``uu_ct``) and returning users (``back_ct``) per window."""
    return count_window(logins, "ts", size_ms, {
        "back_ct": F.coalesce(F.sum("is_back"), F.lit(0)).cast("bigint"),
        "uu_ct": F.count(F.lit(1)).cast("bigint")}, (), zone)


def cart_add_uu_window(adds: DataFrame, size_ms: int = 3_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Users making their first cart addition of the day, per window.

    ``adds`` carry ``user_id``, ``ts`` and ``day``; one row per user and day is
    kept by aggregation before windowing.
    """
    firsts = (adds.where(F.col("user_id").isNotNull()).groupBy("user_id", "day")
              .agg(F.min("ts").alias("ts")))
    return count_window(firsts, "ts", size_ms, {"cart_add_uu_ct": F.count(F.lit(1)).cast("bigint")}, (), zone)


def payment_user_window(payments: DataFrame, size_ms: int = 10_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Users paying for the first time that day, and for the first time ever, per window (see ``first_payments``)."""
    return count_window(payments, "ts", size_ms, {
        "payment_suc_unique_user_count": F.count(F.lit(1)).cast("bigint"),
        "payment_suc_new_user_count": F.count_if("is_new").cast("bigint")}, (), zone)


def province_daily_totals(signed: DataFrame, province_names: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Order amount and distinct orders per province per shop calendar day, with names.

    The day rollup of :func:`province_order_window`: signed line versions are
    grouped by their local date, so each line counts at its latest version
    and every version's order counts once per day.
    """
    from shoplayer.functions.timefmt import DATE, format_ms

    rows = signed.withColumn("cur_date", format_ms("ts_ms", DATE, zone))
    agg = rows.groupBy("cur_date", "province_id").agg(
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"),
        F.count_distinct(F.when(F.col("sign") == 1, F.col("order_id"))).alias("order_count"))
    names = small_side(province_names.select(F.col("id").alias("_pid"), F.col("name").alias("province_name")))
    named = agg.join(names, agg["province_id"] == names["_pid"], "left")
    return named.select("cur_date", "province_id", F.coalesce(F.col("province_name"), F.lit("")).alias("province_name"),
                        F.col("order_count").cast("bigint").alias("order_count"), "order_amount")
