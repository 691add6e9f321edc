"""What visitors did in order: paths from page to page, the visit behind an order, views that come too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import DATE, format_ms, window_start
from shoplayer.operators.asof import with_latest_before
from shoplayer.session import SHOP_ZONE, materialize
from shoplayer.sources.applog import to_millis
from shoplayer.sources.changelog import amount, changes_of, nonempty

#: Watermark delays to compare, in seconds.
DELAYS = (0, 3, 60, 600, 3600)


def page_paths(page_topic: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Sessions per day, step, page and next page (null after the last one).

    A session belongs to the day of its first view.  Sorted ranges of all views
    are numbered on their own.  Only the sessions that a range's end cuts, at most
    one per end, need the counts and first pages of the ranges around it, so a session of any length works.
    """
    sid, page = F.col("common")["sid"], F.col("page")["page_id"]
    views = page_topic.select(sid.alias("sid"), page.alias("page_id"), to_millis(F.col("ts")).alias("ms"), "topic_offset") \
        .where("sid is not null and page_id is not null and ms is not null") \
        .groupBy("sid", "ms", "page_id").agg(F.min("topic_offset").alias("topic_offset"))
    order = ["ms", "topic_offset"]
    ranges = views.repartitionByRange("sid", *order).withColumn("range", F.spark_partition_id())
    ranges = materialize(ranges, page_topic.sparkSession, "session-views")

    session = Window.partitionBy("sid").orderBy("range")
    pieces = ranges.groupBy("sid", "range").agg(F.count("*").alias("views"), F.min(F.struct(*order, "page_id")).alias("first"))
    cut = pieces.withColumn("pieces", F.count("*").over(Window.partitionBy("sid"))) \
        .withColumn("before", F.sum("views").over(session.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("after", F.lead("first.page_id").over(session)).withColumn("start", F.first("first.ms").over(session)) \
        .where("pieces > 1").select("sid", "range", "before", "after", "start")

    piece = Window.partitionBy("sid", "range").orderBy(*order)
    steps = ranges.select("sid", "range", F.row_number().over(piece).alias("no"), F.col("page_id").alias("source"),
                          F.lead("page_id").over(piece).alias("next"), F.first("ms").over(piece).alias("piece_start"))
    whole = steps.join(F.broadcast(cut), ["sid", "range"], "left")
    return whole.groupBy(format_ms(F.coalesce("start", "piece_start"), DATE, zone).alias("dt"),
                         (F.col("no") + F.coalesce("before", F.lit(0))).cast("int").alias("step"), "source",
                         F.coalesce("next", "after").alias("target")).agg(F.count("*").alias("sessions"))


def order_attribution(cdc: DataFrame, page_topic: DataFrame) -> DataFrame:
    """Each new order with the user's last visit before it: channel, landing page and latest search keyword.

    Visits and orders are put in one order of time, and each order looks back; so
    later visits change nothing, and neither a busy user nor a long visit is held by one task.
    """
    c, p, after = F.col("common"), F.col("page"), F.col("after")
    views = page_topic.where(p.isNotNull() & c["sid"].isNotNull() & nonempty(c["uid"])).select(
        c["uid"].alias("uid"), c["sid"].alias("sid"), to_millis(F.col("ts")).alias("ms"), "topic_offset", c["ch"].alias("ch"), "page").where("ms is not null")
    visits = views.groupBy("uid", "sid").agg(F.min_by(F.struct("ms", "ch", "page.page_id"), F.struct("ms", "topic_offset")).alias("v")) \
        .groupBy("uid", "v.ms").agg(F.min(F.struct("sid", "v.ch", "v.page_id")).alias("v")) \
        .select("uid", (F.col("ms") * 2).alias("at"), F.struct(F.col("ms").alias("visit_ms"), "v.sid", "v.ch", F.col("v.page_id").alias("landing_page")).alias("visit"))
    # Orders come after visits of the same time. No visit has an empty user.
    orders = changes_of(cdc, "order_info", ["c"], with_after=True).select(
        F.coalesce(after["user_id"], F.lit("")).alias("uid"), (F.col("ts_ms") * 2 + 1).alias("at"), F.struct(
            "seq", "ts_ms", after["id"].alias("order_id"), after["user_id"].alias("user_id"), amount(after["total_amount"]).alias("total_amount")).alias("placed"))
    seen = with_latest_before(orders.unionByName(visits, allowMissingColumns=True), ["uid"], "at", "visit", "last").where("placed is not null")

    found = seen.select("at", "placed", "last", F.when(F.col("last").isNotNull(), F.col("uid")).otherwise("").alias("uid"), F.coalesce("last.sid", F.lit("")).alias("sid"))
    searches = views.where("page.last_page_id = 'search' and page.item_type = 'keyword' and page.item is not null").select(
        "uid", "sid", (F.col("ms") * 2).alias("at"), F.struct("ms", "topic_offset", F.col("page.item").alias("keyword")).alias("search"))
    searched = with_latest_before(found.unionByName(searches, allowMissingColumns=True), ["uid", "sid"], "at", "search", "latest")
    return searched.where("placed is not null").select("placed.*", "last.sid", "last.visit_ms", "last.ch", "last.landing_page", "latest.keyword")


def late_views(views: DataFrame, delays: tuple[int, ...] = DELAYS, size_ms: int = 10_000, zone: str = SHOP_ZONE) -> DataFrame:
    """Per day and watermark delay, the page views that reach their window after it closed.

    ``views`` hold ``event_ms`` and ``received_at``.  The watermark that a view meets
    is the latest event time received before it, less the delay; how far it lies
    past the window's end decides for all delays at once.
    """
    timed = views.select("event_ms", F.unix_micros(F.col("received_at").cast("timestamp")).alias("received"))
    seen = with_latest_before(timed, [], "received", "event_ms", "latest")
    start = window_start("event_ms", size_ms)
    past = F.col("latest") - start - F.lit(size_ms)
    late = [F.count_if(past >= delay * 1000).alias(f"late_{delay}") for delay in delays]
    windows = seen.groupBy(start.alias("window")).agg(F.count("*").alias("views"), *late)
    counts = F.array(*[F.struct(F.lit(d).alias("delay_s"), F.col(f"late_{d}").alias("late")) for d in delays])
    return windows.select(format_ms("window", DATE, zone).alias("dt"), "views", F.explode(counts).alias("c")) \
        .groupBy("dt", "c.delay_s").agg(F.sum("views").alias("page_views"), F.sum("c.late").alias("late_views"), F.count_if(F.col("c.late") > 0).alias("late_windows"))
