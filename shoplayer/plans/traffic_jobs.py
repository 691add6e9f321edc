"""Click-log jobs over the stored ``app_log`` table (and the cart changes for cart visitors).

Each function takes a session and the folder holding the tables and returns
its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.functions.timefmt import local_date
from shoplayer.operators import audience, identity, journeys, related, traffic, windows
from shoplayer.operators.trade import cart_add
from shoplayer.session import materialize, new_run_dir
from shoplayer.sources import applog
from shoplayer.sources.changelog import read_table
from shoplayer.sources.topics import through_serving


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return applog.parse_records(read_table(spark, base, "app_log"))


def _parsed_once(spark: SparkSession, base: str) -> DataFrame:
    """The parsed log written once, for plans that read it more than once."""
    return materialize(_parsed(spark, base), spark, "parsed-log")


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Land the log, dirty lines verbatim in a quarantine folder of their own, and read both folders."""
    rows = applog.parse_with_quarantine(read_table(spark, base, "app_log"))
    path = f"{new_run_dir(spark, 'landed-log')}/lines"
    rows.write.partitionBy("is_dirty").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def log_event_times(spark: SparkSession, base: str) -> DataFrame:
    """Event time of each clean record, or its receive time when it has none."""
    rows = applog.with_event_time(_parsed(spark, base))
    return rows.select("mid", "event_time", "from_fallback",
                       F.col("received_at").cast("timestamp").alias("received_at"))


def repaired_new_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each timed device record with its raw and repaired new-visitor flag."""
    rows = traffic.repair_is_new(_parsed_once(spark, base))
    return rows.select("mid", F.col("event_ms").alias("ts"), "is_new_raw", "is_new")


def split_log_rows(spark: SparkSession, base: str) -> DataFrame:
    """Branch rows of every clean record (error, start or page)."""
    return traffic.split_log(_parsed(spark, base))


def display_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per product display on a page."""
    return traffic.explode_displays(_parsed(spark, base))


def action_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per user action on a page."""
    return traffic.explode_actions(_parsed(spark, base))


def first_view_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each page view with a flag on its device's first view of the day."""
    views = applog.page_views(_parsed_once(spark, base))
    return traffic.first_per_day(views).select("mid", F.col("event_ms").alias("ts"), "is_first")


def daily_logins(spark: SparkSession, base: str) -> DataFrame:
    """First login per user and day, with the returning-user flag."""
    return traffic.login_flags(_parsed(spark, base))


def keyword_tokens(spark: SparkSession, base: str, dictionary: tuple[str, ...] = ()) -> DataFrame:
    """Search keyword tokens, one row per occurrence."""
    rows = traffic.explode_keywords(traffic.searches(_parsed(spark, base)), "rec.page.item", dictionary)
    return rows.select("mid", F.col("event_ms").alias("ts"), "keyword")


def keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Keyword token counts per 2-second window."""
    rows = traffic.explode_keywords(traffic.searches(_parsed(spark, base), need_mid=True), "rec.page.item")
    return through_serving(spark, windows.keyword_window(rows), "keyword-counts")


def repaired_page_views(parsed: DataFrame) -> DataFrame:
    """Page views with the columns the traffic summary needs, ``is_new`` repaired."""
    recs = traffic.repair_is_new(parsed).where(F.col("rec.page").isNotNull() & F.col("rec.start").isNull())
    c, p = F.col("rec.common"), F.col("rec.page")
    return recs.select("mid", "day", "event_ms", "rid", c["vc"].alias("vc"), c["ch"].alias("ch"),
                       c["ar"].alias("ar"), "is_new", p["last_page_id"].alias("last_page_id"),
                       p["page_id"].alias("page_id"),
                       p["during_time"].try_cast("bigint").alias("during_time"))


def traffic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Traffic summary per 10-second window and version, channel, area and new-visitor flag."""
    totals = windows.traffic_window(repaired_page_views(_parsed_once(spark, base)))
    return through_serving(spark, totals, "traffic-counts")


def stored_traffic_counts(spark: SparkSession, base: str) -> DataFrame:
    """The traffic summary from the stored page topic, so that the raw log is parsed once only, by the log job."""
    views = audience.stored_page_views(read_table(spark, base, "page_topic"))
    return through_serving(spark, windows.traffic_window(views), "stored-traffic-counts")


def retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention of new devices by first day and days since."""
    return audience.device_retention(audience.stored_page_views(read_table(spark, base, "page_topic")))


def page_paths(spark: SparkSession, base: str) -> DataFrame:
    """How many sessions go from which page to which next page, per day and step."""
    return journeys.page_paths(read_table(spark, base, "page_topic"))


def late_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views that the 10-second summaries would lose each day under several watermark delays."""
    return journeys.late_views(applog.page_views(_parsed(spark, base)))


def related_skus(spark: SparkSession, base: str) -> DataFrame:
    """For each SKU the ten others most often viewed by the same devices."""
    return related.related_products(related.product_views(read_table(spark, base, "page_topic")))


def identities(spark: SparkSession, base: str) -> DataFrame:
    """Write the table of devices and users with the person they belong to, and read it."""
    names = lambda common: [common[kind].alias(kind) for kind in ("mid", "uid")]
    logged = applog.clean_records(_parsed(spark, base)).select(*names(F.col("rec.common")))
    stored = read_table(spark, base, "page_topic").select(*names(F.col("common")))
    return materialize(identity.persons(identity.sightings(logged.unionByName(stored))), spark, "persons")


def home_detail_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Daily home and product-detail visitors per 3-second window."""
    views = applog.page_views(_parsed(spark, base)).select(
        "mid", "day", "event_ms", F.col("rec.page.page_id").alias("page_id"))
    return through_serving(spark, windows.home_detail_uv_window(views), "home-detail-visitors")


def login_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily logins and returning users per 10-second window."""
    logins = traffic.login_flags(_parsed(spark, base), need_mid=True)
    return through_serving(spark, windows.login_window(logins), "login-counts")


def cart_add_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Users making their first cart addition of the day, per 3-second window."""
    adds = cart_add(read_table(spark, base, "db_changes"))
    users = windows.cart_add_uu_window(adds.withColumn("day", local_date("ts")))
    return through_serving(spark, users, "cart-add-visitors")


def log_split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole log job (branch topics written to a fresh folder) and count records per branch and day."""
    from shoplayer.plans.chains import run_log_job
    from shoplayer.streaming.upserts import branch_counts

    out = f"{new_run_dir(spark, 'log-topics')}/topics"
    run_log_job(spark, read_table(spark, base, "app_log"), out)
    return branch_counts(spark, out)
