"""Laws the operators must keep, on generated inputs (all rows made up for the tests)."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplayer.operators import  trade, windows
from shoplayer.plans.traffic_jobs import repaired_page_views
from shoplayer.sources import applog

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY0 = 1772380800000  # 2026-03-02 00:00 in UTC+08:00

VERSION = st.tuples(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 99_999))


@SLOW
@given(st.lists(VERSION, min_size=1, max_size=12))
def test_signed_rows_sum_to_latest_version(spark, versions):
    rows = [(str(line), "o1", DAY0 + ts, seq, Decimal(cents) / 100)
            for seq, (line, ts, cents) in enumerate(versions)]
    df = spark.createDataFrame(rows, "id string, order_id string, ts_ms bigint, seq bigint, "
                                     "split_total_amount decimal(16,2)")
    for c in ("split_original_amount", "split_activity_amount", "split_coupon_amount"):
        df = df.withColumn(c, F.col("split_total_amount"))
    signed = trade.retract_revisions(df)
    sums = {r["id"]: r["s"] for r in signed.groupBy("id").agg(F.sum("split_total_amount").alias("s")).collect()}
    latest = {}
    for line, _, _, _, amount in rows:
        latest[line] = amount
    assert sums == latest


CART_ROW = st.tuples(st.integers(1, 3), st.integers(0, 20), st.one_of(st.none(), st.integers(0, 9)),
                     st.one_of(st.none(), st.sampled_from(["u1", "u2"])))


VIEW = st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.integers(0, 3 * 86_400_000 - 1))


@SLOW
@given(st.lists(VIEW, min_size=1, max_size=20))
def test_unique_visitors_per_day_equal_distinct_devices(spark, views):
    import datetime as dt

    lines = [json.dumps({"common": {"mid": m, "is_new": "0", "vc": "v", "ch": "c", "ar": "1"},
                         "page": {"page_id": "home"}, "ts": DAY0 + off}) for m, off in views]
    log = spark.createDataFrame([("f", dt.datetime(2026, 3, 2), ln) for ln in lines],
                                "file_name string, received_at timestamp, line string")
    out = windows.traffic_window(repaired_page_views(applog.parse_records(log)))
    per_day = {r["cur_date"]: r["uv"] for r in out.groupBy("cur_date").agg(F.sum("uv_ct").alias("uv")).collect()}
    expected = defaultdict(set)
    for m, off in views:
        expected[(dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=off)).strftime("%Y-%m-%d")].add(m)
    assert per_day == {d: len(ms) for d, ms in expected.items()}
    assert sum(r["pv_ct"] for r in out.collect()) == len(views)


EVENT = st.tuples(st.sampled_from(["o1", "o2"]), st.integers(0, 30), st.integers(0, 1000))
