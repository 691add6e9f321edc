"""Paths, attribution, lateness, persons and order checks on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplayer.operators import accounts, identity, journeys, related
from shoplayer.streaming.sources import CHANGE_SCHEMA

START = 1_772_380_800_000  # 2026-03-02 00:00 at UTC+08:00
PAGES = ("topic_offset bigint, common struct<sid string, uid string, ch string>, "
         "page struct<page_id string, last_page_id string, item string, item_type string>, ts bigint")


def view(at, sid, page, ms, uid=None, search=None, ch="web"):
    return at, (sid, uid, ch), (page, "search" if search else None, search, "keyword" if search else None), START + ms


@pytest.fixture
def many_ranges(spark):
    """Keeps small ranges apart, as large ones would be."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_a_session_longer_than_a_range_is_numbered_through(spark, many_ranges):
    names = [f"p{i * 7 % 10}" for i in range(900)]
    rows = [view(i, "long", page, i * 10) for i, page in enumerate(names)] + [view(1000 + i, f"s{i}", "home", i) for i in range(300)]
    got = {(r["dt"], r["step"], r["source"], r["target"]): r["sessions"]
           for r in journeys.page_paths(spark.createDataFrame(rows[::-1], PAGES)).collect()}
    want = Counter(("2026-03-02", i + 1, page, (names + [None])[i + 1]) for i, page in enumerate(names))
    want[("2026-03-02", 1, "home", None)] += 300
    assert got == want


def test_a_session_past_midnight_keeps_its_first_day_and_repeats_count_once(spark):
    rows = [view(1, "s", "home", 86_399_000), view(2, "s", "cart", 86_401_000), view(3, "s", "cart", 86_401_000)]
    got = sorted(tuple(r) for r in journeys.page_paths(spark.createDataFrame(rows, PAGES)).collect())
    assert got == [("2026-03-02", 1, "home", "cart", 1), ("2026-03-02", 2, "cart", None, 1)]


def test_orders_go_to_the_last_visit_before_them(spark):
    views = [view(1, "a", "home", 0, "u", ch="web"), view(2, "a", "good_list", 50, "u", "shoes"), view(3, "a", "good_list", 150, "u", "hats"),
             view(4, "c", "topic", 100, "u", ch="app"), view(5, "b", "cart", 100, "u", ch="ad"), view(6, "z", "home", 400, "u")]
    order = lambda seq, ms, user: (seq, "c", None, {"id": str(seq), "user_id": user, "total_amount": "9.5"}, {"table": "order_info"}, START + ms)
    log = [order(1, 60, "u"), order(1, 60, "u"), order(2, 100, "u"), order(3, -1, "u"), order(4, 500, None), order(5, 99, "u")]
    got = {r["seq"]: (r["sid"], r["ch"], r["landing_page"], r["keyword"])
           for r in journeys.order_attribution(spark.createDataFrame(log, CHANGE_SCHEMA), spark.createDataFrame(views, PAGES)).collect()}
    none = (None,) * 4
    assert got == {1: ("a", "web", "home", "shoes"), 2: ("b", "ad", "cart", None), 3: none, 4: none, 5: ("a", "web", "home", "shoes")}


def test_views_are_late_only_against_those_received_earlier(spark):
    rows = [(START + 25_000, 1), (START + 1_000, 1), (START + 2_000, 2), (START + 15_000, 3)]
    views = spark.createDataFrame(rows, "event_ms bigint, s int").selectExpr("event_ms", "timestamp_seconds(s) as received_at")
    got = {r["delay_s"]: (r["page_views"], r["late_views"], r["late_windows"]) for r in journeys.late_views(views, (0, 5, 15, 16)).collect()}
    assert got == {0: (4, 2, 2), 5: (4, 2, 2), 15: (4, 1, 1), 16: (4, 0, 0)}


def test_persons_are_found_over_long_chains_and_busy_users(spark):
    chain = [(f"m{i:03}", f"u{j:03}") for i in range(60) for j in (i, i + 1)]
    busy = [(f"x{i}", "busy") for i in range(500)]
    alone = [("alone", None), (None, "guest"), ("", "guest"), (None, None)]
    got = identity.persons(identity.sightings(spark.createDataFrame(chain + busy + alone + chain, "mid string, uid string"))).collect()
    assert len(got) == 60 + 61 + 501 + 2
    assert {(r["person_id"], r["devices"], r["users"]) for r in got} == {
        ("mid:m000", 60, 61), ("mid:x0", 500, 1), ("mid:alone", 1, 0), ("uid:guest", 0, 1)}


def test_each_disagreement_of_an_order_is_found(spark):
    def row(seq, table, key, op="c", **cells):
        image = {"id": key, **cells}
        return seq, op, image if op == "d" else None, None if op == "d" else image, {"table": table}, seq

    def order(seq, key, status, lines="100.00", paid=None):
        rows = [row(seq, "order_info", key, order_status=status, total_amount="100.0"),
                row(seq + 1, "order_detail", key, order_id=key, split_total_amount=lines)]
        return rows + ([row(seq + 2, "payment_info", key, order_id=key, payment_status="1602", total_amount=paid)] if paid else [])

    log = [*order(10, "good", "1002", "100.50", "100.00"), *order(20, "lines", "1001", "100.51"), *order(30, "unpaid", "1004"),
           *order(40, "early", "1001", paid="100"), *order(50, "gone", "1002"), row(60, "order_info", "gone", "d"),
           *order(70, "refund", "1006", paid="100"), row(80, "refund_payment", "r", order_id="refund", refund_status="1602", total_amount="101")]
    got = {(r["order_id"], r["issue"], r["order_amount"] is None) for r in accounts.order_issues(spark.createDataFrame(log + log, CHANGE_SCHEMA)).collect()}
    assert got == {("lines", "lines", False), ("unpaid", "payment", False), ("early", "payment", False),
                   ("gone", "no_order", True), ("refund", "refund", False)}


@pytest.mark.parametrize("block,batch", [(1000, 10_000), (7, 50)])
def test_related_products_match_all_pairs(spark, block, batch):
    rng = random.Random(3)
    seen = {f"s{k}": {f"m{rng.randrange(60)}" for _ in range(rng.choice((1, 5, 30)))} | ({"everything"} if k else set()) for k in range(40)}
    seen["alone"] = {"once"}
    rows = [(sku, mid) for sku, mids in seen.items() for mid in mids]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(batch))
    try:
        got = {(r["sku_id"], r["rank"]): (r["related_sku_id"], r["common_devices"], r["similarity"])
               for r in related.related_products(spark.createDataFrame(rows, "sku_id string, mid string"), 10, block).collect()}
    finally:
        spark.conf.set(name, before)
    want = {}
    for sku, mids in seen.items():
        others = sorted((-len(mids & more) / len(mids | more), other, len(mids & more)) for other, more in seen.items() if other != sku and mids & more)
        want |= {(sku, k + 1): (other, n, -alike) for k, (alike, other, n) in enumerate(others[:10])}
    assert got == want
