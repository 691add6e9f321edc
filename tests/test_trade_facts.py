"""Trade facts of one small shop, against rows written by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplayer.operators import trade
from shoplayer.sources.changelog import by_source_table
from shoplayer.streaming.sources import CHANGE_SCHEMA

T = 1_772_400_000_000


def change(seq, table, op, after, before=None, ts_ms=T):
    return seq, op, before, after, {"db": "shop", "table": table, "server_id": "1"}, ts_ms


def status(seq, table, field, old, new, ts_ms=T, **cells):
    return change(seq, table, "u", {**cells, field: new}, {**cells, field: old}, ts_ms)


# Orders 1 (paid, then refunded) and 2 (cancelled); made up for these tests.
SHOP = [
    change(1, "order_info", "c", {"id": "1", "user_id": "u1", "province_id": "11"}),
    change(2, "order_info", "c", {"id": "2", "user_id": "u2", "province_id": "12"}),
    change(3, "order_detail", "c", {"id": "10", "order_id": "1", "sku_id": "s1", "sku_num": "2", "order_price": "3.50",
                                    "split_total_amount": "6.00"}),
    change(4, "order_detail", "c", {"id": "20", "order_id": "2", "sku_id": "s2", "sku_num": "1", "order_price": "9",
                                    "split_total_amount": "9"}),
    change(5, "order_detail", "c", {"id": "30", "order_id": "3", "sku_id": "s3"}),
    change(6, "order_detail_activity", "c", {"order_detail_id": "10", "activity_id": "a1", "activity_rule_id": "r1"}),
    change(7, "order_detail_coupon", "c", {"order_detail_id": "20", "coupon_id": "c1"}),
    status(8, "payment_info", "payment_status", "1601", "1602", T + 1000, order_id="1", payment_type="1101"),
    status(9, "order_info", "order_status", "1001", "1003", T + 2000, id="2", operate_time="77"),
    status(10, "order_info", "order_status", "1002", "1005", T + 3000, id="1", province_id="11"),
    change(11, "order_refund_info", "c", {"id": "50", "order_id": "1", "user_id": "u1", "sku_id": "s1",
                                          "refund_type": "1501", "refund_reason_type": "1301", "refund_num": "2",
                                          "refund_amount": "6"}, ts_ms=T + 3000),
    status(12, "order_refund_info", "refund_status", "0702", "0705", T + 4000, order_id="1", sku_id="s1", user_id="u1",
           refund_num="2", refund_amount="6"),
    status(13, "order_info", "order_status", "1005", "1006", T + 4000, id="1", province_id="11"),
    status(14, "refund_payment", "refund_status", "1601", "1602", T + 4000, id="60", order_id="1", sku_id="s1",
           payment_type="1101"),
]
CODES = [("1101", "card"), ("1501", "goods back"), ("1301", "broken")]


@pytest.fixture(params=["log", "by table"])
def shop(spark, request):
    """The changes, each replayed once, as a log and laid out by source table."""
    cdc = spark.createDataFrame(SHOP + SHOP, CHANGE_SCHEMA)
    if request.param == "log":
        return cdc
    return by_source_table(cdc, sorted({row[4]["table"] for row in SHOP}))


@pytest.fixture
def codes(spark):
    return spark.createDataFrame(CODES, "code string, name string")


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_order_lines_need_their_order(shop):
    got = [tuple(r) for r in trade.order_detail(shop).select(
        "id", "user_id", "province_id", "activity_id", "coupon_id", "split_original_amount").orderBy("id").collect()]
    assert got == [("10", "u1", "11", "a1", None, Decimal("7.00")), ("20", "u2", "12", None, "c1", Decimal("9.00"))]


def test_cancelled_lines(shop):
    assert rows(trade.cancelled_lines(shop), "id", "coupon_id", "cancel_time", "ts_ms") == [("20", "c1", "77", T + 2000)]


def test_paid_lines(shop, codes):
    assert rows(trade.paid_lines(shop, codes), "order_detail_id", "payment_type_name", "split_payment_amount",
                "activity_id") == [("10", "card", Decimal("6.00"), "a1")]


@pytest.mark.parametrize("late,found", [(-5001, 0), (-5000, 1), (1_800_000, 1), (1_800_001, 0)])
def test_payments_meet_lines_within_their_time(spark, codes, late, found):
    cdc = spark.createDataFrame(
        [SHOP[0], SHOP[2], status(8, "payment_info", "payment_status", "1601", "1602", T + late, order_id="1",
                                  payment_type="1101")], CHANGE_SCHEMA)
    assert trade.paid_lines(cdc, codes).count() == found


def test_refund_requests(shop, codes):
    assert rows(trade.order_refund(shop, codes), "id", "province_id", "refund_type_name", "refund_reason_type_name",
                "refund_amount") == [("50", "11", "goods back", "broken", Decimal("6.00"))]


def test_refund_payments(shop, codes):
    assert rows(trade.refund_payment(shop, codes), "id", "province_id", "user_id", "payment_type_name",
                "refund_amount") == [("60", "11", "u1", "card", Decimal("6.00"))]


def test_replay_removal_needs_no_sort(shop, codes, capsys):
    trade.order_detail(shop).explain()
    assert "SortAggregate" not in capsys.readouterr().out
