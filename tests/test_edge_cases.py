"""Hand-built inputs for each boundary of the operators.

All rows here are made up for the tests: invented ids, names, words and
log lines (some deliberately malformed).
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplayer.functions.keys import add_storage_keys
from shoplayer.operators import dims, html, trade, windows
from shoplayer.operators.calendar import day_spine, missing_days
from shoplayer.plans import chains
from shoplayer.plans.traffic_jobs import repaired_page_views
from shoplayer.sources import applog, changelog
from shoplayer.streaming import upserts

CHANGE_SCHEMA = ("seq bigint, op string, before map<string,string>, after map<string,string>, "
                 "source map<string,string>, ts_ms bigint")
LOG_SCHEMA = "file_name string, received_at timestamp, line string"
DAY0 = 1772380800000  # 2026-03-02 00:00 in UTC+08:00


def changes(spark, rows):
    """rows: (seq, op, table, before, after, ts_ms)."""
    data = [(s, op, b, a, {"db": "shop", "table": t, "server_id": "1"}, ts) for s, op, t, b, a, ts in rows]
    return spark.createDataFrame(data, CHANGE_SCHEMA)


def log(spark, lines):
    import datetime as dt

    now = dt.datetime(2026, 3, 2, 12, 0, 0)
    return spark.createDataFrame([("f.log", now, ln) for ln in lines], LOG_SCHEMA)


def rec(mid, ts, is_new="0", page=None, **extra):
    r = {"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "c", "ar": "1"}, "ts": ts}
    if page is not None:
        r["page"] = page
    r.update(extra)
    return json.dumps(r)


def test_dirty_lines_are_quarantined_verbatim(spark):
    lines = ['{bad', '[1]', '', '{"a":1} tail', '﻿{"a":1}', 'null', '  {"common":{"mid":"m1"},"ts":"5"}  ']
    out = applog.parse_with_quarantine(log(spark, lines)).collect()
    by_line = {r["line"]: r for r in out}
    assert len(out) == len(lines)
    for bad in lines[:6]:
        assert by_line[bad]["is_dirty"] and by_line[bad]["mid"] is None
    good = by_line[lines[6]]
    assert not good["is_dirty"] and good["mid"] == "m1" and good["ts"] == 5


def test_strict_mode_fails_on_dirty_line(spark):
    with pytest.raises(Exception):
        applog.parse_with_quarantine(log(spark, ['{"ts":1}', '{bad']), strict=True).collect()


def test_cart_add_keeps_inserts_and_increases(spark):
    rows = [(1, "c", "cart_info", None, {"id": "1", "sku_num": "2"}, 1),
            (2, "u", "cart_info", {"id": "1", "sku_num": "2"}, {"id": "1", "sku_num": "5"}, 2),
            (3, "u", "cart_info", {"id": "1", "sku_num": "5"}, {"id": "1", "sku_num": "1"}, 3),
            (4, "u", "cart_info", {"id": "1", "sku_num": "1"}, {"id": "1", "sku_num": "1"}, 4),
            (5, "d", "cart_info", {"id": "1", "sku_num": "1"}, None, 5),
            (2, "u", "cart_info", {"id": "1", "sku_num": "2"}, {"id": "1", "sku_num": "5"}, 2)]
    out = sorted(r["sku_num"] for r in trade.cart_add(changes(spark, rows)).collect())
    assert out == ["2", "3"]


def test_retraction_counts_latest_version(spark):
    rows = [(1, "c", "order_info", None, {"id": "9", "province_id": "3"}, DAY0),
            (2, "c", "order_detail", None, {"id": "90", "order_id": "9", "sku_id": "7", "sku_num": "1",
                                           "order_price": "10", "split_total_amount": "10.00"}, DAY0 + 1),
            (3, "u", "order_detail", None, {"id": "90", "order_id": "9", "sku_id": "7", "sku_num": "1",
                                           "order_price": "12", "split_total_amount": "12.00"}, DAY0 + 2)]
    db = changes(spark, rows)
    signed = trade.retract_revisions(trade.revision_lines(db), carry=("order_id", "province_id", "sku_id"))
    assert sorted(r["split_total_amount"] for r in signed.collect()) == [Decimal("-10.00"), Decimal("10.00"),
                                                                         Decimal("12.00")]
    names = spark.createDataFrame([("3", "P")], "id string, name string")
    out = windows.province_order_window(signed, names).collect()
    assert len(out) == 1 and out[0]["order_amount"] == Decimal("12.00") and out[0]["order_count"] == 1


def test_traffic_window_edges(spark):
    lines = [rec("d1", DAY0 + 9_999, page={"page_id": "home"}), rec("d1", DAY0 + 10_000, page={"page_id": "home"})]
    views = repaired_page_views(applog.parse_records(log(spark, lines)))
    out = windows.traffic_window(views).orderBy("stt").collect()
    assert [(r["pv_ct"], r["uv_ct"]) for r in out] == [(1, 1), (1, 0)]


def test_apply_dim_changes_cells_and_deletes(spark):
    routed = spark.createDataFrame(
        [("t", "k", 1, "c", {"a": "1", "b": "2"}), ("t", "k", 2, "u", {"a": "3", "b": None}),
         ("t", "k", 3, "d", None), ("t", "k", 4, "c", {"a": "4", "b": ""})],
        "sink_table string, row_key string, seq bigint, op string, cells map<string,string>")
    after_update = dims.apply_dim_changes(routed.where("seq <= 2")).collect()
    assert {r["col"]: r["value"] for r in after_update} == {"a": "3", "b": "2"}
    final = dims.apply_dim_changes(routed).collect()
    assert {r["col"]: r["value"] for r in final} == {"a": "4"}


def test_storage_keys_example(spark):
    df = spark.createDataFrame([("15",), ("42",)], "key string")
    out = {r["key"]: r for r in add_storage_keys(df, "key", 128, {"42": "0000"}).collect()}
    assert out["15"]["row_key"] == "9bf31c7ff062936a96d3c8bd1f8f2ff3" and out["15"]["shard"] == "0115"
    assert out["42"]["shard"] == "0000"


def test_day_spine_gaps(spark):
    present = spark.createDataFrame([(20260102,)], "day int")
    got = [r["day"] for r in missing_days(day_spine(spark, 20260101, 20260103), present).orderBy("day").collect()]
    assert got == [20260101, 20260103]


def _python_items(page: str):
    """Straightforward Python restatement of the item extraction."""
    out = []
    starts = [m.start() for m in re.finditer(r'<div class="item">', page)]
    for pos in starts:
        depth, i, end = 0, pos, len(page)
        for m in re.finditer(r"<div[\s>]|</div>", page[pos:]):
            depth += 1 if m.group().startswith("<div") else -1
            if depth == 0:
                end = pos + m.end()
                break
        item = page[pos:end]

        def first(p, flags=0):
            m = re.search(p, item, flags)
            return m.group(1) if m else None
        titles = re.findall(r'<span class="title">(.*?)</span>', item)
        det = first(r'<p class="">(.*?)</p>', re.S)
        det = re.sub(r"^\s+|\s+$", "", re.sub(r"<br/>\s*", "", det).replace("/", "")) if det is not None else " "
        blurb = first(r'<span class="inq">(.*?)</span>')
        out.append((first(r'<a href="([^"]*)">'), first(r'<img.*src="(.*?)"', re.S), titles[0] if titles else None,
                    titles[1].replace("/", "") if len(titles) == 2 else " ", first(r'<span class="rating_num"[^>]*>(.*?)</span>'),
                    first(r"<span>(\d+)人评价</span>"), blurb.replace("。", "") if blurb is not None else " ", det))
    return out


def test_html_items_match_python(spark):
    # Invented page: nested divs, a second title, an item without votes, and a page cut off mid-item.
    item = ('<div class="item"><div class="pic"><a href="https://x.test/{n}/"><img alt="a" src="s{n}.jpg"></a></div>'
            '<div class="hd"><span class="title">T{n}</span>\n<span class="title">&nbsp;/&nbsp;O{n}</span></div>'
            '<p class="">\n  Line one<br/>\n  2001&nbsp;/&nbsp;x\n</p><span class="rating_num" property="v">9.{n}</span>'
            '{votes}<span class="inq">nice{n}。</span></div>')
    page = ("<html><div class='nav'>n</div>" + item.format(n=1, votes="<span>12人评价</span>")
            + "<li>" + item.format(n=2, votes="") + "</li>" + item.format(n=3, votes="<span>7人评价</span>")[:120])
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<html>no items</html>")], "page_id bigint, html string")
    got = [tuple(r)[2:] for r in html.extract_html_fields(pages).orderBy("item_no").collect()]
    assert got == _python_items(page)


def test_small_side_broadcasts_only_within_its_bound(spark):
    from shoplayer.session import small_side

    rules = spark.createDataFrame([(i, str(i)) for i in range(5)], "k int, v string")
    facts = spark.range(100).select((F.col("id") % 5).cast("int").alias("k"))
    hinted = facts.join(small_side(rules, max_bytes=1000), "k")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    plain = facts.join(small_side(rules, max_bytes=10), "k")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plain.lower()
    assert facts.join(small_side(rules, max_bytes=10), "k").count() == 100


def test_log_branches_keep_errors_and_unknown_fields(spark):
    # Made-up log lines: text where objects are usual, fields the schema doesn't know, and a time outside the calendar.
    lines = ['{"common":{"zone":"z","mid":"m","is_new":"1"},"err":"boom","page":{"page_id":"home","refer":"r"},"extra":[1],"ts":1772500000000}',
             '{"common":{"mid":"m"},"start":"icon","ts":1772400000000}',
             '{"common":{"mid":"n"},"page":{"page_id":"home"},"ts":99999999999999999}']
    log = spark.createDataFrame([("f", dt.datetime(2026, 3, 3), x) for x in lines], "file_name string, received_at timestamp, line string")
    devices = spark.createDataFrame([("m", dt.date(2026, 3, 1))], "mid string, first_day date")
    out = upserts.branch_rows(applog.parse_records(log), devices).collect()
    assert sorted(r.branch for r in out) == ["error", "page", "page", "start"]
    assert json.loads(next(r.value for r in out if r.branch == "error")) == json.loads(lines[0].replace('"is_new":"1"', '"is_new":"0"'))
    assert [r.dt for r in out if r.dt is None] == [None]


@pytest.mark.parametrize("common", ['{"geo":{"x":[1,"is_new"]},"is_new":"1","mid":"m"}', '{"mid":"m","is_new":1,"tags":["a"]}', '{"is_new" : "1", "mid":"m"}'])
def test_the_repaired_flag_reaches_every_branch(spark, common):
    # A made-up record of a device's second day, with an error, a display and an action.
    line = '{"common":%s,"err":{"code":1.50},"page":{"page_id":"home","x":null},"displays":[{"item":"3"}],"actions":[{"item":"4"}],"ts":1772500000000}' % common
    log = spark.createDataFrame([("f", dt.datetime(2026, 3, 3), line)], "file_name string, received_at timestamp, line string")
    devices = spark.createDataFrame([("m", dt.date(2026, 3, 1))], "mid string, first_day date")
    out = {r.branch: json.loads(r.value) for r in upserts.branch_rows(applog.parse_records(log), devices).collect()}
    assert set(out) == {"error", "page", "display", "action"}
    assert all(value["common"] == json.loads(common) | {"is_new": "0"} for value in out.values())
    assert out["error"] == json.loads(line) | {"common": out["error"]["common"]} and out["page"]["page"] == {"page_id": "home", "x": None}


def test_amounts_beyond_the_column_are_no_amounts(spark):
    rows = spark.createDataFrame([("99999999999999", "99999999999999"), ("2", "1.50")], "q string, p string")
    assert [str(r.a) for r in rows.select(changelog.line_product(F.col("q"), F.col("p")).alias("a")).collect()] == ["None", "3.00"]


@pytest.mark.parametrize("files", [1, 3])
def test_traffic_summary_reads_a_log_of_any_number_of_files(spark, tmp_path, files):
    page = {"page_id": "home", "during_time": 5}
    lines = [rec(f"m{k}", DAY0 + k, is_new="1", page=page) for k in range(9)] + ["{bad", None]
    log(spark, lines).repartition(files).write.parquet(f"{tmp_path}/app_log.parquet")
    got = chains.traffic_summary_chain(spark, str(tmp_path)).collect()
    assert [(r["uv_ct"], r["pv_ct"], r["dur_sum"]) for r in got] == [(9, 9, 45)]
