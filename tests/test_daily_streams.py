"""Streamed daily summaries, fed batch by batch with made-up log records and changes."""

from __future__ import annotations

import datetime as dt
import json
import random

from shoplayer.operators import windows
from shoplayer.plans.traffic_jobs import repaired_page_views
from shoplayer.sources import applog
from shoplayer.sources.topics import read_serving
from shoplayer.streaming import daily
from shoplayer.streaming.sources import LOG_SCHEMA, timed_log

START, DAY = 1_772_400_000_000, 86_400_000
TRAFFIC = ("stt string, edt string, cur_date string, vc string, ch string, ar string, is_new string, "
           "uv_ct bigint, sv_ct bigint, pv_ct bigint, dur_sum bigint")


def lines(spark, records):
    rows = [("f", dt.datetime(2026, 3, 3), json.dumps(r)) for r in records]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def visits(n, seed=1):
    """Views in time order; one device makes a third of them."""
    rng, out = random.Random(seed), []
    for k in range(n):
        mid = "hot" if rng.random() < 0.34 else f"m{rng.randrange(8)}"
        page = {"page_id": rng.choice(["home", "good_detail", "cart"]), "during_time": rng.randrange(9)} | ({"last_page_id": "home"} if rng.random() < 0.5 else {})
        common = {"mid": mid, "uid": rng.choice([None, f"u{rng.randrange(4)}"]), "is_new": rng.choice("01"), "ch": rng.choice(["web", None])}
        out.append({"common": common, "page": page, "ts": START + k * (12 * DAY // n)})
    return out


END = [{"common": {"mid": "end"}, "ts": 4_102_444_800_000}]


def streamed(spark, folder, writer, records, cuts, schema):
    """Write the records in ``cuts`` batches, each applied twice, and an end record that closes the last windows."""
    write, size = writer(f"{folder}/state{cuts}", f"{folder}/serving{cuts}"), -(-len(records) // cuts)
    for batch_id, batch in enumerate([records[k:k + size] for k in range(0, len(records), size)] + [END]):
        for _ in range(1 + (batch_id == 1)):
            write(timed_log(lines(spark, batch)), batch_id)
    return sorted(map(str, read_serving(spark, f"{folder}/serving{cuts}", schema).collect()))


def test_traffic_does_not_depend_on_batch_cuts(spark, tmp_path):
    records = visits(120)
    parsed = applog.parse_records(lines(spark, records))
    want = sorted(map(str, windows.traffic_window(repaired_page_views(parsed)).collect()))
    assert streamed(spark, tmp_path, daily.traffic_writer, records, 1, TRAFFIC) == want
    assert streamed(spark, tmp_path, daily.traffic_writer, records, 3, TRAFFIC) == want


def test_a_user_returns_after_eight_days_without_a_login(spark, tmp_path):
    login = lambda day, uid="u": {"common": {"mid": "m", "uid": uid}, "page": {"page_id": "home"}, "ts": START + day * DAY}
    records = [login(0), login(0, "v"), login(3), login(4, "v"), login(11), login(11, "v")]
    found = streamed(spark, tmp_path, daily.login_writer, records, 3, "cur_date string, back_ct bigint, uu_ct bigint")
    assert [r.count("back_ct=1") for r in found] == [0, 0, 0, 1] and found[-1].endswith("uu_ct=2)")


def test_late_records_do_not_reopen_windows(spark, tmp_path):
    view = lambda ms: {"common": {"mid": "m"}, "page": {"page_id": "home"}, "ts": START + ms}
    write = daily.home_detail_writer(f"{tmp_path}/state", f"{tmp_path}/serving")
    for batch_id, batch in enumerate([[view(0), view(9000)], [view(10)], END]):
        write(timed_log(lines(spark, batch)), batch_id)
    found = read_serving(spark, f"{tmp_path}/serving", "stt string, home_uv_ct bigint, good_detail_uv_ct bigint")
    assert [(r.home_uv_ct, r.good_detail_uv_ct) for r in found.collect()] == [(1, 0)]
