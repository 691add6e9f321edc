"""Stream jobs fed by hand, file by file, in a session with Spark's default state store."""

from __future__ import annotations

import json

import pytest
from shoplayer.sources.topics import read_topic
from shoplayer.streaming import sinks, upserts
from shoplayer.streaming.sources import CHANGE_SCHEMA, LOG_SCHEMA, file_stream, first_arrivals

DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@pytest.fixture
def plain(spark):
    before = spark.conf.get(sinks.STATE_STORE)
    spark.conf.set(sinks.STATE_STORE, DEFAULT_STORE)
    yield spark
    spark.conf.set(sinks.STATE_STORE, before)


def change(seq, table, op, after, before=None, ts_ms=1_772_400_000_000, db="shop"):
    return seq, op, before, after, {"db": db, "table": table, "server_id": "1"}, ts_ms


def feed(spark, folder, write, *batches):
    """Run the job once for each batch of changes, from its checkpoint."""
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/src/{k}")
        sinks.run(first_arrivals(file_stream(spark, f"{folder}/src/*", CHANGE_SCHEMA)), f"{folder}/checkpoint", write)


def test_cancel_replayed_in_a_later_batch_counts_once(plain, tmp_path):
    cancel = change(3, "order_info", "u", {"id": "7", "order_status": "1003", "operate_time": "x"},
                    {"id": "7", "order_status": "1001"})
    feed(plain, tmp_path, upserts.order_cancel_writer(f"{tmp_path}/lines", f"{tmp_path}/topic"),
         [change(1, "order_info", "c", {"id": "7", "user_id": "4", "province_id": "2", "order_status": "1001"}),
          change(2, "order_detail", "c", {"id": "70", "order_id": "7", "sku_id": "9", "split_total_amount": "5"})],
         [cancel], [cancel])
    rows = read_topic(plain, f"{tmp_path}/topic", "id string, order_id string, user_id string").collect()
    assert [(r["id"], r["order_id"], r["user_id"]) for r in rows] == [("70", "7", "4")]


def test_review_replayed_in_a_later_batch_counts_once(plain, tmp_path):
    plain.createDataFrame([("1201", "good")], "code string, name string").write.parquet(f"{tmp_path}/dic")
    # A review made up for this test.
    review = change(5, "comment_info", "c", {"id": "1", "user_id": "4", "sku_id": "9", "appraise": "1201",
                                             "comment_txt": "fits well"})
    feed(plain, tmp_path, upserts.comment_info_writer(f"{tmp_path}/dic", f"{tmp_path}/topic"), [review], [review])
    rows = read_topic(plain, f"{tmp_path}/topic", "id string, appraise_name string").collect()
    assert [(r["id"], r["appraise_name"]) for r in rows] == [("1", "good")]


def test_fact_replayed_in_a_later_batch_is_routed_once(plain, tmp_path):
    rule = change(1, "table_process_dwd", "c", {"source_table": "coupon_use", "source_type": "insert",
                                                "sink_table": "coupon_get", "sink_columns": "id"}, db="shop_config",
                  ts_ms=1_772_300_000_000)
    fact = change(1, "coupon_use", "c", {"id": "3", "user_id": "4"})
    feed(plain, tmp_path, upserts.fact_routing_writer(f"{tmp_path}/topic", f"{tmp_path}/rules"), [rule, fact], [fact])
    rows = read_topic(plain, f"{tmp_path}/topic", "seq bigint, data map<string,string>", topic="coupon_get").collect()
    assert [(r["seq"], r["data"]) for r in rows] == [(1, {"id": "3"})]


def test_log_split_repairs_devices_known_from_earlier_batches(plain, tmp_path):
    import datetime as dt

    day = 86_400_000
    write = upserts.log_split_writer(f"{tmp_path}/out", f"{tmp_path}/devices")
    for k in range(2):
        line = json.dumps({"common": {"mid": "m", "is_new": "1", "zone": 8}, "page": {"page_id": "home", "refer": "ad"},
                           "ts": 1_772_400_000_000 + k * day, "extra": [1, 2]})
        plain.createDataFrame([("f", dt.datetime(2026, 3, 2 + k), line)], LOG_SCHEMA).write.parquet(f"{tmp_path}/src/{k}")
        sinks.run(file_stream(plain, f"{tmp_path}/src/*", LOG_SCHEMA), f"{tmp_path}/checkpoint", write)
    rows = plain.read.parquet(f"{tmp_path}/out").orderBy("dt").collect()
    assert [r["branch"] for r in rows] == ["page", "page"]
    assert [json.loads(r["value"]) for r in rows] == [
        {"common": {"mid": "m", "is_new": flag, "zone": 8}, "page": {"page_id": "home", "refer": "ad"},
         "ts": 1_772_400_000_000 + k * day, "extra": [1, 2]} for k, flag in enumerate("10")]


def test_archive_writes_a_folder_once_and_keeps_empty_lines(plain, tmp_path):
    # Log lines made up for this test.
    lines = [(f"{k % 2}.log", None, line) for k in range(40) for line in ('{"ts":1772400000}', "")]
    plain.createDataFrame(lines, LOG_SCHEMA).repartition(8).write.parquet(f"{tmp_path}/src")
    source = file_stream(plain, f"{tmp_path}/src", LOG_SCHEMA)
    upserts.start_raw_archive(source, f"{tmp_path}/archive", f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list(tmp_path.glob("archive/*/*/*.txt"))) == 4
    back = upserts.read_raw_archive(plain, f"{tmp_path}/archive").collect()
    assert sorted((r["file_name"], r["line"]) for r in back) == sorted((name, line) for name, _, line in lines)
