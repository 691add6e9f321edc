"""Dimension history, look-ups as of a time, and stored tables that batches update in place, on changes made up for the tests."""

import random

import pytest

from shoplayer.operators import asof, history, lifecycle
from shoplayer.session import new_run_dir
from shoplayer.streaming import upserts

CHANGE = "seq long, op string, before map<string,string>, after map<string,string>, source map<string,string>, ts_ms long"


def change(seq, op, row, table="base_province", ts=None, before=None):
    before = row if op == "d" else before
    return (seq, op, before, None if op == "d" else row, {"table": table, "server_id": "1"}, seq * 10 if ts is None else ts)


def versions_of(df):
    return sorted((r.table_name, r.row_id, r.version_seq, r.valid_from, r.valid_to, tuple(sorted(r.cells.items()))) for r in df.collect())


PROVINCE = [
    change(1, "r", {"id": "1", "name": "North", "code": ""}),
    change(2, "u", {"id": "1", "name": "", "code": "N"}),          # an empty name keeps the old one
    change(3, "r", {"id": "1", "name": "North", "code": "N"}),     # a repeated snapshot alters nothing
    change(4, "u", {"id": "1", "name": "Far North", "code": None}),
    change(5, "d", {"id": "1", "name": "Far North"}),
    change(6, "c", {"id": "1", "name": "New North"}),              # the old code is gone
]
VERSIONS = [
    ("base_province", "1", 1, 10, 20, (("id", "1"), ("name", "North"))),
    ("base_province", "1", 2, 20, 40, (("code", "N"), ("id", "1"), ("name", "North"))),
    ("base_province", "1", 4, 40, 50, (("code", "N"), ("id", "1"), ("name", "Far North"))),
    ("base_province", "1", 6, 60, None, (("id", "1"), ("name", "New North"))),
]


@pytest.mark.parametrize("cuts", [[6], [2, 3, 5, 6]])
def test_later_batches_close_versions_and_add_new_ones(spark, cuts):
    path, start = new_run_dir(spark, "history"), 0
    write = upserts.history_writer(path)
    for batch_id, end in enumerate(cuts):
        # Each batch begins with a replay of everything before it, and is applied twice.
        batch = spark.createDataFrame(PROVINCE[:end] + PROVINCE[max(0, start - 1):end], CHANGE)
        write(batch, batch_id)
        write(batch, batch_id)
        start = end
    assert versions_of(upserts.read_history(spark, path)) == VERSIONS


def names_then(spark, facts, changes):
    lines = spark.createDataFrame(facts, "line long, province_id string, ts_ms long")
    found = history.name_as_of(lines, "province_id", spark.createDataFrame(changes, CHANGE), "base_province")
    return {r.line: r.province_name for r in found.collect()}


def test_facts_keep_the_name_of_their_time(spark):
    facts = [(1, "1", 9), (2, "1", 10), (3, "1", 45), (4, "1", 55), (5, "1", 60), (6, "2", 60), (7, None, 60)]
    want = {1: "", 2: "North", 3: "Far North", 4: "", 5: "New North", 6: "", 7: ""}
    assert names_then(spark, facts, PROVINCE) == want
    assert names_then(spark, facts, PROVINCE + PROVINCE[:2] + [change(7, "u", {"id": "1", "name": "Later"}, ts=61)]) == want


def test_log_order_decides_among_changes_known_at_the_time(spark):
    late = [change(1, "r", {"id": "1", "name": "a"}, ts=50), change(2, "u", {"id": "1", "name": "b"}, ts=20)]
    assert names_then(spark, [(1, "1", 30), (2, "1", 60)], late) == {1: "b", 2: "b"}


def test_looking_back_across_stretches_of_a_hot_key(spark, monkeypatch):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.7 else rng.choice("abc"), rng.randrange(5000), rng.choice([None, None, k])) for k in range(3000)]
    want = sorted((k, at, max((s for j, a, s in rows if j == k and a < at and s is not None), default=None)) for k, at, _ in rows)
    table = spark.createDataFrame(rows, "key string, at long, state long")
    for stretch in (100, 10_000):
        monkeypatch.setattr(asof, "STRETCH_ROWS", stretch)
        found = asof.with_latest_before(table, ["key"], "at", "state", "earlier")
        assert sorted(((r.key, r.at, r.earlier) for r in found.collect()), key=str) == sorted(want, key=str)
    assert asof.with_latest_before(table.limit(0), ["key"], "at", "state", "earlier").count() == 0


def test_lost_changes_show_in_the_next_snapshot(spark):
    log = [change(1, "r", {"id": "1", "name": "a"}), change(2, "r", {"id": "2", "name": "b"}), change(3, "r", {"id": "3", "name": "c", "code": "C"}),
           change(4, "r", {"id": "9", "name": "z"}, "base_trademark"),
           # The second snapshot: row 1 was renamed, row 2 deleted and row 4 added without a change in the log.
           change(5, "r", {"id": "1", "name": "A", "code": "X"}, ts=100), change(6, "r", {"id": "3", "name": "c", "code": ""}, ts=100), change(7, "r", {"id": "4", "name": "d"}, ts=100)]
    found = history.snapshot_drift(spark.createDataFrame(log + log[:3], CHANGE), 100)
    assert {tuple(r) for r in found.collect()} == {
        ("base_province", "1", "name", "changed", "a", "A"), ("base_province", "1", "code", "changed", None, "X"),
        ("base_province", "2", "id", "stale", "2", None), ("base_province", "2", "name", "stale", "b", None),
        ("base_province", "4", "id", "missing", None, "4"), ("base_province", "4", "name", "missing", None, "d")}


def order_changes():
    rows, seq = [], 0
    for order in range(40):
        status = None
        for code in ["1001", "1002", "1002", "1004", "1005", "1006"][:1 + order % 6]:
            seq += 1
            row = {"id": str(order), "user_id": str(order % 7), "order_status": code, "total_amount": "x" if order == 3 else f"{order}.5", "create_time": "5"}
            rows.append(change(seq, "c" if status is None else "u", row, "order_info", before=None if status is None else row | {"order_status": status}))
            status = code
    return rows


def test_order_milestones_do_not_depend_on_order_or_cuts(spark):
    rows, results = order_changes(), []
    for seed, cuts in ((0, 1), (1, 3)):
        shuffled = random.Random(seed).sample(rows, len(rows))
        path = f"{new_run_dir(spark, 'orders')}/table"
        write = upserts.lifecycle_writer(path)
        batches = [spark.createDataFrame(shuffled[k::cuts] + shuffled[:5], CHANGE) for k in range(cuts)]
        for k, batch in enumerate(batches):
            write(batch, k)
        write(batches[-1], cuts - 1)
        results.append(sorted(tuple(r) for r in upserts.read_lifecycle(spark, path).collect()))
    assert results[0] == results[1]
    whole = {r[0]: r[1:] for r in results[0]}
    assert len(whole) == 40 and whole["3"][3] is None and whole["5"][5:] == (170, None, 190, 200, 210)
    assert lifecycle.order_rows(lifecycle.order_states(spark.createDataFrame(rows, CHANGE))).count() == 40
