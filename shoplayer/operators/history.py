"""The history of dimension rows: versions with the time in which they held, look-ups as of a time, audits.

A dimension row is named by its source table and id.  Changes apply in log
order: a read, insert or update sets the cells that carry a value and leaves the
others, a delete removes the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplayer.operators.asof import with_latest_before
from shoplayer.session import materialize, small_side
from shoplayer.sources.changelog import distinct_changes, keyed_distinct, nonempty, of_tables, source_table

#: Tables whose rows are named by another column than ``id``.
ROW_KEYS = {"base_dic": "dic_code"}
ROW = ["table_name", "row_id"]
VERSION_COLUMNS = [*ROW, "version_seq", "valid_from", "valid_to", "cells"]


def row_changes(changes: DataFrame) -> DataFrame:
    """Each change once: ``table_name``, ``row_id``, ``seq``, ``ts_ms``, ``op`` and ``cells``, those that carry a value."""
    img, table = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")), source_table()
    row_id = img["id"]
    for name, key in ROW_KEYS.items():
        row_id = F.when(table == name, img[key]).otherwise(row_id)
    rows = distinct_changes(changes).select(table.alias("table_name"), row_id.alias("row_id"), "seq", "ts_ms", "op",
                                            F.map_filter(img, lambda _, v: nonempty(v)).alias("cells"))
    return rows.where(F.col("table_name").isNotNull() & F.col("row_id").isNotNull())


def version_ranges(rows: DataFrame) -> DataFrame:
    """Every version of every row from its ``row_changes``: first change, time range and whole cells.

    A version starts with the change that creates the row or alters a cell, and
    ends with the next one or with the row's removal (``valid_to`` is null while it
    holds).  Changes that alter nothing, such as most of a repeated snapshot,
    start none.
    """
    rows = materialize(rows, rows.sparkSession, "row-changes")
    columns = rows.select("table_name", F.explode(F.map_keys("cells")).alias("c")).groupBy("table_name").agg(F.collect_set("c").alias("columns"))
    # The cell without a name says that the row is there.
    cells = rows.join(small_side(columns), "table_name", "left") \
        .select(*ROW, "seq", "ts_ms", "op", "cells", F.explode(F.concat(F.array(F.lit("")), F.coalesce("columns", F.array()))).alias("col"))
    value = F.when(F.col("col") == "", F.lit("")).when(F.col("op") != "d", F.col("cells")[F.col("col")])
    cells = cells.withColumn("value", value).withColumn("state", F.when((F.col("op") == "d") | F.col("value").isNotNull(),
                                                        F.struct("seq", F.when(F.col("op") != "d", F.col("value")).alias("v")))).drop("cells", "value")
    cells = with_latest_before(cells, [*ROW, "col"], "seq", "state", "before")
    held = F.coalesce("state", "before")["v"]
    altered = (F.col("op") != "d") & F.col("state").isNotNull() & ~F.col("state")["v"].eqNullSafe(F.col("before")["v"])
    entries = F.collect_list(F.when((F.col("col") != "") & held.isNotNull(), F.struct("col", held.alias("v"))))
    changed = cells.groupBy(*ROW, "seq", "ts_ms", "op").agg(F.bool_or(altered).alias("starts"), F.map_from_entries(F.sort_array(entries)).alias("cells"))
    turns = changed.where(F.col("starts") | (F.col("op") == "d")).withColumn("back", -F.col("seq")).withColumn("at", F.struct("back", "ts_ms"))
    turns = with_latest_before(turns, ROW, "back", "at", "next")
    return turns.where("starts").select(*ROW, F.col("seq").alias("version_seq"), F.col("ts_ms").alias("valid_from"), F.col("next.ts_ms").alias("valid_to"), "cells")


def open_as_changes(versions: DataFrame) -> DataFrame:
    """Versions that still hold, as the changes that would make them: later changes continue from there."""
    return versions.where("valid_to is null").select(*ROW, F.col("version_seq").alias("seq"), F.col("valid_from").alias("ts_ms"), F.lit("r").alias("op"), "cells")


def name_as_of(facts: DataFrame, key: str, changes: DataFrame, table: str, column: str = "name") -> DataFrame:
    """Add ``column`` of the ``table`` row that ``facts[key]`` names, as it stood at the fact's ``ts_ms``; '' if there was none.

    Both logs are merged in time order and the last value is carried forward,
    so later changes never alter a fact.  Of the changes up to that time, the
    last in log order counts.
    """
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    named = changes.where(of_tables(changes, [table]) & ((F.col("op") == "d") | nonempty(F.col("after")[column]))) \
        .select(img["id"].alias("_key"), (F.col("ts_ms") * 2).alias("_at"), F.struct("seq", F.when(F.col("op") != "d", F.col("after")[column]).alias("v")).alias("_state")) \
        .where("_key is not null")
    # At equal times a change comes before a fact.
    rows = facts.select(F.struct(*facts.columns).alias("_fact"), F.coalesce(key, F.lit("")).alias("_key"), (F.col("ts_ms") * 2 + 1).alias("_at"))
    merged = with_latest_before(rows.unionByName(named, allowMissingColumns=True), ["_key"], "_at", "_state", "_held")
    found = F.when(F.col(f"_fact.{key}").isNotNull(), F.col("_held.v"))
    return merged.where("_fact is not null").select("_fact.*", F.coalesce(found, F.lit("")).alias(f"{table.removeprefix('base_')}_{column}"))


def order_line_provinces(cdc: DataFrame) -> DataFrame:
    """Changes of order lines with the province of their order's insert: ``seq, id, order_id, ts_ms, province_id``."""
    a = F.col("after")
    orders = cdc.where(of_tables(cdc, ["order_info"]) & (F.col("op") == "c") & a.isNotNull()).select(a["id"].alias("order_id"), "seq", a["province_id"].alias("province_id"))
    orders = orders.where("order_id is not null").groupBy("order_id").agg(F.max_by("province_id", "seq").alias("province_id"))
    lines = cdc.where(of_tables(cdc, ["order_detail"]) & a.isNotNull()).select("seq", a["id"].alias("id"), a["order_id"].alias("order_id"), "ts_ms")
    return keyed_distinct(lines, "order_id").join(orders, "order_id").select("seq", "id", "order_id", "ts_ms", "province_id")


def snapshot_drift(changes: DataFrame, snapshot_ms: int) -> DataFrame:
    """Cells in which a fresh snapshot differs from the rows built from the log before it.

    ``missing`` cells are of rows that only the snapshot has, ``stale`` ones of rows
    that only the log has, and ``changed`` ones are in the snapshot but not, or
    with another value, in the built row.  Tables without a snapshot are left out.
    """
    rows = materialize(row_changes(changes), changes.sparkSession, "row-changes")
    before = rows.where(F.col("ts_ms") < snapshot_ms)
    last = before.groupBy(*ROW).agg(F.max(F.when(F.col("op") == "d", F.col("seq"))).alias("gone"), F.max("seq").alias("last")) \
        .where("gone is null or gone < last")
    cells = before.where("op <> 'd'").select(*ROW, "seq", F.explode("cells").alias("col", "value")).groupBy(*ROW, "col").agg(F.max(F.struct("seq", "value")).alias("w"))
    built = last.join(cells, ROW, "left").groupBy(*ROW).agg(F.map_from_entries(F.collect_list(
        F.when(F.coalesce(F.col("w.seq") > F.coalesce("gone", F.lit(-1)), F.lit(False)), F.struct("col", "w.value")))).alias("built"))
    taken = rows.where((F.col("op") == "r") & (F.col("ts_ms") >= snapshot_ms)).groupBy(*ROW).agg(F.max_by("cells", "seq").alias("taken"))
    taken = materialize(taken, changes.sparkSession, "snapshot-rows")
    both = built.join(small_side(taken.select("table_name").distinct()), "table_name", "left_semi").join(taken, ROW, "full")
    drift = F.when(F.col("built").isNull(), "missing").when(F.col("taken").isNull(), "stale").otherwise("changed")
    names = F.map_keys(F.coalesce("taken", "built"))
    cells = both.select(*ROW, drift.alias("drift"), "built", "taken", F.explode(names).alias("col"))
    cells = cells.select(*ROW, "col", "drift", F.col("built")[F.col("col")].alias("built_value"), F.col("taken")[F.col("col")].alias("snapshot_value"))
    return cells.where(~F.col("built_value").eqNullSafe(F.col("snapshot_value")))
