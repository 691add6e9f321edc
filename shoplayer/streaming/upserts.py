"""Micro-batch jobs that merge each batch into stored tables.

Tables of one row per key are keyed stores: a batch rewrites the parts it
touches.  Logs and topics are written as one ``batch_id=N`` folder per batch,
overwritten when a batch is replayed.  Every merge here is a maximum or minimum by
an ordering column, so the result does not depend on batch cuts, on arrival
order or on a batch being applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplayer.functions.timefmt import DATE
from shoplayer.operators import audit, cart, dims, history, lifecycle, trade
from shoplayer.session import materialize, small_side
from shoplayer.sources import applog
from shoplayer.sources.catalog import place_tables
from shoplayer.sources.changelog import source_table
from shoplayer.sources.keyed_store import KeyedStore, key_range, path_exists
from shoplayer.sources.topics import read_day_partitioned, write_topic


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str | None = None) -> DataFrame | None:
    """Deltas of batches before ``batch_id`` (so a replayed batch sees the same inputs)."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return df.where(F.col("batch_id") < batch_id).drop("batch_id")


def _delta(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


# Tables of one row per key ---------------------------------------------------

def cart_lake_writer(path: str):
    """Merge each batch of cart changes into the day-partitioned lake; only the days it touches are rewritten."""
    def write(batch: DataFrame, batch_id: int) -> None:
        state = cart.merge_versions(cart.cart_state_rows(batch))
        KeyedStore(batch.sparkSession, path).merge(state, F.col("ds"), cart.merge_states, batch_id)
    return write


def read_cart_lake(spark: SparkSession, path: str, ds: str | None = None) -> DataFrame:
    """The lake table, optionally one ``ds`` partition (the others' files stay unread)."""
    return cart.lake_rows(KeyedStore(spark, path).read(None if ds is None else [ds]))


def audit_writer(path: str):
    """Upsert each batch's audit rows on ``id``: the highest ``seq`` wins, however often a batch repeats."""
    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "seq").alias("r")).select("r.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedStore(batch.sparkSession, path).merge(audit.change_audit(batch), key_range("id"), latest, batch_id)
    return write


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return KeyedStore(spark, path).read().drop("seq")


def lifecycle_writer(path: str):
    """Keep one row per order with its milestones up to date."""
    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedStore(batch.sparkSession, path).merge(lifecycle.order_states(batch), key_range("order_id"), lifecycle.merge_states, batch_id)
    return write


def read_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.order_rows(KeyedStore(spark, path).read())


def history_writer(path: str):
    """Extend the version history of dimension rows by each batch of changes.

    Closed versions are only added to.  The newest version of each row lies in a
    table of its own, from which a later change of the row continues.  Batches
    come in log order; changes up to the last batch's position are replays.
    """
    def newest(rows: DataFrame) -> DataFrame:
        order = F.struct("version_seq", F.col("valid_to").isNotNull())
        return rows.groupBy(*history.ROW).agg(F.max_by(F.struct(*rows.columns), order).alias("r")).select("r.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, key_range("row_id")
        seen = _earlier(spark, f"{path}/positions", batch_id, "position bigint, batch_id bigint")
        position = seen.agg(F.max("position")).first()[0] if seen is not None else None
        new = history.row_changes(batch if position is None else batch.where(F.col("seq") > position))
        new = materialize(new, spark, "new-changes")
        store = KeyedStore(spark, f"{path}/newest")
        held = store.read([r[0] for r in new.select(part).distinct().collect()], batch_id)
        if held is not None:
            new = new.unionByName(history.open_as_changes(held.join(new.select(*history.ROW).distinct(), history.ROW, "left_semi")))
        versions = materialize(history.version_ranges(new), spark, "versions")
        versions.where("valid_to is not null").write.mode("overwrite").parquet(_delta(f"{path}/closed", batch_id))
        store.merge(newest(versions), part, newest, batch_id)
        batch.agg(F.max("seq").alias("position")).write.mode("overwrite").parquet(_delta(f"{path}/positions", batch_id))
    return write


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions: the closed ones and those that still hold."""
    held = KeyedStore(spark, f"{path}/newest").read().where("valid_to is null")
    closed = spark.read.schema(held.schema).parquet(f"{path}/closed").select(*held.columns)
    return closed.unionByName(held).select(*history.VERSION_COLUMNS)


# Log split -----------------------------------------------------------------

DEVICE_STATE = "mid string, first_day date"


def log_split_writer(out: str, devices: str, zone: str = "+08:00"):
    """The log job per micro-batch: quarantine, new-visitor repair in arrival order, split by branch.

    Each device's first record (by receive time, then event time) fixes its
    first day; devices first seen in this batch are stored as this batch's
    delta, and repair uses all devices stored by earlier batches plus these.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = applog.parse_records(batch, zone, with_rid=False)
        timed = applog.timed_records(parsed, need_mid=True)
        not_new = F.when(F.col("rec.common.is_new") == "1", 0).otherwise(1)
        firsts = timed.groupBy("mid").agg(F.min(F.struct(F.col("received_at"), F.col("event_ms"), not_new.alias("n"),
                                                         F.col("day"))).alias("f")).select(
            "mid", F.date_sub(F.col("f.day"), F.col("f.n")).alias("first_day"))
        known = _earlier(spark, devices, batch_id, DEVICE_STATE + ", batch_id bigint")
        fresh = firsts if known is None else firsts.join(known, "mid", "left_anti")
        fresh.write.mode("overwrite").parquet(_delta(devices, batch_id))
        every = _earlier(spark, devices, batch_id + 1, DEVICE_STATE + ", batch_id bigint")
        branch_rows(parsed, every).write.mode("overwrite").partitionBy("branch").parquet(_delta(out, batch_id))
    return write


def with_old_visitor(line: F.Column, fields: F.Column) -> F.Column:
    """A record's ``fields`` with ``is_new`` of its ``common`` set to "0" and everything else kept."""
    common = F.from_json(line, "common map<string,variant>")["common"]
    kept = F.map_filter(common, lambda name, _: name != "is_new")
    common = F.to_variant_object(F.map_concat(kept, F.create_map(F.lit("is_new"), F.parse_json(F.lit('"0"')))))
    return F.map_concat(F.map_filter(fields, lambda name, _: name != "common"), F.create_map(F.lit("common"), common))


def branch_rows(parsed: DataFrame, devices: DataFrame) -> DataFrame:
    """Output rows of the log job: ``branch, dt, value`` (the record as JSON, or the dirty line).

    One pass: each clean record is exploded into its branch rows ('error' with
    the record as it came, but for a repaired flag; 'start' without err; 'page'
    without err and arrays; one 'display' and one 'action' row per element of
    non-start records).  Fields that the log's schema doesn't name are kept; only
    of a record that repeats a field name, the named fields alone are.  Only
    records saying ``is_new = '1'`` are joined to the device first days.
    """
    recs = applog.clean_records(parsed)
    raw = F.col("rec.common.is_new")
    ones = recs.where(raw == "1").join(devices.select(F.col("mid").alias("_dm"), "first_day"),
                                       F.col("mid") == F.col("_dm"), "left").drop("_dm")
    joined = ones.unionByName(recs.where(raw.isNull() | (raw != "1")).withColumn("first_day",
                                                                                  F.lit(None).cast("date")))
    repaired = F.when(F.col("first_day").isNotNull() & F.col("event_ms").isNotNull() & (raw == "1")
                      & (F.col("day") != F.col("first_day")), F.lit("0")).otherwise(raw)
    full = applog.full_record(F.col("rec").withField("common.is_new", repaired))
    base = joined.select(F.date_format("day", DATE).alias("dt"), full.alias("r"), "line", (repaired != raw).alias("is_repaired"),
                         F.col("rec.err").isNotNull().alias("has_err"), F.col("rec.start").isNotNull().alias("has_start"),
                         F.from_json("line", "map<string,variant>").alias("fields"))
    base = base.withColumn("fields", F.when(F.col("is_repaired"), with_old_visitor(F.col("line"), F.col("fields"))).otherwise(F.col("fields")))
    r, has_start, fields = F.col("r"), F.col("has_start"), F.col("fields")

    def row(branch: str, value, named) -> F.Column:
        return F.struct(F.lit(branch).alias("branch"), F.coalesce(F.to_json(value), F.to_json(named)).alias("value"))

    def without(*names: str) -> F.Column:
        return F.map_filter(fields, lambda name, _: ~name.isin(*names))

    def element(branch: str, e, *names: str) -> F.Column:
        return row(branch, F.when(fields.isNotNull(), F.struct(*[fields[n].alias(n) for n in names], e.alias(branch))),
                   F.struct(*[r[n].alias(n) for n in names], e.alias(branch)))
    main = F.filter(F.array(
        F.when(F.col("has_err") & F.col("is_repaired"), row("error", fields, r))
         .when(F.col("has_err"), F.struct(F.lit("error").alias("branch"), F.col("line").alias("value"))),
        F.when(has_start, row("start", without("err"), r.dropFields("err")))
         .otherwise(row("page", without("err", "displays", "actions"), r.dropFields("err", "displays", "actions")))),
        lambda x: x.isNotNull())
    displays = F.transform(F.coalesce(r["displays"], F.array()), lambda e: element("display", e, "common", "page", "ts"))
    actions = F.transform(F.coalesce(r["actions"], F.array()), lambda e: element("action", e, "common", "page"))
    elements = F.when(has_start, F.array().cast("array<struct<branch:string,value:string>>")).otherwise(
        F.concat(displays, actions))
    out = base.select("dt", F.explode(F.concat(main, elements)).alias("b")).select("b.branch", "dt", "b.value")
    dirty = parsed.where(F.col("is_dirty")).select(F.lit("dirty").alias("branch"), F.lit(None).cast("string").alias("dt"),
                                                   F.col("line").alias("value"))
    return out.unionByName(dirty)


def branch_counts(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(out).groupBy("branch", "dt").agg(F.count(F.lit(1)).alias("records")))


# Order cancels against the stored line table --------------------------------------

def order_cancel_writer(store: str, topic: str):
    """Store each batch's line-related changes, then join its cancels to the lines stored so far.

    Changes lie in folders by ranges of the hashed order id, which all of these tables
    carry; only the ranges of the batch's cancelled orders are read. Feed it
    ``first_arrivals``, so that a cancel replayed later gives no second row.
    """
    order_id = F.when(source_table() == "order_info", F.col("after")["id"]).otherwise(F.col("after")["order_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        related = batch.where(source_table().isin(trade.LINE_TABLES)).withColumn("_oid", order_id).where("_oid is not null")
        related.withColumn("orders", key_range("_oid")).hint("rebalance", "orders").write.mode("overwrite") \
            .partitionBy("orders").parquet(_delta(store, batch_id))
        ids = materialize(trade.transitions(batch, "order_info", "order_status", trade.ORDER_CANCELLED,
                                            F.col("after")["id"].alias("_oid"), from_=trade.ORDER_UNPAID).distinct(), spark, "cancelled")
        ranges = [r[0] for r in ids.select(key_range("_oid")).distinct().collect()]
        schema = StructType(related.schema.fields + [StructField("orders", StringType()), StructField("batch_id", LongType())])
        stored = spark.read.schema(schema).parquet(store).where(F.col("orders").isin(ranges) & (F.col("batch_id") <= batch_id))
        mine = stored.drop("batch_id", "orders").join(ids, "_oid", "left_semi").drop("_oid")
        write_topic(trade.order_cancel(batch, trade.order_detail(mine)), topic, batch_id, key=["id"])
    return write


# Review facts with the dictionary re-read each batch ---------------------------

def comment_info_writer(dictionary_path: str, topic: str):
    """Join each batch's reviews (``first_arrivals``) to the dictionary as stored when the batch runs."""
    def write(batch: DataFrame, batch_id: int) -> None:
        dic = batch.sparkSession.read.parquet(dictionary_path)
        write_topic(trade.comment_info(batch, dic), topic, batch_id, key=["id"])
    return write


# Rule-driven dimension upkeep and fact routing ----------------------------------

def rule_versions(rule_changes: DataFrame) -> DataFrame:
    """Every version of every rule key with the time it takes effect (``ts_ms``).

    Deletes, and updates that move a rule to another key, give a version
    with ``gone`` set for the old key.
    """
    kind = (F.when(source_table() == dims.DIM_RULES, F.lit("dim"))
            .when(source_table() == dims.FACT_RULES, F.lit("dwd")))
    rc = rule_changes.where(kind.isNotNull()).withColumn("kind", kind)

    def key(img):
        return F.struct(img["source_table"].alias("source_table"),
                        F.when(F.col("kind") == "dwd", img["source_type"]).alias("source_type"))
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    moved = (F.col("op") == "u") & F.col("before").isNotNull() & (key(F.col("before")) != key(F.col("after")))
    events = F.when(moved, F.array(F.struct(key(F.col("before")).alias("k"), F.lit(True).alias("gone")),
                                   F.struct(key(F.col("after")).alias("k"), F.lit(False).alias("gone"))))\
        .otherwise(F.array(F.struct(key(img).alias("k"), (F.col("op") == "d").alias("gone"))))
    out = rc.select("seq", "ts_ms", "kind", "after", F.explode(events).alias("e"))
    return out.select("kind", F.col("e.k.source_table").alias("r_table"), F.col("e.k.source_type").alias("r_type"),
                      F.col("ts_ms").alias("r_ts"), F.col("seq").alias("r_seq"), F.col("e.gone").alias("gone"),
                      F.col("after")["sink_table"].alias("sink_table"), F.col("after")["sink_columns"].alias("sink_columns"),
                      F.col("after")["sink_row_key"].alias("sink_row_key"))


def route_as_of(changes: DataFrame, versions: DataFrame, kind: str) -> DataFrame:
    """Route each change by the rule version live at its ``ts_ms`` (the latest version not after it)."""
    v = versions.where(F.col("kind") == kind)
    typed = changes.withColumn("t_name", source_table()).withColumn(
        "c_type", F.when(F.col("op") == "u", F.lit("update")).when(F.col("op").isin("c", "r"), F.lit("insert")))
    cond = (F.col("t_name") == F.col("r_table")) & (F.col("r_ts") <= F.col("ts_ms"))
    if kind == "dwd":
        cond = cond & (F.col("c_type") == F.col("r_type"))
    cand = typed.join(small_side(v), cond, "inner")
    keys = ["_sid", "seq"]
    cand = cand.withColumn("_sid", F.col("source")["server_id"])
    live = cand.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cand.columns if c not in keys]),
                                            F.struct("r_ts", "r_seq")).alias("w"))
    return live.select("seq", "w.*").where(~F.col("gone"))


RULE_DB = "shop_config"


def _is_rule() -> F.Column:
    return F.col("source")["db"] == RULE_DB


ROUTED = "server_id string, seq bigint, op string, ts_ms bigint, row_key string, cells map<string,string>, sink_table string, batch_id bigint"


def dim_upkeep_writer(store: str, database: str):
    """Dimension upkeep per micro-batch: rules first, then the batch's data routed by them.

    The batch's rule changes are stored, the stored rules (this batch and
    earlier ones) are re-read, and each data change is routed by the rule
    version live at its ``ts_ms``.  Tables that the batch's rules or data touch
    are then created or dropped in the catalog's ``database``; each stands over
    rows written by the batch that touched it last, so a repeated batch gives
    the same tables.  Other tables stay as they are.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where(_is_rule()).write.mode("overwrite").parquet(_delta(f"{store}/rules", batch_id))
        stored = spark.read.parquet(f"{store}/rules").where(F.col("batch_id") <= batch_id)
        rules = stored.drop("batch_id").dropDuplicates(["seq"])
        routed = route_as_of(batch.where(~_is_rule()), rule_versions(rules), "dim")
        img = F.when((F.col("op") == "d") | F.col("after").isNull(), F.col("before")).otherwise(F.col("after"))
        cells = routed.select(F.col("source")["server_id"].alias("server_id"), "seq", "op", "ts_ms", "sink_table",
                              img[F.col("sink_row_key")].alias("row_key"),
                              dims.restrict_cells(img, F.col("sink_columns")).alias("cells"))
        cells.write.mode("overwrite").partitionBy("sink_table").parquet(_delta(f"{store}/routed", batch_id))

        # Tables are as few as rules.
        changed = stored.where((F.col("batch_id") == batch_id) & (source_table() == dims.DIM_RULES)).select(
            F.explode(F.array(F.col("before")["sink_table"], F.col("after")["sink_table"])).alias("sink_table"))
        history_of = spark.read.schema(ROUTED).parquet(f"{store}/routed").where(F.col("batch_id") <= batch_id)
        fed = history_of.where(F.col("batch_id") == batch_id).select("sink_table")
        touched = [r[0] for r in changed.unionByName(fed).where("sink_table is not null").distinct().collect()]
        standing = {r[0] for r in dims.sync_dim_tables(rules).groupBy("sink_table").agg(
            F.max_by("exists_after", F.struct("seq", "step")).alias("exists")).where("exists").collect()}
        rows = _delta(f"{store}/tables", batch_id)
        dim_cells(history_of.where(F.col("sink_table").isin(touched)), rules).write.mode("overwrite").partitionBy("sink_table").parquet(rows)
        place_tables(spark, database, store, {t: f"{rows}/sink_table={t}" if t in standing else None for t in touched})
    return write


def dim_cells(routed: DataFrame, rules: DataFrame) -> DataFrame:
    """Cells of the dimension tables after all ``routed`` changes, under hashed row keys.

    A rule update or delete empties its sink table at that moment, so cells
    routed to it earlier are dropped; the rest are applied in ``seq`` order.
    """
    dim_rules = rules.where((source_table() == dims.DIM_RULES) & F.col("op").isin("u", "d"))
    sinks = F.array(F.col("before")["sink_table"], F.when(F.col("op") == "u", F.col("after")["sink_table"]))
    empties = dim_rules.select(F.explode(sinks).alias("sink_table"), "ts_ms").groupBy("sink_table").agg(F.max("ts_ms").alias("emptied_at"))
    kept = routed.drop("batch_id").dropDuplicates(["server_id", "seq"]).join(empties, "sink_table", "left").where(
        F.col("emptied_at").isNull() | (F.col("ts_ms") >= F.col("emptied_at")))
    applied = dims.apply_dim_changes(kept.drop("emptied_at"))
    return applied.select("sink_table", F.md5("row_key").alias("row_key"), F.col("row_key").alias("key_value"), "col", "value")


def fact_routing_writer(topic: str, rules_path: str):
    """Route each batch's changes by the rules live at their time and write them to the rules' topics.

    The batch's own rule changes are stored first, so its data sees them.
    Feed it ``first_arrivals``, so that a replayed change is routed once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_rule = _is_rule()
        batch.where(is_rule).write.mode("overwrite").parquet(_delta(rules_path, batch_id))
        rules = spark.read.parquet(rules_path).where(F.col("batch_id") <= batch_id).drop("batch_id")
        data = batch.where(~is_rule & F.col("op").isin("c", "r", "u"))
        routed = route_as_of(data, rule_versions(rules.dropDuplicates(["seq"])), "dwd")
        out = routed.select("seq", "sink_table", "ts_ms",
                            dims.restrict_cells(F.col("after"), F.col("sink_columns")).alias("data"))
        write_topic(out, topic, batch_id, key=["seq"], topic="sink_table", offset="seq")
    return write


# Raw layer ---------------------------------------------------------------------

def start_log_ingest(lines: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None):
    """Forward arriving log lines verbatim to the raw log topic (a checkpointed file sink).

    The file sink's commit log makes each input row land exactly once across
    stops and restarts; empty messages are skipped.
    """
    out = lines.where(F.col("line").isNotNull()).select("file_name", "received_at", "line")
    return (out.writeStream.format("parquet").option("path", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_raw_archive(lines: DataFrame, archive: str, checkpoint: str, max_records_per_file: int = 1_000_000,
                      trigger: dict | None = None, zone: str = "+08:00"):
    """Archive arriving lines as text, one folder per bucket and source file, exactly once.

    Files roll by record count (a size proxy) and by trigger interval; in
    production the trigger is ``processingTime='10 minutes'``.  Lines of one
    folder are brought together first, as otherwise every task would write a
    small file to nearly every folder.
    """
    from shoplayer.plans.ods_jobs import archive_buckets

    rows = archive_buckets(lines, zone).select(F.col("line").alias("value"), "bucket",
                                               F.col("file_name").alias("source_file"))
    rows = rows.hint("rebalance", "bucket", "source_file")
    return (rows.writeStream.format("text").option("path", archive).option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_records_per_file).partitionBy("bucket", "source_file")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_raw_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Archived lines with their bucket and source file (see ``read_day_partitioned``)."""
    return read_day_partitioned(spark, archive)


def start_db_capture(changes: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None):
    """Land every distinct change (``server_id, seq``) in the raw change topic, one folder per table.

    Replayed changes are dropped by streaming deduplication whose state is
    kept for good, so repeats that arrive much later still land once.
    """
    keyed = changes.withColumn("server_id", F.col("source")["server_id"]).dropDuplicates(["server_id", "seq"])
    value = F.to_json(F.struct("op", "before", "after", "source", "ts_ms"))
    out = keyed.select("server_id", "seq", source_table().alias("table_name"), "op", "ts_ms", value.alias("value"))
    return (out.writeStream.format("parquet").option("path", topic).option("checkpointLocation", checkpoint)
            .partitionBy("table_name").trigger(**(trigger or {"availableNow": True})).start())
