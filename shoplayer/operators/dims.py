"""Rule-driven routing and dimension upkeep.

Routing rules are themselves a change log.  Folding it gives the live rules;
changes of tables that have a dimension rule are routed to that rule's sink
table and applied cell by cell, where an empty or null value keeps the older
cell and a delete removes the whole row.  Every fold here is an aggregation
keyed by (table, row key[, column]) that takes the greatest ``seq``: it has
partial (map-side) aggregation, ignores replayed copies, and gives the same
result however the changes are cut into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplayer.session import small_side
from shoplayer.sources.changelog import distinct_changes, image, nonempty, source_table

DIM_RULES = "table_process_dim"
FACT_RULES = "table_process_dwd"

RULE_COLUMNS = ["kind", "source_table", "source_type", "sink_table", "sink_columns",
                "sink_family", "sink_row_key"]


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """Fold rule changes to the live rule set.

    Dimension rules are keyed by ``source_table``, fact rules by
    ``(source_table, source_type)``.  Per key the change with the highest
    ``seq`` wins and a winning delete removes the rule; an update that moves a
    rule to another key also deletes the old key.
    """
    kind = (F.when(source_table() == DIM_RULES, F.lit("dim"))
            .when(source_table() == FACT_RULES, F.lit("dwd")))
    changes = rule_changes.where(kind.isNotNull()).select("seq", "op", "before", "after",
                                                          kind.alias("kind"))

    def key_of(img: Column) -> Column:
        return F.struct(img["source_table"].alias("source_table"),
                        F.when(F.col("kind") == "dwd", img["source_type"]).alias("source_type"))

    new_key, old_key = key_of(image()), key_of(F.col("before"))
    events = F.when((F.col("op") == "u") & F.col("before").isNotNull() & (old_key != new_key),
                    F.array(F.struct(old_key.alias("key"), F.lit(True).alias("gone")),
                            F.struct(new_key.alias("key"), F.lit(False).alias("gone")))
                    ).otherwise(F.array(F.struct(new_key.alias("key"),
                                                 (F.col("op") == "d").alias("gone"))))
    exploded = changes.select("seq", "kind", "after", F.explode(events).alias("e"))
    latest = (exploded
              .groupBy("kind", F.col("e.key.source_table").alias("source_table"),
                       F.col("e.key.source_type").alias("source_type"))
              .agg(F.max_by(F.struct(F.col("e.gone").alias("gone"), F.col("after").alias("after")),
                            F.col("seq")).alias("w")))
    live = latest.where(~F.col("w.gone"))
    a = F.col("w.after")
    return live.select(
        "kind", "source_table", "source_type",
        a["sink_table"].alias("sink_table"), a["sink_columns"].alias("sink_columns"),
        a["sink_family"].alias("sink_family"),
        F.when(F.col("kind") == "dim", a["sink_row_key"]).alias("sink_row_key"))


def restrict_cells(img: Column, sink_columns: Column) -> Column:
    """Restrict an image to the comma list ``sink_columns`` (names trimmed); null keeps all."""
    names = F.transform(F.split(sink_columns, ","), lambda n: F.trim(n))
    return F.when(sink_columns.isNull(), img).otherwise(
        F.map_filter(img, lambda k, v: F.array_contains(names, k)))


def route_dims(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Tag changes of tables with a live dimension rule with sink table, row key and cells.

    ``changes`` are business and dimension changes; a change is identified by
    ``(server_id, seq)``.  The rules side holds one row per source table, so
    the join is a small-side hash join chosen by the planner at run time.
    """
    dim_rules = rules.where(F.col("kind") == "dim").select(
        F.col("source_table").alias("r_table"), "sink_table", "sink_columns", "sink_row_key")
    keyed = distinct_changes(
        changes.select(F.col("source")["server_id"].alias("server_id"), "seq", "op", "ts_ms",
                       source_table().alias("t_name"), image().alias("img")),
        ["server_id", "seq"])
    routed = keyed.join(small_side(dim_rules), keyed["t_name"] == dim_rules["r_table"], "inner")
    return routed.select(
        "server_id", "seq", "op", "ts_ms", "sink_table",
        F.col("img")[F.col("sink_row_key")].alias("row_key"),
        restrict_cells(F.col("img"), F.col("sink_columns")).alias("cells"))


def apply_dim_changes(routed: DataFrame) -> DataFrame:
    """Upsert routed changes into keyed dimension tables, one output row per live cell.

    Per ``(sink_table, row_key)`` in ``seq`` order: inserts and updates set
    the cells whose value is neither null nor empty, a delete removes the row.
    A cell therefore survives iff its latest non-empty value is newer than the
    row's latest delete.  Two aggregations (cells, deletes) and one join.
    """
    cells = (routed.where(F.col("op") != "d")
             .select("sink_table", "row_key", "seq", F.explode("cells").alias("col", "value"))
             .where(nonempty(F.col("value")))
             .groupBy("sink_table", "row_key", "col")
             .agg(F.max(F.struct("seq", "value")).alias("w")))
    deletes = (routed.where(F.col("op") == "d").groupBy("sink_table", "row_key")
               .agg(F.max("seq").alias("deleted_at")))
    joined = cells.join(deletes, ["sink_table", "row_key"], "left")
    return (joined.where(F.col("deleted_at").isNull() | (F.col("w.seq") > F.col("deleted_at")))
            .select("sink_table", "row_key", "col", F.col("w.value").alias("value")))


def sync_dim_tables(rule_changes: DataFrame) -> DataFrame:
    """Create and drop actions on dimension tables from dimension-rule changes.

    A read or insert creates ``after.sink_table``; a delete drops
    ``before.sink_table``; an update drops the old table and creates the new
    one empty.  After a create the table exists and after a drop it does not,
    whatever came before, so ``exists_after`` needs no ordering state.
    """
    dims = distinct_changes(rule_changes.where(source_table() == DIM_RULES))
    create = F.struct(F.lit(1).alias("step"), F.lit("create").alias("action"),
                      F.col("after")["sink_table"].alias("sink_table"))
    drop = F.struct(F.lit(1).alias("step"), F.lit("drop").alias("action"),
                    F.col("before")["sink_table"].alias("sink_table"))
    recreate = F.struct(F.lit(2).alias("step"), F.lit("create").alias("action"),
                        F.col("after")["sink_table"].alias("sink_table"))
    actions = (F.when(F.col("op").isin("r", "c"), F.array(create))
               .when(F.col("op") == "d", F.array(drop))
               .when(F.col("op") == "u", F.array(drop, recreate)))
    out = dims.select("seq", F.explode(actions).alias("a"))
    return out.select("seq", F.col("a.step").cast("int").alias("step"), F.col("a.action").alias("action"),
                      F.col("a.sink_table").alias("sink_table"),
                      (F.col("a.action") == "create").alias("exists_after"))


def route_facts(cdc: DataFrame, rules: DataFrame) -> DataFrame:
    """Route simple facts to the sink their fact rule names, keeping the rule's columns.

    The change type is ``insert`` for ``c`` and ``r`` and ``update`` for
    ``u``; deletes are never routed.
    """
    fact_rules = rules.where(F.col("kind") == "dwd").select(
        F.col("source_table").alias("r_table"), F.col("source_type").alias("r_type"),
        "sink_table", "sink_columns")
    typed = distinct_changes(cdc.where(F.col("op").isin("c", "r", "u"))).select(
        "seq", "ts_ms", "after", source_table().alias("t_name"),
        F.when(F.col("op") == "u", F.lit("update")).otherwise(F.lit("insert")).alias("c_type"))
    routed = typed.join(small_side(fact_rules), (typed["t_name"] == fact_rules["r_table"])
                        & (typed["c_type"] == fact_rules["r_type"]), "inner")
    return routed.select("seq", "sink_table", "ts_ms",
                         restrict_cells(F.col("after"), F.col("sink_columns")).alias("data"))


def dim_rows(dim_changes: DataFrame, table: str, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Current rows of one dimension table from its change log, in a single aggregation.

    Per key value, each column holds its latest non-empty value by ``seq``
    unless the row was deleted after it; a row exists when a non-delete change
    follows its latest delete.  Replayed copies do not change a maximum, so no
    separate replay removal is needed.
    """
    img = image()
    live_change = F.col("op") != "d"
    aggs = [F.max(F.when(F.col("op") == "d", F.col("seq"))).alias("_deleted_at"),
            F.max(F.when(live_change, F.col("seq"))).alias("_live_at")]
    for c in columns:
        v = F.col("after")[c]
        aggs.append(F.max(F.when(live_change & nonempty(v), F.struct(F.col("seq"), v.alias("v"))))
                    .alias(f"_w_{c}"))
    rows = (dim_changes.where(source_table() == table)
            .select("*", img[key].alias("_key"))
            .where(F.col("_key").isNotNull())
            .groupBy("_key").agg(*aggs))
    deleted = F.coalesce(F.col("_deleted_at"), F.lit(-1).cast("bigint"))
    rows = rows.where(F.col("_live_at") > deleted)
    return rows.select(F.col("_key").alias(key),
                       *[F.when(F.col(f"_w_{c}.seq") > deleted, F.col(f"_w_{c}.v")).alias(c)
                         for c in columns if c != key])


def dim_tables(dim_changes: DataFrame, spec: dict[str, Sequence[str]], key: str = "id") -> dict[str, DataFrame]:
    """Current rows of several dimension tables from one scan and one aggregation.

    Same rules as :func:`dim_rows`.  The aggregation groups by table and key
    over the union of the named columns; each returned frame filters it by
    table, and that filter is pushed below the aggregation, so each frame
    aggregates only its own table's changes.
    """
    columns = sorted({c for cols in spec.values() for c in cols if c != key})
    img = image()
    live_change = F.col("op") != "d"
    aggs = [F.max(F.when(F.col("op") == "d", F.col("seq"))).alias("_deleted_at"),
            F.max(F.when(live_change, F.col("seq"))).alias("_live_at")]
    for c in columns:
        v = F.col("after")[c]
        aggs.append(F.max(F.when(live_change & nonempty(v), F.struct(F.col("seq"), v.alias("v")))).alias(f"_w_{c}"))
    rows = (dim_changes.where(source_table().isin(list(spec)))
            .select("*", source_table().alias("_table"), img[key].alias("_key"))
            .where(F.col("_key").isNotNull())
            .groupBy("_table", "_key").agg(*aggs))
    deleted = F.coalesce(F.col("_deleted_at"), F.lit(-1).cast("bigint"))
    rows = rows.where(F.col("_live_at") > deleted)
    out = {}
    for table, cols in spec.items():
        out[table] = rows.where(F.col("_table") == table).select(
            F.col("_key").alias(key), *[F.when(F.col(f"_w_{c}.seq") > deleted, F.col(f"_w_{c}.v")).alias(c)
                                        for c in cols if c != key])
    return out


def dictionary(dim_changes: DataFrame) -> DataFrame:
    """The ``base_dic`` code dictionary as it stands after all changes: ``code, name``."""
    return dim_rows(dim_changes, "base_dic", ["dic_name"], key="dic_code").select(
        F.col("dic_code").alias("code"), F.col("dic_name").alias("name"))


def provinces(dim_changes: DataFrame) -> DataFrame:
    """The ``base_province`` table as it stands: ``id, name``."""
    return dim_rows(dim_changes, "base_province", ["name"])
