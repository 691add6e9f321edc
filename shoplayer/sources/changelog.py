"""The database change log: reading, replay removal and row images.

A change is one row ``op, before, after, source, ts_ms`` plus its log
position ``seq``.  Images are ``map<string,string>``, so a new source column
needs no code.  Replayed changes repeat a ``seq`` exactly; every fact job
counts them once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.session import new_run_dir

AMOUNT = "decimal(16,2)"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def source_table() -> Column:
    return F.col("source")["table"]


LAID_OUT = "source_table_name"


def by_source_table(cdc: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Changes of ``tables``, written once with a folder for each table.

    A filter on a map key can't reach the scan, so a job joining several tables
    would read the whole log for each. Here each of its reads opens one folder.
    Rows aren't shuffled by table, since one table may hold most of them.
    """
    spark = cdc.sparkSession
    path = f"{new_run_dir(spark, 'changes-by-table')}/table"
    kept = cdc.where(source_table().isin(list(tables))).withColumn(LAID_OUT, source_table())
    kept.write.partitionBy(LAID_OUT).parquet(path)
    return spark.read.schema(kept.schema).parquet(path)


def of_tables(cdc: DataFrame, tables: Sequence[str]) -> Column:
    """Condition keeping the changes of ``tables``, on the folder where changes are laid out by table."""
    name = F.col(LAID_OUT) if LAID_OUT in cdc.columns else source_table()
    return name.isin(list(tables)) if len(tables) > 1 else name == tables[0]


def distinct_changes(cdc: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Drop replayed copies: rows equal in ``keys`` are the same change."""
    return cdc.dropDuplicates(list(keys))


def changes_of(cdc: DataFrame, table: str | Iterable[str], ops: Iterable[str] | None = None,
               with_after: bool = False) -> DataFrame:
    """Changes of one table (or several), optionally only some operations, replays once."""
    tables = [table] if isinstance(table, str) else list(table)
    cond = of_tables(cdc, tables)
    if ops is not None:
        cond = cond & F.col("op").isin(list(ops))
    if with_after:
        cond = cond & F.col("after").isNotNull()
    return distinct_changes(cdc.where(cond))


def keyed_distinct(rows: DataFrame, key: str) -> DataFrame:
    """Drop replayed copies within a hash partitioning on ``key``.

    Copies of a change share every value, so removing equal rows (``seq`` is
    one of their columns) equals removing them on ``seq``, and needs no sort.
    Partitioning by ``key`` first lets a following join or window on ``key``
    reuse the shuffle.  Rows
    with a null key are dropped (they cannot match a join), which also keeps
    them from piling into one partition.
    """
    return rows.where(F.col(key).isNotNull()).repartition(key).distinct()


def image() -> Column:
    """The row a change describes: ``after``, or ``before`` for a delete or an empty after."""
    after_missing = F.col("after").isNull() | (F.size("after") <= 0)
    return F.when((F.col("op") == "d") | after_missing, F.col("before")).otherwise(F.col("after"))


def nonempty(c: Column) -> Column:
    """True when a cell carries a value: neither null nor empty text."""
    return c.isNotNull() & (c != "")


def amount(c: Column) -> Column:
    """Text amount as DECIMAL(16,2); text that is not a number gives null."""
    return c.try_cast(AMOUNT)


def amount_or_zero(c: Column) -> Column:
    """Text amount as DECIMAL(16,2); text that is not a number counts 0."""
    return F.coalesce(amount(c), F.lit(0).cast(AMOUNT))


def line_product(qty: Column, price: Column) -> Column:
    """``qty * price`` as DECIMAL(16,2) from text; null if either is not a number or the product is too large."""
    return (qty.try_cast(AMOUNT) * price.try_cast(AMOUNT)).try_cast(AMOUNT)


def select_changes(cdc: DataFrame, table: str, ops: Iterable[str], fields: Sequence[str]) -> DataFrame:
    """Keep one table and some operations and project fields of the after image as text."""
    kept = changes_of(cdc, table, ops)
    return kept.select("seq", "op", "ts_ms", *[F.col("after")[f].alias(f) for f in fields])


def row_image(cdc: DataFrame) -> DataFrame:
    """One row per change: table name, op, change time, the described row and its id."""
    flat = distinct_changes(cdc).select(
        "seq", source_table().alias("table_name"), "op", "ts_ms", image().alias("image"))
    return flat.select("seq", "table_name", "op", "ts_ms",
                       F.col("image")["id"].alias("row_id"), "image")


def status_transition(cdc: DataFrame, table: str, field: str, to: str, from_: str | None = None,
                      changed_only: bool = False) -> DataFrame:
    """Updates whose ``after[field]`` becomes ``to``.

    With ``from_`` the before value must equal it; otherwise it must merely be
    present, so by default updates that leave the status at ``to`` match too.
    ``changed_only`` also requires the before value to differ from ``to``.
    """
    before, after = F.col("before")[field], F.col("after")[field]
    cond = after == F.lit(to)
    cond = cond & ((before == F.lit(from_)) if from_ is not None else before.isNotNull())
    if changed_only:
        cond = cond & (before != F.lit(to))
    kept = changes_of(cdc, table, ["u"]).where(cond)
    return kept.select("seq", F.col("after")["id"].alias("id"),
                       F.col("after")["order_id"].alias("order_id"), "ts_ms",
                       before.alias("from_value"))


def transitions(cdc: DataFrame, table: str, field: str, to: str, *columns: Column,
                from_: str | None = None) -> DataFrame:
    """``columns`` of the changes of ``table`` moving ``field`` to ``to``; replays once."""
    before, after = F.col("before")[field], F.col("after")[field]
    cond = (after == F.lit(to)) & ((before == F.lit(from_)) if from_ is not None else before.isNotNull())
    moved = cdc.where(of_tables(cdc, [table]) & (F.col("op") == "u") & cond)
    return moved.select("seq", *columns).distinct().drop("seq")


def snapshot_as_changes(table: DataFrame, table_name: str, key: str, snapshot_ms: int,
                        db: str = "shop") -> DataFrame:
    """Present a table's rows as snapshot-read (``op = 'r'``) changes.

    Every column becomes a text cell of ``after`` (null values kept), so that
    applying the output to an empty table gives the input back.
    """
    cells = []
    for name in table.columns:
        cells += [F.lit(name), F.col(name).cast("string")]
    source = F.create_map(F.lit("db"), F.lit(db), F.lit("table"), F.lit(table_name),
                          F.lit("ts_ms"), F.lit(str(snapshot_ms)))
    return table.select(
        F.col(key).cast("string").alias("row_key"),
        F.lit("r").alias("op"),
        F.lit(None).cast("map<string,string>").alias("before"),
        F.create_map(*cells).alias("after"),
        source.alias("source"),
        F.lit(snapshot_ms).cast("bigint").alias("ts_ms"))


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                       partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel ranges of its integer key."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
