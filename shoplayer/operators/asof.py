"""What was known before each row: an ordered look back over a log that works for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplayer.session import materialize

#: Rows in one stretch of the order, on average over all keys.
STRETCH_ROWS = 1_000_000


def with_latest_before(rows: DataFrame, keys: Sequence[str], order: str, state: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``state`` among the key's rows with a smaller ``order``.

    ``order`` is a whole number and never null, nor are the keys; rows equal in
    it don't see each other.  Null states don't count.  The order is cut into
    stretches: each task looks back within one stretch of one key, and gets the
    greatest state of the earlier stretches by a join.  So a key that holds a
    large share of the log is spread over tasks.
    """
    spark = rows.sparkSession
    rows = materialize(rows, spark, "rows-in-order")
    low, high, n = rows.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    width = max(1, (high - low + 1) * STRETCH_ROWS // n) if n else 1
    rows = rows.withColumn("_stretch", F.floor((F.col(order) - F.lit(low or 0)) / F.lit(width)))
    within = Window.partitionBy(*keys, "_stretch").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    inside = F.max(state).over(within)
    if not n or width > high - low:
        return rows.withColumn(name, inside).drop("_stretch")
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(*keys, "_stretch").agg(F.max(state).alias("_top"))
    tops = materialize(tops.select(*keys, "_stretch", F.max("_top").over(earlier).alias("_earlier")), spark, "stretches")
    return rows.join(tops, [*keys, "_stretch"]).withColumn(name, F.greatest(inside, "_earlier")).drop("_stretch", "_earlier")
