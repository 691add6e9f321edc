"""Day spines: every day of a range, to find days that have no data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def day_spine(spark: SparkSession, start: int, end: int) -> DataFrame:
    """One ``yyyyMMdd`` integer per day from ``start`` to ``end``, both included."""
    s = F.to_date(F.lit(str(start)), "yyyyMMdd")
    e = F.to_date(F.lit(str(end)), "yyyyMMdd")
    days = spark.range(1).select(F.explode(F.sequence(s, e)).alias("d"))
    return days.select(F.date_format("d", "yyyyMMdd").cast("int").alias("day"))


def missing_days(spine: DataFrame, present: DataFrame) -> DataFrame:
    """Days of the spine without a row in ``present`` (a one-column ``day`` frame)."""
    return spine.join(present.select("day").distinct(), "day", "left_anti")
