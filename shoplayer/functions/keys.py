"""Storage keys: hashed row keys and zero-padded shard numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def row_key(*fields: Column, sep: str = "_", hash_each: bool = False, hash_whole: bool = True) -> Column:
    """Fields joined by ``sep``; optionally the MD5 of each field, or of the joined whole."""
    parts = [F.md5(f.cast("string")) if hash_each else f.cast("string") for f in fields]
    joined = F.concat_ws(sep, *parts) if len(parts) > 1 else parts[0]
    return F.md5(joined) if hash_whole and not hash_each else joined


def shard(md5_hex: Column, buckets: int) -> Column:
    """Last three hex digits of the MD5 as a number, modulo ``buckets``, padded to four digits."""
    n = F.conv(F.substring(md5_hex, -3, 3), 16, 10).cast("int")
    return F.lpad(F.pmod(n, F.lit(buckets)).cast("string"), 4, "0")


def add_storage_keys(df: DataFrame, key: str, buckets: int = 128,
                     hot_keys: dict[str, str] | None = None) -> DataFrame:
    """Add ``row_key`` (MD5 hex of the key) and ``shard``; hot keys (matched lower-cased) take fixed shards.

    The hot-key table is the caller's parameter, so its size is known; it is
    broadcast.
    """
    keyed = df.withColumn("row_key", F.md5(F.col(key).cast("string")))
    keyed = keyed.withColumn("shard", shard(F.col("row_key"), buckets))
    if not hot_keys:
        return keyed
    spark = SparkSession.active()
    hot = spark.createDataFrame([(k.lower(), v) for k, v in hot_keys.items()], "_hot string, _fixed string")
    joined = keyed.join(F.broadcast(hot), F.lower(F.col(key)) == F.col("_hot"), "left")
    return joined.withColumn("shard", F.coalesce(F.col("_fixed"), F.col("shard"))).drop("_hot", "_fixed")
