"""Which devices and users are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplayer.session import materialize
from shoplayer.sources.changelog import nonempty


def sightings(records: DataFrame) -> DataFrame:
    """Distinct pairs of a device and a user, named ``mid:...`` and ``uid:...``; null where a record lacks one."""
    named = lambda kind: F.when(nonempty(F.col(kind)), F.concat(F.lit(f"{kind}:"), F.col(kind))).alias(kind)
    return records.select(named("mid"), named("uid")).distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id that it reaches over ``links`` (``a``, ``b``), for every id but the smallest ones.

    In each round an id's larger neighbours, then its smaller ones, are linked with the
    smallest id next to it, until only links with the smallest of all are left.
    Rounds grow with the logarithm of the number of ids.  A neighbourhood is
    never gathered: its smallest id is aggregated and joined back.
    """
    spark = links.sparkSession
    mark = lambda rows: tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    # The larger id comes first.
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), spark, "links")
    before, now = None, mark(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        top = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("top")), spark, "smallest-neighbours")
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(top, "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        links = materialize(larger.distinct(), spark, "links")
        top = materialize(links.groupBy("a").agg(F.min("b").alias("top")), spark, "smallest-neighbours")
        smaller = links.join(top, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).where("a != b")
        links = materialize(smaller.unionByName(top.select("a", F.col("top").alias("b"))).distinct(), spark, "links")
        before, now = now, mark(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("person_id"))


def persons(pairs: DataFrame) -> DataFrame:
    """Every device and user of ``pairs`` with its person and how many devices and users that person has."""
    pairs = materialize(pairs, pairs.sparkSession, "sightings")
    reached = smallest_linked(pairs.where("mid is not null and uid is not null").select(F.col("mid").alias("a"), F.col("uid").alias("b")))
    ids = pairs.select(F.explode(F.array("mid", "uid")).alias("id")).where("id is not null").distinct()
    owned = ids.join(reached, "id", "left").select(F.substring("id", 1, 3).alias("id_type"), F.expr("substring(id, 5)").alias("id"), F.coalesce("person_id", "id").alias("person_id"))
    owned = materialize(owned, pairs.sparkSession, "identities")
    sizes = owned.groupBy("person_id").agg(F.count_if(F.col("id_type") == "mid").alias("devices"), F.count_if(F.col("id_type") == "uid").alias("users"))
    return owned.join(materialize(sizes, pairs.sparkSession, "person-sizes"), "person_id").select("id_type", "id", "person_id", "devices", "users")
