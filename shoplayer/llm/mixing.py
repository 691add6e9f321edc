"""Mixing sources to target weights by weighted random sampling without replacement.

A source is read whole as often as its target allows; the rest of the target is
filled by a weighted draw.  Each document gets an exponential key divided by its
quality weight, keys are sorted within the source, and the running sum of sizes
says where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplayer.llm.common import ROW, stored, with_own_places, with_row_key

#: Documents in one step of the running sum, on average.
STEP_ROWS = 1000


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Share the total size by ``weight``; no source gets over ``max_epochs`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``, ``weight``).  What a
    full source cannot take goes to the others by weight.  The sources that
    fill up are those with the least size per weight.  In that order, the level
    that the rest would share once all earlier sources are full rises up to the
    last full source and falls after it.
    """
    room = F.col("source_size") * max_epochs
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_first())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    fair = (F.sum("source_size").over(every) - F.coalesce(F.sum(room).over(before), F.lit(0))) / \
        (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    level = F.max("fair").over(every)
    return sizes.withColumn("fair", fair).withColumn("target", F.least(room.cast("double"), level * F.col("weight"))).drop("fair")


def mix(docs: DataFrame, quality: DataFrame | None = None, max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """One row per document: ``ROW``, ``doc_id``, ``size``, ``source_size``, ``target``, ``epochs``, ``taken``.

    ``size`` counts words and ``taken`` is ``size`` times the ``epochs`` for which the
    mix reads the document; whole documents only, so a source ends within half
    a document of its target.  ``quality`` (``doc_id``, ``weight`` > 0) makes a document
    that much likelier in the part drawn; others weigh 1.  Null texts have no
    words, null sources form one source, ties in the keys go by row, and the
    draw depends only on identifier, text and ``seed``, and for repeated rows on
    their position, so that copies are drawn one by one.
    """
    rows = stored(with_row_key(docs).select(ROW, "doc_id", "source", word_count("text").alias("size"),
                                            F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")), "sizes")
    rows = with_own_places(rows, "draw")
    if quality is not None:
        rows = rows.join(quality.groupBy("doc_id").agg(F.avg("weight").alias("quality")), "doc_id", "left")
    else:
        rows = rows.withColumn("quality", F.lit(1.0))
    # A uniform number in (0, 1) from the hash; its exponential key, scaled by quality, put back into (0, 1).
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / F.coalesce("quality", F.lit(1.0))
    rows = stored(rows.select(ROW, "doc_id", "source", "size", (1 - F.exp(-key)).alias("key")), "mix")
    steps = max(1, rows.count() // STEP_ROWS)
    rows = rows.withColumn("step", F.floor(F.col("key") * steps))

    parts = stored(rows.groupBy("source", "step").agg(F.sum("size").alias("part")), "mix-steps")
    sizes = parts.groupBy("source").agg(F.sum("part").alias("source_size"))
    targets = stored(source_targets(cycling_weights(sizes), max_epochs), "mix-targets")
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
    parts = stored(parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
                   .select("p.source", "step", "before", "source_size", "target"), "mix-parts")

    within = Window.partitionBy("p.source", "p.step").orderBy("key", ROW).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.step") == F.col("p.step"))
    ahead = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    drawn = (F.col("size") > 0) & (ahead + F.col("size") / 2 <= F.col("target") - F.col("whole") * F.col("source_size"))
    return (rows.alias("r").join(parts.alias("p"), same).withColumn("whole", whole).withColumn("drawn", drawn)
            .withColumn("epochs", F.col("whole") + F.col("drawn").cast("long"))
            .select(ROW, "doc_id", "r.source", "size", "source_size", "target", "epochs", (F.col("size") * F.col("epochs")).alias("taken")))


def labelled_quality(labels: DataFrame) -> DataFrame:
    """Good documents twice as likely as unlabelled ones, poor ones half as likely."""
    return labels.where("doc_id is not null and quality is not null") \
        .select("doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is read, with its own columns."""
    keyed = with_row_key(docs)
    epochs = mix(keyed, labelled_quality(labels)).where("epochs > 0").select(ROW, F.col("epochs").alias("__epochs"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("__epochs").cast("int")))
    # Nearly every document has a row here, so the table is never worth broadcasting.
    return keyed.join(stored(epochs, "mix-epochs").hint("merge"), ROW).select(*[keyed[c] for c in docs.columns if c != ROW], repeats.alias("__epoch")).drop("__epoch")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document the training mix takes, from sources weighted 1, 2, 3, repeating."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    quality = labelled_quality(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return mix(docs, quality).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
