import random
import tracemalloc

from pyspark.sql import Window
from pyspark.sql import functions as F

from corpus import SCHEMA, prose
from shoplayer.llm.common import setting
from shoplayer.llm.toxicity import THRESHOLD, counted, drop_toxic, remainder, score_toxicity, train

INSULTS = [f"vile{k}" for k in "abcdefgh"]  # stand-ins for insults


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(1500):
        words, toxic = prose(k, rng.randrange(20, 300)).split(), k % 8 == 0
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((k, " ".join(words), "en", "s", 0, "", 0, ""))
        labels.append((k, 1, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels + [(5, 1, None), (None, 0, 1), (7, 1, 0)], "doc_id long, quality int, toxic int")
    model = train(docs, known, remainder("doc_id", 3) != 1)
    held_out = score_toxicity(docs, model).where(remainder("doc_id", 3) == 1).collect()
    wrong = sum((r.toxicity >= THRESHOLD) != (r.doc_id % 8 == 0) for r in held_out)
    assert wrong <= 0.02 * len(held_out)
    left = drop_toxic(docs, known)
    assert left.columns == docs.columns
    assert left.where(F.col("doc_id") % 8 != 0).count() > 0.98 * 1312


def test_every_labelled_document_counts(spark):
    order = F.row_number().over(Window.orderBy(F.xxhash64("doc_id")))
    docs = spark.range(6600).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    insult = F.when(order <= 6200, INSULTS[0]).otherwise(INSULTS[1])  # the second one is rare
    docs = docs.withColumn("text", F.concat_ws(" ", F.lit("some plain words"), F.when(F.col("toxic") == 1, insult), F.lit("and more of them")))
    model = train(docs.drop("toxic"), docs.drop("text"), F.lit(True))
    texts = spark.createDataFrame([(f"more words and {x} of them",) for x in INSULTS[:2] + ["plain"]], "text string")
    assert [r.toxicity >= THRESHOLD for r in score_toxicity(texts, model).collect()] == [True, True, False]


def test_many_features_reach_the_driver_packed(spark):
    """Whether or not the session sends data frames by Arrow."""
    words = F.expr("transform(sequence(0, 999), k -> hex(xxhash64(id, k)))")
    rows = spark.range(400).select((F.col("id") % 2).cast("int").alias("toxic"), F.concat_ws(" ", words).alias("text"))
    with setting(spark, "spark.sql.execution.arrow.pyspark.enabled", "false"):
        tracemalloc.start()
        model = counted(rows)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert (model.embedding[:, 0] != 0).sum() > 300_000
    assert peak < 4 * (model.embedding.nbytes + model.own.nbytes)


def test_odd_rows(spark, odd, none):
    labels = spark.createDataFrame([(3, 1, 1), (4, 0, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = train(odd, known, F.lit(True))
        found = score_toxicity(odd, model).collect()
        assert len(found) == odd.count() and all(0 <= r.toxicity <= 1 for r in found)
        assert drop_toxic(none, known).count() == 0
    assert drop_toxic(odd, labels.limit(0)).count() == odd.count()
