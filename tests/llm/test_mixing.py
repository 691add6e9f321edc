from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus import SCHEMA, prose
from shoplayer.llm.common import with_own_places, with_row_key
from shoplayer.llm.mixing import labelled_quality, mix, mixed_documents


def targets(sizes, most=3):
    """Share by weight, cap, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, prose(k, 20 + k % 90), "en", None if k % 11 == 0 else "big" if k % 3 else f"s{k % 8}", 0, "", 0, "") for k in range(3000)]
    return spark.createDataFrame(rows + [(5000 + k, "only a few words", "en", f"tiny{k}", 0, "", 0, "") for k in range(4)], SCHEMA)


def test_sources_end_near_their_targets(docs):
    found = mix(docs).collect()
    sizes, source, taken = Counter(), {r.doc_id: r.source for r in docs.collect()}, Counter()
    for r in found:
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    want = targets(sizes)
    for r in found:
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.source_size == sizes[source[r.doc_id]]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 110 / 2 + 1


def test_whole_epochs_come_before_the_drawn_part(docs):
    by_source = defaultdict(set)
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in mix(docs).collect():
        by_source[source[r.doc_id]].add(r.epochs)
    assert all(max(e) - min(e) <= 1 for e in by_source.values())


def test_reruns_agree_and_quality_counts(spark, docs):
    again = docs.repartition(5)
    assert {(r.doc_id, r.taken) for r in mix(docs).collect()} == {(r.doc_id, r.taken) for r in mix(again).collect()}
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(3000)], "doc_id long, quality int, toxic int")
    found = [r for r in mix(docs, labelled_quality(labels)).collect() if r.doc_id < 3000 and r.target < r.source_size]
    good, poor = (sum(r.epochs for r in found if r.doc_id % 2 == k) for k in (1, 0))
    assert good > 1.3 * poor


def test_odd_rows(spark, odd, none):
    found = mix(odd).collect()
    assert len(found) == odd.count()
    assert all(r.taken == 0 for r in found if r.size == 0)
    labels = spark.createDataFrame([(3, 1, 0), (3, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    mixed = mixed_documents(odd, labels)
    assert mixed.columns == odd.columns
    assert mixed.count() == sum(r.epochs for r in mix(odd, labelled_quality(labels)).collect())
    assert mix(none).count() == mixed_documents(none, labels).count() == 0


def test_copies_of_one_row_are_drawn_one_by_one(spark, tmp_path):
    rows = [(1, "a a", "x")] * 3000 + [(k, "b b", "y") for k in range(2, 1002)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    draws = with_own_places(with_row_key(docs).withColumn("draw", F.xxhash64("doc_id", "text")), "draw")
    assert draws.select("draw").distinct().count() == 4000
    taken = mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert len(taken) == 2 and all(abs(r["taken"] - r["target"]) <= 1 for r in taken)
