from corpus import SCHEMA, prose

import corpus_pipeline


def test_all_stages_take_effect_on_what_is_left(spark, tmp_path, odd):
    rows = [(100 + k, prose(k % 90, 150) + (" vile vile" if k % 10 == 0 else ""), "en", f"s{k % 4}", 0, "", 0, "") for k in range(400)]
    docs = odd.unionByName(spark.createDataFrame(rows, SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(100 + k, 1, int(k % 10 == 0)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    step, counts = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, step, str(tmp_path)).write.parquet(str(tmp_path / f"out{k}"))
        step = spark.read.parquet(str(tmp_path / f"out{k}"))
        counts.append(step.count())
        assert step.columns[:len(docs.columns)] == docs.columns
    assert docs.count() > counts[0] > counts[1] >= counts[2] and counts[3] == counts[4]
    assert not [r for r in step.collect() if "vile" in (r.text or "")]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == counts[4]
