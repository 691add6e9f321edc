"""Stored results: the word list, the dimension tables of the catalog, and joins with a hot device."""

from __future__ import annotations

import pytest
from shoplayer.sources.topics import write_day_partitioned


def test_archive_files_are_of_the_set_size_and_keep_every_line(spark, tmp_path):
    rows = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'day=20260302', concat('day=2026030', 3 + id % 2)) as bucket", "lpad(id, if(id = 7, 90000, 99), '0') as line")
    rows = rows.union(spark.createDataFrame([("error_bucket", "{bad"), ("error_bucket", "")], rows.schema))
    rows.write.parquet(f"{tmp_path}/rows")
    write_day_partitioned(spark.read.parquet(f"{tmp_path}/rows"), f"{tmp_path}/archive", file_bytes=100_000)
    back = spark.read.text(f"{tmp_path}/archive").selectExpr("bucket", "value")
    assert back.exceptAll(rows).isEmpty() and back.count() == rows.count()
    files = {}
    for file in tmp_path.glob("archive/bucket=*/*.txt"):
        files.setdefault(file.parent.name, []).append(file.stat().st_size)
    assert {name: len(sizes) for name, sizes in files.items()} == {
        "bucket=day%3D20260302": 10, "bucket=day%3D20260303": 10, "bucket=day%3D20260304": 11, "bucket=error_bucket": 1}
    sizes = sorted(sum(files.values(), []))
    assert sizes[1] > 75_000 and sizes[-2] < 125_000


@pytest.fixture
def small_partitions(spark):
    """Settings under which a few thousand rows make a skewed partition."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)
