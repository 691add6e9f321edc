import zlib
from collections import defaultdict

from corpus import SCHEMA, prose
from shoplayer.llm.sharding import latest_map, shard


def test_shards_hold_nearly_the_same_bytes_and_number_their_rows(spark, tmp_path):
    docs = spark.createDataFrame([(k, prose(k, 5 + k % 60), "en", "s", 0, "", 0, "") for k in range(6000)], SCHEMA)
    folder = str(tmp_path / "map")
    found = shard(docs, shards=7, slots=500, map_dir=folder).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    size, slots = defaultdict(int), defaultdict(list)
    for r in found:
        assert r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(7)) and max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    grown = shard(docs, shards=8, slots=500, map_dir=folder).collect()
    before = {r.doc_id: r.shard for r in found}
    moved = [r for r in grown if r.shard != before[r.doc_id]]
    assert {r.version for r in grown} == {2} and latest_map(spark, folder).count() == 500
    assert len(moved) < 0.2 * len(grown)
    assert sum(r.shard == 7 for r in moved) > 0.8 * len(moved)


def test_odd_rows(odd, none):
    found = shard(odd).collect()
    assert len(found) == odd.count()
    assert len({(r.shard, r.slot) for r in found}) == len(found)
    assert {r.size for r in found if r.doc_id == 0} == {1}
    assert shard(none).count() == 0


def test_copies_of_one_row_fill_all_shards(spark):
    docs = spark.createDataFrame([(1, "same text", "en", "s", 0, "", 0, "")] * 6000 + [(None, None, "en", "s", 0, "", 0, "")] * 3000, SCHEMA)
    found = shard(docs, shards=4).groupBy("shard").agg({"size": "sum", "slot": "max", "doc_id": "count"}).collect()
    sizes = [r["sum(size)"] for r in found]
    assert len(sizes) == 4 and max(sizes) < 1.05 * min(sizes)
