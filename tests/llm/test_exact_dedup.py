import hashlib
import re

from pyspark.sql import functions as F

from shoplayer.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def check(rows, found):
    groups = {}
    for row in rows:
        groups.setdefault(plain(row[1]), []).append(row)
    order = lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    want = sorted(((r[0], min(g, key=order)[0], len(g)) for g in groups.values() for r in g), key=repr)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=repr) == want
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_odd_rows_group_as_in_a_plain_scan(odd):
    found = exact_duplicates(odd).collect()
    check([tuple(r) for r in odd.collect()], found)
    assert {r.digest for r in found if r.doc_id == 1} == {hashlib.sha256(b"").hexdigest()}


def test_clashing_digests_are_told_apart_by_their_text(odd):
    found = exact_duplicates(odd, digest=lambda text: (F.crc32(text) % 3).cast("string")).collect()
    check([tuple(r) for r in odd.collect()], found)


def test_one_document_of_each_text_remains(odd, none):
    left = drop_exact_duplicates(odd)
    assert left.columns == odd.columns
    texts = [plain(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({plain(r.text) for r in odd.collect()})
    assert drop_exact_duplicates(none).count() == exact_duplicates(none).count() == 0


def test_columns_that_look_like_row_keys_lose_no_document(spark):
    rows = [(k, text, 1, "x") for k, text in enumerate(["same", "same", "of its own"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, __row long, __maybe string")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and {tuple(r) for r in left.collect()} == {rows[0], rows[2]}
    clashing = docs.withColumnRenamed("__row", "__stored_row_position")
    assert {r.text for r in drop_exact_duplicates(clashing).collect()} == {"same", "of its own"}
