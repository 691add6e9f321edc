"""SimHash near-duplicate search by bit-sliced comparison.

Fingerprints that may be near meet in buckets.  In a bucket their bits lie in
vertical planes, so that one bitwise step compares many pairs at once;
carry-save counters add up the differing bits, and blocks of pairs that have
all gone beyond the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.llm.common import ROW, connected_groups, stored, whole_groups, with_row_key, without_rows

BITS = 64
#: Fingerprints of one bucket that meet in one task; larger buckets are cut into pairs of such parts.
PART_ROWS = 1024


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    Words are split at ASCII white space, A-Z is lower-cased, shingles repeat
    as often as they occur, and a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one group that differ in at most ``radius`` bits.

    ``groups`` is sorted.  Row ``p`` meets row ``p + shift`` for every shift, eight pairs to a byte.
    """
    start = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.repeat(np.diff(np.r_[start, len(groups)]), np.diff(np.r_[start, len(groups)]))
    counter_bits = radius.bit_length()
    spare = (1 << counter_bits) - 1 - radius
    shift = 1
    while (kept := np.flatnonzero(sizes > shift)).size:
        bits = np.unpackbits(prints[kept].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
        planes = [np.packbits(bits[:, r:], axis=1) for r in range(min(8, len(kept)))]
        own = groups[kept]
        for shift in range(shift, min(2 * shift, int(sizes.max()))):
            skip, r = divmod(shift, 8)
            over = ~np.packbits(own[:-shift] == own[shift:])
            lanes = np.flatnonzero(over != 255)
            over = over[lanes]
            counters = [np.full(len(lanes), 255 if spare >> k & 1 else 0, dtype=np.uint8) for k in range(counter_bits)]
            for bit in range(BITS):
                if bit % 8 == 0 and bit:
                    live = over != 255
                    lanes, over, counters = lanes[live], over[live], [c[live] for c in counters]
                    if not len(lanes):
                        break
                carry = planes[0][bit, lanes] ^ planes[r][bit, lanes + skip]
                for k, counter in enumerate(counters):
                    counters[k], carry = counter ^ carry, counter & carry
                over = over | carry
            if len(lanes):
                at, lane = np.nonzero(np.unpackbits(~over).reshape(-1, 8))
                first = lanes[at] * 8 + lane
                if len(first):
                    yield kept[first], kept[first + shift]
        shift += 1


def spanning(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[list[int], list[int]]:
    """Fewer than ``count`` of the links that join the same positions as all ``pairs`` do."""
    top = np.arange(count)
    left, right = [], []

    def root(x: int) -> int:
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    for a, b in pairs:
        while not np.array_equal(top, top[top]):
            top = top[top]
        new = top[a] != top[b]
        for x, y in zip(a[new].tolist(), b[new].tolist()):
            rx, ry = root(x), root(y)
            if rx != ry:
                top[max(rx, ry)] = min(rx, ry)
                left.append(x)
                right.append(y)
    return left, right


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    The bits are cut into ``radius + 2`` bands.  Near fingerprints agree on two
    bands at least, so they meet in the bucket of those two.
    """
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]
    bands = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(bands, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    rows = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("band", "mask")) \
        .select("fingerprint", "band", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    large = stored(rows.groupBy("band", "key").count().where(F.col("count") > PART_ROWS)
                   .select("band", "key", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")), "large-buckets")
    # Part k of a bucket meets every other part; two parts together also compare within themselves.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") > 1, F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != F.col("part"))) \
        .otherwise(F.array(F.lit(0)))
    tiles = (rows.join(large, ["band", "key"], "left").withColumn("part", F.coalesce(part, F.lit(0)))
             .withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0)))))
             .select("fingerprint", F.xxhash64("band", "key", F.least("part", "other"), F.greatest("part", "other")).alias("tile")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "tile"):
            values = frame["fingerprint"].to_numpy()
            left, right = spanning(len(values), near_pairs(values.view("<u8"), frame["tile"].to_numpy(), radius))
            yield pd.DataFrame({"a": values[left], "b": values[right]})

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``ROW``, ``doc_id``, ``fingerprint`` (signed), ``component_id``, ``kept``.

    Documents link when their fingerprints differ in at most ``radius`` bits, and
    groups follow links.  ``component_id`` is the group's smallest identifier; the
    document that has it is kept (of repeated rows the first).  Null and empty
    texts have fingerprint 0 and link like others.
    """
    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, width) for x in texts], dtype="int64")

    rows = stored(with_row_key(docs).select(ROW, "doc_id", prints_of("text").alias("fingerprint")), "simhash")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW)
    prints = stored(rows.groupBy("fingerprint").agg(F.min(place).alias("first")), "fingerprints")
    hubs = connected_groups(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    prints = stored(prints.join(hubs, "fingerprint", "left").withColumn("hub", F.coalesce("hub", "fingerprint")), "fingerprint-hubs")
    firsts = stored(prints.groupBy("hub").agg(F.min("first").alias("first")), "near-groups")
    groups = stored(prints.select("fingerprint", "hub").join(firsts, "hub").drop("hub"), "near-groups")
    return rows.join(groups, "fingerprint").select(
        ROW, "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """The documents with one of each near-duplicate group, with their own columns."""
    keyed = with_row_key(docs)
    return without_rows(keyed, stored(simhash_groups(keyed, width, radius).where("not kept"), "dropped"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three-word shingles."""
    found = simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")
