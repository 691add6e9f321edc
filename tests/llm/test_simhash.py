import random
import re

import numpy as np
import pytest
import xxhash

from corpus import SCHEMA, prose
from shoplayer.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest identifier reachable, by comparing all pairs."""
    top = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and top[b] < top[a]:
                    top[a], changed = top[b], True
    return top


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_slices_find_the_same_pairs_as_counting_bits(radius):
    rng = random.Random(radius)
    prints, groups = [], []
    for group, size in enumerate([1, 2, 40, 3, 1, 130, 9]):
        centre = rng.getrandbits(64)
        for _ in range(size):
            flips = sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4, 30])))
            prints.append(centre ^ flips)
            groups.append(group)
    found = [(int(x), int(y)) for a, b in simhash.near_pairs(np.array(prints, dtype="<u8"), np.array(groups), radius) for x, y in zip(a, b)]
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
            if groups[i] == groups[j] and (prints[i] ^ prints[j]).bit_count() <= radius}
    assert len(found) == len(set(found)) and set(found) == want


@pytest.mark.parametrize("part", [1024, 8])
def test_groups_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART_ROWS", part)
    rows = []
    for k in range(60):
        words = prose(k // 6, 300).split()
        words[k % 6 * 40] = "changed"
        rows.append((k, " ".join(words), "en", "s", 0, "", 0, ""))
    found = {r.doc_id: r for r in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {k: plain_fingerprint(r[1]) for k, r in enumerate(rows)}
    assert {k: r.fingerprint & (1 << 64) - 1 for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == components(prints)


def test_odd_rows(odd, none):
    found = simhash.simhash_groups(odd).collect()
    assert len(found) == odd.count()
    assert {r.component_id for r in found if r.fingerprint == 0} == {0}
    left = simhash.drop_near_duplicates(odd)
    assert left.columns == odd.columns and left.count() == sum(r.kept for r in found)
    assert {r.component_id for r in found if r.kept} == {r.component_id for r in found}
    assert simhash.simhash_groups(none).count() == 0
