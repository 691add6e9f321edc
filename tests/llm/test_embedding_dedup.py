import numpy as np
import pytest

from shoplayer.llm import embedding_dedup


def plain(rows):
    """Links and smallest identifier reachable, by comparing all pairs."""
    good = [k for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    vectors = {k: np.array(v, dtype="f8") / np.linalg.norm(np.array(v, dtype="f8")) for k, v in rows if k in good}
    links = {k: [j for j in good if j != k and len(vectors[j]) == len(vectors[k]) and vectors[j] @ vectors[k] >= 0.95] for k, _ in rows if k in good}
    top = {k: k for k, _ in rows}
    changed = True
    while changed:
        changed = False
        for k, others in links.items():
            for j in others:
                if top[j] < top[k]:
                    top[k], changed = top[j], True
    return {(k, len(links.get(k, [])), top[k], top[k] == k) for k, _ in rows}


@pytest.mark.parametrize("part", [8192, 40])
def test_groups_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", part)
    rng = np.random.default_rng(part)
    rows = []
    for size, spread in ((1, 0), (1, 0), (60, 0.03), (90, 0.035), (30, 0.0)):
        for _ in range(3 if size == 1 else 1):
            centre = rng.standard_normal(64) / 8
            rows += [(centre + spread * rng.standard_normal(64)).astype("f4").tolist() for _ in range(size)]
    rows += [rng.standard_normal(64).astype("f4").tolist() for _ in range(50)]
    rows += [None, [], [0.0] * 64, [1.0] * 63 + [None], [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0], [1.0, 2.01], [3.0]]
    rows = [(int(k), v) for k, v in zip(rng.permutation(len(rows)), rows)]
    table = spark.createDataFrame([(k, v, 1, "x") for k, v in rows], "vec_id long, embedding array<float>, label int, node string")
    assert {tuple(r) for r in embedding_dedup.similar_groups(table).collect()} == plain(rows)
    assert embedding_dedup.similar_groups(table.limit(0)).count() == 0
