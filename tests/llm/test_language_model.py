import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import SCHEMA
from shoplayer.llm.language_model import States, expected_counts, log_likelihoods, score_texts


def some_states(k=3, symbols=5, seed=1):
    rng = np.random.default_rng(seed)
    rows = lambda *shape: (x := rng.random(shape) + 0.05) / x.sum(axis=-1, keepdims=True)
    return States(rows(2, k), rows(k, k), rows(k, symbols))


def paths(states, seen, later=0):
    """Every path of states with its probability."""
    for path in itertools.product(range(len(states.step)), repeat=len(seen)):
        p = states.start[later][path[0]] * states.emit[path[0], seen[0]]
        for a, b, x in zip(path, path[1:], seen[1:]):
            p *= states.step[a, b] * states.emit[b, x]
        yield path, p


def test_likelihoods_sum_over_all_paths():
    states = some_states()
    texts = [np.array(x, dtype=np.uint8) for x in ([0], [1, 2, 3], [4, 4, 0, 1, 2], [2])]
    want = [math.log10(sum(p for _, p in paths(states, t))) for t in texts]
    assert log_likelihoods(states, texts) == pytest.approx(want)


def test_expected_counts_weigh_all_paths():
    states, texts = some_states(), [([0, 3, 1, 1], 0), ([2, 4], 1), ([1], 0)]
    start, step, emit = np.zeros((2, 3)), np.zeros((3, 3)), np.zeros((3, 5))
    for seen, later in texts:
        total = sum(p for _, p in paths(states, seen, later))
        for path, p in paths(states, seen, later):
            start[later, path[0]] += p / total
            for a, b in zip(path, path[1:]):
                step[a, b] += p / total
            for a, x in zip(path, seen):
                emit[a, x] += p / total
    rows = np.array([s + [0] * (4 - len(s)) for s, _ in texts], dtype=np.uint8)
    found = expected_counts(states, rows, np.array([len(s) for s, _ in texts]), np.array([l for _, l in texts]))
    assert found == pytest.approx(np.concatenate([start.ravel(), step.ravel(), emit.ravel()]))


def test_expected_counts_of_many_words_are_held_once():
    states, texts = some_states(k=6, symbols=500_000), np.arange(640).reshape(10, 64)
    tracemalloc.start()
    expected_counts(states, texts, np.full(10, 64), np.zeros(10, dtype=np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * states.emit.nbytes


def base(rows, learn):
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(x for k, t in rows if learn(k) for x in tokens(t))
    n, v = sum(counts.values()), len(counts)
    return [(k, len(x := tokens(t)), sum(counts[w] > 0 for w in x), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in x)) for k, t in rows]


def test_word_counts_match_a_plain_count(odd, none):
    found = score_texts(odd, F.coalesce(F.col("doc_id") % 3 != 1, F.lit(True)))
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
    want = order(base([(r.doc_id, r.text) for r in odd.collect()], lambda k: k is None or k % 3 != 1))
    for a, b in zip(order([tuple(r)[:5] for r in found.collect()]), want, strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    assert score_texts(none, F.lit(True)).count() == 0
    alone = score_texts(odd, F.lit(False)).collect()
    assert all(r.base_score == 0 and r.n_known == 0 for r in alone)


def test_held_out_texts_are_likelier_than_under_word_counts(spark):
    rng = random.Random(3)
    tongues = [[f"{a}{k}" for k in range(300)] for a in "xyz"]
    rows = [(k, " ".join(rng.choice(tongues[k % 3]) for _ in range(120)), "", "", 0, "", 0, "") for k in range(600)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 0, rounds=12).where("doc_id % 5 = 0").collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found) + 0.1 * sum(r.n_tokens for r in found)


def test_states_tell_words_apart_in_a_large_vocabulary(spark):
    """The gain doesn't shrink when each language has thousands of words."""
    rng = random.Random(4)
    tongues = [[f"{a}{k}" for k in range(4000)] for a in "xyz"]
    rows = [(k, " ".join(rng.choice(tongues[k % 3]) for _ in range(200)), "", "", 0, "", 0, "") for k in range(900)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 0, rounds=8).where("doc_id % 5 = 0").collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found) + 0.2 * sum(r.n_tokens for r in found)
