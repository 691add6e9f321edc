import hashlib
import random
from collections import defaultdict

import pytest

from shoplayer.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth int"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def plain(rows, others=()):
    """The trie built in memory, subtrees summed one node after the other."""
    conversations = {c: [] for c in others}
    for conv_id, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    kids, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not kids[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            kids[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), kids[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()}


def rows_of(conversations):
    return [(c, k, "user" if k % 2 else "assistant", t, "x", 1) for c, turns in conversations.items() for k, t in enumerate(turns)]


def cases():
    rng = random.Random(1)
    growing = [f"turn {k}" for k in range(60)]
    return {
        "random": rows_of({c: [rng.choice("abc") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 7))] for c in rng.sample(range(200_000), 300)}),
        "one long conversation": rows_of({7: [f"turn {k}" for k in range(900)], 8: ["turn 0", "other"], 3: ["turn 0"]}),
        "saved after every turn": rows_of({k: growing[:k] for k in range(1, 60)}),
        "long branches off a long path": rows_of({k: growing[:k] + [f"{k} {j}" for j in range(70 - k)] for k in range(0, 60, 3)}),
        "copies": rows_of({k: ["same", "words"] for k in range(-3, 90)}),
        "odd rows": [(1, None, None, "first", "x", 1), (1, 2, "user", None, "x", 1), (1, 2, "user", None, "x", 1), (1, 2, "a", "tie", "x", 1), (2, 1, "", "first", "x", 1),
                     (None, 1, "user", "no id", "x", 1), (3, 1, "use", "rfirst", "x", 1), (4, 1, "user", "first", "x", 1), (5, 1, "user", "é\U0001f600" * 20_000, "x", 1)],
    }


@pytest.mark.parametrize("name, levels, ids", [(n, 256, 1 << 16) for n in cases()] + [("one long conversation", 8, 16), ("copies", 4, 16)])
def test_trie_matches_a_plain_one(spark, monkeypatch, name, levels, ids):
    monkeypatch.setattr(prefix_trie, "CHAIN_LEVELS", levels)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", levels)
    monkeypatch.setattr(prefix_trie, "END_IDS", ids)
    rows = cases()[name]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == COLUMNS
    found = [tuple(r) for r in found.collect()]
    assert set(found) == plain(rows) and len(found) == len(set(found))


def test_conversations_without_turns_belong_to_the_root(spark):
    rows = rows_of({1: ["a"], 2: ["a", "b"]})
    more = spark.createDataFrame([(0,), (2,), (9,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), more)
    assert {tuple(r) for r in found.collect()} == plain(rows, [0, 2, 9])


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
