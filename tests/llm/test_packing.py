import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus import SCHEMA, prose
from shoplayer.llm import packing
from shoplayer.llm.byte_bpe import read_ranks

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


def joined(pieces):
    """Each document's tokens from its pieces; checks that they follow each other."""
    documents = defaultdict(list)
    for r in pieces:
        documents[r.doc_id].append(r)
    out = {}
    for doc_id, parts in documents.items():
        parts.sort(key=lambda r: r.start)
        assert [r.start for r in parts] == np.r_[0, np.cumsum([r.length for r in parts])][:-1].tolist()
        assert {r.doc_tokens for r in parts} == {sum(r.length for r in parts)}
        out[doc_id] = np.frombuffer(b"".join(r.ids for r in parts), dtype="<u4").tolist()
    return out


def padding(pieces, longest=1024):
    """Tokens of padding, after a check that every sequence is gapless and within its window."""
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append(r)
    total = 0
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        used = sum(r.length for r in parts)
        assert [r.offset for r in parts] == np.r_[0, np.cumsum([r.length for r in parts])][:-1].tolist()
        assert {r.window for r in parts} == {used if used & (used - 1) == 0 else longest} and used <= longest
        assert len({r.step_group for r in parts}) == 1
        total += parts[0].window - used
    return total


def test_pieces_join_to_the_tokens_of_each_text(spark, odd, none, ranks, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 5000)
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = [r.text for r in odd.collect()] + ["a" * 5000, " " * 3000 + "x", "<|endoftext|> we'll see\r\n\r\n it's 12 345", "\u0000﻿", prose(5, 7000)]
    docs = spark.createDataFrame([(k, t, None, None, 0, "", 0, "") for k, t in enumerate(texts)], SCHEMA)
    pieces = packing.pack(docs.withColumn("ids", F.lit("own")).coalesce(2), ranks).collect()
    assert joined(pieces) == {k: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    assert padding(pieces) < 2 * 1024
    assert packing.pack(none, ranks).count() == 0


def test_repeated_rows_are_packed_each(spark, ranks):
    docs = spark.createDataFrame([(None, "one two three", None, None, 0, "", 0, "")] * 700, SCHEMA).coalesce(1)
    pieces = packing.pack(docs, ranks).collect()
    assert sum(r.length for r in pieces) == 700 * 4 and sum(r.start == 0 for r in pieces) == 700
    assert padding(pieces) < 1024


def test_gaps_are_filled_from_shorter_sizes():
    tiers = packing.Tiers()
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 1024, 4000)
    sequences = [x for k, n in enumerate(sizes) for x in tiers.add(packing.Piece(k, 0, np.full(n, k), n))]
    sequences += tiers.full()
    assert tiers.tokens == sum(len(x.ids) for xs in tiers.waiting.values() for x in xs) < 1024
    assert all(sum(len(x.ids) for x in parts) == window for window, parts in sequences)
    # At most one document is cut for each sequence.
    assert sum(len(parts) for _, parts in sequences) <= len(sizes) + len(sequences)


def test_step_groups_hold_nearly_equal_tokens():
    lengths = [1024] * 100 + [512] * 31 + [128] * 77
    groups = packing.step_groups(lengths, 8192)
    loads = np.bincount(groups, weights=lengths)
    assert len(loads) == round(sum(lengths) / 8192) and loads.max() - loads.min() <= 128


def test_short_texts_fill_short_windows():
    tiers = packing.Tiers()
    short = [x for k in range(640) for x in tiers.add(packing.Piece(k, 0, np.zeros(100), 100))] + list(tiers.full())
    assert {window for window, _ in short} == {128} and len(short) == 500
