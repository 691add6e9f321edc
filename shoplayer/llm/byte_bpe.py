"""Byte-level BPE encoding by replaying the merges over many words at once.

Texts are cut into words by the vocabulary's split pattern.  The distinct words
of a batch form one row of symbols; an index lists, for each merge, where its
pair stands.  Merges are applied in rank order at just those places, and only
the pairs next to a merged symbol are looked up again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Texts that are encoded together.
PART_TEXTS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = [ranks.get(bytes([b])) for b in range(256)]
        self.split = regex.compile(pattern).findall
        #: For each symbol, what it merges into by the symbol after it; the last entry serves the -1 around words.
        self.merges: list[dict[int, int]] = [{} for _ in range(max(ranks.values()) + 2)]
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                if token[:k] in ranks and token[k:] in ranks:
                    self.merges[ranks[token[:k]]][ranks[token[k:]]] = rank
        self.known: dict[str, bytes] = {}

    def replay(self, words: Iterable[str]) -> None:
        """Encode distinct words together and remember each one's ids as packed 32-bit numbers."""
        words = list(words)
        symbols, starts, byte = [-1], [], self.bytes  # -1 stands around words
        for word in words:
            starts.append(len(symbols))
            symbols.extend([byte[b] for b in word.encode()])
            symbols.append(-1)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        merges = self.merges
        where: dict[int, list[int]] = {}
        for at, (left, right) in enumerate(zip(symbols, symbols[1:])):
            if (rank := merges[left].get(right)) is not None:
                where.setdefault(rank, []).append(at)
        ranks = list(where)
        heapify(ranks)
        while ranks:
            rank = heappop(ranks)
            places = where.pop(rank, None)
            if places is None:
                continue
            places.sort()
            for done, at in enumerate(places):
                then = after[at]
                if symbols[at] < 0 or merges[symbols[at]].get(symbols[then]) != rank:
                    continue  # one of the two has been merged meanwhile
                end, prior = after[then], before[at]
                symbols[at], symbols[then] = rank, -2
                after[at], before[end] = end, at
                lower = False
                if (new := merges[symbols[prior]].get(rank)) is not None:
                    if new in where:
                        where[new].append(prior)
                    else:
                        where[new] = [prior]
                        heappush(ranks, new)
                    lower = new < rank
                if (new := merges[rank].get(symbols[end])) is not None:
                    if new in where:
                        where[new].append(at)
                    else:
                        where[new] = [at]
                        heappush(ranks, new)
                    lower |= new < rank
                if lower:  # a merge of lower rank has come up and goes first
                    where.setdefault(rank, []).extend(places[done + 1:])
                    heappush(ranks, rank)
                    break
        flat = np.array(symbols, dtype="<i4")
        kept = flat >= 0
        packed = flat[kept].tobytes()
        bounds = (np.r_[0, np.cumsum(kept)] * 4)[[*starts, len(symbols)]].tolist()
        self.known.update(zip(words, [packed[a:b] for a, b in zip(bounds, bounds[1:])]))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text, in order."""
        cut = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.replay(set().union(*cut).difference(self.known))
        for words in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """All columns of ``docs`` and ``encoded``: ``n_tokens``, ``ids``, ``ids_sha256``, ``decoded_sha256``.

    ``ids`` are left out without ``keep_ids``.  The digests are of the ids as
    little-endian 32-bit numbers and of the bytes that the ids decode to.  Null
    texts count as empty and have no tokens; special tokens are ordinary text.
    An existing column ``encoded`` is replaced.
    """
    docs = docs.drop("encoded")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = ["n_tokens long", *["ids array<int>"] * keep_ids, "ids_sha256 string", "decoded_sha256 string"]
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"encoded struct<{', '.join(f.replace(' ', ':') for f in fields)}>").fields])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        sha = lambda parts: pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string())
        for batch in batches:
            for k in range(0, len(batch), PART_TEXTS):
                part = batch.slice(k, PART_TEXTS)
                ids = list(encoder.encode([x or "" for x in part.column(text_at).to_pylist()]))
                sizes = np.array([len(x) for x in ids])
                lists = [pa.ListArray.from_arrays(pa.array(np.r_[0, sizes.cumsum()], pa.int32()), pa.array(np.concatenate(ids).astype("i4")))] * keep_ids
                column = pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists, sha(ids), sha(map(encoder.decode, ids))], [f.split()[0] for f in fields])
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "encoded"])

    text_at = docs.columns.index("text")
    return docs.mapInArrow(encoded, schema)


def default_ranks() -> dict[bytes, int]:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, default_ranks(), keep_ids=False).select("doc_id", "encoded.*")
