"""Packing tokenized documents into training sequences of several lengths.

Documents are cut into full windows, and what is left of each goes to the
shortest context size that holds it.  Every size is packed, longest first; gaps
are filled from the shorter sizes.  Sequences are then dealt to step groups of
nearly the same number of tokens and the same mix of lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.llm.byte_bpe import SPLIT, read_ranks

#: Context sizes, longest first.
WINDOWS = (1024, 512, 256, 128)
#: Tokens that are packed together; what fills no window waits for the next ones.
BLOCK_TOKENS = 1 << 20
#: Tokens of one training step.
STEP_TOKENS = 1 << 16
#: Closes every document.
END = 0

COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_group long"


@dataclass
class Piece:
    """Tokens of one document from ``start`` on; the document has ``whole`` tokens."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    whole: int

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        return Piece(self.doc_id, self.start, self.ids[:size], self.whole), Piece(self.doc_id, self.start + size, self.ids[size:], self.whole)


class Tiers:
    """Pieces that wait to be packed, by the shortest window that holds them."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS):
        self.windows = windows
        self.waiting: dict[int, list[Piece]] = {w: [] for w in windows}
        self.tokens = 0

    def add(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        """Give back full windows of a long piece; the rest waits."""
        longest = self.windows[0]
        while len(piece.ids) >= longest:
            full, piece = piece.cut(longest)
            yield longest, [full]
        if len(piece.ids):
            self.tokens += len(piece.ids)
            self.waiting[min(w for w in self.windows if w >= len(piece.ids))].append(piece)

    def take(self, room: int) -> Piece:
        """The next piece for a gap: a whole one of the longest size that surely fits, or else the start of one."""
        fitting = [w for w in self.windows if w <= room and self.waiting[w]]
        piece = self.waiting[fitting[0] if fitting else min(w for w in self.windows if self.waiting[w])].pop()
        self.tokens -= len(piece.ids)
        if len(piece.ids) > room:
            piece, rest = piece.cut(room)
            list(self.add(rest))
        return piece

    def full(self) -> Iterator[tuple[int, list[Piece]]]:
        """Sequences without padding, until the waiting tokens fill none."""
        for window in self.windows:
            while self.waiting[window] and self.tokens >= window:
                first = self.waiting[window].pop()
                self.tokens -= len(first.ids)
                parts, room = [first], window - len(first.ids)
                while room:
                    parts.append(self.take(room))
                    room -= len(parts[-1].ids)
                yield window, parts

    def rest(self) -> Iterator[tuple[int, list[Piece]]]:
        """What is left, less than the longest window, as one sequence; a power of two needs no padding."""
        parts, size = [x for w in self.windows for x in self.waiting[w]], self.tokens
        if parts:
            yield size if size & (size - 1) == 0 else self.windows[0], parts


def step_groups(lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence: longest first, each to the group with the fewest tokens."""
    loads = [(0, g) for g in range(max(1, round(sum(lengths) / step_tokens)))]
    heapify(loads)
    groups = [0] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        load, groups[k] = loads[0]
        heapreplace(loads, (load + lengths[k], groups[k]))
    return groups


def pack(docs: DataFrame, ranks: dict[bytes, int], windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers,
    ``start`` counts the document's tokens before it, ``offset`` those before it in
    the sequence, and ``window`` is the sequence's length with padding.  Sequences
    of one ``step_group`` belong to one training step.  Only the last sequence of a
    task is ever padded.

    ``ranks`` is a byte-level BPE vocabulary; special tokens are ordinary text.  Every
    document ends with ``END``, so null and empty texts have that token alone.
    Repeated rows are packed each; texts of any length are cut.  ``windows`` are
    powers of two, longest first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kinds = [(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]]) for c in COLUMNS.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        tiers, ready, size = Tiers(windows), [], 0
        sequence = group = TaskContext.get().partitionId() << 33

        def rows() -> pa.RecordBatch:
            nonlocal sequence, group
            groups = step_groups([sum(len(x.ids) for x in parts) for _, parts in ready])
            out = []
            for (window, parts), own in zip(ready, groups):
                offset = 0
                for x in parts:
                    out.append((x.doc_id, x.start, len(x.ids), x.ids.tobytes(), x.whole, sequence, offset, window, group + own))
                    offset += len(x.ids)
                sequence += 1
            group += max(groups) + 1
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*out), kinds)], [name for name, _ in kinds])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END], dtype="<u4")
                ready += tiers.add(Piece(doc_id.as_py(), 0, ids, len(ids)))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    ready += tiers.full()
                    size = 0
                    yield rows()
        ready += [*tiers.full(), *tiers.rest()]
        if ready:
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(packed, COLUMNS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of the corpus stands in sequences of at most 1,024 tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group")
