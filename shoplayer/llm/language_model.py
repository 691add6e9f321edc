"""Text likelihood under a hidden Markov language model.

Latent states emit words.  Baum-Welch trains them: each chunk of texts adds up how
often it is expected to emit each of its words from each state, and the words,
split by hash into parts, are summed over all chunks.  Texts, counts and shares
travel in packed blocks, one for each chunk and part, always in the same order,
so words themselves are sent only once.  No task holds more words than a
chunk or a part has.  Scaled forward recursion then gives the exact likelihood
of whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.llm.common import large_rows, one_time_shuffles, stored
from shoplayer.llm.toxicity import remainder

#: The end of a text counts as a word; no other word has white space.
END = b"\n"
#: Texts whose words are looked up together have about so many tokens.
CHUNK_TOKENS = 1 << 23
#: Training reads texts in stretches of this many tokens.
STRETCH = 64
#: Most parts into which words are split; there are as many as the table has partitions otherwise.
MOST_PARTS = 4096
#: In place of a part: texts to score only, texts to learn from too, and what isn't about words.
SCORED, LEARNT, MOVES = -2, -1, -1
#: Each word is taken to have been seen so many times more, from any state.
PRIOR = 0.3


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


@dataclass
class States:
    """``start`` has a row for the start of a text and one for a later stretch; ``emit`` has a column for each symbol."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def expected_counts(states: States, classes: np.ndarray, sizes: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Expected starts, steps and emissions over stretches (rows of ``classes``, the first ``sizes`` of each).

    Emissions are as many as symbols times states, so they are held once.
    """
    n, width = classes.shape
    k = len(states.step)
    real = np.arange(width)[None, :] < sizes[:, None]
    seen = states.emit.T[classes]
    seen[~real] = 1.0
    ahead, scale = np.empty((width, n, k)), np.empty((width, n, 1))
    now = states.start[later] * seen[:, 0]
    for t in range(width):
        if t:
            now = (ahead[t - 1] @ states.step) * seen[:, t]
        scale[t] = now.sum(axis=1, keepdims=True)
        ahead[t] = now / scale[t]
    steps = np.zeros((k, k))
    behind = np.ones((n, k))
    both = ahead  # becomes the chance of each state, from the end
    for t in range(width - 1, 0, -1):
        reach = seen[:, t] * behind / scale[t]
        steps += (ahead[t - 1] * real[:, t, None]).T @ reach
        both[t] *= behind
        behind = reach @ states.step.T
    both[0] *= behind
    starts = np.stack([both[0][later == 0].sum(axis=0), both[0][later == 1].sum(axis=0)])
    both *= real.T[:, :, None]
    flat, moves = classes.T.ravel(), np.concatenate([starts.ravel(), (steps * states.step).ravel()])
    out = np.empty(len(moves) + states.emit.size)
    out[:len(moves)] = moves
    for s, emits in enumerate(out[len(moves):].reshape(k, -1)):
        emits[:] = np.bincount(flat, weights=both[:, :, s].ravel(), minlength=len(emits))
    return out


def log_likelihoods(states: States, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each class sequence, by forward recursion over all texts at once."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    flat = np.concatenate([texts[k] for k in order])
    first = np.r_[0, np.cumsum(sizes[order])[:-1]]
    alive = len(texts) - np.searchsorted(sizes[order][::-1], np.arange(sizes.max(initial=0)), side="right")
    emit, total = np.ascontiguousarray(states.emit.T), np.zeros(len(texts))
    now = None
    for t, n in enumerate(alive.tolist()):
        now = (states.start[:1] if now is None else now[:n] @ states.step) * emit[flat[first[:n] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def packed(values: np.ndarray) -> bytes:
    """Four bytes a number, all first bytes first, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view(kind).ravel()


def rounded(values: np.ndarray) -> np.ndarray:
    """Positive numbers to 16 binary digits, so that a quarter of their bytes is zero and takes no room when compressed."""
    return ((values.astype("<f4").view("<u4") + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view("<f4")


BLOCK = "chunk long, part int, data binary, n binary, doc_ids array<long>"


def coded(docs: DataFrame, learn: Column, parts: int) -> DataFrame:
    """Texts in chunks (``BLOCK``): a row for the texts of each kind, and one for the chunk's words of each part.

    Words are joined by spaces, with their counts ``n`` in the texts to learn from.
    Texts are the places of their words among all words of the chunk, by part, and
    ``n`` their lengths.
    """
    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, chunk = TaskContext.get().partitionId() << 32, 0
        places, counts, texts, size = {END: 0}, Counter(), [], 0

        def rows() -> Iterator[pd.DataFrame]:
            words = list(places)
            part = np.array([crc32(w) % parts for w in words])
            order = np.argsort(part, kind="stable")
            now = np.empty(len(words), dtype="<u4")
            now[order] = np.arange(len(words))
            for kind in (SCORED, LEARNT):
                some = [x for x in texts if x[1] == (kind == LEARNT)]
                if some:
                    yield pd.DataFrame({"chunk": first + chunk, "part": kind, "data": [packed(now[np.concatenate([x[0] for x in some])])],
                                        "n": [np.array([len(x[0]) for x in some], dtype="<u4").tobytes()], "doc_ids": [[x[2] for x in some]]})
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                yield pd.DataFrame({"chunk": first + chunk, "part": part[own[0]], "data": [b" ".join([words[k] for k in own])],
                                    "n": [np.array([counts[k] for k in own], dtype="<u4").tobytes()], "doc_ids": None})

        for frame in frames:
            for doc_id, own, text in zip(frame["doc_id"].astype("Int64"), frame["learn"], frame["text"]):
                at = [places.setdefault(w, len(places)) for w in tokens(text)] + [0]
                if own:
                    counts.update(at)
                texts.append((np.array(at, dtype="<u4"), bool(own), None if doc_id is pd.NA else int(doc_id)))
                size += len(at)
                if size >= CHUNK_TOKENS:
                    yield from rows()
                    chunk += 1
                    places, counts, texts, size = {END: 0}, Counter(), [], 0
        if texts:
            yield from rows()

    rows = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    return rows.mapInPandas(chunks, BLOCK)


def by(frames: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[int, Iterator]]:
    """Rows in groups of equal ``key``, one row at a time."""
    return groupby((row for frame in frames for row in frame.itertuples(index=False)), key=lambda row: getattr(row, key))


TOTALS = "part int, chunk long, data binary, n binary, sums array<double>"


@dataclass
class Model:
    """``totals`` has for each part how often each word was seen (``n``) and is expected from each state (``data``).

    A word's share of a state is its expected count with ``PRIOR`` times ``usual`` added,
    over all its occurrences.  ``weight`` turns a share into how much likelier the
    state emits the word than word counts alone do.  Unseen words have the mean
    share of all words.
    """

    totals: DataFrame
    tokens: int
    words: int
    usual: np.ndarray
    unseen: np.ndarray
    weight: np.ndarray

    @staticmethod
    def of(totals: DataFrame, k: int) -> "Model":
        """Needs one row of ``part_sums`` from each part."""
        found = [r.sums for r in totals.where("part >= 0").select("sums").collect()]
        n, words, over, after, *rest = np.sum(found, axis=0) if found else np.zeros(4 + 3 * k)
        used, shared, weighed = np.reshape(rest, (3, k))
        usual = used / used.sum() if used.sum() else np.full(k, 1 / k)
        unseen = (shared + PRIOR * usual * over) / words if words else usual
        return Model(totals, int(n), int(words), usual, unseen, (n + words + 1) / (weighed + PRIOR * usual * after + unseen))


def part_sums(n: np.ndarray, expected: np.ndarray) -> list[float]:
    """What ``Model.of`` needs of a part: sums over its seen words."""
    n, expected = n[n > 0].astype(float), expected[n > 0].astype(float)
    over = 1 / (n + PRIOR)
    after = (n + 1) * over
    return [n.sum(), len(n), over.sum(), after.sum(), *expected.sum(axis=0), *(over @ expected), *(after @ expected)]


def vocabulary(words: DataFrame, k: int) -> DataFrame:
    """Number the words of each part: the numbers of each chunk's words (``TOTALS``), and first totals with states by chance."""
    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in by(frames, "part"):
            known, counts = {}, np.zeros(1024, dtype=np.int64)
            for row in rows:
                ids = np.array([known.setdefault(w, len(known)) for w in row.data.split(b" ")], dtype="<u4")
                if len(known) > len(counts):
                    counts = np.r_[counts, np.zeros(len(known), dtype=np.int64)]
                counts[ids] += np.frombuffer(row.n, dtype="<u4")
                yield pd.DataFrame({"part": [part], "chunk": row.chunk, "data": [packed(ids)], "n": None, "sums": None})
            n = counts[:len(known)]
            mixed = np.array([crc32(w, 1) for w in known], dtype=np.uint64)[:, None] * np.arange(2654435761, 2654435761 + 2 * k, 2, dtype=np.uint64)
            chance = 0.5 + (mixed >> np.uint64(24)) % np.uint64(1000) / 1000
            expected = (n[:, None] * chance / chance.sum(axis=1, keepdims=True)).astype("<f4")
            yield pd.DataFrame({"part": [part], "chunk": -1, "data": [expected.tobytes()], "n": [n.astype("<i8").tobytes()], "sums": [part_sums(n, expected)]})

    return words.repartition("part").sortWithinPartitions("part", "chunk").mapInPandas(numbered, TOTALS)


def with_texts(model: Model, numbers: DataFrame, texts: DataFrame, k: int, counts: bool = False) -> DataFrame:
    """``BLOCK`` rows of each chunk together: its texts, then for each part its words' shares (``data``) and, if asked for, counts."""
    usual, unseen = model.usual, model.unseen

    def shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in by(frames, "part"):
            first = next(rows)  # the totals
            n = np.frombuffer(first.n, dtype="<i8")
            share = (np.frombuffer(first.data, dtype="<f4").reshape(-1, k) + PRIOR * usual) / (n[:, None] + PRIOR)
            share = rounded(np.where(n[:, None] > 0, share, unseen))
            for row in rows:
                ids = unpacked(row.data)
                yield pd.DataFrame({"chunk": [row.chunk], "part": part, "data": [packed(share[ids])], "n": [n[ids].tobytes() if counts else b""], "doc_ids": None})

    both = model.totals.where("part >= 0").unionByName(numbers).select("part", "chunk", "data", "n")
    words = both.repartition("part").sortWithinPartitions("part", "chunk").mapInPandas(shares, BLOCK)
    return words.unionByName(texts).repartition("chunk").sortWithinPartitions("chunk", "part")


def chunk_parts(rows: Iterator, weight: np.ndarray) -> tuple[list, np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """A chunk's text rows, its words' emissions (places x states) and counts, and each part with its number of words."""
    texts, shares, counts, sizes = [], [], [], []
    for row in rows:
        if row.part < 0:
            texts.append((row.doc_ids, np.split(unpacked(row.data), np.cumsum(np.frombuffer(row.n, dtype="<u4"))[:-1])))
        else:
            counts.append(np.frombuffer(row.n, dtype="<i8"))
            shares.append(unpacked(row.data, "<f4").reshape(-1, len(weight)))
            sizes.append((row.part, len(shares[-1])))
    return texts, np.concatenate(shares) * weight, np.concatenate(counts), sizes


def train_states(numbers: DataFrame, texts: DataFrame, totals: DataFrame, k: int, rounds: int) -> tuple[States, Model]:
    """Baum-Welch over all ``texts``; the states' emissions are in the second result."""
    model = Model.of(totals, k)
    start, step = np.full((2, k), 1 / k), np.full((k, k), 0.1 / k) + 0.9 * np.eye(k)
    even = lambda x: (x + 0.1) / (x + 0.1).sum(axis=1, keepdims=True)
    for _ in range(rounds):
        def counted(chunk: int, rows: Iterator, start=start, step=step, weight=model.weight) -> pd.DataFrame | None:
            found, emit, _, sizes = chunk_parts(rows, weight)
            if not found:
                return None
            states, sums = States(start, step, emit.T), 0
            pieces = ((x[j:j + STRETCH], j > 0) for x in found[0][1] for j in range(0, len(x), STRETCH))
            for some in batched(pieces, 4096):
                lengths = np.array([len(x) for x, _ in some])
                block = np.zeros((len(some), STRETCH), dtype=np.int64)
                block[np.arange(STRETCH) < lengths[:, None]] = np.concatenate([x for x, _ in some])
                sums += expected_counts(states, block, lengths, np.array([int(late) for _, late in some]))
            moves, emits = np.split(sums, [(2 + k) * k])
            ends = np.cumsum([size for _, size in sizes])[:-1]
            return pd.DataFrame({"part": [MOVES, *[part for part, _ in sizes]], "chunk": chunk, "kind": 1,
                                 "data": [moves.tobytes(), *[packed(rounded(x.copy())) for x in np.split(emits.reshape(k, -1).T, ends)]], "n": None})

        def gathered(frames: Iterator[pd.DataFrame], counted=counted) -> Iterator[pd.DataFrame]:
            for chunk, rows in by(frames, "chunk"):
                counts = counted(chunk, rows)  # all else that the chunk needs goes before the next one is read
                if counts is not None:
                    yield counts

        def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part, rows in by(frames, "part"):
                if part == MOVES:
                    yield pd.DataFrame({"part": [part], "chunk": -1, "data": None, "n": None, "sums": [sum(np.frombuffer(row.data) for row in rows)]})
                    continue
                seen = next(rows).n
                n = np.frombuffer(seen, dtype="<i8")
                total, ids = np.zeros((len(n), k)), None
                for row in rows:  # for each chunk the words' numbers, then their counts if it has texts to learn from
                    if row.kind == 0:
                        ids = unpacked(row.data)
                    else:
                        total[ids] += unpacked(row.data, "<f4").reshape(-1, k)
                yield pd.DataFrame({"part": [part], "chunk": -1, "data": [total.astype("<f4").tobytes()], "n": [seen], "sums": [part_sums(n, total)]})

        expected = with_texts(model, numbers, texts, k).mapInPandas(gathered, "part int, chunk long, kind int, data binary, n binary")
        known = model.totals.where("part >= 0").select("part", "chunk", F.lit(0).alias("kind"), F.lit(None).cast("binary").alias("data"), "n") \
            .unionByName(numbers.select("part", "chunk", F.lit(0).alias("kind"), "data", "n"))
        together = known.unionByName(expected).repartition("part").sortWithinPartitions("part", "chunk", "kind")
        totals = stored(together.mapInPandas(summed, TOTALS), "expected-counts")
        moves = totals.where(F.col("part") == MOVES).first()
        if moves is None:  # nothing to learn from
            break
        moves = np.reshape(moves.sums, (2 + k, k))
        start, step, model = even(moves[:2]), even(moves[2:]), Model.of(totals, k)
    return States(start, step, np.zeros((k, 0))), model


def score_texts(docs: DataFrame, learn: Column, n_states: int = 6, rounds: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from every document for which ``learn`` holds and scores all.
    ``score`` is the text's log10 probability, ``base_score`` that under word counts
    alone with one added to each.  Null and empty texts consist of their end
    only; repeated rows are learnt and scored each.
    """
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in by(frames, "chunk"):
            found, emit, n, _ = chunk_parts(rows, weight)
            alone = np.log10(n + 1) - np.log10(total)
            for doc_ids, places in found:
                lifted = log_likelihoods(States(start, step, emit.T), places)
                base = np.array([alone[x].sum() for x in places])
                yield pd.DataFrame({"doc_id": pd.array([None if x is None or x != x else int(x) for x in doc_ids], dtype="Int64"), "n_tokens": [len(x) for x in places],
                                    "n_known": [int((n[x] > 0).sum()) for x in places], "train_tokens": train_tokens, "base_score": base, "score": base + lifted})

    with one_time_shuffles(docs.sparkSession):
        rows = stored(coded(docs, learn, min(MOST_PARTS, max(8, docs.rdd.getNumPartitions()))), "coded-texts")
        texts = rows.where("part < 0")
        with large_rows(docs.sparkSession):
            numbered = stored(vocabulary(rows.where("part >= 0"), n_states), "vocabulary")
            numbers = numbered.where("chunk >= 0")
            states, model = train_states(numbers, texts.where(F.col("part") == LEARNT), numbered.where("chunk < 0"), n_states, rounds)
            start, step, weight, train_tokens, total = states.start, states.step, model.weight, model.tokens, model.tokens + model.words + 1
            scores = with_texts(model, numbers, texts, n_states, counts=True).mapInPandas(
                scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            return stored(scores, "scores")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, learnt from six sevenths of the corpus."""
    held_out = remainder("doc_id", 7) == 2
    scores = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
