"""Toxicity scores from a small convolutional text classifier.

Words are embedded through hashed features (the word and its beginning), filters
of several widths slide over the text, and each filter's maximum goes into a
logistic output.  Every labelled document takes part in three passes: features are
counted, tasks train on their own documents and their changes are averaged, and
scores are shifted so that one threshold fits every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplayer.llm.common import one_time_shuffles

#: Feature hashes have this many bits, which bounds the model's size whatever the corpus.
HASH_BITS = 20
WIDTHS = (1, 2, 3)
FILTERS = 4  # of each width
SIZE = 6  # of an embedding
THRESHOLD = 0.7
BLANK = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Common words that tell a text's language; anything else counts as the first.
LANGUAGES = ("the and of to is", "le la les des et une est", "der die das und ist von", "el los las que y del su")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode().translate(BLANK).split()


def features(words: list[bytes]) -> np.ndarray:
    """Two hashes a word: of the word, and of its first four bytes."""
    out = np.empty((len(words), 2), dtype=np.uint32)
    out[:, 0] = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    out[:, 1] = np.fromiter((crc32(w[:4], 1) for w in words), dtype=np.uint32, count=len(words))
    return out >> (32 - HASH_BITS)


LANGUAGE_OF = np.full(1 << HASH_BITS, len(LANGUAGES), dtype=np.uint8)
for _k, _common in enumerate(LANGUAGES):
    LANGUAGE_OF[features([w.encode() for w in _common.split()])[:, 0]] = _k


def language(hashes: np.ndarray) -> int:
    """The language that most of the common words belong to, seen from the text alone."""
    return int(np.bincount(LANGUAGE_OF[hashes[:, 0]], minlength=len(LANGUAGES))[:len(LANGUAGES)].argmax())


#: For each position of each filter: its filter, and how far it lies from the filter's start.
OWNER = np.concatenate([np.tile(np.arange(FILTERS), w) + k * FILTERS for k, w in enumerate(WIDTHS)])
OFFSET = np.concatenate([np.repeat(np.arange(w), FILTERS) for w in WIDTHS])


@dataclass
class Model:
    """``embedding`` has a row for each feature hash; ``own`` is what a document of each class adds to its features' first number.

    Leaving out ``own`` scores a labelled document as if its label had not been counted.
    """

    embedding: np.ndarray
    own: np.ndarray
    filters: np.ndarray  # embedding size x (positions of all filters)
    bias: np.ndarray
    out: np.ndarray
    base: np.ndarray
    thresholds: np.ndarray
    toxic_share: float

    def pooled(self, hashes: np.ndarray, toxic: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's maximum over the text, where it lies, and the embedded words with room for the widest filter."""
        size = len(hashes) + 1
        words = np.zeros((size + max(WIDTHS) - 1, SIZE), dtype=np.float32)
        words[:len(hashes)] = self.embedding[hashes[:, 0]] + self.embedding[hashes[:, 1]]
        if toxic is not None:
            words[:len(hashes), 0] -= self.own[toxic][hashes].sum(axis=1)
        moved = words @ self.filters
        tops, places, column = [], [], 0
        for width in WIDTHS:
            total = sum(moved[k:k + size, column + k * FILTERS:column + (k + 1) * FILTERS] for k in range(width))
            where = total.argmax(axis=0)
            tops.append(total[where, np.arange(FILTERS)])
            places.append(where)
            column += width * FILTERS
        return np.concatenate(tops) + self.bias, np.concatenate(places), words

    def logit(self, hashes: np.ndarray, toxic: int | None = None) -> float:
        return float(np.maximum(self.pooled(hashes, toxic)[0], 0) @ self.out + self.base[0])

    def score(self, text: str | None) -> float:
        """From 0 to 1."""
        hashes = features(words_of(text))
        raw = self.logit(hashes) - self.thresholds[language(hashes)] + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-np.clip(raw, -50, 50))))

    def dense(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.out, self.base]


def first_model(total: np.ndarray, hits: np.ndarray, documents: int, toxic: int, seed: int = 5) -> Model:
    """Embeddings start from how often toxic texts have a feature (``hits`` of ``total`` documents)."""
    rng = np.random.default_rng(seed)
    share = min(max(toxic / max(documents, 1), 0.001), 0.999)

    def odds(total: np.ndarray, hits: np.ndarray) -> np.ndarray:
        known = np.log((hits + 4 * share) / (total - hits + 4 * (1 - share)) * (1 - share) / share)
        return np.where(total > 0, known, 0).astype(np.float32)

    embedding = rng.normal(0, 0.05, (len(total), SIZE)).astype(np.float32) * (total > 1)[:, None]
    embedding[:, 0] = odds(total, hits)
    own = np.stack([embedding[:, 0] - odds(np.maximum(total - 1, 0), np.clip(hits - y, 0, np.maximum(total - 1, 0))) for y in (0, 1)])
    filters = rng.normal(0, 0.2, (SIZE, len(OWNER)))
    filters[0, :FILTERS] = 1.0
    n = len(WIDTHS) * FILTERS
    return Model(embedding, own, filters.astype(np.float32), np.zeros(n), np.full(n, 0.1), np.array([-2.0]), np.full(len(LANGUAGES), 1e9), share)


def descend(model: Model, texts: list[np.ndarray], toxic: np.ndarray, speed: list[np.ndarray], epochs: int, rate: float = 0.05) -> None:
    """Gradient steps over small batches, in place; both classes weigh the same.  ``speed`` holds the squared steps so far."""
    rng = np.random.default_rng(len(texts))
    weight = 0.5 / np.where(toxic == 1, model.toxic_share, 1 - model.toxic_share)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            steps, touched, moves = [np.zeros(x.shape) for x in model.dense()], [], []
            for k in batch:
                tops, places, words = model.pooled(texts[k], toxic[k])
                active = np.maximum(tops, 0)
                error = weight[k] * (1 / (1 + np.exp(-np.clip(active @ model.out + model.base[0], -50, 50))) - toxic[k])
                back = error * model.out * (tops > 0)
                at, each = places[OWNER] + OFFSET, back[OWNER]
                for step, x in zip(steps, (words[at].T * each, back, error * active, error)):
                    step += x
                real = (at < len(texts[k])) & (each != 0)
                touched.append(texts[k][at[real]].ravel())
                moves.append(np.repeat((model.filters * each).T[real], 2, axis=0))
            for x, g, s in zip(model.dense(), steps, speed[1:]):
                g = g / len(batch)
                s += g * g
                x -= (rate * g / np.sqrt(s)).astype(x.dtype)
            at, place = np.unique(np.concatenate(touched), return_inverse=True)
            g = np.zeros((len(at), SIZE))
            np.add.at(g, place, np.concatenate(moves) / len(batch))
            speed[0][at] += g * g
            model.embedding[at] -= rate * g / np.sqrt(speed[0][at])


def best_cut(raw: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The value that separates the classes with the fewest errors, in the middle of its gap; ``raw`` ascends, with counts of each class."""
    errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum(clean[::-1])[::-1], 0]
    best = np.flatnonzero(errors == errors.min())
    ends = np.r_[raw[0] - 1, raw, raw[-1] + 1]
    gaps = ends[best + 1] - ends[best]
    k = best[gaps.argmax()]
    return float((ends[k] + ends[k + 1]) / 2)


def train(docs: DataFrame, labels: DataFrame, learn: Column, epochs: int = 2) -> Model:
    """Fit the classifier on all labelled documents for which ``learn`` holds.

    An identifier that is labelled or stored more than once counts once; null
    identifiers and labels are left out.  Without both classes the model calls
    nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(learn).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = docs.select("doc_id", "text").join(known, "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text")) \
        .sortWithinPartitions("doc_id").select("toxic", "text")
    with one_time_shuffles(docs.sparkSession):
        model = counted(rows)
        if model.toxic_share:
            averaged(rows, model, epochs)
            set_thresholds(rows, model)
    return model


def fetched(table: DataFrame) -> Iterator[list[np.ndarray]]:
    """The columns of a table of numbers without nulls, some thousand rows at a time.

    Each column travels as one value, as a row object for each of a million features would fill the driver.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({name: [frame[name].to_numpy().tobytes()] for name in frame})

    kinds = [{"int": "<i4", "bigint": "<i8", "double": "<f8"}[kind] for _, kind in table.dtypes]
    for row in table.mapInPandas(pack, ", ".join(f"{name} binary" for name in table.columns)).collect():
        yield [np.frombuffer(data, dtype=kind) for data, kind in zip(row, kinds)]


def counted(rows: DataFrame) -> Model:
    """The model that training starts from; its ``toxic_share`` is 0 if a class is missing."""
    slots = 1 << HASH_BITS

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, slots + 1), dtype=np.int64)  # the last place counts documents
        for frame in frames:
            for toxic, text in zip(frame["toxic"], frame["text"]):
                found[int(toxic > 0), np.append(np.unique(features(words_of(text))), slots)] += 1
        at = np.flatnonzero(found.any(axis=0))
        yield pd.DataFrame({"feature": at, "clean": found[0, at], "toxic": found[1, at]})

    sums = rows.mapInPandas(count, "feature int, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = np.zeros((2, slots + 1), dtype=np.int64)
    for feature, *numbers in fetched(sums):
        found[:, feature] = numbers
    clean, toxic = found[:, -1].tolist()
    model = first_model(found[:, :-1].sum(axis=0), found[1, :-1], clean + toxic, toxic)
    if not clean or not toxic:
        model.toxic_share = 0.0
    return model


def averaged(rows: DataFrame, model: Model, epochs: int) -> None:
    """Train in every task on its own documents, and move each row of parameters by the mean change of the tasks that changed it."""
    shared, slots, names = rows.sparkSession.sparkContext.broadcast(model), len(model.embedding), [f"m{k}" for k in range(SIZE)]

    def flat(dense: list[np.ndarray]) -> np.ndarray:
        """All other parameters as rows of the embedding's size."""
        line = np.concatenate([x.ravel() for x in dense]).astype(float)
        return np.append(line, np.zeros(-len(line) % SIZE)).reshape(-1, SIZE)

    def trained(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = shared.value
        own = replace(start, embedding=start.embedding.copy(), **{k: getattr(start, k).copy() for k in ("filters", "bias", "out", "base")})
        speed = [np.full(x.shape, 1e-2, dtype=np.float32) for x in (own.embedding, *own.dense())]
        seen = False
        for frame in frames:
            for first in range(0, len(frame), 2048):
                some = frame.iloc[first:first + 2048]
                descend(own, [features(words_of(x)) for x in some["text"]], (some["toxic"] > 0).to_numpy(dtype=np.int64), speed, epochs)
                seen = True
        if seen:
            at = np.flatnonzero((own.embedding != start.embedding).any(axis=1))
            dense = flat(own.dense()) - flat(start.dense())
            moved = np.concatenate([own.embedding[at] - start.embedding[at], dense])
            yield pd.DataFrame(moved, columns=names).assign(place=np.concatenate([at, slots + np.arange(len(dense))]))

    changes = rows.mapInPandas(trained, ", ".join(f"{x} double" for x in names) + ", place int")
    dense = np.zeros_like(flat(model.dense()))
    for place, *moved in fetched(changes.groupBy("place").agg(*[F.avg(x).alias(x) for x in names])):
        embedded, moved = place < slots, np.stack(moved, axis=1)
        model.embedding[place[embedded]] += moved[embedded].astype(np.float32)
        dense[place[~embedded] - slots] = moved[~embedded]
    shared.destroy()
    line, used = dense.ravel(), 0
    for x in model.dense():
        x += line[used:used + x.size].reshape(x.shape).astype(x.dtype)
        used += x.size


def set_thresholds(rows: DataFrame, model: Model) -> None:
    """Find the best cut for each language over all documents, from their numbers at each hundredth of a score."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            toxic, texts = (frame["toxic"] > 0).astype(int), [features(words_of(x)) for x in frame["text"]]
            yield pd.DataFrame({"spoken": [language(x) for x in texts], "toxic": toxic.to_numpy(),
                                "raw": [round(100 * shared.value.logit(x, y)) for x, y in zip(texts, toxic)]})

    found = rows.mapInPandas(scored, "spoken int, toxic int, raw long").groupBy("spoken", "raw") \
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    shared.destroy()

    def cut(some: pd.DataFrame) -> float:
        some = some.groupby("raw")[["clean", "toxic"]].sum().sort_index()
        return best_cut(some.index.to_numpy() / 100, some["clean"].to_numpy(), some["toxic"].to_numpy())

    model.thresholds[:] = cut(found)
    for spoken, some in found.groupby("spoken"):
        if some["toxic"].sum() >= 10 and some["clean"].sum() >= 10:
            model.thresholds[spoken] = cut(some)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``toxicity`` from 0 to 1; null and empty texts are scored as a text without words.

    An existing column ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(x) for x in texts], dtype="float64")

    return docs.withColumn("toxicity", scored("text"))


def remainder(doc_id: str, parts: int) -> Column:
    """A fixed split of identifiers: the remainder of the CRC-32 of their text; null goes with the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns."""
    model = train(docs, labels, remainder("doc_id", 3) != 1)
    scored = score_toxicity(docs.select("*", F.struct("*").alias("__doc")), model)
    return scored.where(F.col("toxicity") < THRESHOLD).select("__doc.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), remainder("doc_id", 3) != 1)
    return score_toxicity(docs, model).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
