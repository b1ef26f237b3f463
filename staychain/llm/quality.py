"""Scoring the quality of texts with a factorisation machine.

A text's features are its hashed words and figures about its structure. Each feature
has a weight and a short vector; the products of all pairs of vectors are added up in
linear time, as half the difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staychain.llm.hashing import word_hashes, word_spans
from staychain.llm.tables import read_table

BUCKETS = 2**16
FACTORS = 8
# The most labelled texts that a model is fitted on.
MAX_LABELLED = 8000
EPOCHS, BATCH, RATE, PENALTY = 8, 100, 0.05, 1e-5

_KINDS = np.zeros(256, np.int64)
for _kind, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-", "#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _KINDS[list(_chars.encode())] = _kind


def structure(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Figures about a text's length, letters, repetition and lines, each about 0 to 1."""
    n, size = max(1, len(words)), max(1, len(data))
    starts, ends = word_spans(data)
    kinds = np.bincount(_KINDS[data], minlength=6) / size
    last = np.bincount(_KINDS[data[ends - 1]], minlength=6) / n
    _, repeats = np.unique(words, return_counts=True)
    lines = data.tobytes().split(b"\n")
    return np.array([
        1.0, np.log1p(len(words)) / 10, np.log1p(len(data)) / 12, min(1.0, (ends - starts).sum() / n / 20), *kinds[1:], *last[3:],
        len(repeats) / n, (repeats.max() if len(repeats) else 0) / n, (repeats**2.0).sum() / n**2, len(set(lines)) / len(lines), min(1.0, len(lines) / n),
    ])


N_FIGURES = len(structure(np.zeros(0, np.uint8), np.zeros(0, np.uint64)))


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the features of a UTF-8 text."""
    words = word_hashes(text)
    buckets, n = np.unique(words % np.uint64(BUCKETS), return_counts=True)
    values = np.log1p(n)
    figures = structure(np.frombuffer(text, np.uint8), words)
    return (np.concatenate([np.arange(N_FIGURES), buckets.astype(np.int64) + N_FIGURES]),
            np.concatenate([figures, values / max(1e-9, np.sqrt((values**2).sum()))]))


class FactorisationMachine:
    """Weights and vectors of all features, with the usual means to score and to learn."""

    def __init__(self, size: int, factors: int = FACTORS):
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (size, factors))

    def margins(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For texts whose features begin at ``starts``: the score before the logistic, and the sums of vectors."""
        parts = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = (sums**2).sum(1) - np.add.reduceat((parts**2).sum(1), starts)
        return np.add.reduceat(self.weights[ids] * values, starts) + pairs / 2, sums

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
        """Learn from features and 0/1 labels by AdaGrad steps over small batches."""
        chance = np.random.default_rng(7)
        past, past_vectors = np.full(len(self.weights), 1e-6), np.full(self.vectors.shape, 1e-6)
        for _ in range(EPOCHS):
            order = chance.permutation(len(texts))
            for chosen in np.array_split(order, -(-len(order) // BATCH)):
                sizes = np.array([len(texts[i][0]) for i in chosen])
                ids, values = (np.concatenate([texts[i][part] for i in chosen]) for part in (0, 1))
                margins, sums = self.margins(ids, values, np.cumsum(sizes) - sizes)
                error = np.repeat((probability(margins) - labels[chosen]) / len(chosen), sizes) * values
                own = np.repeat(sums, sizes, axis=0) - self.vectors[ids] * values[:, None]
                used, place = np.unique(ids, return_inverse=True)
                step = np.bincount(place, error) + PENALTY * self.weights[used]
                steps = np.stack([np.bincount(place, error * column) for column in own.T], axis=1) + PENALTY * self.vectors[used]
                past[used] += step**2
                past_vectors[used] += steps**2
                self.weights[used] -= RATE * step / np.sqrt(past[used])
                self.vectors[used] -= RATE * steps / np.sqrt(past_vectors[used])
        return self


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def train(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A model of ``labels`` (doc_id, quality 0 or 1) by the texts of ``docs`` (doc_id, text).

    At most MAX_LABELLED labels are used, chosen by a hash of doc_id. Other labels than 0
    and 1 and null ids are left out; a null text counts as empty. Without any labels the
    model scores every text 0.5.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(MAX_LABELLED)

    def convert(batches):
        for batch in batches:
            found = [features(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                                              pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32()))], ["quality", "ids", "values"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    # Arrow orders rows by partition, which reruns may deal differently.
    rows = texts.select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(convert, "quality int, ids array<int>, values array<float>").toArrow()
    found = [(i.astype(np.int64), v.astype(float)) for i, v in zip(*(rows.column(c).to_numpy() for c in ("ids", "values")))]
    order = sorted(range(len(found)), key=lambda i: (found[i][0].tobytes(), found[i][1].tobytes()))
    machine = FactorisationMachine(BUCKETS + N_FIGURES)
    if found:
        return machine.fit([found[i] for i in order], rows.column("quality").to_numpy()[order].astype(float))
    machine.vectors[:] = 0
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its columns ``keep``, or all) with score, the chance that a text is of quality 1.

    Only text is looked at; null counts as empty. An existing column score is replaced.
    """
    docs = docs.drop("score")
    kept = docs.select(*[f"`{c}`" for c in (docs.columns if keep is None else keep)]).schema
    small = machine.weights.astype(np.float32), machine.vectors.astype(np.float32)

    def convert(batches):
        model = FactorisationMachine(1)
        model.weights, model.vectors = small
        for batch in batches:
            scores = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                ids, values = features(text or b"")
                scores.append(float(probability(model.margins(ids, values, np.zeros(1, np.int64))[0])[0]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept.names), pa.array(scores, pa.float64())], [*kept.names, "score"])

    return docs.mapInArrow(convert, T.StructType([*kept.fields, T.StructField("score", T.DoubleType())]))


def run_quality(spark: SparkSession, source: str) -> DataFrame:
    """The quality of every text of ``documents``, learnt from two thirds of ``labels``."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    machine = train(docs, read_table(spark, source, "labels").where(~held_out))
    scored = score_quality(docs, machine, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
