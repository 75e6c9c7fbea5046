"""Tell good from poor texts by learned vectors of their words and character sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.arrow import text_parts, with_text_columns
from tripline.llm.hashing import BYTE_VALUES, IS_SPACE, joined, mix, word_hashes

# Learned vectors: one for each slot that words and character sequences are hashed to.
WORD_SLOTS, GRAM_SLOTS, VECTOR = 1 << 17, 1 << 16, 12
GRAM_BYTES = 3
# Labelled documents that are learned from, at most.
LEARNED_DOCS = 6000
PASSES, RATE = 6, 0.6


def slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all words and character sequences, text by text, and the bounds of each text's."""
    data, begins = joined(texts)
    starts, hashes = word_hashes(data, BYTE_VALUES)
    raw = np.frombuffer(data, np.uint8)
    # sequences may begin or end with white space, so they also tell where words do, but don't span it
    middle = np.flatnonzero(~IS_SPACE[raw[1:-1]]) + 1 if len(raw) > 2 else np.empty(0, np.int64)
    grams = np.zeros(len(middle), np.uint64)
    for k in range(GRAM_BYTES):
        grams = mix(grams + BYTE_VALUES[np.where(IS_SPACE[raw[middle + k - 1]], 32, raw[middle + k - 1])])
    places = np.concatenate([starts, middle])
    found = np.concatenate([hashes % np.uint64(WORD_SLOTS), grams % np.uint64(GRAM_SLOTS) + np.uint64(WORD_SLOTS)]).astype(np.int64)
    order = np.argsort(places, kind="stable")
    return found[order], np.searchsorted(places[order], begins)


def learn(examples: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train by stochastic gradient descent; returns what each slot adds to the log odds of a good text, and their base.

    A text's vector is the mean of its slots' vectors; a softmax layer over it gives
    the chance of either class. As that layer is linear, each slot's
    vector can be replaced by its own contribution to the difference of both classes once training is over.
    ``examples`` are (distinct slots, their share of the text).
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / VECTOR, 1 / VECTOR, (WORD_SLOTS + GRAM_SLOTS, VECTOR)).astype(np.float32)
    layer, base = np.zeros((2, VECTOR), np.float32), np.zeros(2, np.float32)
    steps = PASSES * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        which = order[step % len(examples)]
        own, share = examples[which]
        mean = share @ vectors[own]
        odds = layer @ mean + base
        chance = np.exp(odds - odds.max())
        error = chance / chance.sum()
        error[int(good[which])] -= 1
        error *= RATE * (1 - step / steps)
        change = error @ layer
        layer -= np.outer(error, mean)
        base -= error
        vectors[own] -= np.outer(share, change)
    return vectors @ (layer[1] - layer[0]), float(base[1] - base[0])


def fit(labelled: DataFrame, text: str = "text", rows: int = LEARNED_DOCS) -> tuple[np.ndarray, float]:
    """Learn from ``labelled`` (text and boolean ``good``), at most ``rows`` of it, in one task; see ``learn``.

    Rows are taken in the order of a hash of their text, so the same rows always
    give the same model, however they arrive. Whole texts are used. Only the model, under a megabyte, goes to the driver. Without rows every text is as likely good as poor.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, good = [], []
        for batch in batches:
            for part, texts in text_parts(batch, text):
                found, bounds = slots(texts)
                for a, b, mark in zip(bounds[:-1], bounds[1:], part.column("good").to_pylist()):
                    if b > a:
                        own, times = np.unique(found[a:b], return_counts=True)
                        examples.append((own, (times / (b - a)).astype(np.float32)))
                        good.append(mark)
        if examples:
            weights, base = learn(examples, np.array(good))
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f4").tobytes()], "base": [base]})

    taken = labelled.select(text, "good").orderBy(F.xxhash64(text), "good").limit(rows)
    model = taken.mapInArrow(run, "weights binary, base double").collect()
    if not model:
        return np.zeros(WORD_SLOTS + GRAM_SLOTS, np.float32), 0.0
    return np.frombuffer(model[0]["weights"], "<f4"), model[0]["base"]


def with_score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the chance that a text is good, to the columns ``keep`` (all by default). Null and empty texts get the base rate."""
    weights, base = model

    def work(texts: list[str]) -> list:
        found, bounds = slots(texts)
        sums = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
        mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return [pa.array(1 / (1 + np.exp(-np.clip(mean + base, -700, 700))))]

    return with_text_columns(docs, text, T.StructType([T.StructField("score", T.DoubleType())]), lambda: work, keep or docs.columns)


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, by checksum of the id, that is never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LEARNED_DOCS) -> DataFrame:
    """Texts of up to ``rows`` labelled documents outside the held-out third, chosen by a hash of the id."""
    chosen = labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "good").limit(rows)
    return docs.drop("good").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")
