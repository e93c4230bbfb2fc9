"""Toxicity scores by FTRL-proximal logistic regression.

A text is the set of its hashed words, word pairs and pairs with one word between. Each weight has its
own learning rate, and L1 regularisation leaves most of them at zero, so the weights fit into every
task however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.schemas import extended, sliced
from remitlake.llm.words import ALPHANUMERIC, distinct, mix, word_hashes

BITS = 20
SAMPLE = 12_000  # labelled texts that the model is fitted on
LONGEST = 20_000  # words of a text that takes part in fitting


def features(text: bytes | None) -> np.ndarray:
    """Sorted distinct feature numbers below 2**BITS."""
    words = word_hashes(text, ALPHANUMERIC)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    skips = words[:-2] * np.uint64(5) + words[2:]
    return distinct(mix(np.concatenate([words, pairs, skips])) >> np.uint64(64 - BITS))[0].astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = 4, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 8.0, l2: float = 0.1, seed: int = 3) -> np.ndarray:
    """Weights by feature number; the last one belongs to a feature that every text has."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)).tolist():
            at = np.append(rows[i], 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    return weights(slice(None)).astype(np.float32)


def learn(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample: int = SAMPLE) -> np.ndarray:
    """Fit on the texts of at most `sample` labels of 0 or 1, those with the smallest id hashes.

    The sample is drawn from the labels alone and is small enough to send to every task, so the texts
    needn't be shuffled. Texts of more than LONGEST words aren't fitted on, which bounds what the sample
    holds; all texts are scored whole. Without labelled texts all weights are zero.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [features(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([r if len(r) <= 3 * LONGEST else None for r in rows], pa.list_(pa.int32()))],
                                             ["label", "features"])

    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label IN (0, 1)")
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    rows = (texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(chosen), "id").select("text", "label")
            .mapInArrow(number, "label double, features array<int>").where("features IS NOT NULL")
            .groupBy("features").agg(F.avg("label").alias("label")))
    fitted = rows.coalesce(1).mapInArrow(_fitted, "weight int, value float").collect()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    for at, value in fitted:
        weights[at] = value
    return weights


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on all rows of one partition and return the weights that aren't zero."""
    rows, labels = [], []
    for batch in batches:
        rows += [r.values.to_numpy() for r in batch["features"]]
        labels.append(batch["label"].to_numpy())
    if rows:
        order = sorted(range(len(rows)), key=lambda i: rows[i].tobytes())
        weights = fit([rows[i] for i in order], np.concatenate(labels)[order])
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(weights[at])], ["weight", "value"])


def score(df: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
          carry: dict[str, Column] | None = None) -> DataFrame:
    """The id, the `carry` columns and `score`, the chance that the text is toxic, for every row.

    Null and empty texts have no features and get the chance of an empty text.
    """
    held = df.sparkSession.sparkContext.broadcast(weights)
    chosen = df.select(F.col(id_col).alias(id_col), *[c.alias(n) for n, c in (carry or {}).items()],
                       F.col(text_col).cast("binary").alias("__text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = held.value
        for batch in sliced(batches):
            sums = np.array([float(w[features(t.as_py())].sum(dtype=np.float64)) + float(w[-1]) for t in batch["__text"]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))],
                                             [*batch.schema.names[:-1], "score"])

    return chosen.mapInArrow(judge, extended(chosen.drop("__text").schema, "score double"))
