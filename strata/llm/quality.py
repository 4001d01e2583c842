"""Quality classifier: random-indexing word vectors pooled per document, then a two-layer network."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.calibration import fit_temperature, softmax
from strata.llm.words import LOWER, word_hashes

BUCKETS = 1 << 13
WIDTH = 24
SPREAD = 2
BATCH_WORDS = 1 << 17

# Letters by case and digits each become one symbol, so a word's shape is hashed beside the word.
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))

_random = np.random.default_rng(11)
INDEX_AT = _random.integers(0, WIDTH, (BUCKETS, SPREAD))
INDEX_SIGN = _random.choice([-1.0, 1.0], (BUCKETS, SPREAD))


def word_buckets(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """Rows of the word vector table for each text: one line of buckets for its words, one for their shapes."""
    half = np.uint64(BUCKETS // 2 - 1)
    texts = list(texts)
    for (words, _), (shapes, _) in zip(word_hashes(texts, LOWER), word_hashes(texts, SHAPES)):
        yield np.stack([words & half, (shapes & half) + np.uint64(BUCKETS // 2)]).astype(np.int64)


def _add_contexts(vectors: np.ndarray, buckets: np.ndarray) -> None:
    """Add to every word's vector the sparse index vectors of the words beside it."""
    for own, near in ((buckets[:, :-1], buckets[:, 1:]), (buckets[:, 1:], buckets[:, :-1])):
        for k in range(SPREAD):
            flat = own * WIDTH + INDEX_AT[near, k]
            vectors += np.bincount(flat.ravel(), INDEX_SIGN[near, k].ravel(), vectors.size)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of unit length from every text of ``docs``.

    The table has a fixed number of rows (words are hashed to them), so its size does not depend on
    the input; partitions add up their own counts before the shuffle.
    """

    def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, waiting, size = np.zeros(BUCKETS * WIDTH), [], 0
        for part in parts:
            for buckets in word_buckets(part["text"]):
                waiting.append(buckets)
                size += buckets.shape[1]
                if size >= BATCH_WORDS:
                    _add_contexts(vectors, np.concatenate(waiting, axis=1))
                    waiting, size = [], 0
        if waiting:
            _add_contexts(vectors, np.concatenate(waiting, axis=1))
        table = pd.DataFrame(vectors.reshape(BUCKETS, WIDTH), columns=[f"d{k}" for k in range(WIDTH)])
        table.insert(0, "bucket", np.arange(BUCKETS))
        yield table[vectors.reshape(BUCKETS, WIDTH).any(axis=1)]

    columns = [f"d{k}" for k in range(WIDTH)]
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    summed = (
        texts.mapInPandas(gather, "bucket int, " + ", ".join(f"{c} double" for c in columns))
        .groupBy("bucket")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()  # one row a bucket at most
    )
    vectors = np.zeros((BUCKETS, WIDTH))
    vectors[summed["bucket"].to_numpy(int)] = summed[columns].to_numpy(float)
    length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return (vectors / np.maximum(length, 1e-9)).astype(np.float32)


def pooled(buckets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of a text's word and shape vectors, and the log of its word count."""
    n = buckets.shape[1]
    if not n:
        return np.zeros(4 * WIDTH + 1, np.float32)
    parts = []
    for row in buckets:
        total, squares = np.zeros(WIDTH), np.zeros(WIDTH)
        for at in range(0, n, BATCH_WORDS):
            found = vectors[row[at : at + BATCH_WORDS]]
            total += found.sum(axis=0)
            squares += np.einsum("ij,ij->j", found, found)
        mean = total / n
        parts += [mean, np.sqrt(np.maximum(squares / n - mean**2, 0))]
    return np.concatenate([*parts, [np.log1p(n)]]).astype(np.float32)


def pooled_column(vectors: np.ndarray, text: str | Column) -> Column:
    """The pooled features of a text column, as float32 bytes."""

    @F.pandas_udf("binary")
    def pool(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([pooled(b, vectors).tobytes() for b in word_buckets(texts)], dtype=object)

    return pool((F.col(text) if isinstance(text, str) else text).cast("binary"))


@dataclass
class QualityNetwork:
    """Two dense layers over standardised pooled features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(((x - self.mean) / self.scale) @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """The calibrated probability of the label 1 for each text's pooled features."""
        rows = list(features)
        if not rows:
            return np.zeros(0)
        return softmax(self.logits(np.stack(rows)) / self.temperature)[:, 1].astype(float)


@dataclass
class QualityModel:
    """Word vectors and the network over them."""

    vectors: np.ndarray
    network: QualityNetwork

    def column(self, text: str | Column) -> Column:
        """The probability that a text is of good quality; an empty or null text has one, too."""
        model = self

        @F.pandas_udf("double")
        def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in parts:
                yield pd.Series(model.network.probabilities(pooled(b, model.vectors) for b in word_buckets(texts)))

        return score((F.col(text) if isinstance(text, str) else text).cast("binary"))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Word vectors from every text of ``docs`` (doc_id, text), and a network fitted to ``labels`` (doc_id, label).

    Labels are 0 or 1, other rows are left out.  The network is fitted on the texts of about
    ``sample_rows`` labels at most, chosen by a hash of the doc_id.
    """
    vectors = word_vectors(docs)
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # no more than the sample's ids
    rows = texts.select(pooled_column(vectors, "text").alias("features"), "label").distinct().toPandas()
    return QualityModel(vectors, fit_quality_network(rows))


def fit_quality_network(rows: pd.DataFrame, hidden: int = 48, epochs: int = 60, rate: float = 3e-3) -> QualityNetwork:
    """Fit the network on ``rows`` (features, label); a fifth of them only sets the temperature.

    Without rows every score is one half.
    """
    size = 4 * WIDTH + 1
    random = np.random.default_rng(5)
    layers = [random.normal(0, (2 / size) ** 0.5, (size, hidden)), np.zeros(hidden), np.zeros((hidden, 2)), np.zeros(2)]
    if rows.empty:
        return QualityNetwork(np.zeros(size), np.ones(size), layers)
    rows = rows.sort_values(["features", "label"]).sample(frac=1, random_state=3)
    x = np.stack([np.frombuffer(r, np.float32) for r in rows["features"]]).astype(float)
    y = rows["label"].to_numpy()
    network = QualityNetwork(x.mean(axis=0), x.std(axis=0) + 1e-6, layers)
    held = len(x) // 5
    _descend(network, x[held:], y[held:], epochs, rate, random)
    network.temperature = fit_temperature(network.logits(x[:held]), y[:held])
    return network


def _descend(network: QualityNetwork, x: np.ndarray, y: np.ndarray, epochs: int, rate: float, random) -> None:
    """Adam on mini-batches with weight decay."""
    first = [np.zeros_like(w) for w in network.layers]
    second = [np.zeros_like(w) for w in network.layers]
    step = 0
    for epoch in range(epochs):
        now = rate * (1 - epoch / epochs)
        order = random.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at : at + 256]
            w1, b1, w2, b2 = network.layers
            inputs = (x[rows] - network.mean) / network.scale
            active = np.maximum(inputs @ w1 + b1, 0)
            error = softmax(active @ w2 + b2)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ w2.T) * (active > 0)
            step += 1
            for k, g in enumerate((inputs.T @ back, back.sum(0), active.T @ error, error.sum(0))):
                g = g + 1e-4 * network.layers[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                network.layers[k] -= now * move
