"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.calibration import fit_temperature, softmax

BUCKETS = 1 << 15
SLICE = 1 << 20
UNDETERMINED = "und"


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the lower-cased text's 1- to 3-grams of characters, with their counts."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), SLICE):
        part = text[at : at + SLICE + 2].lower()
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        code = chars * np.uint32(0x9E3779B1)
        grams = [code[:SLICE]]
        for n in (1, 2):
            code = (code[:-1] ^ (code[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + chars[n:]
            code *= np.uint32(0xC2B2AE35)
            grams.append(code[:SLICE])
        counts += np.bincount(np.concatenate(grams) >> np.uint32(17), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights per n-gram bucket and language, with the inverse document frequencies they apply to."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        value = (1 + np.log(counts)) * self.idf[at]
        return value / max(float(np.sqrt(value @ value)), 1e-12)

    def logits(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(at, counts) @ self.weights[at] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 without any letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = softmax(self.logits(*gram_counts(text)) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])

    def column(self, text: str | Column) -> Column:
        """A struct column (lang_pred, score) for a text column."""
        model = self

        @F.pandas_udf("lang_pred string, score double")
        def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in parts:
                yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

        return identify(text)


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Documents in all, and those holding each n-gram bucket, over every training text."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for part in parts:
            for text in part["text"]:
                seen[gram_counts(text)[0]] += 1
            rows += len(part)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[rows], seen])})

    counted = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    n = np.zeros(BUCKETS + 1, np.int64)
    for row in counted.collect():  # one row a bucket at most
        n[row["bucket"] + 1] = row["n"]
    return int(n[0]), n[1:]


def _follow_the_leader(
    model: LanguageModel, rows: list, labels: np.ndarray, epochs: int, alpha: float, l1: float, l2: float
) -> None:
    """Follow-the-regularised-leader updates, one document at a time, with L1 and L2 penalties."""
    shape = model.weights.shape
    z, squares = np.zeros(shape), np.zeros(shape)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, counts = rows[i]
            x, old = model.vector(at, counts), model.weights[at]
            error = softmax(x @ old + model.bias)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            total = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(squares[at])) / alpha * old
            squares[at] = total
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            model.weights[at] = -shrunk / ((1 + np.sqrt(total)) / alpha + l2)
            model.bias -= 0.02 * error


def train_language_model(
    docs: DataFrame,
    per_language: int = 1500,
    epochs: int = 2,
    alpha: float = 2.0,
    l1: float = 0.002,
    l2: float = 0.001,
) -> LanguageModel:
    """Learn from the rows of ``docs`` (text, lang) that have both.

    Document frequencies cover all of these rows.  The weights are fitted on a sample of about
    ``per_language`` texts a language, chosen by a hash of the text; a fifth of it sets the temperature.
    Without usable rows the model knows no language and answers ``und``.
    """
    known = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.col("text") != ""))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    total, seen = _document_frequencies(known)
    idf = np.log((1 + total) / (1 + seen)) + 1
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).distinct()

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [gram_counts(t) for t in part["text"]]
            yield pd.DataFrame({
                "lang": part["lang"],
                "at": [a.astype(np.int32).tobytes() for a, _ in found],
                "counts": [c.tobytes() for _, c in found],
            })

    sample = chosen.mapInPandas(features, "lang string, at binary, counts binary").toPandas()
    sample = sample.sort_values(["lang", "at", "counts"]).sample(frac=1, random_state=1)
    rows = [(np.frombuffer(a, np.int32), np.frombuffer(c, np.int64)) for a, c in zip(sample["at"], sample["counts"])]
    labels = sample["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    held = len(rows) // 5
    _follow_the_leader(model, rows[held:], labels[held:], epochs, alpha, l1, l2)
    model.temperature = fit_temperature(np.array([model.logits(*r) for r in rows[:held]]), labels[:held])
    return model
