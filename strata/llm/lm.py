"""Language-model scoring: a log-bilinear model trained by noise-contrastive estimation.

The corpus is first written as blocks of dictionary-encoded texts, so that word counts are joined to each
block's dictionary once, not to every occurrence.  Every task then learns from all training texts of its
partition, and the tasks' vectors are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import word_hashes
from strata.session import materialize

BLOCK_TOKENS = 3_000_000
END = np.uint64(1)  # stands for the end of a text among the word hashes
CLASSES = 64
WIDTH = 24
LEARN_TOKENS = 500_000
MERGED = 16  # models that one task adds up
CODES = "kind int, block long, doc_id long, training boolean, codes binary, word long, code int, class int, n long"


def pack_codes(codes: np.ndarray) -> bytes:
    """Codes as bytes: the lowest byte of each, then the next ones.  Those of small codes are mostly zeros, which compress well."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_codes(texts: Iterable[bytes]) -> np.ndarray:
    """The codes of several packed texts, one after another."""
    places = [np.frombuffer(text, np.uint8).reshape(4, -1).T for text in texts]
    return np.ascontiguousarray(np.concatenate(places)).view("<i4").ravel()


def _blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as positions in their block's list of words (kind 0), and that list with counts (kind 1).

    The list begins with the block's most frequent words.
    """
    number, waiting, size = TaskContext.get().partitionId() << 32, [], 0

    def flush() -> Iterator[pd.DataFrame]:
        words = np.concatenate([w for _, _, w, _ in waiting])
        lasts = np.concatenate([last for _, _, _, last in waiting])
        lengths = [len(w) for _, _, w, _ in waiting]
        distinct, first, codes, found = np.unique(words, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-found, kind="stable")
        distinct, first, codes = distinct[order], first[order], np.argsort(order)[codes]
        learned = np.repeat([t for _, t, _, _ in waiting], lengths)
        counts = np.bincount(codes[learned], minlength=len(distinct))
        pieces = np.split(codes, np.cumsum(lengths)[:-1])
        texts = pd.DataFrame({
            "doc_id": [d for d, _, _, _ in waiting], "training": [t for _, t, _, _ in waiting],
            "codes": [pack_codes(c) for c in pieces]})
        yield texts.assign(kind=0, block=number, word=0, code=0, n=0, **{"class": 0})
        listed = pd.DataFrame({
            "word": distinct.view(np.int64), "code": np.arange(len(distinct)), "class": lasts[first] % CLASSES, "n": counts})
        yield listed.assign(kind=1, block=number, doc_id=0, training=False, codes=b"")

    for part in parts:
        for doc_id, training, (words, lasts) in zip(part["doc_id"], part["training"], word_hashes(part["text"])):
            waiting.append((doc_id, bool(training), np.append(words, END), np.append(lasts, np.uint8(0))))
            size += len(words) + 1
            if size >= BLOCK_TOKENS:
                yield from flush()
                number, waiting, size = number + 1, [], 0
    if waiting:
        yield from flush()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in the memory of ``x``."""
    np.negative(x, out=x)
    np.exp(np.minimum(x, 80, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class LogBilinearModel:
    """Log-probabilities of a symbol after two others, from the sum of two context vectors.

    Symbols are the frequent ``words`` (sorted hashes), and a class for all other words by their last byte.
    They lie in groups of about the square root of their number; a group and its member are each normalised.
    ``rows`` holds, for each symbol as nearer context, as farther context and as target, and for each group
    as target, a vector, a bias and the mean squared gradients so far.
    """

    words: np.ndarray
    shares: np.ndarray
    rows: np.ndarray

    @classmethod
    def untrained(cls, words: np.ndarray, counts: np.ndarray) -> LogBilinearModel:
        """A model that gives every symbol its smoothed share of the ``counts``, whatever comes before."""
        shares = (counts + 0.5) / (counts + 0.5).sum()
        model = cls(words, shares, np.zeros((0, 0), np.float32))
        groups = model.group_shares()
        model.rows = np.random.default_rng(13).normal(0, 0.05, (3 * len(shares) + len(groups), WIDTH + 2)).astype(np.float32)
        model.rows[:, WIDTH] = np.log(np.concatenate([np.ones(2 * len(shares)), shares, groups]))
        model.rows[:, WIDTH + 1] = 1e-6
        return model

    @property
    def group_size(self) -> int:
        return int(np.ceil(np.sqrt(len(self.shares))))

    def group_shares(self) -> np.ndarray:
        return np.add.reduceat(self.shares, np.arange(0, len(self.shares), self.group_size))

    def symbols(self, words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return classes.astype(np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words) + classes.astype(np.int64)).astype(np.int32)

    def before(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols one and two places before each; a text follows the end of another."""
        end = self.symbols(np.array([END]).view(np.int64), np.zeros(1, np.int64))
        near = np.concatenate([end, symbols[:-1]])
        near[starts] = end
        far = np.concatenate([end, near[:-1]])
        far[starts] = end
        return near, far

    def context(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Context vectors with a last entry of 1, which meets the bias of a target."""
        vectors = (self.rows.take(near, 0) + self.rows.take(len(self.shares) + far, 0))[:, : WIDTH + 1]
        vectors[:, WIDTH] = 1
        return vectors

    def log_probabilities(self, symbols: np.ndarray, starts: np.ndarray, batch: int = 1 << 14) -> np.ndarray:
        """Natural log-probability of each symbol of texts that begin at ``starts``."""
        near, far = self.before(symbols, starts)
        size, found = self.group_size, np.zeros(len(symbols), np.float32)
        targets, groups = np.split(self.rows[2 * len(self.shares) :, : WIDTH + 1], [len(self.shares)])

        def normalised(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
            top = scores.max(axis=1)
            picked = scores[np.arange(len(scores)), chosen] - top
            scores -= top[:, None]
            return picked - np.log(np.exp(scores, out=scores).sum(axis=1))

        order = np.argsort(symbols, kind="stable")  # brings the members of a group together
        for at in range(0, len(order), batch):
            places = order[at : at + batch]
            context, group = self.context(near[places], far[places]), symbols[places] // size
            found[places] = normalised(context @ groups.T, group)
            for low, high in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]):
                first = group[low] * size
                members = context[low:high] @ targets[first : first + size].T
                found[places[low:high]] += normalised(members, symbols[places[low:high]] - first)
        return found

    def learn(
        self, symbols: np.ndarray, starts: np.ndarray, random: np.random.Generator, batch: int = 512, noise: int = 64,
        rate: float = 0.1,
    ) -> np.ndarray:
        """One pass of noise-contrastive estimation; returns how often each row was changed.

        Symbols and groups are told from noise symbols and groups, which a batch shares.
        """
        near, far = self.before(symbols, starts)
        size, changed = len(self.shares), np.zeros(len(self.rows), np.float32)
        levels = [(2 * size, self.shares, 1), (3 * size, self.group_shares(), self.group_size)]
        levels = [(first, np.cumsum(p), np.log(noise * p).astype(np.float32), step) for first, p, step in levels]
        for places in np.array_split(random.permutation(len(symbols)), len(symbols) // batch + 1):
            context = self.context(near[places], far[places])
            back, ids, gradients = np.zeros_like(context), [], []
            for first, cumulative, log_noise, step in levels:
                target = symbols[places] // step
                drawn = np.minimum(np.searchsorted(cumulative, (np.arange(noise) + random.random()) / noise), len(cumulative) - 1)
                wanted, other = (self.rows.take(first + x, 0)[:, : WIDTH + 1] for x in (target, drawn))
                pull = -_sigmoid(log_noise[target] - np.einsum("ij,ij->i", context, wanted))
                push = context @ other.T
                push = _sigmoid(np.subtract(push, log_noise[drawn], out=push))
                back += pull[:, None] * wanted + push @ other
                ids += [first + target, first + drawn]
                gradients += [pull[:, None] * context, push.T @ context]
            back[:, WIDTH] = 0
            ids, gradients = np.concatenate([near[places], size + far[places], *ids]), np.concatenate([back, back, *gradients])
            order = np.argsort(ids, kind="stable")
            rows, firsts = np.unique(ids[order], return_index=True)
            total = np.add.reduceat(gradients.take(order, 0), firsts)
            moved = self.rows.take(rows, 0)
            moved[:, WIDTH + 1] += np.einsum("ij,ij->i", total, total) / (WIDTH + 1)
            moved[:, : WIDTH + 1] -= total * (rate / np.sqrt(moved[:, WIDTH + 1:]))
            self.rows[rows] = moved
            changed[rows] += 1
        return changed


def _added(models: DataFrame) -> np.ndarray | None:
    """The sum of arrays in a column ``rows``; tasks add up a few each until a few are left."""

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for part in parts:
            for row in part["rows"]:
                row = np.frombuffer(row, np.float32)
                total = row if total is None else total + row
        if total is not None:
            yield pd.DataFrame({"rows": [total.tobytes()]})

    models = materialize(models, "models")
    while (n := models.count()) > MERGED:
        models = materialize(models.coalesce(-(-n // MERGED)).mapInPandas(add, "rows binary"), "models")
    found = [np.frombuffer(r["rows"], np.float32) for r in models.toLocalIterator()]
    return np.sum(found, axis=0) if found else None


def fit_log_bilinear(texts: DataFrame, model: LogBilinearModel) -> LogBilinearModel:
    """Learn from every row of ``texts`` once, starting from ``model``: an eighth first, then the rest.

    Each task learns from its own partition; the first round gives all tasks of the second a common start.  A row of the new model is the mean over the tasks, weighted
    by how often each changed it, so words of few texts aren't held back by tasks that never saw them.
    """
    eighth = F.pmod(F.xxhash64("text"), F.lit(8))
    for number, chosen in enumerate((texts.where(eighth == 0), texts.where(eighth != 0))):
        start = model

        def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = LogBilinearModel(start.words, start.shares, start.rows.copy())
            changed, waiting, size = np.zeros(len(model.rows), np.float32), [], 0
            random = np.random.default_rng([number, TaskContext.get().partitionId()])

            def flush() -> np.ndarray:
                starts = np.cumsum([0, *map(len, waiting[:-1])])
                return model.learn(np.concatenate(waiting), starts, random)

            for part in parts:
                for hashes, lasts in word_hashes(part["text"]):
                    words, classes = np.append(hashes, END).view(np.int64), np.append(lasts, np.uint8(0)) % CLASSES
                    waiting.append(model.symbols(words, classes))
                    size += len(words)
                    if size >= LEARN_TOKENS:
                        changed += flush()
                        waiting, size = [], 0
            if waiting:
                changed += flush()
            if changed.any():
                yield pd.DataFrame({"rows": [np.column_stack([model.rows * changed[:, None], changed]).tobytes()]})

        total = _added(chosen.select("text").mapInPandas(learn, "rows binary"))
        if total is None:
            continue
        total = total.reshape(len(start.rows), -1)
        weight = total[:, -1:]
        model = LogBilinearModel(
            start.words, start.shares, np.where(weight > 0, total[:, :-1] / np.maximum(weight, 1), start.rows))
    return model


def score_texts(docs: DataFrame, training: Column, vocabulary: int = 100) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of the rows where ``training`` holds.

    Returns doc_id, training, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (smoothed unigram model) and score (log-bilinear model), both as log10
    probabilities of the text.  Counts and vectors are learned from every training text.  The most frequent
    words have vectors of their own: ``vocabulary`` times the fourth root of the training tokens, which is
    10,000 words for 100 million tokens and 200,000 (60 MB) for 16 trillion, so the model always fits a task.
    Another word has the probability of its class times its smoothed share of the class.  A null text is an
    empty one; rows with a null doc_id are scored with the rest, and rows that share one each get a score.
    """
    texts = docs.select(
        "doc_id", F.coalesce(training, F.lit(False)).alias("training"), F.col("text").cast("binary").alias("text"))
    coded = materialize(texts.mapInPandas(_blocks, CODES), "codes", partition_by=("kind",))
    listed = coded.where("kind = 1").select("block", "word", "code", "class", "n")
    counts = materialize(
        listed.groupBy("word").agg(F.sum("n").alias("c"), F.first("class").alias("class")).where("c > 0"), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("c"), "word").limit(int(vocabulary * total**0.25)).select("word", "c", "class").toPandas()
    frequent = frequent.sort_values("word")
    n_frequent = len(frequent)

    rest = np.zeros(CLASSES)  # tokens of other words in each class, then with one more for each such word
    by_class = counts.groupBy("class").agg(F.sum("c").alias("c"), F.count("*").alias("n")).toPandas()
    rest[by_class["class"]] += by_class["c"]
    np.subtract.at(rest, frequent["class"].to_numpy(np.int64), frequent["c"].to_numpy(np.int64))
    seen = np.concatenate([frequent["c"].to_numpy(np.int64), rest])
    rest[by_class["class"]] += by_class["n"]
    np.subtract.at(rest, frequent["class"].to_numpy(np.int64), 1)
    rest += 1
    model = fit_log_bilinear(texts.where("training"), LogBilinearModel.untrained(frequent["word"].to_numpy(np.int64), seen))

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("code")
        c, classes = found["c"].to_numpy(np.int64), found["class"].to_numpy(np.int64)
        symbols = model.symbols(found["word"].to_numpy(np.int64), classes)
        base = np.log10((c + 1) / (total + distinct + 1))
        own = np.where(symbols < n_frequent, 0, np.log10((c + 1) / rest[classes]))
        lengths = texts["codes"].map(len).to_numpy(np.int64) // 4
        starts = np.cumsum(lengths) - lengths
        codes = unpack_codes(texts["codes"])
        modelled = model.log_probabilities(symbols[codes], starts) / np.log(10) + own[codes]
        return pd.DataFrame({
            "doc_id": texts["doc_id"], "training": texts["training"], "n_tokens": lengths,
            "n_known": np.add.reduceat((c > 0)[codes].astype(np.int64), starts), "train_tokens": total,
            "base_score": np.add.reduceat(base[codes], starts), "score": np.add.reduceat(modelled, starts)})

    # Only words with a vector need their hash from here on; they come first by count, then by hash.
    least = int(frequent["c"].min()) if n_frequent else 0
    last = int(frequent["word"][frequent["c"] == least].max()) if n_frequent else 0
    has_vector = (F.col("c") > least) | ((F.col("c") == least) & (F.col("word") <= last)) if n_frequent else F.lit(False)
    known = listed.join(counts.select("word", "c"), "word", "left").select(
        F.col("block").alias("owner"), F.when(has_vector, F.col("word")).otherwise(0).alias("word"), "code", "class",
        F.coalesce("c", F.lit(0)).alias("c"))
    encoded = coded.where("kind = 0").select("block", "doc_id", "training", "codes")
    return encoded.groupBy("block").cogroup(known.groupBy("owner")).applyInPandas(
        score,
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
