"""Benchmark decontamination: SimHash fingerprints of item-sized windows, then exact similarity.

Words are lower-cased and stripped of ASCII punctuation.  A window is a run of as many words as an item
has.  Only windows that share a shingle with an item are fingerprinted, aligned on that shingle: all
others have a similarity of zero.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import LOWER, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
RADIUS = 23  # of 64 bits: at a similarity of 0.8 ten differ on average, with a standard deviation of three
BLOCK_ITEMS = 10_000
PLAIN = LOWER.translate(bytes(32 if chr(b) in string.punctuation else b for b in range(256)))
BITS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """The SimHash of a list of shingles, as eight bytes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    both, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[: len(a)], minlength=len(both)), np.bincount(where[len(a) :], minlength=len(both))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


@dataclass
class BenchmarkIndex:
    """A block of benchmark items: their shingles, and their fingerprints by each of eight bytes.

    Two fingerprints within RADIUS bits differ in at most RADIUS // 8 bits of one byte at least, so
    looking up every byte with that many errors finds all of them.
    """

    item_ids: list
    shingles: list[np.ndarray]
    lengths: np.ndarray

    def __post_init__(self):
        sizes = [len(s) for s in self.shingles]
        every = np.concatenate([np.zeros(0, np.uint64), *self.shingles])
        order = np.argsort(every, kind="stable")
        self.sorted = every[order]
        self.owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])[order]
        self.may_be_known = np.zeros(1 << 20, bool)
        self.may_be_known[every & np.uint64((1 << 20) - 1)] = True
        self.prints = np.array([fingerprint(s) for s in self.shingles], np.uint8).reshape(-1, 8)
        near = BITS[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // 8
        self.by_byte = [near[:, self.prints[:, k]] for k in range(8)]

    def items_near(self, window: np.ndarray) -> np.ndarray:
        """Items whose fingerprint lies within RADIUS bits of a window's."""
        own = fingerprint(window)
        candidates = np.flatnonzero(np.logical_or.reduce([self.by_byte[k][own[k]] for k in range(8)]))
        return candidates[BITS[self.prints[candidates] ^ own].sum(axis=1, dtype=int) <= RADIUS]

    def leaks(self, words: np.ndarray, least: float) -> list[tuple]:
        """(item, first word, similarity) of the best window for each item that the text holds."""
        best = {}
        for size in np.unique(np.minimum(self.lengths, SHINGLE_WORDS)):
            if len(words) < size:
                continue
            shingles = shingle_hashes(words, int(size))
            maybe = np.flatnonzero(self.may_be_known[shingles & np.uint64((1 << 20) - 1)])
            low, high = (np.searchsorted(self.sorted, shingles[maybe], side) for side in ("left", "right"))
            counts = high - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum()) if len(low) else low
            items = self.owner[at]
            starts = np.clip(np.repeat(maybe, counts) - self.place[at], 0, np.maximum(len(words) - self.lengths[items], 0))
            for start, length in sorted(set(zip(starts.tolist(), self.lengths[items].tolist()))):
                window = shingles[start : start + max(1, length - int(size) + 1)]
                for item in self.items_near(window).tolist():
                    if min(self.lengths[item], SHINGLE_WORDS) == size:
                        found = similarity(window, self.shingles[item])
                        if found >= least and found > best.get(item, (0, 0))[1]:
                            best[item] = (start, found)
        return [(self.item_ids[item], *found) for item, found in sorted(best.items())]


def benchmark_indexes(items: DataFrame) -> list[BenchmarkIndex]:
    """Indexes over the rows of ``items`` (item_id, text), in blocks of a fixed number of items.

    Items without a word are left out, equal rows count once.  The items are a stated query set: each
    block is looked up in all texts on its own.
    """
    indexes, block = [], []

    def close():
        words = [w for w, _ in word_hashes([text for _, text in block], PLAIN)]
        full = [k for k, w in enumerate(words) if len(w)]
        indexes.append(BenchmarkIndex(
            [block[k][0] for k in full], [shingle_hashes(words[k], SHINGLE_WORDS) for k in full],
            np.array([len(words[k]) for k in full], np.int64)))

    for row in items.select("item_id", F.lower("text").cast("binary").alias("text")).distinct().orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            close()
            block = []
    if block:
        close()
    return indexes


def leaks_column(indexes: list[BenchmarkIndex], text: str | Column, least: float = 0.8) -> Column:
    """An array of (item_id, first_word, similarity) of the benchmark passages in a text column.

    A null or empty text holds none.
    """

    @F.pandas_udf("array<struct<item_id: long, first_word: long, similarity: double>>")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            rows = []
            for words, _ in word_hashes(texts, PLAIN):
                found = [leak for index in indexes for leak in index.leaks(words, least)] if len(words) else []
                rows.append([{"item_id": i, "first_word": w, "similarity": s} for i, w, s in found])
            yield pd.Series(rows, dtype=object)

    return search(F.lower(text).cast("binary"))
