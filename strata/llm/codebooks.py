"""Vectors compressed to one byte a part, by codebooks fitted with exact integer arithmetic.

Distances come from matrix products.  Integers are split into limbs of 16 bits, so that every product of two
limb matrices is exact in double precision and the fast floating-point routine can compute it; the products are
put together again in 64-bit integers.  Results are therefore the same on every machine and at every
number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.integer_vectors import integer_vectors, matrix, summed

LIMB = 16
ROWS = 4096


def _limbs(x: np.ndarray) -> list[np.ndarray]:
    """Signed limbs from low to high, as doubles; small values have only the first."""
    half = 1 << (LIMB - 1)
    low = ((x + half) & ((1 << LIMB) - 1)) - half
    high = (x - low) >> LIMB
    return [low.astype(float), *([high.astype(float)] if high.any() else [])]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``a`` with every row of ``b`` (32-bit values), as 64-bit integers."""
    total = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b)
    for i, p in enumerate(_limbs(a)):
        for j, q in enumerate(right):
            total += (p @ q.T).astype(np.int64) << (LIMB * (i + j))
    return total


def nearest(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and part, the first of the nearest entries, and the squared distance over all parts.

    ``x`` has the shape (rows, parts, width) and ``books`` (parts, entries, width).
    """
    if 4.0 * max(np.abs(x).max(initial=0), np.abs(books).max(initial=0)) ** 2 * x.shape[1] * x.shape[2] >= 2.0**63:
        raise OverflowError("squared distances do not fit 64 bits; use a smaller scale")
    codes, error = np.zeros(x.shape[:2], np.int64), (x**2).sum(axis=(1, 2))
    for part, book in enumerate(books):
        distance = (book**2).sum(axis=1) - 2 * exact_products(x[:, part], book)
        codes[:, part] = distance.argmin(axis=1)
        error += distance.min(axis=1)
    return codes, error


def _batches(parts: Iterator[pd.DataFrame], books: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    count, _, width = books.shape
    for part in parts:
        for at in range(0, len(part), ROWS):
            rows = part.iloc[at : at + ROWS]
            yield rows, matrix(rows["x"], count * width).reshape(-1, count, width)


def fit_codebooks(x: DataFrame, width: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (parts, entries, width / parts) of the integer vectors ``x`` (vec_id, x).

    They start as the vectors with the smallest ids.  In every round each part goes to its nearest entry, and
    an entry becomes the mean of its parts, rounded down; one without parts stays.  A task adds up its
    own vectors, so only sums are shuffled, and only the sums of all entries reach the driver.
    """
    first = x.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").toPandas()["x"]
    books = matrix(first, width).reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    if not len(first):
        return books

    for _ in range(rounds):
        def sums(batches: Iterator[pd.DataFrame], books: np.ndarray = books) -> Iterator[pd.DataFrame]:
            total = np.zeros((parts, len(first), width // parts + 1), np.int64)  # the last column counts
            for _, rows in _batches(batches, books):
                codes, _ = nearest(rows, books)
                for part in range(parts):
                    np.add.at(total[part, :, :-1], codes[:, part], rows[:, part])
                    total[part, :, -1] += np.bincount(codes[:, part], minlength=len(first))
            flat = total.ravel()
            slot = np.flatnonzero(flat)
            yield pd.DataFrame({"slot": slot, "value": flat[slot]})

        size = parts * len(first) * (width // parts + 1)
        total = summed(x.select("x").mapInPandas(sums, "slot long, value long"), size, np.int64)
        total = total.reshape(parts, len(first), -1)
        used = total[:, :, -1] > 0
        books = books.copy()
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Codes for the rows of ``vectors`` (vec_id, embedding), and the codebooks that decode them.

    The table has vec_id, the columns ``keep``, code (one byte for each part, in hex) and error (the squared
    distance between the scaled vector and its decoded form).  Vectors are rounded down to multiples of
    1 / ``scale``.  Rows whose vector is null, holds null or non-finite components or differs in length from
    most are left out; repeated rows count as often as they occur, and an empty table gives empty
    codebooks.  The vectors' length must be a multiple of ``parts``, and there are at most 256 entries.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code of one byte allows 1 to 256 entries, not {entries}")
    x, width = integer_vectors(vectors, scale, keep=keep)
    if width % parts and not x.isEmpty():
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    books = fit_codebooks(x, width, parts, entries, rounds)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, values in _batches(batches, books):
            codes, error = nearest(values, books)
            yield rows.drop(columns="x").assign(code=[c.tobytes().hex() for c in codes.astype(np.uint8)], error=error)

    schema = x.drop("x").schema.add("code", "string").add("error", "long")
    return x.mapInPandas(encode, schema), books
