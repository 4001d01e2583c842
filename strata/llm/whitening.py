"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred vectors.

With the centred vectors as the rows of X, each step multiplies X by a vector w and the result by X
transposed, in one pass over the data.  The left vectors u, which have an entry for every row, are never stored:
each is X times a short vector w, and that is all that is kept of it.  A step's left and right vectors are made
orthogonal to all earlier ones.  The singular value decomposition of the small bidiagonal matrix
then gives the principal components and the deviation along each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.integer_vectors import integer_vectors, matrix, summed

NOTHING = 1e-10  # relative to the largest step: what is smaller comes from rounding
LARGEST = 2.0**63 * (1 - 1e-9)  # of a 64-bit integer, less the rounding of a sum of doubles


@dataclass
class Whitening:
    """Components (rows, by falling variance) of vectors with the given count and sums."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the difference is taken between integers, so it loses nothing."""
        return (self.count * x - self.sums) / self.count

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(multiply, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (rows) and the upper bidiagonal matrix B with X V' = U B, after ``width`` steps.

    ``multiply(w)`` returns X'(X w) and the squared length of X w.  Where X has no further
    direction to offer, the series goes on from a new random one, so equal variances are all found.
    """
    random = np.random.default_rng(11)
    right, short, back = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))  # v, w and X'u of each step
    band, largest, beta, v = np.zeros((width, width)), 0.0, 0.0, None
    for k in range(width):
        if v is None:
            v = _orthogonal(random.normal(size=width), right)
            v /= np.linalg.norm(v)
        w = v - beta * short[-1] if beta else v
        image, squared = multiply(w)
        shared = short @ image  # the products with all earlier left vectors
        w, image = w - shared @ short, image - shared @ back
        alpha = np.sqrt(max(squared - shared @ shared, 0.0))
        largest = max(largest, alpha)
        if alpha <= NOTHING * largest:
            alpha, w, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, image = w / alpha, image / alpha
        right, short, back = np.vstack([right, v]), np.vstack([short, w]), np.vstack([back, image])
        band[k, k] = alpha
        rest = _orthogonal(image - alpha * v, right)
        beta = np.linalg.norm(rest)
        if beta <= NOTHING * largest:
            beta, v = 0.0, None
        else:
            v = rest / beta
        if k + 1 < width:
            band[k, k + 1] = beta
    return right, band


def fit_whitening(x: DataFrame, width: int, components: int) -> Whitening:
    """The principal components of the integer vectors ``x`` (x), up to ``components`` of them.

    Components without any variance are left out.  A pass over the data returns one number per dimension.
    """
    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width + 1, np.int64)
        for part in parts:
            total[:-1] += matrix(part["x"], width).sum(axis=0)
            total[-1] += len(part)
        yield pd.DataFrame({"slot": np.arange(width + 1), "value": total})

    vectors = x.select("x")
    total = summed(vectors.mapInPandas(sums, "slot long, value long"), width + 1, np.int64)
    model = Whitening(int(total[-1]), total[:-1], np.zeros((0, width)), np.zeros(0), 0.0)
    if not model.count:
        return model

    def multiply(w: np.ndarray) -> tuple[np.ndarray, float]:
        def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(width + 1)
            for part in parts:
                rows = model.centred(matrix(part["x"], width))
                left = rows @ w
                total += np.append(left @ rows, left @ left)
            yield pd.DataFrame({"slot": np.arange(width + 1), "value": total})

        found = summed(vectors.mapInPandas(products, "slot long, value double"), width + 1, float)
        return found[:-1], float(found[-1])

    right, band = bidiagonalise(multiply, width)
    _, deviations, turned = np.linalg.svd(band)
    variances = deviations**2 / model.count
    some = np.flatnonzero(deviations > NOTHING * max(deviations[0], 1e-300))[:components]
    return Whitening(model.count, model.sums, turned[some] @ right, variances[some], float(variances.sum()))


def identity_error(x: DataFrame, width: int, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance less the identity matrix."""
    k = len(model.components)

    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k))
        for part in parts:
            rows = model.apply(matrix(part["x"], width))
            total += np.vstack([rows.T @ rows, rows.sum(axis=0)])
        yield pd.DataFrame({"slot": np.arange(total.size), "value": total.ravel()})

    total = summed(x.select("x").mapInPandas(products, "slot long, value double"), (k + 1) * k, float).reshape(k + 1, k)
    mean = total[-1] / max(model.count, 1)
    return float(np.abs(total[:-1] / max(model.count, 1) - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))


def whiten_vectors(
    vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000
) -> tuple[DataFrame, Whitening, float]:
    """Whitened forms of the rows of ``vectors`` (vec_id, embedding), the model, and its identity_error.

    The table has vec_id, whitened (one number for each component, by falling variance) and deviation: the
    sum over dimensions of (count * x - sum of all x) squared for the integers x = floor(scale * c) + offset,
    exact, or null where it does not fit 64 bits.  Rows whose vector is null, holds null or
    non-finite components or differs in length from most are left out; repeated rows count as often as they
    occur.  Dimensions without variance give no component; an empty table gives an empty one.
    """
    x, width = integer_vectors(vectors, scale, offset)
    model = fit_whitening(x, width, components)

    def apply(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = matrix(part["x"], width)
            apart = model.count * rows - model.sums
            deviation = (apart**2).sum(axis=1).astype(object)
            deviation[(apart.astype(float) ** 2).sum(axis=1) >= LARGEST] = None
            yield pd.DataFrame({"vec_id": part["vec_id"], "whitened": list(model.apply(rows)), "deviation": deviation})

    table = x.mapInPandas(apply, "vec_id long, whitened array<double>, deviation long")
    return table, model, identity_error(x, width, model)
