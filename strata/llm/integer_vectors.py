"""Embeddings as vectors of integers, on which sums and distances are exact in any order of addition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def integer_vectors(vectors: DataFrame, scale: int, offset: int = 0, keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """A written table of vec_id, the columns ``keep`` and x, and the length of the vectors.

    x holds floor(scale * component) + offset of every component, as 32-bit integers; a component that is too
    large for them fails the job.  Rows whose vector is null, empty, holds null or non-finite components or
    differs in length from most are left out.  Repeated rows stay.
    """
    usable = F.coalesce(F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))
    rows = vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", *keep, "embedding")
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = lengths["n"] if lengths else 1

    def floors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                x = np.floor(np.stack(part["embedding"]).astype(float) * scale) + offset
                if np.abs(x).max() > np.iinfo(np.int32).max:
                    raise OverflowError(f"a component times {scale} does not fit 32 bits")
                yield part.drop(columns="embedding").assign(x=[row.tobytes() for row in x.astype(np.int32)])

    schema = rows.drop("embedding").schema.add("x", "binary")
    return materialize(rows.where(F.size("embedding") == width).mapInPandas(floors, schema), "integer-vectors"), width


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """The vectors of a batch as the rows of an array of 64-bit integers."""
    return np.frombuffer(b"".join(column), np.int32).reshape(-1, width).astype(np.int64)


def summed(partial: DataFrame, size: int, dtype: type) -> np.ndarray:
    """Add up a table of (slot, value) over all tasks into an array of ``size`` values."""
    total = np.zeros(size, dtype)
    found = partial.groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    total[found["slot"]] = found["value"]
    return total
