"""Near-duplicate vectors by an exact metric range join over pivots.

Every vector belongs to the cell of its nearest pivot.  By the triangle inequality, a vector can only
be near a member of another cell if its distance to each pivot lies within the range of that cell's
members, widened by the search radius; it is copied to exactly those cells.  Each pair of cell slices
is then compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, local_roots
from strata.llm.words import mix
from strata.session import materialize

SLICE = 4096
COPIES = 1 << 16
ROUNDING = 1e-6


def _unit(vectors: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit length in double precision, and which vectors have one."""
    good = np.array([v is not None and len(v) == width for v in vectors], bool)
    rows = np.zeros((len(vectors), width))
    if good.any():
        rows[good] = np.stack([np.asarray(v, float) for v in vectors[good]])
    with np.errstate(all="ignore"):
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.sqrt((rows**2).sum(axis=1, keepdims=True))
    return rows, good & np.isfinite(rows).all(axis=1)


def portions(parts: Iterator[pd.DataFrame], times: int) -> Iterator[pd.DataFrame]:
    """The rows in portions that stay within COPIES rows when each row is copied up to ``times`` times."""
    step = max(1, COPIES // max(1, times))
    for part in parts:
        for at in range(0, len(part), step):
            yield part.iloc[at : at + step]


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.9, pivots: int = 16) -> DataFrame:
    """Link all vectors of ``vectors`` (vec_id, embedding) with a cosine of at least ``least_cosine``.

    Returns per distinct vec_id: n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable, itself included) and kept (vec_id = component_id).  Vectors that are null, zero or
    hold null or non-finite components, or differ in length from most, link with nothing.  Rows with a
    null vec_id are left out; of rows that repeat a vec_id, one counts.  Equal vectors are compared once.

    The pivots are a fixed number of vectors drawn by hash, which affects speed alone.  Vectors without
    any cluster structure lie within reach of every cell, and the work is then that of comparing all pairs.
    """
    radius = float(np.sqrt(max(0.0, 2 - 2 * least_cosine))) + ROUNDING
    rows = vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.first("embedding").alias("embedding"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 1

    def scale(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            unit, good = _unit(part["embedding"], width)
            yield pd.DataFrame({"vec_id": part["vec_id"], "unit": [u.tobytes() if g else None for u, g in zip(unit, good)]})

    units = materialize(rows.mapInPandas(scale, "vec_id long, unit binary"), "units")
    classes = materialize(
        units.where("unit IS NOT NULL").groupBy("unit").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "equal")
    chosen = classes.orderBy(F.xxhash64("unit")).limit(pivots).toPandas()["unit"]
    centres = np.stack([np.frombuffer(u) for u in chosen]) if len(chosen) else np.zeros((0, width))

    def distances(unit: pd.Series) -> np.ndarray:
        matrix = np.stack([np.frombuffer(u) for u in unit])
        return np.sqrt(np.maximum(2 - 2 * matrix @ centres.T, 0))

    def ranges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per cell and pivot: members, nearest and farthest distance, summed up for the partition."""
        low, high, size = np.full((pivots, pivots), np.inf), np.zeros((pivots, pivots)), np.zeros(pivots, np.int64)
        for part in parts:
            if len(part):
                d = distances(part["unit"])
                cells = d.argmin(axis=1)
                np.minimum.at(low[:, : len(centres)], cells, d)
                np.maximum.at(high[:, : len(centres)], cells, d)
                size += np.bincount(cells, minlength=pivots)
        cell, pivot = np.nonzero(np.isfinite(low))
        yield pd.DataFrame({"cell": cell, "pivot": pivot, "low": low[cell, pivot], "high": high[cell, pivot], "n": size[cell]})

    found = classes.select("unit").mapInPandas(ranges, "cell int, pivot int, low double, high double, n long")
    found = found.groupBy("cell", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).toPandas()
    low, high, slices = np.full((pivots, pivots), np.inf), np.full((pivots, pivots), -np.inf), np.zeros(pivots, np.int64)
    low[found["cell"], found["pivot"]], high[found["cell"], found["pivot"]] = found["low"], found["high"]
    slices[found["cell"]] = -(-found["n"] // SLICE)
    low, high = low[:, : len(centres)] - radius, high[:, : len(centres)] + radius

    def copy(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every vector once for each pair of slices in which it may have a neighbour."""
        first = np.concatenate([[0], np.cumsum(slices)])
        owner = np.repeat(np.arange(pivots), slices)
        for part in portions(parts, len(owner)):
            d = distances(part["unit"])
            cells = d.argmin(axis=1)
            own = first[cells] + (mix(part["rep"].to_numpy().view(np.uint64)) % slices[cells].astype(np.uint64)).astype(np.int64)
            reach = np.stack([((d >= low[c]) & (d <= high[c])).all(axis=1) for c in range(pivots)], axis=1)
            # A pair of slices needs both cells in reach of each other; a vector is sent where its own test holds.
            row, other = np.nonzero(reach[:, owner])
            yield pd.DataFrame({
                "low": np.minimum(own[row], other), "high": np.maximum(own[row], other), "own": own[row],
                "rep": part["rep"].to_numpy()[row], "copies": part["copies"].to_numpy()[row], "unit": part["unit"].to_numpy()[row]})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        """Links of every vector in a pair of slices, and the smallest id of its component there."""
        same = part["low"].iloc[0] == part["high"].iloc[0]
        left, right = (part[part["own"] == part[side].iloc[0]] for side in ("low", "high"))
        found = []
        if len(left) and len(right):
            matrix = np.stack([np.frombuffer(u) for u in right["unit"]]).T
            near = np.concatenate([
                np.stack([np.frombuffer(u) for u in left["unit"].iloc[at : at + 512]]) @ matrix >= least_cosine
                for at in range(0, len(left), 512)])
            if same:
                np.fill_diagonal(near, False)
            rows, columns = near.any(axis=1), near.any(axis=0)
            near, left, right = near[rows][:, columns], left[rows], right[columns]
            if len(left):
                roots = local_roots(near, left["rep"].to_numpy(), right["rep"].to_numpy())
                found.append(pd.DataFrame({"rep": left["rep"], "links": near @ right["copies"].to_numpy(), "root": roots[0]}))
                if not same:
                    found.append(pd.DataFrame({"rep": right["rep"], "links": left["copies"].to_numpy() @ near, "root": roots[1]}))
        return pd.concat(found) if found else pd.DataFrame({"rep": [], "links": [], "root": []}, dtype="int64")

    compared = materialize(
        classes.mapInPandas(copy, "low int, high int, own int, rep long, copies long, unit binary")
        .groupBy("low", "high").applyInPandas(compare, "rep long, links long, root long"), "vector-links")
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    known = materialize(
        classes.join(links, "rep", "left").join(components.withColumnRenamed("id", "rep"), "rep", "left").select(
            "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "rep").alias("component_id")), "known")
    return units.join(known, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))

