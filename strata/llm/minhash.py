"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, local_roots
from strata.llm.words import mix, shingle_hashes, word_hashes
from strata.session import materialize

BANDS, ROWS = 20, 4
COORDINATES = BANDS * ROWS
SHIFTS = (np.arange(COORDINATES, dtype=np.uint64) * 0x9E3779B9 % (1 << 32)).astype(np.uint32)[:, None]
SLICE = 500_000
BUNDLE = 1_000_000
ROW_COST = 100
SKETCH_MARGIN = 0.3
FILTER_BITS = 1 << 25
BUCKET_BITS = 1 << 15  # of the bit maps that Spark's functions build


def shingle_sets(texts: Iterable[bytes | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    for words, _ in word_hashes(texts):
        yield np.unique(shingle_hashes(words, size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash: one permutation scatters the set, the other is shifted for every coordinate.

    Both permutations are fixed bijections of 32-bit values; shifting the second one round the circle
    is adding the shift to its argument, modulo 2**32.
    """
    out = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 1024):  # stay within the processor's cache
        scattered = (shingles[at : at + 1024] >> np.uint64(32)).astype(np.uint32) * np.uint32(0x85EBCA6B)
        x = (scattered ^ (scattered >> np.uint32(13))) + SHIFTS
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for every band of a signature."""
    halves = coordinates.view(np.uint64).reshape(BANDS, -1)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in halves.T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def sketch_agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many coordinates every sketch in ``left`` shares with every one in ``right`` (one byte each)."""
    total = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(left.T, right.T):
        total += a[:, None] == b
    return total


def _least_agreement(percent: int) -> float:
    """Coordinates that documents of this similarity share, less a margin.

    A true link falls below it about once in 10**8, more rarely than it shares no band.
    """
    return COORDINATES * (percent / 100 - SKETCH_MARGIN)


def _as_sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, COORDINATES)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sets = list(shingle_sets(part["text"], size))
            signatures = [signature(s) for s in sets]
            yield pd.DataFrame({
                "doc_id": part["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bands": [band_keys(s) for s in signatures],
                "sketch": [s.astype(np.uint8).tobytes() for s in signatures],
            })

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(sign, "doc_id long, n_shingles long, key binary, bands array<long>, sketch binary")


def _may_hold(ids: DataFrame, column: Column) -> Column:
    """Whether a doc_id may be among those of ``ids``; false says that it is not.

    The ids are marked in a bit map of fixed size, so that a join with few documents need not shuffle all others.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    marked = ids.select(slot("doc_id").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toPandas()
    bits = np.zeros((FILTER_BITS // BUCKET_BITS + 2, BUCKET_BITS // 8), np.uint8)
    for bucket, part in zip(marked["bucket"], marked["bits"]):
        bits[bucket] = np.frombuffer(part, np.uint8)

    @F.pandas_udf("boolean")
    def known(buckets: pd.Series, positions: pd.Series) -> pd.Series:
        at = positions.to_numpy(np.int64)
        return pd.Series((bits[buckets.to_numpy(np.int64), at >> 3] >> (at & 7) & 1).astype(bool))

    return known(F.bitmap_bucket_number(slot(column)), F.bitmap_bit_position(slot(column)))


def _compared(places: DataFrame, docs: DataFrame, size: int, compare) -> DataFrame:
    """Apply ``compare`` to the shingle sets of every piece of work; it returns linked ids (a, b).

    ``places`` has a row for each time a document is needed: piece (a string), doc_id, n_shingles and whatever
    else ``compare`` uses.  A document's set is made once, beside its text, and travels only to its pieces.
    Small pieces are bundled.
    """
    places = materialize(places, "places")
    bundles = 1 + (places.agg(F.sum(F.col("n_shingles") + ROW_COST)).first()[0] or 0) // BUNDLE
    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct(*[c for c in places.columns if c != "doc_id"])).alias("places"))

    @F.pandas_udf("binary")
    def as_set(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in shingle_sets(texts, size)], dtype=object)

    wanted = docs.where(_may_hold(places, F.col("doc_id"))).select("doc_id", F.col("text").cast("binary").alias("text"))
    # Written, so that the filter and the sets never need two Python workers in one task.
    texts = materialize(wanted, "wanted").join(materialize(by_document, "needed"), "doc_id")
    sets = texts.select("doc_id", "places", as_set("text").alias("items")).select("doc_id", "items", F.inline("places"))

    def each(part: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        for _, rows in part.groupby("piece", sort=False):
            found += compare(rows, [np.frombuffer(i, np.uint64) for i in rows["items"]])
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return sets.groupBy(F.pmod(F.xxhash64("piece"), F.lit(bundles)).alias("bundle")).applyInPandas(each, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union.

    Each b has one a.  A piece is one a with a slice of its partners.
    """
    stars = materialize(pairs.groupBy("a").agg(F.first("n_a").alias("n_a"), F.ceil(F.sum(F.col("n_b") + ROW_COST) / SLICE).alias("slices")), "stars")
    piece = lambda k: F.concat_ws(" ", "a", k).alias("piece")
    partners = pairs.drop("n_a").join(stars, "a").select(
        piece(F.pmod(F.xxhash64("b"), F.col("slices"))), F.col("b").alias("doc_id"), F.col("n_b").alias("n_shingles"), F.lit(False).alias("first"))
    firsts = stars.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).select(
        piece(F.col("k")), F.col("a").alias("doc_id"), F.col("n_a").alias("n_shingles"), F.lit(True).alias("first"))

    def compare(rows: pd.DataFrame, sets: list[np.ndarray]) -> list[np.ndarray]:
        ids, first, found = rows["doc_id"].to_numpy(), rows["first"].to_numpy(bool), []
        for k in np.flatnonzero(first):
            for j in np.flatnonzero(~first):
                common = len(np.intersect1d(sets[k], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[k]) + len(sets[j]) - common):
                    found.append(np.array([[ids[k], ids[j]]]))
        return found

    return _compared(partners.unionByName(firsts), docs, size, compare)


def _likeliest(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """For every b of the pairs (a, b), the a whose sketch is most like its own, if it allows the wanted similarity."""
    sketches = reps.select("doc_id", "n_shingles", "sketch")
    both = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            same = (_as_sketches(part["sketch_a"]) == _as_sketches(part["sketch_b"])).sum(axis=1)
            yield part[["a", "b", "n_a", "n_b"]].assign(same=same)[same >= _least_agreement(percent)]

    found = both.mapInPandas(compare, "a long, b long, n_a long, n_b long, same long")
    best = found.groupBy("b").agg(F.max_by(F.struct("a", "n_a", "n_b"), F.struct("same", -F.col("a"))).alias("best"))
    return materialize(best.select("b", "best.*"), "pairs")


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of every set in ``left`` with every set in ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    column = np.cumsum(np.concatenate([[0], items[1:] != items[:-1]]))
    shared = np.bincount(column)[column] > 1
    owner, (_, column) = owner[shared], np.unique(column[shared], return_inverse=True)
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        members = np.zeros((len(sets), 4096), np.float32)
        members[owner[low:high], column[low:high] - at] = 1
        total += members[left] @ members[right].T
    return total


def _links_across(bands: DataFrame, reps: DataFrame, components: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents that share a band but no component yet, as (document, root) pairs.

    First sketches alone tell which documents may have a partner in another component.  A bucket is cut into
    slices of about SLICE shingles for this, and every pair of slices is a piece of work; only what
    connects a piece leaves it.  Documents connected in this way form groups, whatever bands they share,
    and are then compared by their full sets, each of which travels once unless its group is larger than a slice.
    """
    known = bands.join(components.withColumnRenamed("id", "rep"), "rep", "left").join(
        reps.select(F.col("doc_id").alias("rep"), "n_shingles"), "rep").select(
        "bucket", "rep", "n_shingles", F.coalesce("component_id", "rep").alias("component_id"))
    open_buckets = materialize(
        known.groupBy("bucket").agg(
            F.min("component_id").alias("least"), F.max("component_id").alias("most"), F.sum(F.col("n_shingles") + ROW_COST).alias("n"))
        .where("least < most").select("bucket", F.ceil(F.col("n") / SLICE).cast("int").alias("slices")), "open")
    work = materialize(_in_slices(known.join(open_buckets, "bucket"), "rep"), "candidates")
    bundles = 1 + (work.agg(F.sum(F.col("n_shingles") + ROW_COST)).first()[0] or 0) // BUNDLE

    def sift(part: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        for _, rows in part.groupby(["bucket", "low", "high"], sort=False):
            ids, component, own, n = (rows[c].to_numpy() for c in ("rep", "component_id", "own", "n_shingles"))
            left, right = np.flatnonzero(own == rows["low"]), np.flatnonzero(own == rows["high"])
            if not len(left) or not len(right) or (component == component[0]).all():
                continue
            sketches = _as_sketches(rows["sketch"])
            near = sketch_agreement(sketches[left], sketches[right]) >= _least_agreement(percent)
            near &= component[left][:, None] != component[right]
            near &= 100 * np.minimum(n[left][:, None], n[right]) >= percent * np.maximum(n[left][:, None], n[right])
            found += _connections(near, ids[left], ids[right])
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    sketches = reps.select(F.col("doc_id").alias("rep"), "sketch")
    bundle = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(bundles)).alias("bundle")
    likely = work.join(sketches, "rep").groupBy(bundle).applyInPandas(sift, "a long, b long")
    groups = connected_components(materialize(likely, "likely")).toDF("rep", "likely_group")
    members = materialize(known.select("rep", "n_shingles", "component_id").distinct().join(groups, "rep"), "members")
    sizes = materialize(members.groupBy("likely_group").agg(
        F.ceil(F.sum(F.col("n_shingles") + ROW_COST) / SLICE).cast("int").alias("slices")), "sizes")
    places = _in_slices(members.join(sizes, "likely_group"), "rep").select(
        F.concat_ws(" ", "likely_group", "low", "high").alias("piece"), F.col("rep").alias("doc_id"), "n_shingles", "component_id", "own", "low", "high")

    def compare(rows: pd.DataFrame, sets: list[np.ndarray]) -> list[np.ndarray]:
        ids, component, own = (rows[c].to_numpy() for c in ("doc_id", "component_id", "own"))
        left, right = np.flatnonzero(own == rows["low"]), np.flatnonzero(own == rows["high"])
        if not len(left) or not len(right) or (component == component[0]).all():
            return []
        common, n = _common(sets, left, right), np.array([len(s) for s in sets])
        near = 100 * common >= percent * (n[left][:, None] + n[right] - common)
        near &= component[left][:, None] != component[right]
        return _connections(near, ids[left], ids[right])

    return _compared(places, docs, size, compare)


def _in_slices(rows: DataFrame, key: str) -> DataFrame:
    """Every row once for each pair (low, high) of its group's ``slices`` that its own slice is part of."""
    own = rows.withColumn("own", F.pmod(F.xxhash64(key), F.col("slices")).cast("int"))
    both = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return both.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "slices")


def _connections(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Every id with a link in the matrix, beside the smallest one that it is connected to."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    if not rows.any():
        return []
    roots = local_roots(near[rows][:, columns], left[rows], right[columns])
    return [np.stack([ids, root], axis=1) for ids, root in zip((left[rows], right[columns]), roots)]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by similar shingle sets.

    Returns one row per distinct doc_id: n_shingles, component_id (the smallest doc_id reachable over
    links with 100 * intersection >= percent * union) and kept (doc_id = component_id).  Documents with
    the same set are one class from the start.  Each other one is compared to the likeliest among the first
    documents of its bands, then to all documents of a band that are still in another component, so that
    large groups of copies do not become pairs.  Texts without words link with nothing; rows with a null
    doc_id are left out; of rows that repeat a doc_id, the longest set counts.
    """
    signed = materialize(_signatures(docs, shingle_words), "signatures")
    repeated = signed.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = signed.join(repeated, "doc_id", "left_anti").unionByName(
        signed.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
            F.max(F.struct("n_shingles", "key", "bands", "sketch")).alias("m")).select("doc_id", "m.*"))
    # Grouped tables are written before they are joined back, so that a hot key's rows can be split over tasks.
    classes = materialize(once.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("rep")), "keys")
    members = materialize(
        once.join(classes, "key", "left").select(
            "doc_id", "n_shingles", "bands", "sketch", F.coalesce("rep", "doc_id").alias("rep")), "classes")
    reps = members.where("doc_id = rep AND n_shingles > 0")
    bands = reps.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("bucket"))
    first = bands.groupBy("bucket").agg(F.min("rep").alias("a"), F.count("*").alias("n")).where("n > 1")
    first = materialize(first, "first")
    bands = materialize(bands.join(first, "bucket"), "bands")

    pairs = _likeliest(bands.where("rep > a").select("a", F.col("rep").alias("b")).distinct(), reps, percent)
    links = materialize(_verified(pairs, docs, shingle_words, percent), "links")
    across = _links_across(bands.select("bucket", "rep"), reps, connected_components(links), docs, shingle_words, percent)
    links = links.unionByName(across)
    components = connected_components(links).withColumnRenamed("id", "rep")
    return members.join(components, "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "rep").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
