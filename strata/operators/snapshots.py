"""Bronze snapshots as the manifest shows them: listing, visibility and choice of the newest.

A snapshot is visible only through its manifest rows; rows stored without one belong to a run that
stopped before publishing.  Everything here works on the manifest (one row per written file), which
is small next to the bronze rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_KEYS = ("dataset_name", "snapshot_id")


def snapshot_times(manifest: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One row per visible snapshot: latest modified, earliest fetched_at and number of files.

    With ``as_of``, only manifest rows modified at or before it count, so a snapshot's time is its
    latest such modified and snapshots published later are not visible.
    """
    m = manifest if as_of is None else manifest.where(F.col("modified") <= as_of)
    aggs = [F.max("modified").alias("modified")]
    if "fetched_at" in m.columns:
        aggs.append(F.min("fetched_at").alias("fetched_at"))
    if "path" in m.columns:
        aggs.append(F.count_distinct("path").alias("files"))
    return m.groupBy(*SNAPSHOT_KEYS).agg(*aggs)


def _newest_first(times: DataFrame, order_col: str) -> Column:
    """Sort key putting the newest snapshot first: latest ``order_col``, ties to the smaller id."""
    return F.struct((-F.unix_micros(F.col(order_col))).alias("k"), F.col("snapshot_id").alias("id"))


def latest_snapshots(manifest: DataFrame, order_col: str = "modified", as_of: Column | None = None) -> DataFrame:
    """Per dataset, the visible snapshot with the latest modification time, ties to the smaller id.

    The stamp inside the id plays no part, so a re-uploaded old snapshot wins over a newer stamp;
    ``by_stamp`` is the largest id and ``stale`` says the two differ.  Computed as one aggregation
    (a minimum over a sort key), which combines partially before the shuffle.
    """
    return latest_from_times(snapshot_times(manifest, as_of), order_col)


def latest_from_times(times: DataFrame, order_col: str = "modified") -> DataFrame:
    """latest_snapshots over a table of per-snapshot times (dataset_name, snapshot_id, ``order_col``)."""
    best = F.min(F.struct(_newest_first(times, order_col).alias("key"), F.col(order_col).alias("t")))
    agg = times.groupBy("dataset_name").agg(best.alias("best"), F.max("snapshot_id").alias("by_stamp"))
    return agg.select(
        "dataset_name",
        F.col("best.key.id").alias("snapshot_id"),
        F.col("best.t").alias(order_col),
        "by_stamp",
        (F.col("best.key.id") != F.col("by_stamp")).alias("stale"),
    )


def ranked_snapshots(manifest: DataFrame) -> DataFrame:
    """Visible snapshots with ``rank`` 1, 2, ... from newest, as latest_snapshots orders them."""
    from pyspark.sql import Window

    times = snapshot_times(manifest)
    w = Window.partitionBy("dataset_name").orderBy(F.col("modified").desc(), F.col("snapshot_id").asc())
    return times.withColumn("rank", F.row_number().over(w))


def snapshot_listing(manifest: DataFrame, registered: list[str]) -> DataFrame:
    """Visible snapshots with times and file counts; fails naming registered datasets that have none."""
    listing = snapshot_times(manifest)
    present = {r["dataset_name"] for r in listing.select("dataset_name").distinct().collect()}
    missing = sorted(set(registered) - present)
    if missing:
        raise LookupError(f"no visible bronze snapshot for dataset(s): {', '.join(missing)}")
    return listing.select("dataset_name", "snapshot_id", "modified", "fetched_at", "files")


def pair_filter(pairs: list[tuple[str, str]]) -> Column:
    """A filter keeping rows of the given (dataset_name, snapshot_id) pairs; pushed into the scan."""
    if not pairs:
        return F.lit(False)
    by_dataset: dict[str, list[str]] = {}
    for ds, sid in pairs:
        by_dataset.setdefault(ds, []).append(sid)
    cond = None
    for ds, sids in sorted(by_dataset.items()):
        c = (F.col("dataset_name") == F.lit(ds)) & F.col("snapshot_id").isin(sorted(sids))
        cond = c if cond is None else (cond | c)
    return cond


def rows_of(rows: DataFrame, choice: DataFrame) -> DataFrame:
    """Rows of the snapshots in ``choice`` (columns dataset_name, snapshot_id), as a left-semi join."""
    return rows.join(choice.select(*SNAPSHOT_KEYS).distinct(), on=list(SNAPSHOT_KEYS), how="left_semi")
