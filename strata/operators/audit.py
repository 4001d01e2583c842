"""Audit tables: counts, reconciliations and profiles that explain what each stage kept or found.

Each function takes DataFrames and returns a DataFrame; nothing is collected except where noted.
Aggregations are plain ``groupBy``s, so they combine partially before their shuffle and a dataset
or file holding most rows does not end up as one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.stamps import stamp_as_long
from strata.functions.text import normalize_name
from strata.operators.snapshots import SNAPSHOT_KEYS, ranked_snapshots, snapshot_times


def record_counts(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest snapshot: stored bronze rows (repeats counted, 0 when absent) and claimed records.

    ``claimed`` sums record_count over the snapshot's distinct paths, a repeated manifest row counted
    once (its largest record_count).
    """
    per_path = manifest.groupBy(*SNAPSHOT_KEYS, "path").agg(F.max("record_count").alias("c"))
    claimed = per_path.groupBy(*SNAPSHOT_KEYS).agg(F.sum("c").cast("long").alias("claimed"))
    stored = rows.groupBy(*SNAPSHOT_KEYS).agg(F.count("*").alias("records"))
    out = claimed.join(stored, list(SNAPSHOT_KEYS), "left")
    return out.select(*SNAPSHOT_KEYS, F.coalesce("records", F.lit(0)).cast("long").alias("records"), "claimed")


def manifest_reconciliation(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Per manifest path: claimed records against stored rows and distinct line numbers, with a status."""
    paths = manifest.groupBy("path").agg(
        F.first("dataset_name").alias("dataset_name"),
        F.first("snapshot_id").alias("snapshot_id"),
        F.max("record_count").alias("claimed"),
    )
    # Line numbers run on, so one 64-bit mask stands for 64 of them, and far fewer groups are held in memory.
    masks = rows.groupBy(F.col("source_file").alias("path"), F.shiftright("line_no", 6).alias("block")).agg(
        F.count("*").alias("n"), F.expr("bit_or(shiftleft(1L, CAST(line_no & 63 AS INT)))").alias("seen"))
    stored = masks.groupBy("path").agg(F.sum("n").alias("stored"), F.sum(F.bit_count("seen")).alias("lines"))
    out = paths.join(stored, "path", "left").select(
        "path",
        "dataset_name",
        "snapshot_id",
        F.col("claimed").cast("long").alias("claimed"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )
    status = (
        F.when(F.col("stored") == 0, "missing")
        .when(F.col("lines") < F.col("claimed"), "short")
        .when(F.col("lines") > F.col("claimed"), "extra")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def orphan_snapshots(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Snapshots with stored rows but no manifest row, and whether they would shadow the visible ones."""
    visible = manifest.select(*SNAPSHOT_KEYS).distinct()
    stored = rows.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("row_count"), F.count_distinct("source_file").alias("files")
    )
    orphans = stored.join(visible, list(SNAPSHOT_KEYS), "left_anti")
    newest_visible = visible.groupBy("dataset_name").agg(F.max("snapshot_id").alias("_max_visible"))
    out = orphans.join(newest_visible, "dataset_name", "left")
    shadows = F.col("_max_visible").isNull() | (F.col("snapshot_id") > F.col("_max_visible"))
    return out.select(*SNAPSHOT_KEYS, "row_count", "files", shadows.alias("shadows"))


def verify_snapshots(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Per manifest path: whether the object listing holds it exactly, and whether its whole snapshot does."""
    paths = manifest.groupBy("path").agg(F.first("dataset_name").alias("dataset_name"), F.first("snapshot_id").alias("snapshot_id"))
    found = listing.select("path").distinct().withColumn("present", F.lit(True))
    out = paths.join(found, "path", "left").withColumn("present", F.coalesce("present", F.lit(False)))
    ok = out.groupBy(*SNAPSHOT_KEYS).agg(F.bool_and("present").alias("snapshot_ok"))
    return out.join(ok, list(SNAPSHOT_KEYS), "left").select("path", "dataset_name", "snapshot_id", "present", "snapshot_ok")


def all_present(verification: DataFrame) -> DataFrame:
    """One row over a table of verify_snapshots: whether every file is present, and how many are missing."""
    return verification.agg(
        F.coalesce(F.bool_and("present"), F.lit(True)).alias("all_present"), F.count_if(~F.col("present")).alias("missing"))


def snapshot_columns(manifest: DataFrame) -> DataFrame:
    """Per visible snapshot: the normalised header names of its smallest path."""
    first = manifest.groupBy(*SNAPSHOT_KEYS).agg(F.min(F.struct("path", "columns")).alias("_first"))
    return first.select(*SNAPSHOT_KEYS, F.transform("_first.columns", normalize_name).alias("names"))


def schema_drift(manifest: DataFrame) -> DataFrame:
    """Header changes between consecutive snapshots (by id) of a dataset, after name normalisation."""
    cols = snapshot_columns(manifest)
    w = Window.partitionBy("dataset_name").orderBy("snapshot_id")
    prev = cols.select(
        *SNAPSHOT_KEYS,
        F.array_distinct("names").alias("cur"),
        F.lag("snapshot_id", 1).over(w).alias("previous_id"),
        F.array_distinct(F.lag("names", 1).over(w)).alias("prev"),
    )
    out = prev.where(F.col("previous_id").isNotNull()).select(
        *SNAPSHOT_KEYS,
        "previous_id",
        F.array_sort(F.array_except("cur", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "cur")).alias("removed"),
    )
    return out.where((F.size("added") > 0) | (F.size("removed") > 0))


def dedup_bronze(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct bronze rows over all five columns, the record compared as a whole map (key order ignored).

    Maps cannot be grouped on, so each record is keyed by its entries sorted by key; the output keeps
    the record of one of the equal rows.  The rows of a file, or of a long stretch of a large one, are brought
    together first and stay so in the output: the entries are never shuffled, and the rows only once.
    """
    place = ["dataset_name", "snapshot_id", "source_file", "_stretch"]
    near = rows.withColumn("_stretch", F.shiftright("line_no", 18)).repartition(*place)
    keyed = near.withColumn("_entries", F.array_sort(F.map_entries("record")))
    distinct = keyed.dropDuplicates([*place, "line_no", "_entries", *extra])
    return distinct.select("dataset_name", "snapshot_id", "source_file", "line_no", "record", *extra)


def ingest_status(enabled: list[str], files: DataFrame) -> DataFrame:
    """One row: enabled datasets, those with a landed file whose header exists, and the others' names.

    ``files`` is the per-file table of landed_files (dataset_name, has_header).  The names are sorted
    by code point; the list is bounded by the registry.
    """
    spark = files.sparkSession
    names = spark.createDataFrame([(n,) for n in enabled], "dataset_name string")
    ok = files.where("has_header").select("dataset_name").distinct().withColumn("ok", F.lit(True))
    status = names.join(ok, on="dataset_name", how="left")
    return status.agg(
        F.count_if(F.col("ok").isNotNull()).cast("long").alias("succeeded"),
        F.count("*").cast("long").alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("ok").isNull(), F.col("dataset_name")))).alias("failed"),
    )


def late_landings(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed files older than the newest visible bronze snapshot, or landed after a newer file.

    ``out_of_order`` compares each file with the earliest arrival among files of the same dataset
    with a greater stamp, found by a range window over the stamp, so no pairs of files are built.
    """
    newest = manifest.groupBy("dataset_name").agg(F.max("snapshot_id").alias("_bronze_max"))
    f = files.select("file_path", "dataset_name", "snapshot_id", "landed_at").withColumn(
        "_stamp", stamp_as_long(F.col("snapshot_id"))
    )
    later = Window.partitionBy("dataset_name").orderBy("_stamp").rangeBetween(1, Window.unboundedFollowing)
    f = f.withColumn("_later_first", F.min("landed_at").over(later))
    out = f.join(newest, "dataset_name", "left")
    older = F.coalesce(F.col("snapshot_id") <= F.col("_bronze_max"), F.lit(False))
    out_of_order = F.coalesce(F.col("_later_first") < F.col("landed_at"), F.lit(False))
    res = out.select(
        "file_path", "dataset_name", "snapshot_id", "landed_at", older.alias("older_than_bronze"), out_of_order.alias("out_of_order")
    )
    return res.where(F.col("older_than_bronze") | F.col("out_of_order"))


def drop_audit(annotated: DataFrame) -> DataFrame:
    """Per dataset and snapshot: records before cleaning, kept, dropped, and why (no year, no measure)."""
    return annotated.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("before"),
        F.count_if(F.col("reason").isNull()).alias("after"),
        F.count_if(F.col("reason").isNotNull()).alias("dropped"),
        F.count_if(F.col("reason") == "year").alias("no_year"),
        F.count_if(F.col("reason") == "measure").alias("no_measure"),
    )


def quarantine(annotated: DataFrame) -> DataFrame:
    """The records cleaning drops, with the reason and their raw year and measure texts."""
    return annotated.where(F.col("reason").isNotNull()).select(
        *SNAPSHOT_KEYS, "source_file", "line_no", "reason", "year_text", "measure_text"
    )


def duplicate_keys(silver: DataFrame) -> DataFrame:
    """(dataset, country, year) keys occurring more than once, with copies and distinct values."""
    g = silver.groupBy("dataset_name", "country", "year").agg(
        F.count("*").alias("copies"), F.count_distinct("value").alias("distinct_values")
    )
    return g.where(F.col("copies") > 1)


def coverage_by_year(silver: DataFrame) -> DataFrame:
    """Per dataset and year: distinct non-aggregate entities, distinct aggregates and all rows."""
    return silver.groupBy("dataset_name", "year").agg(
        F.count_distinct(F.when(~F.col("is_aggregate_region"), F.col("country"))).alias("entities"),
        F.count_distinct(F.when(F.col("is_aggregate_region"), F.col("country"))).alias("aggregates"),
        F.count("*").alias("row_count"),
    )


def entity_year_range(silver: DataFrame) -> DataFrame:
    """Per dataset and entity: first and last year, distinct years, rows and missing years between."""
    g = silver.groupBy("dataset_name", "country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("years"),
        F.count("*").alias("row_count"),
    )
    return g.withColumn("gaps", F.col("last_year") - F.col("first_year") + 1 - F.col("years"))


@F.pandas_udf(T.StringType())
def fold_name(names):
    """NFKC normalisation, lower-casing and one space per run of white space; accents are kept."""
    import re
    import unicodedata

    ws = re.compile(r"\s+")
    return names.map(lambda s: None if s is None else ws.sub(" ", unicodedata.normalize("NFKC", s).lower()))


def case_collisions(silver: DataFrame) -> DataFrame:
    """Distinct countries whose folded form is shared with another distinct country.

    Folding runs once per distinct name (a vectorised pandas UDF over the distinct names), not per row.
    """
    names = silver.groupBy("country").agg(F.count("*").alias("row_count"))
    folded = names.withColumn("folded", fold_name(F.col("country")))
    w = Window.partitionBy("folded")
    shared = folded.withColumn("_n", F.count("*").over(w)).where(F.col("_n") > 1)
    return shared.select("folded", "country", "row_count")


def snapshot_revisions(all_silver: DataFrame, manifest: DataFrame) -> DataFrame:
    """Values the newest snapshot of each dataset added, removed or revised against the one before.

    Snapshots are ranked as latest_snapshots orders them; keys repeated within either snapshot are
    left out.  The two snapshots' rows meet in one full outer join on (dataset, country, year).
    """
    ranks = ranked_snapshots(manifest).where(F.col("rank") <= 2).select(*SNAPSHOT_KEYS, "rank")
    tagged = all_silver.join(ranks, on=list(SNAPSHOT_KEYS), how="inner")
    unique = tagged.groupBy("dataset_name", "rank", "country", "year").agg(
        F.count("*").alias("_n"), F.first("value").alias("value")
    )
    repeated = unique.where(F.col("_n") > 1).select("dataset_name", "country", "year").distinct()
    single = unique.where(F.col("_n") == 1).join(repeated, ["dataset_name", "country", "year"], "left_anti")
    new = single.where(F.col("rank") == 1).select("dataset_name", "country", "year", F.col("value").alias("new_value"))
    old = single.where(F.col("rank") == 2).select("dataset_name", "country", "year", F.col("value").alias("old_value"))
    has_old = ranks.where(F.col("rank") == 2).select("dataset_name")
    both = new.join(old, ["dataset_name", "country", "year"], "full").join(has_old, "dataset_name", "left_semi")
    change = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised")
    )
    out = both.select("dataset_name", "country", "year", "old_value", "new_value", change.alias("change"))
    return out.where(F.col("change").isNotNull())
