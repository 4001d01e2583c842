"""A refresh that passes over damaged uploads: each dataset comes from its newest sound snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import is_whole, parse_number
from strata.operators import panel as P
from strata.operators.audit import manifest_reconciliation
from strata.operators.silver import annotate, measure_keys_of
from strata.operators.snapshots import SNAPSHOT_KEYS, pair_filter, ranked_snapshots
from strata.plans.gold import write_features
from strata.plans.silver import silver_table, write_silver
from strata.presets import FEATURE_PRESET
from strata.session import new_work_dir
from strata.sources.published import PublishedTables
from strata.sources.tables import DatasetSpec, load_registry, read_table

REPORT = "dataset_name string, newest_id string, used_id string, skipped array<string>"


def complete_snapshots(rows: DataFrame, manifest: DataFrame) -> set[tuple[str, str]]:
    """Snapshots of which every file holds at least as many distinct lines as its manifest row promises."""
    files = manifest_reconciliation(manifest, rows).select("path", (F.col("lines") >= F.col("claimed")).alias("whole"))
    named = manifest.select(*SNAPSHOT_KEYS, "path").distinct().join(files, "path")
    whole = named.groupBy(*SNAPSHOT_KEYS).agg(F.bool_and("whole").alias("whole")).where("whole")
    return {(r["dataset_name"], r["snapshot_id"]) for r in whole.collect()}


def cleanable_snapshots(rows: DataFrame, specs: list[DatasetSpec]) -> set[tuple[str, str]]:
    """Snapshots in ``rows`` that the strict cleaning rules accept and keep at least one row of."""
    checked = annotate(rows, measure_keys_of(specs), strict=False)
    year = parse_number(F.col("year_text"))
    fails = ~F.col("has_keys") | (year.isNotNull() & ~is_whole(year))
    found = checked.groupBy(*SNAPSHOT_KEYS).agg(
        F.bool_or(F.coalesce(fails, F.lit(False))).alias("fails"), F.count_if(F.col("reason").isNull()).alias("kept"))
    return {(r["dataset_name"], r["snapshot_id"]) for r in found.where("NOT fails AND kept > 0").collect()}


def newest_sound(rows: DataFrame, manifest: DataFrame, specs: list[DatasetSpec]) -> dict[str, tuple[list[str], str | None]]:
    """Per dataset its visible snapshots, newest first, and the first sound one, if any.

    Only the newest snapshots are parsed, and older ones of those datasets whose newer ones turned out unsound.
    """
    names = [s.dataset_name for s in specs]
    visible: dict[str, list[str]] = {name: [] for name in names}
    ranked = ranked_snapshots(manifest.where(F.col("dataset_name").isin(names))).orderBy("dataset_name", "rank")
    for r in ranked.select(*SNAPSHOT_KEYS).collect():
        visible[r["dataset_name"]].append(r["snapshot_id"])
    complete = complete_snapshots(rows, manifest)
    left = {name: [sid for sid in ids if (name, sid) in complete] for name, ids in visible.items()}
    used: dict[str, str | None] = dict.fromkeys(names)
    while pairs := [(name, ids.pop(0)) for name, ids in left.items() if ids and used[name] is None]:
        used |= dict(cleanable_snapshots(rows.where(pair_filter(pairs)), specs) & set(pairs))
    return {name: (visible[name], used[name]) for name in names}


def guarded_refresh_run(rows: DataFrame, manifest: DataFrame, specs: list[DatasetSpec], out_root: str) -> PublishedTables:
    """Replace silver and features under ``out_root`` from sound snapshots, in one release.

    A dataset without a sound snapshot keeps its previous table, and so does the feature table if that is one of
    the preset datasets.  ``report`` says what was used and what was skipped.
    """
    spark = rows.sparkSession
    found = newest_sound(rows, manifest, specs)
    sound = [s for s in specs if found[s.dataset_name][1]]
    tables = PublishedTables(spark, out_root)
    release = tables.begin()
    counts = spark.createDataFrame([], "dataset_name string, row_count bigint")
    if sound:
        write_silver(rows.where(pair_filter([(s.dataset_name, found[s.dataset_name][1]) for s in sound])), sound, release)
        silver = release.read(*[silver_table(s) for s in sound])
        counts = silver.groupBy("dataset_name").agg(F.count("*").alias("row_count"))
    if {p.dataset_name for p in FEATURE_PRESET} <= {s.dataset_name for s in sound}:
        write_features(P.gold_features(release.read(*[silver_table(p) for p in FEATURE_PRESET])), release)
    choice = [
        (name, ids[0] if ids else None, used, ids[: ids.index(used)] if used else ids) for name, (ids, used) in found.items()]
    release.write("report", spark.createDataFrame(choice, REPORT).join(counts, "dataset_name", "left"))
    release.publish()
    return tables


def guarded_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: the newest snapshot, the one its silver table now comes from, and those passed over."""
    specs = load_registry(read_table(spark, root, "indicator_sources"))
    tables = guarded_refresh_run(
        read_table(spark, root, "bronze_rows"), read_table(spark, root, "bronze_manifest"), specs, new_work_dir(spark, "guarded"))
    return tables.read("report")
