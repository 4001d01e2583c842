"""Jobs over the feature panel: alignment, window features, scaling, ordering, summaries, the
feature table itself, the all-indicator long form, and rebuilds as of past moments.

The three preset datasets are cleaned from their newest visible snapshots and written once to the
working folder (partitioned by dataset), so every panel job parses bronze a single time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import panel as P
from strata.operators.ordering import with_position
from strata.operators.silver import clean_rows, measure_keys_of, newest_rows
from strata.operators.snapshots import pair_filter, snapshot_times
from strata.presets import ENTITY, FEATURE_PRESET, LAG_OFFSETS, PERIOD, RATE_MEASURE
from strata.session import materialize, new_work_dir
from strata.sources.published import PublishedTables, Release
from strata.sources.tables import load_registry, read_table

PRESET_NAMES = [p.dataset_name for p in FEATURE_PRESET]
DEFAULT_AS_OF = datetime(2026, 12, 1, 0, 0, 0, tzinfo=timezone.utc)


def preset_silver(rows: DataFrame, manifest: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Silver rows of the three preset datasets' newest visible snapshots, written once and read back."""
    silver = clean_rows(newest_rows(rows, manifest, PRESET_NAMES, as_of), measure_keys_of(FEATURE_PRESET))
    return materialize(silver, "preset-silver", partition_by=("dataset_name",))


def _preset(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    return preset_silver(read_table(spark, root, "bronze_rows"), read_table(spark, root, "bronze_manifest"), as_of)


def panel_outer_join(spark: SparkSession, root: str) -> DataFrame:
    """The three preset cleaned tables aligned on country, year and aggregate flag (full outer join)."""
    return P.align(_preset(spark, root), P.preset_measures())


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Each measure one, two and three rows earlier within the entity, for every panel row."""
    panel = P.add_window_features(P.align(_preset(spark, root), P.preset_measures()), trend_measures=())
    cols = [f"{m}_lag{k}" for m in P.LAG_MEASURES for k in LAG_OFFSETS]
    return panel.select(ENTITY, PERIOD, *cols)


def trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of death rate and deaths over the three previous rows, the current row excluded."""
    panel = P.align(_preset(spark, root), P.preset_measures())
    w = P.entity_window()
    return panel.select(
        ENTITY, PERIOD, *[P.trailing_mean(m, w).alias(f"{m}_rolling3") for m in P.TREND_MEASURES]
    )


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Percentage change of death rate and deaths against the previous row, and the improving flag."""
    panel = P.align(_preset(spark, root), P.preset_measures())
    w = P.entity_window()
    changes = panel.select(ENTITY, PERIOD, *[P.pct_change(m, w).alias(f"{m}_yoy_pct") for m in P.TREND_MEASURES])
    return changes.withColumn("improving", P.improving(F.col(f"{RATE_MEASURE}_yoy_pct")))


def minmax_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The panel's year scaled to [0, 1] with the least and greatest year of the whole panel."""
    silver = _preset(spark, root)
    lo, hi = P.year_bounds(silver, PRESET_NAMES)
    panel = P.align(silver, P.preset_measures())
    return panel.select(ENTITY, PERIOD, P.scaled(F.col(PERIOD), lo, hi).alias("year_normalized"))


def year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Panel keys that follow a gap in years, where row-based features reach back further than a year."""
    return P.year_gaps(P.align(_preset(spark, root), P.preset_measures()))


def build_gold(rows: DataFrame, manifest: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The 22-column feature table from the preset datasets' newest snapshots (optionally as of a time)."""
    return P.gold_features(preset_silver(rows, manifest, as_of))


def write_features(features: DataFrame, release: Release) -> DataFrame:
    """Add the feature table to a release, every file sorted by country, then year, and read it back.

    The panel leaves its windows in that order, so this sorts nothing again.
    """
    return release.write("features", features.sortWithinPartitions(ENTITY, PERIOD))


def gold_features(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The feature table: aligned measures, lags, trailing means, changes, region, scaled year, trend.

    It replaces the one published under ``out_root``, by default a new working folder.
    """
    tables = PublishedTables(spark, out_root or new_work_dir(spark, "features"))
    release = tables.begin()
    write_features(build_gold(read_table(spark, root, "bronze_rows"), read_table(spark, root, "bronze_manifest")), release)
    release.publish()
    return tables.read("features")


def panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows, 22 columns, exact distinct entities, first and last year of the feature table."""
    return P.summarize(gold_features(spark, root))


def approx_panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year: rows and a sketch-based estimate of distinct entities, cheap at any scale."""
    return P.approx_summary(gold_features(spark, root))


def panel_sort(spark: SparkSession, root: str) -> DataFrame:
    """The feature table's total order by entity then year, as a position column."""
    gold = gold_features(spark, root).select(ENTITY, PERIOD)
    return with_position(gold, [ENTITY, PERIOD])


def moment(as_of: datetime | str) -> Column:
    """A moment as a timestamp column; a naive datetime or a text timestamp is read as UTC."""
    if isinstance(as_of, datetime):
        at = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
        return F.timestamp_micros(F.lit(int(at.timestamp() * 1_000_000)))
    return F.to_utc_timestamp(F.to_timestamp(F.lit(as_of)), "UTC")


def gold_as_of(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The feature table as it was at ``as_of`` (see ``moment``): only manifest rows modified by then count."""
    return build_gold(read_table(spark, root, "bronze_rows"), read_table(spark, root, "bronze_manifest"), moment(as_of))


def replay_moments(manifest: DataFrame) -> DataFrame:
    """Moments at which a preset snapshot was published and all three preset datasets had one,
    with the snapshot each dataset would use then.

    As of a moment t, a snapshot's time is its latest manifest row modified at or before t, so the
    newest snapshot is the one owning the latest such row (ties to the smaller id).  That is an as-of
    lookup: moment markers are interleaved with the manifest rows of each dataset by time, and a
    running minimum over a (newest-first) sort key carries the best row forward to each marker.
    """
    m = manifest.where(F.col("dataset_name").isin(PRESET_NAMES)).select("dataset_name", "snapshot_id", "modified")
    moments = snapshot_times(m).select(F.col("modified").alias("as_of")).distinct()
    markers = moments.select(F.explode(F.array(*[F.lit(n) for n in PRESET_NAMES])).alias("dataset_name"), "as_of")
    events = m.select("dataset_name", "snapshot_id", F.col("modified").alias("t"), F.lit(0).alias("kind")).unionByName(
        markers.select("dataset_name", F.lit(None).cast("string").alias("snapshot_id"), F.col("as_of").alias("t"), F.lit(1).alias("kind"))
    )
    w = Window.partitionBy("dataset_name").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = F.when(F.col("kind") == 0, F.struct((-F.unix_micros("t")).alias("k"), F.col("snapshot_id").alias("id")))
    carried = events.withColumn("best", F.min(key).over(w)).where(F.col("kind") == 1)
    chosen = carried.select(F.col("t").alias("as_of"), "dataset_name", F.col("best.id").alias("snapshot_id")).where(
        F.col("snapshot_id").isNotNull()
    )
    complete = chosen.groupBy("as_of").agg(F.count("*").alias("n")).where(F.col("n") == len(PRESET_NAMES))
    return chosen.join(complete.select("as_of"), "as_of", "left_semi")


def replay(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Rows, countries and improving rows of the feature table at every moment.

    ``history`` has the cleaned rows of all snapshots in ``moments`` (as_of, dataset_name, snapshot_id).  A
    country's features depend on its own rows alone, and most snapshots repeat most countries unchanged.  So equal
    contents are found first, the features of a country are computed once for every combination of contents
    it ever had, and a moment adds up what its combinations gave.
    """
    row = F.xxhash64(PERIOD, "is_aggregate_region", "value")
    contents = history.groupBy("dataset_name", "snapshot_id", ENTITY).agg(
        F.count("*").alias("n"), F.bit_xor(row).alias("x"), F.sum(F.pmod(row, F.lit(1 << 31))).alias("s"))
    alike = Window.partitionBy("dataset_name", ENTITY, "n", "x", "s")
    contents = materialize(contents.withColumn("content", F.min("snapshot_id").over(alike)), "replay-contents")

    held = [f"content{k}" for k in range(len(PRESET_NAMES))]
    states = moments.join(contents, ["dataset_name", "snapshot_id"]).groupBy("as_of", ENTITY).agg(*[
        F.coalesce(F.max(F.when(F.col("dataset_name") == name, F.col("content"))), F.lit("")).alias(column)
        for name, column in zip(PRESET_NAMES, held)])
    states = materialize(states, "replay-states")
    parts = states.select(ENTITY, *held).distinct().select(ENTITY, *held, F.inline(F.array(*[
        F.struct(F.lit(name).alias("dataset_name"), F.col(column).alias("snapshot_id")) for name, column in zip(PRESET_NAMES, held)])))
    panel = P.align(parts.join(history, ["dataset_name", "snapshot_id", ENTITY]), P.preset_measures(), group_cols=tuple(held))
    improved = P.improving(P.pct_change(RATE_MEASURE, P.entity_window(tuple(held))))
    per_state = panel.select(ENTITY, *held, improved.alias("improving")).groupBy(ENTITY, *held).agg(
        F.count("*").alias("n"), F.sum("improving").alias("improving"))
    return states.join(per_state, [ENTITY, *held]).groupBy("as_of").agg(
        F.sum("n").alias("row_count"), F.count("*").alias("countries"), F.sum("improving").cast("long").alias("improving_rows"))


def gold_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """The feature build replayed at every preset publication moment, summarised per moment.

    Only snapshots that some moment uses are read, each once.
    """
    manifest = read_table(spark, root, "bronze_manifest")
    moments = materialize(replay_moments(manifest), "replay-moments")
    used = [tuple(r) for r in moments.select("dataset_name", "snapshot_id").distinct().collect()]
    rows = read_table(spark, root, "bronze_rows").where(pair_filter(used))
    history = materialize(clean_rows(rows, measure_keys_of(FEATURE_PRESET), strict=False), "replay-silver")
    names = {"malaria_deaths_who": "deaths_snapshot", "malaria_death_rate": "death_rate_snapshot", "malaria_incidence": "incidence_snapshot"}
    snaps = moments.groupBy("as_of").agg(
        *[F.max(F.when(F.col("dataset_name") == ds, F.col("snapshot_id"))).alias(alias) for ds, alias in names.items()]
    )
    return snaps.join(replay(history, moments), "as_of", "left").fillna(0).select(
        "as_of", "row_count", "countries", "improving_rows", *names.values())


def long_features(silver: DataFrame, names: list[str]) -> DataFrame:
    """The feature rules for every dataset in ``names``, one row per joined row and dataset.

    The full outer join of all datasets on (country, year, flag) has, per key, the product of the datasets' row
    counts (absent ones counting 1).  A dataset's value at a key therefore stands in (product / its own count)
    equal rows, and an absent dataset has one null in as many rows as the product.  Windows run over these
    runs of equal rows instead of the rows: the three rows before any row lie in its own run or the three
    runs before.  From the fourth row of a run on, all rows are the same, and are repeated last.
    """
    keys = [ENTITY, PERIOD, "is_aggregate_region"]
    silver = silver.repartition(ENTITY)
    per_ds = silver.groupBy(*keys, "dataset_name").agg(F.count("*").alias("n"))
    per_key = per_ds.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("dataset_name", "n"))).alias("counts"))
    product = F.aggregate(F.map_values("counts"), F.lit(1).cast("long"), lambda acc, x: acc * x)
    expanded = per_key.select(*keys, "counts", product.alias("total"), F.explode(F.array(*[F.lit(n) for n in names])).alias("dataset_name"))
    expanded = expanded.withColumn("n", F.try_element_at("counts", F.col("dataset_name"))).drop("counts")
    present = expanded.where(F.col("n").isNotNull()).join(silver, [*keys, "dataset_name"]).select(
        *keys, "dataset_name", "value", (F.col("total") / F.col("n")).cast("long").alias("copies"))
    absent = expanded.where(F.col("n").isNull()).select(
        *keys, "dataset_name", F.lit(None).cast("double").alias("value"), F.col("total").alias("copies"))

    reach = max(LAG_OFFSETS)
    w = Window.partitionBy("dataset_name", ENTITY).orderBy(PERIOD)
    repeated = lambda value, times: F.array_repeat(value, F.least(times, F.lit(reach)).cast("int"))
    none = F.array().cast("array<double>")
    earlier = [F.coalesce(F.lag(repeated(F.col("value"), F.col("copies")), k).over(w), none) for k in range(1, reach + 1)]
    runs = present.unionByName(absent).select("dataset_name", ENTITY, PERIOD, "value", "copies", F.concat(*earlier).alias("before"))
    rows = runs.withColumn("nth", F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("copies") - 1, F.lit(reach)))))
    before = F.concat(repeated(F.col("value"), F.col("nth")), "before")
    rows = rows.select(
        "dataset_name", ENTITY, PERIOD, "value", *[F.get(before, F.lit(k - 1)).alias(f"lag{k}") for k in LAG_OFFSETS],
        F.when(F.col("nth") == reach, F.col("copies") - reach).otherwise(1).alias("times"))
    lags = [f"lag{k}" for k in LAG_OFFSETS]
    known = F.array_compact(F.array(*[P.finite(F.col(c)) for c in reversed(lags)]))
    total = F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x)
    featured = rows.select(
        "dataset_name", ENTITY, PERIOD, "value", *lags, F.when(F.size(known) > 0, total / F.size(known)).alias("rolling3"),
        P.change(F.col("value"), F.col("lag1")).alias("yoy_pct"), "times")
    # Repeated in two steps, so that no list is longer than the square root of the count by much.
    step = F.ceil(F.sqrt("times"))
    blocks = featured.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1, step)))
    return blocks.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), F.least(step, F.col("times") - F.col("at"))))).drop("_", "at", "times")


def all_indicator_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rules applied to every registered indicator at once, in long form."""
    specs = load_registry(read_table(spark, root, "indicator_sources"))
    names = [s.dataset_name for s in specs]
    rows = newest_rows(read_table(spark, root, "bronze_rows"), read_table(spark, root, "bronze_manifest"), names)
    silver = clean_rows(rows, measure_keys_of(specs)).select("dataset_name", ENTITY, PERIOD, "is_aggregate_region", "value")
    return long_features(materialize(silver, "all-silver"), names)


def region_rollup(gold: DataFrame) -> DataFrame:
    """Per health region and year, over non-aggregate rows of the feature table: reporting entities,
    total deaths, mean of the finite death rates and rows whose death rate improved."""
    rows = gold.where(~F.col("is_aggregate_region"))
    return rows.groupBy("who_region", PERIOD).agg(
        F.count_distinct(F.when(F.col(RATE_MEASURE).isNotNull() | F.col("deaths").isNotNull(), F.col(ENTITY))).alias("entities"),
        F.sum("deaths").alias("deaths"),
        F.avg(P.finite(F.col(RATE_MEASURE))).alias("death_rate_mean"),
        F.sum("improving").cast("long").alias("improving_rows"),
    )


def region_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The feature table rolled up to health regions per year."""
    return region_rollup(gold_features(spark, root))
