"""The feature panel: cleaned tables aligned on entity and period, then per-entity window features.

Alignment is a full outer equi-join of the inputs on (country, year, is_aggregate_region).  It is
written as left joins of every input onto the set of keys found in any input, which gives exactly
the full-outer-join rows (a key present a, b and c times yields max(a,1)*max(b,1)*max(c,1) rows)
while every join keeps the left side's partitioning.  All inputs are hash-partitioned by entity
once, so the joins and the window over each entity's rows (ordered by year) run without further
shuffles.

Window features count rows, not years: with 2003 absent, 2004's previous row is 2002.  Lags and
trailing means look only at earlier rows; the percentage change and the improving flag use the
current row too, so they are not safe inputs for predicting the same period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.presets import (
    DEFAULT_REGION,
    ENTITY,
    FEATURE_PRESET,
    GOLD_COLUMNS,
    LAG_MEASURES,
    LAG_OFFSETS,
    PANEL_KEYS,
    PERIOD,
    RATE_MEASURE,
    TRAILING_ROWS,
    TREND_MEASURES,
    WHO_REGIONS,
)
from strata.sources.tables import lookup_map

INF = float("inf")


def preset_measures() -> list[tuple[str, str]]:
    """(dataset_name, measure) pairs of the feature preset, in join order."""
    return [(p.dataset_name, p.measure) for p in FEATURE_PRESET]


def align(
    silver: DataFrame,
    measures: list[tuple[str, str]],
    group_cols: tuple[str, ...] = (),
    keys: tuple[str, ...] = PANEL_KEYS,
) -> DataFrame:
    """Full outer alignment of the datasets in ``measures`` found in a long silver table.

    ``silver`` has dataset_name, the key columns, value and any ``group_cols`` (which partition the
    problem, for example one panel per replay moment).  Output: group_cols, country, year, the
    first measure, is_aggregate_region, the other measures (the column order of the feature table).
    Keys never hold nulls, so plain equality matches them.
    """
    names = [ds for ds, _ in measures]
    part_cols = [*group_cols, keys[0]]
    part = silver.where(F.col("dataset_name").isin(names)).repartition(*part_cols)
    join_cols = [*group_cols, *keys]
    keyset = part.select(*join_cols).distinct()
    out = keyset
    for ds, m in measures:
        side = part.where(F.col("dataset_name") == F.lit(ds)).select(*join_cols, F.col("value").alias(m))
        out = out.join(side, on=join_cols, how="left")
    ordered = [*group_cols, keys[0], keys[1], measures[0][1], *keys[2:], *[m for _, m in measures[1:]]]
    return out.select(*ordered)


def entity_window(group_cols: tuple[str, ...] = (), entity: str = ENTITY, period: str = PERIOD) -> Window:
    """Rows of one entity ordered by period; ties (repeated keys) come in no fixed order."""
    return Window.partitionBy(*group_cols, entity).orderBy(period)


def lag(measure: str, k: int, w: Window) -> Column:
    """The measure k rows earlier within the entity; nulls are not skipped."""
    return F.lag(measure, k).over(w)


def finite(c: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(F.abs(c) < F.lit(INF), c)


def trailing_mean(measure: str, w: Window, rows: int = TRAILING_ROWS) -> Column:
    """Mean of the finite, non-null values in the ``rows`` rows before the current one; null if none."""
    return F.avg(finite(F.col(measure))).over(w.rowsBetween(-rows, -1))


def change(x: Column, p: Column) -> Column:
    """(x / p - 1) * 100, the percentage change from a previous value p.

    Null when either is null.  From a zero base the change is +inf for a positive value, -inf for a
    negative one and null for zero; any other NaN result is null.
    """
    ratio = (F.try_divide(x, p) - F.lit(1.0)) * F.lit(100.0)
    return (
        F.when(x.isNull() | p.isNull(), F.lit(None).cast("double"))
        .when(p == F.lit(0.0), F.when(x > 0, F.lit(INF)).when(x < 0, F.lit(-INF)))
        .otherwise(F.nanvl(ratio, F.lit(None).cast("double")))
    )


def pct_change(measure: str, w: Window) -> Column:
    """The change (see ``change``) of a measure against the previous row; null without one."""
    return change(F.col(measure), F.lag(measure, 1).over(w))


def improving(change: Column) -> Column:
    """1 when the change is below zero (-inf included), else 0, also when it is unknown."""
    return F.when(change < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def region_of(entity: Column, regions: dict[str, str] = WHO_REGIONS, default: str = DEFAULT_REGION) -> Column:
    """The health region of an exactly matched name, else ``default``."""
    return F.coalesce(F.try_element_at(lookup_map(regions), entity), F.lit(default))


def scaled(c: Column, lo: Column, hi: Column) -> Column:
    """(c - lo) / (hi - lo) as a double; null when the bounds are equal or unknown."""
    return F.when(hi != lo, (c - lo).cast("double") / (hi - lo).cast("double"))


def add_window_features(
    panel: DataFrame,
    group_cols: tuple[str, ...] = (),
    lag_measures=LAG_MEASURES,
    trend_measures=TREND_MEASURES,
    offsets=LAG_OFFSETS,
) -> DataFrame:
    """Lags of every lag measure, then trailing means and changes of the trend measures.

    One window specification serves all columns, so Spark evaluates them in one Window node over
    the entity partitioning the alignment produced.  Measures missing from the panel are skipped.
    """
    w = entity_window(group_cols)
    present = set(panel.columns)
    cols = []
    for m in lag_measures:
        if m in present:
            cols += [lag(m, k, w).alias(f"{m}_lag{k}") for k in offsets]
    for m in trend_measures:
        if m in present:
            cols.append(trailing_mean(m, w).alias(f"{m}_rolling3"))
    for m in trend_measures:
        if m in present:
            cols.append(pct_change(m, w).alias(f"{m}_yoy_pct"))
    return panel.select("*", *cols)


def year_bounds(silver: DataFrame, datasets: list[str], group_cols: tuple[str, ...] = ()):
    """Least and greatest period over the inputs; a full outer join keeps every period of any input."""
    src = silver.where(F.col("dataset_name").isin(datasets))
    if group_cols:
        return src.groupBy(*group_cols).agg(F.min(PERIOD).alias("_lo"), F.max(PERIOD).alias("_hi"))
    lo = src.select(F.min(PERIOD)).scalar()
    hi = src.select(F.max(PERIOD)).scalar()
    return lo, hi


def gold_features(silver: DataFrame, measures: list[tuple[str, str]] | None = None, bounds=None) -> DataFrame:
    """The 22-column feature table from a long silver table holding the three preset datasets.

    Columns, in order: country, year, deaths, is_aggregate_region, death_rate_per_100k,
    incidence_per_1000, three lags of each measure, trailing means and changes of death rate and
    deaths, who_region, year_normalized and improving.  Repeated keys are not removed.  ``bounds``
    (least and greatest year) defaults to the bounds of ``silver``; pass the whole table's bounds
    when ``silver`` holds only some entities.
    """
    measures = measures or preset_measures()
    panel = add_window_features(align(silver, measures))
    lo, hi = bounds if bounds is not None else year_bounds(silver, [ds for ds, _ in measures])
    lo, hi = (F.lit(lo) if not isinstance(lo, Column) else lo), (F.lit(hi) if not isinstance(hi, Column) else hi)
    rate_change = F.col(f"{RATE_MEASURE}_yoy_pct")
    out = panel.select(
        "*",
        region_of(F.col(ENTITY)).alias("who_region"),
        scaled(F.col(PERIOD), lo, hi).alias("year_normalized"),
        improving(rate_change).alias("improving"),
    )
    return out.select(*GOLD_COLUMNS)


def year_gaps(panel: DataFrame) -> DataFrame:
    """Distinct (country, year) keys whose nearest earlier year of the same country is over one back."""
    keys = panel.select(ENTITY, PERIOD).distinct()
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    prev = keys.withColumn("previous_year", F.lag(PERIOD, 1).over(w))
    gaps = prev.where(F.col("previous_year") < F.col(PERIOD) - 1)
    return gaps.select(ENTITY, PERIOD, "previous_year", (F.col(PERIOD) - F.col("previous_year") - 1).alias("missing"))


def summarize(gold: DataFrame, column_count: int | None = None) -> DataFrame:
    """One row: rows, columns, exact distinct countries (aggregates included), first and last year."""
    n_cols = len(gold.columns) if column_count is None else column_count
    return gold.agg(
        F.count("*").alias("row_count"),
        F.lit(n_cols).cast("long").alias("column_count"),
        F.count_distinct(ENTITY).alias("countries"),
        F.min(PERIOD).alias("first_year"),
        F.max(PERIOD).alias("last_year"),
    )


def approx_summary(gold: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per year: exact row count and a mergeable HLL sketch estimate of distinct countries.

    With lg_k = 14 the sketch's relative error is about 0.8 percent, and small sets are held as exact
    coupon lists, so counts of a few dozen names come out exact.
    """
    return gold.groupBy(PERIOD).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(ENTITY), lg_k)).cast("double").alias("countries_estimate"),
    )
