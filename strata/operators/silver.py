"""Silver cleaning: bronze text records of one snapshot to a typed entity-year table.

Record keys are matched after normalisation (lower-cased, trimmed, spaces to '_'): ``entity``,
``year`` and the dataset's measure column, lower-cased.  The entity loses outer white space (a null
entity becomes the text 'None'); year and measure parse with one strict number grammar.  Rows with a
null year or measure are dropped; zero, negative and infinite values stay.  Rows whose country is
one of the aggregate names are flagged, not removed.  Everything is a narrow projection, so a
snapshot of any size is cleaned in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import parse_number, parse_year
from strata.functions.text import normalize_name, strip_ws
from strata.operators.snapshots import latest_snapshots, pair_filter, rows_of
from strata.presets import AGGREGATE_NAMES
from strata.sources.tables import DatasetSpec, lookup_map

SILVER_COLUMNS = ("dataset_name", "country", "year", "value", "is_aggregate_region")


def _value_at(values: str, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(F.col(values), pos))


def annotate(
    rows: DataFrame, measure_keys: dict[str, str], strict: bool = True, aggregates=AGGREGATE_NAMES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every bronze record with its raw texts, parsed values and the reason it would be dropped.

    ``rows`` has dataset_name, snapshot_id, source_file, line_no and record.  ``measure_keys`` maps a
    dataset name to its measure column, lower-cased.  Output columns: dataset_name, snapshot_id,
    source_file, line_no, has_keys, year_text, measure_text, country, year, value,
    is_aggregate_region, reason ('year', 'measure' or null for a kept row), and before these the columns of
    ``rows`` that ``keep`` names.

    ``strict`` fails the job on a fractional year or on a record lacking the entity, year or measure
    key, naming the dataset; otherwise such a year is null and such a record is dropped with reason
    'year'.  When a normalised key occurs twice, its last occurrence is used.
    """
    mk = F.try_element_at(lookup_map(measure_keys), F.col("dataset_name"))
    base = rows.select(
        *keep,
        "dataset_name",
        "snapshot_id",
        "source_file",
        "line_no",
        F.reverse(F.transform(F.map_keys("record"), normalize_name)).alias("_keys"),
        F.reverse(F.map_values("record")).alias("_values"),
        mk.alias("_measure_key"),
    )
    pe = F.array_position("_keys", F.lit("entity")).cast("int")
    py = F.array_position("_keys", F.lit("year")).cast("int")
    pm = F.coalesce(F.array_position("_keys", F.col("_measure_key")).cast("int"), F.lit(0))
    texts = base.select(
        *keep,
        "dataset_name",
        "snapshot_id",
        "source_file",
        "line_no",
        ((pe > 0) & (py > 0) & (pm > 0)).alias("has_keys"),
        _value_at("_values", pe).alias("entity_text"),
        _value_at("_values", py).alias("year_text"),
        _value_at("_values", pm).alias("measure_text"),
    )
    where = F.concat_ws("/", F.col("dataset_name"), F.col("snapshot_id"))
    if strict:
        year = F.when(
            ~F.col("has_keys"),
            F.raise_error(F.concat(F.lit("bronze snapshot "), where, F.lit(" lacks an entity, year or measure column"))),
        ).otherwise(
            parse_year(
                F.col("year_text"),
                on_fraction=F.raise_error(
                    F.concat(F.lit("fractional year '"), F.col("year_text"), F.lit("' in bronze snapshot "), where)
                ),
            )
        )
    else:
        year = F.when(F.col("has_keys"), parse_year(F.col("year_text")))
    country = F.coalesce(strip_ws(F.col("entity_text")), F.lit("None"))
    typed = texts.select(
        *keep,
        "dataset_name",
        "snapshot_id",
        "source_file",
        "line_no",
        "has_keys",
        "year_text",
        "measure_text",
        country.alias("country"),
        year.cast("long").alias("year"),
        F.when(F.col("has_keys"), parse_number(F.col("measure_text"))).alias("value"),
    )
    return typed.withColumn("is_aggregate_region", F.col("country").isin(list(aggregates))).withColumn(
        "reason",
        F.when(F.col("year").isNull(), F.lit("year")).when(F.col("value").isNull(), F.lit("measure")),
    )


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, each row's expressions evaluated once.

    A plain ``where`` over a computed column is pushed below the projection that computes it, so
    the whole record parse would be evaluated again inside the predicate.  Emitting each row as a
    zero-or-one element array keeps the predicate next to the values it reads.
    """
    one = F.array_compact(F.array(F.when(condition, F.struct(*columns))))
    return df.select(F.explode(one).alias("_row")).select("_row.*")


def clean_rows(rows: DataFrame, measure_keys: dict[str, str], strict: bool = True, aggregates=AGGREGATE_NAMES) -> DataFrame:
    """Kept rows only: dataset_name, snapshot_id, country, year, value, is_aggregate_region."""
    cols = ["dataset_name", "snapshot_id", "country", "year", "value", "is_aggregate_region"]
    return keep_where(annotate(rows, measure_keys, strict, aggregates), F.col("reason").isNull(), cols)


def measure_keys_of(specs) -> dict[str, str]:
    """dataset name -> lower-cased measure column, for registry specs or preset datasets."""
    return {s.dataset_name: s.measure_column.lower() for s in specs}


def newest_pairs(manifest: DataFrame, datasets: list[str], as_of: Column | None = None) -> list[tuple[str, str]]:
    """(dataset_name, snapshot_id) of each named dataset's newest visible snapshot, resolved on the
    driver before any bronze row is read; fails naming any dataset without one."""
    m = manifest.where(F.col("dataset_name").isin(datasets))
    pairs = [(r["dataset_name"], r["snapshot_id"]) for r in latest_snapshots(m, as_of=as_of).collect()]
    missing = sorted(set(datasets) - {ds for ds, _ in pairs})
    if missing:
        raise LookupError(f"no visible bronze snapshot for dataset(s): {', '.join(missing)}")
    return sorted(pairs)


def newest_rows(rows: DataFrame, manifest: DataFrame, datasets: list[str], as_of: Column | None = None) -> DataFrame:
    """Bronze rows of each named dataset's newest visible snapshot (a literal filter on the scan)."""
    return rows.where(pair_filter(newest_pairs(manifest, datasets, as_of)))


def silver_clean(rows: DataFrame, manifest: DataFrame, specs: list[DatasetSpec], as_of: Column | None = None) -> DataFrame:
    """Clean each dataset's newest visible snapshot (strict rules), with the snapshot id it came from."""
    names = [s.dataset_name for s in specs]
    return clean_rows(newest_rows(rows, manifest, names, as_of), measure_keys_of(specs), strict=True)


def visible_rows(rows: DataFrame, manifest: DataFrame, datasets: list[str] | None = None) -> DataFrame:
    """Bronze rows of every visible snapshot (one with a manifest row)."""
    m = manifest if datasets is None else manifest.where(F.col("dataset_name").isin(datasets))
    r = rows if datasets is None else rows.where(F.col("dataset_name").isin(datasets))
    return rows_of(r, m.select("dataset_name", "snapshot_id").distinct())


def silver_all_snapshots(rows: DataFrame, manifest: DataFrame, specs) -> DataFrame:
    """Clean every visible snapshot with lenient rules: fractional years and key-less records drop."""
    names = [s.dataset_name for s in specs]
    return clean_rows(visible_rows(rows, manifest, names), measure_keys_of(specs), strict=False)


def clean_frame(df: DataFrame, measure_column: str, strict: bool = True, aggregates=AGGREGATE_NAMES) -> DataFrame:
    """The cleaned rows (country, year, value, is_aggregate_region) of a frame whose columns are header names.

    For example a CSV file read with its header.  Every row becomes a record, so the rules are those of
    ``annotate``; a missing column fails when the rows are read.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").cast("string").alias("v")) for c in df.columns])
    text = F.lit("frame")
    rows = df.select(
        text.alias("dataset_name"), text.alias("snapshot_id"), text.alias("source_file"), F.lit(0).alias("line_no"),
        F.map_from_entries(entries).alias("record"))
    return clean_rows(rows, {"frame": measure_column.lower()}, strict, aggregates).drop("dataset_name", "snapshot_id")
