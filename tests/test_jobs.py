"""Jobs end to end: ingestion and its rerun, refresh idempotency, envelope round trips, and the
all-indicator long form against a brute-force pandas outer merge."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from functools import reduce

import pandas as pd
import pytest

from strata.plans import gold, silver
from strata.plans.refresh import full_refresh_run
from strata.sources.tables import DatasetSpec, load_registry, read_table

T0 = dt.datetime(2027, 1, 1, 6, 0, 0)
LINES_SCHEMA = "file_path string, line_no bigint, dataset_name string, landed_at timestamp, line string"


def spec(name, enabled=True):
    return DatasetSpec(name, f"https://example.invalid/{name}.csv", "v", "v", name, f"bronze/{name}/", None, enabled)


def landed_lines(spark):
    # Made up for the test: a file with malformed lines, a header-only file, a file without a header
    # and a file of a disabled dataset.
    rows = []
    good = ["Entity,Year,v", "A,2000,1", "A,2001", "B,2000,2", "", "B,2001,3,4", "A,2000,1"]
    rows += [("landing/good/20270101_060000/chunk-000.csv", i, "good", T0, s) for i, s in enumerate(good)]
    rows += [("landing/empty/20270101_060000/chunk-000.csv", 0, "empty", T0, "Entity,Year,v")]
    rows += [("landing/headless/20270101_060000/chunk-000.csv", 1, "headless", T0, "A,2000,1")]
    rows += [("landing/off/20270101_060000/chunk-000.csv", 0, "off", T0, "Entity,Year,v")]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_full_refresh_twice_gives_the_same_tables(spark, sf0001, work_dir):
    rows = read_table(spark, sf0001, "bronze_rows")
    manifest = read_table(spark, sf0001, "bronze_manifest")
    specs = load_registry(read_table(spark, sf0001, "indicator_sources"))
    out = f"{work_dir}/out"
    a = full_refresh_run(rows, manifest, specs, out)
    first = (sorted(map(tuple, a.read("summary").collect())), Counter(map(tuple, a.read("features").collect())))
    b = full_refresh_run(rows, manifest, specs, out)
    second = (sorted(map(tuple, b.read("summary").collect())), Counter(map(tuple, b.read("features").collect())))
    assert first == second
    assert first[0][0][1] == 22


def test_all_indicator_features_against_pandas_outer_merge(spark, sf0001):
    specs = load_registry(read_table(spark, sf0001, "indicator_sources"))
    s = silver.silver_rows(spark, sf0001).toPandas()
    keys = ["country", "year", "is_aggregate_region"]
    frames = [s[s.dataset_name == x.dataset_name][keys + ["value"]].rename(columns={"value": x.dataset_name}) for x in specs]
    wide = reduce(lambda a, b: a.merge(b, on=keys, how="outer"), frames)
    long = gold.all_indicator_features(spark, sf0001).toPandas()
    assert len(long) == len(wide) * len(specs)
    fixed = wide.groupby("country").filter(lambda g: not g["year"].duplicated().any())
    wide_sorted = fixed.sort_values(["country", "year"])
    for x in specs:
        g = wide_sorted.groupby("country")[x.dataset_name]
        expect = pd.DataFrame({
            "country": wide_sorted["country"], "year": wide_sorted["year"], "value": wide_sorted[x.dataset_name],
            "lag1": g.shift(1), "lag3": g.shift(3),
        })
        got = long[(long.dataset_name == x.dataset_name) & long.country.isin(set(fixed.country))].sort_values(["country", "year"])
        assert got["value"].fillna(-1e300).tolist() == expect["value"].fillna(-1e300).tolist()
        assert got["lag1"].fillna(-1e300).tolist() == expect["lag1"].fillna(-1e300).tolist()
        assert got["lag3"].fillna(-1e300).tolist() == expect["lag3"].fillna(-1e300).tolist()


def test_forecast_backtest_scores_held_out_rows(spark, sf001):
    from strata.plans.forecast import forecast_backtest

    rows = {r["who_region"]: r for r in forecast_backtest(spark, sf001).collect()}
    overall = rows["ALL"]
    assert overall["entities"] > 0
    assert 0 <= overall["mae"] <= overall["rmse"]
    assert sum(r["entities"] for k, r in rows.items() if k != "ALL") == overall["entities"]


def test_forecast_beats_the_last_known_rate(spark, data_dir):
    from strata.plans.forecast import forecast_backtest

    overall = forecast_backtest(spark, f"{data_dir}/sf0.1").where("who_region = 'ALL'").first()
    assert overall["mae_with_last"] < overall["last_value_mae"], overall


def test_forecast_needs_rates_to_learn_from(spark):
    from strata.plans.forecast import RATE, forecast

    columns = f"country string, year long, {RATE} double, {RATE}_lag1 double, {RATE}_lag2 double, {RATE}_lag3 double"
    rows = [("A", 2000 + k, 5.0 + k % 2, 5.0 + (k + 1) % 2, 5.0 + k % 2, 5.0 + (k + 1) % 2) for k in range(9)]
    odd = [("B", 2001, 7.0, None, None, None), ("C", 2001, None, None, 3.0, None), ("D", 2001, None, float("inf"), None, None)]
    found = {r["country"]: r for r in forecast(spark.createDataFrame(rows + odd, columns)).collect()}
    assert {c: r["forecast_year"] for c, r in found.items()} == {"A": 2009, "B": 2002, "C": 2002, "D": 2002}
    assert [c for c, r in found.items() if r["death_rate_forecast"] is None] == ["D"]
    with pytest.raises(ValueError, match="needs 5 death rates"):
        forecast(spark.createDataFrame(rows[:4], columns))
