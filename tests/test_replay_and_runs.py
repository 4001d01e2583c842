"""The history replay against rebuilds of each moment, and long features against rows joined one by one."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from strata.operators import panel as P
from strata.plans import gold
from strata.sources.tables import read_table


def test_replay_equals_the_table_of_every_moment(spark, sf0001):
    rows, manifest = read_table(spark, sf0001, "bronze_rows"), read_table(spark, sf0001, "bronze_manifest")
    found = {r["as_of"]: r for r in gold.gold_history_replay(spark, sf0001).collect()}
    assert len(found) > 3
    for moment, r in found.items():
        pairs = [("malaria_deaths_who", r["deaths_snapshot"]), ("malaria_death_rate", r["death_rate_snapshot"]), ("malaria_incidence", r["incidence_snapshot"])]
        chosen = rows.where(gold.pair_filter(pairs))
        table = P.gold_features(gold.clean_rows(chosen, gold.measure_keys_of(gold.FEATURE_PRESET), strict=False))
        want = table.agg(F.count("*"), F.count_distinct("country"), F.coalesce(F.sum("improving"), F.lit(0))).first()
        assert (r["row_count"], r["countries"], r["improving_rows"]) == tuple(want), moment


def test_runs_equal_single_rows(spark):
    random = np.random.default_rng(6)
    # Made up for the test: repeats of 0 to 5 equal rows per dataset, country and year.
    rows = []
    for name, country, year in itertools.product("xyz", ["A", "B"], range(2000, 2008)):
        value = [float(random.integers(-2, 4)), float("inf")][random.random() < 0.1]
        rows += [(name, country, year, False, value)] * int(random.integers(0, 6))
    silver = spark.createDataFrame(rows, "dataset_name string, country string, year long, is_aggregate_region boolean, value double")
    wide = P.align(silver, [(n, n) for n in "xyz"])
    w = P.entity_window()
    want = []
    for n in "xyz":
        want += wide.select(F.lit(n), "country", "year", n, *[F.lag(n, k).over(w) for k in (1, 2, 3)], P.trailing_mean(n, w), P.pct_change(n, w)).collect()
    got = gold.long_features(silver, list("xyz")).collect()
    text = lambda r: tuple(round(v, 9) if isinstance(v, float) else v for v in r)
    assert sorted(map(text, got), key=str) == sorted(map(text, want), key=str)


def test_a_missing_measure_is_left_out(spark):
    panel = spark.createDataFrame([("A", 2000, 2.0), ("A", 2001, 1.0)], "country string, year long, death_rate_per_100k double")
    found = P.add_window_features(panel)
    assert found.columns == ["country", "year", "death_rate_per_100k", *[f"death_rate_per_100k_lag{k}" for k in (1, 2, 3)],
                             "death_rate_per_100k_rolling3", "death_rate_per_100k_yoy_pct"]
    assert found.where("year = 2001").first()["death_rate_per_100k_yoy_pct"] == -50.0
