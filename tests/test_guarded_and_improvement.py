"""Refreshes that skip damaged snapshots, and the forecast of falling death rates; rows made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from strata.plans.guarded import guarded_refresh_run
from strata.plans.improvement import changes, probability_of_fall, publish_improvement
from strata.plans.refresh import full_refresh_run
from strata.presets import FEATURE_PRESET
from strata.sources.tables import DatasetSpec

SPECS = [DatasetSpec(p.dataset_name, "u", p.measure_column, p.measure, p.silver_name, "b", None, True) for p in FEATURE_PRESET]
ROWS = "dataset_name string, snapshot_id string, source_file string, line_no long, record map<string,string>"
MANIFEST = (
    "dataset_name string, snapshot_id string, path string, modified timestamp, fetched_at timestamp, record_count long")


def bronze(spark, snapshots):
    """(spec, day, value, year text, claimed records) as bronze rows and manifest rows; two records each."""
    rows, manifest = [], []
    for spec, day, value, year, claimed in snapshots:
        sid, path = f"202601{day:02}_000000", f"{spec.dataset_name}/{day}"
        rows += [(spec.dataset_name, sid, path, k, {"Entity": e, "Year": year, spec.measure_column: value}) for k, e in ((1, "A"), (2, "B"))]
        manifest.append((spec.dataset_name, sid, path, dt.datetime(2026, 1, day), dt.datetime(2026, 1, day), claimed))
    return spark.createDataFrame(rows, ROWS), spark.createDataFrame(manifest, MANIFEST)


def test_damaged_snapshots_are_skipped(spark, work_dir):
    good = [(s, 1, "1", "2000", 2) for s in SPECS]
    same = lambda tables: (sorted(map(tuple, tables.read("features").collect()), key=str),
                           sorted(map(tuple, tables.read(*[f"silver/{s.silver_name}" for s in SPECS]).collect())))
    sound = guarded_refresh_run(*bronze(spark, good), SPECS, f"{work_dir}/a")
    assert same(sound) == same(full_refresh_run(*bronze(spark, good), SPECS, f"{work_dir}/b"))
    before = same(sound)
    a, b, c = SPECS
    worse = [(a, 2, "2", "2000", 3), (a, 3, "x", "2000", 2), (b, 2, "2", "2000.5", 2)]  # short, nothing left, fails
    tables = guarded_refresh_run(*bronze(spark, good + worse), SPECS, f"{work_dir}/a")
    assert same(tables) == before
    report = {r["dataset_name"]: tuple(r)[1:] for r in tables.read("report").collect()}
    assert report == {
        a.dataset_name: ("20260103_000000", "20260101_000000", ["20260103_000000", "20260102_000000"], 2),
        b.dataset_name: ("20260102_000000", "20260101_000000", ["20260102_000000"], 2),
        c.dataset_name: ("20260101_000000", "20260101_000000", [], 2)}
    none = guarded_refresh_run(*bronze(spark, [(a, 2, "2", "2000", 3), (b, 4, "9", "2000", 2), (c, 4, "9", "2000", 2)]), SPECS, f"{work_dir}/a")
    assert same(none)[0] == before[0] and {r["value"] for r in none.read(f"silver/{b.silver_name}").collect()} == {9.0}
    assert [(r["used_id"], r["skipped"], r["row_count"]) for r in none.read("report").where(F.col("dataset_name") == a.dataset_name).collect()] == [
        (None, ["20260102_000000"], None)]


def rates(spark, countries=250, last=None):
    random = np.random.default_rng(4)
    rows = []
    for c in range(countries):
        series = 50 * np.exp(np.cumsum(random.normal(random.choice([-0.1, 0.05]), 0.05, 12)))
        if last is not None:
            series[-1] = last
        rows += [(f"c{c}", 2000 + k, float(v)) for k, v in enumerate(series) if k != c % 11]
    odd = [("one year", 2000, 1.0), ("two years", 2000, 0.0), ("two years", 2001, 0.0), ("odd", 2000, float("inf")), ("odd", 2001, None)]
    return spark.createDataFrame(rows + odd, "country string, year long, value double")


def test_forecast_of_falls_beats_the_overall_share(spark, work_dir):
    tables = publish_improvement(rates(spark), f"{work_dir}/a")
    found = {r["country"]: r for r in tables.read("forecast").collect()}
    assert len(found) == 251 and "one year" not in found and found["two years"]["fell"] == 0
    assert all(0 <= r[c] <= 1 for r in found.values() for c in ("held_out", "next_fall"))
    report = tables.read("models").first()
    assert report["held_out_error"] < 0.9 * report["baseline_error"] and report["countries"] == 251
    to_come = changes(rates(spark)).where("fell IS NULL")
    again = {r["country"]: r["probability"] for r in probability_of_fall(PipelineModel.load(report["folder"]), to_come).collect()}
    assert all(abs(again[c] - r["next_fall"]) < 1e-12 for c, r in found.items())

    other = {r["country"]: r for r in publish_improvement(rates(spark, last=1e6), f"{work_dir}/b").read("forecast").collect()}
    assert all(abs(other[c]["held_out"] - found[c]["held_out"]) < 1e-9 for c in found)
    assert {r["fell"] for r in other.values()} == {0}


def test_forecast_of_falls_without_any_history(spark, work_dir):
    tables = publish_improvement(rates(spark, countries=0), work_dir)
    (only,) = tables.read("forecast").collect()
    assert (only["country"], only["last_year"], only["fell"], round(only["held_out"], 6)) == ("two years", 2001, 0, 0.5)
    assert publish_improvement(rates(spark, countries=0).limit(0), work_dir).read("forecast").count() == 0
