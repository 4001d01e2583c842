"""The feature panel on the golden inputs, plus the edge cases of alignment and changes."""

from __future__ import annotations

import pytest

from strata.operators import panel as P
from strata.presets import GOLD_COLUMNS

SILVER_SCHEMA = "dataset_name string, country string, year bigint, value double, is_aggregate_region boolean"
INF = float("inf")
DEATHS = {("Kenya", 2000): 100, ("Kenya", 2001): 50, ("Kenya", 2002): 150, ("Kenya", 2004): 75, ("Kenya", 2005): 75,
          ("Peru", 2000): 0, ("Peru", 2001): 0, ("Peru", 2002): 5, ("World", 2008): 1000}
RATE = {("Kenya", 2000): 8, ("Kenya", 2001): 4, ("Kenya", 2004): 6, ("Kenya", 2005): 3,
        ("Peru", 2000): 0, ("Peru", 2001): 2, ("Peru", 2002): 0}
INC = {("India", 2002): 20, ("Kenya", 2000): 300, ("Kenya", 2001): 280}


def silver(spark, tables):
    data = []
    for ds, cells in tables.items():
        for (c, y), v in cells.items():
            data.append((ds, c, y, float(v), c == "World"))
    return spark.createDataFrame(data, SILVER_SCHEMA)


def golden(spark):
    return silver(spark, {"malaria_deaths_who": DEATHS, "malaria_death_rate": RATE, "malaria_incidence": INC})


N = None
# country, year: deaths lag1..3, rate lag1, inc lag1, deaths rolling, rate rolling, deaths yoy, rate yoy,
# region, year normalised, improving.
EXPECTED = {
    ("India", 2002): (N, N, N, N, N, N, N, N, N, "SEARO", 0.25, 0),
    ("Kenya", 2000): (N, N, N, N, N, N, N, N, N, "AFRO", 0.0, 0),
    ("Kenya", 2001): (100, N, N, 8, 300, 100, 8, -50, -50, "AFRO", 0.125, 1),
    ("Kenya", 2002): (50, 100, N, 4, 280, 75, 6, 200, N, "AFRO", 0.25, 0),
    ("Kenya", 2004): (150, 50, 100, N, N, 100, 6, -50, N, "AFRO", 0.5, 0),
    ("Kenya", 2005): (75, 150, 50, 6, N, 275 / 3, 5, 0, -50, "AFRO", 0.625, 1),
    ("Peru", 2000): (N, N, N, N, N, N, N, N, N, "OTHER", 0.0, 0),
    ("Peru", 2001): (0, N, N, 0, N, 0, 0, N, INF, "OTHER", 0.125, 0),
    ("Peru", 2002): (0, 0, N, 2, N, 0, 1, INF, -100, "OTHER", 0.25, 1),
    ("World", 2008): (N, N, N, N, N, N, N, N, N, "OTHER", 1.0, 0),
}


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return a == pytest.approx(b, rel=1e-12)


def test_golden_panel(spark):
    gold = P.gold_features(golden(spark))
    assert tuple(gold.columns) == GOLD_COLUMNS
    rows = gold.collect()
    assert len(rows) == 10
    for r in rows:
        got = (
            r["deaths_lag1"], r["deaths_lag2"], r["deaths_lag3"], r["death_rate_per_100k_lag1"], r["incidence_per_1000_lag1"],
            r["deaths_rolling3"], r["death_rate_per_100k_rolling3"], r["deaths_yoy_pct"], r["death_rate_per_100k_yoy_pct"],
            r["who_region"], r["year_normalized"], r["improving"],
        )
        want = EXPECTED[(r["country"], r["year"])]
        assert all(close(a, b) for a, b in zip(got, want)), (r["country"], r["year"], got, want)
    summary = P.summarize(gold).first()
    assert tuple(summary) == (10, 22, 4, 2000, 2008)


def test_single_year_scales_to_null(spark):
    gold = P.gold_features(silver(spark, {"malaria_deaths_who": {("A", 2000): 1, ("B", 2000): 2}}))
    assert [r["year_normalized"] for r in gold.collect()] == [None, None]


def test_repeated_keys_give_every_combination(spark):
    data = [
        ("malaria_deaths_who", "A", 2000, 1.0, False),
        ("malaria_deaths_who", "A", 2000, 2.0, False),
        ("malaria_death_rate", "A", 2000, 3.0, False),
        ("malaria_death_rate", "A", 2000, 4.0, False),
        ("malaria_incidence", "B", 2001, 5.0, False),
    ]
    panel = P.align(spark.createDataFrame(data, SILVER_SCHEMA), P.preset_measures())
    got = sorted((r["country"], r["deaths"], r["death_rate_per_100k"], r["incidence_per_1000"]) for r in panel.collect())
    assert got == [("A", 1.0, 3.0, None), ("A", 1.0, 4.0, None), ("A", 2.0, 3.0, None), ("A", 2.0, 4.0, None), ("B", None, None, 5.0)]


def test_zero_base_then_negative_is_minus_infinity(spark):
    gold = P.gold_features(silver(spark, {"malaria_death_rate": {("A", 2000): 0, ("A", 2001): -1}}))
    rows = {r["year"]: r for r in gold.collect()}
    assert rows[2001]["death_rate_per_100k_yoy_pct"] == -INF
    assert rows[2001]["improving"] == 1


def test_infinite_values_do_not_count_in_the_trailing_mean(spark):
    gold = P.gold_features(silver(spark, {"malaria_deaths_who": {("A", 2000): INF, ("A", 2001): 4, ("A", 2002): 1}}))
    rows = {r["year"]: r["deaths_rolling3"] for r in gold.collect()}
    assert rows == {2000: None, 2001: None, 2002: 4.0}


def test_changing_a_row_never_changes_its_own_or_earlier_lags(spark):
    base = {("A", y): y - 1990 for y in range(1990, 2000)}
    changed = dict(base)
    changed[("A", 1995)] = 1000
    cols = [c for c in GOLD_COLUMNS if "lag" in c or "rolling" in c]
    before = {r["year"]: tuple(r[c] for c in cols) for r in P.gold_features(silver(spark, {"malaria_deaths_who": base})).collect()}
    after = {r["year"]: tuple(r[c] for c in cols) for r in P.gold_features(silver(spark, {"malaria_deaths_who": changed})).collect()}
    assert all(before[y] == after[y] for y in range(1990, 1996))


def window_children(plan: str) -> list[str]:
    """For every Window node of a physical plan string, the first exchange found below it."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1 :] if "Exchange" in x), "")
            found.append(below)
    return found


def test_gold_plan_has_one_partitioned_window_and_no_python(spark):
    gold = P.gold_features(golden(spark))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert not any(w in plan for w in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"))
    exchanges = window_children(plan)
    assert len(exchanges) == 1
    assert "hashpartitioning(country" in exchanges[0]
    assert "SinglePartition" not in exchanges[0]
