"""Property tests: the alignment equals a brute-force product per key, whatever the input order."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import panel as P

SILVER_SCHEMA = "dataset_name string, country string, year bigint, value double, is_aggregate_region boolean"
DATASETS = [ds for ds, _ in P.preset_measures()]

cells = st.lists(
    st.tuples(st.sampled_from(DATASETS), st.sampled_from(["A", "a", "World", ""]), st.integers(2000, 2004), st.integers(-2, 3)),
    min_size=0,
    max_size=25,
)


def brute_force(rows):
    by_key = defaultdict(lambda: defaultdict(list))
    for ds, c, y, v in rows:
        by_key[(c, y, c == "World")][ds].append(float(v))
    out = Counter()
    for (c, y, flag), per_ds in by_key.items():
        lists = [per_ds.get(ds) or [None] for ds in DATASETS]
        for d in lists[0]:
            for r in lists[1]:
                for i in lists[2]:
                    out[(c, y, d, flag, r, i)] += 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=cells, parts=st.integers(1, 4))
def test_alignment_is_the_product_of_repeated_keys(spark, rows, parts):
    data = [(ds, c, y, float(v), c == "World") for ds, c, y, v in rows]
    df = spark.createDataFrame(data, SILVER_SCHEMA).repartition(parts)
    got = Counter(tuple(r) for r in P.align(df, P.preset_measures()).collect())
    assert got == brute_force(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(DATASETS), st.sampled_from(["A", "B"]), st.integers(1990, 2010), st.integers(-3, 9)), max_size=30, unique_by=lambda r: (r[0], r[1], r[2])))
def test_features_ignore_input_order_and_partitioning(spark, rows):
    data = [(ds, c, y, float(v), False) for ds, c, y, v in rows]
    one = spark.createDataFrame(data, SILVER_SCHEMA).coalesce(1)
    many = spark.createDataFrame(list(reversed(data)), SILVER_SCHEMA).repartition(3)
    a = Counter(tuple(r) for r in P.gold_features(one).collect())
    b = Counter(tuple(r) for r in P.gold_features(many).collect())
    assert a == b
