"""Properties that must hold for any input, checked on generated rows."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripfare.operators.cleaning import apply_fill_values
from tripfare.operators.histogram import equal_width_histogram
from tripfare.operators.sampling import train_test_split

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(values=st.lists(finite, min_size=1, max_size=60), bins=st.integers(min_value=1, max_value=12))
def test_histogram_counts_match_numpy(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = equal_width_histogram(df, "v", bins).collect()
    counts, _ = np.histogram(np.array(values), bins=bins)
    assert [r.trip_count for r in rows] == counts.tolist()
    assert sum(r.trip_count for r in rows) == len(values)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.just(math.nan), finite), min_size=1, max_size=40), fill=finite)
def test_fill_changes_only_missing_values(spark, values, fill):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    out = {r.i: r.v for r in apply_fill_values(df, {"v": fill}).collect()}
    for i, v in enumerate(values):
        if v is None or math.isnan(v):
            assert out[i] == fill
        else:
            assert out[i] == v


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=80), parts=st.integers(1, 7))
def test_split_is_disjoint_exhaustive_and_partition_independent(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "trip_id bigint")
    a = sorted(tuple(r) for r in train_test_split(df).collect())
    b = sorted(tuple(r) for r in train_test_split(df.repartition(parts)).collect())
    assert a == b and len(a) == len(keys)
    for _, side, fold in a:
        assert (side == "train" and fold in (0, 1, 2)) or (side == "test" and fold is None)
