"""Exact rank selection against NumPy, through few and many histogram rounds."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotspark.operators.selection import interpolated_quantile, values_at_ranks


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    v = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.exponential(size=1000) * 1e-9])
    w = rng.integers(1, 5, size=len(v))
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(v, w)], "v double, w long")
    return df, v, w


@pytest.mark.parametrize("buckets", [4096, 8])
def test_unweighted_ranks(values, buckets):
    df, v, _ = values
    ranks = [0, 1, 17, 499, 2000, len(v) - 1]
    got = values_at_ranks(df, "v", ranks, buckets=buckets)
    assert got == list(np.sort(v)[ranks])


@pytest.mark.parametrize("buckets", [4096, 8])
def test_weighted_ranks(values, buckets):
    df, v, w = values
    expanded = np.sort(np.repeat(v, w))
    ranks = [0, 5, 333, len(expanded) // 2, len(expanded) - 1]
    assert values_at_ranks(df, "v", ranks, "w", buckets=buckets) == list(expanded[ranks])


def test_interpolated_quantile(values):
    df, v, _ = values
    q, n = interpolated_quantile(df, "v", 0.05)
    assert n == len(v)
    assert q == pytest.approx(np.percentile(v, 5), abs=1e-15)


def test_out_of_range_rank(values):
    df, v, _ = values
    with pytest.raises(ValueError):
        values_at_ranks(df, "v", [len(v)])


@settings(max_examples=12, deadline=None)
@given(
    values=st.lists(st.sampled_from([-3.5, -1.0, 0.0, 0.0, 2.25, 1e-300, 7.0, 1e12]) | st.floats(-1e6, 1e6),
                    min_size=1, max_size=60),
    data=st.data(),
)
def test_ranks_match_numpy_for_any_values(spark, values, data):
    weights = data.draw(st.lists(st.integers(1, 5), min_size=len(values), max_size=len(values)))
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(values, weights)], "v double, w long")
    expanded = np.sort(np.repeat(np.array(values, dtype=float), weights))
    rank = data.draw(st.integers(0, len(expanded) - 1))
    got = values_at_ranks(df, "v", [rank], "w", buckets=4)
    assert got == [expanded[rank]]
