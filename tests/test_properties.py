"""Properties of the exact rank statistics on random samples: equal to a
brute-force sort, ordered (min <= q1 <= median <= q3 <= max), outliers above
the fence, and unchanged by how the rows are partitioned."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators.boxplot import box_plot
from tarmac.operators.ranks import quantiles

samples = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 40).map(float))),
    min_size=1, max_size=60)


def _brute(values: list[float], delayed_only: bool):
    vals = sorted(v for v in values if v is not None and (v > 0 or not delayed_only))
    n = len(vals)
    if n == 0:
        return (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0.0, [])
    def q(p: float) -> float:
        return vals[math.floor(n * p)]
    fence = q(0.75) + 1.5 * (q(0.75) - q(0.25))
    return (vals[0], vals[-1], q(0.5), q(0.25), q(0.75), sum(vals) / n, n, fence,
            [v for v in vals if v > fence])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=samples, delayed_only=st.booleans(), parts=st.integers(1, 5))
def test_box_plot_equals_brute_force(spark, rows, delayed_only, parts):
    df = spark.createDataFrame(rows, "g int, DepDelayMinutes double").repartition(parts)
    got = {r.g: r for r in box_plot(df, ["g"], delayed_only=delayed_only).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    groups = {g: vs for g, vs in groups.items() if any(v is not None for v in vs)}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        want = _brute(vs, delayed_only)
        r = got[g]
        assert (r.min_delay, r.max_delay, r.median, r.q1, r.q3) == want[:5]
        assert abs(r.mean_delay - want[5]) < 1e-9
        assert (r.n, r.fence, list(r.outliers)) == (want[6], want[7], want[8])
        assert r.min_delay <= r.q1 <= r.median <= r.q3 <= r.max_delay
        assert all(o > r.fence for o in r.outliers)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=samples)
def test_quantiles_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"p10": 0.1, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in quantiles(df, ["g"], "v", probs).collect()}
    for g in got:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for name, p in probs.items():
            assert getattr(got[g], name) == vals[math.floor(len(vals) * p)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(moments=st.lists(st.tuples(st.floats(50, 500), st.floats(-5000, 20000)), min_size=1,
                        max_size=30))
def test_vectorized_descent_equals_fold(spark, moments):
    from pyspark.sql import functions as F
    from tarmac.operators.trend import descend_udf, sgd_fold
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(moments)] + [(-1, None, None)],
                               "i int, a double, b double")
    got = df.select("i", sgd_fold(F.col("a"), F.col("b")).alias("f"),
                    descend_udf()(F.col("a"), F.col("b")).alias("v")).collect()
    for r in got:
        if r.i >= 0:
            assert (r.f.w, r.f.t) == (r.v.w, r.v.t)
