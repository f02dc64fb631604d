"""Estimates checked against exact answers computed from the full report."""

import math

from compare import data_dir
from fieldscope.plans import warehouse as wh


def exact_shares(spark, folder):
    freq = wh.freq_all_activity_job(spark, folder)
    total = {}
    counts = {}
    for r in freq.filter("Stats_Type = 'Frequency'").collect():
        counts[(r[0], r[1])] = r[3]
        total[r[0]] = total.get(r[0], 0) + r[3]
    return {k: 100.0 * v / total[k[0]] for k, v in counts.items()}


def test_approx_top_values_bounds(spark):
    folder = data_dir("sf0.01")
    truth = exact_shares(spark, folder)
    got = {(r[0], r[1]): r[2] for r in wh.activity_approx_top_values(spark, folder).collect()}
    for key, share in truth.items():
        if share >= 1.0:
            assert key in got, key
        if share < 0.5:
            assert key not in got, key
    for key, share in got.items():
        assert abs(share - truth[key]) <= 0.1


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    activity = wh.table(spark, folder, wh.ACTIVITY)
    got = {r[0]: r[1] for r in wh.activity_approx_distinct(spark, folder).collect()}
    overview = {r[0]: r[3] for r in wh.activity_column_overview(spark, folder).collect()}
    assert set(got) == set(activity.columns)
    for column, exact in overview.items():
        if exact < 100:
            assert got[column] == exact, column
        else:
            assert abs(got[column] - exact) <= 0.05 * exact, column


def test_quantiles_are_values_near_their_rank(spark):
    folder = data_dir("sf0.01")
    activity = wh.table(spark, folder, wh.ACTIVITY)
    rows = {r[0]: r for r in wh.activity_approx_quantiles(spark, folder).collect()}
    for column in ("deals", "revenue", "unit_price", "rating"):
        values = sorted(
            float(r[0]) for r in activity.select(column).collect() if r[0] is not None and not math.isnan(float(r[0]))
        )
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = rows[column][name]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (column, name)


def test_sampled_profile_scales_counts(spark):
    folder = data_dir("sf0.1")
    rows = {(r[0], r[1], r[2]): r[3] for r in wh.activity_sampled_profile(spark, folder).collect()}
    total = wh.table(spark, folder, wh.ACTIVITY).count()
    estimate = rows[("activity_id", "Number", "count")]
    assert abs(estimate - total) <= 0.15 * total
    financed = sum(v for (c, _, s), v in rows.items() if c == "financed" and s == "Frequency")
    assert abs(financed - total) <= 0.15 * total
