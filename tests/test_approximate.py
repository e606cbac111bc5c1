"""Sketch-based queries checked against exact answers within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from resalekit.plans import analytics, marts


def _ranks_ok(values, picked, target, slack):
    """True when ``picked`` sits at some position r with |r - target| <= slack (1-based)."""
    positions = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= slack for r in positions)


def test_approx_group_median_within_rank_error(spark, sf01):
    approx = {(r.month, r.town, r.flat_type): r for r in analytics.approx_group_median(spark, sf01).collect()}
    joined = marts.monthly_joined(marts.staged_sales(spark, sf01), marts.staged_locations(spark, sf01))
    exact = joined.groupBy("month", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("resale_price")).alias("prices")
    )
    checked = 0
    for r in exact.collect():
        a = approx[(r.month, r.town, r.flat_type)]
        assert a.transaction_count == r.n_rows
        prices = [round(p) for p in r.prices]
        if not prices:
            assert a.approx_median_price is None
            continue
        n = len(prices)
        assert _ranks_ok(prices, a.approx_median_price, math.ceil(n / 2), math.floor(0.01 * n))
        checked += 1
    assert checked > 1000


def test_approx_deciles_within_rank_error_and_monotone(spark, sf01):
    got = {}
    for r in analytics.approx_price_deciles(spark, sf01).collect():
        got.setdefault(r.town, {})[r.decile] = (r.n, r.price_per_sqm)
    staged = marts.staged_sales(spark, sf01).where(F.col("town").isNotNull())
    values = staged.select("town", F.try_divide("resale_price", "floor_area_sqm").alias("v")).where(F.col("v").isNotNull())
    exact = values.groupBy("town").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect()
    assert {r.town for r in exact} == set(got)
    for r in exact:
        n = len(r.vs)
        deciles = got[r.town]
        assert sorted(deciles) == list(range(1, 10))
        picks = [deciles[d][1] for d in range(1, 10)]
        assert picks == sorted(picks)
        for d in range(1, 10):
            assert deciles[d][0] == n
            assert _ranks_ok(r.vs, deciles[d][1], math.ceil(d * n / 10), math.floor(0.01 * n))


def test_approx_distinct_streets_within_tolerance(spark, sf01):
    got = {r.town: (r.staged_rows, r.approx_streets) for r in analytics.approx_distinct_streets(spark, sf01).collect()}
    exact = (
        marts.staged_sales(spark, sf01)
        .groupBy("town")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("street_name").alias("streets"))
        .collect()
    )
    for r in exact:
        rows, est = got[r.town]
        assert rows == r.rows
        tolerance = 1 if r.streets < 20 else 0.05 * r.streets
        assert abs(est - r.streets) <= tolerance
