"""The price model beats its baseline on held-out recent sales; the forecast is well formed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from resalekit.plans import models, marts


def median_relative_error(rows, key):
    errs = sorted(abs(getattr(r, key) - r.resale_price) / r.resale_price for r in rows)
    return errs[(len(errs) - 1) // 2]


def test_model_beats_baseline_and_is_deterministic(spark, sf01, scratch):
    preds = models.resale_price_model(spark, sf01, warehouse=os.path.join(scratch, "wh")).collect()
    assert preds and all(r.predicted_price is not None and r.predicted_price > 0 for r in preds)
    sales = models.features(models.usable_sales(marts.staged_sales(spark, sf01)))
    cut = F.lit(models.TEST_FROM).cast("date")
    base = models.baseline_prediction(sales.where(F.col("month") < cut), sales.where(F.col("month") >= cut)).collect()
    assert len(base) == len(preds)
    model_err = median_relative_error(preds, "predicted_price")
    base_err = median_relative_error([r for r in base if r._baseline is not None], "_baseline")
    assert model_err <= 0.9 * base_err
    again = models.resale_price_model(spark, sf01, warehouse=os.path.join(scratch, "wh2")).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, preds))
    assert os.path.isdir(os.path.join(scratch, "wh", "resale_price_model"))


def test_forecast_beats_repeating_the_last_median_on_held_out_quarters(spark, sf01):
    trends = marts.quarterly_trends_frame(marts.staged_sales(spark, sf01)).where("median_resale_price > 0").cache()
    quarters = sorted(r.quarter for r in trends.select("quarter").distinct().collect() if r.quarter)
    held_out = quarters[-4:]
    rows = models.forecast_medians(trends.where(F.col("quarter") < held_out[0])).collect()
    assert min(r.quarter for r in rows) > quarters[-5] and all(1 <= r.horizon <= 4 for r in rows)
    true = {(r.town, r.flat_type, r.quarter): r.median_resale_price for r in trends.collect() if r.quarter in held_out}
    pairs = [(true[k], r) for r in rows if (k := (r.town, r.flat_type, r.quarter)) in true]
    errors = [sorted(abs(getattr(r, c) / t - 1) for t, r in pairs) for c in ("forecast_median", "last_median")]
    (ours, last), n = errors, len(pairs)
    assert n > 100 and ours[n // 2] < last[n // 2] and sum(ours) < sum(last), [(e[n // 2], sum(e) / n) for e in errors]
