"""The skew-tolerant summary operator against brute force, on generated groups."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from resalekit.operators import summaries
from resalekit.operators.summaries import Measure, finish_groups, merge_partials, partial_groups, summarize


def brute(rows):
    """Per key: row count, lower median of non-NULL values, mean of non-NULL values."""
    out = {}
    for k, v in rows:
        out.setdefault(k, []).append(v)
    result = {}
    for k, vs in out.items():
        vals = sorted(x for x in vs if x is not None)
        median = vals[math.ceil(len(vals) / 2) - 1] if vals else None
        mean = sum(vals) / len(vals) if vals else None
        result[k] = (len(vs), median, mean)
    return result


values = st.one_of(st.none(), st.integers(min_value=-5, max_value=30).map(float))
rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), values), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(rows_strategy)
def test_lower_median_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    got = summarize(df, ["k"], [Measure("mean", "mean", F.col("v"))], median_of=F.col("v"), median_name="median")
    result = {r.k: (r.transaction_count, r.median, r.mean) for r in got.collect()}
    expected = brute(rows)
    assert result.keys() == expected.keys()
    for k, (n, median, mean) in expected.items():
        gn, gmedian, gmean = result[k]
        assert gn == n and gmedian == median
        assert (gmean is None and mean is None) or math.isclose(gmean, mean, rel_tol=1e-12, abs_tol=1e-12)


def test_result_does_not_depend_on_partitioning(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abcde"), float(rng.randint(0, 50))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double")
    one = sorted(tuple(r) for r in summarize(df.coalesce(1), ["k"], median_of=F.col("v")).collect())
    many = sorted(tuple(r) for r in summarize(df.repartition(7), ["k"], median_of=F.col("v")).collect())
    assert one == many


def test_hot_group_is_exact(spark):
    # One key holds most rows, as a hot street would.
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 999))) for _ in range(20000)] + [("cold", 1.0), ("cold", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    got = {r.k: r.median for r in summarize(df, ["k"], median_of=F.col("v"), median_name="median").collect()}
    assert got == {k: m for k, (_, m, _) in brute(rows).items()}


def test_merged_partials_equal_the_whole(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), rng.choice([None, float(rng.randint(0, 20))])) for _ in range(500)]
    measures = [Measure("mean", "exact_mean", F.col("v")), Measure("lo", "min", F.col("v"))]
    df = spark.createDataFrame(rows, "k string, v double")
    first, second = df.randomSplit([0.5, 0.5], seed=1)
    merged = merge_partials(
        partial_groups(first, ["k"], measures, F.col("v")).unionByName(partial_groups(second, ["k"], measures, F.col("v"))),
        ["k"],
        measures,
    )
    whole = summarize(df, ["k"], measures, median_of=F.col("v"))
    assert sorted(tuple(r) for r in finish_groups(merged, ["k"], measures, True, "median").collect()) == sorted(
        tuple(r) for r in whole.collect()
    )


def test_tasks_that_group_sales_stay_small_when_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(summaries, "ROWS_PER_TASK", 100)
    df = spark.range(5000).select((F.col("id") % 7).alias("k"), (F.col("id") % 1900).cast("double").alias("v"))
    measures = [summaries.Measure("mean", "exact_mean", F.col("v"))]
    tasks = summaries.tasks_for(df)
    assert tasks == 50
    dealt = summaries.partial_groups(df, ["k"], measures, F.col("v"), tasks)
    assert dealt.rdd.getNumPartitions() == 50
    assert max(dealt.rdd.glom().map(len).collect()) < 300
    whole = summaries.finish_groups(summaries.partial_groups(df, ["k"], measures, F.col("v")), ["k"], measures)
    merged = summaries.merge_partials(dealt, ["k"], measures, tasks)
    assert sorted(summaries.finish_groups(merged, ["k"], measures, tasks=tasks).collect()) == sorted(whole.collect())
