"""Large files, busy keys and groups with many values, spread over many tasks."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from resalekit.operators.joins import join_hot_keys, join_lookup
from resalekit.operators.rows import duplicate_groups
from resalekit.operators.summaries import Measure, finish_groups, narrow_values, partial_groups, summarize
from resalekit.plans import analytics, proximity
from resalekit.schemas import RAW_COLUMNS
from resalekit.sources import sinks
from resalekit.sources.csv_files import landed_lines
from resalekit.sources.tables import spread


@pytest.fixture()
def small_splits(spark):
    """Splits of a few hundred bytes, so that a small file is read as a large one would be."""
    settings = {"spark.sql.files.maxPartitionBytes": "400b", "spark.sql.files.openCostInBytes": "100b"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_are_numbered_across_splits(spark, scratch, small_splits):
    """Made-up files with both kinds of line ends, empty lines and a lone carriage return."""
    rng = random.Random(1)
    files = {
        "long.csv": "\n".join(f"{i}," + "x" * rng.randrange(60) for i in range(900)),
        "windows.csv": "month,town\r\n2020-01,A\r\n\r\nlast\rpart\r\n",
        "empty.csv": "",
        "header only.csv": "month,town\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as file:
            file.write(text)
    lines = landed_lines(spark, scratch)
    assert lines.rdd.getNumPartitions() > 20
    got = sorted((os.path.basename(r.file_path).replace("%20", " "), r.line_no, r.line) for r in lines.collect())
    expected = []
    for name, text in files.items():
        if not text:
            continue
        rows = text.removesuffix("\n").split("\n")
        expected += [(name, i, line.removesuffix("\r")) for i, line in enumerate(rows, 1)]
    assert got == sorted(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_keys_join_like_all_others(spark, how):
    rng = random.Random(2)
    streets = ["BUSY"] * 600 + [None] * 300 + [f"S{rng.randrange(200)}" for _ in range(400)]
    facts = spark.createDataFrame(list(enumerate(streets)), "sale int, street string").repartition(8)
    rows = [(f"S{i}", i) for i in range(0, 300, 2)] + [("BUSY", 1), ("BUSY", 2), (None, 3)]
    lookup = spark.createDataFrame(rows, "name string, place int")
    plain = facts.join(lookup, F.col("street") == F.col("name"), how)
    for joined in (join_hot_keys(facts, lookup, "street", "name", how), join_lookup(facts, lookup, ("street", "name"), how, max_rows=10)):
        assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, plain.collect()))


def test_facts_of_a_hot_key_are_not_gathered(spark):
    """Half of all sales lie in one street; no task gets more than its share of them."""
    facts = spark.range(4_000).select("id", F.when(F.col("id") % 2 == 0, "BUSY").otherwise(F.concat(F.lit("S"), "id")).alias("street"))
    lookup = spark.createDataFrame([("BUSY", 1), ("S1", 2)], "name string, place int")
    joined = join_hot_keys(facts.repartition(8), lookup, "street", "name")
    most = joined.where("street = 'BUSY'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most <= 300


def test_narrowed_values_keep_medians_and_means(spark):
    """Groups with equal, few, many and extreme values, and without any."""
    rng = random.Random(3)
    rows = [("even", rng.random()) for _ in range(900)] + [("skewed", 10 ** rng.uniform(-3, 3)) for _ in range(901)]
    rows += [("same", 5.0)] * 50 + [("few", float(i % 7)) for i in range(90)] + [(None, rng.gauss(0, 1)) for _ in range(400)]
    rows += [("gaps", rng.choice([None, rng.random()])) for _ in range(300)] + [("none", None)] * 4 + [("two ends", -1.7e308), ("two ends", 1.7e308)]
    df = spark.createDataFrame(rows, "town string, ratio double").repartition(5)
    measures = [Measure("mean", "mean", F.when(F.abs("ratio") < 100, F.col("ratio")))]
    plain = {r.town: r for r in summarize(df, ["town"], measures, F.col("ratio")).collect()}
    partials = partial_groups(df, ["town"], measures, F.col("ratio"))
    narrow = narrow_values(partials, ["town"], measures, max_values=20, buckets=32)
    assert narrow.groupBy("town").count().agg(F.max("count")).first()[0] <= 22
    got = finish_groups(narrow, ["town"], measures).collect()
    assert len(got) == len(plain) == 8
    for r in got:
        values = sorted(v for t, v in rows if t == r.town and v is not None)
        assert r["median"] == (values[(len(values) - 1) // 2] if values else None)
        assert r.transaction_count == plain[r.town].transaction_count
        assert r["mean"] == pytest.approx(plain[r.town]["mean"])


def test_scan_that_keeps_most_cores_busy_is_not_moved(spark):
    cores = spark.sparkContext.defaultParallelism
    scan = spark.range(1000, numPartitions=max(1, cores - 1))
    assert spread(spark, scan).rdd.getNumPartitions() == max(1, cores - 1)
    assert spread(spark, spark.range(1000, numPartitions=1)).rdd.getNumPartitions() == (cores if cores > 2 else 1)


def test_places_are_searched_in_cells_that_hold_few(spark):
    rng = random.Random(3)
    places = [(f"P{i}", rng.choice(["STATION", "SCHOOL"]), 1.3 + rng.random() / 500, 103.8 + rng.random() / 500) for i in range(1500)]
    places = spark.createDataFrame(places, "place_name string, kind string, latitude double, longitude double")
    # All lie within about 200 m, so cells of a kilometre would compare every point with every place.
    assert proximity.CELL_WIDTHS_M[proximity.first_width(places)] < 100
    points = [(f"S{i}", 1.3 + rng.random() / 400, 103.8 + rng.random() / 400) for i in range(40)] + [("FAR", -40.0, 10.0)]
    points = spark.createDataFrame(points, "street_name string, latitude double, longitude double")
    lat, lon = F.col("p.latitude"), F.col("p.longitude")
    distance = proximity.great_circle_m(lat, lon, F.col("q.latitude"), F.col("q.longitude"))
    every = points.alias("p").crossJoin(places.alias("q")).groupBy("street_name", "kind").agg(F.min(F.struct(distance, "place_name")).alias("best"))
    expected = {(r.street_name, r.kind): r.best[1] for r in every.collect()}
    assert {(r.street_name, r.kind): r.place_name for r in proximity.nearest_places(points, places).collect()} == expected


def test_snapshot_files_stay_small(spark, scratch, monkeypatch):
    assert int(sinks.CSV_WRITE_OPTIONS["maxRecordsPerFile"]) <= 1_000_000
    monkeypatch.setitem(sinks.CSV_WRITE_OPTIONS, "maxRecordsPerFile", "100")
    rows = spark.range(1000, numPartitions=1).select(F.concat(F.lit("a\n"), "id").alias("text"))
    sinks.write_csv_snapshot(rows, f"{scratch}/snapshot")
    assert len([f for f in os.listdir(f"{scratch}/snapshot") if f.endswith(".csv")]) == 10
    back = sinks.read_csv_snapshot(spark, f"{scratch}/snapshot", rows.schema)
    assert sorted(r.text for r in back.collect()) == sorted(r.text for r in rows.collect())


def test_top_sales_are_picked_before_they_are_ranked(spark, scratch):
    """Made-up sales: one busy group with ties at the top, one with few sales, one of equal prices."""
    rng = random.Random(4)
    sold = [("A", rng.randrange(1000, 9000)) for _ in range(2000)] + [("A", 9000)] * 2 + [("B", 5), ("B", 7)] + [("C", 3)] * 4
    rows = [("2020-01", town, "3 ROOM", str(price)) for town, price in sold]
    raw = spark.createDataFrame(rows, "month string, town string, flat_type string, resale_price string")
    for c in RAW_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("timestamp" if c == "ingested_at" else "string"))
    raw.write.parquet(f"{scratch}/resale_raw.parquet")
    top = analytics.top_priced_sales(spark, scratch)
    got = Counter((r.town, r.resale_price, r.price_rank) for r in top.collect())
    expected = Counter()
    for town, price in sold:
        rank = 1 + sum(t == town and p > price for t, p in sold)
        if rank <= 3:
            expected[town, float(price), rank] += 1
    assert got == expected
    assert "_least" in top._jdf.queryExecution().executedPlan().toString()


def test_rows_that_occur_once_are_not_grouped_on_all_columns(spark):
    rows = [(i, "once") for i in range(500)] + [(1000, None)] * 3 + [(None, "twice")] * 2
    df = spark.createDataFrame(rows, "a int, b string")
    groups = duplicate_groups(df, ["a", "b"])
    assert sorted((r.copies, r.a, r.b) for r in groups.collect()) == [(2, None, "twice"), (3, 1000, None)]
    assert "LeftSemi" in groups._jdf.queryExecution().executedPlan().toString()


def test_trailing_median_copies_bands_and_not_prices(spark, scratch):
    """Made-up sales with many prices, some of them missing or unreadable, and a town without a name."""
    rng = random.Random(5)
    sold = [(f"20{20 + m // 12}-{m % 12 + 1:02d}", rng.choice(["A", "B", None]), rng.randrange(100_000, 160_000)) for m in range(0, 24, 2) for _ in range(60)]
    sold += [("2024-05", "D", "unknown"), ("2025-01", "B", -5)]
    rows = [(month, town, "3 ROOM", str(price)) for month, town, price in sold]
    raw = spark.createDataFrame(rows, "month string, town string, flat_type string, resale_price string")
    for c in RAW_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("timestamp" if c == "ingested_at" else "string"))
    raw.write.parquet(f"{scratch}/resale_raw.parquet")
    number = {month: int(month[:4]) * 12 + int(month[5:]) for month, _, _ in sold}
    expected = {}
    for month, town in {(m, t) for m, t, _ in sold}:
        held = [p for m, t, p in sold if t == town and 0 <= number[month] - number[m] < 12]
        prices = sorted(p for p in held if p != "unknown")
        expected[month, town] = (len(held), float(prices[(len(prices) - 1) // 2]) if prices else None)
    result = analytics.rolling_12m_median(spark, scratch)
    assert {(r.month.isoformat()[:7], r.town): (r.window_count, r.window_median) for r in result.collect()} == expected
    assert "_band" in result._jdf.queryExecution().executedPlan().toString()
