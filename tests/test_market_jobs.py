"""Comparable sales, price index, nearest places, archives, landed files and incremental runs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from resalekit.plans import geocoding, incremental, loading, marts, proximity, valuation
from resalekit.schemas import RAW_COLUMNS, RAW_SALES_SCHEMA, SOURCE_COLUMNS


def months_before(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + b.month - a.month


def test_comparable_sales_match_brute_force(spark, odd):
    sales = [
        r
        for r in marts.staged_sales(spark, odd).collect()
        if r.street_name is not None and r.flat_type is not None and (r.resale_price or 0) > 0 and (r.floor_area_sqm or 0) > 0
    ]
    groups = defaultdict(list)
    for r in sales:
        groups[r.street_name, r.flat_type].append(r)
    expected = Counter()
    for r in sales:
        near = [
            s.resale_price / s.floor_area_sqm
            for s in groups[r.street_name, r.flat_type]
            if 1 <= months_before(s.month, r.month) <= 12 and abs(round(s.floor_area_sqm * 1000) - round(r.floor_area_sqm * 1000)) <= 5000
        ]
        price = sum(near) / len(near) * r.floor_area_sqm if near else None
        expected[r.month, r.street_name, r.block, r.resale_price, len(near), price and round(price, 3)] += 1
    got = Counter(
        (r.month, r.street_name, r.block, r.resale_price, r.comparable_count, r.expected_price and round(r.expected_price, 3))
        for r in valuation.comparable_sales(spark, odd).collect()
    )
    assert got == expected


def test_price_index_ignores_the_mix_and_marks_unlinked_quarters(spark):
    rows = []
    for q, level in enumerate((1.0, 1.1, 1.3)):
        # The dear segment's share grows; its level alone must not move the index.
        rows += [(dt.date(2020, 1 + 3 * q, 1), "A", "3 ROOM", 100.0, 100_000 * level)] * (5 - q)
        rows += [(dt.date(2020, 1 + 3 * q, 1), "B", "3 ROOM", 100.0, 500_000 * level)] * (1 + 3 * q)
    rows += [(dt.date(2021, 1, 1), "C", "3 ROOM", 50.0, 90_000.0), (dt.date(2021, 1, 1), None, "3 ROOM", 50.0, 1.0)]
    staged = spark.createDataFrame(rows, "month date, town string, flat_type string, floor_area_sqm double, resale_price double")
    got = valuation.price_index(staged).orderBy("quarter").collect()
    assert [r.transaction_count for r in got] == [6, 8, 10, 1]
    assert [r.price_index for r in got[:3]] == pytest.approx([100, 110, 130])
    assert got[3].price_index is None
    assert valuation.price_index(staged.limit(0)).count() == 0


def test_nearest_places_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = [(f"S{i}", float(a), float(b)) for i, (a, b) in enumerate(rng.uniform((-1, 100), (2, 105), (60, 2)))]
    points.append(("FAR", -80.0, -170.0))
    places = [(f"P{i % 40}", "STATION", float(a), float(b)) for i, (a, b) in enumerate(rng.uniform((1, 103), (2, 104), (80, 2)))]
    places += [("Q2", "SCHOOL", 1.5, 103.5), ("Q1", "SCHOOL", 1.5, 103.5), ("Q1", "SCHOOL", 1.5, 103.5)]

    def metres(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * proximity.EARTH_RADIUS_M * math.asin(math.sqrt(h))

    found = proximity.nearest_places(
        spark.createDataFrame(points, "street_name string, latitude double, longitude double"),
        spark.createDataFrame(places, "place_name string, kind string, latitude double, longitude double"),
    ).collect()
    assert len(found) == 2 * len(points)
    position = {name: at for name, *at in points}
    for row in found:
        distance, name = min((metres(*position[row.street_name], a, b), n) for n, kind, a, b in places if kind == row.kind)
        assert (row.place_name, row.distance_m) == (name, pytest.approx(distance))


def test_archive_restores_every_character(spark, scratch):
    # Text made up to be hard to keep in a CSV file.
    texts = [None, "", " a\t", " b ", 'x,"y"', "back\\slash", '\\"', "two\nlines", "a\r\nb", "c\rd", "#e", '"', "NULL"]
    times = [dt.datetime(2025, 1, 6, 3, 0, 0, 123456), dt.datetime(2025, 1, 6, 9)]
    rows = [(*[texts[(i + k) % len(texts)] for k in range(11)], t) for i in range(len(texts)) for t in times] + [(*[None] * 11, times[0])] * 2
    raw = spark.createDataFrame(rows, RAW_SALES_SCHEMA)
    raw.write.parquet(f"{scratch}/resale_raw.parquet")
    for _ in range(2):
        back = loading.snapshot_and_restore(spark, scratch, f"{scratch}/archive", f"{scratch}/warehouse")
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, raw.collect()))


def test_archive_is_compressed(spark, scratch):
    rows = [(*[f"text {i % 7}"] * 11, dt.datetime(2025, 1, 6 + i % 2)) for i in range(4000)]
    spark.createDataFrame(rows, RAW_SALES_SCHEMA).write.parquet(f"{scratch}/resale_raw.parquet")
    assert loading.snapshot_and_restore(spark, scratch, f"{scratch}/archive", f"{scratch}/warehouse").count() == 4000
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/archive").select("path", "length")
    sizes = {r.path: r.length for r in files.collect() if "/load=" in r.path}
    assert all(path.endswith(".csv.gz") for path in sizes)
    assert 0 < sum(sizes.values()) < 4000 * 11 * len("text 1") / 10


def test_landed_files_are_enriched_with_their_own_columns(spark, sf001, scratch):
    got = geocoding.enrich_landed_files(spark, sf001, output=f"{scratch}/out", run_ts="2026-12-15T03:00:00+00:00")
    scan = loading.csv_scan(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/resale_csv_lines.parquet")
    without = [r.file_path for r in lines.where("line_no = 1").collect() if "street_name" not in r.line.split(",")]
    expected = scan.where(~F.col("file_path").isin(without))
    assert got.select("file_path", "line_no", *SOURCE_COLUMNS).exceptAll(expected).isEmpty()
    assert got.count() == expected.count() > 0
    assert got.where("latitude is not null").count() > 0
    written = spark.read.text(f"{scratch}/out")
    headers = lines.where((F.col("line_no") == 1) & ~F.col("file_path").isin(without))
    assert written.count() == got.count() + headers.count()
    assert written.where("value like '%,latitude,longitude'").count() == headers.count()


def test_recorded_calls_stop_at_a_final_answer(spark, sf001):
    got = geocoding.geocode_resolver_run(spark, sf001).orderBy("street_name", "attempt").collect()
    recorded = {(r.street_name, r.call_no): r for r in spark.read.parquet(f"{sf001}/geocoder_answers.parquet").collect()}
    expected = []
    for (street,) in spark.read.parquet(f"{sf001}/resale_raw.parquet").select("street_name").dropna().distinct().collect():
        for attempt in (1, 2, 3):
            answer = recorded.get((street, attempt))
            status = answer.status_code if answer else None
            expected.append((street, attempt, status, answer.body if status is not None else None))
            if status not in (None, 429):
                break
    assert sorted(((r.street_name, r.attempt, r.status_code, r.body) for r in got), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert all(a.requested_at < b.requested_at for a, b in zip(got, got[1:]) if a.street_name == b.street_name)


def test_incremental_refresh_keeps_the_fullest_export_of_each_record(spark, sf001, scratch):
    got = incremental.incremental_refresh(spark, sf001, "2026-12-15", scratch)
    first = sorted(map(tuple, got.collect()), key=str)
    most = Counter()
    for row, n in Counter(map(tuple, spark.read.parquet(f"{sf001}/resale_exports.parquet").select(*RAW_COLUMNS).collect())).items():
        most[row[:-1]] = max(most[row[:-1]], n)
    kept = spark.read.parquet(f"{scratch}/sales_dedup").select(*SOURCE_COLUMNS)
    assert Counter(map(tuple, kept.collect())) == most
    again = incremental.incremental_refresh(spark, sf001, "2026-12-15", scratch)
    assert sorted(map(tuple, again.collect()), key=str) == first
