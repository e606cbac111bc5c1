"""Export history, incremental summaries, slices, segments, misspelt streets and the catalog."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from resalekit.operators.geocode import classify_responses
from resalekit.operators.resolver import SLACK, Timetable
from resalekit.operators.similar_names import closest_names
from resalekit.plans import catalog, exports, exports_sql, incremental, marts, pipeline, segments, segments_sql, slices
from resalekit.schemas import LOOKUP_COLUMNS, RAW_COLUMNS, RAW_SALES_SCHEMA, SOURCE_COLUMNS
from tests.compare import assert_matches

AS_OF = "2026-12-15"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(exports.export_history(spark, path), exports_sql.EXPORT_HISTORY_SQL, path)
    assert_matches(segments.misspelt_streets(spark, path), segments_sql.MISSPELT_STREETS_SQL, path)


def test_history_gives_back_every_export(spark, scratch):
    """Made-up exports: records come, go, return and change their number of copies."""
    rng = random.Random(4)
    loads = [dt.datetime(2026, m, 6, tzinfo=dt.timezone.utc) for m in range(1, 6)]
    rows = [("2026-01", f"T{i % 5}", None, str(i), *[None] * 7, at) for at in loads for i in range(40) for _ in range(rng.randrange(3))]
    table = spark.createDataFrame(rows, RAW_SALES_SCHEMA)
    warehouse = f"{scratch}/wh"
    # The exports arrive one by one, and the first run sees only two of them.
    for n in (2, 3, 5, 5):
        table.where(table.ingested_at <= loads[n - 1]).write.mode("overwrite").parquet(f"{scratch}/resale_exports.parquet")
        versions = exports.export_history(spark, scratch, warehouse)
    at_once = exports.export_history(spark, scratch)
    assert Counter(map(tuple, versions.collect())) == Counter(map(tuple, at_once.collect()))
    for at in loads:
        held = Counter(map(tuple, exports.as_exported(versions, at.isoformat()).collect()))
        assert held == Counter(row[:-1] for row in rows if row[-1] == at)


def rows_of(df, columns):
    return sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()], key=str)


def test_incremental_summaries_equal_a_full_rebuild(spark, sf001, scratch):
    incremental.incremental_refresh(spark, sf001, AS_OF, scratch)
    kept = spark.read.parquet(f"{scratch}/sales_dedup").select(*RAW_COLUMNS)
    lookup = spark.read.parquet(f"{scratch}/street_lookup").select(*LOOKUP_COLUMNS)
    pipeline.build_marts_from(spark, kept, lookup, f"{scratch}/full", AS_OF)
    for name, columns in (
        ("monthly_summary", marts.MONTHLY_COLUMNS),
        ("affordability_index", marts.AFFORDABILITY_COLUMNS),
        ("quarterly_trends", marts.QUARTERLY_COLUMNS),
    ):
        full = rows_of(spark.read.parquet(f"{scratch}/full/{name}"), columns)
        assert full and rows_of(spark.read.parquet(f"{scratch}/{name}"), columns) == full


def test_only_months_with_news_are_summarised_again(spark, sf001, scratch):
    incremental.incremental_refresh(spark, sf001, AS_OF, scratch)
    loads = sorted(r.load_us for r in spark.read.parquet(f"{scratch}/applied_exports").collect())
    all_months = spark.read.parquet(f"{scratch}/monthly_summary").select("month").distinct().count()
    assert len(loads) == 3
    assert len(incremental.touched_months(spark, loads[-1], scratch)) < all_months / 2


def test_slice_medians_are_within_their_rank_error(spark, sf001, scratch):
    groups = defaultdict(list)
    for r in marts.staged_sales(spark, sf001).where("town is not null and flat_type is not null and resale_price is not null").collect():
        for key in {(y, t, f) for y in (r.month.year, None) for t in (r.town, None) for f in (r.flat_type, None)}:
            groups[key].append(r.resale_price)
    got = slices.slice_medians(spark, sf001, scratch).collect()
    assert len(got) == len(groups)
    for r in got:
        values = np.sort(groups[r.year, r.town, r.flat_type])
        assert r.transaction_count == len(values)
        low, high = np.searchsorted(values, r.approx_median_price, "left") + 1, np.searchsorted(values, r.approx_median_price, "right")
        target, allowed = math.ceil(len(values) / 2), len(values) // 100
        assert low <= high and low - allowed <= target <= high + allowed
    sketches = spark.read.parquet(f"{scratch}/price_sketches")
    year = slices.slice_median(sketches, flat_types=["4 ROOM"], first="2024-01-01", last="2024-12-01").first()
    assert year.transaction_count == len(groups[2024, None, "4 ROOM"])
    assert tuple(slices.slice_median(sketches, towns=["NOWHERE"]).first()) == (0, None)


def test_segments_are_as_tight_as_random_starts(spark, sf001):
    got = segments.market_segments(spark, sf001, AS_OF).collect()
    points = np.log([(r.avg_resale_price, r.avg_price_per_sqm) for r in got])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    found = np.array([r.segment for r in got])
    assert sorted(set(found)) == [1, 2, 3, 4, 5, 6]
    levels = [np.mean([math.log(r.avg_resale_price) for r in got if r.segment == s]) for s in range(1, 7)]
    assert levels == sorted(levels)

    def cost(label):
        return sum(((points[label == s] - points[label == s].mean(axis=0)) ** 2).sum() for s in set(label))

    rng, least = np.random.default_rng(5), math.inf
    for _ in range(10):
        centres = points[rng.choice(len(points), 6, replace=False)]
        for _ in range(50):
            label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[label == s].mean(axis=0) if (label == s).any() else centres[s] for s in range(6)])
        least = min(least, cost(label))
    assert cost(found) <= 1.1 * least


def test_segments_of_few_and_equal_rows(spark):
    offers = "street_name string, flat_type string, avg_resale_price double, avg_price_per_sqm double"
    same = spark.createDataFrame([(f"S{i}", "3 ROOM", 3e5, 4e3) for i in range(4)], offers)
    assert {r.segment for r in segments.segment_streets(same).collect()} == {1}
    assert segments.segment_streets(same.limit(0)).count() == 0


def test_names_match_as_if_all_pairs_were_compared(spark):
    rng = random.Random(6)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    def digits(name):
        return [c for c in name if c.isdigit()]

    known = {"".join(rng.choices("ABÉ 12", k=rng.randrange(9))) for _ in range(300)}
    names = {"".join(rng.choices("ABÉ 12", k=rng.randrange(10))) for _ in range(300)} - known
    expected = {}
    for name in names:
        near = [(distance(name, k), k) for k in known if digits(k) == digits(name)]
        if near and min(near)[0] <= 2:
            expected[name] = min(near)
    got = closest_names(*(spark.createDataFrame([(n,) for n in sorted(s)], "n string") for s in (names, known)))
    assert {r["name"]: (r.edits, r["match"]) for r in got.collect()} == expected


def test_published_relations(spark, sf001, scratch):
    for _ in range(2):
        dictionary = catalog.publish_catalog(spark, sf001, AS_OF, "market_test", scratch).collect()
    other = spark.newSession()
    staged = other.table("market_test.stage_transactions")
    assert Counter(map(tuple, staged.collect())) == Counter(map(tuple, marts.staged_sales(spark, sf001).collect()))
    locations = other.table("market_test.stage_locations")
    assert Counter(map(tuple, locations.collect())) == Counter(map(tuple, marts.staged_locations(spark, sf001).collect()))
    expected = marts.monthly_summary(spark, sf001)
    assert rows_of(other.table("market_test.monthly_summary"), marts.MONTHLY_COLUMNS) == rows_of(expected, marts.MONTHLY_COLUMNS)
    columns = [(r.column_name, r.data_type, r.row_count) for r in dictionary if r.relation == "monthly_summary"]
    assert columns == [(f.name, f.dataType.simpleString(), expected.count()) for f in expected.schema]
    assert Counter(r.relation_type for r in dictionary) == {"view": 17, "table": 26}


def test_bodies_that_only_look_like_json_are_errors(spark):
    """Made-up answers with single quotes and a number that JSON lacks."""
    bodies = ["{'results': [{'LATITUDE':'1.3','LONGITUDE':'103.8'}]}", "{'results': []}", '{"results": [], "found": NaN}', '{"results": []}']
    rows = [(str(i), 1, dt.datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "street_name string, attempt int, requested_at timestamp, status_code int, body string")
    got = {r.street_name: r.geocode_status for r in classify_responses(table).collect()}
    assert got == {"0": "ERROR", "1": "ERROR", "2": "ERROR", "3": "NOT_FOUND"}


def test_calls_of_all_workers_keep_their_distance():
    """Workers with clocks that start anywhere, and calls that take any time."""
    rng, calls = random.Random(7), []
    for worker in range(4):
        time = [1_780_000_000 + rng.random() * 3]

        def sleep(seconds, time=time):
            time[0] += seconds + rng.choice([0, 0, 0.01, 0.2])

        turns = Timetable(worker, 4, 0.3, lambda time=time: dt.datetime.fromtimestamp(time[0], dt.timezone.utc), sleep)
        for _ in range(200):
            calls.append(turns.next_turn().timestamp())
            time[0] += rng.expovariate(2)
    calls.sort()
    assert min(b - a for a, b in zip(calls, calls[1:])) >= 0.3 - 1e-5 > SLACK
