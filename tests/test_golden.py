"""Golden and dirty cases on small tables built by the tests.

All rows here are made up for the tests: towns, streets, prices and coordinates
are invented to exercise rounding ties, even-sized medians, zero areas, skipped
quarters and unlocated streets.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from resalekit.plans import marts, pipeline, quality
from resalekit.schemas import LOOKUP_SCHEMA, RAW_SALES_SCHEMA

LOADED = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
DEFAULTS = {
    "block": "12A",
    "storey_range": "04 TO 06",
    "flat_model": "Standard",
    "lease_commence_date": "1990",
    "remaining_lease": "65 years",
}

# (month, town, flat_type, street_name, floor_area_sqm, resale_price); None is NULL.
GOLDEN_SALES = [
    ("2024-01", " north ", "4 room", " alder st ", "90", "450000"),
    ("2024-01", "NORTH", "4 ROOM", "ALDER ST", "100", "500000"),
    ("2024-01", "NORTH", "4 ROOM", "BIRCH RD", "95", "570000"),
    ("2024-01", "NORTH", "4 ROOM", "CEDAR AVE", "0", "600000"),
    ("2024-02", "NORTH", "4 ROOM", "ALDER ST", "92", "460000"),
    ("2024-04", "NORTH", "4 ROOM", "BIRCH RD", "100", "550000"),
    ("2024-10", "NORTH", "4 ROOM", "CEDAR AVE", "110", "528000"),
    ("2024-02", "SOUTH", "3 ROOM", "DUNE WAY", "67.5", "300000"),
    ("2024-02", "SOUTH", "3 ROOM", "DUNE WAY", "67", "300001"),
    (None, "SOUTH", "3 ROOM", "DUNE WAY", "67", "310000"),
    ("2024-03", "SOUTH", "3 ROOM", "DUNE WAY", "67", None),
]

GOLDEN_LOCATIONS = [
    ("ALDER ST", 1.25, 103.75, "OK"),
    ("BIRCH RD", 1.625, 104.125, "OK"),
    ("CEDAR AVE", None, None, "NOT_FOUND"),
    ("DUNE WAY", None, None, "ERROR"),
]


def raw_rows(sales):
    out = []
    for month, town, flat_type, street, area, price in sales:
        out.append(
            (
                month,
                town,
                flat_type,
                DEFAULTS["block"],
                street,
                DEFAULTS["storey_range"],
                area,
                DEFAULTS["flat_model"],
                DEFAULTS["lease_commence_date"],
                DEFAULTS["remaining_lease"],
                price,
                LOADED,
            )
        )
    return out


def write_tables(spark, folder, sales=GOLDEN_SALES, locations=GOLDEN_LOCATIONS, raw=None):
    raw = raw if raw is not None else raw_rows(sales)
    spark.createDataFrame(raw, RAW_SALES_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "resale_raw.parquet"))
    lookup = [(s, la, lo, st, LOADED) for s, la, lo, st in locations]
    spark.createDataFrame(lookup, LOOKUP_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "street_locations.parquet")
    )
    return folder


def as_tuples(df):
    return sorted(tuple(r) for r in df.collect())


def d(s):
    return dt.date.fromisoformat(s)


def test_monthly_summary_golden(spark, scratch):
    folder = write_tables(spark, scratch)
    got = as_tuples(marts.monthly_summary(spark, folder, warehouse=os.path.join(scratch, "wh")))
    expected = sorted(
        [
            (d("2024-01-01"), "NORTH", "4 ROOM", 4, 530000.0, 500000.0, 5333.0, 71.3, 1.375, 103.875),
            (d("2024-02-01"), "NORTH", "4 ROOM", 1, 460000.0, 460000.0, 5000.0, 92.0, 1.25, 103.75),
            (d("2024-04-01"), "NORTH", "4 ROOM", 1, 550000.0, 550000.0, 5500.0, 100.0, 1.625, 104.125),
            (d("2024-10-01"), "NORTH", "4 ROOM", 1, 528000.0, 528000.0, 4800.0, 110.0, None, None),
            (d("2024-02-01"), "SOUTH", "3 ROOM", 2, 300001.0, 300000.0, 4461.0, 67.3, None, None),
        ]
    )
    assert got == expected


def test_affordability_golden(spark, scratch):
    folder = write_tables(spark, scratch)
    got = as_tuples(marts.affordability_index(spark, folder, as_of="2026-02-15", warehouse=os.path.join(scratch, "wh")))
    assert got == sorted(
        [
            ("NORTH", "4 ROOM", 3, 512667.0, 528000.0, 100.7, 5100.0, 5243.0),
            ("SOUTH", "3 ROOM", 2, 300001.0, 300000.0, 67.3, 4461.0, 4458.0),
        ]
    )


def test_quarterly_trends_golden(spark, scratch):
    folder = write_tables(spark, scratch)
    got = as_tuples(marts.quarterly_trends(spark, folder, warehouse=os.path.join(scratch, "wh")))
    assert got == sorted(
        [
            (d("2024-01-01"), "NORTH", "4 ROOM", 5, 516000.0, 500000.0, None, None),
            (d("2024-04-01"), "NORTH", "4 ROOM", 1, 550000.0, 550000.0, 500000.0, 10.0),
            (d("2024-10-01"), "NORTH", "4 ROOM", 1, 528000.0, 528000.0, 550000.0, -4.0),
            (d("2024-01-01"), "SOUTH", "3 ROOM", 2, 300001.0, 300000.0, None, None),
        ]
    )


def test_all_checks_pass_on_golden(spark, scratch):
    folder = write_tables(spark, scratch)
    report = quality.quality_report(spark, folder, as_of="2026-02-15", warehouse=os.path.join(scratch, "wh"))
    rows = report.collect()
    assert len(rows) == 24
    assert all(r.passed for r in rows), [r for r in rows if not r.passed]


def _replace(sales, index, **changes):
    fields = ["month", "town", "flat_type", "street_name", "floor_area_sqm", "resale_price"]
    row = dict(zip(fields, sales[index]))
    row.update(changes)
    out = list(sales)
    out[index] = tuple(row[f] for f in fields)
    return out


def _failing(spark, folder, scratch):
    report = quality.quality_report(spark, folder, as_of="2026-02-15", warehouse=os.path.join(scratch, "wh"))
    return {(r.relation, r.column_name, r.check_name) for r in report.collect() if not r.passed}


def test_unreadable_price_is_kept_and_fails_not_null(spark, scratch):
    folder = write_tables(spark, scratch, sales=_replace(GOLDEN_SALES, 1, resale_price="abc"))
    staged = pipeline.stage_transactions(spark, folder)
    assert staged.count() == 9
    assert staged.where(F.col("resale_price").isNull()).count() == 1
    assert ("stage_transactions", "resale_price", "not_null") in _failing(spark, folder, scratch)


def test_bad_month_stops_staging(spark, scratch):
    folder = write_tables(spark, scratch, sales=_replace(GOLDEN_SALES, 1, month="2024-13"))
    with pytest.raises(Exception, match="invalid sale month"):
        pipeline.stage_transactions(spark, folder).collect()


def test_bad_month_replaces_no_mart(spark, scratch):
    wh = os.path.join(scratch, "wh")
    good = write_tables(spark, os.path.join(scratch, "good"))
    pipeline.build_marts(spark, good, as_of="2026-02-15", warehouse=wh)
    before = as_tuples(spark.read.parquet(os.path.join(wh, "monthly_summary")))
    bad = write_tables(spark, os.path.join(scratch, "bad"), sales=_replace(GOLDEN_SALES, 1, month="2024-13"))
    with pytest.raises(Exception, match="invalid sale month"):
        pipeline.build_marts(spark, bad, as_of="2026-02-15", warehouse=wh)
    assert as_tuples(spark.read.parquet(os.path.join(wh, "monthly_summary"))) == before


def test_lease_year_with_fraction_is_null_without_failing(spark, scratch):
    raw = raw_rows(GOLDEN_SALES)
    raw[0] = raw[0][:8] + ("1990.0",) + raw[0][9:]
    folder = write_tables(spark, scratch, raw=raw)
    staged = pipeline.stage_transactions(spark, folder)
    assert staged.where(F.col("lease_commence_date").isNull()).count() == 1
    assert _failing(spark, folder, scratch) == set()


def test_unknown_flat_type_fails_accepted_values(spark, scratch):
    folder = write_tables(spark, scratch, sales=_replace(GOLDEN_SALES, 1, flat_type="LOFT"))
    assert _failing(spark, folder, scratch) == {("stage_transactions", "flat_type", "accepted_values")}
    assert [tuple(r) for r in quality.check_accepted_values(spark, folder).collect()] == [("LOFT", 1)]


def test_null_flat_type_fails_not_null_only(spark, scratch):
    folder = write_tables(spark, scratch, sales=_replace(GOLDEN_SALES, 1, flat_type=None))
    failing = _failing(spark, folder, scratch)
    assert ("stage_transactions", "flat_type", "not_null") in failing
    assert ("stage_transactions", "flat_type", "accepted_values") not in failing


def test_case_variant_location_fails_unique_and_doubles_counts(spark, scratch):
    locations = GOLDEN_LOCATIONS + [("alder st", 1.5, 103.5, "OK")]
    folder = write_tables(spark, scratch, locations=locations)
    assert [tuple(r) for r in quality.check_unique(spark, folder).collect()] == [("ALDER ST", 2)]
    mart = marts.monthly_summary(spark, folder, warehouse=os.path.join(scratch, "wh"))
    jan = mart.where((F.col("month") == F.lit("2024-01-01").cast("date")) & (F.col("town") == "NORTH")).first()
    assert jan.transaction_count == 6
    recon = {r.summary: r for r in quality.mart_reconciliation(spark, folder, as_of="2026-02-15").collect()}
    assert recon["monthly_summary"].difference == 3 and not recon["monthly_summary"].passed
    assert recon["quarterly_trends"].passed


def test_zero_areas_give_null_index(spark, scratch):
    sales = [s if s[1] != "SOUTH" else s[:4] + ("0",) + s[5:] for s in GOLDEN_SALES]
    folder = write_tables(spark, scratch, sales=sales)
    mart = marts.affordability_index(spark, folder, as_of="2026-02-15", warehouse=os.path.join(scratch, "wh"))
    south = mart.where(F.col("town") == "SOUTH").first()
    assert south.avg_floor_area_sqm == 0.0 and south.affordability_index is None
    assert ("affordability_index", "affordability_index", "not_null") in _failing(spark, folder, scratch)


def test_sale_after_as_of_still_counts(spark, scratch):
    sales = GOLDEN_SALES + [("2027-05", "NORTH", "4 ROOM", "ALDER ST", "100", "700000")]
    folder = write_tables(spark, scratch, sales=sales)
    mart = marts.affordability_index(spark, folder, as_of="2026-02-15", warehouse=os.path.join(scratch, "wh"))
    assert mart.where(F.col("town") == "NORTH").first().transaction_count == 4


def test_identical_rows_all_count(spark, scratch):
    sales = GOLDEN_SALES + [GOLDEN_SALES[1]]
    folder = write_tables(spark, scratch, sales=sales)
    staged = pipeline.stage_transactions(spark, folder)
    assert staged.count() == 10
