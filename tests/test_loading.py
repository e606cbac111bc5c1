"""Landed files: parsing by header name, header checks, loads, snapshots and profiles.

The landed lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from resalekit.plans import loading
from resalekit.schemas import RAW_SALES_SCHEMA, SOURCE_COLUMNS

HEADER = ",".join(SOURCE_COLUMNS)
RUN = "2026-12-15T03:00:00+00:00"


def write_lines(spark, folder, files):
    rows = []
    for path, lines in files.items():
        rows.extend((path, i + 1, line) for i, line in enumerate(lines))
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string").write.mode("overwrite").parquet(
        os.path.join(folder, "resale_csv_lines.parquet")
    )
    return folder


FILES = {
    "landing/a.csv": [
        HEADER,
        '2024-01,NORTH,4 ROOM,12A,ALDER ST,04 TO 06,90,"Premium, Loft",1990,65 years,450000',
        '2024-02, north ,4 room,"7""B",ALDER ST,04 TO 06,92,Standard,1990,,""',
        "",
    ],
    # Reordered columns with an id first and remarks last.
    "landing/b.csv": [
        "_id,resale_price,month,town,flat_type,block,street_name,storey_range,floor_area_sqm,flat_model,lease_commence_date,remaining_lease,remarks",
        "1,500000,2024-03,SOUTH,3 ROOM,5,DUNE WAY,01 TO 03,67,Model A,1985,60 years,ok",
        "2,510000,2024-03,SOUTH",
    ],
    # No town column: rejected.
    "landing/c.csv": [
        "month,flat_type,block,street_name,storey_range,floor_area_sqm,flat_model,lease_commence_date,remaining_lease,resale_price",
        "2024-04,4 ROOM,1,X ST,01 TO 03,90,Standard,1990,,400000",
    ],
}


def test_csv_scan_reads_by_header_name_and_keeps_text(spark, scratch):
    folder = write_lines(spark, scratch, FILES)
    rows = {(r.file_path, r.line_no): r for r in loading.csv_scan(spark, folder).collect()}
    assert set(rows) == {("landing/a.csv", 2), ("landing/a.csv", 3), ("landing/b.csv", 2), ("landing/b.csv", 3), ("landing/c.csv", 2)}
    a2 = rows[("landing/a.csv", 2)]
    assert a2.flat_model == "Premium, Loft" and a2.resale_price == "450000"
    a3 = rows[("landing/a.csv", 3)]
    assert a3.town == " north " and a3.block == '7"B' and a3.remaining_lease is None and a3.resale_price is None
    b2 = rows[("landing/b.csv", 2)]
    assert (b2.month, b2.resale_price, b2.town, b2.remaining_lease) == ("2024-03", "500000", "SOUTH", "60 years")
    b3 = rows[("landing/b.csv", 3)]
    assert b3.town == "SOUTH" and b3.flat_type is None and b3.street_name is None
    assert rows[("landing/c.csv", 2)].town is None


def test_required_columns_names_missing_and_extra(spark, scratch):
    folder = write_lines(spark, scratch, FILES)
    got = {r.file_path: (r.missing_columns, r.extra_columns, r.accepted) for r in loading.required_columns(spark, folder).collect()}
    assert got["landing/a.csv"] == ([], [], True)
    assert got["landing/b.csv"] == ([], ["_id", "remarks"], True)
    assert got["landing/c.csv"] == (["town"], [], False)


def test_append_twice_doubles_and_backfill_replaces(spark, scratch):
    folder = write_lines(spark, scratch, FILES)
    wh = os.path.join(scratch, "wh")
    first = loading.load_raw_append(spark, folder, RUN, warehouse=wh)
    assert first.count() == 4
    assert first.where(F.col("ingested_at") != F.lit(dt.datetime(2026, 12, 15, 3, tzinfo=dt.timezone.utc))).count() == 0
    loading.load_raw_append(spark, folder, "2026-12-16T03:00:00+00:00", warehouse=wh)
    raw = spark.read.parquet(os.path.join(wh, "raw_sales"))
    assert raw.count() == 8
    assert {r.ingest_date for r in raw.select("ingest_date").distinct().collect()} == {dt.date(2026, 12, 15), dt.date(2026, 12, 16)}
    back = sorted(map(repr, loading.load_raw_backfill(spark, folder, RUN, warehouse=wh).collect()))
    assert len(back) == 4
    again = sorted(map(repr, loading.load_raw_backfill(spark, folder, RUN, warehouse=wh).collect()))
    assert again == back


def test_snapshot_round_trip_keeps_text(spark, scratch):
    folder = write_lines(spark, scratch, FILES)
    wh = os.path.join(scratch, "wh")
    batch = loading.load_raw_append(spark, folder, RUN, warehouse=wh)
    rows = {r.block: r for r in batch.collect()}
    assert rows['7"B'].town == " north " and rows['7"B'].resale_price is None
    snap = spark.read.option("header", "true").csv(os.path.join(wh, "snapshots", "resale", "2026-12-15"))
    assert snap.count() == 4


def test_dry_run_writes_nothing_and_sorts_nulls_first(spark, scratch):
    folder = write_lines(spark, scratch, FILES)
    before = set(os.listdir(scratch))
    rows = loading.load_dry_run(spark, folder, RUN).collect()
    assert set(os.listdir(scratch)) == before
    assert [r.month for r in rows] == ["2024-01", "2024-02", "2024-03", "2024-03"]
    assert len(rows) == 4


def raw_table(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SALES_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "resale_raw.parquet"))
    return folder


def sale(price, ts, month="2024-01"):
    return (month, "NORTH", "4 ROOM", "1", "ALDER ST", "01 TO 03", "90", "Standard", "1990", None, price, ts)


def test_incremental_rows_count_repeats_as_a_multiset(spark, scratch):
    t1 = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 2, 6, tzinfo=dt.timezone.utc)
    rows = [sale("1", t1), sale("1", t2), sale("1", t2), sale("1", t2), sale("2", t1), sale("2", t2), sale("3", t2)]
    folder = raw_table(spark, scratch, rows)
    got = sorted(r.resale_price for r in loading.incremental_new_rows(spark, folder, warehouse=os.path.join(scratch, "wh")).collect())
    assert got == ["1", "1", "3"]


def test_profiles_and_duplicates(spark, scratch):
    t1 = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)
    rows = [sale("1", t1), sale("1", t1), sale("2", t1, month=None), sale("3", t1, month="2023-05")]
    folder = raw_table(spark, scratch, rows)
    prof = loading.ingest_batch_profile(spark, folder).collect()[0]
    assert (prof.row_count, prof.null_month_rows, prof.min_month, prof.max_month, prof.distinct_months, prof.repeated_rows) == (
        4,
        1,
        "2023-05",
        "2024-01",
        2,
        1,
    )
    dups = loading.exact_duplicate_rows(spark, folder).collect()
    assert len(dups) == 1 and dups[0].copies == 2


def test_landed_csv_files_load_like_their_lines(spark, scratch):
    csv_dir = os.path.join(scratch, "landed")
    os.makedirs(os.path.join(csv_dir, "2024"), exist_ok=True)
    for path, lines in FILES.items():
        with open(os.path.join(csv_dir, "2024", os.path.basename(path)), "w", newline="") as fh:
            fh.write("\r\n".join(lines) + ("\n" if lines[-1] else ""))
    got = loading.load_csv_files(spark, csv_dir, RUN, warehouse=os.path.join(scratch, "wh"))
    folder = write_lines(spark, os.path.join(scratch, "tables"), FILES)
    expected = loading.load_raw_append(spark, folder, RUN, warehouse=os.path.join(scratch, "wh2"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
