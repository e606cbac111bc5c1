"""Geocoder answers: classification, resolution by lowest 200 attempt, lookup upkeep.

The response bodies and street names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from resalekit.operators.geocode import classify_responses, resolve_keys
from resalekit.plans import geocoding
from resalekit.schemas import LOOKUP_SCHEMA, RAW_SALES_SCHEMA
from resalekit.sources import sinks

T0 = dt.datetime(2026, 12, 7, 3, tzinfo=dt.timezone.utc)
RESPONSES_SCHEMA = "street_name string, attempt int, requested_at timestamp, status_code int, body string"


def resp(street, attempt, code, body, seconds=0):
    return (street, attempt, T0 + dt.timedelta(seconds=seconds + attempt), code, body)


CASES = [
    resp("A ST", 1, 200, '{"found":2,"results":[{"LATITUDE":"1.25","LONGITUDE":"103.75"},{"LATITUDE":"9","LONGITUDE":"9"}]}'),
    resp("B ST", 1, 200, '{"results":[]}'),
    resp("C ST", 1, 200, "{}"),
    resp("D ST", 1, None, None),
    resp("E ST", 1, 200, "<html>busy</html>"),
    resp("F ST", 1, 200, '{"results":[{"LATITUDE":"NIL","LONGITUDE":"103.7"}]}'),
    resp("G ST", 1, 429, '{"error":"Too many requests"}'),
    resp("G ST", 2, 200, '{"results":[{"LATITUDE":1.5,"LONGITUDE":103.5}]}'),
    resp("H ST", 1, 500, "oops"),
    resp("I ST", 1, 200, '{"found":2,"found":1,"results":[{"LATITUDE":"1.25","LATITUDE":"1.4","LONGITUDE":"103.9"}]}'),
    resp("J ST", 1, 200, '{"found":2,"found":1} x'),
]


def test_classification_of_each_kind_of_answer(spark):
    df = spark.createDataFrame(CASES + [CASES[0]], RESPONSES_SCHEMA)
    got = {(r.street_name, r.attempt): (r.geocode_status, r.latitude, r.longitude) for r in classify_responses(df).collect()}
    assert len(got) == len(CASES)
    assert got[("A ST", 1)] == ("OK", 1.25, 103.75)
    assert got[("B ST", 1)] == ("NOT_FOUND", None, None)
    assert got[("C ST", 1)] == ("NOT_FOUND", None, None)
    assert got[("D ST", 1)] == ("ERROR", None, None)
    assert got[("E ST", 1)] == ("ERROR", None, None)
    assert got[("F ST", 1)] == ("ERROR", None, None)
    assert got[("G ST", 1)] == ("ERROR", None, None)
    assert got[("G ST", 2)] == ("OK", 1.5, 103.5)
    assert got[("H ST", 1)] == ("ERROR", None, None)
    assert got[("I ST", 1)] == ("OK", 1.4, 103.9)
    assert got[("J ST", 1)] == ("ERROR", None, None)


def test_resolution_takes_lowest_200_attempt_and_errors_otherwise(spark):
    responses = spark.createDataFrame(CASES, RESPONSES_SCHEMA)
    keys = spark.createDataFrame([(s,) for s in ["A ST", "B ST", "D ST", "G ST", "H ST", "Z ST"]], "street_name string")
    got = {r.street_name: (r.geocode_status, r.latitude) for r in resolve_keys(keys, responses, T0).collect()}
    assert got == {
        "A ST": ("OK", 1.25),
        "B ST": ("NOT_FOUND", None),
        "D ST": ("ERROR", None),
        "G ST": ("OK", 1.5),
        "H ST": ("ERROR", None),
        "Z ST": ("ERROR", None),
    }


def tables(spark, folder, streets, lookup):
    raw = [("2024-01", "N", "4 ROOM", "1", s, "01 TO 03", "90", "M", "1990", None, "1", T0) for s in streets]
    spark.createDataFrame(raw, RAW_SALES_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "resale_raw.parquet"))
    spark.createDataFrame(lookup, LOOKUP_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "street_locations.parquet"))
    spark.createDataFrame(CASES, RESPONSES_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "geocode_responses.parquet"))
    return folder


def test_new_streets_only_and_upsert(spark, scratch):
    old = [("A ST", 9.0, 9.0, "OK", T0), ("Q ST", 1.0, 2.0, "OK", T0), ("G ST", None, None, "ERROR", T0)]
    folder = tables(spark, scratch, ["A ST", "A ST", "B ST", "G ST", None], old)
    lookup_path = os.path.join(scratch, "lookup")
    spark.read.parquet(os.path.join(folder, "street_locations.parquet")).write.parquet(lookup_path)
    new = geocoding.geocode_new_streets_only(spark, folder, T0, lookup_path=lookup_path)
    assert [r.street_name for r in new.collect()] == ["B ST"]
    assert spark.read.parquet(lookup_path).count() == 4
    merged = {r.street_name: r.geocode_status for r in geocoding.lookup_upsert(spark, folder, T0, lookup_path=lookup_path).collect()}
    assert merged == {"A ST": "OK", "B ST": "NOT_FOUND", "G ST": "OK", "Q ST": "OK"}
    again = {r.street_name: r.geocode_status for r in geocoding.lookup_upsert(spark, folder, T0, lookup_path=lookup_path).collect()}
    assert again == merged


def test_an_interrupted_merge_keeps_every_old_row(spark, scratch, monkeypatch):
    old = [("A ST", 9.0, 9.0, "OK", T0), ("Q ST", 1.0, 2.0, "OK", T0)]
    folder = tables(spark, scratch, ["A ST", "B ST"], old)
    lookup_path = os.path.join(scratch, "lookup")
    spark.createDataFrame(old, LOOKUP_SCHEMA).write.parquet(lookup_path)

    def stop_halfway(spark, source, target):
        spark.createDataFrame([], LOOKUP_SCHEMA).write.mode("overwrite").parquet(target)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_move_rows", stop_halfway)
        with pytest.raises(RuntimeError):
            geocoding.lookup_upsert(spark, folder, T0, lookup_path=lookup_path)
    assert spark.read.parquet(lookup_path).count() == 0
    merged = geocoding.lookup_upsert(spark, folder, T0, lookup_path=lookup_path)
    assert sorted(r.street_name for r in merged.collect()) == ["A ST", "B ST", "Q ST"]


def test_enrichment_keeps_every_sale_and_matches_exact_text(spark, scratch):
    old = [("A ST", 9.0, 9.0, "OK", T0)]
    folder = tables(spark, scratch, ["A ST", "a st", "B ST", None, "A ST"], old)
    rows = geocoding.enrich_sales_csv(spark, folder, T0, warehouse=os.path.join(scratch, "wh")).collect()
    assert len(rows) == 5
    located = [r.street_name for r in rows if r.latitude is not None]
    assert sorted(located) == ["A ST", "A ST"]
    counts = geocoding.unmatched_count(spark, folder).first()
    assert (counts.total_rows, counts.unmatched_rows) == (5, 3)


class FakeGeocoder:
    """An in-process stand-in for the geocoding service; its answers are made up for the test."""

    def __init__(self):
        self.calls = {}

    def __call__(self, street):
        n = self.calls.get(street, 0) + 1
        self.calls[street] = n
        if street == "BUSY ST" and n == 1:
            return 429, '{"error":"Too many requests"}'
        if street == "DOWN ST":
            raise OSError("connection refused")
        if street == "GONE ST":
            return 200, '{"found":0,"results":[]}'
        return 200, '{"found":1,"results":[{"LATITUDE":"1.3","LONGITUDE":"103.8"}]}'


def test_live_resolver_retries_and_feeds_the_same_classification(spark, scratch):
    folder = tables(spark, scratch, ["A ST", "BUSY ST", "DOWN ST", "GONE ST", "A ST"], [("A ST", 1.0, 1.0, "OK", T0)])
    pauses = []
    lookup = geocoding.geocode_with_resolver(
        spark,
        folder,
        FakeGeocoder,
        T0,
        warehouse=os.path.join(scratch, "wh"),
        partitions=2,
        clock=lambda: T0,
        sleep=pauses.append,
    )
    got = {r.street_name: (r.geocode_status, r.latitude) for r in lookup.collect()}
    assert got == {"A ST": ("OK", 1.3), "BUSY ST": ("OK", 1.3), "DOWN ST": ("ERROR", None), "GONE ST": ("NOT_FOUND", None)}
    answers = spark.read.parquet(os.path.join(scratch, "wh", "geocode_responses"))
    attempts = {r.street_name: r["count"] for r in answers.groupBy("street_name").count().collect()}
    assert attempts == {"A ST": 1, "BUSY ST": 2, "DOWN ST": 3, "GONE ST": 1}
