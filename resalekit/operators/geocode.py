"""Geocoding as Spark jobs: classify the geocoder's answers and resolve street keys.

The geocoder's answers are a table of request attempts. Classifying them is a
projection over that table; resolving a set of street keys is an aggregation of
attempts per street followed by an equi-join with the keys. Distinct keys are
taken before the join, so each street is resolved once however many sales it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalekit.functions import first_candidate
from resalekit.operators.joins import join_lookup
from resalekit.schemas import STATUS_ERROR, STATUS_NOT_FOUND, STATUS_OK

MAX_ATTEMPTS = 3
HTTP_OK = 200


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response: status and first-candidate coordinates.

    Not a 200 answer, or a body that is not a JSON object: ERROR. A non-empty
    ``results`` array: OK when the first result's LATITUDE and LONGITUDE are
    decimal numbers, else ERROR. No usable ``results`` array: NOT_FOUND.
    """
    c = first_candidate(F.col("body"))
    located = c["latitude"].isNotNull() & c["longitude"].isNotNull()
    status = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != HTTP_OK), F.lit(STATUS_ERROR))
        .when(~c["is_object"], F.lit(STATUS_ERROR))
        .when(F.coalesce(c["result_count"], F.lit(0)) > 0, F.when(located, F.lit(STATUS_OK)).otherwise(F.lit(STATUS_ERROR)))
        .otherwise(F.lit(STATUS_NOT_FOUND))
    )
    # Copies of a logged row are identical, so classifying first and removing
    # copies afterwards gives the same rows while the shuffle moves only the small
    # classified columns, not the response bodies.
    classified = responses.select(
        "street_name", "attempt", "requested_at", "status_code", status.alias("geocode_status"), c["latitude"].alias("_lat"), c["longitude"].alias("_lon")
    )
    ok = F.col("geocode_status") == STATUS_OK
    return classified.distinct().select(
        "street_name",
        "attempt",
        "requested_at",
        "status_code",
        "geocode_status",
        F.when(ok, F.col("_lat")).alias("latitude"),
        F.when(ok, F.col("_lon")).alias("longitude"),
    )


def resolve_keys(keys: DataFrame, responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Lookup rows for distinct street keys from the geocoder's responses."""
    return attach_answers(keys, deciding_answers(responses), run_ts)


def deciding_answers(responses: DataFrame) -> DataFrame:
    """Per street, the lowest attempt (1 to 3) answered with HTTP 200: its status and coordinates."""
    classified = classify_responses(responses).where(
        F.col("attempt").between(1, MAX_ATTEMPTS) & (F.col("status_code") == HTTP_OK)
    )
    return classified.groupBy("street_name").agg(
        F.min_by(
            F.struct("geocode_status", "latitude", "longitude"), F.struct("attempt", "requested_at")
        ).alias("_d")
    )


def attach_answers(keys: DataFrame, decided: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Lookup rows for distinct street keys; a key without a deciding answer gets ERROR.

    ``geocoded_at`` is ``run_ts`` on every row.
    """
    joined = join_lookup(keys.select("street_name"), decided, ["street_name"], "left")
    return joined.select(
        "street_name",
        F.col("_d.latitude").alias("latitude"),
        F.col("_d.longitude").alias("longitude"),
        F.coalesce(F.col("_d.geocode_status"), F.lit(STATUS_ERROR)).alias("geocode_status"),
        F.lit(run_ts).cast("timestamp").alias("geocoded_at"),
    )


def distinct_street_keys(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL raw street strings, compared exactly."""
    return raw.select("street_name").where(F.col("street_name").isNotNull()).distinct()


def status_counts(lookup: DataFrame) -> DataFrame:
    """One row: lookup rows per outcome, zeros included; other values are not counted."""
    s = F.col("geocode_status")
    return lookup.agg(
        F.count_if(s == STATUS_OK).alias("ok_count"),
        F.count_if(s == STATUS_NOT_FOUND).alias("not_found_count"),
        F.count_if(s == STATUS_ERROR).alias("error_count"),
    )
