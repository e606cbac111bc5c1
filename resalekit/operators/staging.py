"""Staging: clean and type the raw sales and the street lookup.

Both are single ``where`` + ``select`` projections, so Catalyst fuses them into
the Parquet scan's code-generated stage and pushes the NULL filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalekit.functions import normalize_key, parse_month_strict, safe_double, safe_long, trim_text
from resalekit.schemas import STATUS_OK


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Typed sales: drop rows whose raw month or raw price is NULL, then clean.

    Keys (town, flat type, street, flat model) are trimmed and upper-cased; block,
    storey range and remaining lease are only trimmed; area and price are read as
    decimals and lease year as a whole number, each NULL when unreadable; the month
    is parsed strictly and a bad one fails the job. Identical rows all stay.
    """
    return raw.where(F.col("month").isNotNull() & F.col("resale_price").isNotNull()).select(
        parse_month_strict("month").alias("month"),
        normalize_key("town").alias("town"),
        normalize_key("flat_type").alias("flat_type"),
        trim_text("block").alias("block"),
        normalize_key("street_name").alias("street_name"),
        trim_text("storey_range").alias("storey_range"),
        safe_double("floor_area_sqm").alias("floor_area_sqm"),
        normalize_key("flat_model").alias("flat_model"),
        safe_long("lease_commence_date").alias("lease_commence_date"),
        trim_text("remaining_lease").alias("remaining_lease"),
        safe_double("resale_price").alias("resale_price"),
        F.col("ingested_at"),
    )


def stage_locations(lookup: DataFrame) -> DataFrame:
    """Successfully geocoded streets with a normalised key; the key may repeat."""
    return lookup.where(F.col("geocode_status") == F.lit(STATUS_OK)).select(
        normalize_key("street_name").alias("street_name"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("geocode_status"),
        F.col("geocoded_at"),
    )
