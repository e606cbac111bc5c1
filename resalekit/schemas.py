"""Column lists, schemas and fixed value lists of the sales data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a landed sales file, in schema order.
SOURCE_COLUMNS = [
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
]

# The raw sales table: the source columns as text plus the load time.
RAW_COLUMNS = SOURCE_COLUMNS + ["ingested_at"]

# A landed file's records: the source columns as text.
SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS])

RAW_SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

# The street lookup table written by a geocoding run.
LOOKUP_COLUMNS = ["street_name", "latitude", "longitude", "geocode_status", "geocoded_at"]

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("street_name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("geocode_status", T.StringType(), True),
        T.StructField("geocoded_at", T.TimestampType(), True),
    ]
)

# Geocoding outcomes.
STATUS_OK = "OK"
STATUS_NOT_FOUND = "NOT_FOUND"
STATUS_ERROR = "ERROR"

# Flat types accepted by the staged-sales check, compared exactly after staging.
ACCEPTED_FLAT_TYPES = [
    "1 ROOM",
    "2 ROOM",
    "3 ROOM",
    "4 ROOM",
    "5 ROOM",
    "EXECUTIVE",
    "MULTI-GENERATION",
    "MULTI GENERATION",
]

# Staged sales: typed and cleaned, one row per kept raw row.
STAGED_COLUMNS = [
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
    "ingested_at",
]
