"""Declared schemas of the input tables and the saved outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Money after scaling to dollars: exact cents, so sums do not depend on the order
# in which partitions are added up.
MONEY = T.DecimalType(24, 2)

TRANSACTIONS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("recipient_name", T.StringType()),
        T.StructField("donor_name", T.StringType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("flow_name", T.StringType()),
        T.StructField("project_title", T.StringType()),
        T.StructField("short_description", T.StringType()),
        T.StructField("usd_disbursement_defl", T.DoubleType()),
        T.StructField("usd_commitment_defl", T.DoubleType()),
        T.StructField("sector_code", T.IntegerType()),
        T.StructField("sector_name", T.StringType()),
        T.StructField("bi_multi", T.IntegerType()),
    ]
)

# Columns the cube build cannot run without; the others are carried when present.
TRANSACTIONS_REQUIRED = (
    "year",
    "recipient_name",
    "donor_name",
    "flow_name",
    "usd_disbursement_defl",
    "usd_commitment_defl",
    "sector_code",
    "sector_name",
    "bi_multi",
)

ALIASES = T.StructType(
    [
        T.StructField("cname_merge", T.StringType()),
        T.StructField("country_display_short", T.StringType()),
    ]
)

COUNTRY_YEARS = T.StructType(
    [
        T.StructField("country_display_short", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("eu", T.IntegerType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("region_display_complete_abb", T.StringType()),
    ]
)

MAP_SHAPES = T.StructType(
    [
        T.StructField("iso_a2", T.StringType()),
        T.StructField("name_long", T.StringType()),
    ]
)
MAP_SHAPES_OPTIONAL = ("continent", "geometry_wkt")

VIEW_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("funder", T.StringType()),
        T.StructField("recipients", T.ArrayType(T.StringType())),
        T.StructField("year_from", T.IntegerType()),
        T.StructField("year_to", T.IntegerType()),
        T.StructField("flows", T.ArrayType(T.StringType())),
        T.StructField("top_sectors", T.ArrayType(T.StringType())),
        T.StructField("sectors", T.ArrayType(T.StringType())),
    ]
)

FLOWS = T.StructType(
    [
        T.StructField("recipient_display_short", T.StringType()),
        T.StructField("donor_display_short", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("multilat", T.IntegerType()),
        T.StructField("private", T.IntegerType()),
        T.StructField("flow", T.StringType()),
        T.StructField("sectorcode", T.IntegerType()),
        T.StructField("sectorname", T.StringType()),
        T.StructField("commit", MONEY),
        T.StructField("disb", MONEY),
    ]
)

CUBE = T.StructType(
    [
        T.StructField("recipient_display_short", T.StringType()),
        T.StructField("recipient_isocc", T.StringType()),
        T.StructField("donor_display_short", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("flow", T.StringType()),
        T.StructField("topsec", T.StringType()),
        T.StructField("sectorname", T.StringType()),
        T.StructField("recipientagg", T.IntegerType()),
        T.StructField("donoragg", T.IntegerType()),
        T.StructField("commit", MONEY),
        T.StructField("disb", MONEY),
    ]
)
CUBE_COLUMNS = tuple(f.name for f in CUBE.fields)

DONOR_ORDER = T.StructType(
    [
        T.StructField("donor_display_short", T.StringType()),
        T.StructField("donor_multilat", T.IntegerType()),
        T.StructField("donor_private", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("recipientagg", T.IntegerType()),
        T.StructField("donoragg", T.IntegerType()),
        T.StructField("donor_display_short", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("commit", MONEY),
        T.StructField("disb", MONEY),
    ]
)

DONOR_FLAGS = T.StructType(
    [
        T.StructField("donor_display_short", T.StringType()),
        T.StructField("multilat", T.IntegerType()),
        T.StructField("private", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

CHOICES = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("facet", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
