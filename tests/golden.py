"""A hand-made fixture with hand-derived results (every value is invented for the test)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from flowcube import schemas
from flowcube.sources.tables import Inputs, conform

# year, recipient, donor, bi_multi, flow, sector code, sector name, commitment, disbursement
TRANSACTIONS = [
    (2020, "Kenya", "Denmark", 1, "Grants", 110, "Education", 1.5, 1.0),
    (2020, "Kenya", "Denmark", 6, "Grants", 110, "Education", 0.5, None),
    (2020, "Viet Nam", "Korea", 1, "Loans", 210, "Transport", 1200.0, 300.0),
    (2021, "Kenya", "EU Institutions", 4, "Grants", 720, "Emergency", 0.25, 0.25),
    (2020, "Africa, regional", "Acme Foundation", 6, "Private", 120, "Health", 4.0, 2.0),
    (2021, "Bilateral, unspecified", "Denmark", 1, "Grants", 910, "Administration", 0.001, 0.0),
    (2020, "Kenya", "Korea", 1, "Loans", 310, "Agriculture", 5.0, None),
    (2020, "Kenya", "Korea", 1, "Loans", 310, "Agriculture", -5.0, None),
    (1999, "Kenya", "Hungary", 1, "Grants", 110, "Education", 9.0, 9.0),
    (2019, "Namibia", "United Kingdom", 1, "Grants", None, None, 0.03, 0.03),
    (2021, "Ukraine", "United Kingdom", 1, "Grants", 510, "Budget Support", 7.0, 7.0),
    (2021, "Tuvalu", "Korea", 1, "Grants", 410, "Environment", 0.002, 0.0),
    (2022, "Kenya", "Denmark", 1, "Grants", 310, "Agriculture", None, 0.4),
]

ALIASES = [
    ("Kenya", "Kenya"),
    ("Kenya", "Kenya"),
    ("Viet Nam", "Vietnam"),
    ("Vietnam", "Vietnam"),
    ("Korea", "South Korea"),
    ("Namibia", "Namibia"),
    ("Ukraine", "Ukraine"),
    ("Peru", "Peru"),
]

COUNTRY_YEARS = [
    ("Denmark", 2020, 1, "DNK", "E&E"),
    ("Denmark", 2021, 1, "DNK", "E&E"),
    ("South Korea", 2020, 0, "KOR", "ASIA"),
    ("South Korea", 2021, 0, "KOR", "ASIA"),
    ("United Kingdom", 2019, 1, "GBR", "E&E"),
    ("United Kingdom", 2021, 0, "GBR", "E&E"),
    ("Kenya", 2020, 0, "KEN", "SSA"),
    ("Kenya", 2021, 0, "KEN", "SSA"),
    ("Vietnam", 2020, 0, "VNM", "ASIA"),
    ("Namibia", 2019, 0, "NAM", "SSA"),
    ("Ukraine", 2021, 0, "UKR", "E&E"),
    ("Tuvalu", 2021, 0, "TUV", "OCE"),
]

# NA is Namibia's real map code; the last shape has no code.
MAP_SHAPES = [
    ("KE", "Kenya"),
    ("VN", "Vietnam"),
    ("NA", "Namibia"),
    ("UA", "Ukraine"),
    ("PE", "Peru"),
    (None, "Uncoded Territory"),
]


def transactions(spark: SparkSession) -> DataFrame:
    rows = [
        (i + 1, None, y, r, d, None, f, None, None, disb, com, sc, sn, bm)
        for i, (y, r, d, bm, f, sc, sn, com, disb) in enumerate(TRANSACTIONS)
    ]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def inputs(spark: SparkSession) -> Inputs:
    return Inputs(
        transactions=transactions(spark),
        aliases=spark.createDataFrame(ALIASES, schemas.ALIASES),
        country_years=spark.createDataFrame(COUNTRY_YEARS, schemas.COUNTRY_YEARS),
        map_shapes=conform(spark.createDataFrame(MAP_SHAPES, schemas.MAP_SHAPES), schemas.MAP_SHAPES),
    )


def money(x: str) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"))
