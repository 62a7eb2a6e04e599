"""Properties of the cube on random small transaction sets (all values invented for the test)."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowcube import rules, schemas
from flowcube.operators.selections import Selection, country_map
from flowcube.plans.frames import cube_frames
from flowcube.sources.tables import Inputs

RECIPIENTS = ["Kenya", "Viet Nam", "Peru", "Africa, regional", "Bilateral, unspecified", "Multi-Region", None]
DONORS = ["Denmark", "Korea", "EU Institutions", "Acme Foundation", "Hungary", "Nowhere Fund"]
ALIASES = [("Viet Nam", "Vietnam"), ("Korea", "South Korea"), ("Kenya", "Kenya"), ("Peru", "Peru")]
COUNTRY_YEARS = [
    (name, year, eu, code, region)
    for name, eu, code, region in [
        ("Kenya", 0, "KEN", "SSA"),
        ("Vietnam", 0, "VNM", "ASIA"),
        ("Denmark", 1, "DNK", "E&E"),
        ("Hungary", 1, "HUN", "E&E"),
        ("South Korea", 0, "KOR", "ASIA"),
    ]
    for year in (2000, 2001, 2002)
]
SHAPES = [("KE", "Kenya"), ("VN", "Vietnam"), ("PE", "Peru"), (None, "Nowhere")]

transaction = st.tuples(
    st.sampled_from([1999, 2000, 2001, 2002, 2003]),
    st.sampled_from(RECIPIENTS),
    st.sampled_from(DONORS),
    st.sampled_from([1, 4, 6]),
    st.sampled_from(["Grants", "Loans", None]),
    st.sampled_from([110, 210, 520, 910, None]),
    st.one_of(st.none(), st.just(float("nan")), st.integers(-3000, 3000).map(lambda c: c / 1000.0)),
    st.one_of(st.none(), st.integers(0, 3000).map(lambda c: c / 1000.0)),
)


def _inputs(spark, rows) -> Inputs:
    tx = spark.createDataFrame(
        [
            (i, None, y, r, d, None, f, None, None, disb, com, sc, None if sc is None else f"S{sc}", b)
            for i, (y, r, d, b, f, sc, com, disb) in enumerate(rows)
        ],
        schemas.TRANSACTIONS,
    )
    return Inputs(
        transactions=tx,
        aliases=spark.createDataFrame(ALIASES, schemas.ALIASES),
        country_years=spark.createDataFrame(COUNTRY_YEARS, schemas.COUNTRY_YEARS),
        map_shapes=spark.createDataFrame(SHAPES, schemas.MAP_SHAPES),
    )


def _cents(x):
    if x is None or x != x:
        return Decimal(0)
    return Decimal(str(round(x * 1e6, 2)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(transaction, min_size=1, max_size=25))
def test_cube_laws(spark, rows):
    frames = cube_frames(_inputs(spark, rows))
    cube = frames.cube.cache()
    world = {
        r.year: r.t
        for r in cube.filter("recipient_display_short = 'World' AND donor_display_short = 'World'")
        .groupBy("year")
        .agg(F.sum("commit").alias("t"))
        .collect()
    }
    # World x World is the sum of the scaled transactions of each year.
    expected = {}
    for y, r, d, b, f, sc, com, disb in rows:
        if y > rules.YEAR_FLOOR:
            expected[y] = expected.get(y, Decimal(0)) + _cents(com)
    for year, total in world.items():
        assert total == expected[year]
    assert all(v == 0 for y, v in expected.items() if y not in world)

    # With every class known, the three class groups add up to World.
    groups = {
        (r.year, r.donor_display_short): r.t
        for r in cube.filter("recipient_display_short = 'World' AND donoragg = 1")
        .groupBy("year", "donor_display_short")
        .agg(F.sum("commit").alias("t"))
        .collect()
    }
    for year, total in world.items():
        classes = sum(
            groups.get((year, g), Decimal(0))
            for g in (rules.MULTILATERAL_GROUP, rules.PRIVATE_GROUP, rules.BILATERAL_GROUP)
        )
        assert classes == total

    # Country rows plus the money of non-country (or unnamed) recipients make World.
    countries = {
        r.year: r.t
        for r in cube.filter("recipientagg = 0 AND donoragg = 0").groupBy("year").agg(F.sum("commit").alias("t")).collect()
    }
    excluded = {}
    for y, r, d, b, f, sc, com, disb in rows:
        if y > rules.YEAR_FLOOR and (r is None or r in rules.NON_COUNTRY_RECIPIENTS):
            excluded[y] = excluded.get(y, Decimal(0)) + _cents(com)
    for year, total in world.items():
        assert countries.get(year, Decimal(0)) + excluded.get(year, Decimal(0)) == total

    # The map has exactly one row per shape, and All is the same as no condition.
    shapes = frames.crosswalk.sparkSession.createDataFrame(SHAPES, schemas.MAP_SHAPES)
    assert country_map(cube, shapes).count() == len(SHAPES)
    everything = Selection(flows=("All", "Loans"), top_sectors=("All",), sectors=("All", "S110"))
    assert cube.filter(everything.predicate()).count() == cube.filter(Selection().predicate()).count()
    cube.unpersist()
