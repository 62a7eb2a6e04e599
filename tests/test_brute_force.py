"""Queries without reference SQL, checked against plain Python over collected rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from compare import rows_of_spark
from flowcube import schemas
from flowcube.operators import names as name_ops
from flowcube.plans import build, dashboard, exchange
from flowcube.plans.frames import cube_frames
from flowcube.sources.tables import load_inputs


def _binary(s):
    return s.encode("utf-8")


def test_filter_choices_by_hand(spark, sf0001):
    frames = cube_frames(load_inputs(spark, sf0001))
    cube = frames.cube.collect()
    ranks = {r.donor_display_short: r["rank"] for r in frames.donor_order().collect()}
    want = set()
    funders = sorted({r.donor_display_short for r in cube}, key=lambda d: (d is None, ranks[d]))
    want |= {("funder", v, i + 1) for i, v in enumerate(funders)}
    for facet, col in (("recipient", "recipient_display_short"), ("flow", "flow"), ("topsec", "topsec"), ("sectorname", "sectorname")):
        values = {r[col] for r in cube}
        ordered = sorted((v for v in values if v is not None), key=_binary) + ([None] if None in values else [])
        if facet != "recipient":
            ordered = ["All", *ordered]
        want |= {(facet, v, i + 1) for i, v in enumerate(ordered)}
    got = {tuple(r) for r in dashboard.filter_choices(spark, sf0001).collect()}
    assert got == want


def test_unknown_choices_by_hand(spark, sf0001):
    offered = {(r.facet, r.value) for r in dashboard.filter_choices(spark, sf0001).collect()}
    requests = {}
    for r in spark.read.parquet(f"{sf0001}/view_requests.parquet").collect():
        requests.setdefault(r.request_id, r)
    want = set()
    for rid, r in requests.items():
        if r.funder is None or ("funder", r.funder) not in offered:
            want.add((rid, "funder", r.funder))
        for facet, values in (("recipient", r.recipients), ("flow", r.flows), ("topsec", r.top_sectors), ("sectorname", r.sectors)):
            for v in values:
                if (facet, v) not in offered:
                    want.add((rid, facet, v))
    got = {tuple(r) for r in dashboard.request_unknown_choices(spark, sf0001).collect()}
    assert got == want


def test_cube_csv_round_trip_is_exact(spark, sf0001):
    parsed = exchange.export_cube_csv(spark, sf0001)
    cube = build.cube(spark, sf0001)
    as_text = cube.select(*[F.col(c).cast("string").alias(c) for c in schemas.CUBE_COLUMNS])
    assert rows_of_spark(parsed) == rows_of_spark(as_text)


def test_suggestions_recover_held_out_aliases(spark, sf001):
    """Hide the alias rows of variant spellings and check the suggestions find them again."""
    aliases = spark.read.parquet(f"{sf001}/name_aliases.parquet").dropna()
    variants = aliases.filter(F.col("cname_merge") != F.col("country_display_short"))
    kept = aliases.filter(F.col("cname_merge") == F.col("country_display_short"))
    truth = {(r.cname_merge, r.country_display_short) for r in variants.collect()}
    names = variants.select(
        F.lit("recipient").alias("role"), F.col("cname_merge").alias("raw_name"), F.lit(1).cast("long").alias("rows"),
        F.lit(0).cast(schemas.MONEY).alias("commit"),
    ).distinct()
    suggested = name_ops.suggest_aliases(names, kept).collect()
    best = {}
    for r in suggested:
        best.setdefault(r.cname_merge, set()).add(r.country_display_short)
    hits = sum(1 for raw, std in truth if std in best.get(raw, set()))
    reachable = {raw for raw, std in truth if kept.filter(F.col("country_display_short") == std).count() > 0}
    assert hits >= 0.8 * len([t for t in truth if t[0] in reachable])
    assert Counter(len(v) for v in best.values())[0] == 0
