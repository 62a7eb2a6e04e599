"""Sources, sinks and jobs: round trips, refreshes, strict checks and approximate answers."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from compare import rows_of_spark
from flowcube import schemas
from flowcube.functions import amounts
from flowcube.operators import clean, feed, graph
from flowcube.operators.quality import DimensionError
from flowcube.plans import build, exchange, feed as feed_plans, model, names, reports
from flowcube.sources import cube_store as store
from flowcube.sources import record_store
from flowcube.sources import exchange as csv_io
from flowcube.sources.tables import MissingColumnsError, conform, read_transactions


def _folder(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex[:8]}"


def test_csv_round_trip_keeps_every_character(spark):
    # Invented rows with the characters a CSV export most often mangles.
    rows = [
        ("Côte d'Ivoire", 2020, 0, "", "SSA"),
        ("Namibia", 2020, None, "NA", None),
        ('A "quoted", name', 2021, 1, "Q", "E&E"),
        ("Trailing space ", 2021, 1, "T", "line\nbreak"),
        ("Korea’s", None, 0, None, ""),
    ]
    df = spark.createDataFrame(rows, schemas.COUNTRY_YEARS)
    path = _folder(spark, "csv")
    csv_io.write_country_years_csv(df, path)
    back = csv_io.read_country_years_csv(spark, path)
    assert rows_of_spark(back) == rows_of_spark(df)


def test_csv_missing_column_fails_clearly(spark):
    path = _folder(spark, "csv-missing")
    csv_io.write_csv(spark.createDataFrame([("x", 1)], "country_display_short string, year int"), path)
    with pytest.raises(MissingColumnsError, match="eu"):
        csv_io.read_country_years_csv(spark, path)


def test_cube_csv_export_is_plain(spark, sf0001):
    df = exchange.export_cube_csv(spark, sf0001)
    cube = build.cube(spark, sf0001)
    assert df.count() == cube.count()
    assert df.filter(F.col("commit").contains("E") | ~F.col("commit").rlike(r"^-?[0-9]+\.[0-9]{2}$")).count() == 0


def test_missing_transaction_column_fails_clearly(spark):
    df = spark.createDataFrame([(1, "x")], "year int, recipient_name string")
    with pytest.raises(MissingColumnsError, match="donor_name"):
        conform(df, schemas.TRANSACTIONS, schemas.TRANSACTIONS_REQUIRED, "transactions")


def test_strict_build_stops_on_repeated_keys(spark):
    inputs = golden.inputs(spark)
    build.run_build(spark, inputs, _folder(spark, "strict-ok"), strict=True)
    conflicting = inputs.aliases.unionByName(spark.createDataFrame([("Korea", "North Korea")], schemas.ALIASES))
    bad = type(inputs)(inputs.transactions, conflicting, inputs.country_years, inputs.map_shapes)
    with pytest.raises(DimensionError, match="Korea"):
        build.run_build(spark, bad, _folder(spark, "strict"), strict=True)


def test_refresh_equals_full_build(spark, sf0001):
    full = rows_of_spark(build.cube(spark, sf0001))
    refreshed = rows_of_spark(build.refresh_cube_years(spark, sf0001))
    assert refreshed == full


def test_saved_cube_prunes_year_partitions(spark, sf0001):
    saved = build.build_cube(spark, sf0001).filter(F.col("year") == 2010)
    plan = saved._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2010" in plan


def test_cube_rows_are_summed_and_saved_where_their_flows_are(spark, monkeypatch):
    plans, save = {}, store.save_years

    def noted(df, folder, table, gathered=False):
        if table == store.CUBE:
            df.collect()  # the plan is final once it has run
            plans[table] = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0], gathered
        return save(df, folder, table, gathered)

    monkeypatch.setattr(store, "save_years", noted)
    build.run_build(spark, golden.inputs(spark), _folder(spark, "gathered"))
    plan, gathered = plans[store.CUBE]
    assert gathered and "rangepartitioning(year" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "sectorcode" in line]


def test_single_flows_are_not_gathered_with_the_sums_of_their_groups(spark):
    inputs = golden.inputs(spark)
    cube = build.cube_from_flows(clean.clean_flows(inputs.transactions, inputs.aliases), inputs)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "struct(commit" not in plan and "lambdafunction" not in plan


def _chains_by_hand(pairs):
    links = defaultdict(set)
    for src, dst in pairs:
        if dst is not None and src != dst:
            links[src].add(dst)
    out = set()
    for s in links:
        dist = {s: 0}
        queue = deque([s])
        while queue:
            n = queue.popleft()
            for m in links.get(n, ()):
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
        reach = {n: d for n, d in dist.items() if n != s or d > 0}
        for n, d in reach.items():
            if n not in links:
                out.add((s, n, d, False))

        def finishes(n, seen=()):
            return n not in links or any(finishes(m, seen + (n,)) for m in links[n] if m not in seen)

        if any(not finishes(n) for n in dist if n in links):
            out.add((s, None, None, True))
    return out


def test_alias_chains_match_a_walk_by_hand(spark):
    # Invented spellings: a chain, a fork, a cycle, a self link and a NULL standard name.
    pairs = [("a", "b"), ("b", "c"), ("x", "y"), ("x", "z"), ("y", "z"), ("p", "q"), ("q", "p"), ("q", "r"),
             ("s", "s"), ("t", None), ("u", "p"), ("a", "b")]
    df = spark.createDataFrame(pairs, schemas.ALIASES)
    got = {tuple(r) for r in graph.resolve_chains(df).collect()}
    assert got == _chains_by_hand(pairs)


def test_alias_chains_on_tables(spark, sf001):
    pairs = [tuple(r) for r in spark.read.parquet(f"{sf001}/name_aliases.parquet").collect()]
    got = {tuple(r) for r in names.alias_chains(spark, sf001).collect()}
    assert got == _chains_by_hand(pairs)


def test_vintages_match_a_replay_by_hand(spark, sf0001):
    tx = spark.read.parquet(f"{sf0001}/aid_transactions.parquet").select(
        "record_id", "reported_at", "year", "usd_commitment_defl"
    ).collect()
    want = Counter()
    totals = defaultdict(Decimal)
    for v in range(2000, 2026):
        latest = {}
        for r in tx:
            if r.reported_at.year <= v and (r.record_id not in latest or r.reported_at > latest[r.record_id].reported_at):
                latest[r.record_id] = r
        for r in latest.values():
            if r.year is not None and 2000 <= r.year <= v:
                want[(v, r.year)] += 1
                x = r.usd_commitment_defl
                if x is not None and x == x:
                    totals[(v, r.year)] += Decimal(str(round(x * 1e6, 2))).quantize(Decimal("0.01"))
    got = {(r.vintage, r.year): (r.records, r.totalaid) for r in feed_plans.vintage_trends(spark, sf0001).collect()}
    assert got == {k: (n, totals[k]) for k, n in want.items()}


def test_merge_is_idempotent_and_keeps_newer_versions(spark, sf0001):
    tx = read_transactions(spark, f"{sf0001}/aid_transactions.parquet", ())
    latest = feed.latest_versions(tx)
    twice = feed.merge_batch(latest, tx)
    assert rows_of_spark(twice) == rows_of_spark(latest)
    old = tx.filter(F.year("reported_at") < 2010)
    assert rows_of_spark(feed.merge_batch(latest, old)) == rows_of_spark(latest)


def test_approx_distinct_donors_within_five_percent(spark, sf001):
    flows = build.clean_flows(spark, sf001).filter("year > 1999")
    exact = {
        (r.recipient_display_short, r.year): r.n
        for r in flows.groupBy("recipient_display_short", "year").agg(F.countDistinct("donor_display_short").alias("n")).collect()
    }
    approx = {(r.recipient_display_short, r.year): r.donors for r in reports.approx_distinct_donors(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.flow_name: r for r in feed_plans.approx_commitment_quantiles(spark, sf001).collect()}
    amounts = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/aid_transactions.parquet").select("flow_name", "usd_commitment_defl").collect():
        x = r.usd_commitment_defl
        if x is not None and x == x and round(x * 1e6, 2) > 0:
            amounts[r.flow_name].append(round(x * 1e6, 2))
    assert got.keys() == amounts.keys()
    for flow, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[flow].n == n
        for q, v in ((0.5, got[flow].p50), (0.9, got[flow].p90), (0.99, got[flow].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sector_model_held_out_accuracy(spark, sf001):
    assert model.sector_model_accuracy(spark, sf001) >= 0.75
    predicted = model.infer_missing_sector(spark, sf001)
    tx = spark.read.parquet(f"{sf001}/aid_transactions.parquet").filter("sector_code IS NULL")
    assert predicted.count() == tx.select("record_id", "reported_at").distinct().count()
    assert predicted.filter(F.col("predicted_topsec").isNull()).count() == 0


def test_donor_order_from_flows_equals_order_from_cube(spark, sf001):
    from flowcube.operators.ordering import donor_order
    from flowcube.plans.frames import cube_frames
    from flowcube.sources.tables import load_inputs

    frames = cube_frames(load_inputs(spark, sf001))
    from_cube = donor_order(frames.donor_flags(), frames.cube)
    assert rows_of_spark(frames.donor_order()) == rows_of_spark(from_cube)
    ranks = [r["rank"] for r in from_cube.collect() if r.donor_display_short is not None]
    assert sorted(r for r in ranks if r > 0) == sorted(set(r for r in ranks if r > 0))


def test_upsert_takes_deliveries_in_any_order_and_only_once(spark, sf0001):
    tx = read_transactions(spark, f"{sf0001}/aid_transactions.parquet", ())
    want = rows_of_spark(feed.latest_versions(tx))
    half, late = F.col("record_id") % 2 == 0, F.col("reported_at") > F.to_timestamp(F.lit("2015-01-01T00:00:00Z"))
    for parts in ([late, ~late], [~late & half, late, ~half, F.lit(True)]):
        folder = _folder(spark, "state")
        for part in parts:
            record_store.merge_deliveries(tx.filter(part), folder, buckets=5, most_versions=2)
        assert rows_of_spark(record_store.current_records(spark, folder)) == want
    before = store.current(spark, folder)
    assert record_store.merge_deliveries(tx, folder) == 0 and record_store.merge_deliveries(tx.limit(0), folder) == 0
    assert store.current(spark, folder) == before
    assert all(v.count("+") < 2 for v in before[store.RECORDS].values()) and len(before[store.RECORDS]) == 5


def test_final_totals_by_hand(spark):
    # Invented totals: 2023 grew from 10 to 20 in its first year, 2022 from 30 to 40 and then to 50.
    cells = [(2023, 2023, 10), (2024, 2023, 20), (2022, 2022, 30), (2023, 2022, 40), (2024, 2022, 50), (2024, 2024, 8)]
    table = spark.createDataFrame(cells, "vintage int, year int, totalaid int").withColumn("totalaid", F.col("totalaid").cast("decimal(24,2)"))
    got = {r.year: (int(r.reported), r.factor, r.estimate) for r in feed.final_totals(table, first=2022, last=2024).collect()}
    assert got == {2022: (50, 1.0, 50.0), 2023: (20, 1.25, 25.0), 2024: (8, 1.5 * 1.25, 15.0)}


def test_a_long_cycle_of_aliases(spark):
    n = 40
    pairs = [(f"a{i}", f"a{(i + 1) % n}") for i in range(n)] + [("b", "a3"), ("b", "c"), ("c", "d")]
    df = spark.createDataFrame(pairs, "cname_merge string, country_display_short string")
    assert {tuple(r) for r in graph.resolve_chains(df).collect()} == _chains_by_hand(pairs)


def _golden_with(spark, more):
    """The golden inputs, and the same with further transactions."""
    first = golden.inputs(spark)
    rows = first.transactions.unionByName(more(first.transactions))
    return first, type(first)(rows, first.aliases, first.country_years, first.map_shapes)


def test_a_year_that_cancels_out_disappears(spark):
    year = golden.inputs(spark).transactions.filter("year > 1999").agg(F.max("year")).first()[0]

    def against(tx):
        amounts = {c: -F.col(c) for c in ("usd_commitment_defl", "usd_disbursement_defl")}
        return tx.filter(F.col("year") == year).withColumns(amounts)

    first, after = _golden_with(spark, against)
    folder = build.run_build(spark, first, _folder(spark, "cancelled"))
    before = store.current(spark, folder)
    assert year in before[store.CUBE]
    build.refresh_years(spark, after, against(first.transactions), folder)
    state = store.current(spark, folder)
    assert year not in state[store.CUBE] and year not in state[store.FLOWS]
    assert {y: v for y, v in before[store.CUBE].items() if y != year} == state[store.CUBE]
    full = build.run_build(spark, after, _folder(spark, "full"))
    assert rows_of_spark(store.read_cube(spark, folder)) == rows_of_spark(store.read_cube(spark, full))


def test_a_stopped_refresh_leaves_the_cube_as_it_was(spark, monkeypatch):
    first, after = _golden_with(spark, lambda tx: tx)
    folder = build.run_build(spark, first, _folder(spark, "stopped"))
    want = rows_of_spark(store.read_cube(spark, folder))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            build.refresh_years(spark, after, first.transactions, folder)
    assert rows_of_spark(store.read_cube(spark, folder)) == want


def test_large_sums_are_exact(spark):
    df = spark.sql("select cast(60000000000000000.01 as decimal(24,2)) x from range(300)")
    total = df.agg(amounts.money_sum("x"), amounts.cents_sum((F.col("x") * 100).cast("long"))).first()
    assert list(total) == [Decimal("18000000000000000003.00")] * 2
    small = spark.sql("select cast(x as decimal(24,2)) x from values (-12345678.90), (0.05), (null) t(x)")
    assert small.agg(amounts.money_sum("x")).first()[0] == Decimal("-12345678.85")


def test_equal_country_rows_stay_apart_in_any_order(spark):
    inputs = golden.inputs(spark)
    flows = clean.clean_flows(inputs.transactions, inputs.aliases)
    doubled = flows.union(flows)
    want = rows_of_spark(build.cube_from_flows(doubled, inputs))
    assert rows_of_spark(build.cube_from_flows(doubled.orderBy(F.rand(3)).repartition(5), inputs)) == want
    once = build.cube_from_flows(flows, inputs).filter("recipientagg = 0 and donoragg = 0").count()
    assert build.cube_from_flows(doubled, inputs).filter("recipientagg = 0 and donoragg = 0").count() == 2 * once


def test_concentration_and_payout_by_hand(spark):
    # Invented amounts: two donors of 3 and 1, one that took money back, and a recipient without positive sums.
    rows = [("A", 2001, "x", 0, 3), ("A", 2001, "y", 0, 1), ("A", 2001, "z", 0, -2), ("B", 2001, "x", 0, 0), ("A", 2001, "World", 1, 2),
            ("C", 2001, "y", 0, 1), ("C", 2001, "x", 0, 1)]
    cube = spark.createDataFrame(rows, "recipient_display_short string, year int, donor_display_short string, donoragg int, commit int")
    got = {r[0]: tuple(r[2:]) for r in reports.concentration(cube).collect()}
    assert got == {"A": ("x", 0.75, 0.625), "B": (None, None, None), "C": ("x", 0.5, 0.5)}
    totals = spark.createDataFrame([("x", 2001, 4, 5), ("y", 2001, 0, 5)], "funder string, year int, commit int, disb int")
    assert {r[0]: r[2] for r in reports.payout_ratio(totals).collect()} == {"x": 1.25, "y": None}


def test_csv_files_do_not_grow_with_the_table(spark, tmp_path):
    csv_io.write_csv(spark.range(0, 600_000, 1, 1), f"{tmp_path}/csv")
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert csv_io.read_csv_text(spark, f"{tmp_path}/csv").distinct().count() == 600_000
