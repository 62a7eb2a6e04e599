"""Jobs around a saved cube: exports, current records, refresh changes and published views."""

from __future__ import annotations

from dataclasses import replace

import golden
import pytest
from compare import rows_of_spark
from pyspark.sql import functions as F

from flowcube.operators import clean, maps, names, selections
from flowcube.operators.joins import spread_join
from flowcube.operators.selections import Selection, country_map, yearly_trend
from flowcube.plans import build, dashboard, exchange, feed, publish, serving
from flowcube.plans.serving import open_cube
from flowcube.sources import cube_store as store
from flowcube.sources import files
from flowcube.sources.tables import load_inputs, load_requests
from flowcube.streaming import deltas
from flowcube.workspace import run_folder


def test_cube_from_exports_equals_the_cube(spark, sf0001):
    assert rows_of_spark(exchange.build_cube_from_exports(spark, sf0001)) == rows_of_spark(build.cube(spark, sf0001))


def test_current_cube_counts_each_record_once(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    current = replace(inputs, transactions=feed.upsert_transactions(spark, sf0001))
    expected = rows_of_spark(store.read_cube(spark, build.run_build(spark, current, run_folder(spark, "expected"))))
    assert rows_of_spark(build.build_current_cube(spark, sf0001)) == expected
    folder = run_folder(spark, "again")
    twice = replace(inputs, transactions=inputs.transactions.union(inputs.transactions))
    for _ in range(2):
        build.run_current_build(spark, twice, folder)
    assert rows_of_spark(store.read_cube(spark, folder)) == expected
    saved = store.read_table(spark, folder, store.TRANSACTIONS)
    assert saved.count() == saved.select("record_id").distinct().count()


def test_refresh_changes_are_the_difference_of_two_cubes(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    early = inputs.transactions.filter(F.col("reported_at") < F.to_timestamp(F.lit("2020-01-01T00:00:00Z")))
    keys = ["donor_display_short", "recipient_display_short", "year"]

    def totals(transactions):
        cube = build.cube_frames(replace(inputs, transactions=transactions)).cube
        return {tuple(r[:3]): tuple(r[3:]) for r in cube.groupBy(*keys).agg(F.sum("commit"), F.sum("disb")).collect()}

    before, after, none = totals(early), totals(inputs.transactions), (None, None)
    expected = {
        k: ("added" if k not in before else "removed" if k not in after else "changed", before.get(k, none), after.get(k, none))
        for k in {*before, *after}
        if before.get(k) != after.get(k)
    }
    rows = build.cube_refresh_changes(spark, sf0001).collect()
    got = {tuple(r[:3]): (r.status, (r.commit_before, r.disb_before), (r.commit_after, r.disb_after)) for r in rows}
    assert len(rows) == len(got) and got == expected


def test_published_views_come_from_the_saved_cube(spark, sf0001):
    rows = publish.publish_dashboard(spark, sf0001).collect()
    view = lambda name, *columns: sorted((tuple(r[c] for c in columns) for r in rows if r["view"] == name), key=str)
    text = lambda df, *columns: sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)
    trend = dashboard.default_yearly_trend(spark, sf0001).withColumn("year", F.col("year").cast("string"))
    assert view("trend", "item", "totalaid", "label") == text(trend, "year", "totalaid", "amtlbl")
    assert view("map", "item", "totalaid", "label", "color") == text(
        dashboard.default_country_map(spark, sf0001), "name_long", "totalaid", "amtlbl", "color"
    )
    assert view("legend", "position", "label", "color") == text(dashboard.default_map_legend(spark, sf0001), "bin", "label", "color")
    bounds = dashboard.year_bounds(spark, sf0001).first()
    assert view("years", "item", "label") == [("max_year", str(bounds[1])), ("min_year", str(bounds[0]))]
    choices = text(dashboard.filter_choices(spark, sf0001), "facet", "value", "position")
    lists = ("flow", "funder", "recipient", "sectorname", "topsec")
    assert sorted(((f, *r) for f in lists for r in view(f, "item", "position")), key=str) == choices


def test_map_without_pooled_money(spark, sf0001):
    pooled = {r.name_long: r for r in dashboard.default_country_map(spark, sf0001).collect()}
    rows = dashboard.unpooled_country_map(spark, sf0001).collect()
    plain = publish.sel.country_map(build.cube(spark, sf0001), load_inputs(spark, sf0001).map_shapes, match_null_codes=False)
    assert {r.name_long: (r.totalaid, r.bin, r.color) for r in plain.collect()} == {r.name_long: (r.totalaid, r.bin, r.color) for r in rows}
    assert len(rows) == len(pooled) and any(r.iso_a2 is None for r in rows)
    for r in rows:
        own = pooled[r.name_long]
        assert r.default_bin == own.bin
        if r.iso_a2 is None:
            assert (r.totalaid, r.amtlbl, r.bin, r.color) == (None, None, None, "lightgray")
        else:
            assert (r.totalaid, r.amtlbl) == (own.totalaid, own.amtlbl)


def test_occupied_classes_leave_out_no_data(spark):
    shapes = spark.createDataFrame([(1, "a"), (1, "a"), (3, "c"), (None, "lightgray")], "bin int, color string")
    assert sorted(tuple(r) for r in maps.occupied_classes(shapes).collect()) == [(1, "a"), (3, "c")]


def test_largest_commitments_by_hand(spark, sf0001):
    latest = {}
    for r in load_inputs(spark, sf0001).transactions.collect():
        if r.record_id not in latest or r.reported_at > latest[r.record_id].reported_at:
            latest[r.record_id] = r
    resolved = {}
    for r in feed.feed_ops.resolve_names(
        spark.createDataFrame([(n,) for n in {r.recipient_name for r in latest.values()}], "raw_name string"),
        load_inputs(spark, sf0001).aliases,
    ).collect():
        resolved.setdefault(r.raw_name, set()).add(r.standard_name)
    lists = {}
    for r in latest.values():
        amount = r.usd_commitment_defl
        if r.year and r.year > 1999 and amount is not None and amount == amount:
            for country in resolved[r.recipient_name]:
                lists.setdefault(country, []).append((-amount, r.record_id))
    got = {}
    for r in feed.largest_commitments_by_recipient(spark, sf0001).orderBy("rank").collect():
        got.setdefault(r.recipient_display_short, []).append(r.record_id)
    assert got and all(own == [i for _, i in sorted(lists[country])[:10]] for country, own in got.items())
    assert {*lists} - {*got} <= {None, *build.rules.NON_COUNTRY_RECIPIENTS}


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Republic of Tarvonia", "Tarvonia"),
        ("Tarvoniia", "Tarvonia"),
        ("South Asia, regional", None),
        ("Agency for Climate Action", None),
        ("South Korea", None),
    ],
)
def test_alias_suggestions(spark, raw, expected):
    known = ["Tarvonia", "South Korea", "Facility for Clean Water"]
    aliases = spark.createDataFrame([(f"{n} (old)", n) for n in known], "cname_merge string, country_display_short string")
    raw_names = spark.createDataFrame([("donor", raw, 1)], "role string, raw_name string, rows long")
    found = [r.country_display_short for r in names.suggest_aliases(raw_names, aliases).collect()]
    assert found == ([expected] if expected else [])


def test_a_replayed_delivery_counts_once(spark, sf0001):
    transactions = load_inputs(spark, sf0001).transactions
    folder, odd = run_folder(spark, "deliveries"), F.col("record_id") % 2 == 1
    parts = [transactions.filter(odd), transactions.filter(~odd), transactions.limit(0)]
    sums = lambda df: sorted((tuple(r) for r in df.select(*clean.FLOW_KEYS, "commit", "disb").collect()), key=str)

    def saved():
        return store.read_years(spark, folder, deltas.SUMS, store.current(spark, folder)[deltas.SUMS], expected.schema)

    def switch(merged):
        store.switch(spark, folder, lambda _: merged.state)

    expected = clean.aggregate_flows(clean.with_cents(transactions), drop_zero=False)
    deltas.merge_batch(parts[0], 0, folder, "a")  # stopped before its state became current
    for number, part in enumerate(parts):
        switch(deltas.merge_batch(part, number, folder, "a"))
        assert deltas.merge_batch(part, number, folder, "a") is None
    assert sums(saved()) == sums(expected)
    switch(deltas.merge_batch(transactions, 0, folder, "b"))  # a new stream from the start
    assert sums(saved()) == sums(expected)


def test_running_sums_are_saved_where_they_are_added(spark, monkeypatch):
    saved, save = [], store.save_years

    def noted(df, folder, table, gathered=False):
        saved.append((table, gathered))
        return save(df, folder, table, gathered)

    monkeypatch.setattr(store, "save_years", noted)
    deltas.merge_batch(golden.inputs(spark).transactions, 0, run_folder(spark, "sums"), "a")
    assert saved == [(deltas.SUMS, True)]


def test_saved_states_are_cleaned_up_but_for_readers(spark):
    inputs, folder = golden.inputs(spark), run_folder(spark, "clean-up")
    build.run_build(spark, inputs, folder)
    expected = rows_of_spark(store.read_cube(spark, folder))
    sizes = []
    with store.reading(spark, folder) as held:
        earlier = store.SavedCube(spark, folder, held)
        for _ in range(4):
            build.refresh_years(spark, inputs, inputs.transactions, folder)
            store.clean_up(spark, folder, after_seconds=0)
            sizes.append(sum(len(files.listing(spark, f"{folder}/{t}")) for t in (store.CUBE, store.FLOWS, store.DONOR_ORDER, store.STATES)))
        assert rows_of_spark(earlier.rows("sectorname")) == expected
    assert len(set(sizes)) == 1
    assert store.clean_up(spark, folder, after_seconds=0) > 0
    assert len(files.listing(spark, f"{folder}/{store.CUBE}")) == 1
    assert rows_of_spark(store.read_cube(spark, folder)) == expected
    assert rows_of_spark(store.read_export(spark, folder).select("donor_display_short", "year")) == rows_of_spark(
        store.read_cube(spark, folder).selectExpr("donor_display_short", "cast(year as string)")
    )


def test_two_refreshes_at_once_lose_nothing(spark, monkeypatch):
    inputs, folder = golden.inputs(spark), run_folder(spark, "at-once")
    years = sorted(r[0] for r in inputs.transactions.filter("year > 1999").select("year").distinct().collect())
    one, other = (inputs.transactions.filter(F.col("year") == y) for y in years[:2])
    build.run_build(spark, inputs, folder)
    everything = replace(inputs, transactions=inputs.transactions.union(one).union(other))
    switch = store.switch

    def overtaken(by):
        def late(*args):
            monkeypatch.setattr(store, "switch", switch)
            build.refresh_years(spark, everything, by, folder)  # the other job, which finishes first
            return switch(*args)

        monkeypatch.setattr(store, "switch", late)

    overtaken(by=other)
    build.refresh_years(spark, everything, one, folder)
    full = build.run_build(spark, everything, run_folder(spark, "full"))
    assert rows_of_spark(store.read_cube(spark, folder)) == rows_of_spark(store.read_cube(spark, full))
    assert rows_of_spark(store.read_donor_order(spark, folder)) == rows_of_spark(store.read_donor_order(spark, full))
    overtaken(by=one)
    with pytest.raises(store.StateChangedError, match="run this one again"):
        build.refresh_years(spark, everything, one, folder)


def test_a_state_number_is_given_once(spark):
    path = f"{run_folder(spark, 'states')}/1"
    assert files.create_text(spark, path, "é first") and not files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "é first"
    assert [e.name for e in files.listing(spark, path.rpartition("/")[0]) if not e.name.endswith(".crc")] == ["1"]


@pytest.mark.parametrize(
    "selection, source",
    [
        (Selection(), "totals"),
        (Selection(funder="Tarvonia", recipients=("World", "Asia"), flows=("Grants", "Loans")), "flow_totals"),
        (Selection(top_sectors=("Humanitarian Aid",), years=(2003, 2010)), "flow_totals"),
        (Selection(sectors=("All", "x")), "totals"),
        (Selection(sectors=("Basic Education", "Health")), "cube"),
    ],
)
def test_selections_read_the_smallest_table_that_can_answer(spark, sf0001, selection, source):
    saved, cube, shapes = open_cube(spark, sf0001), build.cube(spark, sf0001), load_inputs(spark, sf0001).map_shapes
    assert saved.source_of(*selection.conditions()) == source
    assert rows_of_spark(yearly_trend(saved, selection)) == rows_of_spark(yearly_trend(cube, selection))
    assert rows_of_spark(country_map(saved, shapes, selection)) == rows_of_spark(country_map(cube, shapes, selection))


def test_popular_keys_are_spread(spark):
    requests = spark.range(1000).selectExpr("id as request_id", "if(id < 900, 'a', concat('b', id)) as k")
    answers = spark.sql("select explode(array('a', 'b950', 'c')) as k").selectExpr("k", "explode(array(1, 2)) as year")
    got = spread_join(requests, answers, "k", most=100)
    assert rows_of_spark(got.select("request_id", "k", "year")) == rows_of_spark(requests.join(answers, "k").select("request_id", "k", "year"))


def test_donors_without_a_name_come_last(spark):
    inputs = golden.inputs(spark)
    names = {"donor_name": F.when(F.col("donor_name").isNotNull() & (F.col("year") % 2 == 0), F.col("donor_name"))}
    nameless = replace(inputs, transactions=inputs.transactions.union(inputs.transactions.withColumns(names)))
    folder = build.run_build(spark, nameless, run_folder(spark, "nameless"))
    order = {r.donor_display_short: r for r in store.read_donor_order(spark, folder).collect()}
    assert tuple(order[None])[1:] == (None, None, None) and sorted(r.rank for d, r in order.items() if d and r.rank > 0)[0] == 1
    lazy = build.cube_frames(nameless).donor_order()
    assert rows_of_spark(lazy) == rows_of_spark(store.read_donor_order(spark, folder))
    listed = [r.value for r in dashboard.choices(store.SavedCube.open(spark, folder)).filter("facet = 'funder'").orderBy("position").collect()]
    assert listed == sorted(order, key=lambda d: (d is None, order[d].rank))


def test_requests_are_answered_once_from_the_saved_cube(spark, sf0001):
    requests, shapes = load_requests(spark, sf0001), load_inputs(spark, sf0001).map_shapes
    folder = build.run_build(spark, load_inputs(spark, sf0001), run_folder(spark, "answers"))
    some = requests.filter("request_id % 3 = 0")
    serving.answer_requests(spark, folder, shapes, some)
    got = serving.answer_requests(spark, folder, shapes, requests)
    state = store.current(spark, folder)
    assert rows_of_spark(serving.answer_requests(spark, folder, shapes, some)) == rows_of_spark(got)
    assert store.current(spark, folder) == state
    trend = got.filter("view = 'trend'").selectExpr("request_id", "cast(item as int)", "totalaid", "label")
    assert rows_of_spark(trend) == rows_of_spark(dashboard.request_yearly_trends(spark, sf0001))
    drawn = got.filter("view = 'map'").select("request_id", "item", "totalaid", "label", "color")
    maps_ = dashboard.request_country_maps(spark, sf0001)
    assert rows_of_spark(drawn) == rows_of_spark(maps_.select("request_id", "name_long", "totalaid", "amtlbl", "color"))
    legend = got.filter("view = 'legend'").selectExpr("request_id", "cast(item as int)", "label", "color")
    assert rows_of_spark(legend) == rows_of_spark(dashboard.request_map_legends(spark, sf0001).select("request_id", "bin", "label", "color"))


def test_a_cube_that_does_not_add_up_is_not_saved(spark, monkeypatch):
    inputs, folder = golden.inputs(spark), run_folder(spark, "unbalanced")
    build.run_reconciled_build(spark, inputs, folder)
    state = store.current(spark, folder)
    halved = lambda cube: cube.withColumn("commit", (F.col("commit") / 2).cast("decimal(24,2)"))
    monkeypatch.setattr(build, "merge_equal_rows", halved)
    with pytest.raises(build.UnbalancedCubeError, match="yearly totals"):
        build.run_reconciled_build(spark, inputs, folder)
    assert store.current(spark, folder) == state


def test_projects_are_listed_by_word(spark):
    # Made-up projects.
    texts = [(1, "Eau POTABLE", "eau, l'eau!"), (2, None, "E\u0301cole-eau 12"), (3, None, None)]
    rows = [(i, 2001, title, text, 1.0) for i, title, text in texts]
    schema = "record_id long, year int, project_title string, short_description string, usd_commitment_defl double"
    projects = spark.createDataFrame(rows, schema)
    for f in build.schemas.TRANSACTIONS.fields:
        if f.name not in projects.columns:
            projects = projects.withColumn(f.name, F.lit(None).cast(f.dataType))
    folder = run_folder(spark, "words")
    feed.save_word_index(projects.withColumn("reported_at", F.current_timestamp()), folder)
    assert sorted(r.record_id for r in feed.projects_with(spark, folder, "EAU").collect()) == [1, 2]
    assert {r.word for r in spark.read.parquet(folder).collect()} == {"eau", "potable", "l", "e\u0301cole"}


@pytest.mark.parametrize("match_null_codes", [True, False])
def test_breaks_of_totals_are_those_of_the_drawn_maps(spark, match_null_codes):
    shapes = spark.createDataFrame([("AA", "A"), ("BB", "B"), ("BB", "B2"), (None, "C"), (None, "D"), ("EE", "E")], "iso_a2 string, name_long string")
    rows = [("m", "AA", 10), ("m", "BB", 25), ("m", None, 7), ("m", "ZZ", 900), ("n", None, 5), ("o", "ZZ", 1)]
    totals = spark.createDataFrame(rows, "map_id string, recipient_isocc string, totalaid long").withColumn("totalaid", F.col("totalaid").cast("decimal(24,2)"))
    drawn = maps.shape_maps(totals, totals.select("map_id"), shapes, ["map_id"], match_null_codes=match_null_codes)
    found = maps.total_breaks(totals, shapes, ["map_id"], match_null_codes)
    assert sorted(found.collect()) == sorted(maps.map_breaks(drawn, ["map_id"]).collect())
    assert found.count() == (2 if match_null_codes else 1)


def test_a_map_selection_meets_two_running_sums_for_each_code(spark):
    # Made-up cells: one donor, a code with a cell for every year, and one without cells from 2002 to 2008.
    rows = [("A", "x", y, "grant", 0, 5) for y in range(2000, 2010)] + [("A", "y", y, "grant", 0, 7) for y in (2001, 2009)]
    cells = spark.createDataFrame(rows, "donor_display_short string, recipient_isocc string, year int, chosen string, __high long, __low long")
    asked = [("long", "A", 2001, 2008, "grant"), ("gap", "A", 2002, 2008, "grant"), ("all", "A", 1990, 2050, "grant"), ("other", "A", 2000, 2009, "loan")]
    picked = spark.createDataFrame(asked, "map_id string, funder string, year_from int, year_to int, chosen string")
    sums = selections._range_sums(cells, (2000, 2009), picked, ["chosen"])
    found = {(r[0], r[1]): tuple(r[2:]) for r in sums.groupBy("map_id", "recipient_isocc").agg(F.sum("__low"), F.sum("n"), F.count("*")).collect()}
    assert found == {
        ("long", "x"): (40, 8, 2), ("long", "y"): (7, 1, 1), ("gap", "x"): (35, 7, 2), ("gap", "y"): (0, 0, 2), ("all", "x"): (50, 10, 1), ("all", "y"): (14, 2, 1),
    }


def test_a_micro_batch_is_not_cached_in_more_partitions_than_cores(spark):
    cores, old = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * cores))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        transactions = golden.inputs(spark).transactions
        sums = deltas.batch_sums(transactions)
        assert sums.rdd.getNumPartitions() <= cores
        assert rows_of_spark(sums) == rows_of_spark(clean.aggregate_flows(clean.with_cents(transactions), drop_zero=False))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", old)
