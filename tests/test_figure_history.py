"""The history of published totals against cubes built for single reporting years."""

from __future__ import annotations

from dataclasses import replace

import pytest
from compare import diff, rows_of_spark
from pyspark.sql import functions as F

from flowcube.functions import utc_year
from flowcube.operators.feed import latest_versions
from flowcube.operators.history import KEYS
from flowcube.plans.frames import cube_frames
from flowcube.plans.history import extend_history, read_history
from flowcube.sources.tables import load_inputs
from flowcube.workspace import run_folder


def _valid_in(history, year):
    ends = F.col("valid_to").isNull() | (F.col("valid_to") >= year)
    return rows_of_spark(history.filter((F.col("valid_from") <= year) & ends).select(*KEYS, "commit", "disb"))


def _cube_totals(inputs, year):
    known = latest_versions(inputs.transactions.filter(utc_year("reported_at") <= year))
    return rows_of_spark(cube_frames(replace(inputs, transactions=known)).cube.groupBy(*KEYS).agg(F.sum("commit"), F.sum("disb")))


@pytest.fixture(scope="module")
def extended(spark, sf0001):
    """A history that was saved up to 2010, then extended to 2019, and then to the latest year."""
    inputs, folder = load_inputs(spark, sf0001), run_folder(spark, "history")
    assert all(extend_history(spark, inputs, folder, through) for through in (2010, 2019, None))
    return inputs, folder


@pytest.mark.parametrize("year", [2004, 2010, 2011, 2019, 2026])
def test_each_state_is_the_cube_of_its_year(spark, extended, year):
    inputs, folder = extended
    got, want = _valid_in(read_history(spark, folder), year), _cube_totals(inputs, year)
    assert got == want, diff(got, want)


def test_extending_by_steps_equals_one_pass_and_a_rerun_adds_nothing(spark, extended):
    inputs, folder = extended
    saved, once = rows_of_spark(read_history(spark, folder)), run_folder(spark, "history")
    extend_history(spark, inputs, once)
    assert saved == rows_of_spark(read_history(spark, once))
    assert not extend_history(spark, inputs, folder)
    assert rows_of_spark(read_history(spark, folder)) == saved


def test_figures_altered_by_new_lookups_end_with_the_last_saved_year(spark, sf0001):
    inputs, folder = load_inputs(spark, sf0001), run_folder(spark, "history")
    extend_history(spark, inputs, folder, 2019)
    before = _valid_in(read_history(spark, folder), 2019)
    renamed = replace(inputs, aliases=inputs.aliases.limit(0))
    extend_history(spark, renamed, folder)
    history = read_history(spark, folder)
    assert _valid_in(history, 2019) == before
    assert _valid_in(history, 2026) == _cube_totals(renamed, 2026)


def test_no_transactions_give_no_history(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    assert not extend_history(spark, replace(inputs, transactions=inputs.transactions.limit(0)), run_folder(spark, "history"))
