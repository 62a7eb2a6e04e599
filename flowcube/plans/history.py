"""The saved history of published totals, extended by one or more reporting years at a time.

Each extension reads the newest version of each record as of the last saved year, and what was reported since.
It writes one more layer: the rows that were open, as they continue, and those that are new. Rows that had ended
stay where they are.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.functions import utc_year
from flowcube.operators.feed import latest_versions
from flowcube.operators.history import continued, figure_runs
from flowcube.sources import cube_store as store
from flowcube.sources.tables import Inputs, load_inputs
from flowcube.workspace import run_folder

FIGURES = "figures"
_RECORDS = "figure_records"
_LAST_YEAR = "figures_until"


def extend_history(spark: SparkSession, inputs: Inputs, folder: str, through: int | None = None) -> bool:
    """Add the reporting years after the last saved one, up to `through` or the latest; False if there are none.

    `inputs.transactions` may hold all deliveries or the new ones only. A delivery for a year that is saved already
    changes nothing, so running this again adds nothing twice. All of an extension takes effect at once.
    """
    before = store.current(spark, folder)
    reported = utc_year("reported_at")
    new = inputs.transactions if through is None else inputs.transactions.filter(reported <= through)
    last = int(before[_LAST_YEAR][None]) if _LAST_YEAR in before else None
    if last is not None:
        new = new.filter(reported > last)
    latest = new.agg(F.max(reported)).first()[0]
    if latest is None:
        return False
    if last is not None:
        records = store.read_table(spark, folder, _RECORDS)
        new = records.unionByName(new.select(*records.columns))
        runs = figure_runs(replace(inputs, transactions=new), F.greatest(reported, F.lit(last)))
        rows = continued(read_history(spark, folder), runs, last)
    else:
        rows = figure_runs(replace(inputs, transactions=new), reported)
    layer = store.save_table(rows, folder, FIGURES)[None]
    records = store.save_table(latest_versions(new), folder, _RECORDS)

    def extended(state: store.Manifest) -> store.Manifest:
        store.require_same(before, state, [FIGURES])
        layers = f"{before[FIGURES][None]}+{layer}" if last is not None else layer
        return state | {FIGURES: {None: layers}, _RECORDS: records, _LAST_YEAR: {None: str(latest)}}

    store.switch(spark, folder, extended)
    return True


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the saved history: those that ended, from every layer, and the open ones of the newest."""
    *older, newest = store.current(spark, folder)[FIGURES][None].split("+")
    rows = store.read_version(spark, folder, FIGURES, newest)
    for layer in older:
        rows = rows.union(store.read_version(spark, folder, FIGURES, layer).filter("valid_to is not null"))
    return rows


def published_figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published total with the reporting years in which it held: a history up to the year before the latest, then extended by that."""
    inputs, folder = load_inputs(spark, tables_dir), run_folder(spark, "figure-history")
    latest = inputs.transactions.agg(F.max(utc_year("reported_at"))).first()[0]
    if latest is not None:
        extend_history(spark, inputs, folder, latest - 1)
    extend_history(spark, inputs, folder)
    return read_history(spark, folder)
