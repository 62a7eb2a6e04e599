"""Running flow sums: the state behind the streaming cube and trend.

The transactions delivered so far are kept as sums by the eight raw flow keys, by year, in the
job's folder (see `flowcube.sources.cube_store`). A micro-batch adds its own sums to those of the
years it touches and saves them as new versions. They become current in one step together with
the results and the micro-batch's id, so a replay after a stop never counts a delivery twice, and
the state that is read never grows beyond one version of each year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowcube.operators.clean import aggregate_flows, gather_flows, regroup_flows, with_cents
from flowcube.sources import cube_store as store

SUMS = "delivered_sums"
PROGRESS = "progress"


@dataclass(frozen=True)
class Merged:
    """The years that a micro-batch touched, all their sums so far, and what becomes current with the results.

    `since` is the saved state that the sums were added to.
    """

    years: list[int | None]
    sums: DataFrame
    state: store.Manifest
    since: store.Manifest


def batch_sums(transactions: DataFrame) -> DataFrame:
    """A micro-batch summed by the flow keys, in one partition for each core at most.

    Rows keep their partitions when they are cached, and each use of a small micro-batch would
    start a tiny task for every shuffle partition.
    """
    cores = transactions.sparkSession.sparkContext.defaultParallelism
    return aggregate_flows(with_cents(transactions), drop_zero=False).coalesce(cores)


def merge_batch(transactions: DataFrame, batch_id: int, folder: str, checkpoint: str) -> Merged | None:
    """Add a micro-batch to the saved sums; None if the saved state has it already.

    Batch ids count from the start of `checkpoint`. A new checkpoint reads its stream from the
    beginning, so its sums begin anew as well.
    """
    spark = transactions.sparkSession
    state = store.current(spark, folder)
    last, _, owner = state.get(PROGRESS, {None: "-1 "})[None].partition(" ")
    if owner == checkpoint and int(last) >= batch_id:
        return None
    before = state.get(SUMS, {}) if owner == checkpoint else {}
    new = batch_sums(transactions).persist()
    try:
        years = store.year_list(new)
        old = store.read_years(spark, folder, SUMS, {y: v for y, v in before.items() if y in years}, new.schema)
        saved = store.save_years(regroup_flows(gather_flows(old.unionByName(new))), folder, SUMS, gathered=True)
    finally:
        new.unpersist()
    sums = store.read_years(spark, folder, SUMS, saved, new.schema)
    return Merged(years, sums, {SUMS: before | saved, PROGRESS: {None: f"{batch_id} {checkpoint}"}}, state)
