"""Streaming cube maintenance: keep a saved cube current as transactions arrive.

Each micro-batch adds to the running sums of the years it touched, then replaces only
these years' flows, donor flags, cube rows and totals, and rebuilds the donor order from
the totals of all years; the cube rows of other years are not read. After every delivery has arrived,
the saved cube equals a full batch build over the same transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowcube import rules
from flowcube.operators.clean import name_flows
from flowcube.plans.build import rewrite_years
from flowcube.sources import cube_store as store
from flowcube.sources.tables import Inputs
from flowcube.streaming import deltas


def start(
    transactions: DataFrame,
    inputs: Inputs,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    year_floor: int | None = rules.YEAR_FLOOR,
    keep_seconds: float = 3600,
):
    """Start the job writing the cube folder `folder`; returns the StreamingQuery.

    `inputs.transactions` is not read: `transactions` (a streaming DataFrame with the
    transaction schema) is the feed, and the lookup tables of `inputs` are static. Versions that
    the job has replaced are removed after `keep_seconds`, unless a reader holds them.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        merged = deltas.merge_batch(batch, batch_id, folder, checkpoint)
        if merged and merged.years:
            flows = name_flows(merged.sums, inputs.aliases)
            rewrite_years(batch.sparkSession, inputs, flows, merged.years, folder, year_floor, merged.state, merged.since)
            store.clean_up(batch.sparkSession, folder, keep_seconds)

    writer = transactions.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
