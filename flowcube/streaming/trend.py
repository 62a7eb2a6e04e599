"""Streaming default trend: commitments per year from all donors to all recipients.

Transactions arrive as a stream (in any order; reports years late are expected).
Every micro-batch adds to the running sums of the years it touched, and these years'
totals are made anew from them. No row is ever dropped as too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube import rules, schemas
from flowcube.functions import money_label, money_sum
from flowcube.operators.clean import name_flows
from flowcube.operators.enrich import enrich_flows
from flowcube.sources import cube_store as store
from flowcube.sources.tables import Inputs
from flowcube.streaming import deltas

TOTALS = "world_totals"
TOTALS_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("totalaid", schemas.MONEY)])


def year_totals(flows: DataFrame, inputs: Inputs) -> DataFrame:
    """Default-trend total of each year after the floor that has flows.

    The World x World total of a year is the sum of its enriched flows (every flow is
    counted once under World as recipient and once under World as donor).
    """
    enriched = enrich_flows(flows, inputs.country_years)
    recent = enriched.filter(F.col("year") > rules.YEAR_FLOOR)
    return recent.groupBy("year").agg(money_sum("commit").alias("totalaid"))


def read_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The current trend: year, totalaid, amtlbl."""
    totals = store.read_years(spark, folder, TOTALS, store.current(spark, folder).get(TOTALS, {}), TOTALS_SCHEMA)
    return totals.select("year", "totalaid", money_label("totalaid").alias("amtlbl"))


def start(
    transactions: DataFrame,
    inputs: Inputs,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    keep_seconds: float = 3600,
):
    """Start the streaming trend job; returns the StreamingQuery.

    `transactions` is a streaming DataFrame with the transaction schema; `inputs`
    supplies the static lookup tables. The state and the results are kept in `folder`, and versions
    that the job has replaced are removed after `keep_seconds`, unless a reader holds them.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = deltas.merge_batch(batch, batch_id, folder, checkpoint)
        if merged is None:
            return
        new = store.save_years(year_totals(name_flows(merged.sums, inputs.aliases), inputs), folder, TOTALS)

        def with_totals(state: store.Manifest) -> store.Manifest:
            store.require_same(merged.since, state, {*merged.since, *state})
            return merged.state | {TOTALS: {y: v for y, v in state.get(TOTALS, {}).items() if y not in merged.years} | new}

        store.switch(spark, folder, with_totals)
        store.clean_up(spark, folder, keep_seconds)

    writer = transactions.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
