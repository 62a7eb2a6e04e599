"""What every total of the cube was at the end of each reporting year, as runs of years without a change.

A state is never built as a whole. A record's version adds its amounts in the reporting year in which it arrives and
takes them away in the one that replaces it. These changes are summed by flow, led through the steps of the
cube build, and added up again for each total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.functions import money_sum, recode_region
from flowcube.operators.clean import FLOW_KEYS, classify_transactions, distinct_aliases, standardize
from flowcube.operators.cube import fan_out, geo_crosswalk
from flowcube.operators.enrich import enrich_flows
from flowcube.operators.joins import lookup
from flowcube.schemas import MONEY
from flowcube.sources.tables import Inputs

KEYS = ("donor_display_short", "recipient_display_short", "year")


def _flow_changes(transactions: DataFrame, state: Column, year_floor: int) -> DataFrame:
    """By how much each flow's sums change in each state; `appear` is 1 where it enters the cube and -1 where it leaves."""
    values = (*FLOW_KEYS, "amtcommit", "amtdisb")
    versions = (
        classify_transactions(transactions)
        .select("record_id", "reported_at", state.alias("since"), F.struct(*values).alias("own"))
        .repartition("record_id")
        .groupBy("record_id", "since")
        .agg(F.max_by("own", "reported_at").alias("own"))
    )
    until = F.lead("since").over(Window.partitionBy("record_id").orderBy("since"))
    change = lambda when, sign: F.struct(
        when.alias("state"), *((F.col(f"own.{a}") * sign).cast(MONEY).alias(n) for a, n in (("amtcommit", "commit"), ("amtdisb", "disb")))
    )
    changes = (
        versions.withColumn("until", until)
        .filter(F.col("own.year") > year_floor)
        .select("own", F.explode(F.array(change(F.col("since"), 1), change(F.col("until"), -1))).alias("c"))
        .filter("c.state is not null")
        .groupBy(*(F.col(f"own.{k}").alias(k) for k in FLOW_KEYS), "c.state")
        .agg(money_sum("c.commit").alias("commit"), money_sum("c.disb").alias("disb"))
    )
    flow = Window.partitionBy(*FLOW_KEYS).orderBy("state")
    present = ((F.sum("commit").over(flow) != 0) | (F.sum("disb").over(flow) != 0)).cast("int")
    known = changes.withColumn("present", present)
    return known.withColumn("appear", F.col("present") - F.lag("present", 1, 0).over(flow)).drop("present")


def figure_runs(inputs: Inputs, state: Column, year_floor: int = rules.YEAR_FLOOR) -> DataFrame:
    """Each total of the cube with the run of states in which it stays the same.

    `state` is the reporting year of a transaction. A total is the commitments and disbursements of one donor label,
    recipient label and year, and is there as long as the cube has rows for it. valid_to is NULL if it still holds in the
    latest state. Columns: donor_display_short, recipient_display_short, year, valid_from, valid_to, commit, disb.
    """
    flows, names = _flow_changes(inputs.transactions, state, year_floor), distinct_aliases(inputs.aliases)
    for raw, name in (("recipient", "recipient_display_short"), ("donor", "donor_display_short")):
        flows = standardize(flows, names, raw, name)
    levels = fan_out(enrich_flows(flows, inputs.country_years, "state", "appear"), "state", "appear")
    sums = (money_sum("commit").alias("commit"), money_sum("disb").alias("disb"), F.sum("appear").alias("appear"))
    by_label = levels.groupBy(F.col("r.name").alias("recipient"), F.col("d.name").alias("donor_display_short"), "year", "state").agg(*sums)
    # As in the cube, a recipient with several map shapes counts once for each.
    crosswalk = geo_crosswalk(inputs.map_shapes, inputs.aliases)
    shaped = lookup(by_label, crosswalk, [("recipient", "country_display_short")], [("iso_a2", "shape")])
    changes = shaped.groupBy("donor_display_short", recode_region("recipient").alias("recipient_display_short"), "year", "state").agg(*sums)
    key = Window.partitionBy(*KEYS).orderBy("state")
    amounts = F.struct(*(F.sum(a).over(key).cast(MONEY).alias(a) for a in ("commit", "disb")))
    told = changes.select(*KEYS, "state", F.when(F.sum("appear").over(key) > 0, amounts).alias("told"))
    turns = told.withColumn("before", F.lag("told").over(key)).filter(~F.col("told").eqNullSafe(F.col("before")))
    runs = turns.select(*KEYS, F.col("state").alias("valid_from"), (F.lead("state").over(key) - 1).alias("valid_to"), "told.*", "told")
    return runs.filter("told is not null").drop("told")


def continued(saved: DataFrame, runs: DataFrame, last: int) -> DataFrame:
    """The open rows of a `saved` history that ends with the state `last`, as `runs` from that state on continue them, and all new rows.

    A saved row keeps its start. If the lookup tables have changed since, the figures that they alter end with `last`.
    """
    same = (*KEYS, "commit", "disb")
    found = runs.filter(F.col("valid_from") == last).select(*(F.col(c).alias(f"now_{c}") for c in same), F.col("valid_to").alias("now_to"), F.lit(True).alias("known"))
    match = F.lit(True)
    for c in same:
        match = match & F.col(c).eqNullSafe(F.col(f"now_{c}"))
    open_rows = saved.filter("valid_to is null")
    kept = open_rows.join(found, match, "left").withColumn("valid_to", F.when(F.col("known"), F.col("now_to")).otherwise(last))
    altered = found.join(open_rows, match, "left_anti").filter(F.col("now_to").isNull() | (F.col("now_to") > last))
    columns = (*KEYS, "valid_from", "valid_to", "commit", "disb")
    renamed = altered.select(*(F.col(f"now_{c}").alias(c) for c in same), F.lit(last + 1).alias("valid_from"), F.col("now_to").alias("valid_to"))
    return kept.select(*columns).union(renamed.select(*columns)).union(runs.filter(F.col("valid_from") > last).select(*columns))
