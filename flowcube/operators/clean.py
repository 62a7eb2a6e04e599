"""From reported transactions to summed flows with standard names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.functions import cents_sum, class_flag, money_sum, private_flag, scale_amount, scaled_cents
from flowcube.operators.joins import lookup

FLOW_KEYS = ("year", "recipient", "donor", "multilat", "private", "flow", "sectorcode", "sectorname")


def classify_transactions(transactions: DataFrame, cents: bool = False) -> DataFrame:
    """One row per transaction: dollar amounts and donor class flags.

    Amounts are scaled from millions to cents (NaN is missing). `multilat` and `private`
    come from the class code; the private flag is cleared for donors known to misreport
    rows as private, tested on the raw donor name.
    """
    t = transactions
    return t.select(
        "record_id",
        "reported_at",
        "year",
        F.col("recipient_name").alias("recipient"),
        F.col("donor_name").alias("donor"),
        F.col("flow_name").alias("flow"),
        F.col("sector_code").alias("sectorcode"),
        F.col("sector_name").alias("sectorname"),
        "bi_multi",
        scale_amount("usd_commitment_defl").alias("amtcommit"),
        scale_amount("usd_disbursement_defl").alias("amtdisb"),
        class_flag("bi_multi", rules.MULTILATERAL_CODE).alias("multilat"),
        private_flag("bi_multi", "donor_name").alias("private"),
        *(
            [
                scaled_cents("usd_commitment_defl").alias("__commit_cents"),
                scaled_cents("usd_disbursement_defl").alias("__disb_cents"),
            ]
            if cents
            else []
        ),
    )


def _flow_sums(classified: DataFrame) -> list:
    if "__commit_cents" in classified.columns:
        return [cents_sum("__commit_cents").alias("commit"), cents_sum("__disb_cents").alias("disb")]
    return [money_sum("amtcommit").alias("commit"), money_sum("amtdisb").alias("disb")]


def with_cents(transactions: DataFrame) -> DataFrame:
    """Classified transactions carrying whole-cent amounts for fast, exact summing."""
    return classify_transactions(transactions, cents=True)


def aggregate_flows(classified: DataFrame, drop_zero: bool = True) -> DataFrame:
    """Sum both amounts by the eight raw flow keys (NULL is a key value of its own).

    With `drop_zero`, groups whose commitment and disbursement both sum to 0 are
    dropped; negative sums stay. The aggregation is partial per task before the
    shuffle, so a hot donor or recipient is combined map-side.
    """
    agg = classified.groupBy(*FLOW_KEYS).agg(*_flow_sums(classified))
    if drop_zero:
        agg = agg.filter((F.col("commit") != 0) | (F.col("disb") != 0))
    return agg


def distinct_aliases(aliases: DataFrame) -> DataFrame:
    """The alias sheet without whole-row repeats."""
    return aliases.select("cname_merge", "country_display_short").distinct()


def standardize(df: DataFrame, aliases: DataFrame, raw: str, out: str) -> DataFrame:
    """Add the standard name of column `raw` as `out`.

    Every alias row whose spelling equals the raw name exactly gives one output row
    (so a spelling with two standard names doubles the row); no match, or a NULL
    standard name, keeps the raw name.
    """
    joined = lookup(df, aliases, [(raw, "cname_merge")], [("country_display_short", "__std")])
    return joined.withColumn(out, F.coalesce(F.col("__std"), F.col(raw))).drop("__std")


def regroup_flows(groups: DataFrame) -> DataFrame:
    """Re-sum partial flow sums (for example from several deliveries) by the eight raw keys."""
    return groups.groupBy(*FLOW_KEYS).agg(money_sum("commit").alias("commit"), money_sum("disb").alias("disb"))


def gather_flows(flows: DataFrame) -> DataFrame:
    """Flows dealt out by year, flow type and sector, so that all that is ever summed together is in one task.

    Sums by any further columns need no shuffle then, and few tasks have rows of the same year. The
    flows are read twice, so they should be saved or cached.
    """
    return flows.repartitionByRange("year", "flow", "sectorname")


def name_flows(flows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Drop all-zero groups and attach standard recipient and donor names to summed flows."""
    flows = flows.filter((F.col("commit") != 0) | (F.col("disb") != 0))
    names = distinct_aliases(aliases)
    flows = standardize(flows, names, "recipient", "recipient_display_short")
    flows = standardize(flows, names, "donor", "donor_display_short")
    return flows.select(
        "recipient_display_short",
        "donor_display_short",
        "year",
        "multilat",
        "private",
        "flow",
        "sectorcode",
        "sectorname",
        "commit",
        "disb",
    )


def clean_flows(transactions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Summed flows keyed by standard recipient and donor names.

    Columns: recipient_display_short, donor_display_short, year, multilat, private,
    flow, sectorcode, sectorname, commit, disb. Names are standardised after summing
    and never re-summed, so two spellings of one country stay two rows.
    """
    return name_flows(aggregate_flows(with_cents(transactions), drop_zero=False), aliases)
