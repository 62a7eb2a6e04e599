"""The transaction feed: versions, re-deliveries, reporting lags and vintages.

A record (record_id) can be delivered several times: exact copies (same record_id
and reported_at, identical rows) and revisions (a later reported_at).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcube import rules, schemas
from flowcube.functions import money_sum, scale_amount, utc_year
from flowcube.operators.cube import is_country
from flowcube.operators.names import resolve_names

_TX_COLUMNS = tuple(f.name for f in schemas.TRANSACTIONS.fields)


def latest_versions(transactions: DataFrame, columns: Sequence[str] = _TX_COLUMNS) -> DataFrame:
    """One row per record_id: `columns` of its version with the greatest reported_at (NULL being the least), unchanged.

    The rows are dealt out by record first, so that both steps of the aggregation use one sort.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        transactions.repartition("record_id")
        .groupBy("record_id")
        .agg(F.max_by(payload, F.struct("reported_at")).alias("__v"))
        .select(*[F.col(f"__v.{c}").alias(c) for c in columns])
    )


def merge_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a delivery batch into a current-state table keyed by record_id.

    The newer version of each record wins, so re-merging a batch changes nothing and an
    older version arriving late never replaces a newer one.
    """
    return latest_versions(current.select(*_TX_COLUMNS).unionByName(batch.select(*_TX_COLUMNS)))


def redelivered(transactions: DataFrame) -> DataFrame:
    """Records delivered more than once: rows, versions, copies, first and last report."""
    return (
        transactions.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("reported_at").alias("versions"),
            F.min("reported_at").alias("first_reported"),
            F.max("reported_at").alias("last_reported"),
        )
        .filter(F.col("rows") > 1)
        .select(
            "record_id",
            "rows",
            "versions",
            (F.col("rows") - F.col("versions")).alias("copies"),
            "first_reported",
            "last_reported",
        )
    )


def lag_profile(transactions: DataFrame) -> DataFrame:
    """Rows and commitments by aid year and years of reporting delay (UTC calendar years)."""
    return (
        transactions.filter(F.col("year").isNotNull())
        .groupBy("year", (utc_year("reported_at") - F.col("year")).cast("int").alias("lag"))
        .agg(F.count(F.lit(1)).alias("rows"), money_sum(scale_amount("usd_commitment_defl")).alias("commit"))
    )


def vintages(transactions: DataFrame, first: int = 2000, last: int = 2025) -> DataFrame:
    """How each aid year's total looked at the end of each reporting year (vintage).

    For vintage V, a record counts with its latest version reported before V+1-01-01
    UTC. A version reported in UTC year R and superseded in year S is the record's
    current version for vintages R .. S-1, so it adds its amount to vintage max(R, Y,
    first) and takes it away again at S (Y is its aid year, which a vintage must reach).
    Summing these changes per aid year up the vintages gives every (vintage, year) cell
    after one shuffle of the feed, without copying the feed once per vintage.
    Columns: vintage, year, records, totalaid.
    """
    versions = transactions.select(
        "record_id", "reported_at", "year", scale_amount("usd_commitment_defl").alias("amount")
    ).dropDuplicates(["record_id", "reported_at"])
    w = Window.partitionBy("record_id").orderBy("reported_at")
    spans = versions.select(
        "year",
        "amount",
        F.greatest(utc_year("reported_at"), F.col("year"), F.lit(first)).alias("start"),
        F.coalesce(utc_year(F.lead("reported_at").over(w)), F.lit(last + 1)).alias("stop"),
    ).filter(F.col("year").between(first, last) & (F.col("start") < F.col("stop")) & (F.col("start") <= last))
    zero = F.lit(0).cast(schemas.MONEY)
    amount = F.coalesce(F.col("amount"), zero)
    changes = spans.select(
        "year",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("vintage"), F.lit(1).alias("d"), amount.alias("a")),
                F.struct(F.col("stop").alias("vintage"), F.lit(-1).alias("d"), (-amount).cast(schemas.MONEY).alias("a")),
            )
        ).alias("c"),
    ).filter(F.col("c.vintage") <= last)
    per_cell = changes.groupBy("year", F.col("c.vintage").alias("vintage")).agg(
        F.sum("c.d").alias("d"), F.sum("c.a").alias("a")
    )
    years = per_cell.select("year").distinct()
    grid = years.select("year", F.explode(F.sequence(F.col("year"), F.lit(last))).alias("vintage"))
    filled = grid.join(per_cell, ["year", "vintage"], "left")
    running = Window.partitionBy("year").orderBy("vintage").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = filled.select(
        "vintage",
        "year",
        F.sum(F.coalesce("d", F.lit(0))).over(running).alias("records"),
        F.sum(F.coalesce("a", zero)).over(running).alias("totalaid"),
    )
    return cells.filter(F.col("records") > 0).select(
        F.col("vintage").cast("int").alias("vintage"),
        F.col("year").cast("int").alias("year"),
        F.col("records").cast("long").alias("records"),
        F.col("totalaid").cast(schemas.MONEY).alias("totalaid"),
    )


def final_totals(cells: DataFrame, first: int = 2000, last: int = 2025) -> DataFrame:
    """What the total of each aid year will grow to, judged by how earlier years grew with later reports.

    `cells` has the totals of `vintages`. Between d and d + 1 years after the aid year, all years whose
    reports are known for both grew by the ratio of their sums (1 if the earlier sum is 0). A year's total
    as of vintage `last` is multiplied by the growth of all steps that it still has before it, up to those of the
    year `first`. Columns: year, reported, factor, estimate.
    """
    age = F.col("vintage") - F.col("year")
    sums = (
        cells.select(
            F.explode(
                F.array(
                    F.struct(F.when(F.col("vintage") < last, age).alias("step"), F.col("totalaid").alias("from"), F.lit(None).cast(schemas.MONEY).alias("to")),
                    F.struct((age - 1).alias("step"), F.lit(None).cast(schemas.MONEY).alias("from"), F.col("totalaid").alias("to")),
                )
            ).alias("s")
        )
        .filter("s.step >= 0")
        .groupBy("s.step")
        .agg(money_sum("s.from").cast("double").alias("before"), money_sum("s.to").cast("double").alias("after"))
    )
    growth = sums.select("step", F.when(F.col("before") != 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth"))
    ahead = F.filter(F.sequence(F.lit(0), F.lit(last - first - 1)), lambda step: step >= F.lit(last) - F.col("year"))
    years = cells.filter(F.col("vintage") == last).select("year", F.col("totalaid").alias("reported"), F.explode_outer(ahead).alias("step"))
    factors = years.join(growth, "step", "left").groupBy("year", "reported").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("factor"))
    return factors.select("year", "reported", "factor", (F.col("reported").cast("double") * F.col("factor")).alias("estimate"))


def commitment_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive single commitments per flow.

    Uses Spark's mergeable quantile sketch, so a hot flow type is summarised per task
    before the shuffle; rank error is at most n / `accuracy`.
    """
    amount = scale_amount("usd_commitment_defl").cast("double")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.select("flow_name", amount.alias("amount"))
        .filter(F.col("amount") > 0)
        .groupBy("flow_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "flow_name",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def agency_totals(transactions: DataFrame, aliases: DataFrame, year_floor: int = rules.YEAR_FLOOR) -> DataFrame:
    """Yearly money of each reporting agency under its donor's standard name, by current record.

    Columns: donor_display_short, agency_name, year, records, commit, disb. A record whose donor has several
    standard names counts under each of them. Records are added up by donor as reported first, so few rows meet the aliases.
    """
    amounts = {"commit": "usd_commitment_defl", "disb": "usd_disbursement_defl"}
    records = latest_versions(transactions, ("year", "donor_name", "agency_name", *amounts.values()))
    keys = ("agency_name", "year")
    sums = (
        records.filter(F.col("year") > year_floor)
        .select(F.col("donor_name").alias("raw_name"), *keys, *(scale_amount(c).alias(name) for name, c in amounts.items()))
        .groupBy("raw_name", *keys)
        .agg(F.count("*").alias("records"), *(money_sum(name).alias(name) for name in amounts))
    )
    named = resolve_names(sums, aliases).groupBy(F.col("standard_name").alias("donor_display_short"), *keys)
    return named.agg(F.sum("records").alias("records"), *(money_sum(name).alias(name) for name in amounts))


def project_words(transactions: DataFrame, year_floor: int = rules.YEAR_FLOOR) -> DataFrame:
    """The words of each current record's title and description: word, year, record_id, commit.

    A word is a longest run of letters and combining marks, in lower case. Each word of a record comes once.
    """
    texts = ("project_title", "short_description")
    records = latest_versions(transactions, ("record_id", "year", *texts, "usd_commitment_defl")).filter(F.col("year") > year_floor)
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"[\p{L}\p{M}]+"), 0) for c in texts]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    return records.select(F.explode(words).alias("word"), "year", "record_id", scale_amount("usd_commitment_defl").alias("commit"))


def word_trends(words: DataFrame) -> DataFrame:
    """How many records of a year have each word, and their commitments: word, year, records, commit."""
    return words.groupBy("word", "year").agg(F.count("*").alias("records"), money_sum("commit").alias("commit"))


def largest_commitments(transactions: DataFrame, aliases: DataFrame, n: int = 10) -> DataFrame:
    """The `n` largest single commitments to every country after the year floor, by current record.

    Columns: recipient_display_short, rank, record_id, year, donor_name, project_title, commit.
    Ties go to the smaller record_id. A spelling with several standard names puts its records
    in each country's list. Tasks keep their own top `n` before the shuffle.
    """
    shown = ("record_id", "year", "donor_name", "project_title")
    records = latest_versions(transactions, (*shown, "recipient_name", "usd_commitment_defl"))
    records = records.select(*shown, F.col("recipient_name").alias("raw_name"), scale_amount("usd_commitment_defl").alias("commit"))
    named = resolve_names(records.filter((F.col("year") > rules.YEAR_FLOOR) & F.col("commit").isNotNull()), aliases)
    country = F.col("standard_name").alias("recipient_display_short")
    by_size = Window.partitionBy("recipient_display_short").orderBy(F.col("commit").desc(), "record_id")
    return (
        named.filter(is_country(F.col("standard_name")))
        .select(country, *shown, "commit")
        .withColumn("rank", F.row_number().over(by_size))
        .filter(F.col("rank") <= n)
        .select("recipient_display_short", "rank", *shown, "commit")
    )
