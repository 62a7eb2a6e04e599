"""The cube build job, its incremental refresh, and the queries on its stages.

`run_build` writes every output of one build into a folder (see
`flowcube.sources.cube_store` for the layout). Stages are handed on through written
tables: the cube is built from the saved flows, and the donor order from the saved
flags and cube, so a lost executor only recomputes the stage it was in. Readers see a
build or refresh when all of it is saved; a stopped one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import rules, schemas
from flowcube.functions import money_sum, scale_amount
from flowcube.operators import clean as clean_ops
from flowcube.operators import repair
from flowcube.operators.cube import assemble_cube
from flowcube.operators.cube import geo_crosswalk as crosswalk_op
from flowcube.operators.choices import offered_values
from flowcube.operators.enrich import enrich_flows as enrich_op
from flowcube.operators.feed import latest_versions
from flowcube.operators.ordering import donor_order as donor_order_op
from flowcube.operators.ordering import sort_cube_by_donor
from flowcube.operators.quality import dimension_problems, require_clean_dimensions
from flowcube.plans.frames import cube_frames
from flowcube.sources import cube_store as store
from flowcube.sources.tables import Inputs, load_inputs
from flowcube.workspace import at_once, run_folder


def cube_from_flows(flows: DataFrame, inputs: Inputs, year_floor: int | None = rules.YEAR_FLOOR) -> DataFrame:
    """The cube rows of the given flows (any subset of years)."""
    enriched = enrich_op(flows, inputs.country_years)
    return assemble_cube(enriched, crosswalk_op(inputs.map_shapes, inputs.aliases), year_floor)


def summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cube rows, or those of a finer summary, counted and summed by `keys`."""
    return rows.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), money_sum("commit").alias("commit"), money_sum("disb").alias("disb")
    )


def build_report(totals: DataFrame) -> DataFrame:
    """Rows and money per quadrant and year, from the cube's donor totals.

    The quadrants overlap in money, so their totals are not to be added together.
    """
    return summed(totals, ["recipientagg", "donoragg", "year"])


def _flag_rows(flows: DataFrame) -> DataFrame:
    return flows.select("donor_display_short", "multilat", "private", "year").distinct()


def _summaries(spark: SparkSession, folder: str, cube: DataFrame) -> store.Manifest:
    """Save the summaries of the cube, each made from the next finer one, and the donor totals."""
    out, finer = {}, cube.withColumn("rows", F.lit(1))
    for table, keys in reversed(store.SUMMARIES.items()):
        out[table] = store.save_years(summed(finer, keys), folder, table)
        finer = store.read_years(spark, folder, table, out[table], store.summary_schema(table))
    totals = summed(finer, ["recipientagg", "donoragg", "donor_display_short", "year"])
    return out | {store.REPORT: store.save_years(totals, folder, store.REPORT)}


def merge_equal_rows(cube: DataFrame) -> DataFrame:
    """Cube rows that differ in their amounts alone as one row with their sums; rows with both sums 0 are left out."""
    keys = [c for c in schemas.CUBE_COLUMNS if c not in ("commit", "disb")]
    sums = cube.groupBy(*keys).agg(money_sum("commit").alias("commit"), money_sum("disb").alias("disb"))
    return sums.filter((F.col("commit") != 0) | (F.col("disb") != 0)).select(*schemas.CUBE_COLUMNS)


def _rebuilt(
    spark: SparkSession, inputs: Inputs, folder: str, flows: dict, year_floor: int | None, merge_rows: bool = False
) -> store.Manifest:
    """Save what the saved `flows` (year to version) give: cube rows with their summaries and export, and donor flags."""
    saved = store.read_years(spark, folder, store.FLOWS, flows, schemas.FLOWS)
    recent = saved.filter(F.col("year") > year_floor) if year_floor is not None else saved
    made = cube_from_flows(clean_ops.gather_flows(recent), inputs, year_floor)
    cube = store.save_years(merge_equal_rows(made) if merge_rows else made, folder, store.CUBE, gathered=True)
    rows = store.read_years(spark, folder, store.CUBE, cube, schemas.CUBE)
    summaries, export, choices, flags = at_once(
        lambda: _summaries(spark, folder, rows),
        lambda: store.save_export(rows, folder),
        lambda: store.save_years(offered_values(rows), folder, store.CHOICES),
        lambda: store.save_years(_flag_rows(saved), folder, store.DONOR_FLAGS),
    )
    return summaries | {
        store.FLOWS: flows, store.CUBE: cube, store.EXPORT: export, store.CHOICES: choices, store.DONOR_FLAGS: flags
    }


def _with_order(spark: SparkSession, folder: str, state: store.Manifest) -> store.Manifest:
    """Add the donor order that belongs to a new state."""
    labels = store.read_years(spark, folder, store.REPORT, state[store.REPORT], schemas.REPORT)
    flags = store.read_years(spark, folder, store.DONOR_FLAGS, state[store.DONOR_FLAGS], schemas.DONOR_FLAGS)
    return state | {store.DONOR_ORDER: store.save_table(donor_order_op(flags, labels), folder, store.DONOR_ORDER)}


def run_build(
    spark: SparkSession,
    inputs: Inputs,
    folder: str,
    strict: bool = False,
    year_floor: int | None = rules.YEAR_FLOOR,
    beside: store.Manifest | None = None,
    merge_rows: bool = False,
    check: Callable[[store.SavedCube], None] | None = None,
) -> str:
    """Build the cube from scratch and save every output under `folder`.

    `beside` names further tables, already saved there, that become current with the cube. With `merge_rows`, cube
    rows that differ in their amounts alone are added up. `check` sees the new cube before it becomes current, and may
    raise an error to prevent that.

    With `strict`, the build stops before writing anything when a lookup table has keys
    that would multiply money. If another job saves a state of this folder in the meantime, the build
    ends with a StateChangedError and changes nothing.
    """
    before = store.current(spark, folder)
    if strict:
        require_clean_dimensions(
            dimension_problems(inputs.aliases, inputs.country_years, crosswalk_op(inputs.map_shapes, inputs.aliases))
        )
    flows = store.save_years(clean_ops.clean_flows(inputs.transactions, inputs.aliases), folder, store.FLOWS)
    new = _rebuilt(spark, inputs, folder, flows, year_floor, merge_rows) | (beside or {})
    if check:
        check(store.SavedCube(spark, folder, new))

    def replaced(state: store.Manifest) -> store.Manifest:
        store.require_same(before, state, {*before, *state})
        return _with_order(spark, folder, new)

    store.switch(spark, folder, replaced)
    return folder


def run_current_build(spark: SparkSession, inputs: Inputs, folder: str) -> str:
    """Build the cube from the newest version of each record, and save these records beside it.

    `inputs.transactions` holds all deliveries in any order, repeats and revisions included.
    A rerun replaces all outputs at once.
    """
    saved = store.save_table(latest_versions(inputs.transactions), folder, store.TRANSACTIONS)
    records = store.read_version(spark, folder, store.TRANSACTIONS, saved[None])
    return run_build(spark, replace(inputs, transactions=records), folder, beside={store.TRANSACTIONS: saved})


class UnbalancedCubeError(ValueError):
    """The yearly totals of a cube are not those of its transactions."""


def yearly_differences(cube: store.SavedCube, records: DataFrame, year_floor: int = rules.YEAR_FLOOR) -> DataFrame:
    """Years in which World's totals in the cube aren't those of `records`: year, and both amounts on either side."""
    world = (F.col("recipient_display_short") == rules.WORLD) & (F.col("donor_display_short") == rules.WORLD)
    both = F.col("recipientagg") + F.col("donoragg") == 2
    told = cube.rows().filter(world & both).select("year", "commit", "disb", F.lit(1).alias("side"))
    amounts = (scale_amount(c).alias(n) for c, n in (("usd_commitment_defl", "commit"), ("usd_disbursement_defl", "disb")))
    given = records.filter(F.col("year") > year_floor).select("year", *amounts, F.lit(0).alias("side"))
    sums = [money_sum(F.when(F.col("side") == side, F.col(c))).alias(f"{name}_{c}") for side, name in ((1, "cube"), (0, "given")) for c in ("commit", "disb")]
    return told.union(given).groupBy("year").agg(*sums).filter("cube_commit <> given_commit or cube_disb <> given_disb")


def single_rows(inputs: Inputs, records: DataFrame) -> Inputs:
    """`records` with lookups that have one row per key at most and no gaps, whatever those of `inputs` repeat or lack."""
    aliases = repair.single_aliases(inputs.aliases)
    return Inputs(
        transactions=records,
        aliases=aliases,
        country_years=repair.complete_country_years(inputs.country_years, inputs.transactions).drop("filled"),
        map_shapes=repair.single_shapes(inputs.map_shapes, aliases),
    )


def run_reconciled_build(spark: SparkSession, inputs: Inputs, folder: str) -> str:
    """Build a cube that adds up: each record counts once, and each lookup gives one row per key at most.

    Of a spelling with several standard names, a country-year with several or no values, and a country with several
    map shapes, one is chosen (see `flowcube.operators.repair`), so that money is neither doubled nor
    missing from its groups. The build ends with an UnbalancedCubeError, and changes nothing, if World's total of any
    year isn't that of the records.
    """
    saved = store.save_table(latest_versions(inputs.transactions), folder, store.TRANSACTIONS)
    records = store.read_version(spark, folder, store.TRANSACTIONS, saved[None])

    def balanced(cube: store.SavedCube) -> None:
        if wrong := yearly_differences(cube, records).orderBy("year").limit(5).collect():
            raise UnbalancedCubeError(f"yearly totals of the cube differ from the transactions': {wrong}")

    return run_build(spark, single_rows(inputs, records), folder, beside={store.TRANSACTIONS: saved}, merge_rows=True, check=balanced)


def _in_years(years: list[int | None]) -> F.Column:
    known = [y for y in years if y is not None]
    cond = F.col("year").isin(known) if known else F.lit(False)
    if len(known) < len(years):
        cond = cond | F.col("year").isNull()
    return cond


def rewrite_years(
    spark: SparkSession,
    inputs: Inputs,
    flows: DataFrame,
    years: list[int | None],
    folder: str,
    year_floor: int | None = rules.YEAR_FLOOR,
    beside: store.Manifest | None = None,
    since: store.Manifest | None = None,
) -> None:
    """Replace everything saved for `years` by what their new `flows` give.

    Other years keep their files. A year that has no flows left, because all of them cancel
    out, disappears. `beside` names further tables that become current at the same time.

    Jobs that rewrite different years at once both take effect. If another job has replaced one of these
    `years` after the state `since` (by default that of now), this one ends with a StateChangedError.
    """
    before = store.current(spark, folder) if since is None else since
    beside = beside or {}
    new = _rebuilt(spark, inputs, folder, store.save_years(flows, folder, store.FLOWS), year_floor)

    def merged(state: store.Manifest) -> store.Manifest:
        store.require_same(before, state, new, years)
        store.require_same(before, state, beside)
        kept = {table: {y: v for y, v in state.get(table, {}).items() if y not in years} for table in new}
        return _with_order(spark, folder, {table: kept[table] | new[table] for table in new}) | beside

    store.switch(spark, folder, merged)


def refresh_years(
    spark: SparkSession,
    inputs: Inputs,
    new_transactions: DataFrame,
    folder: str,
    year_floor: int | None = rules.YEAR_FLOOR,
) -> list[int | None]:
    """Bring a saved build up to date after `new_transactions` were delivered.

    `inputs.transactions` must hold every delivery so far, the new ones included. Cube
    rows of a year depend only on transactions of that year, so only the years that
    occur among the new rows are recomputed, from all transactions of those years, and
    only they are replaced; the files of other years are left as they were.
    Rerunning after a stop gives the same cube. Returns the refreshed years.
    """
    years = store.year_list(new_transactions)
    if not years:
        return years
    touched = inputs.transactions.filter(_in_years(years))
    rewrite_years(spark, inputs, clean_ops.clean_flows(touched, inputs.aliases), years, folder, year_floor)
    return years


# ---------------------------------------------------------------------------
# Queries


def classify_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row with dollar amounts and donor class flags."""
    tx = load_inputs(spark, tables_dir).transactions
    return clean_ops.classify_transactions(tx).select(
        "record_id",
        "reported_at",
        "year",
        "recipient",
        "donor",
        "flow",
        "sectorcode",
        "sectorname",
        "bi_multi",
        "amtcommit",
        "amtdisb",
        "multilat",
        "private",
    )


def clean_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows summed by their eight raw keys, with standard names, all-zero groups dropped."""
    i = load_inputs(spark, tables_dir)
    return clean_ops.clean_flows(i.transactions, i.aliases)


def enrich_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows with the donor's EU membership and classes and the recipient's code and region."""
    return cube_frames(load_inputs(spark, tables_dir)).enriched


def geo_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each map shape with the standard country name its colour comes from."""
    i = load_inputs(spark, tables_dir)
    return crosswalk_op(i.map_shapes, i.aliases)


def cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube as a lazy plan over the input tables (no files written)."""
    return cube_frames(load_inputs(spark, tables_dir)).cube


def build_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch build into a fresh folder and return the saved cube."""
    folder = run_build(spark, load_inputs(spark, tables_dir), run_folder(spark, "cube-build"))
    return store.read_cube(spark, folder)


def donor_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display rank of every donor label of the cube."""
    return cube_frames(load_inputs(spark, tables_dir)).donor_order()


def cube_by_donor_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved cube as the dashboard loads it: every row with its donor rank, by rank."""
    folder = run_build(spark, load_inputs(spark, tables_dir), run_folder(spark, "cube-build"))
    return sort_cube_by_donor(store.read_cube(spark, folder), store.read_donor_order(spark, folder))


def cube_build_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money per quadrant and year of a build, as saved beside the cube."""
    folder = run_build(spark, load_inputs(spark, tables_dir), run_folder(spark, "cube-build"))
    totals = store.read_years(spark, folder, store.REPORT, store.current(spark, folder)[store.REPORT], schemas.REPORT)
    return build_report(totals).select("recipientagg", "donoragg", "year", "rows", "commit", "disb")


# Instant from which deliveries count as new in `refresh_cube_years`.
REFRESH_FROM = "2020-01-01T00:00:00Z"


def _refreshed(spark: SparkSession, tables_dir: str) -> tuple[str, store.Manifest]:
    """A cube folder built from deliveries before 2020 and refreshed with the later ones, and its state in between."""
    i = load_inputs(spark, tables_dir)
    cutoff = F.to_timestamp(F.lit(REFRESH_FROM))
    first = replace(i, transactions=i.transactions.filter(F.col("reported_at") < cutoff))
    folder = run_build(spark, first, run_folder(spark, "cube-refresh"))
    before = store.current(spark, folder)
    later = i.transactions.filter(F.col("reported_at") >= cutoff)
    refresh_years(spark, i, later, folder)
    return folder, before


def refresh_cube_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build from deliveries before 2020, then refresh with the later ones; the saved cube."""
    return store.read_cube(spark, _refreshed(spark, tables_dir)[0])


def state_changes(spark: SparkSession, folder: str, before: store.Manifest, after: store.Manifest) -> DataFrame:
    """Funder, recipient and year totals that differ between two saved states of a cube.

    status is added, removed or changed; amounts of a state without rows are NULL. Only years
    that the later state holds in another version are read.
    """
    keys = ("donor_display_short", "recipient_display_short", "year")
    old, new = before.get(store.CUBE, {}), after.get(store.CUBE, {})
    sides = [
        store.read_years(spark, folder, store.CUBE, {y: v for y, v in own.items() if other.get(y) != v}, schemas.CUBE)
        .select(*keys, "commit", "disb", F.lit(side).alias("side"))
        for own, other, side in ((old, new, "before"), (new, old, "after"))
    ]

    def total(amount: str, side: str) -> F.Column:
        own = F.col("side") == side
        return F.when(F.count_if(own) > 0, money_sum(F.when(own, F.col(amount)))).alias(f"{amount}_{side}")

    amounts = [total(a, s) for a in ("commit", "disb") for s in ("before", "after")]
    status = (
        F.when(F.col("commit_before").isNull(), "added")
        .when(F.col("commit_after").isNull(), "removed")
        .when((F.col("commit_before") != F.col("commit_after")) | (F.col("disb_before") != F.col("disb_after")), "changed")
    )
    totals = sides[0].union(sides[1]).groupBy(*keys).agg(*amounts).withColumn("status", status)
    return totals.filter(F.col("status").isNotNull()).select(
        *keys, "status", "commit_before", "commit_after", "disb_before", "disb_after"
    )


def cube_refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the deliveries since 2020 changed in the saved cube, per funder, recipient and year."""
    folder, before = _refreshed(spark, tables_dir)
    return state_changes(spark, folder, before, store.current(spark, folder))


def build_current_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved cube of the newest version of each record, so that re-deliveries count once."""
    folder = run_current_build(spark, load_inputs(spark, tables_dir), run_folder(spark, "current-cube"))
    return store.read_cube(spark, folder)


def build_reconciled_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved cube that adds up: records count once, and repeated or missing lookup rows change no total."""
    folder = run_reconciled_build(spark, load_inputs(spark, tables_dir), run_folder(spark, "reconciled-cube"))
    return store.read_cube(spark, folder)


def complete_country_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country attributes with one row per country and year, gaps filled from the nearest years."""
    i = load_inputs(spark, tables_dir)
    return repair.complete_country_years(i.country_years, i.transactions)


def validate_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys that would multiply money: table_name, name, year, n."""
    i = load_inputs(spark, tables_dir)
    return dimension_problems(i.aliases, i.country_years, crosswalk_op(i.map_shapes, i.aliases))
