"""The saved cube: Parquet by year, with its companion tables, switched from one state to the next as a whole.

Every write goes to a new version folder `<table>/<version>/`, and nothing that a reader may
be using is changed. A state then says which version holds each year of each table. It is one small
file with the next free number, so a reader sees all of a build or refresh or nothing of it, and a stopped job
leaves the last state as it was. Of two jobs that finish at once, one gets the number, and the other
is asked again what the new state should be.

Tables of a cube folder:

* `cube/`        cube rows by `year`, sorted by donor and recipient in each file
* `totals/`, `flow_totals/` the cube summed over its finer columns, by `year`
* `choices/`     values that the selection lists offer, with their display order
* `flows/`       summed flows of every year (the incremental state), by `year`
* `donor_flags/` distinct donor class flags per year, by `year`
* `donor_order/` display rank of every donor label
* `report/`      rows and money per donor label and quadrant, by `year`
* `export/`      the cube as CSV for other tools, a folder for each `year`
* `transactions/` newest version of each record, if the cube was built from these
* `records/`     the current transaction table in buckets by record (see `flowcube.sources.record_store`)
* `delivered_sums/`, `progress` and `world_totals/` the state and results of a streaming job
* `views/`       what the dashboard shows at start-up, once published; a new build withdraws it
"""

from __future__ import annotations

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube import schemas
from flowcube.sources import exchange, files
from flowcube.sources.tables import conform

CUBE = "cube"
FLOWS = "flows"
DONOR_FLAGS = "donor_flags"
DONOR_ORDER = "donor_order"
CHOICES = "choices"
REPORT = "report"
EXPORT = "export"
RECORDS = "records"
TRANSACTIONS = "transactions"
VIEWS = "views"

# Summaries of the cube, smallest first, by the columns that each tells apart.
_TOTAL_KEYS = ("recipientagg", "donoragg", "recipient_display_short", "recipient_isocc", "donor_display_short", "year")
SUMMARIES = {"totals": _TOTAL_KEYS, "flow_totals": (*_TOTAL_KEYS, "flow", "topsec")}

STATES = "states"
READERS = "readers"
# Readers that give no sign of their end are forgotten after a day.
_FORGOTTEN_SECONDS = 24 * 3600

# For each table, the version that holds each year; a table that isn't split by year has one entry, None.
# What lies in several versions has them joined by +.
Manifest = dict[str, dict[int | None, str]]


class StateChangedError(RuntimeError):
    """Another job has meanwhile replaced what this one was about to replace; run it again."""


def part(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _as_text(state: Manifest) -> str:
    return json.dumps({table: list(years.items()) for table, years in state.items()})


def _from_text(text: str) -> Manifest:
    return {table: dict(map(tuple, years)) for table, years in json.loads(text).items()}


def _numbered(spark: SparkSession, folder: str) -> tuple[int, Manifest]:
    numbers = [int(e.name) for e in files.listing(spark, part(folder, STATES)) if e.name.isdigit()]
    if not numbers:
        return 0, {}
    last = max(numbers)
    return last, _from_text(files.read_text(spark, part(folder, f"{STATES}/{last:09d}")))


def current(spark: SparkSession, folder: str) -> Manifest:
    """The versions that make up the saved state; empty before the first build."""
    return _numbered(spark, folder)[1]


def switch(spark: SparkSession, folder: str, change: Callable[[Manifest], Manifest]) -> Manifest:
    """Make `change` of the saved state the next one.

    If another job switches first, `change` is called again with what that job has saved. It
    raises StateChangedError if the two can't be brought together.
    """
    while True:
        number, old = _numbered(spark, folder)
        new = change(old)
        path = part(folder, f"{STATES}/{number + 1:09d}")
        if files.create_text(spark, path, _as_text(new)):
            _made.add(path)
            _retire(_paths(folder, old) | {part(folder, f"{STATES}/{number:09d}")}, _paths(folder, new))
            return new


def require_same(before: Manifest, now: Manifest, tables: Iterator[str], years: list[int | None] | None = None) -> None:
    """Raise StateChangedError if a table changed between two states, in the given years or at all."""
    for table in tables:
        a, b = before.get(table, {}), now.get(table, {})
        changed = [y for y in {*a, *b} if (years is None or y in years) and a.get(y) != b.get(y)]
        if changed:
            raise StateChangedError(f"another job replaced {table} (years: {changed}) in the meantime; run this one again")


# ---------------------------------------------------------------------------
# Versions that are no longer in use

# Folders written by this process, and since when they are out of use. Only these are ever removed.
_made: set[str] = set()
_retired: dict[str, float] = {}


# Tables whose folders don't go by `year`. The export keeps the year as a column of its files.
_FOLDERS_BY = {EXPORT: "of_year", RECORDS: "bucket"}


def _year_folder(table: str, year: int | None) -> str:
    return f"{_FOLDERS_BY.get(table, 'year')}={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def _paths(folder: str, state: Manifest) -> set[str]:
    """The folder of each year of each table of a state."""
    out = set()
    for table, years in state.items():
        for year, versions in years.items():
            for version in versions.split("+"):
                base = part(folder, f"{table}/{version}")
                out.add(base if base in _made else f"{base}/{_year_folder(table, year)}")
    return out


def _retire(old: set[str], new: set[str]) -> None:
    now = time.monotonic()
    for path in (old - new) & _made:
        _retired[path] = now


@contextmanager
def reading(spark: SparkSession, folder: str) -> Iterator[Manifest]:
    """The saved state, kept as it is until the end of the `with` block, whatever is cleaned up in between."""
    ticket = part(folder, f"{READERS}/{uuid.uuid4().hex}")
    while True:
        number, state = _numbered(spark, folder)
        files.create_text(spark, ticket, _as_text(state))
        if _numbered(spark, folder)[0] == number:
            break
        files.remove(spark, ticket)
    try:
        yield state
    finally:
        files.remove(spark, ticket)


def clean_up(spark: SparkSession, folder: str, after_seconds: float = 3600) -> int:
    """Remove versions that this process wrote and that have been replaced for `after_seconds`; returns how many.

    What a reader holds (see `reading`) stays, and so does everything that other processes wrote. Plain reads without
    `reading` are safe for `after_seconds`.
    """
    oldest = time.time() * 1000 - _FORGOTTEN_SECONDS * 1000
    held = [e.name for e in files.listing(spark, part(folder, READERS)) if e.modified >= oldest and not e.name.startswith(("_", "."))]
    in_use = _paths(folder, current(spark, folder))
    for name in held:
        in_use |= _paths(folder, _from_text(files.read_text(spark, part(folder, f"{READERS}/{name}"))))
    now, home = time.monotonic(), folder.rstrip("/") + "/"
    old = [p for p, since in _retired.items() if p.startswith(home) and now - since >= after_seconds and p not in in_use]
    for path in old:
        files.remove(spark, path)
        del _retired[path]
        _made.discard(path)
        version = path.rpartition("/")[0]
        if "=" in path and not any("=" in e.name for e in files.listing(spark, version)):
            files.remove(spark, version)
    return len(old)


# ---------------------------------------------------------------------------
# Tables


def save_years(df: DataFrame, folder: str, table: str, gathered: bool = False) -> dict[int | None, str]:
    """Write `df` by year, or by what else the table's folders go by, as a new version; returns the years that have rows.

    With `gathered`, the rows of a year are in few tasks already, and stay there.
    """
    version = uuid.uuid4().hex[:12]
    path = part(folder, f"{table}/{version}")
    by = _FOLDERS_BY.get(table, "year")
    order = [c for c in (by, "donor_display_short", "recipient_display_short", "donor", "recipient") if c in df.columns]
    # Rows are brought together by year, and adaptive execution cuts a year that is too large for
    # one task into several files and puts small years together.
    rows = df if gathered else df.hint("rebalance", by)
    rows.sortWithinPartitions(*order).write.partitionBy(by).parquet(path)
    return _written_years(df.sparkSession, path, version)


def _written_years(spark: SparkSession, path: str, version: str) -> dict[int | None, str]:
    names = [e.name for e in files.listing(spark, path) if "=" in e.name]
    _made.update(f"{path}/{n}" for n in names)
    years = (n.partition("=")[2] for n in names)
    return {None if y == "__HIVE_DEFAULT_PARTITION__" else int(y): version for y in years}


def save_table(df: DataFrame, folder: str, table: str) -> dict[int | None, str]:
    """Write a small table that isn't split by year as a new version."""
    version = uuid.uuid4().hex[:12]
    path = part(folder, f"{table}/{version}")
    df.write.parquet(path)
    _made.add(path)
    return {None: version}


def save_export(cube: DataFrame, folder: str) -> dict[int | None, str]:
    """Write `cube` as CSV files for other tools, in a folder for each year, as a new version of the export.

    `cube` is read from its saved files, which go by year already, so its rows stay in their tasks.
    """
    version = uuid.uuid4().hex[:12]
    path = part(folder, f"{EXPORT}/{version}")
    exchange.export_cube_csv(cube.withColumn("of_year", F.col("year")), path, ["of_year"])
    return _written_years(cube.sparkSession, path, version)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current CSV export parsed back, with every field as text."""
    found = year_folders(folder, EXPORT, current(spark, folder).get(EXPORT, {}))
    return exchange.read_cube_csv(spark, [path for paths in found.values() for path in paths])


def year_folders(folder: str, table: str, years: dict[int | None, str]) -> dict[str, list[str]]:
    """The folders of the given years, by the version that they belong to."""
    out = defaultdict(list)
    for year, versions in years.items():
        for version in versions.split("+"):
            base = part(folder, f"{table}/{version}")
            out[base].append(f"{base}/{_year_folder(table, year)}")
    return out


def read_years(spark: SparkSession, folder: str, table: str, years: dict[int | None, str], schema) -> DataFrame:
    """The rows of the given years, each from its version, with the declared schema and column order."""
    out = None
    for base, paths in year_folders(folder, table, years).items():
        own = conform(spark.read.schema(schema).option("basePath", base).parquet(*paths), schema)
        out = own if out is None else out.union(own)
    return spark.createDataFrame([], schema) if out is None else out


def read_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The saved cube; a filter on `year` reads only that year's files."""
    return read_years(spark, folder, CUBE, current(spark, folder).get(CUBE, {}), schemas.CUBE)


def read_flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_years(spark, folder, FLOWS, current(spark, folder).get(FLOWS, {}), schemas.FLOWS)


def read_version(spark: SparkSession, folder: str, table: str, version: str) -> DataFrame:
    return spark.read.parquet(part(folder, f"{table}/{version}"))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_version(spark, folder, table, current(spark, folder)[table][None])


def read_donor_order(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, DONOR_ORDER), schemas.DONOR_ORDER)


def summary_schema(table: str) -> T.StructType:
    """Keys of a summary, how many cube rows each of its rows sums up, and both amounts."""
    columns = [schemas.CUBE[c] for c in SUMMARIES[table]]
    return T.StructType([*columns, T.StructField("rows", T.LongType()), schemas.CUBE["commit"], schemas.CUBE["disb"]])


@dataclass(frozen=True)
class SavedCube:
    """One saved state of a cube. Later builds and refreshes don't change what it reads."""

    spark: SparkSession
    folder: str
    state: Manifest
    opened: dict[str, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SavedCube:
        return cls(spark, folder, current(spark, folder))

    @property
    def years(self) -> list[int]:
        return sorted(self.state.get(CUBE, {}))

    def source_of(self, *columns: str) -> str:
        """The smallest saved table that tells `columns` apart."""
        return next((t for t, keys in SUMMARIES.items() if t in self.state and {*columns} <= {*keys}), CUBE)

    def rows(self, *columns: str) -> DataFrame:
        """The amounts by `columns` and the cube's main columns, from the smallest saved table that has them.

        `columns` are those of flow, topsec and sectorname that matter. A summary has one row for
        cube rows that differ in others only, so its rows are to be summed, not counted.
        """
        table = self.source_of(*columns)
        if table not in self.opened:
            schema = schemas.CUBE if table == CUBE else summary_schema(table)
            self.opened[table] = read_years(self.spark, self.folder, table, self.state.get(table, {}), schema)
        return self.opened[table]

    def table(self, name: str) -> DataFrame:
        return read_version(self.spark, self.folder, name, self.state[name][None])


def year_list(df: DataFrame) -> list[int | None]:
    """Distinct years of a DataFrame (a list of at most a few hundred values)."""
    return [r[0] for r in df.select("year").distinct().orderBy(F.col("year").asc_nulls_first()).collect()]
