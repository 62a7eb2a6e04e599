"""Dashboard selections and the trend and map answers to them.

A selection names one funder, a list of recipients (trend only), an inclusive year
range and lists of flows, top sectors and sub-sectors. Matching is exact and
case-sensitive. `All` anywhere in a flow or sector list adds no condition (rows
with NULL values pass), an empty list matches nothing, and otherwise the value must
equal an element. Recipients have no wildcard. A NULL or unknown funder matches
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.functions import money_label, money_parts, money_sum, parts_sum
from flowcube.operators.joins import spread_join
from flowcube.operators.maps import code_totals, colour_shapes, map_breaks, map_legend, shape_maps, total_breaks
from flowcube.sources.cube_store import SavedCube

LIST_FILTERS = (("flows", "flow"), ("top_sectors", "topsec"), ("sectors", "sectorname"))


def _choice(column: str, values: Sequence[str]) -> Column | None:
    if rules.ALL in values:
        return None
    if not values:
        return F.lit(False)
    return F.col(column).isin(list(values))


@dataclass(frozen=True)
class Selection:
    """One dashboard selection; the defaults are the dashboard's start-up state."""

    funder: str | None = rules.WORLD
    recipients: tuple[str, ...] = (rules.WORLD,)
    years: tuple[int, int] | None = None
    flows: tuple[str, ...] = (rules.ALL,)
    top_sectors: tuple[str, ...] = (rules.ALL,)
    sectors: tuple[str, ...] = (rules.ALL,)

    def predicate(self, for_map: bool = False) -> Column:
        """Row condition on the cube; the map ignores recipients and keeps country rows."""
        conds: list[Column] = []
        if self.funder is None:
            conds.append(F.lit(False))
        else:
            conds.append(F.col("donor_display_short") == F.lit(self.funder))
        if self.years is not None:
            conds.append(F.col("year").between(int(self.years[0]), int(self.years[1])))
        if for_map:
            conds.append(F.col("recipientagg") == 0)
        else:
            conds.append(_choice("recipient_display_short", self.recipients) if self.recipients else F.lit(False))
        for attr, column in (("flows", "flow"), ("top_sectors", "topsec"), ("sectors", "sectorname")):
            c = _choice(column, getattr(self, attr))
            if c is not None:
                conds.append(c)
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out


    def conditions(self) -> tuple[str, ...]:
        """The flow and sector columns of the cube that the selection looks at."""
        return tuple(column for lst, column in LIST_FILTERS if rules.ALL not in getattr(self, lst))


def smallest_rows(cube: DataFrame | SavedCube, *columns: str) -> DataFrame:
    """Cube rows that tell `columns` apart: a saved cube gives its smallest summary that does."""
    return cube if isinstance(cube, DataFrame) else cube.rows(*columns)


def yearly_trend(cube: DataFrame | SavedCube, selection: Selection = Selection()) -> DataFrame:
    """Commitments per year for a selection: year, totalaid, amtlbl, sorted by year.

    Everything selected is added up: choosing World and a country counts the country
    twice, as the trend chart does. Years without rows are absent.
    """
    return (
        smallest_rows(cube, *selection.conditions())
        .filter(selection.predicate())
        .groupBy("year")
        .agg(money_sum("commit").alias("totalaid"))
        .select("year", "totalaid", money_label("totalaid").alias("amtlbl"))
        .orderBy("year")
    )


def country_map(
    cube: DataFrame | SavedCube, shapes: DataFrame, selection: Selection = Selection(), match_null_codes: bool = True
) -> DataFrame:
    """Per-shape map of a selection: iso_a2, name_long, totalaid, amtlbl, bin, color."""
    rows = smallest_rows(cube, *selection.conditions())
    totals = code_totals(rows.filter(selection.predicate(for_map=True)))
    return shape_maps(totals, None, shapes, match_null_codes=match_null_codes)


def country_map_breaks(
    cube: DataFrame | SavedCube, shapes: DataFrame, selection: Selection = Selection(), match_null_codes: bool = True
) -> DataFrame:
    """The six class breaks of a selection's map (array column `breaks`; no row without data)."""
    return map_breaks(country_map(cube, shapes, selection, match_null_codes))


# ---------------------------------------------------------------------------
# Batches of logged requests


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; client retries repeat the whole row."""
    return requests.dropDuplicates(["request_id"])


def _as_set(c: str) -> Column:
    return F.array_sort(F.array_distinct(F.col(c)))


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Unique requests with every list reduced to its distinct values, sorted."""
    return unique_requests(requests).select(
        "request_id",
        "requested_at",
        "funder",
        _as_set("recipients").alias("recipients"),
        "year_from",
        "year_to",
        _as_set("flows").alias("flows"),
        _as_set("top_sectors").alias("top_sectors"),
        _as_set("sectors").alias("sectors"),
    )


def _selection_id(cols: Sequence[str]) -> Column:
    """A digest of the selection; a list that holds All chooses everything, whatever else it holds."""
    lists = {lst for lst, _ in LIST_FILTERS}

    def chosen(c: str) -> Column:
        if c not in lists:
            return F.col(c)
        return F.when(F.array_contains(F.col(c), rules.ALL), F.array(F.lit(rules.ALL))).otherwise(F.col(c)).alias(c)

    return F.sha2(F.to_json(F.struct(*map(chosen, cols))), 256)


TREND_KEY = ("funder", "recipients", "year_from", "year_to", "flows", "top_sectors", "sectors")
MAP_KEY = ("funder", "year_from", "year_to", "flows", "top_sectors", "sectors")


# What a selection may look at beside funder, recipients and years, least first. A selection is
# answered from cube rows that tell no more apart than its level needs.
_LEVELS = ((), ("flow", "topsec"), ("flow", "topsec", "sectorname"))


def _level() -> Column:
    """Number of the first level in _LEVELS that has all conditions of a selection."""
    looks_at = {column: ~F.array_contains(F.col(lst), rules.ALL) for lst, column in LIST_FILTERS}
    out = F.lit(len(_LEVELS) - 1)
    for number in reversed(range(len(_LEVELS) - 1)):
        more = [looks for column, looks in looks_at.items() if column not in _LEVELS[number]]
        out = F.when(~reduce(or_, more), number).otherwise(out)
    return out


# Amounts meet very many selections, so they do that as two integers each (see `money_parts`).
_PARTS = ("__high", "__low")


def _with_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict(zip(_PARTS, money_parts("commit"))))


# Key standing for "any value" of a flow or sector dimension; it cannot occur in data.
_ANY = "\u0000any"
_KEY_COLS = ("__fk", "__tk", "__sk")


def _selection_keys(selections: DataFrame) -> DataFrame:
    """One row per combination of chosen list values; a list containing All becomes the any-key.

    An empty list yields no row, so such a selection matches nothing.
    """
    out = selections
    for (lst, _), key in zip(LIST_FILTERS, _KEY_COLS):
        values = F.when(F.array_contains(F.col(lst), rules.ALL), F.array(F.lit(_ANY))).otherwise(F.col(lst))
        out = out.withColumn(key, F.explode(values))
    return out.drop(*[lst for lst, _ in LIST_FILTERS])


def _masks_in_use(picked: DataFrame) -> dict[int, list[int]]:
    """For each level beyond the first, which dimensions its selections leave open, as bit masks (at most seven values)."""
    bits = sum(
        (F.col(k) == _ANY).cast("int") * F.lit(1 << i) for i, k in enumerate(_KEY_COLS)
    )
    found: dict[int, list[int]] = {}
    for level, mask in sorted(picked.select("level", bits.alias("m")).distinct().collect()):
        found.setdefault(level, []).append(mask)
    return found


def _cell_keys(cells: DataFrame, keys: Sequence[str], measures: Sequence[str], masks: Sequence[int]) -> DataFrame:
    """Cells summed for the restricted combinations of the flow and sector dimensions.

    Every cell is counted once under each combination in `masks` (bit i set: dimension
    i becomes the any-key, the others keep their value); the all-any combination is
    served separately. Real NULL values stay NULL and so never equal a chosen value.
    """
    variants = []
    for mask in masks:
        parts = [
            (F.lit(_ANY) if mask & (1 << i) else F.col(column)).alias(key)
            for i, ((_, column), key) in enumerate(zip(LIST_FILTERS, _KEY_COLS))
        ]
        variants.append(F.struct(*parts))
    fanned = cells.select(*keys, *measures, F.explode(F.array(*variants)).alias("__v"))
    return fanned.groupBy(*keys, *[F.col(f"__v.{k}").alias(k) for k in _KEY_COLS]).agg(
        *[F.sum(m).alias(m) for m in measures]
    )


def _listed_cells(
    cube: DataFrame | SavedCube, selections: DataFrame, keys: Sequence[str], rows: Column | None = None
) -> list[tuple[DataFrame, DataFrame]]:
    """What `selections` with flow or sector conditions are answered from: for each of their levels, amounts and selections.

    Amounts are in parts, by `keys` and by the chosen values in _KEY_COLS, on which the selections meet them. `rows`
    says which cube rows count (all by default).
    """
    picked = _selection_keys(selections.filter("level > 0"))
    found = []
    for level, masks in _masks_in_use(picked).items():
        source = smallest_rows(cube, *_LEVELS[level])
        fine = _cell_keys(_with_parts(source if rows is None else source.filter(rows)), keys, _PARTS, masks)
        found.append((fine, picked.filter(F.col("level") == level)))
    return found


def request_trends(cube: DataFrame | SavedCube, requests: DataFrame) -> DataFrame:
    """Yearly trend of every logged request: request_id, year, totalaid, amtlbl.

    Requests are collapsed to distinct selections, each answered once, and the answers
    are joined back to the request ids, however many ask the same. Selections without flow or sector conditions
    (the common case) meet the cube pre-summed by donor, recipient and year; the others
    meet it on their chosen flow and sector values as extra equi-join keys. Of a saved cube, each
    reads the smallest summary that can answer it. Adaptive
    execution measures both sides, and broadcasts the selections or splits a popular
    funder's partition.
    """
    reqs = normalized_requests(requests).withColumn("selection_id", _selection_id(TREND_KEY))
    targets = (
        reqs.dropDuplicates(["selection_id"])
        .filter(F.col("funder").isNotNull())
        .select(
            "selection_id",
            "funder",
            F.explode("recipients").alias("recipient"),
            "year_from",
            "year_to",
            "flows",
            "top_sectors",
            "sectors",
            _level().alias("level"),
        )
    )

    def matches(cells: DataFrame, picked: DataFrame) -> Column:
        return (
            (cells["donor_display_short"] == picked["funder"])
            & (cells["recipient_display_short"] == picked["recipient"])
            & cells["year"].between(picked["year_from"], picked["year_to"])
        )

    keys = ["donor_display_short", "recipient_display_short", "year"]
    coarse = _with_parts(smallest_rows(cube).groupBy(*keys).agg(money_sum("commit").alias("commit")))
    wild = targets.filter("level = 0")
    found = coarse.join(wild, matches(coarse, wild)).select(*keys, *_PARTS, "selection_id")
    for cells, picked in _listed_cells(cube, targets, keys):
        same = reduce(and_, (cells[k] == picked[k] for k in _KEY_COLS))
        found = found.union(cells.join(picked, matches(cells, picked) & same).select(*keys, *_PARTS, "selection_id"))
    answers = found.groupBy("selection_id", "year")
    out = spread_join(reqs.select("request_id", "selection_id"), answers.agg(parts_sum(*_PARTS).alias("totalaid")), "selection_id")
    return out.select("request_id", "year", "totalaid", money_label("totalaid").alias("amtlbl"))


def _year_range(cube: DataFrame | SavedCube) -> tuple[int, int] | None:
    """First and last year of the cube; a saved cube knows them without a look at its rows."""
    if isinstance(cube, DataFrame):
        bounds = cube.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
        return None if bounds.lo is None else (int(bounds.lo), int(bounds.hi))
    return (cube.years[0], cube.years[-1]) if cube.years else None


def _range_sums(cells: DataFrame, years: tuple[int, int], selections: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """What to add up for each selection and map code to get its amount in the selection's year range.

    `cells` holds amounts in parts by (donor_display_short, recipient_isocc, year) and `keys`, on which the selections meet
    them. Running sums over the years make a range [from, to] the running sum at `to` minus the one at `from - 1`: two
    equi-join lookups per code instead of a row for every year. `n` adds up to the number of cells in the range.
    """
    lo, hi = years
    ranges = selections.select(
        "map_id",
        "funder",
        *keys,
        F.greatest(F.col("year_from"), F.lit(lo)).alias("a"),
        F.least(F.col("year_to"), F.lit(hi)).alias("b"),
    ).filter(F.col("a") <= F.col("b"))
    # Before the first year of a cell there is no running sum, which stands for zero.
    ends = F.array(F.struct(F.col("b").alias("at"), F.lit(1).alias("sign")), F.struct((F.col("a") - 1).alias("at"), F.lit(-1).alias("sign")))
    lookups = ranges.select("map_id", "funder", *keys, F.explode(ends).alias("l")).select("map_id", "funder", *keys, "l.*")

    def meet(left: DataFrame, right: DataFrame) -> Column:
        return reduce(and_, (left[k] == right[k] for k in keys), left["donor_display_short"] == right["funder"])

    asked = ranges.select("funder", *keys).distinct()
    known = cells.join(asked, meet(cells, asked), "left_semi")
    by_year = Window.partitionBy("donor_display_short", "recipient_isocc", *keys).orderBy("year")
    running = known.select(
        "donor_display_short",
        "recipient_isocc",
        *keys,
        *(F.sum(p).over(by_year).alias(p) for p in _PARTS),
        F.row_number().over(by_year).alias("n"),
        F.sequence("year", F.lead("year", 1, hi + 1).over(by_year) - 1).alias("held"),
    ).withColumn("held", F.explode("held"))
    hits = running.join(lookups, meet(running, lookups) & (running["held"] == lookups["at"]))
    return hits.select("map_id", "recipient_isocc", *((F.col(c) * F.col("sign")).alias(c) for c in (*_PARTS, "n")))


def _map_selections(cube: DataFrame | SavedCube, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalised requests, distinct map selections and per-selection code totals.

    All selections are answered from running sums over years; those with flow or sector conditions meet them
    on their chosen values too. A code without rows in a selection's years is left out.
    """
    reqs = normalized_requests(requests).withColumn("map_id", _selection_id(MAP_KEY))
    selections = reqs.dropDuplicates(["map_id"]).select("map_id", *MAP_KEY)
    years = _year_range(cube)
    if years is None:
        return reqs, selections, reqs.sparkSession.createDataFrame([], "map_id string, recipient_isocc string, totalaid decimal(24,2)")
    known = selections.filter("funder is not null and year_from <= year_to").withColumn("level", _level())
    is_country = F.col("recipientagg") == 0
    keys = ["donor_display_short", "recipient_isocc", "year"]
    coarse = smallest_rows(cube).filter(is_country).groupBy(*keys).agg(money_sum("commit").alias("commit"))
    sums = _range_sums(_with_parts(coarse), years, known.filter("level = 0"))
    for cells, picked in _listed_cells(cube, known, keys, is_country):
        sums = sums.union(_range_sums(cells, years, picked, _KEY_COLS))
    totals = sums.groupBy("map_id", "recipient_isocc").agg(parts_sum(*_PARTS).alias("totalaid"), F.sum("n").alias("n"))
    return reqs, selections, totals.filter("n > 0").drop("n")


def request_maps(cube: DataFrame | SavedCube, shapes: DataFrame, requests: DataFrame, match_null_codes: bool = True) -> DataFrame:
    """Map of every logged request: request_id and the map columns, one row per shape.

    Recipients are ignored, as on the map. A request matching no rows gets every shape
    with NULL totals in the no-data colour.
    """
    reqs, selections, totals = _map_selections(cube, requests)
    maps = shape_maps(totals, selections, shapes, ["map_id"], match_null_codes=match_null_codes)
    out = spread_join(reqs.select("request_id", "map_id"), maps, "map_id")
    return out.select("request_id", "iso_a2", "name_long", "totalaid", "amtlbl", "bin", "color")


def request_region_maps(cube: DataFrame | SavedCube, shapes: DataFrame, requests: DataFrame) -> DataFrame:
    """The map of every logged request drawn continent by continent, each coloured from its own shapes alone.

    `shapes` has iso_a2, name_long and continent. Shapes without a continent form one map together.
    Columns: request_id, continent, iso_a2, name_long, totalaid, amtlbl, bin, color.
    """
    reqs, selections, totals = _map_selections(cube, requests)
    whole = shape_maps(totals, selections, shapes, ["map_id"]).select("map_id", "iso_a2", "name_long", "totalaid")
    placed = whole.join(shapes.select("name_long", "continent"), "name_long").select("map_id", "continent", "iso_a2", "name_long", "totalaid")
    maps = colour_shapes(placed, ["map_id", "continent"])
    out = spread_join(reqs.select("request_id", "map_id"), maps, "map_id")
    return out.select("request_id", "continent", "iso_a2", "name_long", "totalaid", "amtlbl", "bin", "color")


def request_legends(cube: DataFrame | SavedCube, shapes: DataFrame, requests: DataFrame, match_null_codes: bool = True) -> DataFrame:
    """Legend of every logged request's map; none for a request whose map has no totals."""
    reqs, _, totals = _map_selections(cube, requests)
    legend = map_legend(total_breaks(totals, shapes, ["map_id"], match_null_codes), ["map_id"])
    out = spread_join(reqs.select("request_id", "map_id"), legend, "map_id")
    return out.select("request_id", "bin", "lo", "hi", "label", "color")
