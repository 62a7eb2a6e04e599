"""The cube build as lazy DataFrames, shared by the batch job and every query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube import rules
from flowcube.operators.clean import clean_flows
from flowcube.operators.cube import assemble_cube, geo_crosswalk
from flowcube.operators.enrich import enrich_flows
from flowcube.operators.ordering import donor_order_from_enriched
from flowcube.sources.tables import Inputs


@dataclass(frozen=True)
class CubeFrames:
    """Lazy stages of one cube build.

    `flows` and `enriched` cover every year (the donor order reads class flags from
    years before the cube starts); `cube` holds years after the floor only, with the
    year filter pushed down to the transaction scan so Parquet skips older row groups.
    """

    flows: DataFrame
    enriched: DataFrame
    cube: DataFrame
    crosswalk: DataFrame
    year_floor: int | None = rules.YEAR_FLOOR

    def donor_flags(self) -> DataFrame:
        """Distinct (donor, multilat, private) triples of the flows, all years."""
        return self.flows.select("donor_display_short", "multilat", "private", "year").distinct()

    def donor_order(self) -> DataFrame:
        """Display ranks of the cube's donor labels, from one pass over the enriched flows."""
        return donor_order_from_enriched(self.enriched, self.year_floor)


def cube_frames(inputs: Inputs, year_floor: int | None = rules.YEAR_FLOOR) -> CubeFrames:
    """Plan the cube build from its four inputs."""
    flows = clean_flows(inputs.transactions, inputs.aliases)
    enriched = enrich_flows(flows, inputs.country_years)
    crosswalk = geo_crosswalk(inputs.map_shapes, inputs.aliases)
    # The year floor applied to the enriched flows is pushed by the optimizer through
    # the lookups and the flow aggregation (year is a key of both) down to the scan.
    cube = assemble_cube(enriched, crosswalk, year_floor)
    return CubeFrames(flows=flows, enriched=enriched, cube=cube, crosswalk=crosswalk, year_floor=year_floor)
