"""Every query with reference SQL equals it, as a multiset of rows, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from compare import diff, rows_of_duckdb, rows_of_spark
from flowcube.plans import build, dashboard, feed, names, reports, stages
from flowcube.plans.oracle import reference_sql

QUERIES = {
    "classify_transactions": build.classify_transactions,
    "clean_flows": build.clean_flows,
    "enrich_flows": build.enrich_flows,
    "build_cube": build.build_cube,
    "donor_order": build.donor_order,
    "cube_by_donor_rank": build.cube_by_donor_rank,
    "refresh_cube_years": build.refresh_cube_years,
    "build_reconciled_cube": build.build_reconciled_cube,
    "complete_country_years": build.complete_country_years,
    "agency_totals_by_donor": feed.agency_totals_by_donor,
    "spread_regional_money": reports.spread_regional_money,
    "project_word_trends": feed.project_word_trends,
    "cube_for_selection_shapes": dashboard.cube_for_selection_shapes,
    "geo_crosswalk": build.geo_crosswalk,
    "validate_dimensions": build.validate_dimensions,
    "cube_build_report": build.cube_build_report,
    "default_yearly_trend": dashboard.default_yearly_trend,
    "default_country_map": dashboard.default_country_map,
    "default_map_breaks": dashboard.default_map_breaks,
    "year_bounds": dashboard.year_bounds,
    "request_yearly_trends": dashboard.request_yearly_trends,
    "request_country_maps": dashboard.request_country_maps,
    "all_funder_maps": dashboard.all_funder_maps,
    "request_map_legends": dashboard.request_map_legends,
    "all_funder_legends": dashboard.all_funder_legends,
    "default_map_legend": dashboard.default_map_legend,
    "distinct_selections": dashboard.distinct_selections,
    "all_funder_trends": reports.all_funder_trends,
    "cumulative_commitments": reports.cumulative_commitments,
    "year_over_year_change": reports.year_over_year_change,
    "all_recipient_trends": reports.all_recipient_trends,
    "funder_sector_trends": reports.funder_sector_trends,
    "funder_flow_trends": reports.funder_flow_trends,
    "recipient_sector_trends": reports.recipient_sector_trends,
    "commitment_vs_disbursement": reports.commitment_vs_disbursement,
    "funder_total_labels": reports.funder_total_labels,
    "funder_recipient_year_totals": reports.funder_recipient_year_totals,
    "top_recipients_by_funder": reports.top_recipients_by_funder,
    "top_funders_by_recipient": reports.top_funders_by_recipient,
    "funder_rank_by_year": reports.funder_rank_by_year,
    "group_reconciliation": reports.group_reconciliation,
    "unallocated_share": reports.unallocated_share,
    "donor_count_by_recipient": reports.donor_count_by_recipient,
    "unmapped_recipients": reports.unmapped_recipients,
    "new_and_lapsed_donors": reports.new_and_lapsed_donors,
    "excluded_recipient_totals": reports.excluded_recipient_totals,
    "eu_group_members_by_year": reports.eu_group_members_by_year,
    "donor_classes_by_year": reports.donor_classes_by_year,
    "recipient_year_attributes": reports.recipient_year_attributes,
    "mixed_class_donors": reports.mixed_class_donors,
    "sector_bands": reports.sector_bands,
    "standardize_names": names.standardize_names,
    "unmatched_names": names.unmatched_names,
    "redelivered_records": feed.redelivered_records,
    "reporting_lag_profile": feed.reporting_lag_profile,
    "vintage_trends": feed.vintage_trends,
    "upsert_transactions": feed.upsert_transactions,
    "aggregate_flows": stages.aggregate_flows,
    "total_by_country": stages.total_by_country,
    "total_by_year": stages.total_by_year,
    "scan_aliases": stages.scan_aliases,
    "rollup_recipients": stages.rollup_recipients,
    "rollup_donors": stages.rollup_donors,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, data_root, tables, name):
    folder = data_root / tables
    if not folder.exists():
        pytest.skip(f"no {tables} tables")
    sql = reference_sql()[name]
    df = QUERIES[name](spark, str(folder))
    got = rows_of_spark(df)
    want = rows_of_duckdb(sql, str(folder), df.columns)
    assert got == want, diff(got, want)
