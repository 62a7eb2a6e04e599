"""Reference SQL (DuckDB dialect) that states what the queries return.

The SQL is written independently of the Spark plans, in the staged form of the cube
definition (recipient rollup, then donor rollup over countries and regions), and
reads the input tables registered as views under their table names. The tests run
each statement and compare it with the Spark query as a multiset of rows.
"""

from __future__ import annotations

from flowcube import rules


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_quote(v) for v in values)


def _label(x: str) -> str:
    """Money label of a DECIMAL(24,2) expression."""

    def plain(e: str) -> str:
        s = f"CAST({e} AS VARCHAR)"
        return f"(CASE WHEN contains({s}, '.') THEN rtrim(rtrim({s}, '0'), '.') ELSE {s} END)"

    def scaled(factor: str) -> str:
        return plain(f"round_even(CAST({x} AS DECIMAL(24,2)) * CAST({factor} AS DECIMAL(10,9)), 2)")

    return (
        f"CASE WHEN {x} > 999999999 THEN '$' || {scaled('0.000000001')} || ' Billion' "
        f"WHEN {x} < 999999999 AND {x} > 999999 THEN '$' || {scaled('0.000001')} || ' Million' "
        f"WHEN {x} < 999999 AND {x} > 1000 THEN '$' || {scaled('0.001')} || ' Thousand' "
        f"WHEN {x} IS NOT NULL THEN '$' || {plain(f'round_even(CAST({x} AS DECIMAL(24,2)), 0)')} END"
    )


def _money(x: str) -> str:
    return f"CAST(round(CASE WHEN isnan({x}) THEN NULL ELSE {x} END * 1000000, 2) AS DECIMAL(24,2))"


def _sum(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS DECIMAL(24,2))"


_REGION_OVERRIDE = " ".join(
    f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in rules.REGIONAL_RECIPIENT_REGIONS.items()
)
_REGION_NAMES = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in rules.REGION_DISPLAY_NAMES.items())
_BANDS = " ".join(f"WHEN sectorcode BETWEEN {lo} AND {hi} THEN {_quote(b)}" for lo, hi, b in rules.SECTOR_BANDS)
_TOPSEC = f"CASE {_BANDS} WHEN sectorcode IS NOT NULL THEN {_quote(rules.OTHER_SECTOR_BAND)} END"
_EXCLUDED = _in_list(rules.NON_COUNTRY_RECIPIENTS)
_EXEMPT = _in_list(rules.PRIVATE_FLAG_EXEMPT_DONORS)


def _groups(flag: str, label: str) -> str:
    return (
        f"SELECT *, CASE WHEN {flag} = 1 THEN {_quote(label)} WHEN {flag} <> 1 THEN '' END AS value FROM base"
    )


# Every stage of the cube build as common table expressions; `cube` is the result.
CUBE_STAGES_SQL = f"""
aliases_d AS (SELECT DISTINCT cname_merge, country_display_short FROM name_aliases),
classified AS (
  SELECT record_id, reported_at, year, recipient_name AS recipient, donor_name AS donor, flow_name AS flow,
         sector_code AS sectorcode, sector_name AS sectorname, bi_multi,
         {_money('usd_commitment_defl')} AS amtcommit, {_money('usd_disbursement_defl')} AS amtdisb,
         CAST(bi_multi = {rules.MULTILATERAL_CODE} AS INTEGER) AS multilat,
         CASE WHEN donor_name IS NULL THEN NULL WHEN donor_name IN ({_EXEMPT}) THEN 0
              ELSE CAST(bi_multi = {rules.PRIVATE_CODE} AS INTEGER) END AS private
  FROM aid_transactions),
grouped AS (
  SELECT * FROM (
    SELECT year, recipient, donor, multilat, private, flow, sectorcode, sectorname,
           {_sum('amtcommit')} AS commit, {_sum('amtdisb')} AS disb
    FROM classified GROUP BY year, recipient, donor, multilat, private, flow, sectorcode, sectorname)
  WHERE commit <> 0 OR disb <> 0),
flows AS (
  SELECT coalesce(ar.country_display_short, g.recipient) AS recipient_display_short,
         coalesce(ad.country_display_short, g.donor) AS donor_display_short,
         g.year, g.multilat, g.private, g.flow, g.sectorcode, g.sectorname, g.commit, g.disb
  FROM grouped g
  LEFT JOIN aliases_d ar ON g.recipient IS NOT DISTINCT FROM ar.cname_merge
  LEFT JOIN aliases_d ad ON g.donor IS NOT DISTINCT FROM ad.cname_merge),
enriched AS (
  SELECT f.recipient_display_short, f.donor_display_short, f.year,
         f.multilat AS donor_multilat, f.private AS donor_private,
         CASE WHEN f.donor_display_short = {_quote(rules.EU_INSTITUTIONS)} THEN 1
              WHEN NOT (f.donor_display_short = {_quote(rules.EU_INSTITUTIONS)}) THEN cd.eu END AS donor_eu,
         CAST(f.multilat = 0 AND f.private = 0 AS INTEGER) AS donor_bilat,
         cr.iso_code AS recipient_iso,
         CASE f.recipient_display_short {_REGION_OVERRIDE} ELSE cr.region_display_complete_abb END
           AS recipient_region_display_complete_abb,
         f.flow, f.sectorcode, f.sectorname, f.commit, f.disb
  FROM flows f
  LEFT JOIN country_years cd ON f.donor_display_short IS NOT DISTINCT FROM cd.country_display_short
                            AND f.year IS NOT DISTINCT FROM cd.year
  LEFT JOIN country_years cr ON f.recipient_display_short IS NOT DISTINCT FROM cr.country_display_short
                            AND f.year IS NOT DISTINCT FROM cr.year),
countries AS (
  SELECT recipient_display_short, recipient_iso, donor_display_short, year, flow, sectorcode, sectorname,
         commit, disb, 0 AS recipientagg, 0 AS donoragg, donor_multilat, donor_private, donor_eu, donor_bilat
  FROM enriched WHERE recipient_display_short NOT IN ({_EXCLUDED})),
regions AS (
  SELECT value AS recipient_display_short, '' AS recipient_iso, donor_display_short, year, flow, sectorcode,
         sectorname, {_sum('commit')} AS commit, {_sum('disb')} AS disb, 1 AS recipientagg, 0 AS donoragg,
         donor_multilat, donor_private, donor_eu, donor_bilat
  FROM (SELECT *, recipient_region_display_complete_abb AS value FROM enriched
        UNION ALL SELECT *, {_quote(rules.WORLD)} AS value FROM enriched)
  WHERE value IS NOT NULL AND value <> ''
  GROUP BY donor_display_short, year, value, flow, sectorcode, sectorname,
           donor_multilat, donor_private, donor_eu, donor_bilat),
base AS (SELECT * FROM countries UNION ALL SELECT * FROM regions),
donor_groups AS (
  SELECT recipient_display_short, recipient_iso, value AS donor_display_short, year, flow, sectorcode,
         sectorname, recipientagg, 1 AS donoragg, {_sum('commit')} AS commit, {_sum('disb')} AS disb
  FROM ({_groups('donor_multilat', rules.MULTILATERAL_GROUP)}
        UNION ALL {_groups('donor_eu', rules.EU_GROUP)}
        UNION ALL {_groups('donor_private', rules.PRIVATE_GROUP)}
        UNION ALL {_groups('donor_bilat', rules.BILATERAL_GROUP)}
        UNION ALL SELECT *, {_quote(rules.WORLD)} AS value FROM base)
  WHERE value IS NOT NULL AND value <> ''
  GROUP BY recipient_display_short, recipient_iso, year, value, flow, sectorcode, sectorname, recipientagg),
crosswalk AS (
  SELECT s.iso_a2, s.name_long, a.country_display_short
  FROM map_shapes s LEFT JOIN aliases_d a ON s.name_long IS NOT DISTINCT FROM a.cname_merge),
stacked AS (
  SELECT recipient_display_short, recipient_iso, donor_display_short, year, flow, sectorcode, sectorname,
         recipientagg, donoragg, commit, disb FROM base
  UNION ALL
  SELECT recipient_display_short, recipient_iso, donor_display_short, year, flow, sectorcode, sectorname,
         recipientagg, donoragg, commit, disb FROM donor_groups),
cube AS (
  SELECT CASE r.recipient_display_short {_REGION_NAMES} ELSE r.recipient_display_short END
           AS recipient_display_short,
         w.iso_a2 AS recipient_isocc, r.donor_display_short, r.year, r.flow,
         {_TOPSEC} AS topsec, r.sectorname, r.recipientagg, r.donoragg, r.commit, r.disb
  FROM stacked r LEFT JOIN crosswalk w ON r.recipient_display_short IS NOT DISTINCT FROM w.country_display_short
  WHERE r.year > {rules.YEAR_FLOOR})
"""


def with_cube(select: str) -> str:
    return f"WITH {CUBE_STAGES_SQL} {select}"


CLASSIFY_TRANSACTIONS_SQL = with_cube(
    "SELECT record_id, reported_at, year, recipient, donor, flow, sectorcode, sectorname, bi_multi, "
    "amtcommit, amtdisb, multilat, private FROM classified"
)
CLEAN_FLOWS_SQL = with_cube("SELECT * FROM flows")
ENRICH_FLOWS_SQL = with_cube("SELECT * FROM enriched")
BUILD_CUBE_SQL = with_cube("SELECT * FROM cube")
GEO_CROSSWALK_SQL = with_cube("SELECT * FROM crosswalk")

DEFAULT_YEARLY_TREND_SQL = with_cube(
    f"SELECT year, totalaid, {_label('totalaid')} AS amtlbl FROM ("
    f"SELECT year, {_sum('commit')} AS totalaid FROM cube "
    f"WHERE donor_display_short = 'World' AND recipient_display_short = 'World' GROUP BY year)"
)

_FUNDER_TRENDS = (
    f"funder_trends AS (SELECT donor_display_short AS funder, year, {_sum('commit')} AS totalaid "
    f"FROM cube WHERE recipient_display_short = 'World' GROUP BY donor_display_short, year)"
)


def _with_trends(select: str) -> str:
    return f"WITH {CUBE_STAGES_SQL}, {_FUNDER_TRENDS} {select}"


ALL_FUNDER_TRENDS_SQL = _with_trends(f"SELECT funder, year, totalaid, {_label('totalaid')} AS amtlbl FROM funder_trends")
CUMULATIVE_COMMITMENTS_SQL = _with_trends(
    "SELECT funder, year, totalaid, CAST(sum(totalaid) OVER (PARTITION BY funder ORDER BY year "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS running_total FROM funder_trends"
)
YEAR_OVER_YEAR_CHANGE_SQL = _with_trends(
    "SELECT funder, year, totalaid, prev_year, prev_total, CAST(totalaid - prev_total AS DECIMAL(24,2)) AS change "
    "FROM (SELECT *, lag(year) OVER (PARTITION BY funder ORDER BY year) AS prev_year, "
    "lag(totalaid) OVER (PARTITION BY funder ORDER BY year) AS prev_total FROM funder_trends)"
)
ALL_RECIPIENT_TRENDS_SQL = with_cube(
    f"SELECT recipient_display_short, year, totalaid, {_label('totalaid')} AS amtlbl FROM ("
    f"SELECT recipient_display_short, year, {_sum('commit')} AS totalaid FROM cube "
    f"WHERE donor_display_short = 'World' GROUP BY recipient_display_short, year)"
)
FUNDER_SECTOR_TRENDS_SQL = with_cube(
    f"SELECT donor_display_short AS funder, topsec, year, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipient_display_short = 'World' GROUP BY donor_display_short, topsec, year"
)
FUNDER_FLOW_TRENDS_SQL = with_cube(
    f"SELECT donor_display_short AS funder, flow, year, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipient_display_short = 'World' GROUP BY donor_display_short, flow, year"
)
RECIPIENT_SECTOR_TRENDS_SQL = with_cube(
    f"SELECT recipient_display_short, topsec, year, {_sum('commit')} AS totalaid FROM cube "
    "WHERE donor_display_short = 'World' GROUP BY recipient_display_short, topsec, year"
)
COMMITMENT_VS_DISBURSEMENT_SQL = with_cube(
    f"SELECT donor_display_short AS funder, year, {_sum('commit')} AS commit, {_sum('disb')} AS disb FROM cube "
    "WHERE recipient_display_short = 'World' GROUP BY donor_display_short, year"
)
FUNDER_TOTAL_LABELS_SQL = with_cube(
    f"SELECT funder, totalaid, {_label('totalaid')} AS amtlbl FROM ("
    f"SELECT donor_display_short AS funder, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipient_display_short = 'World' GROUP BY donor_display_short)"
)
FUNDER_RECIPIENT_YEAR_TOTALS_SQL = with_cube(
    f"SELECT donor_display_short, recipient_display_short, year, {_sum('commit')} AS commit, "
    f"{_sum('disb')} AS disb FROM cube GROUP BY donor_display_short, recipient_display_short, year"
)
TOP_RECIPIENTS_BY_FUNDER_SQL = with_cube(
    "SELECT funder, rank, recipient_display_short, totalaid FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY funder ORDER BY totalaid DESC, recipient_display_short) AS INTEGER)"
    " AS rank FROM ("
    f"SELECT donor_display_short AS funder, recipient_display_short, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipientagg = 0 AND donor_display_short IS NOT NULL GROUP BY donor_display_short, recipient_display_short))"
    " WHERE rank <= 10"
)
TOP_FUNDERS_BY_RECIPIENT_SQL = with_cube(
    "SELECT recipient_display_short, rank, donor_display_short, totalaid FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY recipient_display_short ORDER BY totalaid DESC, "
    "donor_display_short) AS INTEGER) AS rank FROM ("
    f"SELECT recipient_display_short, donor_display_short, {_sum('commit')} AS totalaid FROM cube "
    "WHERE donoragg = 0 AND donor_display_short IS NOT NULL GROUP BY recipient_display_short, donor_display_short))"
    " WHERE rank <= 10"
)
FUNDER_RANK_BY_YEAR_SQL = with_cube(
    "SELECT year, donor_display_short, totalaid, "
    "CAST(rank() OVER (PARTITION BY year ORDER BY totalaid DESC) AS INTEGER) AS rank FROM ("
    f"SELECT year, donor_display_short, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipient_display_short = 'World' AND donoragg = 0 AND donor_display_short IS NOT NULL "
    "GROUP BY year, donor_display_short)"
)
GROUP_RECONCILIATION_SQL = with_cube(
    "SELECT recipient_display_short, year, world, classified, CAST(world - classified AS DECIMAL(24,2)) AS gap FROM ("
    "SELECT recipient_display_short, year, count(*) FILTER (WHERE donor_display_short = 'World') AS n, "
    "CAST(coalesce(sum(commit) FILTER (WHERE donor_display_short = 'World'), 0) AS DECIMAL(24,2)) AS world, "
    "CAST(coalesce(sum(commit) FILTER (WHERE donor_display_short IN ('Multilateral', 'Private Donors', "
    "'Bilateral Donors')), 0) AS DECIMAL(24,2)) AS classified "
    "FROM cube WHERE donoragg = 1 GROUP BY recipient_display_short, year) WHERE n > 0"
)
UNALLOCATED_SHARE_SQL = with_cube(
    "SELECT year, world_total, country_total, CAST(world_total - country_total AS DECIMAL(24,2)) AS unallocated FROM ("
    "SELECT year, count(*) FILTER (WHERE recipient_display_short = 'World') AS n, "
    "CAST(coalesce(sum(commit) FILTER (WHERE recipient_display_short = 'World'), 0) AS DECIMAL(24,2)) AS world_total, "
    "CAST(coalesce(sum(commit) FILTER (WHERE recipientagg = 0), 0) AS DECIMAL(24,2)) AS country_total "
    "FROM cube WHERE donor_display_short = 'World' GROUP BY year) WHERE n > 0"
)
DONOR_COUNT_BY_RECIPIENT_SQL = with_cube(
    "SELECT recipient_display_short, year, count(DISTINCT donor_display_short) AS donors FROM cube "
    "WHERE donoragg = 0 GROUP BY recipient_display_short, year"
)
UNMAPPED_RECIPIENTS_SQL = with_cube(
    f"SELECT recipient_display_short, {_sum('commit')} AS commit FROM cube WHERE recipientagg = 0 "
    "AND donor_display_short = 'World' AND recipient_isocc IS NULL GROUP BY recipient_display_short"
)
YEAR_BOUNDS_SQL = with_cube("SELECT CAST(min(year) AS INTEGER) AS min_year, CAST(max(year) AS INTEGER) AS max_year FROM cube")
CUBE_BUILD_REPORT_SQL = with_cube(
    f"SELECT recipientagg, donoragg, year, count(*) AS rows, {_sum('commit')} AS commit, {_sum('disb')} AS disb "
    "FROM cube GROUP BY recipientagg, donoragg, year"
)
NEW_AND_LAPSED_DONORS_SQL = with_cube(
    ", active AS (SELECT DISTINCT recipient_display_short AS r, donor_display_short AS d, year AS y FROM cube "
    "WHERE recipientagg = 0 AND donoragg = 0 AND donor_display_short IS NOT NULL), "
    "bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM cube) "
    "SELECT a.r AS recipient_display_short, CAST(a.y AS INTEGER) AS year, a.d AS donor_display_short, 'new' AS status "
    "FROM active a, bounds WHERE a.y BETWEEN bounds.lo + 1 AND bounds.hi AND NOT EXISTS "
    "(SELECT 1 FROM active b WHERE b.r = a.r AND b.d = a.d AND b.y = a.y - 1) "
    "UNION ALL SELECT a.r, CAST(a.y + 1 AS INTEGER), a.d, 'lapsed' FROM active a, bounds "
    "WHERE a.y + 1 BETWEEN bounds.lo + 1 AND bounds.hi AND NOT EXISTS "
    "(SELECT 1 FROM active b WHERE b.r = a.r AND b.d = a.d AND b.y = a.y + 1)"
)
EXCLUDED_RECIPIENT_TOTALS_SQL = with_cube(
    f"SELECT recipient_display_short, year, {_sum('commit')} AS commit, {_sum('disb')} AS disb FROM enriched "
    f"WHERE year > {rules.YEAR_FLOOR} AND (recipient_display_short IS NULL OR recipient_display_short IN ({_EXCLUDED})) "
    "GROUP BY recipient_display_short, year"
)
EU_GROUP_MEMBERS_BY_YEAR_SQL = with_cube(
    f"SELECT year, donor_display_short, {_sum('commit')} AS commit FROM enriched "
    f"WHERE year > {rules.YEAR_FLOOR} AND donor_eu = 1 GROUP BY year, donor_display_short"
)
DONOR_CLASSES_BY_YEAR_SQL = with_cube(
    "SELECT donor_display_short, year, donor_multilat, donor_private, donor_eu, donor_bilat, "
    f"{_sum('commit')} AS commit FROM enriched "
    "GROUP BY donor_display_short, year, donor_multilat, donor_private, donor_eu, donor_bilat"
)
RECIPIENT_YEAR_ATTRIBUTES_SQL = with_cube(
    "SELECT recipient_display_short, year, recipient_iso, recipient_region_display_complete_abb AS region, "
    f"CASE recipient_region_display_complete_abb {' '.join(f'WHEN {_quote(k)} THEN {_quote(v)}' for k, v in rules.REGION_DISPLAY_NAMES.items() if k != rules.WORLD)} "
    "ELSE recipient_region_display_complete_abb END AS region_name, count(*) AS rows FROM enriched "
    "GROUP BY recipient_display_short, year, recipient_iso, recipient_region_display_complete_abb"
)
MIXED_CLASS_DONORS_SQL = with_cube(
    "SELECT donor_display_short, CAST(count(*) AS INTEGER) AS pairs, CAST(sum(n) AS BIGINT) AS rows FROM ("
    "SELECT donor_display_short, multilat, private, count(*) AS n FROM flows "
    "GROUP BY donor_display_short, multilat, private) GROUP BY donor_display_short HAVING count(*) > 1"
)
SECTOR_BANDS_SQL = (
    f"SELECT sector_code, {_TOPSEC.replace('sectorcode', 'sector_code')} AS topsec, count(*) AS rows "
    "FROM aid_transactions GROUP BY sector_code"
)
STANDARDIZE_NAMES_SQL = (
    "WITH aliases_d AS (SELECT DISTINCT cname_merge, country_display_short FROM name_aliases), "
    "names AS (SELECT 'recipient' AS role, recipient_name AS raw_name, count(*) AS rows FROM aid_transactions "
    "GROUP BY recipient_name UNION ALL SELECT 'donor', donor_name, count(*) FROM aid_transactions GROUP BY donor_name) "
    "SELECT DISTINCT n.role, n.raw_name, coalesce(a.country_display_short, n.raw_name) AS standard_name, n.rows "
    "FROM names n LEFT JOIN aliases_d a ON n.raw_name IS NOT DISTINCT FROM a.cname_merge"
)
UNMATCHED_NAMES_SQL = (
    "WITH names AS (SELECT 'recipient' AS role, recipient_name AS raw_name, count(*) AS rows, "
    f"{_sum(_money('usd_commitment_defl'))} AS commit FROM aid_transactions GROUP BY recipient_name "
    f"UNION ALL SELECT 'donor', donor_name, count(*), {_sum(_money('usd_commitment_defl'))} FROM aid_transactions "
    "GROUP BY donor_name) SELECT * FROM names WHERE raw_name IS NOT NULL "
    "AND raw_name NOT IN (SELECT cname_merge FROM name_aliases WHERE cname_merge IS NOT NULL)"
)
REDELIVERED_RECORDS_SQL = (
    "SELECT record_id, count(*) AS rows, count(DISTINCT reported_at) AS versions, "
    "count(*) - count(DISTINCT reported_at) AS copies, min(reported_at) AS first_reported, "
    "max(reported_at) AS last_reported FROM aid_transactions GROUP BY record_id HAVING count(*) > 1"
)
REPORTING_LAG_PROFILE_SQL = (
    "SELECT year, CAST(year(timezone('UTC', reported_at)) - year AS INTEGER) AS lag, count(*) AS rows, "
    f"{_sum(_money('usd_commitment_defl'))} AS commit FROM aid_transactions WHERE year IS NOT NULL GROUP BY 1, 2"
)
VINTAGE_TRENDS_SQL = (
    "WITH v AS (SELECT DISTINCT record_id, reported_at, year, "
    f"{_money('usd_commitment_defl')} AS amount FROM aid_transactions), "
    "vintages AS (SELECT range AS vintage FROM range(2000, 2026)), "
    "cur AS (SELECT vintage, v.* FROM vintages JOIN v ON v.reported_at < make_timestamptz(vintage + 1, 1, 1, 0, 0, 0, 'UTC') "
    "QUALIFY row_number() OVER (PARTITION BY vintage, record_id ORDER BY reported_at DESC) = 1) "
    f"SELECT CAST(vintage AS INTEGER) AS vintage, year, count(*) AS records, {_sum('amount')} AS totalaid FROM cur "
    "WHERE year BETWEEN 2000 AND vintage GROUP BY vintage, year"
)
UPSERT_TRANSACTIONS_SQL = (
    "SELECT * FROM aid_transactions QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY reported_at DESC) = 1"
)
VALIDATE_DIMENSIONS_SQL = with_cube(
    "SELECT 'name_aliases' AS table_name, cname_merge AS name, CAST(NULL AS INTEGER) AS year, count(*) AS n "
    "FROM aliases_d GROUP BY cname_merge HAVING count(*) > 1 "
    "UNION ALL SELECT 'country_years', country_display_short, year, count(*) FROM country_years "
    "GROUP BY country_display_short, year HAVING count(*) > 1 "
    "UNION ALL SELECT 'map_shapes', country_display_short, NULL, count(*) FROM crosswalk "
    "WHERE country_display_short IS NOT NULL GROUP BY country_display_short HAVING count(*) > 1"
)
DISTINCT_SELECTIONS_SQL = (
    "WITH r AS (SELECT * FROM view_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1) "
    "SELECT funder, list_sort(list_distinct(recipients)) AS recipients, year_from, year_to, "
    "list_sort(list_distinct(flows)) AS flows, list_sort(list_distinct(top_sectors)) AS top_sectors, "
    "list_sort(list_distinct(sectors)) AS sectors, count(*) AS requests, min(requested_at) AS first_requested_at "
    "FROM r GROUP BY ALL"
)


def _list_match(lst: str, col: str) -> str:
    return f"(list_contains({lst}, 'All') OR list_contains({lst}, {col}))"


REQUEST_YEARLY_TRENDS_SQL = with_cube(
    ", r AS (SELECT * FROM view_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1) "
    f"SELECT request_id, year, totalaid, {_label('totalaid')} AS amtlbl FROM ("
    f"SELECT r.request_id, c.year, {_sum('c.commit')} AS totalaid FROM r JOIN cube c "
    "ON c.donor_display_short = r.funder AND c.year BETWEEN r.year_from AND r.year_to "
    "AND list_contains(r.recipients, c.recipient_display_short) "
    f"AND {_list_match('r.flows', 'c.flow')} AND {_list_match('r.top_sectors', 'c.topsec')} "
    f"AND {_list_match('r.sectors', 'c.sectorname')} GROUP BY r.request_id, c.year)"
)

_DEFAULT_MAP = (
    f", totals AS (SELECT recipient_isocc, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipientagg = 0 AND donor_display_short = 'World' GROUP BY recipient_isocc), "
    "shapes AS (SELECT s.iso_a2, s.name_long, t.totalaid FROM map_shapes s "
    "LEFT JOIN totals t ON s.iso_a2 IS NOT DISTINCT FROM t.recipient_isocc), "
    "brk AS (SELECT list_transform(quantile_cont(CAST(totalaid AS DOUBLE), [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), "
    "lambda x: round(x, 3)) AS b FROM shapes WHERE totalaid IS NOT NULL) "
)
_PALETTE = "[" + ", ".join(_quote(c) for c in rules.MAP_COLORS) + "]"
DEFAULT_COUNTRY_MAP_SQL = with_cube(
    _DEFAULT_MAP
    + f"SELECT iso_a2, name_long, totalaid, {_label('totalaid')} AS amtlbl, bin, "
    f"coalesce({_PALETTE}[bin], {_quote(rules.NO_DATA_COLOR)}) AS color FROM ("
    "SELECT s.*, CASE WHEN s.totalaid IS NOT NULL THEN CAST(1 + "
    "CAST(s.totalaid >= CAST(b[2] AS DECIMAL(27,3)) AS INTEGER) + CAST(s.totalaid >= CAST(b[3] AS DECIMAL(27,3)) AS INTEGER) + "
    "CAST(s.totalaid >= CAST(b[4] AS DECIMAL(27,3)) AS INTEGER) + CAST(s.totalaid >= CAST(b[5] AS DECIMAL(27,3)) AS INTEGER)"
    " AS INTEGER) END AS bin FROM shapes s LEFT JOIN brk ON true)"
)
DEFAULT_MAP_BREAKS_SQL = with_cube(
    _DEFAULT_MAP
    + "SELECT CAST(pos - 1 AS INTEGER) AS pos, (pos - 1) / 5.0 AS p, b[pos] AS brk "
    "FROM brk, range(1, 7) t(pos) WHERE b IS NOT NULL"
)


def _keyed_map(keys_sql: str, totals_sql: str) -> str:
    """Per-key map over every shape: totals, labels and quantile classes, keyed by `k`."""
    return with_cube(
        f", keys AS ({keys_sql}), totals AS ({totals_sql}), "
        "shapes AS (SELECT k.k, s.iso_a2, s.name_long, t.totalaid FROM keys k CROSS JOIN map_shapes s "
        "LEFT JOIN totals t ON t.k = k.k AND s.iso_a2 IS NOT DISTINCT FROM t.recipient_isocc), "
        "brk AS (SELECT k, list_transform(quantile_cont(CAST(totalaid AS DOUBLE), [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), "
        "lambda x: round(x, 3)) AS b FROM shapes WHERE totalaid IS NOT NULL GROUP BY k) "
        f"SELECT k, iso_a2, name_long, totalaid, {_label('totalaid')} AS amtlbl, bin, "
        f"coalesce({_PALETTE}[bin], {_quote(rules.NO_DATA_COLOR)}) AS color FROM ("
        "SELECT s.*, CASE WHEN s.totalaid IS NOT NULL THEN CAST(1 + "
        "CAST(s.totalaid >= CAST(b[2] AS DECIMAL(27,3)) AS INTEGER) + CAST(s.totalaid >= CAST(b[3] AS DECIMAL(27,3)) AS INTEGER) + "
        "CAST(s.totalaid >= CAST(b[4] AS DECIMAL(27,3)) AS INTEGER) + CAST(s.totalaid >= CAST(b[5] AS DECIMAL(27,3)) AS INTEGER)"
        " AS INTEGER) END AS bin FROM shapes s LEFT JOIN brk ON brk.k = s.k)"
    )


def _plain(e: str) -> str:
    s = f"CAST({e} AS VARCHAR)"
    return f"(CASE WHEN contains({s}, '.') THEN rtrim(rtrim({s}, '0'), '.') ELSE {s} END)"


def _keyed_legend(keys_sql: str, totals_sql: str) -> str:
    """Per-key legend: five classes with bounds, a range label and a colour."""
    lo, hi = "b[bin]", "b[bin + 1]"
    return with_cube(
        f", keys AS ({keys_sql}), totals AS ({totals_sql}), "
        "shapes AS (SELECT k.k, s.iso_a2, s.name_long, t.totalaid FROM keys k CROSS JOIN map_shapes s "
        "LEFT JOIN totals t ON t.k = k.k AND s.iso_a2 IS NOT DISTINCT FROM t.recipient_isocc), "
        "brk AS (SELECT k, list_transform(quantile_cont(CAST(totalaid AS DOUBLE), [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), "
        "lambda x: round(x, 3)) AS b FROM shapes WHERE totalaid IS NOT NULL GROUP BY k) "
        f"SELECT k, CAST(bin AS INTEGER) AS bin, {lo} AS lo, {hi} AS hi, "
        f"{_plain(f'round_even(CAST({lo} AS DECIMAL(27,3)), 2)')} || ' - ' || "
        f"{_plain(f'round_even(CAST({hi} AS DECIMAL(27,3)), 2)')} AS label, {_PALETTE}[bin] AS color "
        "FROM brk, range(1, 6) t(bin)"
    )


_REQUESTS = "SELECT * FROM view_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1"
REQUEST_COUNTRY_MAPS_SQL = _keyed_map(
    f"SELECT request_id AS k, * FROM ({_REQUESTS})",
    f"SELECT r.request_id AS k, c.recipient_isocc, {_sum('c.commit')} AS totalaid FROM ({_REQUESTS}) r JOIN cube c "
    "ON c.recipientagg = 0 AND c.donor_display_short = r.funder AND c.year BETWEEN r.year_from AND r.year_to "
    f"AND {_list_match('r.flows', 'c.flow')} AND {_list_match('r.top_sectors', 'c.topsec')} "
    f"AND {_list_match('r.sectors', 'c.sectorname')} GROUP BY r.request_id, c.recipient_isocc",
).replace("SELECT k, iso_a2", "SELECT k AS request_id, iso_a2")
ALL_FUNDER_MAPS_SQL = _keyed_map(
    "SELECT DISTINCT donor_display_short AS k FROM cube WHERE donor_display_short IS NOT NULL",
    f"SELECT donor_display_short AS k, recipient_isocc, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipientagg = 0 AND donor_display_short IS NOT NULL GROUP BY donor_display_short, recipient_isocc",
).replace("SELECT k, iso_a2", "SELECT k AS funder, iso_a2")


AGGREGATE_FLOWS_SQL = with_cube(
    "SELECT year, recipient, donor, multilat, private, flow, sectorcode, sectorname, "
    f"{_sum('amtcommit')} AS commit, {_sum('amtdisb')} AS disb FROM classified "
    "GROUP BY year, recipient, donor, multilat, private, flow, sectorcode, sectorname"
)
TOTAL_BY_COUNTRY_SQL = with_cube(
    f"SELECT recipient_isocc, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipientagg = 0 AND donor_display_short = 'World' GROUP BY recipient_isocc"
)

TOTAL_BY_YEAR_SQL = with_cube(
    f"SELECT year, {_sum('commit')} AS totalaid FROM cube "
    "WHERE donor_display_short = 'World' AND recipient_display_short = 'World' GROUP BY year"
)
SCAN_ALIASES_SQL = "SELECT cname_merge, country_display_short FROM name_aliases"
ROLLUP_RECIPIENTS_SQL = with_cube("SELECT * FROM cube WHERE recipientagg = 1 AND donoragg = 0")
ROLLUP_DONORS_SQL = with_cube("SELECT * FROM cube WHERE donoragg = 1")

_PINS = " ".join(f"WHEN {_quote(k)} THEN {v}" for k, v in rules.PINNED_DONOR_RANKS.items())
_DONOR_ORDER = (
    ", labels AS (SELECT DISTINCT donor_display_short AS d FROM cube), "
    "triples AS (SELECT DISTINCT donor_display_short AS d, multilat AS m, private AS p FROM flows), "
    f"flagged AS (SELECT l.d, CASE WHEN l.d = {_quote(rules.EU_GROUP)} THEN 0 WHEN l.d IS NOT NULL THEN t.m END AS m, "
    f"CASE WHEN l.d = {_quote(rules.EU_GROUP)} THEN 0 WHEN l.d IS NOT NULL THEN t.p END AS p "
    "FROM labels l LEFT JOIN triples t ON l.d IS NOT DISTINCT FROM t.d), "
    "firsts AS (SELECT * FROM flagged QUALIFY row_number() OVER "
    "(PARTITION BY d ORDER BY p ASC NULLS LAST, m ASC NULLS LAST) = 1), "
    "donor_order AS (SELECT d AS donor_display_short, m AS donor_multilat, p AS donor_private, "
    f"CAST(CASE d {_PINS} ELSE CASE WHEN d IS NOT NULL THEN row_number() OVER (ORDER BY p ASC NULLS LAST, m ASC NULLS LAST, d ASC NULLS LAST) END END "
    "AS INTEGER) AS rank FROM firsts) "
)
DONOR_ORDER_SQL = with_cube(_DONOR_ORDER + "SELECT * FROM donor_order")
CUBE_BY_DONOR_RANK_SQL = with_cube(
    _DONOR_ORDER + "SELECT c.*, o.rank AS donor_rank FROM cube c "
    "LEFT JOIN donor_order o ON c.donor_display_short IS NOT DISTINCT FROM o.donor_display_short"
)

_REQUEST_TOTALS = (
    f"SELECT r.request_id AS k, c.recipient_isocc, {_sum('c.commit')} AS totalaid FROM ({_REQUESTS}) r JOIN cube c "
    "ON c.recipientagg = 0 AND c.donor_display_short = r.funder AND c.year BETWEEN r.year_from AND r.year_to "
    f"AND {_list_match('r.flows', 'c.flow')} AND {_list_match('r.top_sectors', 'c.topsec')} "
    f"AND {_list_match('r.sectors', 'c.sectorname')} GROUP BY r.request_id, c.recipient_isocc"
)
REQUEST_MAP_LEGENDS_SQL = _keyed_legend(
    f"SELECT request_id AS k FROM ({_REQUESTS})", _REQUEST_TOTALS
).replace("SELECT k, CAST(bin", "SELECT k AS request_id, CAST(bin")
ALL_FUNDER_LEGENDS_SQL = _keyed_legend(
    "SELECT DISTINCT donor_display_short AS k FROM cube WHERE donor_display_short IS NOT NULL",
    f"SELECT donor_display_short AS k, recipient_isocc, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipientagg = 0 AND donor_display_short IS NOT NULL GROUP BY donor_display_short, recipient_isocc",
).replace("SELECT k, CAST(bin", "SELECT k AS funder, CAST(bin")
DEFAULT_MAP_LEGEND_SQL = _keyed_legend(
    "SELECT 1 AS k",
    f"SELECT 1 AS k, recipient_isocc, {_sum('commit')} AS totalaid FROM cube "
    "WHERE recipientagg = 0 AND donor_display_short = 'World' GROUP BY recipient_isocc",
).replace("SELECT k, CAST(bin", "SELECT CAST(bin")

_CURRENT = "SELECT * FROM {} QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY reported_at DESC) = 1"


def _usual_value(attribute: str) -> str:
    """One value of an attribute per country and year: that of most years of the country, then the smallest."""
    return (
        f"{attribute}s AS (SELECT n, year, v FROM (SELECT *, count(*) OVER (PARTITION BY n, v) AS often FROM "
        f"(SELECT DISTINCT country_display_short AS n, year, {attribute} AS v FROM main.country_years "
        f"WHERE {attribute} IS NOT NULL AND CAST({attribute} AS VARCHAR) <> '')) "
        "QUALIFY row_number() OVER (PARTITION BY n, year ORDER BY often DESC, v) = 1)"
    )


_ATTRIBUTES = ("eu", "iso_code", "region_display_complete_abb")
_NEAREST = ", ".join(
    f"(SELECT v FROM {a}s x WHERE x.n = g.n ORDER BY x.year > g.year, abs(x.year - g.year) LIMIT 1) AS {a}" for a in _ATTRIBUTES
)
_FROM_ELSEWHERE = " OR ".join(
    f"({a} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {a}s x WHERE x.n = f.n AND x.year = f.year))" for a in _ATTRIBUTES
)
_COMPLETE_YEARS = (
    f"{', '.join(map(_usual_value, _ATTRIBUTES))}, "
    "bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM "
    "(SELECT year FROM main.aid_transactions UNION ALL SELECT year FROM main.country_years)), "
    "grid AS (SELECT n, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM "
    "(SELECT DISTINCT country_display_short AS n FROM main.country_years), bounds), "
    f"nearest AS (SELECT n, year, {_NEAREST} FROM grid g)"
)
COMPLETE_COUNTRY_YEARS_SQL = (
    f"WITH {_COMPLETE_YEARS} SELECT n AS country_display_short, year, {', '.join(_ATTRIBUTES)}, {_FROM_ELSEWHERE} AS filled FROM nearest f"
)

# The cube definition over tables in which every record and every lookup key occurs once.
_SINGLE_ROWS = (
    f"WITH {_COMPLETE_YEARS}, "
    f"aid_transactions AS ({_CURRENT.format('main.aid_transactions')}), "
    "name_aliases AS (SELECT cname_merge, CASE WHEN bool_or(country_display_short = cname_merge) THEN cname_merge "
    "ELSE min(country_display_short) END AS country_display_short FROM main.name_aliases "
    "WHERE country_display_short IS NOT NULL GROUP BY cname_merge), "
    f"country_years AS (SELECT n AS country_display_short, year, {', '.join(_ATTRIBUTES)} FROM nearest), "
    "map_shapes AS (SELECT s.iso_a2, s.name_long FROM main.map_shapes s JOIN name_aliases a ON s.name_long = a.cname_merge "
    "WHERE s.iso_a2 IS NOT NULL QUALIFY row_number() OVER (PARTITION BY a.country_display_short ORDER BY s.iso_a2, s.name_long) = 1), "
)
_CUBE_KEYS = (
    "recipient_display_short, recipient_isocc, donor_display_short, year, flow, topsec, sectorname, recipientagg, donoragg"
)
BUILD_RECONCILED_CUBE_SQL = with_cube(
    f"SELECT {_CUBE_KEYS}, {_sum('commit')} AS commit, {_sum('disb')} AS disb FROM cube GROUP BY {_CUBE_KEYS} "
    "HAVING sum(commit) <> 0 OR sum(disb) <> 0"
).replace("WITH ", _SINGLE_ROWS, 1)

_REGIONAL = _in_list(rules.REGIONAL_RECIPIENT_REGIONS)
SPREAD_REGIONAL_MONEY_SQL = (
    f"WITH {CUBE_STAGES_SQL}, "
    "flows_by_kind AS (SELECT recipient_display_short AS name, year, nullif(recipient_region_display_complete_abb, '') AS region, "
    f"CASE WHEN recipient_display_short IN ({_REGIONAL}) THEN 'regional' "
    f"WHEN recipient_display_short IS NULL OR recipient_display_short IN ({_EXCLUDED}) THEN 'unspecified' ELSE 'country' END AS kind, "
    f"{_sum('commit')} AS own FROM enriched WHERE year > 1999 GROUP BY ALL), "
    "regional AS (SELECT year, region, sum(own) AS given FROM flows_by_kind WHERE kind = 'regional' GROUP BY ALL), "
    "unspecified AS (SELECT year, sum(own) AS given FROM flows_by_kind WHERE kind = 'unspecified' GROUP BY ALL), "
    "taking AS (SELECT year, region, sum(own) AS own FROM flows_by_kind WHERE kind = 'country' AND own > 0 GROUP BY ALL), "
    "shares AS (SELECT f.*, "
    "CASE WHEN f.own > 0 THEN CAST(f.own AS DOUBLE) * (SELECT given FROM regional r WHERE r.year = f.year AND r.region = f.region) "
    "/ (SELECT own FROM taking t WHERE t.year = f.year AND t.region = f.region) END AS r, "
    "CASE WHEN f.own > 0 THEN CAST(f.own AS DOUBLE) * (SELECT given FROM unspecified u WHERE u.year = f.year) "
    "/ (SELECT sum(own) FROM taking t WHERE t.year = f.year) END AS u FROM flows_by_kind f WHERE kind = 'country') "
    "SELECT name AS recipient_display_short, year, region, own, coalesce(r, 0) AS from_region, coalesce(u, 0) AS from_unspecified, "
    "CAST(own AS DOUBLE) + coalesce(r, 0) + coalesce(u, 0) AS total FROM shares"
).replace("WITH ", _SINGLE_ROWS, 1)

AGENCY_TOTALS_SQL = (
    f"WITH records AS ({_CURRENT.format('aid_transactions')}), "
    "names AS (SELECT DISTINCT cname_merge, coalesce(country_display_short, cname_merge) AS name FROM name_aliases) "
    "SELECT coalesce(name, donor_name) AS donor_display_short, agency_name, year, count(*) AS records, "
    f"{_sum(_money('usd_commitment_defl'))} AS commit, {_sum(_money('usd_disbursement_defl'))} AS disb "
    "FROM records LEFT JOIN names ON donor_name = cname_merge WHERE year > 1999 GROUP BY ALL"
)
PROJECT_WORD_TRENDS_SQL = (
    f"WITH records AS ({_CURRENT.format('aid_transactions')}), "
    "words AS (SELECT year, usd_commitment_defl, unnest(list_distinct(list_transform(regexp_extract_all("
    "coalesce(project_title, '') || ' ' || coalesce(short_description, ''), '[\\p{L}\\p{M}]+'), lambda w: lower(w)))) AS word "
    "FROM records WHERE year > 1999) "
    f"SELECT word, year, count(*) AS records, {_sum(_money('usd_commitment_defl'))} AS commit FROM words GROUP BY word, year"
)
REQUEST_REGION_MAPS_SQL = (
    f"WITH maps AS (SELECT m.*, s.continent FROM ({REQUEST_COUNTRY_MAPS_SQL}) m JOIN map_shapes s USING (name_long)), "
    "brk AS (SELECT request_id, continent, list_transform(quantile_cont(CAST(totalaid AS DOUBLE), [0.2, 0.4, 0.6, 0.8]), "
    "lambda x: CAST(round(x, 3) AS DECIMAL(27,3))) AS b FROM maps WHERE totalaid IS NOT NULL GROUP BY request_id, continent) "
    f"SELECT request_id, continent, iso_a2, name_long, totalaid, amtlbl, bin, coalesce({_PALETTE}[bin], {_quote(rules.NO_DATA_COLOR)}) AS color "
    "FROM (SELECT m.* EXCLUDE (bin, color), CASE WHEN totalaid IS NOT NULL "
    "THEN CAST(1 + len(list_filter(b, lambda x: x <= totalaid)) AS INTEGER) END AS bin "
    "FROM maps m LEFT JOIN brk ON brk.request_id = m.request_id AND brk.continent IS NOT DISTINCT FROM m.continent)"
)


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "complete_country_years": COMPLETE_COUNTRY_YEARS_SQL,
        "build_reconciled_cube": BUILD_RECONCILED_CUBE_SQL,
        "spread_regional_money": SPREAD_REGIONAL_MONEY_SQL,
        "agency_totals_by_donor": AGENCY_TOTALS_SQL,
        "project_word_trends": PROJECT_WORD_TRENDS_SQL,
        "cube_for_selection_shapes": REQUEST_REGION_MAPS_SQL,
        "classify_transactions": CLASSIFY_TRANSACTIONS_SQL,
        "clean_flows": CLEAN_FLOWS_SQL,
        "enrich_flows": ENRICH_FLOWS_SQL,
        "build_cube": BUILD_CUBE_SQL,
        "refresh_cube_years": BUILD_CUBE_SQL,
        "streaming_cube_refresh": BUILD_CUBE_SQL,
        "geo_crosswalk": GEO_CROSSWALK_SQL,
        "default_yearly_trend": DEFAULT_YEARLY_TREND_SQL,
        "streaming_yearly_trend": DEFAULT_YEARLY_TREND_SQL,
        "all_funder_trends": ALL_FUNDER_TRENDS_SQL,
        "cumulative_commitments": CUMULATIVE_COMMITMENTS_SQL,
        "year_over_year_change": YEAR_OVER_YEAR_CHANGE_SQL,
        "all_recipient_trends": ALL_RECIPIENT_TRENDS_SQL,
        "funder_sector_trends": FUNDER_SECTOR_TRENDS_SQL,
        "funder_flow_trends": FUNDER_FLOW_TRENDS_SQL,
        "recipient_sector_trends": RECIPIENT_SECTOR_TRENDS_SQL,
        "commitment_vs_disbursement": COMMITMENT_VS_DISBURSEMENT_SQL,
        "funder_total_labels": FUNDER_TOTAL_LABELS_SQL,
        "funder_recipient_year_totals": FUNDER_RECIPIENT_YEAR_TOTALS_SQL,
        "top_recipients_by_funder": TOP_RECIPIENTS_BY_FUNDER_SQL,
        "top_funders_by_recipient": TOP_FUNDERS_BY_RECIPIENT_SQL,
        "funder_rank_by_year": FUNDER_RANK_BY_YEAR_SQL,
        "group_reconciliation": GROUP_RECONCILIATION_SQL,
        "unallocated_share": UNALLOCATED_SHARE_SQL,
        "donor_count_by_recipient": DONOR_COUNT_BY_RECIPIENT_SQL,
        "unmapped_recipients": UNMAPPED_RECIPIENTS_SQL,
        "year_bounds": YEAR_BOUNDS_SQL,
        "cube_build_report": CUBE_BUILD_REPORT_SQL,
        "new_and_lapsed_donors": NEW_AND_LAPSED_DONORS_SQL,
        "excluded_recipient_totals": EXCLUDED_RECIPIENT_TOTALS_SQL,
        "eu_group_members_by_year": EU_GROUP_MEMBERS_BY_YEAR_SQL,
        "donor_classes_by_year": DONOR_CLASSES_BY_YEAR_SQL,
        "recipient_year_attributes": RECIPIENT_YEAR_ATTRIBUTES_SQL,
        "mixed_class_donors": MIXED_CLASS_DONORS_SQL,
        "sector_bands": SECTOR_BANDS_SQL,
        "standardize_names": STANDARDIZE_NAMES_SQL,
        "unmatched_names": UNMATCHED_NAMES_SQL,
        "redelivered_records": REDELIVERED_RECORDS_SQL,
        "reporting_lag_profile": REPORTING_LAG_PROFILE_SQL,
        "vintage_trends": VINTAGE_TRENDS_SQL,
        "upsert_transactions": UPSERT_TRANSACTIONS_SQL,
        "validate_dimensions": VALIDATE_DIMENSIONS_SQL,
        "distinct_selections": DISTINCT_SELECTIONS_SQL,
        "request_yearly_trends": REQUEST_YEARLY_TRENDS_SQL,
        "streaming_request_answers": REQUEST_YEARLY_TRENDS_SQL,
        "default_country_map": DEFAULT_COUNTRY_MAP_SQL,
        "default_map_breaks": DEFAULT_MAP_BREAKS_SQL,
        "request_country_maps": REQUEST_COUNTRY_MAPS_SQL,
        "all_funder_maps": ALL_FUNDER_MAPS_SQL,
        "aggregate_flows": AGGREGATE_FLOWS_SQL,
        "total_by_country": TOTAL_BY_COUNTRY_SQL,
        "total_by_year": TOTAL_BY_YEAR_SQL,
        "scan_aliases": SCAN_ALIASES_SQL,
        "rollup_recipients": ROLLUP_RECIPIENTS_SQL,
        "rollup_donors": ROLLUP_DONORS_SQL,
        "scan_cube": BUILD_CUBE_SQL,
        "country_map": DEFAULT_COUNTRY_MAP_SQL,
        "quantile_breaks": DEFAULT_MAP_BREAKS_SQL,
        "yearly_trend": DEFAULT_YEARLY_TREND_SQL,
        "donor_order": DONOR_ORDER_SQL,
        "cube_by_donor_rank": CUBE_BY_DONOR_RANK_SQL,
        "sort_cube_by_donor": CUBE_BY_DONOR_RANK_SQL,
        "request_map_legends": REQUEST_MAP_LEGENDS_SQL,
        "all_funder_legends": ALL_FUNDER_LEGENDS_SQL,
        "default_map_legend": DEFAULT_MAP_LEGEND_SQL,
        "map_legend": DEFAULT_MAP_LEGEND_SQL,
    }
