"""Every deterministic job equals its DuckDB statement on the small tables with odd rows."""

import pytest

from curbside.plans import (
    addresses,
    addresses_sql,
    dimensions,
    dimensions_sql,
    geocoding,
    geocoding_sql,
    ingest,
    ingest_sql,
    linkage,
    linkage_sql,
    placement,
    placement_sql,
    profiling,
    profiling_sql,
    recipes,
    recipes_sql,
    streams,
    streams_sql,
)
from helpers import assert_same, data_dir, duckdb_rows

PAIRS = {
    "match_cascade": (linkage.match_cascade, linkage_sql.MATCH_CASCADE_SQL),
    "silver_addresses": (linkage.silver_addresses, linkage_sql.SILVER_ADDRESSES_SQL),
    "silver_tickets": (linkage.silver_tickets, linkage_sql.SILVER_TICKETS_SQL),
    "map_ready_tickets": (linkage.map_ready_tickets, linkage_sql.MAP_READY_TICKETS_SQL),
    "exact_match_fanout": (linkage.exact_match_fanout, linkage_sql.EXACT_MATCH_FANOUT_SQL),
    "nearby_candidates": (linkage.nearby_candidates, linkage_sql.NEARBY_CANDIDATES_SQL),
    "tier_counts": (linkage.tier_counts, linkage_sql.TIER_COUNTS_SQL),
    "officer_tier_share": (linkage.officer_tier_share, linkage_sql.OFFICER_TIER_SHARE_SQL),
    "officer_failed_streets": (linkage.officer_failed_streets, linkage_sql.OFFICER_FAILED_STREETS_SQL),
    "match_rate_by_borough": (linkage.match_rate_by_borough, linkage_sql.MATCH_RATE_BY_BOROUGH_SQL),
    "match_rate_by_precinct": (linkage.match_rate_by_precinct, linkage_sql.MATCH_RATE_BY_PRECINCT_SQL),
    "daily_located_tickets": (linkage.daily_located_tickets, linkage_sql.DAILY_LOCATED_TICKETS_SQL),
    "ticket_hotspots": (linkage.ticket_hotspots, linkage_sql.TICKET_HOTSPOTS_SQL),
    "map_density_grid": (linkage.map_density_grid, linkage_sql.MAP_DENSITY_GRID_SQL),
    "sample_matched_rows": (linkage.sample_matched_rows, linkage_sql.SAMPLE_MATCHED_ROWS_SQL),
    "ambiguous_address_keys": (linkage.ambiguous_address_keys, linkage_sql.AMBIGUOUS_ADDRESS_KEYS_SQL),
    "infer_unknown_borough": (linkage.infer_unknown_borough, linkage_sql.INFER_UNKNOWN_BOROUGH_SQL),
    "wider_gap_profile": (linkage.wider_gap_profile, linkage_sql.WIDER_GAP_PROFILE_SQL),
    "street_code_agreement": (linkage.street_code_agreement, linkage_sql.STREET_CODE_AGREEMENT_SQL),
    "normalize_street_names": (profiling.normalize_street_names, profiling_sql.NORMALIZE_STREET_NAMES_SQL),
    "normalize_house_numbers": (profiling.normalize_house_numbers, profiling_sql.NORMALIZE_HOUSE_NUMBERS_SQL),
    "county_profile_table": (profiling.county_profile_table, profiling_sql.COUNTY_PROFILE_TABLE_SQL),
    "bronze_borough_counts": (profiling.bronze_borough_counts, profiling_sql.BRONZE_BOROUGH_COUNTS_SQL),
    "value_domain_profile": (profiling.value_domain_profile, profiling_sql.VALUE_DOMAIN_PROFILE_SQL),
    "ticket_dedupe_summary": (profiling.ticket_dedupe_summary, profiling_sql.TICKET_DEDUPE_SUMMARY_SQL),
    "address_geometry_check": (profiling.address_geometry_check, profiling_sql.ADDRESS_GEOMETRY_CHECK_SQL),
    "match_rate_basic": (recipes.match_rate_basic, recipes_sql.MATCH_RATE_BASIC_SQL),
    "match_rate_compact": (recipes.match_rate_compact, recipes_sql.MATCH_RATE_COMPACT_SQL),
    "match_rate_stopword": (recipes.match_rate_stopword, recipes_sql.MATCH_RATE_STOPWORD_SQL),
    "match_rate_v6": (recipes.match_rate_v6, recipes_sql.MATCH_RATE_V6_SQL),
    "v6_failed_keys": (recipes.v6_failed_keys, recipes_sql.V6_FAILED_KEYS_SQL),
    "stopword_failures": (recipes.stopword_failures, recipes_sql.STOPWORD_FAILURES_SQL),
    "stopword_failed_streets": (recipes.stopword_failed_streets, recipes_sql.STOPWORD_FAILED_STREETS_SQL),
    "ingest_tickets_bronze": (ingest.ingest_tickets_bronze, ingest_sql.INGEST_TICKETS_BRONZE_SQL),
    "ingest_tickets_short": (ingest.ingest_tickets_short, ingest_sql.INGEST_TICKETS_SHORT_SQL),
    "quarantined_messages": (ingest.quarantined_messages, ingest_sql.QUARANTINED_MESSAGES_SQL),
    "duplicate_summons_report": (ingest.duplicate_summons_report, ingest_sql.DUPLICATE_SUMMONS_REPORT_SQL),
    "ingest_date_range": (ingest.ingest_date_range, ingest_sql.INGEST_DATE_RANGE_SQL),
    "late_arrivals": (ingest.late_arrivals, ingest_sql.LATE_ARRIVALS_SQL),
    "merge_messages_into_tickets": (ingest.merge_messages_into_tickets, ingest_sql.MERGE_MESSAGES_INTO_TICKETS_SQL),
    "gold_from_messages": (ingest.gold_from_messages, ingest_sql.GOLD_FROM_MESSAGES_SQL),
    "load_address_dimension": (dimensions.load_address_dimension, dimensions_sql.LOAD_ADDRESS_DIMENSION_SQL),
    "load_violation_codes": (dimensions.load_violation_codes, dimensions_sql.LOAD_VIOLATION_CODES_SQL),
    "current_address_table": (addresses.current_address_table, addresses_sql.CURRENT_ADDRESS_TABLE_SQL),
    "update_map_addresses": (addresses.update_map_addresses, addresses_sql.UPDATE_MAP_ADDRESSES_SQL),
    "suggest_street_aliases": (placement.suggest_street_aliases, placement_sql.SUGGEST_STREET_ALIASES_SQL),
    "best_ticket_locations": (placement.best_ticket_locations, placement_sql.BEST_TICKET_LOCATIONS_SQL),
    "place_corner_tickets": (placement.place_corner_tickets, placement_sql.PLACE_CORNER_TICKETS_SQL),
    "share_geocodes": (placement.share_geocodes, placement_sql.SHARE_GEOCODES_SQL),
    "check_ticket_fines": (dimensions.check_ticket_fines, dimensions_sql.CHECK_TICKET_FINES_SQL),
    "violation_code_summary": (dimensions.violation_code_summary, dimensions_sql.VIOLATION_CODE_SUMMARY_SQL),
    "unknown_violation_codes": (dimensions.unknown_violation_codes, dimensions_sql.UNKNOWN_VIOLATION_CODES_SQL),
    "geocode_cache_misses": (geocoding.geocode_cache_misses, geocoding_sql.GEOCODE_CACHE_MISSES_SQL),
    "enrich_with_cache": (geocoding.enrich_with_cache, geocoding_sql.ENRICH_WITH_CACHE_SQL),
    "geocode_cache_coverage": (geocoding.geocode_cache_coverage, geocoding_sql.GEOCODE_CACHE_COVERAGE_SQL),
    "geocode_query_strings": (geocoding.geocode_query_strings, geocoding_sql.GEOCODE_QUERY_STRINGS_SQL),
    "geocode_distinct_addresses": (geocoding.geocode_distinct_addresses, geocoding_sql.GEOCODE_DISTINCT_ADDRESSES_SQL),
    "geocode_message_addresses": (geocoding.geocode_message_addresses, geocoding_sql.GEOCODE_MESSAGE_ADDRESSES_SQL),
    "refresh_geocode_cache": (geocoding.refresh_geocode_cache, geocoding_sql.REFRESH_GEOCODE_CACHE_SQL),
    "placement_accuracy": (geocoding.placement_accuracy, geocoding_sql.PLACEMENT_ACCURACY_SQL),
    "publish_map_documents": (geocoding.publish_map_documents, geocoding_sql.PUBLISH_MAP_DOCUMENTS_SQL),
    "publish_map_uncached": (geocoding.publish_map_uncached, geocoding_sql.PUBLISH_MAP_UNCACHED_SQL),
    "archive_ticket_stream": (streams.archive_ticket_stream, streams_sql.ARCHIVE_TICKET_STREAM_SQL),
    "stream_ingest_dedup": (streams.stream_ingest_dedup, streams_sql.STREAM_INGEST_DEDUP_SQL),
    "stream_quarantine": (streams.stream_quarantine, streams_sql.STREAM_QUARANTINE_SQL),
    "stream_match_cascade": (streams.stream_match_cascade, streams_sql.STREAM_MATCH_CASCADE_SQL),
    "stream_tier_counts": (streams.stream_tier_counts, streams_sql.STREAM_TIER_COUNTS_SQL),
    "stream_current_gold": (streams.stream_current_gold, streams_sql.STREAM_CURRENT_GOLD_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_statement(spark, name):
    job, sql = PAIRS[name]
    root = data_dir("odd")
    assert_same(job(spark, root), sql, root)


def test_flagship_equals_statement_at_scale(spark):
    root = data_dir("sf0.01")
    assert_same(linkage.match_cascade(spark, root), linkage_sql.MATCH_CASCADE_SQL, root)


def test_workload_estimate_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact_sql = """
        SELECT boro, count(*) FROM (
            SELECT DISTINCT house_number, street_name, violation_county,
                   CASE WHEN upper(violation_county) IN ('K', 'BK', 'KINGS') THEN 'BROOKLYN'
                        WHEN upper(violation_county) IN ('NY', 'MN', 'NEW YORK') THEN 'MANHATTAN'
                        WHEN upper(violation_county) IN ('BX', 'BRONX') THEN 'BRONX'
                        WHEN upper(violation_county) IN ('Q', 'QN', 'QUEENS') THEN 'QUEENS'
                        WHEN upper(violation_county) IN ('R', 'ST') THEN 'STATEN ISLAND' ELSE 'UNKNOWN' END AS boro
            FROM parking_tickets x
            WHERE NOT EXISTS (SELECT 1 FROM geo_cache y WHERE x.house_number IS NOT DISTINCT FROM y.house_number
                AND x.street_name IS NOT DISTINCT FROM y.street_name
                AND x.violation_county IS NOT DISTINCT FROM y.violation_county))
        GROUP BY boro"""
    _, exact = duckdb_rows(exact_sql, root)
    approx = {r.boro_norm: r.approx_addresses for r in geocoding.approx_geocode_workload(spark, root).collect()}
    assert set(approx) == {b for b, _ in exact}
    for boro, n in exact:
        assert abs(approx[boro] - n) <= 0.05 * n, (boro, approx[boro], n)


def test_reports_read_only_the_columns_they_need(spark):
    root = data_dir("odd")
    df = linkage.tier_counts(spark, root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: struct<", 1)[1] for line in plan.splitlines()
               if "parking_tickets" in line and "ReadSchema" in line]
    assert schemas, plan
    widest = max(s.count(":") for s in schemas)
    assert widest <= 4, schemas  # the key columns only, never all 37
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan
