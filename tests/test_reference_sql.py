"""Each query with a reference SQL text gives the same rows in Spark and in DuckDB (sf0.01 tables)."""

from __future__ import annotations

import pytest

from hydrotemp.plans import combined, gauge, inventory, landing, logger, network, portal, regional, rejections, sites
from tests.compare import assert_same_rows

CASES = {
    "gauge_inventory_summary": (inventory.gauge_inventory_summary_table, inventory.GAUGE_INVENTORY_SUMMARY_SQL),
    "compare_gauge_services": (inventory.compare_gauge_services_table, inventory.COMPARE_GAUGE_SERVICES_SQL),
    "gauge_uv_inventory_reduced": (inventory.gauge_uv_inventory_reduced_table, inventory.GAUGE_UV_INVENTORY_REDUCED_SQL),
    "largest_inventory_row_per_site": (inventory.largest_inventory_row_per_site_table, inventory.LARGEST_INVENTORY_ROW_SQL),
    "uv_count_estimate": (inventory.uv_count_estimate_table, inventory.UV_COUNT_ESTIMATE_SQL),
    "portal_inventory_clean": (landing.portal_inventory_clean_written, inventory.PORTAL_INVENTORY_CLEAN_SQL),
    "portal_inventory_summary": (inventory.portal_inventory_summary_table, inventory.PORTAL_INVENTORY_SUMMARY_SQL),
    "state_site_counts": (inventory.state_site_counts_table, inventory.STATE_SITE_COUNTS_SQL),
    "logger_fahrenheit_series": (logger.logger_fahrenheit_series_table, logger.LOGGER_FAHRENHEIT_SERIES_SQL),
    "ingest_logger_database": (landing.ingest_logger_database_table, logger.INGEST_LOGGER_DATABASE_SQL),
    "logger_daily_temperatures": (logger.logger_daily_temperatures_table, logger.LOGGER_DAILY_TEMPERATURES_SQL),
    "ingest_regional_archives": (landing.ingest_regional_archives_table, regional.INGEST_REGIONAL_ARCHIVES_SQL),
    "regional_unit_guess": (regional.regional_unit_guess_table, regional.REGIONAL_UNIT_GUESS_SQL),
    "regional_daily_temperatures": (regional.regional_daily_temperatures_table, regional.REGIONAL_DAILY_TEMPERATURES_SQL),
    "ingest_portal_results": (landing.ingest_portal_results_table, portal.INGEST_PORTAL_RESULTS_SQL),
    "portal_site_type_filter": (portal.portal_site_type_filter_table, portal.PORTAL_SITE_TYPE_FILTER_SQL),
    "portal_resolved_results": (landing.portal_resolved_results_written, portal.PORTAL_RESOLVED_RESULTS_SQL),
    "conflict_days": (portal.conflict_days_table, portal.CONFLICT_DAYS_SQL),
    "portal_daily_temperatures": (portal.portal_daily_temperatures_table, portal.PORTAL_DAILY_TEMPERATURES_SQL),
    "portal_daily_depths": (portal.portal_daily_depths_table, portal.PORTAL_DAILY_DEPTHS_SQL),
    "melt_gauge_daily": (gauge.melt_gauge_daily_table, gauge.MELT_GAUGE_DAILY_SQL),
    "gauge_daily_temperatures": (gauge.gauge_daily_temperatures_table, gauge.GAUGE_DAILY_TEMPERATURES_SQL),
    "site_catalog": (sites.site_catalog_table, sites.SITE_CATALOG_SQL),
    "project_sites_equal_area": (sites.project_sites_equal_area_table, sites.PROJECT_SITES_EQUAL_AREA_SQL),
    "combined_daily_temperatures": (landing.combined_daily_temperatures_written, combined.COMBINED_DAILY_TEMPERATURES_SQL),
    "daily_obs_by_year_source": (combined.daily_obs_by_year_source_table, combined.DAILY_OBS_BY_YEAR_SOURCE_SQL),
    "site_record_spans": (combined.site_record_spans_table, combined.SITE_RECORD_SPANS_SQL),
    "source_overlap_site_days": (combined.source_overlap_site_days_table, combined.SOURCE_OVERLAP_SITE_DAYS_SQL),
    "daily_product_summary": (combined.daily_product_summary_table, combined.DAILY_PRODUCT_SUMMARY_SQL),
    "cleaning_drop_report": (landing.cleaning_drop_report_table, landing.CLEANING_DROP_REPORT_SQL),
    "portal_results_by_pull_window": (inventory.portal_results_by_pull_window_table,
                                      inventory.PORTAL_RESULTS_BY_PULL_WINDOW_SQL),
    "portal_inventory_by_pull_window": (inventory.portal_inventory_by_pull_window_table,
                                        inventory.PORTAL_INVENTORY_BY_PULL_WINDOW_SQL),
    "rejected_observations": (rejections.rejected_observations_written, rejections.REJECTED_OBSERVATIONS_SQL),
    "reach_river_distances": (network.reach_river_distances_table, network.REACH_RIVER_DISTANCES_SQL),
    "gauge_sensor_coverage": (gauge.gauge_sensor_coverage_table, gauge.GAUGE_SENSOR_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf001, duck_sf001):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck_sf001.sql(sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    """The same comparison over the small tables full of nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql))
