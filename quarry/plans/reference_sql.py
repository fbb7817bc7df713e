"""Reference SQL for the jobs whose result plain SQL can state, by query name."""

from __future__ import annotations

from quarry.plans import ads_sql, flights_sql, markets_sql, sessions_sql, taxi_sql, users_sql


def reference_sql() -> dict[str, str]:
    return {
        "ad_funnel": ads_sql.AD_FUNNEL_SQL,
        "ad_actions_long": ads_sql.AD_ACTIONS_LONG_SQL,
        "top_ads_by_clicks": ads_sql.TOP_ADS_BY_CLICKS_SQL,
        "ad_performance_parse": ads_sql.AD_PERFORMANCE_PARSE_SQL,
        "ad_performance_latest": ads_sql.AD_PERFORMANCE_LATEST_SQL,
        "trends_clean": ads_sql.TRENDS_CLEAN_SQL,
        "geo_coverage": ads_sql.GEO_COVERAGE_SQL,
        "ad_integrated": ads_sql.AD_INTEGRATED_SQL,
        "ad_preprocess_rerun": ads_sql.AD_INTEGRATED_SQL,
        "ad_integrated_long": ads_sql.AD_INTEGRATED_LONG_SQL,
        "regional_top_terms": ads_sql.REGIONAL_TOP_TERMS_SQL,
        "ad_correlations": ads_sql.AD_CORRELATIONS_SQL,
        "ctr_by_country": ads_sql.CTR_BY_COUNTRY_SQL,
        "ctr_by_ad": ads_sql.CTR_BY_AD_SQL,
        "score_missing_share": ads_sql.SCORE_MISSING_SHARE_SQL,
        "dashboard_top_terms": ads_sql.DASHBOARD_TOP_TERMS_SQL,
        "dashboard_ctr": ads_sql.DASHBOARD_CTR_SQL,
        "ad_events_dedup": ads_sql.AD_EVENTS_DEDUP_SQL,
        "ad_daily_actions": ads_sql.AD_DAILY_ACTIONS_SQL,
        "ad_events_late_rows": ads_sql.AD_EVENTS_LATE_ROWS_SQL,
        "ad_events_validate": ads_sql.AD_EVENTS_VALIDATE_SQL,
        "ad_country_mismatch_audit": ads_sql.AD_COUNTRY_MISMATCH_AUDIT_SQL,
        "ad_logs_load": ads_sql.AD_LOGS_LOAD_SQL,
        "trends_global_stats": ads_sql.TRENDS_GLOBAL_STATS_SQL,
        "trends_latest_refresh": ads_sql.TRENDS_LATEST_REFRESH_SQL,
        "geo_unmatched_criteria": ads_sql.GEO_UNMATCHED_CRITERIA_SQL,
        "ad_events_stream_funnel": ads_sql.AD_EVENTS_STREAM_FUNNEL_SQL,
        "ad_events_windowed_counts": ads_sql.AD_EVENTS_WINDOWED_COUNTS_SQL,
        "sessions_flat_load": sessions_sql.SESSIONS_FLAT_LOAD_SQL,
        "country_sessions_summary": sessions_sql.COUNTRY_SESSIONS_SUMMARY_SQL,
        "sessions_masked_metrics": sessions_sql.SESSIONS_MASKED_METRICS_SQL,
        "sessions_masked_ids": sessions_sql.SESSIONS_MASKED_IDS_SQL,
        "country_traffic": sessions_sql.COUNTRY_TRAFFIC_SQL,
        "visitor_session_stats": sessions_sql.VISITOR_SESSION_STATS_SQL,
        "sessions_dedup": sessions_sql.SESSIONS_DEDUP_SQL,
        "session_share_by_medium": sessions_sql.SESSION_SHARE_BY_MEDIUM_SQL,
        "session_pairwise_corr": sessions_sql.SESSION_PAIRWISE_CORR_SQL,
        "country_summary_refresh": sessions_sql.COUNTRY_SUMMARY_REFRESH_SQL,
        "sessions_stream_country_counts": sessions_sql.SESSIONS_STREAM_COUNTRY_COUNTS_SQL,
        "trip_null_audit": taxi_sql.TRIP_NULL_AUDIT_SQL,
        "fare_by_hour_dow": taxi_sql.FARE_BY_HOUR_DOW_SQL,
        "trips_per_zone_daily": taxi_sql.TRIPS_PER_ZONE_DAILY_SQL,
        "trips_stream_zone_hourly": taxi_sql.TRIPS_STREAM_ZONE_HOURLY_SQL,
        "activity_to_cells": users_sql.ACTIVITY_TO_CELLS_SQL,
        "cells_upsert": users_sql.CELLS_UPSERT_SQL,
        "cell_at_position": users_sql.CELL_AT_POSITION_SQL,
        "latest_cell_values": users_sql.LATEST_CELL_VALUES_SQL,
        "login_join": users_sql.LOGIN_JOIN_SQL,
        "login_leaderboard": users_sql.LOGIN_LEADERBOARD_SQL,
        "user_activity_summary": users_sql.USER_ACTIVITY_SUMMARY_SQL,
        "activity_stream_login_counts": users_sql.ACTIVITY_STREAM_LOGIN_COUNTS_SQL,
        "ingest_departures": flights_sql.INGEST_DEPARTURES_SQL,
        "ingest_arrivals": flights_sql.INGEST_ARRIVALS_SQL,
        "flight_ingest_resume": flights_sql.FLIGHT_INGEST_RESUME_SQL,
        "route_delays": flights_sql.ROUTE_DELAYS_SQL,
        "route_delays_carrier_matched": flights_sql.ROUTE_DELAYS_CARRIER_MATCHED_SQL,
        "flight_file_row_counts": flights_sql.FLIGHT_FILE_ROW_COUNTS_SQL,
        "flights_dedup": flights_sql.FLIGHTS_DEDUP_SQL,
        "route_delay_summary": flights_sql.ROUTE_DELAY_SUMMARY_SQL,
        "airport_delay_causes": flights_sql.AIRPORT_DELAY_CAUSES_SQL,
        "carrier_on_time_rate": flights_sql.CARRIER_ON_TIME_RATE_SQL,
        "route_on_time_by_hour": flights_sql.ROUTE_ON_TIME_BY_HOUR_SQL,
        "carrier_delay_attribution": flights_sql.CARRIER_DELAY_ATTRIBUTION_SQL,
        "zone_pair_fares": taxi_sql.ZONE_PAIR_FARES_SQL,
        "ad_hourly_click_rate": ads_sql.AD_HOURLY_CLICK_RATE_SQL,
        "trend_term_runs": markets_sql.TREND_TERM_RUNS_SQL,
        "weekly_country_panel": markets_sql.WEEKLY_COUNTRY_PANEL_SQL,
        "country_ad_coverage": markets_sql.COUNTRY_AD_COVERAGE_SQL,
        "visitor_weekly_retention": sessions_sql.VISITOR_WEEKLY_RETENTION_SQL,
        "purchase_login_paths": users_sql.PURCHASE_LOGIN_PATHS_SQL,
        "user_renames": users_sql.USER_RENAMES_SQL,
        "session_outcomes_by_device": sessions_sql.SESSION_OUTCOMES_BY_DEVICE_SQL,
    }
