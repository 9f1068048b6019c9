"""Which reference SQL states the result of which job."""

from sentinela.plans import jobs_sql as S

JOB_SQL = {
    "write_stage": S.UNIT_WEEK_PANEL_SQL,
    "read_stage": S.UNIT_WEEK_PANEL_SQL,
    "list_cities_with_results": S.CITIES_WITH_RESULTS_SQL,
    "build_city_results": S.UNIT_WEEK_PANEL_SQL,
    "build_clean_notifications": S.CLEAN_NOTIFICATIONS_SQL,
    "build_unit_week_counts": S.UNIT_WEEK_COUNTS_SQL,
    "build_unit_week_panel": S.UNIT_WEEK_PANEL_SQL,
    "load_city_dashboard": S.DASHBOARD_MAP_SQL,
    "quarantine_notifications": S.QUARANTINED_ROWS_SQL,
    "filter_municipality": S.KNOWN_MUNICIPALITY_ROWS_SQL,
    "drop_denied_units": S.ALLOWED_UNIT_ROWS_SQL,
    "project_notifications": S.PROJECTED_NOTIFICATIONS_SQL,
    "filter_valid_units": S.VALID_UNIT_COUNTS_SQL,
    "slice_week": S.WEEK_SLICE_SQL,
    "observed_keys": S.OBSERVED_KEYS_SQL,
    "dedupe_resent_notifications": S.FIRST_ARRIVALS_SQL,
    "notification_count": S.NOTIFICATION_COUNT_SQL,
    "case_mix_by_city_year": S.CASE_MIX_SQL,
    "densify_observed": S.DENSE_OBSERVED_SQL,
    "calendar_grid": S.CALENDAR_GRID_SQL,
    "complete_panel": S.COMPLETE_PANEL_SQL,
    "previous_week_cases": S.PREVIOUS_WEEK_CASES_SQL,
    "order_panel": S.ORDERED_PANEL_SQL,
    "recode_disease": S.DISEASE_RECODE_SQL,
    "recode_classification": S.CLASSIFICATION_RECODE_SQL,
    "cast_unit_id": S.UNIT_ID_CAST_SQL,
    "normalize_municipality_id": S.MUNICIPALITY_ID_NORMALIZED_SQL,
    "city_key": S.CITY_KEY_SQL,
    "split_year_week": S.YEAR_WEEK_SPLIT_SQL,
    "make_year_week": S.YEAR_WEEK_LABEL_SQL,
    "size_bucket": S.SIZE_BUCKET_SQL,
    "floor_cases": S.FLOORED_CASES_SQL,
    "classify_vs_mean": S.MEAN_CLASS_SQL,
    "weekly_totals": S.WEEKLY_TOTALS_SQL,
    "seasonal_mean": S.SEASONAL_MEAN_SQL,
    "attach_seasonal_mean": S.PANEL_WITH_SEASONAL_MEAN_SQL,
    "seasonal_min": S.SEASONAL_MIN_SQL,
    "seasonal_median": S.SEASONAL_MEDIAN_SQL,
    "seasonal_hinges": S.SEASONAL_HINGES_SQL,
    "tukey_fences": S.TUKEY_FENCES_SQL,
    "carling_fences": S.CARLING_FENCES_SQL,
    "seasonal_whiskers": S.SEASONAL_WHISKERS_SQL,
    "seasonal_band": S.SEASONAL_BAND_SQL,
    "scale_limit": S.SCALE_LIMIT_SQL,
    "attach_envelope": S.ENVELOPE_SQL,
    "endemic_channel": S.ENDEMIC_CHANNEL_SQL,
    "anomalous_weeks": S.CARLING_ANOMALIES_SQL,
    "tukey_anomalous_weeks": S.TUKEY_ANOMALIES_SQL,
    "anomaly_runs": S.EPIDEMIC_RUNS_SQL,
    "state_endemic_channel": S.STATE_CHANNEL_SQL,
    "disease_endemic_channel": S.DISEASE_CHANNEL_SQL,
    "weekly_totals_rollup": S.TOTALS_ROLLUP_SQL,
    "map_snapshot": S.MAP_SNAPSHOT_SQL,
    "marker_scale": S.MARKER_SCALE_SQL,
    "classified_panel": S.CLASSIFIED_PANEL_SQL,
    "unit_hotspots_top_k": S.HOTSPOTS_SQL,
    "lookup_unit_address": S.UNIT_ADDRESS_SQL,
    "geocode_units": S.UNIT_POINTS_SQL,
    "city_center": S.CITY_CENTER_SQL,
    "extract_page_fields": S.PAGE_FIELDS_SQL,
    "registry_addresses_from_pages": S.PAGE_ADDRESSES_SQL,
    "approx_heavy_units": S.HEAVY_UNITS_SQL,
    "reporting_delay_profile": S.REPORTING_DELAY_SQL,
}

ORDERED = {"order_panel"}
