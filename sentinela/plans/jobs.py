"""Jobs over a folder of stored tables: each takes ``(spark, root)``.

``root`` holds the surveillance tables as Parquet (``notifications``,
``municipalities``, ``health_units``, ``unit_pages``, ``geocodes``).  Every job
reads whole tables and returns a lazy DataFrame; jobs that store stages
write them under a new folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.codes import (
    cast_unit_id as cast_unit_id_col,
    normalize_municipality_id as normalize_municipality_id_col,
    recode_classification as recode_classification_col,
    recode_disease as recode_disease_col,
)
from sentinela.functions.markers import (
    classify_vs_mean as classify_vs_mean_col,
    floor_cases as floor_cases_col,
    size_bucket as size_bucket_col,
)
from sentinela.functions.text import city_key as city_key_col
from sentinela.functions.weeks import make_year_week as make_year_week_col, split_week, split_year, year_week_label
from sentinela.operators import approx, clean as clean_ops, counts as count_ops, delay, geo, panel as panel_ops, seasonal
from sentinela.plans import build, channel, dashboard
from sentinela.schema import MUNICIPALITY, PANEL_COLUMNS, UNIT, YEAR_WEEK
from sentinela.session import work_dir
from sentinela.sources import stages
from sentinela.sources.tables import read_table

# The year-week the single-week views show when none is given.
DEFAULT_SNAPSHOT = (2016, 10)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- shared building blocks ---------------------------------------------------

def _clean(spark, root):
    return clean_ops.clean_notifications(_t(spark, root, "notifications"), _t(spark, root, "municipalities"))


def _counts(spark, root):
    """Unit-week counts, checkpointed: many queries read them several times, and
    they are small next to the notifications (units times weeks), so every
    later use reads the checkpoint instead of scanning notifications again."""
    return count_ops.unit_week_counts(_clean(spark, root)).checkpoint()


def _valid(spark, root):
    return count_ops.filter_valid_units(_counts(spark, root))


def _complete(spark, root):
    return panel_ops.complete_panel(_valid(spark, root))


def _points(spark, root, valid):
    return build.unit_points(valid, _t(spark, root, "municipalities"), _t(spark, root, "health_units"),
                             _t(spark, root, "geocodes"))


def _panel(spark, root):
    valid = _valid(spark, root)
    return panel_ops.unit_week_panel(valid, _points(spark, root, valid))


def _panel_and_means(spark, root):
    """The panel and its seasonal means, both from one count of the notifications."""
    valid = _valid(spark, root)
    return panel_ops.unit_week_panel(valid, _points(spark, root, valid)), seasonal.seasonal_mean_from_counts(valid)


def _totals(spark, root):
    return seasonal.weekly_totals_from_counts(_valid(spark, root))


def _means(spark, root):
    return seasonal.seasonal_mean_from_counts(_valid(spark, root))


# --- scans, sources and sinks --------------------------------------------------

def write_stage(spark, root):
    """Store the panel per municipality and read the whole stage back."""
    out = work_dir(spark, "stages")
    stages.write_stage(_panel(spark, root), out, "panel")
    return stages.read_stage(spark, out, "panel")


def read_stage(spark, root):
    """Store the panel, then read it back for every municipality of the list."""
    out = work_dir(spark, "stages")
    stages.write_stage(_panel(spark, root), out, "panel")
    ids = _t(spark, root, "municipalities").select(MUNICIPALITY)
    stored = stages.read_stage(spark, out, "panel")
    return stored.join(ids, MUNICIPALITY, "left_semi")


def list_cities_with_results(spark, root):
    """Municipalities with a stored panel after a full build, with name and key."""
    out = work_dir(spark, "stages")
    munis = _t(spark, root, "municipalities")
    build.build_city_results(_t(spark, root, "notifications"), munis, _t(spark, root, "health_units"),
                             _t(spark, root, "geocodes"), out)
    listed = stages.list_cities(stages.stored_ids(spark, out, "panel"), munis)
    return listed.select(MUNICIPALITY, "city_name", city_key_col(F.col("city_name")).alias("city_key"))


def build_city_results(spark, root):
    """The whole build for all municipalities; returns the stored panel."""
    out = work_dir(spark, "stages")
    return build.build_city_results(_t(spark, root, "notifications"), _t(spark, root, "municipalities"),
                                    _t(spark, root, "health_units"), _t(spark, root, "geocodes"), out)


def build_clean_notifications(spark, root):
    """Clean every municipality, store the clean stage and its rows per municipality, return it as stored."""
    out = work_dir(spark, "stages")
    build.build_clean(_t(spark, root, "notifications"), _t(spark, root, "municipalities"), out)
    return stages.read_stage(spark, out, "clean")


def build_unit_week_counts(spark, root):
    """Count clean rows per unit and week, store the counts stage, return it as stored."""
    out = work_dir(spark, "stages")
    stages.write_stage(_counts(spark, root), out, "counts")
    return stages.read_stage(spark, out, "counts")


def build_unit_week_panel(spark, root):
    """Build the map-ready panel, store it per municipality, return it as stored."""
    out = work_dir(spark, "stages")
    stages.write_stage(_panel(spark, root), out, "panel")
    return stages.read_stage(spark, out, "panel")


def load_city_dashboard(spark, root):
    """Build all stages, then load every municipality's stored panel into the map table."""
    out = work_dir(spark, "stages")
    munis, geocodes = _t(spark, root, "municipalities"), _t(spark, root, "geocodes")
    build.build_city_results(_t(spark, root, "notifications"), munis, _t(spark, root, "health_units"), geocodes, out)
    return dashboard.load_city_dashboard(spark, out, munis, geocodes).map


def quarantine_notifications(spark, root):
    """Rows that cannot reach the weekly counts, with reason; accepted rows go to the clean stage."""
    out = work_dir(spark, "stages")
    return build.quarantine_and_clean(_t(spark, root, "notifications"), _t(spark, root, "municipalities"), out)


# --- projections, filters and row-level operators -------------------------------

def filter_municipality(spark, root):
    """Notifications of every listed municipality, by notifying municipality."""
    raw = _t(spark, root, "notifications")
    return clean_ops.keep_known_municipalities(raw, _t(spark, root, "municipalities"))


def drop_denied_units(spark, root):
    return clean_ops.drop_denied_units(_t(spark, root, "notifications"))


def project_notifications(spark, root):
    return clean_ops.project_notifications(_t(spark, root, "notifications"))


def filter_valid_units(spark, root):
    return _valid(spark, root)


def slice_week(spark, root):
    """The panel rows of the default snapshot week."""
    year, week = DEFAULT_SNAPSHOT
    valid = _valid(spark, root)
    return panel_ops.panel_week(valid, year, week, _points(spark, root, valid))


def observed_keys(spark, root):
    """Both panel axes: distinct valid units and distinct observed weeks."""
    return count_ops.observed_keys(_valid(spark, root))


def dedupe_resent_notifications(spark, root):
    return clean_ops.dedupe_resent_notifications(_t(spark, root, "notifications"))


def notification_count(spark, root):
    return clean_ops.notification_count(_clean(spark, root))


def case_mix_by_city_year(spark, root):
    return clean_ops.case_mix(_clean(spark, root))


# --- panel ---------------------------------------------------------------------

def densify_observed(spark, root):
    return panel_ops.densify_observed(_valid(spark, root))


def calendar_grid(spark, root):
    return panel_ops.calendar_grid(panel_ops.panel_units(_valid(spark, root)))


def complete_panel(spark, root):
    return _complete(spark, root)


def previous_week_cases(spark, root):
    return panel_ops.previous_week_cases(_complete(spark, root)).select(MUNICIPALITY, UNIT, YEAR_WEEK, "prev_cases")


def order_panel(spark, root):
    return panel_ops.order_panel(_panel(spark, root))


# --- scalar functions over the tables ---------------------------------------------

def recode_disease(spark, root):
    raw = _t(spark, root, "notifications").select("ID_AGRAVO").distinct()
    return raw.select("ID_AGRAVO", recode_disease_col(F.col("ID_AGRAVO")).alias("disease"))


def recode_classification(spark, root):
    raw = _t(spark, root, "notifications").select("CLASSI_FIN").distinct()
    return raw.select("CLASSI_FIN", recode_classification_col(F.col("CLASSI_FIN")).alias("classification"))


def cast_unit_id(spark, root):
    raw = _t(spark, root, "notifications").select("ID_UNIDADE").distinct()
    return raw.select("ID_UNIDADE", cast_unit_id_col(F.col("ID_UNIDADE")).alias(UNIT))


def normalize_municipality_id(spark, root):
    raw = _t(spark, root, "notifications").select("ID_MUNICIP").distinct()
    return raw.select("ID_MUNICIP", normalize_municipality_id_col(F.col("ID_MUNICIP")).alias(MUNICIPALITY))


def city_key(spark, root):
    munis = _t(spark, root, "municipalities")
    return munis.select(MUNICIPALITY, "city_name", city_key_col(F.col("city_name")).alias("city_key"))


def split_year_week(spark, root):
    weeks = _t(spark, root, "notifications").where(F.col("SEM_NOT").isNotNull()).select("SEM_NOT").distinct()
    return weeks.select("SEM_NOT", split_year(F.col("SEM_NOT")).alias("year"), split_week(F.col("SEM_NOT")).alias("week"))


def make_year_week(spark, root):
    keys = _complete(spark, root).select("year", "week").distinct()
    return keys.select("year", "week", make_year_week_col(F.col("year"), F.col("week")).alias(YEAR_WEEK),
                       year_week_label(F.col("year"), F.col("week")).alias("label"))


def size_bucket(spark, root):
    values = _complete(spark, root).select("cases").distinct()
    return values.select("cases", size_bucket_col(F.col("cases")).alias("size_bucket"))


def floor_cases(spark, root):
    values = _complete(spark, root).select("cases").distinct()
    return values.select("cases", floor_cases_col(F.col("cases")).alias("cases_floor"))


def classify_vs_mean(spark, root):
    rows = seasonal.attach_seasonal_mean(*_panel_and_means(spark, root))
    return rows.select(MUNICIPALITY, UNIT, YEAR_WEEK, "cases", "seasonal_mean",
                       classify_vs_mean_col(F.col("cases"), F.col("seasonal_mean")).alias("level"))


# --- seasonal statistics -----------------------------------------------------------

def weekly_totals(spark, root):
    return _totals(spark, root)


def seasonal_mean(spark, root):
    return _means(spark, root)


def attach_seasonal_mean(spark, root):
    rows = seasonal.attach_seasonal_mean(*_panel_and_means(spark, root))
    return rows.select(*PANEL_COLUMNS, "seasonal_mean")


def seasonal_min(spark, root):
    return seasonal.seasonal_min(_totals(spark, root))


def seasonal_median(spark, root):
    return seasonal.seasonal_median(_totals(spark, root))


def seasonal_hinges(spark, root):
    return seasonal.seasonal_hinges(_totals(spark, root))


def tukey_fences(spark, root):
    return seasonal.tukey_fences(_totals(spark, root))


def carling_fences(spark, root):
    return seasonal.carling_fences(_totals(spark, root))


def seasonal_whiskers(spark, root):
    return seasonal.seasonal_whiskers(_totals(spark, root))


def seasonal_band(spark, root):
    return seasonal.seasonal_band(_totals(spark, root))


def scale_limit(spark, root):
    return seasonal.scale_limit(_totals(spark, root))


def attach_envelope(spark, root):
    return seasonal.attach_envelope(_totals(spark, root))


# --- end-to-end queries ----------------------------------------------------------------

def endemic_channel(spark, root):
    """Every municipality-week against its Carling band, all years."""
    return channel.city_channel(_t(spark, root, "notifications"), _t(spark, root, "municipalities"))


def anomalous_weeks(spark, root):
    return channel.anomalous_weeks(seasonal.endemic_channel(_totals(spark, root), method="carling"))


def tukey_anomalous_weeks(spark, root):
    return channel.anomalous_weeks(seasonal.endemic_channel(_totals(spark, root), method="tukey"))


def anomaly_runs(spark, root):
    return channel.epidemic_runs(seasonal.endemic_channel(_totals(spark, root)))


def state_endemic_channel(spark, root):
    return channel.state_endemic_channel(_totals(spark, root), _t(spark, root, "municipalities"))


def disease_endemic_channel(spark, root):
    return channel.disease_endemic_channel(_clean(spark, root), _valid(spark, root))


def weekly_totals_rollup(spark, root):
    return channel.weekly_totals_rollup(_totals(spark, root), _t(spark, root, "municipalities"))


def map_snapshot(spark, root):
    """Every unit of the default snapshot week on the map."""
    year, week = DEFAULT_SNAPSHOT
    centers = geo.city_center(_t(spark, root, "municipalities"), _t(spark, root, "geocodes"))
    valid = _valid(spark, root)
    rows = panel_ops.panel_week(valid, year, week, _points(spark, root, valid))
    return dashboard.map_snapshot(rows, year, week, centers, seasonal.seasonal_mean_from_counts(valid))


def marker_scale(spark, root):
    return dashboard.marker_scale(panel_ops.previous_week_cases(_complete(spark, root)))


def classified_panel(spark, root):
    return dashboard.classified_panel(*_panel_and_means(spark, root))


def unit_hotspots_top_k(spark, root):
    valid = _valid(spark, root)
    return dashboard.unit_hotspots_top_k(valid.join(_points(spark, root, valid), [MUNICIPALITY, UNIT], "left"))


# --- lookups -------------------------------------------------------------------------------

def lookup_unit_address(spark, root):
    return geo.lookup_unit_address(panel_ops.panel_units(_valid(spark, root)), _t(spark, root, "health_units"))


def geocode_units(spark, root):
    return _points(spark, root, _valid(spark, root))


def city_center(spark, root):
    return geo.city_center(_t(spark, root, "municipalities"), _t(spark, root, "geocodes"))


def extract_page_fields(spark, root):
    return geo.extract_page_fields(_t(spark, root, "unit_pages"))


def registry_addresses_from_pages(spark, root):
    return geo.registry_addresses_from_pages(_t(spark, root, "unit_pages"))


# --- approximate views ------------------------------------------------------------------------

def approx_active_units(spark, root):
    return approx.approx_active_units(_clean(spark, root))


def approx_heavy_units(spark, root):
    return approx.heavy_units(_valid(spark, root))


# --- reporting delay ------------------------------------------------------------------------------

def reporting_delay_profile(spark, root):
    """Per municipality and notification week, distinct notifications and how many landed in time."""
    return delay.reporting_delay_profile(_t(spark, root, "notifications"), _t(spark, root, "municipalities"))
