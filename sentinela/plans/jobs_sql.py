"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over the views ``notifications``,
``municipalities``, ``health_units``, ``geocodes`` and ``unit_pages``, what
the job of the same name returns.  The tests run both and compare.  The SQL
shares one set of common table expressions; DuckDB skips those a query
does not reference.
"""

from __future__ import annotations

from sentinela.operators.panel import DEFAULT_YEARS, WEEKS_PER_YEAR
from sentinela.operators.seasonal import carling_k
from sentinela.plans.jobs import DEFAULT_SNAPSHOT
from sentinela.schema import CLEAN_COLUMNS, DENIED_UNITS, EXPORT_COLUMNS, MIN_UNIT_ID, NOTIFICATION_COLUMNS

# The white-space class of sentinela.functions.text, in RE2 syntax (the same text).
_WS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_K = f"CAST('{carling_k()!r}' AS DOUBLE)"
_DENIED = ", ".join(str(d) for d in DENIED_UNITS)
_FIRST, _LAST = DEFAULT_YEARS


def _norm(expr: str) -> str:
    return f"lower(trim(regexp_replace({expr}, '{_WS}+', ' ', 'g')))"


def _med(a: str) -> str:
    return f"((CAST(({a})[((len({a}) - 1) // 2) + 1] AS DOUBLE) + CAST(({a})[(len({a}) // 2) + 1] AS DOUBLE)) / 2)"


def _clean_select() -> str:
    out = []
    for c in CLEAN_COLUMNS:
        if c == "ID_UNIDADE":
            out.append("CAST(trunc(ID_UNIDADE) AS BIGINT) AS ID_UNIDADE")
        elif c == "ID_AGRAVO":
            out.append("CASE WHEN ID_AGRAVO = 'A90' THEN '1' WHEN ID_AGRAVO = 'A92' THEN '2' ELSE ID_AGRAVO END AS ID_AGRAVO")
        elif c == "CLASSI_FIN":
            out.append(
                "CASE WHEN CLASSI_FIN = 'Dengue' THEN '1' WHEN CLASSI_FIN = 'Chikungunya' THEN '2' "
                "WHEN CLASSI_FIN = 'Discarded/Inconclusive' THEN '3' ELSE CLASSI_FIN END AS CLASSI_FIN"
            )
        else:
            out.append(c)
    return ",\n    ".join(out)


def _band(src: str, keys: str, name: str) -> str:
    lo_half = "list_filter(xs, lambda x: x <= q2)"
    hi_half = "list_filter(xs, lambda x: x >= q2)"
    return f"""
{name}_v AS (SELECT {keys}, week, list_sort(list(cases)) AS xs FROM {src} GROUP BY {keys}, week),
{name}_m AS (SELECT *, {_med('xs')} AS q2 FROM {name}_v),
{name}_h AS (SELECT *, {_med(lo_half)} AS q1, {_med(hi_half)} AS q3 FROM {name}_m),
{name}_f AS (
  SELECT *,
    greatest(0.0, q2 - {_K} * (q3 - q1)) AS carling_lo, q2 + {_K} * (q3 - q1) AS carling_hi,
    greatest(0.0, q1 - 1.5 * (q3 - q1)) AS tukey_lo, q3 + 1.5 * (q3 - q1) AS tukey_hi
  FROM {name}_h),
{name} AS (
  SELECT {keys}, week, CAST(len(xs) AS INTEGER) AS n_values, q1, q2, q3,
    carling_lo, carling_hi, tukey_lo, tukey_hi,
    CAST(list_min(list_filter(xs, lambda x: x >= carling_lo)) AS BIGINT) AS carling_whisker_lo,
    CAST(list_max(list_filter(xs, lambda x: x <= carling_hi)) AS BIGINT) AS carling_whisker_hi,
    CAST(list_min(list_filter(xs, lambda x: x >= tukey_lo)) AS BIGINT) AS tukey_whisker_lo,
    CAST(list_max(list_filter(xs, lambda x: x <= tukey_hi)) AS BIGINT) AS tukey_whisker_hi
  FROM {name}_f)"""


_CTES = f"""
WITH
clean AS (
  SELECT
    {_clean_select()}
  FROM notifications
  WHERE ID_MUNICIP IN (SELECT municipality_id FROM municipalities)
    AND ID_UNIDADE IS NOT NULL AND ID_UNIDADE NOT IN ({_DENIED})),
counts AS (
  SELECT ID_MUNICIP AS municipality_id, ID_UNIDADE AS unit_id, SEM_NOT AS year_week,
         CAST(count(*) AS BIGINT) AS cases
  FROM clean WHERE SEM_NOT IS NOT NULL GROUP BY 1, 2, 3),
valid AS (SELECT * FROM counts WHERE unit_id >= {MIN_UNIT_ID}),
cal AS (
  SELECT CAST(y.range AS INTEGER) AS year, CAST(w.range AS INTEGER) AS week,
         CAST(y.range * 100 + w.range AS INTEGER) AS year_week
  FROM range({_FIRST}, {_LAST + 1}) y CROSS JOIN range(1, {WEEKS_PER_YEAR + 1}) w),
units AS (SELECT DISTINCT municipality_id, unit_id FROM valid),
muni_weeks AS (
  SELECT m.municipality_id, c.year_week FROM (SELECT DISTINCT municipality_id FROM valid) m CROSS JOIN cal c
  UNION SELECT municipality_id, year_week FROM valid),
complete AS (
  SELECT u.municipality_id, u.unit_id, w.year_week,
         CAST(w.year_week // 100 AS INTEGER) AS year, CAST(w.year_week % 100 AS INTEGER) AS week,
         CAST(COALESCE(v.cases, 0) AS BIGINT) AS cases
  FROM units u JOIN muni_weeks w ON u.municipality_id = w.municipality_id
  LEFT JOIN valid v ON v.municipality_id = u.municipality_id AND v.unit_id = u.unit_id AND v.year_week = w.year_week),
prev AS (
  SELECT *, CAST(greatest(lag(cases, 1, 0) OVER (PARTITION BY municipality_id, unit_id ORDER BY year_week), 1) AS BIGINT) AS prev_cases
  FROM complete),
registry AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY municipality_id, unit_id ORDER BY updated_at DESC) AS rn
    FROM health_units) WHERE rn = 1),
addresses AS (
  SELECT u.municipality_id, u.unit_id, r.street, r.number, r.district,
         CASE WHEN r.unit_id IS NOT NULL THEN
           concat_ws(', ', COALESCE(r.street, ''), COALESCE(r.number, ''), COALESCE(r.district, '')) END AS address
  FROM units u LEFT JOIN registry r ON r.municipality_id = u.municipality_id AND r.unit_id = u.unit_id),
gaz AS (
  SELECT * FROM (
    SELECT {_norm('query')} AS k, lat, lon,
           row_number() OVER (PARTITION BY {_norm('query')} ORDER BY resolved_at DESC, lat, lon) AS rn
    FROM geocodes WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1),
points AS (
  SELECT a.municipality_id, a.unit_id, g.lat, g.lon
  FROM addresses a LEFT JOIN municipalities m ON m.municipality_id = a.municipality_id
  LEFT JOIN gaz g ON g.k = {_norm("a.address || ' ' || m.city_name")}),
centers AS (
  SELECT m.municipality_id, g.lat AS center_lat, g.lon AS center_lon
  FROM municipalities m LEFT JOIN gaz g ON g.k = {_norm("m.city_name || ', Brasil'")}),
panel AS (
  SELECT p.municipality_id, p.unit_id, p.year_week, p.year, p.week, p.cases,
         CAST(CASE WHEN p.cases <= 5 THEN 5 WHEN p.cases <= 10 THEN 10 ELSE 15 END AS INTEGER) AS size_bucket,
         p.prev_cases, pt.lat, pt.lon
  FROM prev p LEFT JOIN points pt ON pt.municipality_id = p.municipality_id AND pt.unit_id = p.unit_id),
totals AS (
  SELECT municipality_id, year_week, CAST(year_week // 100 AS INTEGER) AS year,
         CAST(year_week % 100 AS INTEGER) AS week, CAST(sum(cases) AS BIGINT) AS cases
  FROM complete GROUP BY 1, 2),
{_band('totals', 'municipality_id', 'band').strip()},
means AS (SELECT municipality_id, week, avg(cases) AS seasonal_mean FROM panel GROUP BY 1, 2),
classified AS (
  SELECT p.*, m.seasonal_mean,
         CASE WHEN p.cases <= m.seasonal_mean THEN 'below' ELSE 'above' END AS level,
         CAST(greatest(p.cases, 1) AS BIGINT) AS cases_floor
  FROM panel p JOIN means m ON m.municipality_id = p.municipality_id AND m.week = p.week),
scales AS (
  SELECT municipality_id, year_week,
         CAST(CASE WHEN count(DISTINCT prev_cases) = 1 THEN 4 ELSE 15 END AS INTEGER) AS marker_scale
  FROM panel GROUP BY 1, 2),
channel_carling AS (
  SELECT t.municipality_id, t.year_week, t.year, t.week, t.cases, b.q1, b.q3,
         b.carling_lo AS fence_lo, b.carling_hi AS fence_hi,
         b.carling_whisker_lo AS whisker_lo, b.carling_whisker_hi AS whisker_hi
  FROM totals t JOIN band b ON b.municipality_id = t.municipality_id AND b.week = t.week),
channel_tukey AS (
  SELECT t.municipality_id, t.year_week, t.year, t.week, t.cases, b.q1, b.q3,
         b.tukey_lo AS fence_lo, b.tukey_hi AS fence_hi,
         b.tukey_whisker_lo AS whisker_lo, b.tukey_whisker_hi AS whisker_hi
  FROM totals t JOIN band b ON b.municipality_id = t.municipality_id AND b.week = t.week),
state_totals AS (
  SELECT m.state_code, t.year_week, t.year, t.week, CAST(sum(t.cases) AS BIGINT) AS cases
  FROM totals t JOIN municipalities m ON m.municipality_id = t.municipality_id GROUP BY 1, 2, 3, 4),
{_band('state_totals', 'state_code', 'state_band').strip()},
disease_totals AS (
  SELECT w.municipality_id, d.disease, w.year_week, CAST(w.year_week // 100 AS INTEGER) AS year,
         CAST(w.year_week % 100 AS INTEGER) AS week, CAST(count(c.SEM_NOT) AS BIGINT) AS cases
  FROM (SELECT municipality_id, year_week FROM totals) w
  CROSS JOIN (SELECT '1' AS disease UNION ALL SELECT '2') d
  LEFT JOIN clean c ON c.ID_MUNICIP = w.municipality_id AND c.SEM_NOT = w.year_week
       AND c.ID_AGRAVO = d.disease AND c.ID_UNIDADE >= {MIN_UNIT_ID}
  GROUP BY 1, 2, 3),
{_band('disease_totals', 'municipality_id, disease', 'disease_band').strip()}
"""


def with_common_tables(body: str) -> str:
    """``body`` preceded by the shared common table expressions (clean, counts, panel, band...)."""
    return _CTES + body


_q = with_common_tables


_CLEAN_COLS = ", ".join(CLEAN_COLUMNS)
_RAW_COLS = ", ".join(NOTIFICATION_COLUMNS)
_EXPORT_COLS = ", ".join(EXPORT_COLUMNS)
_PANEL_COLS = "municipality_id, unit_id, year_week, year, week, cases, size_bucket, prev_cases, lat, lon"
_SNAP_YW = DEFAULT_SNAPSHOT[0] * 100 + DEFAULT_SNAPSHOT[1]

CLEAN_NOTIFICATIONS_SQL = _q(f"SELECT {_CLEAN_COLS} FROM clean")
UNIT_WEEK_COUNTS_SQL = _q("SELECT municipality_id, unit_id, year_week, cases FROM counts")
VALID_UNIT_COUNTS_SQL = _q("SELECT municipality_id, unit_id, year_week, cases FROM valid")
UNIT_WEEK_PANEL_SQL = _q(f"SELECT {_PANEL_COLS} FROM panel")
ORDERED_PANEL_SQL = _q(f"SELECT {_PANEL_COLS} FROM panel ORDER BY municipality_id, unit_id, year_week")
COMPLETE_PANEL_SQL = _q("SELECT municipality_id, unit_id, year_week, year, week, cases FROM complete")
CALENDAR_GRID_SQL = _q(
    "SELECT u.municipality_id, u.unit_id, c.year, c.week, c.year_week FROM units u CROSS JOIN cal c"
)
DENSE_OBSERVED_SQL = _q("""
SELECT u.municipality_id, u.unit_id, w.year_week, v.cases
FROM units u JOIN (SELECT DISTINCT municipality_id, year_week FROM valid) w ON w.municipality_id = u.municipality_id
LEFT JOIN valid v ON v.municipality_id = u.municipality_id AND v.unit_id = u.unit_id AND v.year_week = w.year_week""")
PREVIOUS_WEEK_CASES_SQL = _q("SELECT municipality_id, unit_id, year_week, prev_cases FROM prev")
WEEK_SLICE_SQL = _q(f"SELECT {_PANEL_COLS} FROM panel WHERE year_week = {_SNAP_YW}")
OBSERVED_KEYS_SQL = _q("""
SELECT DISTINCT municipality_id, 'unit' AS kind, CAST(unit_id AS BIGINT) AS value FROM valid
UNION ALL
SELECT DISTINCT municipality_id, 'week' AS kind, CAST(year_week AS BIGINT) AS value FROM valid""")
NOTIFICATION_COUNT_SQL = _q("SELECT ID_MUNICIP AS municipality_id, CAST(count(*) AS BIGINT) AS notifications FROM clean GROUP BY 1")
CASE_MIX_SQL = _q("""
SELECT ID_MUNICIP AS municipality_id, CAST(SEM_NOT // 100 AS INTEGER) AS year, ID_AGRAVO AS disease,
       CLASSI_FIN AS classification, CAST(count(*) AS BIGINT) AS notifications
FROM clean WHERE SEM_NOT IS NOT NULL GROUP BY 1, 2, 3, 4""")

KNOWN_MUNICIPALITY_ROWS_SQL = f"""
SELECT {_RAW_COLS} FROM notifications WHERE ID_MUNICIP IN (SELECT municipality_id FROM municipalities)"""
ALLOWED_UNIT_ROWS_SQL = f"""
SELECT {_RAW_COLS} FROM notifications WHERE ID_UNIDADE IS NULL OR ID_UNIDADE NOT IN ({_DENIED})"""
PROJECTED_NOTIFICATIONS_SQL = f"SELECT {_CLEAN_COLS} FROM notifications"
ALL_NOTIFICATIONS_SQL = f"SELECT {_RAW_COLS} FROM notifications"
FIRST_ARRIVALS_SQL = f"""
SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_EXPORT_COLS} ORDER BY RECEIVED_AT, EXTRACT_ID) AS rn
  FROM notifications) WHERE rn = 1"""
QUARANTINED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {_RAW_COLS},
    CASE WHEN ID_MUNICIP NOT IN (SELECT municipality_id FROM municipalities) THEN 'unknown_municipality'
         WHEN ID_UNIDADE IS NULL THEN 'missing_unit'
         WHEN ID_UNIDADE IN ({_DENIED}) THEN 'denied_unit'
         WHEN SEM_NOT IS NULL THEN 'missing_week'
         WHEN trunc(ID_UNIDADE) < {MIN_UNIT_ID} THEN 'short_unit' END AS reason
  FROM notifications) WHERE reason IS NOT NULL"""

DISEASE_RECODE_SQL = """
SELECT DISTINCT ID_AGRAVO,
  CASE WHEN ID_AGRAVO = 'A90' THEN '1' WHEN ID_AGRAVO = 'A92' THEN '2' ELSE ID_AGRAVO END AS disease
FROM notifications"""
CLASSIFICATION_RECODE_SQL = """
SELECT DISTINCT CLASSI_FIN,
  CASE WHEN CLASSI_FIN = 'Dengue' THEN '1' WHEN CLASSI_FIN = 'Chikungunya' THEN '2'
       WHEN CLASSI_FIN = 'Discarded/Inconclusive' THEN '3' ELSE CLASSI_FIN END AS classification
FROM notifications"""
UNIT_ID_CAST_SQL = "SELECT DISTINCT ID_UNIDADE, CAST(trunc(ID_UNIDADE) AS BIGINT) AS unit_id FROM notifications"
MUNICIPALITY_ID_NORMALIZED_SQL = """
SELECT DISTINCT ID_MUNICIP, CAST(CASE WHEN ID_MUNICIP > 999999 THEN ID_MUNICIP // 10 ELSE ID_MUNICIP END AS BIGINT) AS municipality_id
FROM notifications"""
CITY_KEY_SQL = f"""
SELECT municipality_id, city_name,
  array_to_string(list_transform(
    list_filter(regexp_split_to_array(city_name, '{_WS}+'), lambda w: w <> ''),
    lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), '') AS city_key
FROM municipalities"""
YEAR_WEEK_SPLIT_SQL = """
SELECT DISTINCT SEM_NOT, CAST(SEM_NOT // 100 AS INTEGER) AS year, CAST(SEM_NOT % 100 AS INTEGER) AS week
FROM notifications WHERE SEM_NOT IS NOT NULL"""
YEAR_WEEK_LABEL_SQL = _q("""
SELECT DISTINCT year, week, CAST(year * 100 + week AS INTEGER) AS year_week,
       CAST(year AS VARCHAR) || lpad(CAST(week AS VARCHAR), 2, '0') AS label
FROM complete""")
SIZE_BUCKET_SQL = _q("""
SELECT DISTINCT cases, CAST(CASE WHEN cases <= 5 THEN 5 WHEN cases <= 10 THEN 10 ELSE 15 END AS INTEGER) AS size_bucket
FROM complete""")
FLOORED_CASES_SQL = _q("SELECT DISTINCT cases, CAST(greatest(cases, 1) AS BIGINT) AS cases_floor FROM complete")
MEAN_CLASS_SQL = _q("SELECT municipality_id, unit_id, year_week, cases, seasonal_mean, level FROM classified")

WEEKLY_TOTALS_SQL = _q("SELECT municipality_id, year_week, year, week, cases FROM totals")
SEASONAL_MEAN_SQL = _q("SELECT municipality_id, week, seasonal_mean FROM means")
PANEL_WITH_SEASONAL_MEAN_SQL = _q(f"SELECT {_PANEL_COLS}, seasonal_mean FROM classified")
SEASONAL_MIN_SQL = _q("SELECT municipality_id, week, min(cases) AS q0 FROM totals GROUP BY 1, 2")
SEASONAL_MEDIAN_SQL = _q("SELECT municipality_id, week, q2 FROM band")
SEASONAL_HINGES_SQL = _q("SELECT municipality_id, week, q1, q2, q3 FROM band")
TUKEY_FENCES_SQL = _q("SELECT municipality_id, week, tukey_lo AS fence_lo, tukey_hi AS fence_hi FROM band")
CARLING_FENCES_SQL = _q("SELECT municipality_id, week, carling_lo AS fence_lo, carling_hi AS fence_hi FROM band")
SEASONAL_WHISKERS_SQL = _q(
    "SELECT municipality_id, week, carling_whisker_lo AS whisker_lo, carling_whisker_hi AS whisker_hi FROM band"
)
SEASONAL_BAND_SQL = _q("SELECT * FROM band")
SCALE_LIMIT_SQL = _q("""
, sl AS (
  SELECT t.municipality_id, list_sort(list(b.q2)) AS qs
  FROM totals t JOIN band b ON b.municipality_id = t.municipality_id AND b.week = t.week GROUP BY 1),
sl_p AS (SELECT municipality_id, qs, CAST(0.25 * (len(qs) - 1) AS DOUBLE) AS p1, CAST(0.75 * (len(qs) - 1) AS DOUBLE) AS p3 FROM sl),
sl_q AS (
  SELECT municipality_id,
    CASE WHEN ceil(p1) = floor(p1) THEN qs[CAST(floor(p1) AS BIGINT) + 1]
         ELSE (ceil(p1) - p1) * qs[CAST(floor(p1) AS BIGINT) + 1] + (p1 - floor(p1)) * qs[CAST(ceil(p1) AS BIGINT) + 1] END AS s1,
    CASE WHEN ceil(p3) = floor(p3) THEN qs[CAST(floor(p3) AS BIGINT) + 1]
         ELSE (ceil(p3) - p3) * qs[CAST(floor(p3) AS BIGINT) + 1] + (p3 - floor(p3)) * qs[CAST(ceil(p3) AS BIGINT) + 1] END AS s3
  FROM sl_p)
SELECT municipality_id, s1, s3, s3 + 1.5 * (s3 + s1) AS upper_limit FROM sl_q""".replace("\n, sl AS", ", sl AS", 1))
ENVELOPE_SQL = _q("SELECT * FROM channel_carling")
ENDEMIC_CHANNEL_SQL = _q("SELECT * FROM channel_carling")
CARLING_ANOMALIES_SQL = _q("""
SELECT municipality_id, year_week, year, week, cases, fence_lo, fence_hi,
       CASE WHEN cases > fence_hi THEN 'high' ELSE 'low' END AS label
FROM channel_carling WHERE cases > fence_hi OR cases < fence_lo""")
TUKEY_ANOMALIES_SQL = _q("""
SELECT municipality_id, year_week, year, week, cases, fence_lo, fence_hi,
       CASE WHEN cases > fence_hi THEN 'high' ELSE 'low' END AS label
FROM channel_tukey WHERE cases > fence_hi OR cases < fence_lo""")
EPIDEMIC_RUNS_SQL = _q("""
, ranked AS (
  SELECT municipality_id, year_week, cases, fence_hi,
         row_number() OVER (PARTITION BY municipality_id ORDER BY year_week) AS pos
  FROM channel_carling),
high AS (
  SELECT *, pos - row_number() OVER (PARTITION BY municipality_id ORDER BY year_week) AS run
  FROM ranked WHERE cases > fence_hi)
SELECT municipality_id, min(year_week) AS start_year_week, max(year_week) AS end_year_week,
       CAST(count(*) AS INTEGER) AS weeks, CAST(sum(cases) AS BIGINT) AS total_cases, max(cases) AS peak_cases
FROM high GROUP BY municipality_id, run""".replace("\n, ranked AS", ", ranked AS", 1))
STATE_CHANNEL_SQL = _q("""
SELECT t.state_code, t.year_week, t.year, t.week, t.cases, b.q1, b.q3,
       b.carling_lo AS fence_lo, b.carling_hi AS fence_hi,
       b.carling_whisker_lo AS whisker_lo, b.carling_whisker_hi AS whisker_hi
FROM state_totals t JOIN state_band b ON b.state_code = t.state_code AND b.week = t.week""")
DISEASE_CHANNEL_SQL = _q("""
SELECT t.municipality_id, t.disease, t.year_week, t.year, t.week, t.cases, b.q1, b.q3,
       b.carling_lo AS fence_lo, b.carling_hi AS fence_hi,
       b.carling_whisker_lo AS whisker_lo, b.carling_whisker_hi AS whisker_hi
FROM disease_totals t JOIN disease_band b
  ON b.municipality_id = t.municipality_id AND b.disease = t.disease AND b.week = t.week""")
TOTALS_ROLLUP_SQL = _q("""
SELECT 'municipality' AS level, municipality_id AS area_id, year_week, cases FROM totals
UNION ALL
SELECT 'state', CAST(state_code AS BIGINT), year_week, cases FROM state_totals
UNION ALL
SELECT 'country', CAST(0 AS BIGINT), year_week, CAST(sum(cases) AS BIGINT) FROM totals GROUP BY year_week""")
MAP_SNAPSHOT_SQL = _q(f"""
SELECT c.municipality_id, c.unit_id, c.year_week, c.lat, c.lon, c.cases, c.prev_cases, c.seasonal_mean, c.level,
       s.marker_scale, ce.center_lat, ce.center_lon
FROM classified c
JOIN scales s ON s.municipality_id = c.municipality_id AND s.year_week = c.year_week
LEFT JOIN centers ce ON ce.municipality_id = c.municipality_id
WHERE c.year_week = {_SNAP_YW}""")
MARKER_SCALE_SQL = _q("SELECT municipality_id, year_week, marker_scale FROM scales")
CLASSIFIED_PANEL_SQL = _q(f"SELECT {_PANEL_COLS}, seasonal_mean, level, cases_floor FROM classified")
HOTSPOTS_SQL = _q("""
SELECT municipality_id, year_week, CAST(rank AS INTEGER) AS rank, unit_id, cases, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY municipality_id, year_week ORDER BY cases DESC, unit_id) AS rank
  FROM panel WHERE cases > 0) WHERE rank <= 5""")
DASHBOARD_MAP_SQL = _q(f"""
SELECT c.*, s.marker_scale, ce.center_lat, ce.center_lon
FROM classified c
JOIN scales s ON s.municipality_id = c.municipality_id AND s.year_week = c.year_week
LEFT JOIN centers ce ON ce.municipality_id = c.municipality_id""")
CITIES_WITH_RESULTS_SQL = _q(f"""
SELECT municipality_id, city_name,
  array_to_string(list_transform(
    list_filter(regexp_split_to_array(city_name, '{_WS}+'), lambda w: w <> ''),
    lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), '') AS city_key
FROM municipalities WHERE municipality_id IN (SELECT municipality_id FROM valid)""")

UNIT_ADDRESS_SQL = _q("SELECT municipality_id, unit_id, street, number, district, address FROM addresses")
UNIT_POINTS_SQL = _q("SELECT municipality_id, unit_id, lat, lon FROM points")
CITY_CENTER_SQL = _q("SELECT municipality_id, center_lat, center_lon FROM centers")


def _unescape(expr: str) -> str:
    return f"replace(replace(replace(replace({expr}, '&quot;', '\"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"


def _last_match(pattern: str) -> str:
    return f"regexp_extract_all(html, '{pattern}', 1)[-1]"


def _input_value(field_id: str) -> str:
    tags = (
        f"list_filter(regexp_extract_all(html, '<input\\b[^>]*>'), "
        f"lambda t: regexp_matches(t, '\\sid\\s*=\\s*\"{field_id}\"'))"
    )
    last = f"({tags})[-1]"
    value = f"regexp_extract({last}, '\\svalue\\s*=\\s*\"([^\"]*)\"', 1)"
    return f"CASE WHEN regexp_matches({last}, '\\svalue\\s*=\\s*\"') THEN {_unescape(value)} END"


PAGE_FIELDS_SQL = f"""
WITH f AS (
  SELECT page_id,
    {_unescape(_last_match('(?s)<title>(.*?)</title>'))} AS title,
    {_unescape(_last_match('(?s)<h1>(.*?)</h1>'))} AS heading,
    {_unescape(_last_match(r'(?s)<html\b[^>]*?\slang\s*=\s*"([^"]*)"'))} AS lang
  FROM unit_pages)
SELECT page_id, title, heading, lang,
  CASE WHEN COALESCE(title, heading, lang) IS NOT NULL THEN concat_ws(', ', title, heading, lang) END AS joined
FROM f"""
PAGE_ADDRESSES_SQL = f"""
WITH f AS (
  SELECT page_id, regexp_extract(url, '[?&]code=(\\d+)', 1) AS code,
    {_input_value('logradouro')} AS street,
    {_input_value('numero')} AS number,
    {_input_value('bairro')} AS district
  FROM unit_pages)
SELECT page_id, TRY_CAST(substr(code, 1, 6) AS BIGINT) AS municipality_id, TRY_CAST(substr(code, 7) AS BIGINT) AS unit_id,
  street, number, district,
  CASE WHEN street IS NOT NULL AND street <> '' THEN
    concat_ws(', ', COALESCE(street, ''), COALESCE(number, ''), COALESCE(district, '')) END AS address
FROM f"""

HEAVY_UNITS_SQL = _q("""
, per_unit AS (SELECT municipality_id, unit_id, sum(cases) AS c FROM valid GROUP BY 1, 2),
total AS (SELECT CAST(sum(cases) AS DOUBLE) AS n FROM valid)
SELECT municipality_id, unit_id, CAST(c AS DOUBLE) AS est_cases FROM per_unit, total WHERE c > 0.005 * n""".replace(
    "\n, per_unit AS", ", per_unit AS", 1))
ACTIVE_UNITS_SQL = _q("""
SELECT ID_MUNICIP AS municipality_id, SEM_NOT AS year_week, CAST(count(DISTINCT ID_UNIDADE) AS DOUBLE) AS active_units
FROM clean WHERE SEM_NOT IS NOT NULL AND ID_UNIDADE >= 1000000 GROUP BY 1, 2""")
CITY_WEEK_TOTALS_SQL = _q("""
SELECT municipality_id, year_week, CAST(sum(cases) AS BIGINT) AS cases FROM valid GROUP BY 1, 2""")

REPORTING_DELAY_SQL = f"""
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_EXPORT_COLS} ORDER BY RECEIVED_AT, EXTRACT_ID) AS rn
    FROM notifications) WHERE rn = 1),
rows AS (
  SELECT ID_MUNICIP AS municipality_id, SEM_NOT AS year_week,
         CAST(CAST(RECEIVED_AT AS DATE) - DT_NOTIFIC AS INTEGER) AS d,
         CAST((SELECT max(CAST(RECEIVED_AT AS DATE)) FROM notifications) - DT_NOTIFIC AS INTEGER)
           - (6 - dayofweek(DT_NOTIFIC)) AS since_week
  FROM first
  WHERE ID_MUNICIP IN (SELECT municipality_id FROM municipalities)
    AND ID_UNIDADE IS NOT NULL AND ID_UNIDADE NOT IN ({_DENIED}) AND SEM_NOT IS NOT NULL)
SELECT municipality_id, year_week, count(*) AS notifications,
       CASE WHEN min(since_week) >= 7 THEN count(*) FILTER (WHERE d <= 7) END AS landed_7d,
       CASE WHEN min(since_week) >= 14 THEN count(*) FILTER (WHERE d <= 14) END AS landed_14d,
       CASE WHEN min(since_week) >= 28 THEN count(*) FILTER (WHERE d <= 28) END AS landed_28d,
       CASE WHEN min(since_week) >= 56 THEN count(*) FILTER (WHERE d <= 56) END AS landed_56d,
       CAST(max(d) AS INTEGER) AS max_delay_days
FROM rows GROUP BY 1, 2"""
