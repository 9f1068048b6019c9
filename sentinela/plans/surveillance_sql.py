"""Reference SQL for the surveillance jobs, for DuckDB over the same tables (see ``jobs_sql``)."""

from __future__ import annotations

from sentinela.operators.drift import CODED_COLUMNS
from sentinela.plans.jobs_sql import with_common_tables
from sentinela.schema import DENIED_UNITS, EXPORT_COLUMNS, MIN_UNIT_ID

NOWCAST_SQL = f"""
WITH first AS (
  SELECT {", ".join(EXPORT_COLUMNS)}, min(RECEIVED_AT) AS landed
  FROM notifications
  WHERE ID_MUNICIP IN (SELECT municipality_id FROM municipalities) AND ID_UNIDADE IS NOT NULL
    AND ID_UNIDADE NOT IN ({", ".join(map(str, DENIED_UNITS))}) AND SEM_NOT IS NOT NULL AND trunc(ID_UNIDADE) >= {MIN_UNIT_ID}
  GROUP BY ALL HAVING min(RECEIVED_AT) < TIMESTAMPTZ '2016-04-03 00:00:00+00'),
placed AS (
  SELECT ID_MUNICIP AS municipality_id, CAST(landed AS DATE) AS landed, DT_NOTIFIC - CAST(dayofweek(DT_NOTIFIC) AS INTEGER) AS week_start FROM first),
aged AS (
  SELECT municipality_id, week_start, (DATE '2016-04-03' - week_start) // 7 - 1 AS age, greatest(0, (landed - week_start) // 7) AS delay FROM placed),
old AS (SELECT delay FROM aged WHERE age >= 52 AND delay <= 52),
recent AS (SELECT municipality_id, week_start, age, count(*) AS reported FROM aged WHERE age BETWEEN 0 AND 51 GROUP BY ALL),
shares AS (
  SELECT a.range AS age, (SELECT count(*) FROM old WHERE delay <= a.range) / (SELECT nullif(count(*), 0) FROM old) AS completeness FROM range(52) a)
SELECT municipality_id, week_start, reported, completeness, reported / nullif(completeness, 0) AS estimated
FROM recent JOIN shares USING (age)"""

_CELLS = " UNION ALL ".join(f"SELECT EXTRACT_ID AS extract_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM notifications" for c in CODED_COLUMNS)
EXTRACT_DRIFT_SQL = f"""
WITH cells AS ({_CELLS}),
counts AS (SELECT extract_id, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
sizes AS (SELECT extract_id, column_name, sum(n) AS notifications FROM counts GROUP BY ALL),
sums AS (
  SELECT *, sum(notifications) OVER (PARTITION BY column_name ORDER BY extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM sizes),
grid AS (
  SELECT s.*, v.value, coalesce(c.n, 0) AS n
  FROM sums s JOIN (SELECT DISTINCT column_name, value FROM counts) v USING (column_name)
  LEFT JOIN counts c ON c.extract_id = s.extract_id AND c.column_name = s.column_name AND c.value IS NOT DISTINCT FROM v.value),
seen AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY column_name, value ORDER BY extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM grid)
SELECT extract_id, column_name, CAST(any_value(notifications) AS BIGINT) AS notifications,
       CAST(sum(n) FILTER (WHERE value IS NULL) AS BIGINT) AS missing_or_null,
       count(*) FILTER (WHERE value IS NOT NULL AND n > 0 AND earlier = 0) AS new_values,
       sum(abs(n / notifications - earlier / before)) / 2 AS distance
FROM seen GROUP BY 1, 2"""
EXTRACT_DRIFT_SQL = f"""
SELECT extract_id, column_name, notifications, coalesce(missing_or_null, 0) AS missing, new_values, distance FROM ({EXTRACT_DRIFT_SQL})"""

INCIDENCE_CHANNEL_SQL = with_common_tables("""
SELECT municipality_id, year_week, year, week, cases, population, """ + ", ".join(
    f"{c} * 100000 / CASE WHEN population > 0 THEN population END AS {'rate' if c == 'cases' else c}"
    for c in ("cases", "q1", "q3", "fence_lo", "fence_hi", "whisker_lo", "whisker_hi")) + """
FROM channel_carling JOIN municipalities USING (municipality_id)""")

# The common tables with every countable row moved to its municipality of residence.
RESIDENCE_CHANNEL_SQL = with_common_tables("SELECT * FROM channel_carling").replace("WITH", """
WITH notifications AS (
  SELECT * REPLACE (ID_MN_RESI AS ID_MUNICIP) FROM memory.main.notifications WHERE trunc(ID_UNIDADE) >= 1000000),""", 1)
