"""Site, meter and upload report jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import approx, reports, uploads
from wattline.operators.cleaning import with_reading_time
from wattline.operators.current import current_from_raw
from wattline.plans.kpi_jobs import CURRENT_READINGS_CTE, DATED_READINGS_SQL
from wattline.sources.tables import read_meters, read_readings, read_uploads


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_reading_time(read_readings(spark, base_dir))


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_from_raw(read_readings(spark, base_dir))


# Current readings with the normalized site code.
CURRENT_SITE_CTE = CURRENT_READINGS_CTE.replace(
    "SELECT meter_id, upload_id, received_at,",
    "SELECT meter_id, upload_id, received_at, upper(trim(site_code)) AS site,")


def load_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.load_type_mix(_readings(spark, base_dir))


def hourly_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_load_profile(_current(spark, base_dir))


HOURLY_LOAD_PROFILE_SQL = CURRENT_READINGS_CTE + """
SELECT meter_id, CASE WHEN dayofweek(t) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_kind,
       CAST(hour(t) AS INTEGER) AS hour, count(*) AS n_readings, avg(u) AS mean_usage
FROM cur GROUP BY ALL"""


def shift_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.shift_comparison(_current(spark, base_dir))


SHIFT_COMPARISON_SQL = CURRENT_SITE_CTE + """
, s AS (SELECT site, day,
               CASE WHEN hour(t) BETWEEN 6 AND 13 THEN 'Turno A'
                    WHEN hour(t) BETWEEN 14 AND 21 THEN 'Turno B' ELSE 'Turno C' END AS shift_name,
               u FROM cur)
SELECT site, day, shift_name, count(*) AS n_readings, sum(u) AS total_usage,
       avg(u) AS mean_usage,
       CASE shift_name WHEN 'Turno A' THEN 350.0 WHEN 'Turno B' THEN 380.0 ELSE 250.0 END AS target,
       avg(u) / CASE shift_name WHEN 'Turno A' THEN 350.0 WHEN 'Turno B' THEN 380.0
                 ELSE 250.0 END AS ratio
FROM s GROUP BY site, day, shift_name"""


def site_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.site_daily_rollup(_current(spark, base_dir))


SITE_DAILY_ROLLUP_SQL = CURRENT_SITE_CTE + """
SELECT site, day, count(DISTINCT meter_id) AS n_meters, count(*) AS n_readings,
       sum(u) AS total_usage, sum(co2) AS total_co2, max(u) AS max_usage,
       0.25 * count(*) FILTER (WHERE pf < 92) AS off_target_hours
FROM cur GROUP BY site, day"""


def monthly_site_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_site_report(_current(spark, base_dir))


MONTHLY_SITE_REPORT_SQL = CURRENT_SITE_CTE + """
, m AS (SELECT site, month, sum(u) AS total_usage, sum(co2) AS total_co2,
               count(*) FILTER (WHERE u > 480) AS n_above_480,
               0.25 * count(*) FILTER (WHERE pf < 92) AS off_target_hours
        FROM cur GROUP BY site, month)
SELECT a.site, a.month, a.total_usage, a.total_co2, a.n_above_480, a.off_target_hours,
       b.total_usage AS previous_usage,
       CASE WHEN b.total_usage <> 0
            THEN (a.total_usage - b.total_usage) / b.total_usage END AS change_ratio
FROM m a LEFT JOIN m b ON a.site = b.site
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def top_meters_by_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_meters_by_usage(_current(spark, base_dir))


TOP_METERS_BY_USAGE_SQL = CURRENT_SITE_CTE + """
, g AS (SELECT site, meter_id, sum(u) AS total_usage FROM cur GROUP BY site, meter_id
        HAVING sum(u) IS NOT NULL)
SELECT site, CAST(rank AS INTEGER) AS rank, meter_id, total_usage FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY total_usage DESC, meter_id) AS rank
  FROM g) WHERE rank <= 10"""


def peak_exceedances_by_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.peak_exceedances_by_limit(_current(spark, base_dir),
                                             read_meters(spark, base_dir))


PEAK_EXCEEDANCES_BY_LIMIT_SQL = CURRENT_READINGS_CTE + """
, j AS (SELECT cur.*, coalesce(m.peak_limit_kwh, 480.0) AS lim
        FROM cur LEFT JOIN meters m USING (meter_id))
SELECT meter_id, month, max(lim) AS peak_limit, count(*) FILTER (WHERE u > lim) AS n_above,
       max(u) AS max_usage
FROM j GROUP BY meter_id, month"""


def weekly_trend_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekly_trend_by_site(_current(spark, base_dir))


def usage_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.usage_anomaly_scores(_current(spark, base_dir))


USAGE_ANOMALY_SCORES_SQL = CURRENT_READINGS_CTE + """
, s AS (SELECT meter_id, hour(t) AS h, avg(u) AS mean, stddev_samp(u) AS std
        FROM cur WHERE u IS NOT NULL GROUP BY meter_id, hour(t))
SELECT c.meter_id, c.t AS reading_time, c.u AS usage_kwh, s.mean, s.std,
       (c.u - s.mean) / s.std AS z
FROM cur c JOIN s ON c.meter_id = s.meter_id AND hour(c.t) = s.h
WHERE c.u IS NOT NULL AND s.std IS NOT NULL AND s.std <> 0 AND abs((c.u - s.mean) / s.std) > 4"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_arrival_report(_readings(spark, base_dir))


LATE_ARRIVAL_REPORT_SQL = DATED_READINGS_SQL.replace(
    "SELECT meter_id, upload_id, received_at,",
    "SELECT meter_id, upload_id, received_at, upper(trim(site_code)) AS site,") + """
SELECT site, month, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - day > 1) AS n_late,
       CAST(max(CAST(timezone('UTC', received_at) AS DATE) - day) AS INTEGER) AS max_lateness_days
FROM r GROUP BY site, month"""


# --- uploads and the registry ----------------------------------------------

def standardize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.header_names(read_uploads(spark, base_dir))


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.renamed_header_names(read_uploads(spark, base_dir))


def header_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.header_conformance(read_uploads(spark, base_dir))


def upload_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.upload_reconciliation(read_uploads(spark, base_dir),
                                         read_readings(spark, base_dir))


UPLOAD_RECONCILIATION_SQL = """
WITH l AS (SELECT upload_id, count(*) AS n_lines, count(DISTINCT date) AS n_distinct_times
           FROM meter_readings GROUP BY upload_id)
SELECT u.upload_id, u.meter_id, u.expected_rows, coalesce(l.n_lines, 0) AS n_lines,
       coalesce(l.n_distinct_times, 0) AS n_distinct_times,
       CASE WHEN u.expected_rows IS NULL THEN 'no_expectation'
            WHEN u.expected_rows = coalesce(l.n_lines, 0) THEN 'match'
            WHEN coalesce(l.n_lines, 0) < u.expected_rows THEN 'short'
            ELSE 'excess' END AS status
FROM uploads u LEFT JOIN l USING (upload_id)"""


def unregistered_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.unregistered_meters(_readings(spark, base_dir), read_meters(spark, base_dir))


UNREGISTERED_METERS_SQL = """
SELECT meter_id, count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads,
       min(strptime(date, '%d/%m/%Y %H:%M')) AS first_reading,
       max(strptime(date, '%d/%m/%Y %H:%M')) AS last_reading
FROM meter_readings WHERE meter_id NOT IN (SELECT meter_id FROM meters)
GROUP BY meter_id"""


def stale_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.stale_meters(read_meters(spark, base_dir), _readings(spark, base_dir))


STALE_METERS_SQL = DATED_READINGS_SQL + """
, last AS (SELECT meter_id, max(t) AS last_reading FROM r GROUP BY meter_id)
, e AS (SELECT max(day) AS end_day FROM r)
SELECT m.meter_id, m.site_code, l.last_reading,
       CAST(e.end_day - CAST(l.last_reading AS DATE) AS INTEGER) AS silent_days,
       l.last_reading IS NULL OR e.end_day - CAST(l.last_reading AS DATE) > 7 AS stale
FROM meters m LEFT JOIN last l USING (meter_id) CROSS JOIN e"""


# --- approximate aggregates -------------------------------------------------

def approx_usage_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_usage_quantiles(_readings(spark, base_dir))


def approx_distinct_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_readings(_readings(spark, base_dir))


def approx_heavy_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_meters(read_readings(spark, base_dir))
