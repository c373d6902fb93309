"""KPI jobs over the stored readings table.

Each job reads `meter_readings` under `base_dir`, parses reading times and
returns the KPI per meter (and day or month). The SQL constants state the
same results in plain SQL over the same tables; the test-suite runs them on
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import kpis
from wattline.operators.cleaning import with_reading_time
from wattline.operators.current import current_from_raw
from wattline.operators.series import weekly_trend as weekly_trend_op
from wattline.sources.tables import read_readings

# Dated rows of meter_readings with parsed time, day and month, NaN as null.
DATED_READINGS_SQL = """
WITH r AS (
  SELECT meter_id, upload_id, received_at,
         strptime(date, '%d/%m/%Y %H:%M') AS t,
         CAST(strptime(date, '%d/%m/%Y %H:%M') AS DATE) AS day,
         CAST(date_trunc('month', strptime(date, '%d/%m/%Y %H:%M')) AS DATE) AS month,
         CASE WHEN isnan(usage_kwh) THEN NULL ELSE usage_kwh END AS u,
         CASE WHEN isnan(lagging_current_power_factor) THEN NULL
              ELSE lagging_current_power_factor END AS pf,
         co2tco2 AS co2
  FROM meter_readings WHERE date IS NOT NULL)
"""


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_reading_time(read_readings(spark, base_dir))


def total_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.total_usage(_readings(spark, base_dir))


TOTAL_USAGE_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, sum(u) AS total_usage FROM r GROUP BY meter_id, day"""


def min_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.min_usage(_readings(spark, base_dir))


MIN_USAGE_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, min(u) AS min_usage FROM r GROUP BY meter_id, day"""


def peak_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.peak_usage(_readings(spark, base_dir))


PEAK_USAGE_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, max(u) AS peak_usage FROM r GROUP BY meter_id, day"""


def avg_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_usage(_readings(spark, base_dir))


AVG_USAGE_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, avg(u) AS avg_usage FROM r GROUP BY meter_id, day"""


def total_co2(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.total_co2(_readings(spark, base_dir))


TOTAL_CO2_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, sum(co2) AS total_co2 FROM r GROUP BY meter_id, day"""


def avg_power_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_power_factor(_readings(spark, base_dir))


AVG_POWER_FACTOR_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, avg(pf) / 100 AS avg_power_factor FROM r GROUP BY meter_id, day"""


def off_target_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.off_target_hours(_readings(spark, base_dir))


OFF_TARGET_HOURS_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, 0.25 * count(*) FILTER (WHERE pf < 92) AS off_target_hours
FROM r GROUP BY meter_id, day"""


def inefficiency_co2(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.inefficiency_co2(_readings(spark, base_dir))


INEFFICIENCY_CO2_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, 0.25 * count(*) FILTER (WHERE pf < 92) * 0.03 AS inefficiency_co2
FROM r GROUP BY meter_id, day"""


def monitored_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.monitored_hours(_readings(spark, base_dir))


MONITORED_HOURS_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, count(*) AS total_readings, count(*) * 0.25 AS total_hours
FROM r GROUP BY meter_id, day"""


def calculated_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.calculated_hours(_readings(spark, base_dir))


CALCULATED_HOURS_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, count(*) AS total_records, count(*) / 4.0 AS total_calculated_hours
FROM r GROUP BY meter_id, day"""


def performance_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.performance_index(_readings(spark, base_dir))


PERFORMANCE_INDEX_SQL = DATED_READINGS_SQL + """
, g AS (SELECT meter_id, day, count(*) AS n,
               0.25 * count(*) FILTER (WHERE pf < 92) AS h FROM r GROUP BY meter_id, day)
SELECT meter_id, day, (n - h) / n AS performance_index,
       (0.25 * n - h) / (0.25 * n) AS hours_in_target_ratio FROM g"""


def peak_exceedances(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.peak_exceedances(_readings(spark, base_dir))


PEAK_EXCEEDANCES_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, 480.0 AS peak_limit, count(*) FILTER (WHERE u > 480) AS n_above
FROM r GROUP BY meter_id, day"""


def avg_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_daily_usage(_readings(spark, base_dir))


AVG_DAILY_USAGE_SQL = DATED_READINGS_SQL + """
, d AS (SELECT meter_id, day, sum(u) AS total FROM r GROUP BY meter_id, day)
SELECT meter_id, avg(total) AS avg_daily_usage FROM d GROUP BY meter_id"""


def financial_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.financial_deviation(_readings(spark, base_dir))


FINANCIAL_DEVIATION_SQL = DATED_READINGS_SQL + """
, g AS (SELECT meter_id, sum(u) AS total_usage, count(DISTINCT day) AS observed_days
        FROM r GROUP BY meter_id)
SELECT meter_id, total_usage, observed_days,
       (total_usage - 12500 * observed_days) * 0.70 / 100 AS financial_deviation FROM g"""


def target_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.target_deviation(_readings(spark, base_dir))


TARGET_DEVIATION_SQL = DATED_READINGS_SQL + """
, g AS (SELECT meter_id, month, sum(u) AS total_usage, count(DISTINCT day) AS observed_days
        FROM r GROUP BY meter_id, month)
SELECT meter_id, month, total_usage, observed_days,
       total_usage - 980 * observed_days AS target_deviation FROM g"""


def dynamic_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.dynamic_target(_readings(spark, base_dir))


DYNAMIC_TARGET_SQL = DATED_READINGS_SQL + """
SELECT meter_id, month, count(DISTINCT day) AS observed_days,
       980.0 * count(DISTINCT day) AS dynamic_target FROM r GROUP BY meter_id, month"""


def calendar_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.calendar_target(_readings(spark, base_dir))


CALENDAR_TARGET_SQL = DATED_READINGS_SQL + """
, g AS (SELECT meter_id, min(day) AS first_day, max(day) AS last_day FROM r GROUP BY meter_id)
SELECT meter_id, first_day, last_day, (last_day - first_day) + 1 AS calendar_days,
       ((last_day - first_day) + 1) * 980.0 AS calendar_target FROM g"""


def worst_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.worst_shift(_readings(spark, base_dir))


WORST_SHIFT_SQL = DATED_READINGS_SQL + """
, s AS (SELECT meter_id, day,
               CASE WHEN hour(t) BETWEEN 6 AND 13 THEN 'Turno A'
                    WHEN hour(t) BETWEEN 14 AND 21 THEN 'Turno B' ELSE 'Turno C' END AS shift_name,
               u FROM r)
, g AS (SELECT meter_id, day, shift_name, avg(u) AS mean_usage,
               CASE shift_name WHEN 'Turno A' THEN 350.0 WHEN 'Turno B' THEN 380.0
                    ELSE 250.0 END AS target
        FROM s GROUP BY meter_id, day, shift_name)
SELECT meter_id, day, shift_name, mean_usage, target FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, day
                               ORDER BY mean_usage / target DESC NULLS LAST, shift_name) AS rn
  FROM g) WHERE rn = 1"""


def weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_trend_op(_readings(spark, base_dir))


WEEKLY_TREND_SQL = DATED_READINGS_SQL + """
, d AS (SELECT meter_id, day, sum(u) AS total FROM r GROUP BY meter_id, day)
, span AS (SELECT meter_id, min(day) AS f, max(day) AS l FROM d GROUP BY meter_id)
, cal AS (SELECT meter_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS anchor
          FROM span)
SELECT c.meter_id, c.anchor,
       (SELECT avg(total) FROM d WHERE d.meter_id = c.meter_id
          AND d.day BETWEEN c.anchor - 6 AND c.anchor) AS weekly_trend
FROM cal c"""


def month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.month_over_month(_readings(spark, base_dir))


MONTH_OVER_MONTH_SQL = DATED_READINGS_SQL + """
, m AS (SELECT meter_id, month, sum(u) AS total_usage FROM r GROUP BY meter_id, month)
SELECT a.meter_id, a.month, a.total_usage, b.total_usage AS previous_usage,
       CASE WHEN b.total_usage <> 0
            THEN (a.total_usage - b.total_usage) / b.total_usage END AS change_ratio,
       (a.total_usage - b.total_usage) / 1000 AS delta_thousands
FROM m a LEFT JOIN m b ON a.meter_id = b.meter_id
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def daily_kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.daily_kpi_report(current_from_raw(read_readings(spark, base_dir)))


# Current readings: per meter and time, the latest arrival.
CURRENT_READINGS_CTE = DATED_READINGS_SQL + """
, cur AS (SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY meter_id, t
                                   ORDER BY received_at DESC, upload_id DESC) AS rn
    FROM r) WHERE rn = 1)
"""

DAILY_KPI_REPORT_SQL = CURRENT_READINGS_CTE + """
, g AS (SELECT meter_id, day, count(*) AS n_readings, sum(u) AS total_usage,
               min(u) AS min_usage, max(u) AS max_usage, avg(u) AS avg_usage,
               avg(pf) / 100 AS avg_power_factor,
               0.25 * count(*) FILTER (WHERE pf < 92) AS off_target_hours,
               count(*) FILTER (WHERE u > 480) AS peak_exceedances,
               sum(co2) AS total_co2
        FROM cur GROUP BY meter_id, day)
SELECT meter_id, day, n_readings, n_readings * 0.25 AS hours, total_usage, min_usage,
       max_usage, avg_usage, avg_power_factor, off_target_hours,
       off_target_hours * 0.03 AS inefficiency_co2,
       (n_readings - off_target_hours) / n_readings AS performance_index,
       peak_exceedances, total_co2, total_usage - 980 AS target_deviation
FROM g"""
