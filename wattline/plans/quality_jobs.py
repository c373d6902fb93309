"""Validation, profiling and inspection jobs over the stored readings.

These are the ETL's consistency and quality reports, each as its own job,
plus the line-level views (parsed times, normalized labels, ordered and
resolved readings) that a data team inspects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import cleaning, current, quality, series
from wattline.operators.dimensions import dim_shift, dim_time, fact_consumption
from wattline.plans.kpi_jobs import DATED_READINGS_SQL
from wattline.sources.tables import read_readings


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.with_reading_time(read_readings(spark, base_dir))


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ETL's cleaned rows: typed date, normalized labels, NaN as null."""
    return cleaning.clean_readings(read_readings(spark, base_dir))


# --- line-level views -------------------------------------------------------

def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    return r.select("meter_id", "upload_id", "date", "reading_time")


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_readings(spark, base_dir)
    return cleaning.normalize_labels(r).select(
        "meter_id", "upload_id", "date", "week_status", "day_of_week", "load_type")


def sort_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir).select(
        "meter_id", "reading_time", "received_at", "upload_id", "usage_kwh")
    out = cleaning.numbered(cleaning.sort_readings(r))
    return out.select("position", "meter_id", "reading_time", "received_at", "upload_id",
                      "usage_kwh")


def head_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _readings(spark, base_dir)
    return cleaning.head_tail(r).select(
        "meter_id", "part", F.col("position").cast("int").alias("position"), "reading_time",
        "received_at", "upload_id", "usage_kwh")


def current_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current.current_from_raw(read_readings(spark, base_dir))
    return cur.select("meter_id", "reading_time", "upload_id", "site_code", "usage_kwh",
                      "co2tco2", "lagging_current_power_factor",
                      "leading_current_power_factor", "load_type", "received_at",
                      "n_versions")


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return current.correction_audit(_readings(spark, base_dir))


CORRECTION_AUDIT_SQL = DATED_READINGS_SQL + """
, v AS (SELECT meter_id, t, received_at, upload_id, min(u) AS u
        FROM r GROUP BY meter_id, t, received_at, upload_id)
, g AS (SELECT meter_id, t, count(DISTINCT upload_id) AS n_uploads,
               arg_min_null(u, (received_at, upload_id)) AS first_usage,
               arg_max_null(u, (received_at, upload_id)) AS latest_usage
        FROM v GROUP BY meter_id, t)
SELECT meter_id, t AS reading_time, n_uploads, first_usage, latest_usage,
       first_usage IS DISTINCT FROM latest_usage AS changed
FROM g WHERE n_uploads >= 2"""


# --- the ETL's reports ----------------------------------------------------

def weekday_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.weekday_mismatches(_readings(spark, base_dir))


def cadence_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.cadence_histogram(_readings(spark, base_dir))


CADENCE_HISTOGRAM_SQL = DATED_READINGS_SQL + """
, g AS (SELECT date_diff('second', lag(t) OVER (PARTITION BY meter_id ORDER BY t), t) AS gap
        FROM r)
SELECT gap AS gap_seconds, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY gap"""


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_profile(cleaned(spark, base_dir))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_count(cleaned(spark, base_dir))


def describe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.describe_readings(read_readings(spark, base_dir))


DESCRIBE_READINGS_SQL = """
WITH v AS (
  UNPIVOT (SELECT usage_kwh, lagging_current_reactive_power_kvarh,
                  leading_current_reactive_power_kvarh, co2tco2, lagging_current_power_factor,
                  leading_current_power_factor, CAST(nsm AS DOUBLE) AS nsm FROM meter_readings)
  ON COLUMNS(*) INTO NAME "column" VALUE value),
w AS (SELECT "column", CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM v)
SELECT "column", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM w GROUP BY "column" """


def category_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    # each spelling is normalized once
    spelled = read_readings(spark, base_dir).select(*cleaning.LABEL_COLUMNS).distinct()
    return quality.category_domains(cleaning.normalize_labels(spelled))


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    shifts = dim_shift(spark)
    fact = fact_consumption(cleaned(spark, base_dir), shifts)
    return quality.row_counts({"fact_consumption": fact, "dim_time": dim_time(spark),
                               "dim_shift": shifts})


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.data_quality_report(read_readings(spark, base_dir))


def reading_issue_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reading_issue_flags(_readings(spark, base_dir))


# --- series completeness ---------------------------------------------------

def slot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.slot_completeness(_readings(spark, base_dir))


SLOT_COMPLETENESS_SQL = DATED_READINGS_SQL + """
SELECT meter_id, day, count(*) AS n_rows,
       count(DISTINCT t) FILTER (WHERE minute(t) % 15 = 0) AS n_slots,
       count(DISTINCT t) FILTER (WHERE minute(t) % 15 = 0) / 96.0 AS completeness,
       count(*) FILTER (WHERE minute(t) % 15 <> 0) AS n_off_grid
FROM r GROUP BY meter_id, day"""


def missing_slot_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.missing_slot_runs(_readings(spark, base_dir))


MISSING_SLOT_RUNS_SQL = DATED_READINGS_SQL + """
, s AS (SELECT DISTINCT meter_id, t FROM r WHERE minute(t) % 15 = 0)
, g AS (SELECT meter_id, lag(t) OVER (PARTITION BY meter_id ORDER BY t) AS p, t FROM s)
SELECT meter_id, p + INTERVAL 15 MINUTE AS run_start, t - INTERVAL 15 MINUTE AS run_end,
       CAST(date_diff('second', p, t) / 900 - 1 AS BIGINT) AS n_slots
FROM g WHERE date_diff('second', p, t) > 900"""


def outage_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.outage_sessions(_readings(spark, base_dir))


OUTAGE_SESSIONS_SQL = DATED_READINGS_SQL + """
, s AS (SELECT DISTINCT meter_id, t FROM r)
, g AS (SELECT meter_id, lag(t) OVER (PARTITION BY meter_id ORDER BY t) AS p, t FROM s)
SELECT meter_id, p AS outage_start, t AS outage_end, date_diff('second', p, t) AS gap_seconds
FROM g WHERE date_diff('second', p, t) > 3600"""

