"""Jobs on the energy and demand of many meters together. The SQL constants
state the same results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import columns as C
from wattline.operators import demand, series, slices
from wattline.operators.current import settled_readings
from wattline.plans.monthly_jobs import SETTLED_SQL
from wattline.session import run_dir
from wattline.sources import sinks
from wattline.sources.tables import read_meters, read_readings, read_site_assignments, read_sites
from wattline.streaming.totals import UsageTotals


def energy_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    settled = settled_readings(read_readings(spark, base_dir), ["site_code", "usage_kwh"])
    return demand.energy_breakdown(settled, read_meters(spark, base_dir), read_sites(spark, base_dir))


ENERGY_BREAKDOWN_SQL = SETTLED_SQL + """
, named AS (SELECT s.month, s.meter_id, s.u, st.state, s.site, m.feeder_type
            FROM s LEFT JOIN sites st ON st.site_code = s.site LEFT JOIN meters m USING (meter_id))
, levels AS (
  SELECT month, 'total' AS level, NULL AS state, NULL AS site, NULL AS feeder_type,
         count(DISTINCT meter_id) AS n_meters, sum(u) AS total_usage FROM named GROUP BY month
  UNION ALL
  SELECT month, 'state', state, NULL, NULL, count(DISTINCT meter_id), sum(u) FROM named GROUP BY month, state
  UNION ALL
  SELECT month, 'site', state, site, NULL, count(DISTINCT meter_id), sum(u) FROM named GROUP BY month, state, site
  UNION ALL
  SELECT month, 'feeder', state, site, feeder_type, count(DISTINCT meter_id), sum(u) FROM named
  GROUP BY month, state, site, feeder_type)
SELECT l.*, l.total_usage / nullif(t.total_usage, 0) AS share
FROM levels l JOIN levels t ON t.month = l.month AND t.level = 'total'"""


def site_peak_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.site_peak_contributors(
        settled_readings(read_readings(spark, base_dir), ["site_code", "usage_kwh"]))


SITE_PEAK_CONTRIBUTORS_SQL = SETTLED_SQL + """
, parts AS (SELECT site, month, time_bucket(INTERVAL '15 minutes', t) AS slot, meter_id, sum(u) AS meter_usage
            FROM s WHERE u IS NOT NULL GROUP BY ALL)
, demand AS (SELECT site, month, slot, sum(meter_usage) AS site_demand FROM parts GROUP BY ALL)
, peaks AS (SELECT * FROM demand
            QUALIFY row_number() OVER (PARTITION BY site, month ORDER BY round(site_demand, 2) DESC, slot) = 1)
SELECT site, month, meter_id, slot AS peak_time, site_demand, meter_usage,
       meter_usage / nullif(site_demand, 0) AS share
FROM parts JOIN peaks USING (site, month, slot)"""


def complete_load_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.complete_load_curve(settled_readings(read_readings(spark, base_dir), ["usage_kwh"]))


COMPLETE_LOAD_CURVE_SQL = SETTLED_SQL + """
, measured AS (SELECT meter_id, time_bucket(INTERVAL '15 minutes', t) AS slot, arg_min(u, t) AS u
               FROM s WHERE u IS NOT NULL GROUP BY ALL)
, pairs AS (SELECT *, lead(slot) OVER w AS later, lead(u) OVER w AS later_u FROM measured
            WINDOW w AS (PARTITION BY meter_id ORDER BY slot))
SELECT meter_id, slot AS slot_time, u AS usage_kwh, FALSE AS estimated FROM measured
UNION ALL
SELECT meter_id, filled, u + (later_u - u) * epoch(filled - slot) / epoch(later - slot), TRUE
FROM (SELECT *, unnest(generate_series(slot + INTERVAL '15 minutes', later - INTERVAL '15 minutes',
                                       INTERVAL '15 minutes')) AS filled
      FROM pairs WHERE later - slot <= INTERVAL '1 hour')"""


def load_duration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.load_duration_curve(settled_readings(read_readings(spark, base_dir), ["site_code", "usage_kwh"]))


LOAD_DURATION_CURVE_SQL = SETTLED_SQL + """
, demand AS (SELECT site, time_bucket(INTERVAL '15 minutes', t) AS slot_time, round(sum(u), 2) AS demand_kwh
             FROM s WHERE u IS NOT NULL GROUP BY ALL)
SELECT site, row_number() OVER (PARTITION BY site ORDER BY demand_kwh DESC, slot_time) AS position, slot_time,
       demand_kwh, position / count(*) OVER (PARTITION BY site) AS time_share
FROM demand"""


def peak_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.peak_episodes(settled_readings(read_readings(spark, base_dir), ["usage_kwh"]),
                                read_meters(spark, base_dir))


PEAK_EPISODES_SQL = SETTLED_SQL + """
, m AS (SELECT s.meter_id, t, u, coalesce(peak_limit_kwh, 480) AS peak,
               lag(t) OVER w AS last_t, lag(u > coalesce(peak_limit_kwh, 480)) OVER w AS last_above
        FROM s LEFT JOIN meters USING (meter_id) WHERE u IS NOT NULL WINDOW w AS (PARTITION BY s.meter_id ORDER BY t))
, e AS (SELECT *, count(*) FILTER (WHERE NOT coalesce(last_above AND t - last_t <= INTERVAL '1 hour', FALSE))
                  OVER (PARTITION BY meter_id ORDER BY t) AS episode
        FROM m WHERE u > peak)
SELECT meter_id, min(t) AS episode_start, max(t) AS episode_end, count(*) AS n_readings, max(u) AS max_usage,
       sum(u - peak) AS excess_kwh
FROM e GROUP BY meter_id, episode"""


def registry_site_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.registry_site_energy(settled_readings(read_readings(spark, base_dir), ["site_code", "usage_kwh"]),
                                       read_site_assignments(spark, base_dir))


REGISTRY_SITE_ENERGY_SQL = SETTLED_SQL + """
, b AS (SELECT meter_id, valid_from, upper(trim(arg_max(site_code, assignment_id))) AS site
        FROM site_assignments GROUP BY meter_id, valid_from)
, placed AS (SELECT s.month, s.site AS reported, coalesce(b.site, s.site) AS registry, s.u
             FROM s ASOF LEFT JOIN b ON s.meter_id = b.meter_id AND CAST(s.t AS DATE) >= b.valid_from)
, parts AS (SELECT reported AS site, month, u AS reported_usage, 0 AS registry_usage, 0 AS moved_in,
                   CASE WHEN reported <> registry THEN u END AS moved_out FROM placed
            UNION ALL
            SELECT registry, month, 0, u, CASE WHEN reported <> registry THEN u END, 0 FROM placed)
SELECT site, month, coalesce(sum(reported_usage), 0) AS reported_usage, coalesce(sum(registry_usage), 0) AS registry_usage,
       coalesce(sum(moved_in), 0) AS moved_in, coalesce(sum(moved_out), 0) AS moved_out
FROM parts GROUP BY site, month"""


def trend_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test the weekly trend as a forecast of each meter's next day."""
    return series.trend_backtest(settled_readings(read_readings(spark, base_dir), ["usage_kwh"]))


TREND_FORECAST_BACKTEST_SQL = SETTLED_SQL + """
, daily AS (SELECT meter_id, CAST(t AS DATE) AS day, sum(u) AS total FROM s WHERE u IS NOT NULL GROUP BY ALL)
, tested AS (SELECT d.meter_id, d.day, d.total, avg(p.total) AS forecast
             FROM daily d JOIN daily p ON p.meter_id = d.meter_id AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL)
SELECT meter_id, count(*) AS n_days, avg(forecast - total) AS bias, avg(abs(forecast - total)) AS mean_abs_error,
       sum(abs(forecast - total)) / nullif(sum(total), 0) AS error_ratio
FROM tested GROUP BY meter_id"""


# Periods that the slice report answers by default, both ends included.
REPORT_PERIODS = ((date(2018, 1, 1), date(2018, 2, 1)), (date(2018, 3, 1), date(2018, 3, 31)))


def kpi_slice_report(spark: SparkSession, base_dir: str,
                     periods: Sequence[tuple[date, date]] = REPORT_PERIODS) -> DataFrame:
    """Store the results of single days, then answer the periods from them."""
    settled = settled_readings(read_readings(spark, base_dir), slices.READING_COLUMNS)
    target = run_dir(spark, "daily-slices")
    sinks.write_by_month(slices.daily_slices(settled), target)
    first, last = min(p[0] for p in periods), max(p[1] for p in periods)
    return slices.slice_report(sinks.read_snapshot(spark, target, first, last), periods)


KPI_SLICE_REPORT_SQL = r"""
WITH r AS (
  SELECT *, strptime(date, '%d/%m/%Y %H:%M') AS t FROM meter_readings WHERE date IS NOT NULL)
, s AS (SELECT meter_id, t, upper(trim(min(site_code))) AS site, min(load_type) AS label,
               min(usage_kwh) FILTER (WHERE NOT isnan(usage_kwh)) AS u,
               min(co2tco2) FILTER (WHERE NOT isnan(co2tco2)) AS co2,
               min(lagging_current_power_factor) FILTER (WHERE NOT isnan(lagging_current_power_factor)) AS pf
        FROM (SELECT *, rank() OVER (PARTITION BY meter_id, t ORDER BY received_at DESC, upload_id DESC) AS place FROM r)
        WHERE place = 1 GROUP BY meter_id, t)
, named AS (
  SELECT *, CAST(t AS DATE) AS day,
         CASE WHEN hour(t) BETWEEN 6 AND 13 THEN 'Turno A' WHEN hour(t) BETWEEN 14 AND 21 THEN 'Turno B'
              ELSE 'Turno C' END AS shift,
         array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(
           label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '\pL+|\PL+'), lambda w: upper(w[1]) || w[2:]), '') AS load
  FROM s)
, periods AS (SELECT * FROM (VALUES (DATE '2018-01-01', DATE '2018-02-01'), (DATE '2018-03-01', DATE '2018-03-31'))
              v(period_start, period_end))
, sliced AS (
  SELECT period_start, k.slice_by, k.slice, n.*
  FROM named n JOIN periods ON day BETWEEN period_start AND period_end,
       LATERAL (SELECT 'all' AS slice_by, NULL AS slice UNION ALL SELECT 'site', n.site
                UNION ALL SELECT 'shift', n.shift UNION ALL SELECT 'load_type', n.load) k)
SELECT period_start, slice_by, slice, count(*) AS n_readings, count(DISTINCT day) AS observed_days,
       sum(u) AS total_usage, min(u) AS min_usage, max(u) AS max_usage,
       sum(u) / nullif(count(DISTINCT CASE WHEN u IS NOT NULL THEN day END), 0) AS avg_daily_usage,
       avg(pf) / 100 AS avg_power_factor, 0.25 * count(*) FILTER (WHERE pf < 92) AS off_target_hours,
       count(*) FILTER (WHERE u > 480) AS peak_exceedances, sum(co2) AS total_co2
FROM sliced GROUP BY ALL"""


def refresh_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the lines of each month of arrival, one after the other, and
    list the daily totals that each delivery added or changed."""
    readings, arrival = read_readings(spark, base_dir), F.col("received_at")
    totals = UsageTotals(spark, run_dir(spark, "daily-usage"), digits=2)
    arrived = F.trunc(C.utc_date("received_at"), "month")
    for month in sorted(r[0] for r in readings.select(arrived).distinct().collect()):
        start = datetime(month.year, month.month, 1, tzinfo=UTC)
        end = (start + timedelta(days=31)).replace(day=1)
        totals.update(month.isoformat(), readings.where((arrival >= F.lit(start)) & (arrival < F.lit(end))))
    return totals.changes().select(
        F.col("delivery").cast("date").alias("delivery"), "meter_id", "day", "n_readings", "total_usage",
        "previous_readings", "previous_usage")


REFRESH_DAILY_USAGE_SQL = """
WITH r AS (
  SELECT meter_id, upload_id, received_at, CAST(date_trunc('month', received_at) AS DATE) AS arrived,
         strptime(date, '%d/%m/%Y %H:%M') AS t, CASE WHEN NOT isnan(usage_kwh) THEN usage_kwh END AS u
  FROM meter_readings)
, known AS (  -- the lines received up to each delivery
  SELECT d.delivery, r.* FROM r JOIN (SELECT DISTINCT arrived AS delivery FROM r) d ON r.arrived <= d.delivery
  WHERE t IS NOT NULL)
, current AS (SELECT delivery, meter_id, t, min(u) AS u
              FROM (SELECT *, rank() OVER (PARTITION BY delivery, meter_id, t
                                           ORDER BY received_at DESC, upload_id DESC) AS place FROM known)
              WHERE place = 1 GROUP BY ALL)
, totals AS (SELECT delivery, meter_id, CAST(t AS DATE) AS day, count(*) AS n_readings, round(sum(u), 2) AS total_usage
             FROM current GROUP BY ALL)
, steps AS (SELECT *, lag(n_readings) OVER w AS previous_readings, lag(total_usage) OVER w AS previous_usage
            FROM totals WINDOW w AS (PARTITION BY meter_id, day ORDER BY delivery))
SELECT * FROM steps
WHERE previous_readings IS DISTINCT FROM n_readings OR previous_usage IS DISTINCT FROM total_usage"""
