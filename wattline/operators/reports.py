"""Site and meter reports over current (corrected) readings.

Inputs carry `reading_time` and are usually the output of
`current.current_readings`; `site` is the normalized site code. All reports
are aggregates keyed on small groups (site, day, shift, meter, hour), so
partial aggregation absorbs a hot site or meter before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULTS, KpiParams
from wattline.functions import columns as C
from wattline.operators import kpis
from wattline.operators.series import daily_totals, moving_average_calendar


def with_site(df: DataFrame) -> DataFrame:
    return df.withColumn("site", C.normalize_site("site_code"))


def with_shift(df: DataFrame, ts: str = "reading_time") -> DataFrame:
    return df.withColumn("shift_name", C.shift_name(F.hour(ts)))


def load_type_mix(readings: DataFrame) -> DataFrame:
    """How each site's readings split across load types within each shift."""
    r = with_shift(with_site(readings.where(F.col("reading_time").isNotNull())))
    g = (r.groupBy("site", "shift_name", C.normalize_label("load_type").alias("load_type"))
         .agg(F.count(F.lit(1)).alias("n_readings")))
    total = F.sum("n_readings").over(Window.partitionBy("site", "shift_name"))
    return g.withColumn("share", F.col("n_readings") / total)


def hourly_load_profile(current: DataFrame) -> DataFrame:
    """Mean usage by hour of day per meter, weekdays and weekends apart (from
    the time itself, not the reported label)."""
    t = F.col("reading_time")
    kind = F.when(F.dayofweek(t).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (current.groupBy("meter_id", kind.alias("day_kind"), F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg(kpis.usage()).alias("mean_usage")))


def shift_comparison(current: DataFrame, params: KpiParams = DEFAULTS) -> DataFrame:
    r = with_shift(with_site(current))
    g = (r.groupBy("site", F.to_date("reading_time").alias("day"), "shift_name")
         .agg(F.count(F.lit(1)).alias("n_readings"),
              F.sum(kpis.usage()).alias("total_usage"),
              F.avg(kpis.usage()).alias("mean_usage")))
    g = g.withColumn("target", C.shift_target("shift_name", params.shift_targets))
    return g.withColumn("ratio", F.col("mean_usage") / F.col("target"))


def site_daily_rollup(current: DataFrame, params: KpiParams = DEFAULTS) -> DataFrame:
    r = with_site(current)
    return (r.groupBy("site", F.to_date("reading_time").alias("day"))
            .agg(F.count_distinct("meter_id").alias("n_meters"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.sum(kpis.usage()).alias("total_usage"),
                 F.sum(C.nan_to_null("co2tco2")).alias("total_co2"),
                 F.max(kpis.usage()).alias("max_usage"),
                 kpis.off_target_hours_expr(params).alias("off_target_hours")))


def monthly_site_report(current: DataFrame, params: KpiParams = DEFAULTS) -> DataFrame:
    r = with_site(current).withColumn("month", C.month_start("reading_time"))
    monthly = r.groupBy("site", "month").agg(
        F.sum(kpis.usage()).alias("total_usage"),
        F.sum(C.nan_to_null("co2tco2")).alias("total_co2"),
        F.count_if(kpis.usage() > F.lit(params.peak_limit)).alias("n_above_480"),
        kpis.off_target_hours_expr(params).alias("off_target_hours"))
    joined = kpis.with_previous_month(monthly, ["site"])
    return joined.select("site", "month", "total_usage", "total_co2", "n_above_480",
                         "off_target_hours", "previous_usage",
                         kpis.change_ratio().alias("change_ratio"))


def top_meters_by_usage(current: DataFrame, n: int = 10) -> DataFrame:
    """The n largest-consuming meters of each site. The ranking runs over
    one row per (site, meter), and the row_number limit is applied per
    partition before the shuffle."""
    totals = (with_site(current).groupBy("site", "meter_id")
              .agg(F.sum(kpis.usage()).alias("total_usage"))
              .where(F.col("total_usage").isNotNull()))
    w = Window.partitionBy("site").orderBy(F.col("total_usage").desc(), F.col("meter_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("site", F.col("rank").cast("int"), "meter_id", "total_usage")


def peak_exceedances_by_limit(current: DataFrame, meters: DataFrame,
                              params: KpiParams = DEFAULTS) -> DataFrame:
    """Readings above each meter's own limit per month; meters without one
    (or missing from the registry) use the contract limit. The registry is
    joined as is: Spark broadcasts it only when its measured size allows."""
    limits = meters.select("meter_id", F.col("peak_limit_kwh").alias("_limit"))
    r = (current.join(limits, "meter_id", "left")
         .withColumn("peak_limit", F.coalesce("_limit", F.lit(float(params.peak_limit))))
         .withColumn("month", C.month_start("reading_time")))
    return r.groupBy("meter_id", "month").agg(
        F.max("peak_limit").alias("peak_limit"),
        F.count_if(kpis.usage() > F.col("peak_limit")).alias("n_above"),
        F.max(kpis.usage()).alias("max_usage"))


def weekly_trend_by_site(current: DataFrame) -> DataFrame:
    daily = daily_totals(with_site(current), ["site"])
    return moving_average_calendar(daily, ["site"])


def usage_anomaly_scores(current: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than `threshold` sample deviations from their meter's
    mean at that hour of day. The statistics are a grouped aggregate joined
    back on (meter, hour); AQE splits a skewed join key at run time."""
    r = current.where(kpis.usage().isNotNull()).withColumn("_hour", F.hour("reading_time"))
    stats = r.groupBy("meter_id", "_hour").agg(F.avg("usage_kwh").alias("mean"),
                                               F.stddev_samp("usage_kwh").alias("std"))
    stats = stats.where(F.col("std").isNotNull() & (F.col("std") != 0))
    scored = r.join(stats, ["meter_id", "_hour"]).withColumn(
        "z", (F.col("usage_kwh") - F.col("mean")) / F.col("std"))
    return scored.where(F.abs("z") > threshold).select(
        "meter_id", "reading_time", "usage_kwh", "mean", "std", "z")


def late_arrival_report(readings: DataFrame) -> DataFrame:
    """How many days after the reading day its line arrived (arrival date in
    UTC), per site and reading month."""
    r = with_site(readings.where(F.col("reading_time").isNotNull()))
    late = F.date_diff(C.utc_date("received_at"), F.to_date("reading_time"))
    r = r.withColumns({"_late": late, "month": C.month_start("reading_time")})
    return r.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_late") > 1).alias("n_late"),
        F.max("_late").cast("int").alias("max_lateness_days"))
