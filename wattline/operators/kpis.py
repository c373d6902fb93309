"""The plant KPIs as grouped aggregates over readings.

Every KPI takes readings carrying a parsed `reading_time` (see
`cleaning.with_reading_time`), drops rows without one, and groups by the
keys in `by` - per meter and day by default, which is how the plant's
dashboard slices them. Each aggregate is an ordinary Spark aggregate, so the
plan is a pruned scan, a partial aggregate, one shuffle on the group keys
and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULTS, TREND_DAYS, KpiParams
from wattline.functions import columns as C

METER_DAY = ("meter_id", "day")
METER_MONTH = ("meter_id", "month")


# ---------------------------------------------------------------------------
# Shared expressions
# ---------------------------------------------------------------------------

def usage() -> Column:
    return C.nan_to_null("usage_kwh")


def power_factor() -> Column:
    return C.nan_to_null("lagging_current_power_factor")


def n_rows() -> Column:
    return F.count(F.lit(1))


def off_target_count(p: KpiParams = DEFAULTS) -> Column:
    """Readings with power factor strictly below target; null and NaN don't count."""
    return F.count_if(power_factor() < F.lit(p.pf_threshold))


def off_target_hours_expr(p: KpiParams = DEFAULTS) -> Column:
    return off_target_count(p).cast("double") * F.lit(p.interval_hours)


def prepared(readings: DataFrame, ts: str = "reading_time") -> DataFrame:
    """Dated readings with their day and month."""
    return (readings.where(F.col(ts).isNotNull())
            .withColumns({"day": F.to_date(ts), "month": C.month_start(ts)}))


def _grouped(readings: DataFrame, by: Sequence[str], *aggs: Column) -> DataFrame:
    return prepared(readings).groupBy(*by).agg(*aggs)


# ---------------------------------------------------------------------------
# Simple per-group KPIs
# ---------------------------------------------------------------------------

def total_usage(readings: DataFrame, by: Sequence[str] = METER_DAY) -> DataFrame:
    return _grouped(readings, by, F.sum(usage()).alias("total_usage"))


def min_usage(readings: DataFrame, by: Sequence[str] = METER_DAY) -> DataFrame:
    return _grouped(readings, by, F.min(usage()).alias("min_usage"))


def peak_usage(readings: DataFrame, by: Sequence[str] = METER_DAY) -> DataFrame:
    return _grouped(readings, by, F.max(usage()).alias("peak_usage"))


def avg_usage(readings: DataFrame, by: Sequence[str] = METER_DAY) -> DataFrame:
    return _grouped(readings, by, F.avg(usage()).alias("avg_usage"))


def total_co2(readings: DataFrame, by: Sequence[str] = METER_DAY) -> DataFrame:
    return _grouped(readings, by, F.sum(C.nan_to_null("co2tco2")).alias("total_co2"))


def avg_power_factor(readings: DataFrame, by: Sequence[str] = METER_DAY) -> DataFrame:
    """Unweighted mean power factor as a fraction (0-1)."""
    return _grouped(readings, by, (F.avg(power_factor()) / 100).alias("avg_power_factor"))


def off_target_hours(readings: DataFrame, by: Sequence[str] = METER_DAY,
                     params: KpiParams = DEFAULTS) -> DataFrame:
    return _grouped(readings, by, off_target_hours_expr(params).alias("off_target_hours"))


def inefficiency_co2(readings: DataFrame, by: Sequence[str] = METER_DAY,
                     params: KpiParams = DEFAULTS) -> DataFrame:
    """CO2 attributed to low power factor: off-target hours times the factor."""
    return _grouped(readings, by, (off_target_hours_expr(params)
                                   * F.lit(params.emission_factor)).alias("inefficiency_co2"))


def monitored_hours(readings: DataFrame, by: Sequence[str] = METER_DAY,
                    params: KpiParams = DEFAULTS) -> DataFrame:
    return _grouped(readings, by, n_rows().alias("total_readings"),
                    (n_rows() * F.lit(params.interval_hours)).alias("total_hours"))


def calculated_hours(readings: DataFrame, by: Sequence[str] = METER_DAY) -> DataFrame:
    """Record count and count / 4, the dashboard's second form of monitored hours."""
    return _grouped(readings, by, n_rows().alias("total_records"),
                    (n_rows() / F.lit(4.0)).alias("total_calculated_hours"))


def performance_index(readings: DataFrame, by: Sequence[str] = METER_DAY,
                      params: KpiParams = DEFAULTS) -> DataFrame:
    """(readings - off-target hours) / readings, as the dashboard defines it,
    beside the consistent all-hours form (hours - off hours) / hours."""
    g = _grouped(readings, by, n_rows().alias("_n"), off_target_hours_expr(params).alias("_h"))
    hours = F.col("_n") * F.lit(params.interval_hours)
    return g.select(*by,
                    F.try_divide(F.col("_n") - F.col("_h"), F.col("_n")).alias("performance_index"),
                    F.try_divide(hours - F.col("_h"), hours).alias("hours_in_target_ratio"))


def peak_exceedances(readings: DataFrame, by: Sequence[str] = METER_DAY,
                     params: KpiParams = DEFAULTS) -> DataFrame:
    """Readings strictly above the contracted peak, over the whole day."""
    return _grouped(readings, by,
                    F.lit(float(params.peak_limit)).alias("peak_limit"),
                    F.count_if(usage() > F.lit(params.peak_limit)).alias("n_above"))


# ---------------------------------------------------------------------------
# Targets and deviations
# ---------------------------------------------------------------------------

def avg_daily_usage(readings: DataFrame, by: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Mean of daily totals over the days that have readings."""
    daily = _grouped(readings, (*by, "day"), F.sum(usage()).alias("_daily"))
    return daily.groupBy(*by).agg(F.avg("_daily").alias("avg_daily_usage"))


def financial_deviation(readings: DataFrame, by: Sequence[str] = ("meter_id",),
                        params: KpiParams = DEFAULTS) -> DataFrame:
    """(total - daily target x observed days) x tariff / divisor; positive is over."""
    g = _grouped(readings, by, F.sum(usage()).alias("total_usage"),
                 F.count_distinct("day").alias("observed_days"))
    dev = ((F.col("total_usage") - F.lit(params.financial_daily_target) * F.col("observed_days"))
           * F.lit(params.tariff) / F.lit(params.financial_divisor))
    return g.withColumn("financial_deviation", dev)


def target_deviation(readings: DataFrame, by: Sequence[str] = METER_MONTH,
                     params: KpiParams = DEFAULTS) -> DataFrame:
    g = _grouped(readings, by, F.sum(usage()).alias("total_usage"),
                 F.count_distinct("day").alias("observed_days"))
    return g.withColumn("target_deviation",
                        F.col("total_usage") - F.lit(params.daily_target) * F.col("observed_days"))


def dynamic_target(readings: DataFrame, by: Sequence[str] = METER_MONTH,
                   params: KpiParams = DEFAULTS) -> DataFrame:
    """Target of the observed days: daily target times days with readings."""
    g = _grouped(readings, by, F.count_distinct("day").alias("observed_days"))
    return g.withColumn("dynamic_target",
                        F.col("observed_days") * F.lit(params.daily_target))


def calendar_target(readings: DataFrame, by: Sequence[str] = ("meter_id",),
                    params: KpiParams = DEFAULTS) -> DataFrame:
    """Target over the whole active calendar span, days without readings included."""
    shift_sum = float(sum(params.shift_targets.values()))
    g = _grouped(readings, by, F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    days = (F.date_diff(F.col("last_day"), F.col("first_day")) + 1).cast("long")
    return (g.withColumn("calendar_days", days)
            .withColumn("calendar_target", F.col("calendar_days") * F.lit(shift_sum)))


# ---------------------------------------------------------------------------
# Shifts
# ---------------------------------------------------------------------------

def shift_means(readings: DataFrame, by: Sequence[str] = METER_DAY,
                params: KpiParams = DEFAULTS) -> DataFrame:
    """Mean reading per shift against the shift target."""
    r = prepared(readings).withColumn("shift_name", C.shift_name(F.hour("reading_time")))
    g = r.groupBy(*by, "shift_name").agg(F.avg(usage()).alias("mean_usage"))
    g = g.withColumn("target", C.shift_target("shift_name", params.shift_targets))
    return g.withColumn("ratio", F.col("mean_usage") / F.col("target"))


def worst_shift(readings: DataFrame, by: Sequence[str] = METER_DAY,
                params: KpiParams = DEFAULTS) -> DataFrame:
    """Per group, the shift whose mean reading is highest against its target.

    Ties go to the alphabetically first shift; a null ratio ranks last. Each
    group has at most three shift rows, so the ranking window is tiny.
    """
    g = shift_means(readings, by, params)
    w = Window.partitionBy(*by).orderBy(F.col("ratio").desc_nulls_last(), F.col("shift_name"))
    return (g.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*by, "shift_name", "mean_usage", "target"))


# ---------------------------------------------------------------------------
# Month over month
# ---------------------------------------------------------------------------

def with_previous_month(monthly: DataFrame, keys: Sequence[str], value: str = "total_usage",
                        previous: str = "previous_usage") -> DataFrame:
    """Attach the value of the immediately preceding calendar month, null when
    that month is absent. `monthly` has one row for each key and month."""
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy(*keys).orderBy(number).rangeBetween(-1, -1)
    return monthly.withColumn(previous, F.max(value).over(before))


def change_ratio(current: str = "total_usage", previous: str = "previous_usage") -> Column:
    p = F.col(previous)
    return F.when(p != 0, (F.col(current) - p) / p)


def month_over_month(readings: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    monthly = _grouped(readings, (*keys, "month"), F.sum(usage()).alias("total_usage"))
    joined = with_previous_month(monthly, keys)
    return joined.select(*keys, "month", "total_usage", "previous_usage",
                         change_ratio().alias("change_ratio"),
                         ((F.col("total_usage") - F.col("previous_usage")) / 1000)
                         .alias("delta_thousands"))


# ---------------------------------------------------------------------------
# The daily report
# ---------------------------------------------------------------------------

def daily_kpi_report(current: DataFrame, by: Sequence[str] = METER_DAY,
                     params: KpiParams = DEFAULTS) -> DataFrame:
    """The whole KPI set per meter and day in one aggregate over current readings."""
    off = off_target_hours_expr(params)
    g = _grouped(
        current, by,
        n_rows().alias("n_readings"),
        F.sum(usage()).alias("total_usage"),
        F.min(usage()).alias("min_usage"),
        F.max(usage()).alias("max_usage"),
        F.avg(usage()).alias("avg_usage"),
        (F.avg(power_factor()) / 100).alias("avg_power_factor"),
        off.alias("off_target_hours"),
        F.count_if(usage() > F.lit(params.peak_limit)).alias("peak_exceedances"),
        F.sum(C.nan_to_null("co2tco2")).alias("total_co2"),
    )
    return g.select(
        *by, "n_readings",
        (F.col("n_readings") * F.lit(params.interval_hours)).alias("hours"),
        "total_usage", "min_usage", "max_usage", "avg_usage", "avg_power_factor",
        "off_target_hours",
        (F.col("off_target_hours") * F.lit(params.emission_factor)).alias("inefficiency_co2"),
        F.try_divide(F.col("n_readings") - F.col("off_target_hours"), F.col("n_readings"))
        .alias("performance_index"),
        "peak_exceedances", "total_co2",
        (F.col("total_usage") - F.lit(params.daily_target)).alias("target_deviation"),
    )


# ---------------------------------------------------------------------------
# A chosen period
# ---------------------------------------------------------------------------

def period_kpis(settled: DataFrame, start: date, end: date, trend_days: int = TREND_DAYS,
                params: KpiParams = DEFAULTS) -> DataFrame:
    """Each meter's KPIs from `start` to `end`, both included, over one current
    reading per meter and time.

    The trends at both ends and the previous month look back before `start`;
    a meter without readings in the period has no row. Readings are summed up
    per meter and day first, so all figures come from one scan and a busy
    meter's readings are never gathered in one task.
    """
    previous = (start.replace(day=1) - timedelta(days=1)).replace(day=1)
    back = min(previous, start - timedelta(days=trend_days - 1))
    day, first, last = F.col("day"), F.lit(start), F.lit(end)
    daily = prepared(settled).where(day.between(F.lit(back), last)).groupBy("meter_id", "day").agg(
        n_rows().alias("n"), F.sum(usage()).alias("usage"), F.sum(power_factor()).alias("pf"),
        F.count(power_factor()).alias("n_pf"), off_target_count(params).alias("off"),
        F.count_if(usage() > F.lit(params.peak_limit)).alias("above"))

    def within(value: str) -> Column:
        return F.sum(F.when(day >= first, F.col(value)))

    def trend(at: date) -> Column:
        return F.avg(F.when(day.between(F.lit(at - timedelta(days=trend_days - 1)), F.lit(at)),
                            F.col("usage")))

    g = daily.groupBy("meter_id").agg(
        within("n").alias("n_readings"), F.count_if(day >= first).alias("observed_days"),
        within("usage").alias("total_usage"),
        (F.try_divide(within("pf"), within("n_pf")) / 100).alias("avg_power_factor"),
        (within("off") * F.lit(params.interval_hours)).alias("off_target_hours"),
        within("above").alias("peak_exceedances"),
        trend(start).alias("trend_start"), trend(end).alias("trend_end"),
        F.sum(F.when(F.trunc("day", "month") == F.lit(previous), F.col("usage"))).alias("previous_usage"))
    return g.where(F.col("n_readings").isNotNull()).select(
        "meter_id", "n_readings", "observed_days", "total_usage",
        (F.col("total_usage") - F.lit(params.daily_target) * F.col("observed_days"))
        .alias("target_deviation"), "avg_power_factor", "off_target_hours", "peak_exceedances",
        "trend_start", "trend_end", "previous_usage", change_ratio().alias("change_ratio"))
