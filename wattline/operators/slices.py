"""Plant KPIs of any period and slice, from stored results of single days.

`daily_slices` sums readings up by day, site, shift and load type in parts that
can be added again: sums with their counts, minima and maxima. A report of any
period, over all or by one of the three, needs only that small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.config import DEFAULTS, KpiParams
from wattline.functions import columns as C
from wattline.operators.kpis import n_rows, off_target_count, power_factor, usage
from wattline.operators.reports import with_shift, with_site

READING_COLUMNS = ("site_code", "load_type", "usage_kwh", "lagging_current_power_factor", "co2tco2")
SLICES = ("site", "shift", "load_type")


def daily_slices(settled: DataFrame, params: KpiParams = DEFAULTS) -> DataFrame:
    """One row for each day, site, shift and load type with readings, from
    settled readings with `READING_COLUMNS`."""
    r = with_shift(with_site(settled)).withColumns({
        "day": F.to_date("reading_time"), "month": C.month_start("reading_time"),
        "load_type": C.normalize_label("load_type")}).withColumnRenamed("shift_name", "shift")
    return r.groupBy("month", "day", *SLICES).agg(
        n_rows().alias("n_readings"), F.sum(usage()).alias("usage"), F.count(usage()).alias("n_usage"),
        F.min(usage()).alias("min_usage"), F.max(usage()).alias("max_usage"),
        F.sum(power_factor()).alias("factor"), F.count(power_factor()).alias("n_factor"),
        off_target_count(params).alias("n_off_target"),
        F.count_if(usage() > F.lit(params.peak_limit)).alias("n_above"),
        F.sum(C.nan_to_null("co2tco2")).alias("co2"))


def slice_report(daily: DataFrame, periods: Sequence[tuple[date, date]], params: KpiParams = DEFAULTS) -> DataFrame:
    """The KPIs of each period (first and last day, both included), over all
    readings and by site, shift and load type. A day in several periods counts
    in each. Only the months of the periods are read."""
    def within(column: str, first: date, last: date) -> Column:
        return F.col(column).between(F.lit(first), F.lit(last))

    stored, chosen = F.lit(False), []
    for start, end in periods:
        stored |= within("month", start.replace(day=1), end)
        chosen.append(F.when(within("day", start, end), F.lit(start)))
    rows = daily.where(stored).withColumn("period_start", F.explode(F.filter(
        F.array(*chosen), lambda p: p.isNotNull())))
    # the one column that a grouping keeps leaves its bit unset
    by, value = F.lit("all"), F.lit(None).cast("string")
    for i, name in enumerate(SLICES):
        kept = F.grouping_id().bitwiseAND(F.lit(1 << (len(SLICES) - 1 - i))) == 0
        by, value = F.when(kept, F.lit(name)).otherwise(by), F.when(kept, F.col(name)).otherwise(value)
    total = lambda name: F.sum(name)
    return rows.groupingSets([["period_start"], *[["period_start", s] for s in SLICES]], "period_start", *SLICES).agg(
        by.alias("slice_by"), value.alias("slice"), total("n_readings").alias("n_readings"),
        F.count_distinct("day").alias("observed_days"), total("usage").alias("total_usage"),
        F.min("min_usage").alias("min_usage"), F.max("max_usage").alias("max_usage"),
        F.try_divide(total("usage"), F.count_distinct(F.when(F.col("n_usage") > 0, F.col("day")))).alias("avg_daily_usage"),
        (F.try_divide(total("factor"), total("n_factor")) / 100).alias("avg_power_factor"),
        (total("n_off_target") * F.lit(params.interval_hours)).alias("off_target_hours"),
        total("n_above").alias("peak_exceedances"), total("co2").alias("total_co2")).drop(*SLICES)
