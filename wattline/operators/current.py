"""Resolving repeated and re-sent lines into current readings.

A reading is identified by (meter_id, reading time). Repeats inside a file
and re-sent files give several lines per reading; the latest arrival
(received_at, then upload_id) is the current one.

The resolution is one aggregation keyed on (meter_id, reading_time): the
partial aggregate collapses copies inside each input partition before the
shuffle, and since the key includes the reading time, no meter - however
large its share of the data - concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import columns as C
from wattline.operators.cleaning import with_reading_time

KEY = ("meter_id", "reading_time")


def current_readings(readings: DataFrame, ts: str = "reading_time",
                     count_versions: bool = True) -> DataFrame:
    """One row per (meter_id, reading time): the row of the latest arrival.

    `readings` must carry the parsed reading time in `ts`; rows without one
    are left out. Ties on (received_at, upload_id) keep an arbitrary but
    deterministic copy. `n_versions` counts every line of the reading.
    """
    rest = [c for c in readings.columns if c not in ("meter_id", ts, "received_at", "upload_id")]
    winner = F.max(F.struct("received_at", "upload_id", *rest)).alias("_w")
    aggs = [winner]
    if count_versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    resolved = readings.where(F.col(ts).isNotNull()).groupBy("meter_id", ts).agg(*aggs)
    out = resolved.select("meter_id", ts, "_w.*", *(["n_versions"] if count_versions else []))
    return out


# Columns carried into current readings by default: what the KPIs and
# reports use. The winner is chosen with one struct per reading, and Spark
# cannot prune fields out of an aggregated struct, so long free-text columns
# (operator notes) stay out unless asked for.
CURRENT_COLUMNS = ("meter_id", "site_code", "upload_id", "date", "usage_kwh", "co2tco2",
                   "lagging_current_power_factor", "leading_current_power_factor",
                   "load_type", "received_at")


def current_from_raw(raw: DataFrame, columns=CURRENT_COLUMNS) -> DataFrame:
    """Current readings straight from raw lines: parsed time, NaN power
    factors as null, labels as sent. Only `columns` are carried."""
    with_t = with_reading_time(raw.select(*columns)).drop("date")
    return current_readings(with_t).withColumns({
        "lagging_current_power_factor": C.nan_to_null("lagging_current_power_factor"),
        "leading_current_power_factor": C.nan_to_null("leading_current_power_factor"),
    })


def arrival_value(value: Column, first: bool = False, among: Column | None = None) -> Column:
    """Aggregate: the value of the latest (or first) arrival, by received_at
    and then upload_id. Of several lines that tie on both, the smallest
    non-null value counts. `among` limits the choice to lines where it holds."""
    return arrival_line(value, first, among)["value"]


def arrival_line(value: Column, first: bool = False, among: Column | None = None) -> Column:
    """Aggregate: the line that `arrival_value` takes its value from, with `at`
    and `upload`, negative for the latest arrival."""
    sign = 1 if first else -1
    line = F.struct((F.unix_micros("received_at") * sign).alias("at"),
                    (F.col("upload_id") * sign).alias("upload"),
                    value.isNull().alias("missing"), value.alias("value"))
    return F.min(line if among is None else F.when(among, line))


def settled_readings(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (meter_id, reading_time) with `columns`, each as the latest
    arrival gives it and NaN as null. Unlike `current_readings`, lines tied on
    their arrival give one defined result, whatever the order of the rows."""
    types = dict(raw.dtypes)
    dated = with_reading_time(raw.where(F.col("date").isNotNull()))
    return dated.groupBy(*KEY).agg(*[
        arrival_value(C.nan_to_null(c) if types[c] == "double" else F.col(c)).alias(c)
        for c in columns])


def correction_audit(readings: DataFrame, ts: str = "reading_time") -> DataFrame:
    """Readings that arrived in more than one file, with the first and the
    latest usage value and whether the correction changed it."""
    usage = F.col("usage_kwh")
    g = (readings.where(F.col(ts).isNotNull())
         .groupBy("meter_id", F.col(ts).alias("reading_time"))
         .agg(F.count_distinct("upload_id").alias("n_uploads"),
              arrival_value(usage, first=True).alias("first_usage"),
              arrival_value(usage).alias("latest_usage")))
    return g.where(F.col("n_uploads") >= 2).withColumn(
        "changed", ~F.col("first_usage").eqNullSafe(F.col("latest_usage")))
