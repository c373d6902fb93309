"""Energy and demand of many meters together: breakdowns, site peaks, overloads,
and load curves without short gaps. Readings are settled ones: one per meter and reading
time (see `current.settled_readings`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULTS, SLOT_SECONDS, KpiParams
from wattline.functions import columns as C
from wattline.operators.reports import with_site
from wattline.operators.uploads import join_booked_site

# Measured quarter hours at most this far apart have estimates between them.
FILL_SECONDS = 3600
# Readings further apart than this belong to different overloads.
EPISODE_SECONDS = 3600
# Levels of the energy breakdown, and the columns that each one is split by.
LEVELS = {"total": (), "state": ("state",), "site": ("state", "site"),
          "feeder": ("state", "site", "feeder_type")}


def slot_start(ts: str = "reading_time") -> Column:
    """The start of the quarter hour that a reading time falls in."""
    seconds = C.epoch_seconds_ntz(ts)
    return C.from_epoch_seconds_ntz(seconds - F.pmod(seconds, F.lit(SLOT_SECONDS)))


def energy_breakdown(settled: DataFrame, meters: DataFrame, sites: DataFrame) -> DataFrame:
    """Each month's energy in total, by state, by site and by feeder type.

    Readings are first summed up per month, site and meter, so the four levels
    are formed from a table of a few rows a meter. A meter that changed its site
    counts once wherever both sites are added up. States and feeder types that
    the registry lacks are groups of their own.
    """
    summed = with_site(settled).groupBy(
        C.month_start("reading_time").alias("month"), "site", "meter_id").agg(F.sum("usage_kwh").alias("usage"))
    named = (summed.join(sites.select(F.col("site_code").alias("site"), "state"), "site", "left")
             .join(meters.select("meter_id", "feeder_type"), "meter_id", "left"))
    split = LEVELS["feeder"]
    level = F.lit("feeder")
    for name, kept in LEVELS.items():
        # a set bit for each column that the level leaves out
        bits = sum(1 << (len(split) - 1 - i) for i, c in enumerate(split) if c not in kept)
        level = F.when(F.grouping_id() == bits, F.lit(name)).otherwise(level)
    totals = named.groupingSets([["month", *kept] for kept in LEVELS.values()], "month", *split).agg(
        level.alias("level"), F.count_distinct("meter_id").alias("n_meters"), F.sum("usage").alias("total_usage"))
    whole = F.max(F.when(F.col("level") == "total", F.col("total_usage"))).over(Window.partitionBy("month"))
    return totals.select("month", "level", *split, "n_meters", "total_usage",
                         F.when(whole != 0, F.col("total_usage") / whole).alias("share"))


def site_peak_contributors(settled: DataFrame) -> DataFrame:
    """The meters that make up each site's highest combined demand of a month.

    Demand is the usage of all the site's meters in a quarter hour, compared
    after rounding to 0.01 kWh; of equal peaks the earliest counts. The peaks,
    one a site and month, are joined back to the meters' parts.
    """
    parts = with_site(settled.where(F.col("usage_kwh").isNotNull())).groupBy(
        "site", slot_start().alias("slot"), "meter_id").agg(F.sum("usage_kwh").alias("meter_usage"))
    demand = parts.groupBy("site", "slot").agg(F.sum("meter_usage").alias("demand"))
    peaks = demand.groupBy("site", C.month_start("slot").alias("month")).agg(
        F.min(F.struct(-F.round("demand", 2), "slot", "demand")).alias("_peak")).select(
        "site", "month", F.col("_peak.slot").alias("slot"), F.col("_peak.demand").alias("site_demand"))
    return parts.join(peaks, ["site", "slot"]).select(
        "site", "month", "meter_id", F.col("slot").alias("peak_time"), "site_demand", "meter_usage",
        F.when(F.col("site_demand") != 0, F.col("meter_usage") / F.col("site_demand")).alias("share"))


def complete_load_curve(settled: DataFrame, fill_seconds: int = FILL_SECONDS) -> DataFrame:
    """Each meter's load by quarter hour, with short gaps filled in.

    A quarter hour's value is its earliest reading's. Between two measured ones
    at most `fill_seconds` apart (an hour or less), those in between are
    estimated on the line between the two. Longer gaps stay open.

    Neighbours are sought within one meter's day, so a meter with many readings
    is spread over many tasks; the last hour of a day also stands before the
    next day, for gaps across midnight.
    """
    measured = settled.where(F.col("usage_kwh").isNotNull()).groupBy(
        "meter_id", slot_start().alias("slot")).agg(F.min_by("usage_kwh", "reading_time").alias("usage"))
    day = F.to_date("slot")
    days = F.when(F.hour("slot") == 23, F.array(day, F.date_add(day, 1))).otherwise(F.array(day))
    order = Window.partitionBy("meter_id", "day").orderBy("slot")
    pairs = measured.withColumn("day", F.explode(days)).withColumns({
        "last": F.lag("slot").over(order), "last_usage": F.lag("usage").over(order)}).where(F.col("day") == day)
    steps = (C.seconds_between("slot", "last") / SLOT_SECONDS).cast("int")
    short = F.coalesce(steps.between(2, fill_seconds // SLOT_SECONDS), F.lit(False))

    def estimate(i: Column) -> Column:
        return F.struct(F.timestamp_add("SECOND", i * SLOT_SECONDS, F.col("last")).alias("slot_time"),
                        (F.col("last_usage") + (F.col("usage") - F.col("last_usage")) * i / steps).alias("usage_kwh"),
                        F.lit(True).alias("estimated"))

    own = F.array(F.struct(F.col("slot").alias("slot_time"), F.col("usage").alias("usage_kwh"),
                           F.lit(False).alias("estimated")))
    curve = F.when(short, F.concat(own, F.transform(F.sequence(F.lit(1), steps - 1), estimate))).otherwise(own)
    return pairs.select("meter_id", F.inline(curve))


def load_duration_curve(settled: DataFrame) -> DataFrame:
    """Each site's combined demand by quarter hour, from highest to lowest, with
    the share of quarter hours that reach it.

    Demand is compared after rounding to 0.01 kWh, equal demands in order of
    time. The windows run over one row per site and quarter hour, however many
    meters a site has.
    """
    demand = with_site(settled.where(F.col("usage_kwh").isNotNull())).groupBy(
        "site", slot_start().alias("slot_time")).agg(F.round(F.sum("usage_kwh"), 2).alias("demand_kwh"))
    site = Window.partitionBy("site")
    position = F.row_number().over(site.orderBy(F.desc("demand_kwh"), "slot_time")).cast("long")
    return demand.select("site", position.alias("position"), "slot_time", "demand_kwh",
                         (position / F.count(F.lit(1)).over(site)).alias("time_share"))


def peak_episodes(settled: DataFrame, meters: DataFrame, params: KpiParams = DEFAULTS,
                  gap_seconds: int = EPISODE_SECONDS) -> DataFrame:
    """Each overload of a meter: its successive readings above its limit, at
    most `gap_seconds` apart (less than a day). A meter without a limit of its
    own has the plant's contract limit.

    Runs are found within a meter's day, so a meter with many readings is spread
    over many tasks. Only the runs, a few a day, are then put together across
    midnight: the last reading of one day and the first of the next.
    """
    limits = meters.select("meter_id", C.nan_to_null("peak_limit_kwh").alias("_limit"))
    usage, over = F.col("usage_kwh"), F.col("usage_kwh") - F.col("_limit")
    measured = settled.where(usage.isNotNull()).join(limits, "meter_id", "left").select(
        "meter_id", "reading_time", "usage_kwh", F.to_date("reading_time").alias("_day"),
        F.coalesce("_limit", F.lit(float(params.peak_limit))).alias("_limit"))
    day = Window.partitionBy("meter_id", "_day").orderBy("reading_time")

    def near(later: str, earlier: str) -> Column:
        return C.seconds_between(later, earlier) <= gap_seconds

    marked = measured.withColumns({
        "_before": F.lag("reading_time").over(day), "_joined": F.lag(over > 0).over(day),
        "_closing": F.lead("reading_time").over(day).isNull()})
    opens = ~F.coalesce(F.col("_joined") & near("reading_time", "_before"), F.lit(False))
    runs = marked.where(over > 0).withColumn("_run", F.count_if(opens).over(day)).groupBy(
        "meter_id", "_day", "_run").agg(
        F.min("reading_time").alias("_start"), F.max("reading_time").alias("_end"),
        F.count(F.lit(1)).alias("_n"), F.max(usage).alias("_max"), F.sum(over).alias("_excess"),
        F.bool_or(F.col("_before").isNull()).alias("_opening"), F.bool_or("_closing").alias("_closing"))
    meter = Window.partitionBy("meter_id").orderBy("_start")
    continued = F.col("_opening") & F.col("_open_end") & near("_start", "_last_end")
    return runs.withColumns({"_last_end": F.lag("_end").over(meter), "_open_end": F.lag("_closing").over(meter)}).withColumn(
        "_episode", F.count_if(~F.coalesce(continued, F.lit(False))).over(meter)).groupBy("meter_id", "_episode").agg(
        F.min("_start").alias("episode_start"), F.max("_end").alias("episode_end"), F.sum("_n").alias("n_readings"),
        F.max("_max").alias("max_usage"), F.sum("_excess").alias("excess_kwh")).drop("_episode")


def registry_site_energy(settled: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each month's energy by the site where the registry places the meter that
    day, beside the site that its logger reported. Days before a meter's first
    booking stay with the reported site.

    Readings are summed up per meter, day and reported site before they meet
    the meter's few bookings.
    """
    days = with_site(settled).groupBy(
        "meter_id", F.to_date("reading_time").alias("day"), "site").agg(F.sum("usage_kwh").alias("usage"))
    placed = join_booked_site(days, assignments, "left").withColumn(
        "registry_site", F.coalesce("registry_site", "site"))
    moved = placed.groupBy(C.month_start("day").alias("month"), "site", "registry_site").agg(
        F.coalesce(F.sum("usage"), F.lit(0.0)).alias("usage"))
    usage, none, same = F.col("usage"), F.lit(0.0), F.col("site").eqNullSafe(F.col("registry_site"))
    away = F.when(same, none).otherwise(usage)

    def part(site: str, *values: Column) -> Column:
        names = ("reported_usage", "registry_usage", "moved_in", "moved_out")
        return F.struct(F.col(site).alias("site"), "month", *[v.alias(n) for n, v in zip(names, values)])

    both = F.array(part("site", usage, none, none, away), part("registry_site", none, usage, away, none))
    return moved.select(F.inline(both)).groupBy("site", "month").agg(
        *[F.sum(c).alias(c) for c in ("reported_usage", "registry_usage", "moved_in", "moved_out")])
