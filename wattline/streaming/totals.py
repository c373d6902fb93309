"""Stored energy totals that each delivery of files brings up to date.

The lines of a delivery are stored once, one for each meter and reading time.
Then only the totals that they can change are computed anew, from all lines
received so far, and replaced in the stored table; months that a delivery
doesn't touch aren't read. Late files and corrections need no cut-off and no
state beyond these tables. Repeating a delivery, as after a lost executor or a
restart, writes the same files again and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.functions import columns as C
from wattline.operators.cleaning import with_reading_time
from wattline.operators.current import arrival_line, arrival_value
from wattline.session import store_once
from wattline.sources.sinks import folder_exists

_LINES = ("meter_id long, reading_time timestamp_ntz, received_at timestamp, upload_id long, "
          "site_code string, usage_kwh double, month date, delivery string")
#: The columns of delivered readings that totals depend on.
LINE_COLUMNS = ("meter_id", "site_code", "upload_id", "date", "usage_kwh", "received_at")
#: The columns that totals can be kept by, and their types.
KEY_TYPES = {"meter_id": "long", "day": "date", "site": "string", "window_start": "timestamp_ntz"}


def with_groups(lines: DataFrame) -> DataFrame:
    """Lines with their month and all columns that totals can be kept by."""
    return lines.withColumns({
        "month": C.month_start("reading_time"), "day": F.to_date("reading_time"),
        "site": C.normalize_site("site_code"),
        "window_start": F.date_trunc("hour", "reading_time").cast("timestamp_ntz")})


def read_if_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table, or none of its rows if nothing has been stored yet."""
    if folder_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_parts(df: DataFrame, path: str, *columns: str) -> None:
    """Write the partitions that `df` has rows of, in place of their earlier content."""
    (df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def latest_lines(lines: DataFrame, *groups: str) -> DataFrame:
    """One line for each meter and reading time: the latest arrival's. Of lines
    tied on their arrival, each column's smallest non-null value counts.
    `groups` names columns that follow from the meter and time, to keep. The
    site_code is left out where the lines have none."""
    # comparing lines takes most of the time, so they are compared once for all columns but the site
    line = arrival_line(C.nan_to_null("usage_kwh"))
    site = [arrival_value(F.col("site_code")).alias("site_code")] if "site_code" in lines.columns else []
    return lines.groupBy(*groups, "meter_id", "reading_time").agg(
        F.timestamp_micros(-line["at"]).alias("received_at"), (-line["upload"]).alias("upload_id"),
        *site, line["value"].alias("usage_kwh"))


def arrived_lines(readings: DataFrame) -> DataFrame:
    """The latest line of each meter and reading time among delivered readings.
    Dealt out by month and meter, lines move once: copies meet, and each task
    writes whole parts of a few months."""
    dated = with_reading_time(readings.where(F.col("date").isNotNull())).select(
        "reading_time", *[c for c in LINE_COLUMNS if c != "date" and c in readings.columns],
        C.month_start("reading_time").alias("month"))
    return latest_lines(dated.repartition("month", "meter_id"), "month")


class UsageTotals:
    """n_readings and total_usage for each group of `keys`, stored in `folder`.

    `scope` names the keys that the copies of one reading share. Totals that
    agree in them with a delivered line are computed anew: a correction may
    move a reading to another site, but never to another meter or time.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = ("meter_id", "day"),
                 scope: Sequence[str] | None = None, digits: int | None = None):
        self.spark, self.folder, self.keys = spark, folder, list(keys)
        self.scope, self.digits = list(scope or keys), digits
        groups = ", ".join(f"{k} {KEY_TYPES[k]}" for k in self.keys)
        self._totals = f"{groups}, n_readings long, total_usage double, month date"
        self._changes = (f"{groups}, n_readings long, total_usage double, previous_readings long, "
                         "previous_usage double, delivery string")

    def read(self) -> DataFrame:
        """The totals as of the last delivery."""
        return read_if_stored(self.spark, f"{self.folder}/totals", self._totals).drop("month")

    def changes(self) -> DataFrame:
        """The totals that each delivery added or changed, with those before."""
        return read_if_stored(self.spark, f"{self.folder}/changes", self._changes)

    def update(self, delivery: str, readings: DataFrame) -> None:
        """Take in the lines of a delivery, with their dates as text."""
        month, name = F.col("month"), F.col("delivery")
        arrived = arrived_lines(readings if "site" in self.keys else readings.drop("site_code"))
        (arrived.withColumn("delivery", F.lit(delivery)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "delivery").parquet(f"{self.folder}/lines"))
        lines = read_if_stored(self.spark, f"{self.folder}/lines", _LINES)
        delivered = with_groups(lines.where(name == delivery))
        months = [r["month"] for r in delivered.select("month").distinct().collect()]  # a few dozen at most
        if not months:
            return
        # a delivery has one line of each reading, so copies are only in months that others have lines of, too
        shared = [r["month"] for r in lines.where(month.isin(months) & (name != delivery))
                  .select("month").distinct().collect()]
        current = delivered.where(~month.isin(shared))
        touched = delivered.select(*self.scope).distinct()
        if shared:
            # hours or days alone are few, however many meters there are
            within = touched if "meter_id" in self.scope else F.broadcast(touched)
            # dealt out by meter and day, as the join does, copies meet and a day's total needs no further move
            known = (with_groups(lines.where(month.isin(shared))).join(within, self.scope, "left_semi")
                     .repartition("meter_id", "day"))
            current = current.unionByName(with_groups(latest_lines(known, "day")), allowMissingColumns=True)
        energy = F.sum("usage_kwh") if self.digits is None else F.round(F.sum("usage_kwh"), self.digits)
        fresh = current.groupBy("month", *self.keys).agg(
            F.count(F.lit(1)).alias("n_readings"), energy.alias("total_usage"))

        before = read_if_stored(self.spark, f"{self.folder}/totals", self._totals).where(month.isin(months))
        earlier = before.select(*self.keys, F.col("n_readings").alias("previous_readings"),
                                F.col("total_usage").alias("previous_usage"))
        same = F.col("n_readings").eqNullSafe(F.col("previous_readings")) & F.col("total_usage").eqNullSafe(
            F.col("previous_usage"))
        renewed = fresh.join(earlier, self.keys, "left").withColumn("changed", ~same)
        others = before.join(touched, self.scope, "left_anti").withColumn("changed", F.lit(False))
        after = store_once(renewed.unionByName(others, allowMissingColumns=True), "usage-totals")
        # listed before the totals are replaced, and never again for a repeated delivery
        listed = f"{self.folder}/changes/delivery={delivery}"
        if not folder_exists(self.spark, f"{listed}/_SUCCESS"):
            after.where("changed").drop("changed", "month").write.mode("overwrite").parquet(listed)
        write_parts(after.select(*self.keys, "n_readings", "total_usage", "month"), f"{self.folder}/totals", "month")


def first_alerts(spark: SparkSession, folder: str, delivery: str, readings: DataFrame, limit: float) -> None:
    """Store an alert for each meter and reading time above `limit` that has
    none from another delivery: the first line to arrive."""
    usage: Column = C.nan_to_null("usage_kwh")
    hot = with_reading_time(readings.where(F.col("date").isNotNull() & (usage > limit)))
    first = hot.groupBy("meter_id", "reading_time").agg(
        F.min(F.struct("received_at", "upload_id", "usage_kwh")).alias("_f")).select(
        "meter_id", "reading_time", F.col("_f.received_at").alias("alert_received_at"), "_f.upload_id", "_f.usage_kwh")
    raised = read_alerts(spark, folder).where(F.col("delivery") != delivery)
    fresh = first.join(raised, ["meter_id", "reading_time"], "left_anti").withColumn("delivery", F.lit(delivery))
    write_parts(store_once(fresh, "alerts"), folder, "delivery")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_if_stored(spark, folder, "meter_id long, reading_time timestamp_ntz, alert_received_at timestamp, "
                          "upload_id long, usage_kwh double, delivery string")
