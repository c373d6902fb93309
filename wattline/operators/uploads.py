"""Checks on uploaded files and on the meter registry.

Header checks work on the stored first line of each file with Spark's
string and higher-order array functions; reconciliations aggregate the
readings per file or meter first and join the (much smaller) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline import config
from wattline.functions import columns as C


def header_names(uploads: DataFrame) -> DataFrame:
    """One row per comma-separated name of each file's header: upload_id,
    1-based position, raw_name, clean_name (the snake-case rule) and
    problem ('empty', 'collision' or null)."""
    names = uploads.select("upload_id", F.posexplode(F.split("header_line", ",", -1))
                           .alias("_pos", "raw_name"))
    names = names.withColumns({"position": (F.col("_pos") + 1).cast("int"),
                               "clean_name": C.clean_name_col("raw_name")})
    dup = F.count(F.lit(1)).over(Window.partitionBy("upload_id", "clean_name")) > 1
    problem = (F.when(F.col("clean_name") == "", F.lit("empty"))
               .when(dup, F.lit("collision")))
    return names.select("upload_id", "position", "raw_name", "clean_name",
                        problem.alias("problem"))


def renamed_header_names(uploads: DataFrame) -> DataFrame:
    """Clean header names after the business rename (weekstatus -> week_status)."""
    names = header_names(uploads)
    return names.select("upload_id", "position",
                        C.renamed_col("clean_name").alias("column_name"))


def header_conformance(uploads: DataFrame) -> DataFrame:
    """Cleaned header columns of each file and the required columns it lacks."""
    cleaned = F.transform(F.split("header_line", ",", -1),
                          lambda x: C.renamed_col(C.clean_name_col(x)))
    required = F.array(*[F.lit(c) for c in config.REQUIRED_COLUMNS])
    r = uploads.select("upload_id", "meter_id", cleaned.alias("columns"))
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("columns"), c))
    r = r.withColumn("missing", missing)
    conforming = ((F.size("missing") == 0)
                  & ~F.exists("columns", lambda x: x == "")
                  & (F.size(F.array_distinct("columns")) == F.size("columns")))
    return r.withColumn("conforming", conforming)


def upload_reconciliation(uploads: DataFrame, readings: DataFrame) -> DataFrame:
    """Expected versus arrived lines per uploaded file."""
    lines = readings.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                              F.count_distinct("date").alias("n_distinct_times"))
    r = uploads.select("upload_id", "meter_id", "expected_rows").join(lines, "upload_id", "left")
    n = F.coalesce("n_lines", F.lit(0)).cast("long")
    exp = F.col("expected_rows")
    status = (F.when(exp.isNull(), F.lit("no_expectation"))
              .when(exp == n, F.lit("match"))
              .when(n < exp, F.lit("short"))
              .otherwise(F.lit("excess")))
    return r.select("upload_id", "meter_id", "expected_rows", n.alias("n_lines"),
                    F.coalesce("n_distinct_times", F.lit(0)).cast("long").alias("n_distinct_times"),
                    status.alias("status"))


def unregistered_meters(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Meters sending readings that the registry lacks, with volume and span."""
    per_meter = readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("upload_id").alias("n_uploads"),
        F.min("reading_time").alias("first_reading"),
        F.max("reading_time").alias("last_reading"))
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def stale_meters(meters: DataFrame, readings: DataFrame, stale_days: int = config.STALE_DAYS) -> DataFrame:
    """Registered meters with no readings, or silent for more than
    `stale_days` before the data's last reading day."""
    dated = readings.where(F.col("reading_time").isNotNull())
    last = dated.groupBy("meter_id").agg(F.max("reading_time").alias("last_reading"))
    end_day = dated.select(F.max(F.to_date("reading_time"))).scalar()
    r = meters.select("meter_id", "site_code").join(last, "meter_id", "left")
    silent = F.date_diff(end_day, F.to_date("last_reading")).cast("int")
    return r.select("meter_id", "site_code", "last_reading", silent.alias("silent_days"),
                    (F.col("last_reading").isNull() | (silent > stale_days)).alias("stale"))


def booked_sites(assignments: DataFrame) -> DataFrame:
    """The site that the registry gives each meter, and the days `valid_from`
    (included) to `valid_until` (excluded, null for the last) on which it
    holds. Of several bookings for one day the last one counts."""
    booked = assignments.groupBy("meter_id", "valid_from").agg(
        F.max_by("site_code", "assignment_id").alias("_site"))
    until = F.lead("valid_from").over(Window.partitionBy("meter_id").orderBy("valid_from"))
    return booked.select("meter_id", "valid_from", until.alias("valid_until"),
                         C.normalize_site("_site").alias("registry_site"))


def join_booked_site(days: DataFrame, assignments: DataFrame, how: str = "inner") -> DataFrame:
    """Rows of a meter and `day` with the meter's `registry_site` of that day."""
    booked = booked_sites(assignments).withColumnRenamed("meter_id", "_meter")
    held = ((F.col("meter_id") == F.col("_meter")) & (F.col("day") >= F.col("valid_from"))
            & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))))
    return days.join(booked, held, how).drop("_meter", "valid_from", "valid_until")


def meter_registry_drift(readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Uploads whose lines name another site than the registry gives the meter
    for that day.

    Lines are counted per upload and day before they meet the meter's few
    bookings, so a busy meter brings little to the join.
    """
    lines = readings.where(F.col("reading_time").isNotNull()).groupBy(
        "upload_id", "meter_id", C.normalize_site("site_code").alias("reported_site"),
        F.to_date("reading_time").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    return join_booked_site(lines, assignments).where("reported_site <> registry_site").groupBy(
        "upload_id", "meter_id", "reported_site", "registry_site").agg(
        F.sum("_n").alias("n_lines"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
