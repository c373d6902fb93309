"""A backlog of logger CSV files whose headers differ.

Loggers of different makes spell, order and leave out columns in their own
way. Each file lies in a folder `upload_id=<id>`. Every file's first line says
where its columns stand; the lines are then read by place, so all files go
through one scan whatever their headers. A file that can't be loaded is set
aside whole, with its reason, and the others are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import columns as C
from wattline.session import run_dir
from wattline.sources.csv import CSV_OPTIONS, NULL_TOKENS
from wattline.sources.sinks import replace_folder

# Columns without which a file can't be checked, and another name in use.
NEEDED = ("date", "day_of_week", "week_status", "load_type")
OTHER_NAMES = {"co2_tco2": "co2tco2"}
NUMBERS = ("usage_kwh", "co2tco2", "lagging_current_power_factor")
LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


@dataclass
class LoggerLoad:
    """The stored rows and the files set aside (upload_id, reason)."""

    table: DataFrame
    set_aside: DataFrame


def real_time(text: Column) -> Column:
    """Day-first text as wall-clock time; null where it isn't a real time."""
    iso = F.regexp_replace(text, _TIME, "$3-$2-$1 $4:$5:00")
    return F.when(text.rlike(_TIME), iso.try_cast("timestamp_ntz"))


@contextmanager
def long_listings(spark: SparkSession) -> Iterator[None]:
    """Lets each task list many folders meanwhile. Usually thousands of tasks
    list one or a few each, and starting them takes longer than the load."""
    before = spark.conf.get(LISTING_KEY)
    spark.conf.set(LISTING_KEY, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_KEY, before)


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's column names and the reason to set it aside, if any."""
    with long_listings(spark):
        lines = spark.read.text(folder)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    first = lines.select("upload_id", "value", place.alias("at")).groupBy("upload_id").agg(
        F.min_by("value", "at").alias("header"))

    def name(raw: Column) -> Column:
        clean = C.renamed_col(C.clean_name_col(raw))
        for other, usual in OTHER_NAMES.items():
            clean = F.when(clean == other, F.lit(usual)).otherwise(clean)
        return clean

    named = first.select("upload_id", F.transform(F.split("header", ",", -1), name).alias("names"))
    lacking = F.array_except(F.array(*map(F.lit, NEEDED)), F.col("names"))
    used = F.filter("names", lambda n: n != "")
    return named.withColumn("reason", F.when(
        F.size(lacking) > 0, F.concat(F.lit("lacks "), F.array_join(lacking, ", "))).when(
        F.size(F.array_distinct(used)) < F.size(used), F.lit("names a column twice")))


def file_lines(spark: SparkSession, folder: str, headers: DataFrame) -> DataFrame:
    """The lines of loadable files: upload_id, date as text, and the typed
    measurements and label. Missing and empty fields are null."""
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    fields = [f"_{i}" for i in range(width)]
    # the given schema counts, not the names in the files' first lines
    with long_listings(spark):
        lines = (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true")
                 .schema(", ".join(f"{f} string" for f in fields) + ", upload_id long").csv(folder))
    known = lines.join(headers.where("reason IS NULL"), "upload_id")

    def field(name: str) -> Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        text = F.get(F.array(*fields), at - 1)
        return F.when(~text.isin(*NULL_TOKENS), text)

    return known.select(
        "upload_id", field("date").alias("date"),
        *[C.nan_to_null(field(n).cast("double")).alias(n) for n in NUMBERS],
        C.normalize_label(field("load_type")).alias("load_type"))


def load_logger_files(spark: SparkSession, folder: str, uploads: DataFrame,
                      target: str) -> LoggerLoad:
    """Load all files under `folder` into the table at `target`, replacing the
    earlier one, which stays as it was if the load fails. `uploads` names the
    meter of each upload. The files set aside are stored as
    `<target>-set-aside`."""
    staged = run_dir(spark, "logger-files")  # so that each file is read once
    file_headers(spark, folder).write.parquet(f"{staged}/headers")
    headers = spark.read.parquet(f"{staged}/headers")
    typed = file_lines(spark, folder, headers).withColumn("time", real_time(F.col("date")))
    typed.write.parquet(f"{staged}/lines")
    lines = spark.read.schema(typed.schema).parquet(f"{staged}/lines")
    unreal = lines.where(F.col("date").isNotNull() & F.col("time").isNull()).groupBy(
        "upload_id").agg(F.concat(F.lit("not a real time: "), F.min("date")).alias("reason"))
    aside = headers.where("reason IS NOT NULL").select("upload_id", "reason").unionByName(unreal)
    aside_at = f"{target.rstrip('/')}-set-aside"
    replace_folder(spark, aside_at, aside.write.parquet)
    stored_aside = spark.read.schema(aside.schema).parquet(aside_at)
    rows = (lines.join(stored_aside, "upload_id", "left_anti")
            .join(uploads.select("upload_id", "meter_id"), "upload_id")
            .select("upload_id", "meter_id", F.col("time").alias("date"), *NUMBERS, "load_type"))
    replace_folder(spark, target, rows.write.parquet)
    return LoggerLoad(spark.read.schema(rows.schema).parquet(target), stored_aside)
