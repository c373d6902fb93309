"""Streaming jobs over logger files as they arrive.

Sources are folders that files land in; Spark's file source tracks which
files it has read in the checkpoint. Every job runs with an
`availableNow` trigger, so a scheduler can start it periodically and each
run processes what has arrived since the last one.

Exactly-once results under restarts and lost executors come from two
standard pieces: the checkpoint (source offsets and operator state) and
sinks that are idempotent per micro-batch - the file sink's own log, or a
`foreachBatch` that overwrites the folder named after the batch id, so a
replayed batch rewrites the same files instead of adding to them. No row
passes through Python: batches are worked on with DataFrame operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattline.config import PEAK_LIMIT_KWH
from wattline.operators.cleaning import clean_readings
from wattline.streaming.totals import LINE_COLUMNS, UsageTotals, first_alerts, read_alerts

READINGS_SCHEMA = (
    "meter_id bigint, site_code string, upload_id bigint, date string, usage_kwh double, "
    "lagging_current_reactive_power_kvarh double, leading_current_reactive_power_kvarh double, "
    "co2tco2 double, lagging_current_power_factor double, leading_current_power_factor double, "
    "nsm bigint, week_status string, day_of_week string, load_type string, obs string, "
    "received_at timestamp")


def arrivals(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
             schema: StructType | str = READINGS_SCHEMA) -> DataFrame:
    """Stream of reading lines from Parquet files landing in `source_dir`,
    oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------------------
# Ingest: clean each line and append to a stored table
# ---------------------------------------------------------------------------

def ingest_readings(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Clean every arriving line as the batch load does and append it to the
    Parquet table at `target`. The file sink commits each batch in its own
    log, so a restart neither loses nor repeats a line."""
    cleaned = clean_readings(stream)
    _run(cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", target))


# ---------------------------------------------------------------------------
# Totals and alerts: each micro-batch is a delivery
# ---------------------------------------------------------------------------

def _run_batches(stream: DataFrame, checkpoint: str, take: Callable[[DataFrame, str], None]) -> None:
    """Hand each micro-batch to `take`, with its number as its name. A batch
    that is repeated after a failure has the same name and lines. A batch is read
    with all columns of its stream, so only those in use are left in it."""
    _run(stream.select(*LINE_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, number: take(batch, str(number))))


def _daily(spark: SparkSession, target: str) -> UsageTotals:
    return UsageTotals(spark, target)


def _hourly(spark: SparkSession, target: str) -> UsageTotals:
    return UsageTotals(spark, target, ("site", "window_start"), ("window_start",))


def maintain_daily_usage(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep per-meter daily totals current in the table at `target`."""
    _run_batches(stream, checkpoint, lambda batch, name: _daily(batch.sparkSession, target).update(name, batch))


def read_daily_usage(spark: SparkSession, target: str) -> DataFrame:
    return _daily(spark, target).read()


def maintain_hourly_site_usage(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Site energy in one-hour tumbling windows of reading time. A re-sent
    reading may move its energy to another site, so windows never close and
    late lines always count."""
    _run_batches(stream, checkpoint, lambda batch, name: _hourly(batch.sparkSession, target).update(name, batch))


def read_hourly_site_usage(spark: SparkSession, target: str) -> DataFrame:
    return _hourly(spark, target).read()


def raise_peak_alerts(stream: DataFrame, target: str, checkpoint: str,
                      limit: float = PEAK_LIMIT_KWH) -> None:
    """One alert per (meter, reading time) whose usage exceeds `limit`, from
    the first file that shows it; repeats and later corrections never
    re-alert or withdraw it."""
    _run_batches(stream, checkpoint, lambda batch, name: first_alerts(
        batch.sparkSession, target, name, batch, limit))


def read_peak_alerts(spark: SparkSession, target: str) -> DataFrame:
    return read_alerts(spark, target).drop("delivery")
