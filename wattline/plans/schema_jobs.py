"""Star-schema jobs: the dimensions, the fact, and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import dimensions as D
from wattline.operators.cleaning import normalize_labels
from wattline.operators.quality import row_counts
from wattline.plans.quality_jobs import cleaned
from wattline.session import run_dir
from wattline.sources import sinks
from wattline.sources.tables import read_readings

PREVIEW_ROWS = 33
# Database that holds the published star schema.
STAR_DATABASE = "plant_energy"


def _labels(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    """A column's labels; each spelling is normalized once."""
    return normalize_labels(read_readings(spark, base_dir).select(column).distinct(), [column])


def dim_load_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_load_type(_labels(spark, base_dir, "load_type"))


def dim_week_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_week_status(_labels(spark, base_dir, "week_status"))


def _served(spark: SparkSession, base_dir: str) -> None:
    """The generated dimensions serve the readings table; check it is there
    (a cheap schema read) so the job fails early on a wrong folder."""
    read_readings(spark, base_dir).schema


def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    _served(spark, base_dir)
    return D.dim_time(spark)


def dim_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    _served(spark, base_dir)
    return D.dim_shift(spark)


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    _served(spark, base_dir)
    return D.dim_date(spark)


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first calendar rows of the date dimension, in date order."""
    return dim_date(spark, base_dir).orderBy("date").limit(PREVIEW_ROWS)


def fact_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.fact_consumption(cleaned(spark, base_dir), D.dim_shift(spark))


def publish_star_schema(spark: SparkSession, base_dir: str, database: str = STAR_DATABASE) -> DataFrame:
    """Publish the six relations for all sessions and report their sizes, as
    read by their published names."""
    relations = sinks.publish_star_schema(spark, cleaned(spark, base_dir), database, run_dir(spark, "star-schema"))
    return row_counts(relations)


def scan_relation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish, then list the shift dimension by its published name."""
    sinks.publish_star_schema(spark, cleaned(spark, base_dir))
    return sinks.scan_relation(spark, "dim_shift").select(
        "time_key", "full_time", "shift_name", F.col("shift_period"))
