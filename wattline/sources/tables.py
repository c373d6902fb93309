"""Readers for the stored tables.

Each reader is a plain Parquet scan; Catalyst prunes the columns a job does
not use and pushes its filters into the scan, so nothing here selects early.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS = "meter_readings"
UPLOADS = "uploads"
METERS = "meters"
SITES = "sites"
SITE_ASSIGNMENTS = "site_assignments"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw logger lines: one row per line of an uploaded file."""
    return read_table(spark, base_dir, READINGS)


def read_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, UPLOADS)


def read_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, METERS)


def read_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SITES)


def read_site_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each meter was installed, from which day on."""
    return read_table(spark, base_dir, SITE_ASSIGNMENTS)
