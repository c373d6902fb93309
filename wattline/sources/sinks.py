"""Sinks: the stored readings table, a relational table, and the published
star schema.

Every writer replaces its target in full (schema included) and writes no
row index. A new load is written beside the stored one and takes its place
only once it is complete, so a failed load leaves the stored table as it was.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import columns as C
from wattline.operators.dimensions import (dim_date, dim_load_type, dim_shift, dim_time,
                                           dim_week_status, fact_consumption)

MONTH_COLUMN = "month"
# Property of a published view that names the version it shows.
VERSION_KEY = "wattline.version"
STAR_RELATIONS = ("fact_consumption", "dim_load_type", "dim_week_status", "dim_time",
                  "dim_date", "dim_shift")


def folder_exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def replace_folder(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Replace the table folder `target` by what `write(folder)` writes.

    The earlier table is kept next to it as `<target>.old-<id>`, to go back to
    or to remove; nothing that an earlier run stored is deleted here.
    """
    files = spark._jvm.org.apache.hadoop.fs
    path, run = target.rstrip("/"), uuid.uuid4().hex
    new, now, old = (files.Path(p) for p in (f"{path}.new-{run}", path, f"{path}.old-{run}"))
    store = now.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        write(new.toString())
    except Exception:
        store.delete(new, True)
        raise
    if store.exists(now) and not store.rename(now, old):
        raise OSError(f"cannot move {now} aside; the new load is in {new}")
    if not store.rename(new, now):
        if store.exists(old):
            store.rename(old, now)
        raise OSError(f"cannot move the new load from {new} to {now}")
    spark.catalog.refreshByPath(target)


def write_by_month(df: DataFrame, folder: str) -> None:
    """Write rows partitioned by their month. The rows are dealt out by month
    in parts of moderate size: a month with many rows is written by many
    tasks, and a small one by one."""
    (df.hint("rebalance", F.col(MONTH_COLUMN)).write.partitionBy(MONTH_COLUMN).parquet(folder))


def write_snapshot(df: DataFrame, target: str, ts: str = "date") -> None:
    """Replace the stored table at `target` with `df`, partitioned by reading
    month. Months absent from the new load disappear."""
    out = df.withColumn(MONTH_COLUMN, C.month_start(ts))
    replace_folder(df.sparkSession, target, lambda folder: write_by_month(out, folder))


def read_snapshot(spark: SparkSession, target: str, start: date | None = None,
                  end: date | None = None) -> DataFrame:
    """The stored table, or its months from that of `start` to that of `end`;
    the files of other months are not opened."""
    month = F.col(MONTH_COLUMN)
    df = spark.read.parquet(target).withColumn(MONTH_COLUMN, month.cast("date"))
    if start is not None:
        df = df.where(month >= F.lit(start.replace(day=1)))
    return df if end is None else df.where(month <= F.lit(end))


def write_jdbc(df: DataFrame, url: str, table: str,
               properties: Mapping[str, str] | None = None) -> None:
    """Replace a relational table (drop and re-create, so the schema follows
    `df`). Each partition writes through its own connection."""
    (df.write.mode("overwrite").option("truncate", "false")
     .jdbc(url, table, properties=dict(properties or {})))


def publish_relations(spark: SparkSession, relations: Mapping[str, DataFrame], database: str,
                      folder: str | None = None) -> str:
    """Publish relations under stable names of a database, for all sessions.

    Every run stores its relations as tables of a version of their own. Once all
    of them are complete, a permanent view of each relation's name is switched
    to the new version. A run that fails changes no view. Earlier versions stay,
    for queries that still read them; `switch_version` goes back to one. Tables
    lie under `folder`, or in the warehouse. Returns the version.
    """
    version = f"v{time.time_ns()}"
    place = f" LOCATION '{folder}/database'" if folder else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
    stored = []
    try:
        for name, df in relations.items():
            writer = df.write.format("parquet")
            if folder:
                writer = writer.option("path", f"{folder}/{version}/{name}")
            stored.append(name)
            writer.saveAsTable(f"`{database}`.`{name}_{version}`")
    except Exception:
        for name in stored:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}_{version}`")
        raise
    switch_version(spark, relations, database, version)
    return version


def published_version(spark: SparkSession, database: str, name: str) -> str | None:
    """The version that a published relation shows, if there is one."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()
    return next((r["value"] for r in properties if r["key"] == VERSION_KEY), None)


def switch_version(spark: SparkSession, names: Iterable[str], database: str, version: str) -> None:
    """Let the published names show the tables of a stored version: all of
    them, or, if one can't be switched, none."""
    def show(name: str, version: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` TBLPROPERTIES ('{VERSION_KEY}' = '{version}') "
                  f"AS SELECT * FROM `{database}`.`{name}_{version}`")

    before: dict[str, str | None] = {}
    try:
        for name in names:
            earlier = published_version(spark, database, name)
            show(name, version)
            before[name] = earlier
    except Exception:
        for name, earlier in before.items():
            if earlier:
                show(name, earlier)
            else:
                spark.sql(f"DROP VIEW `{database}`.`{name}`")
        raise


def publish_star_schema(spark: SparkSession, clean: DataFrame, database: str | None = None,
                        folder: str | None = None) -> dict[str, DataFrame]:
    """Publish the fact and the five dimensions under stable names.

    With a database they are stored and stay readable for every session (see
    `publish_relations`). Without one they are views of this session only.
    """
    shifts = dim_shift(spark)
    relations = {
        "fact_consumption": fact_consumption(clean, shifts),
        "dim_load_type": dim_load_type(clean),
        "dim_week_status": dim_week_status(clean),
        "dim_time": dim_time(spark),
        "dim_date": dim_date(spark),
        "dim_shift": shifts,
    }
    if database is None:
        for name, df in relations.items():
            df.createOrReplaceTempView(name)
        return relations
    publish_relations(spark, relations, database, folder)
    return {name: scan_relation(spark, name, database) for name in relations}


def scan_relation(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """All rows of a published relation."""
    return spark.table(f"`{database}`.`{name}`" if database else f"`{name}`")
