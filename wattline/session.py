"""Where jobs keep their stored tables and streaming checkpoints.

Stored outputs and checkpoints go under the shared folder the cluster names
in ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a job
never overwrites or deletes anything it did not create itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SPLIT_KEY, SPLIT = "spark.sql.files.maxPartitionBytes", "8m"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local-mode session without the setting, a fresh temporary folder is
    created and recorded in the session; a cluster session must name one.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="wattline-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    return _join(base, "wattline", job, uuid.uuid4().hex)


def store_once(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder and read it back: its rows, and what was
    computed from their place, then stay the same for all later steps."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_splits(spark: SparkSession) -> Iterator[None]:
    """Lets each task read little of a table meanwhile. Readings take about 12
    bytes a line in Parquet but hundreds as text or in a hash table, so a task
    that shuffles or groups the lines of a usual split holds gigabytes."""
    before = spark.conf.get(SPLIT_KEY)
    spark.conf.set(SPLIT_KEY, SPLIT)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_KEY, before)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
