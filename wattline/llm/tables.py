"""Helpers shared by the text operators: frozen intermediate tables and
gapless numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import run_dir

PART, ROW = "_part", "_row"


def freeze(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder under the session's shared folder and read
    it back, so later steps neither repeat its work nor depend on executors
    that may be lost."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeze_rows(df: DataFrame, job: str) -> DataFrame:
    """`freeze` with two more columns, the task that wrote a row and the row's
    place in it. Stored with the rows, they never change on a later read."""
    return freeze(df.withColumns({
        PART: F.spark_partition_id(),
        ROW: F.monotonically_increasing_id()}), job)


def number_within(rows: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in stored order.

    `rows` comes from `freeze_rows`. Each (group, writing task) pair is
    numbered on its own and shifted by the counts of the tasks before it, so a
    group that holds most rows is still spread over many tasks.
    """
    keys = [*groups, PART]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy(PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(ROW))
    return (rows.withColumn("_place", place).join(offsets, keys)
            .withColumn(name, F.col("_off") + F.col("_place") - 1)
            .drop("_off", "_place"))


def whole_text(col: str = "text") -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(F.col(col), F.lit(""))


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """Names for an operator's own columns that `df` has no column of yet, so
    that the caller's columns stay as they are."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def word_count(col: str = "text") -> Column:
    """The number of words of a text, of runs without a space, tab, line feed,
    vertical tab, form feed or carriage return. A null text has none."""
    marks = F.regexp_replace(whole_text(col), r"[^\x20\x09-\x0D]++", "x")
    return F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("long")
