"""Cleaning of raw logger lines: names, reading times, labels, measures.

Everything here is a narrow (shuffle-free) projection, except the two
ordering operators at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import columns as C
from wattline.session import shared_dir

LABEL_COLUMNS = ("week_status", "day_of_week", "load_type")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case clean name.

    Raises when a name cleans to nothing or two names clean to the same
    text, since either would silently lose a column.
    """
    cleaned = [C.clean_name(c) for c in df.columns]
    empty = [raw for raw, new in zip(df.columns, cleaned) if not new]
    if empty:
        raise ValueError(f"column names clean to nothing: {empty}")
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return df.toDF(*cleaned)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Apply the business renames (weekstatus -> week_status); absent sources
    are ignored."""
    mapping = C.COLUMN_RENAMES if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def with_reading_time(df: DataFrame, source: str = "date",
                      target: str = "reading_time") -> DataFrame:
    """Add the parsed wall-clock reading time; fails on impossible times."""
    return df.withColumn(target, C.parse_reading_time(source))


def parse_timestamps(df: DataFrame, col: str = "date") -> DataFrame:
    """Replace the day-first text column by its parsed timestamp_ntz."""
    return df.withColumn(col, C.parse_reading_time(col))


def normalize_labels(df: DataFrame, cols: Iterable[str] = LABEL_COLUMNS) -> DataFrame:
    """Strip and title-case label columns present in the frame."""
    return df.withColumns({c: C.normalize_label(c) for c in cols if c in df.columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: C.nan_to_null(c) for c in doubles})


def clean_readings(df: DataFrame) -> DataFrame:
    """The ETL's typing step: date parsed day-first into timestamp_ntz,
    labels normalized, NaN as null. Columns and row count are unchanged."""
    return nan_to_null(normalize_labels(parse_timestamps(df, "date")))


def dated(df: DataFrame, ts: str = "reading_time") -> DataFrame:
    """Readings with a reading time, with their calendar day."""
    return df.where(F.col(ts).isNotNull()).withColumn("day", F.to_date(ts))


# ---------------------------------------------------------------------------
# Ordering
# ---------------------------------------------------------------------------

def reading_order(ts: str = "reading_time") -> list[Column]:
    return [F.col("meter_id").asc(), F.col(ts).asc_nulls_last(),
            F.col("received_at").asc(), F.col("upload_id").asc()]


def sort_readings(df: DataFrame, ts: str = "reading_time") -> DataFrame:
    """All readings in meter and time order, nulls last (range-partitioned sort)."""
    return df.orderBy(*reading_order(ts))


def numbered(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Number rows of a globally sorted frame 1..n without a single-task window.

    The sorted frame is checkpointed so both passes see the same partitions;
    each partition's row count (one small row per partition) gives its
    offset, and rows take offset + index within the partition.
    """
    shared_dir(sorted_df.sparkSession)
    frozen = sorted_df.checkpoint(eager=True)
    local = frozen.withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }).withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_idx") + 1).drop(
        "_pid", "_mid", "_idx", "_off")


def head_tail(df: DataFrame, n: int = 5, ts: str = "reading_time") -> DataFrame:
    """Each meter's first and last n rows, both parts in ascending order.

    row_number() <= n is planned as a WindowGroupLimit that keeps only n rows
    per meter in each input partition before the shuffle, so a meter with a
    huge share of the rows still sends only n rows per partition.
    """
    asc = [F.col(ts).asc_nulls_last(), F.col("received_at").asc(), F.col("upload_id").asc()]
    desc = [F.col(ts).desc_nulls_first(), F.col("received_at").desc(), F.col("upload_id").desc()]
    parts = []
    for part, order in (("head", asc), ("tail", desc)):
        w = Window.partitionBy("meter_id").orderBy(*order)
        top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
        ranked = top.withColumn(
            "position", F.row_number().over(Window.partitionBy("meter_id").orderBy(*asc)))
        parts.append(ranked.drop("_rn").withColumn("part", F.lit(part)))
    return parts[0].unionByName(parts[1])
