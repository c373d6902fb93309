"""Approximate aggregates for dashboards over very large data.

These use Spark's mergeable sketches, whose state per group is fixed by the
accuracy asked for and not by the rows: a quantile summary for
`percentile_approx` and HyperLogLog++ for `approx_count_distinct`. Partial
aggregation builds a sketch per input partition, and only sketches cross
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import columns as C

QUANTILES = (0.25, 0.5, 0.75, 0.95)


def _site_month(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("reading_time").isNotNull())
    return r.withColumns({"site": C.normalize_site("site_code"),
                          "month": C.month_start("reading_time")})


def approx_usage_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Usage quartiles and 95th percentile per site and month. With the
    default accuracy the rank error is at most n / 10,000, and each answer
    is one of the group's values."""
    u = C.nan_to_null("usage_kwh")
    r = _site_month(readings).where(u.isNotNull())
    g = r.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(u, list(QUANTILES), accuracy).alias("_q"))
    return g.select("site", "month", "n", *[F.col("_q")[i].alias(f"p{int(q * 100)}")
                                            for i, q in enumerate(QUANTILES)])


def approx_distinct_readings(readings: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """Exact line count and estimated distinct (meter, time) readings per
    site and month; `rsd` is the sketch's relative standard deviation."""
    r = _site_month(readings)
    key = F.struct("meter_id", "reading_time")
    return r.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(key, rsd).alias("est_distinct"))


def heavy_meters(readings: DataFrame, share: float = 0.002) -> DataFrame:
    """Meters sending at least `share` of all lines, with their line counts.

    Per-meter counting is one aggregate whose partial step combines each
    meter's lines inside every input partition, so even a meter with a
    third of the data ships one row per partition; the result has one row
    per meter. The total is a scalar subquery, not a join.
    """
    counts = readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = readings.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share))
