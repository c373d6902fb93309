"""The star schema: label dimensions, generated time/date/shift dimensions
and the consumption fact.

The generated dimensions have a fixed size (1,440 minutes, one row per
calendar day), so the fact's shift lookup broadcasts `dim_shift` safely: its
size does not grow with the readings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import columns as C

MINUTES_PER_DAY = 1440

# Portuguese labels of the load types, as the plant's dashboard shows them.
LOAD_TYPE_LABELS = {
    "Light_Load": "Carga Leve",
    "Medium_Load": "Carga Média",
    "Maximum_Load": "Carga Máxima",
}
# Portuguese labels of the week status.
WEEK_STATUS_LABELS = {"Weekday": "Dia Útil", "Weekend": "Fim de Semana"}
# Month names, January first.
MONTH_NAMES = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho",
               "agosto", "setembro", "outubro", "novembro", "dezembro"]
# Day names, Monday first.
DAY_NAMES = ["segunda-feira", "terça-feira", "quarta-feira", "quinta-feira",
             "sexta-feira", "sábado", "domingo"]
# Shift periods by shift.
SHIFT_PERIODS = {"Turno A": "Manhã", "Turno B": "Tarde", "Turno C": "Noite/Madrugada"}

CALENDAR_START = "2018-01-01"
CALENDAR_END = "2018-12-31"


def _labelled(values: DataFrame, col: str, label: str, labels: Mapping[str, str]) -> DataFrame:
    expr = None
    for k, v in labels.items():
        expr = (F.when(F.col(col) == k, F.lit(v)) if expr is None
                else expr.when(F.col(col) == k, F.lit(v)))
    return values.select(col).distinct().withColumn(label, expr.otherwise(F.col(col)))


def dim_load_type(clean: DataFrame, labels: Mapping[str, str] = LOAD_TYPE_LABELS) -> DataFrame:
    """Distinct normalized load types with their label; unknown ones map to
    themselves and a null load type gives one row of nulls."""
    return _labelled(clean, "load_type", "regime_carga", labels)


def dim_week_status(clean: DataFrame,
                    labels: Mapping[str, str] = WEEK_STATUS_LABELS) -> DataFrame:
    return _labelled(clean, "week_status", "status_da_semana", labels)


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day: time_key 0-1439, hour, minute, 'HH:mm:00'."""
    k = F.col("id").cast("int")
    return spark.range(MINUTES_PER_DAY, numPartitions=1).select(
        k.alias("time_key"),
        F.floor(k / 60).cast("int").alias("hour"),
        (k % 60).cast("int").alias("minute"),
        F.format_string("%02d:%02d:00", F.floor(k / 60).cast("int"), k % 60).alias("full_time"),
    )


def dim_shift(spark: SparkSession) -> DataFrame:
    """Every minute of the day with its shift and period (480 minutes each)."""
    t = dim_time(spark)
    name = C.shift_name(F.col("hour"))
    period = None
    for shift, label in SHIFT_PERIODS.items():
        period = (F.when(name == shift, F.lit(label)) if period is None
                  else period.when(name == shift, F.lit(label)))
    return t.select("time_key", "full_time", name.alias("shift_name"), period.alias("shift_period"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Inclusive calendar with Portuguese names, ISO week and weekend flag.

    The ISO week is kept as is (2018-12-31 is week 1 of its year 2018), so
    never group on year and week alone.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    d = F.col("date")
    return days.select(
        "date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(d) + 1).alias("day_name"),
        F.weekofyear(d).alias("week_number"),
        F.dayofweek(d).isin(1, 7).cast("int").alias("is_weekend"),
    )


def fact_consumption(clean: DataFrame, shifts: DataFrame) -> DataFrame:
    """Every cleaned reading with its minute-of-day key and shift.

    The shift is looked up by exact time of day: a reading with non-zero
    seconds keeps its time_key but gets no shift. Left join, so no reading
    is lost; `shifts` is the fixed 1,440-row dim_shift, broadcast.
    """
    t = F.col("date")
    time_key = (F.hour(t) * 60 + F.minute(t)).cast("int")
    exact = F.when(F.extract(F.lit("SECOND"), t) == 0, time_key)
    facts = clean.withColumns({"time_key": time_key, "_shift_key": exact})
    lookup = shifts.select(F.col("time_key").alias("_shift_key"), "shift_name", "shift_period")
    return facts.join(F.broadcast(lookup), "_shift_key", "left").drop("_shift_key")
