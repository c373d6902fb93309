"""Operators on small frames the tests build: known answers, edge cases and
brute-force comparisons. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions import columns as C
from wattline.operators import cleaning, current, dimensions, kpis

DAY0 = dt.datetime(2018, 1, 1)


def _golden(spark):
    """96 readings of 2018-01-01: usage 10 + 5i, pf 80 below slot 42, exactly
    92 at 42, 95 after; slot 94 uses exactly 480 (the limit is strict)."""
    rows = []
    for i in range(96):
        t = DAY0 + dt.timedelta(minutes=15 * i)
        pf = 80.0 if i < 42 else (92.0 if i == 42 else 95.0)
        usage = 480.0 if i == 94 else 10.0 + 5 * i
        rows.append((1, t.strftime("%d/%m/%Y %H:%M"), usage, pf, 0.01 * (i % 4)))
    df = spark.createDataFrame(rows, "meter_id long, date string, usage_kwh double, "
                                     "lagging_current_power_factor double, co2tco2 double")
    return cleaning.with_reading_time(df)


def _one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_golden_day_kpis(spark):
    g = _golden(spark)
    total = sum(480.0 if i == 94 else 10.0 + 5 * i for i in range(96))
    assert _one(kpis.total_usage(g), "total_usage") == pytest.approx(total)
    assert _one(kpis.min_usage(g), "min_usage") == 10
    assert _one(kpis.peak_usage(g), "peak_usage") == 485
    assert _one(kpis.off_target_hours(g), "off_target_hours") == 10.5
    assert _one(kpis.inefficiency_co2(g), "inefficiency_co2") == pytest.approx(0.315)
    assert _one(kpis.monitored_hours(g), "total_hours") == 24
    assert _one(kpis.calculated_hours(g), "total_calculated_hours") == 24
    assert _one(kpis.performance_index(g), "performance_index") == pytest.approx(0.890625)
    assert _one(kpis.performance_index(g), "hours_in_target_ratio") == pytest.approx(0.5625)
    assert _one(kpis.peak_exceedances(g), "n_above") == 1
    assert _one(kpis.avg_power_factor(g), "avg_power_factor") == pytest.approx(
        (42 * 80 + 92 + 53 * 95) / 96 / 100)
    assert _one(kpis.total_co2(g), "total_co2") == pytest.approx(0.01 * 6 * 24)
    assert _one(kpis.dynamic_target(g), "dynamic_target") == 980
    assert _one(kpis.calendar_target(g), "calendar_target") == 980
    assert _one(kpis.target_deviation(g), "target_deviation") == pytest.approx(total - 980)
    assert _one(kpis.financial_deviation(g), "financial_deviation") == pytest.approx(
        (total - 12500) * 0.7 / 100)
    worst = kpis.worst_shift(g).collect()[0]
    assert worst["shift_name"] == "Turno B" and worst["target"] == 380


def test_empty_period_gives_no_group_rows(spark):
    g = _golden(spark).where(F.to_date("reading_time") == F.lit("2018-01-02").cast("date"))
    assert kpis.total_usage(g).count() == 0
    assert kpis.total_usage(g, by=()).collect()[0]["total_usage"] is None
    assert kpis.worst_shift(g).count() == 0


@pytest.mark.parametrize("text", [
    "light_load", "LIGHT_LOAD", " Light_Load ", "\tMedium_Load", " Maximum_Load",
    "Light Load", "carga leve", "1abc-def", "ÉCOLE_école", "", "Weekday\t", "mIxEd.CaSe_x",
])
def test_normalize_label_matches_python_title(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(
        C.normalize_label("s").alias("n")).first()["n"]
    assert got == text.strip().title()


def test_normalize_label_keeps_null(spark):
    assert spark.createDataFrame([(None,)], "s string").select(
        C.normalize_label("s").alias("n")).first()["n"] is None


def test_parse_reading_time_accepts_unpadded_and_fails_on_impossible(spark):
    df = spark.createDataFrame([("01/02/2018 03:05",), ("1/2/2018 3:05",), (None,)], "d string")
    got = [r["t"] for r in df.select(C.parse_reading_time("d").alias("t")).collect()]
    assert got == [dt.datetime(2018, 2, 1, 3, 5)] * 2 + [None]
    bad = spark.createDataFrame([("31/02/2018 00:15",)], "d string")
    with pytest.raises(Exception):
        bad.select(C.parse_reading_time("d")).collect()


@pytest.mark.parametrize("raw", [
    "date", " Usage_kWh ", "CO2(tCO2)", "CO2 (tCO2)", "Lagging_Current.Power Factor",
    "WeekStatus", "﻿date", "Observação #1", "a--b", "__x__", "USAGE_KWH",
])
def test_header_clean_rule_same_in_python_and_spark(spark, raw):
    got = spark.createDataFrame([(raw,)], "s string").select(
        C.clean_name_col("s").alias("c")).first()["c"]
    assert got == C.clean_name(raw)


def test_standardize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Usage_kWh` long, `usage kwh` long")
    with pytest.raises(ValueError):
        cleaning.standardize_columns(df)
    ok = cleaning.rename_columns(cleaning.standardize_columns(
        spark.createDataFrame([(1, 2)], "`WeekStatus` long, `CO2(tCO2)` long")))
    assert ok.columns == ["week_status", "co2tco2"]


def test_shift_edges_and_dimension_sizes(spark):
    shifts = {r["time_key"]: r["shift_name"] for r in dimensions.dim_shift(spark).collect()}
    assert len(shifts) == 1440
    for hhmm, name in [((0, 0), "Turno C"), ((5, 59), "Turno C"), ((22, 0), "Turno C"),
                       ((6, 0), "Turno A"), ((13, 59), "Turno A"), ((14, 0), "Turno B"),
                       ((21, 59), "Turno B")]:
        assert shifts[hhmm[0] * 60 + hhmm[1]] == name
    assert sum(1 for v in shifts.values() if v == "Turno A") == 480
    assert dimensions.dim_time(spark).where("time_key = 1439").first()["full_time"] == "23:59:00"
    d = dimensions.dim_date(spark)
    assert d.count() == 365 and d.where("is_weekend = 1").count() == 104
    last = d.where("date = date'2018-12-31'").first()
    assert last["week_number"] == 1 and last["year"] == 2018
    first = d.where("date = date'2018-01-01'").first()
    assert first["day_name"] == "segunda-feira" and first["month_name"] == "janeiro"


def test_fact_keeps_every_row_and_needs_whole_minutes(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2018, 1, 1, 6, 0, 30)), (1, dt.datetime(2018, 1, 1, 6, 0)), (1, None)],
        "meter_id long, date timestamp_ntz")
    fact = dimensions.fact_consumption(df, dimensions.dim_shift(spark)).orderBy("date").collect()
    assert len(fact) == 3
    assert fact[0]["time_key"] is None and fact[0]["shift_name"] is None
    assert fact[1]["time_key"] == 360 and fact[1]["shift_name"] == "Turno A"
    assert fact[2]["time_key"] == 360 and fact[2]["shift_name"] is None


def test_sort_positions_and_head_tail_brute_force(spark, odd_dir):
    from wattline.plans import quality_jobs
    pos = quality_jobs.sort_readings(spark, odd_dir).toPandas()
    assert sorted(pos["position"]) == list(range(1, len(pos) + 1))
    raw = spark.read.parquet(f"{odd_dir}/meter_readings.parquet")
    assert len(pos) == raw.count()
    by_pos = pos.sort_values("position")
    keys = by_pos[["meter_id", "reading_time", "received_at", "upload_id"]]
    expect = keys.sort_values(["meter_id", "reading_time", "received_at", "upload_id"],
                              na_position="last", kind="mergesort")
    assert keys.reset_index(drop=True).equals(expect.reset_index(drop=True))
    ht = quality_jobs.head_tail(spark, odd_dir).toPandas()
    for (meter, part), grp in ht.groupby(["meter_id", "part"]):
        rows = expect[expect["meter_id"] == meter]
        want = rows.head(5) if part == "head" else rows.tail(5)
        got = grp.sort_values("position")
        assert list(got["position"]) == list(range(1, len(want) + 1))
        assert list(got["reading_time"].astype(str)) == list(want["reading_time"].astype(str))


def test_current_readings_pick_latest_arrival(spark):
    rows = [
        (1, "01/01/2018 00:15", 10, dt.datetime(2018, 1, 2), 1.0),
        (1, "01/01/2018 00:15", 11, dt.datetime(2018, 1, 5), 2.0),
        (1, "01/01/2018 00:15", 12, dt.datetime(2018, 1, 5), 3.0),
        (1, "01/01/2018 00:15", 12, dt.datetime(2018, 1, 5), 3.0),
        (1, None, 13, dt.datetime(2018, 1, 9), 9.0),
    ]
    df = spark.createDataFrame(rows, "meter_id long, date string, upload_id long, "
                                     "received_at timestamp, usage_kwh double")
    cur = current.current_readings(cleaning.with_reading_time(df)).collect()
    assert len(cur) == 1
    assert (cur[0]["upload_id"], cur[0]["usage_kwh"], cur[0]["n_versions"]) == (12, 3.0, 4)
    audit = current.correction_audit(cleaning.with_reading_time(df)).collect()[0]
    assert (audit["n_uploads"], audit["first_usage"], audit["latest_usage"], audit["changed"]) \
        == (3, 1.0, 3.0, True)
