"""Demand of many meters together, worked out by hand."""

from __future__ import annotations

import contextlib
import io
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from wattline.operators import demand, slices
from wattline.sources import sinks
from wattline.streaming import readings as streams
from wattline.streaming.totals import UsageTotals, arrived_lines


def at(text):
    return datetime.fromisoformat(f"2018-{text}")


@pytest.fixture(scope="module")
def settled(spark):
    rows = [(1, "a ", "03-01T23:30", 10.0), (1, "A", "03-01T23:37", 99.0), (1, "A", "03-02T00:30", 30.0),
            (1, "A", "03-02T01:45", 5.0), (1, "A", "03-02T02:00", None), (2, "A", "03-01T23:40", 7.0),
            (2, "B", "04-01T00:00", 0.0), (3, "A", "03-02T00:30", 86.001)]
    return spark.createDataFrame([(m, s, at(t), u) for m, s, t, u in rows],
                                 "meter_id long, site_code string, reading_time timestamp_ntz, usage_kwh double")


def test_short_gaps_are_filled_and_outages_stay_open(settled):
    curve = {(r.slot_time, r.usage_kwh, r.estimated) for r in demand.complete_load_curve(settled).collect() if r.meter_id == 1}
    assert curve == {(at("03-01T23:30"), 10.0, False), (at("03-01T23:45"), 15.0, True), (at("03-02T00:00"), 20.0, True),
                     (at("03-02T00:15"), 25.0, True), (at("03-02T00:30"), 30.0, False), (at("03-02T01:45"), 5.0, False)}


def test_peak_contributors_add_up_to_the_first_of_equal_peaks(settled):
    got = [r for r in demand.site_peak_contributors(settled).collect() if r.site == "A"]
    assert {(r.meter_id, r.peak_time, r.meter_usage) for r in got} == {
        (1, at("03-01T23:30"), 109.0), (2, at("03-01T23:30"), 7.0)}  # 116.00 twice, once with 116.001
    assert all(r.site_demand == 116.0 for r in got)


def test_energy_levels_add_up(spark, settled):
    meters = spark.createDataFrame([(1, "incomer"), (2, None)], "meter_id long, feeder_type string")
    sites = spark.createDataFrame([("A", "MG")], "site_code string, state string")
    rows = demand.energy_breakdown(settled, meters, sites).collect()
    for month in {r.month for r in rows}:
        sums = {level: sum(r.total_usage or 0 for r in rows if (r.month, r.level) == (month, level)) for level in demand.LEVELS}
        assert max(sums.values()) == pytest.approx(min(sums.values()))
    assert {(r.level, r.state, r.site, r.feeder_type, r.n_meters) for r in rows if r.month.month == 4} == {
        ("total", None, None, None, 1), ("state", None, None, None, 1), ("site", None, "B", None, 1),
        ("feeder", None, "B", None, 1)}
    assert all(r.share is None for r in rows if r.month.month == 4)
    march = {(r.level, r.feeder_type): r.n_meters for r in rows if r.month.month == 3}
    assert march == {("total", None): 3, ("state", None): 3, ("site", None): 3, ("feeder", None): 2, ("feeder", "incomer"): 1}


def test_duration_curve_falls_and_breaks_ties_by_time(settled):
    got = [tuple(r) for r in demand.load_duration_curve(settled).orderBy("site", "position").collect()]
    assert got == [("A", 1, at("03-01T23:30"), 116.0, 1 / 3), ("A", 2, at("03-02T00:30"), 116.0, 2 / 3),
                   ("A", 3, at("03-02T01:45"), 5.0, 1.0), ("B", 1, at("04-01T00:00"), 0.0, 1.0)]


def test_overloads_run_past_midnight_and_end_at_gaps_and_low_readings(spark):
    usage = {1: [("03-31T23:00", 11.0), ("03-31T23:45", 12.0), ("04-01T00:45", 13.0), ("04-01T01:46", 11.0),
                 ("04-01T02:00", 10.0), ("04-01T02:15", 11.0), ("04-01T02:30", None), ("04-01T02:45", 14.0),
                 ("04-02T23:45", 20.0), ("04-03T00:00", 9.0), ("04-03T00:15", 20.0)],
             2: [("04-01T00:00", 480.0), ("04-01T00:15", 481.0)], 3: [("04-01T00:00", 480.5)]}
    rows = [(m, at(t), u) for m, readings in usage.items() for t, u in readings]
    readings = spark.createDataFrame(rows, "meter_id long, reading_time timestamp_ntz, usage_kwh double")
    meters = spark.createDataFrame([(1, 10.0), (2, None)], "meter_id long, peak_limit_kwh double")
    assert sorted(map(tuple, demand.peak_episodes(readings, meters).collect())) == [
        (1, at("03-31T23:00"), at("04-01T00:45"), 3, 13.0, 6.0), (1, at("04-01T01:46"), at("04-01T01:46"), 1, 11.0, 1.0),
        (1, at("04-01T02:15"), at("04-01T02:45"), 2, 14.0, 5.0), (1, at("04-02T23:45"), at("04-02T23:45"), 1, 20.0, 10.0),
        (1, at("04-03T00:15"), at("04-03T00:15"), 1, 20.0, 10.0), (2, at("04-01T00:15"), at("04-01T00:15"), 1, 481.0, 1.0),
        (3, at("04-01T00:00"), at("04-01T00:00"), 1, 480.5, 0.5)]


def test_energy_follows_the_registry_from_the_day_of_a_booking(spark, settled):
    booked = [(1, 1, "B", date(2018, 3, 2)), (2, 1, " c", date(2018, 3, 2)), (3, 2, "A", date(2018, 4, 1))]
    assignments = spark.createDataFrame(booked, "assignment_id long, meter_id long, site_code string, valid_from date")
    got = {(r[0], r[1].month): tuple(r)[2:] for r in demand.registry_site_energy(settled, assignments).collect()}
    assert got == {("A", 3): (pytest.approx(237.001), pytest.approx(202.001), 0.0, 35.0), ("C", 3): (0.0, 35.0, 35.0, 0.0),
                   ("A", 4): (0.0, 0.0, 0.0, 0.0), ("B", 4): (0.0, 0.0, 0.0, 0.0)}


def test_one_stored_table_answers_overlapping_periods(spark, settled, tmp_path):
    readings = settled.withColumns({"load_type": F.lit(" light_load"), "co2tco2": F.lit(1.0),
                                    "lagging_current_power_factor": F.lit(80.0)})
    sinks.write_by_month(slices.daily_slices(readings), str(tmp_path / "daily"))
    march = (date(2018, 3, 2), date(2018, 3, 31))
    daily = sinks.read_snapshot(spark, str(tmp_path / "daily"), *march)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    report = slices.slice_report(sinks.read_snapshot(spark, str(tmp_path / "daily")), [march, (date(2018, 3, 1), date(2018, 4, 1))])
    got = {(r.period_start.day, r.slice_by, r.slice): (r.n_readings, r.observed_days, r.total_usage) for r in report.collect()}
    assert got[2, "all", None] == (4, 1, 121.001) and got[1, "all", None] == (8, 3, 237.001)
    assert got[1, "site", "B"] == (1, 1, 0.0) and (2, "site", "B") not in got
    assert got[2, "load_type", "Light_Load"] == got[2, "shift", "Turno C"] == got[2, "all", None]


def test_deliveries_bring_totals_up_to_date_and_list_changes(spark, tmp_path):
    def lines(*rows):
        return spark.createDataFrame([(1, site, u, date, usage, datetime(2018, 4, at)) for site, u, date, usage, at in rows],
                                     "meter_id long, site_code string, upload_id long, date string, usage_kwh double, "
                                     "received_at timestamp")

    first = lines(("a", 1, "1/3/2018 00:00", 5.0, 1), ("a", 1, "1/3/2018 00:15", None, 1), ("a", 1, "2/3/2018 0:00", 1.0, 1))
    # a correction that moves a reading to another site, an older copy, and a line without a date
    second = lines(("b", 3, "1/3/2018 0:00", 7.0, 3), ("c", 2, "01/03/2018 00:00", 9.0, 2), ("a", 3, None, 9.0, 3),
                   ("a", 3, "2/3/2018 0:00", 1.0, 3))
    daily = UsageTotals(spark, str(tmp_path / "daily"))
    hourly = UsageTotals(spark, str(tmp_path / "hourly"), ("site", "window_start"), ("window_start",))
    assert daily.read().count() == daily.changes().count() == 0
    for name, delivery in (("1", first), ("2", second), ("2", second), ("1", first), ("3", first.limit(0))):
        daily.update(name, delivery)
        hourly.update(name, delivery)
    assert sorted(map(tuple, daily.read().collect())) == [(1, date(2018, 3, 1), 2, 7.0), (1, date(2018, 3, 2), 1, 1.0)]
    got = {(r.site, r.window_start): (r.n_readings, r.total_usage) for r in hourly.read().collect()}
    assert got == {("B", at("03-01T00:00")): (1, 7.0), ("A", at("03-01T00:00")): (1, None), ("A", at("03-02T00:00")): (1, 1.0)}
    assert {(r.delivery, r.day.day, r.total_usage, r.previous_usage) for r in daily.changes().collect()} == {
        ("1", 1, 5.0, None), ("1", 2, 1.0, None), ("2", 1, 7.0, 5.0)}


def test_delivered_lines_move_once(spark):
    lines = spark.createDataFrame(
        [(1, "A", 7, "1/3/2018 0:15", 1.0, at("03-02T00:00")), (1, "A", 8, "01/03/2018 00:15", 2.0, at("03-03T00:00")),
         (1, "A", 8, None, 9.0, at("03-03T00:00"))],
        "meter_id long, site_code string, upload_id long, date string, usage_kwh double, received_at timestamp")
    arrived = arrived_lines(lines)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        arrived.explain()
    assert shown.getvalue().count("Exchange") == 1
    assert [(r.reading_time, r.upload_id, r.usage_kwh, r.month) for r in arrived.collect()] == [
        (at("03-01T00:15"), 8, 2.0, date(2018, 3, 1))]


def test_copies_count_once_in_new_and_known_months(spark, tmp_path):
    def lines(*rows):
        return spark.createDataFrame([(1, "a", u, date, usage, datetime(2018, 5, at)) for u, date, usage, at in rows],
                                     "meter_id long, site_code string, upload_id long, date string, usage_kwh double, "
                                     "received_at timestamp")

    daily = UsageTotals(spark, str(tmp_path / "daily"))
    daily.update("1", lines((1, "1/3/2018 0:00", 5.0, 1), (1, "1/3/2018 0:15", 1.0, 1)))
    daily.update("2", lines((2, "1/3/2018 0:00", 7.0, 2), (2, "1/4/2018 0:00", 2.0, 2), (3, "1/4/2018 0:00", 3.0, 2)))
    assert sorted(map(tuple, daily.read().collect())) == [(1, date(2018, 3, 1), 2, 8.0), (1, date(2018, 4, 1), 1, 3.0)]


def test_batches_hold_only_columns_in_use(spark, tmp_path):
    spark.range(1).selectExpr("id AS meter_id", "'1/3/2018 0:00' AS date", "'a note' AS obs").write.parquet(
        f"{tmp_path}/landing")
    seen = []
    streams._run_batches(streams.arrivals(spark, f"{tmp_path}/landing"), f"{tmp_path}/checkpoint",
                          lambda batch, name: seen.append(set(batch.columns)))
    assert seen == [{"meter_id", "site_code", "upload_id", "date", "usage_kwh", "received_at"}]
