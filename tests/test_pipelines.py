"""The load, the stored-table writers, the keyed merge, streaming and the
approximate aggregates, each checked against a plain batch computation or
an exact round trip. Inputs the tests build are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wattline.operators import approx, cleaning, current
from wattline.plans import report_jobs, schema_jobs
from wattline.sources import sinks
from wattline.streaming import readings as S


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="wattline-test-")


def _raw(spark, base):
    return spark.read.parquet(f"{base}/meter_readings.parquet")


def test_one_month_is_written_by_several_tasks(spark, small_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    march = cleaning.clean_readings(_raw(spark, small_dir)).where(F.month("date") == 3)
    target = os.path.join(_fresh(), "snap")
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        sinks.write_snapshot(march.repartition(8), target)
    finally:
        spark.conf.set(size, before)
    stored = sinks.read_snapshot(spark, target)
    assert len(stored.inputFiles()) > 1 and stored.count() == march.count()


def test_write_snapshot_replaces_months(spark, small_dir):
    clean = cleaning.clean_readings(_raw(spark, small_dir))
    target = os.path.join(_fresh(), "snap")
    sinks.write_snapshot(clean.where(F.month("date") <= 6), target)
    sinks.write_snapshot(clean, target)
    back = sinks.read_snapshot(spark, target).drop("month")
    assert back.count() == clean.count()
    assert back.select(*clean.columns).exceptAll(clean).count() == 0
    smaller = clean.where(F.month("date") == 3)
    sinks.write_snapshot(smaller, target)
    assert sinks.read_snapshot(spark, target).count() == smaller.count()


def test_publish_twice_and_scan(spark, small_dir):
    first = {r["relation"]: r["n_rows"] for r in
             schema_jobs.publish_star_schema(spark, small_dir).collect()}
    second = {r["relation"]: r["n_rows"] for r in
              schema_jobs.publish_star_schema(spark, small_dir).collect()}
    assert first == second
    assert first["dim_time"] == 1440 and first["dim_shift"] == 1440 and first["dim_date"] == 365
    assert first["fact_consumption"] == _raw(spark, small_dir).count()
    assert sinks.scan_relation(spark, "dim_shift", schema_jobs.STAR_DATABASE).count() == 1440


def test_other_sessions_read_what_was_published(spark, small_dir):
    clean, db = cleaning.clean_readings(_raw(spark, small_dir)), "wattline_test_star"
    for _ in range(2):
        sinks.publish_star_schema(spark, clean, db, _fresh())
    other = spark.newSession()
    sizes = {name: other.table(f"{db}.{name}").count() for name in sinks.STAR_RELATIONS}
    assert sizes["fact_consumption"] == clean.count() and sizes["dim_date"] == 365
    assert (sizes["dim_time"], sizes["dim_shift"]) == (1440, 1440)
    assert not any(t.isTemporary for t in other.catalog.listTables(db))


def test_a_failed_publication_changes_nothing(spark):
    db, folder, names = "wattline_test_versions", _fresh(), ["a", "b"]
    rows = lambda n: {name: spark.range(n) for name in names}
    shown = lambda: [spark.newSession().table(f"{db}.{name}").count() for name in names]
    first = sinks.publish_relations(spark, rows(3), db, folder)
    broken = rows(5) | {"b": spark.range(5).select(F.raise_error(F.lit("broken")).alias("id"))}
    with pytest.raises(Exception, match="broken"):
        sinks.publish_relations(spark, broken, db, folder)
    assert shown() == [3, 3]
    second = sinks.publish_relations(spark, rows(4), db, folder)
    assert shown() == [4, 4] and first != second
    with pytest.raises(Exception, match="c_"):  # no such relation in the first version
        sinks.switch_version(spark, ["a", "c"], db, first)
    assert shown() == [4, 4]
    sinks.switch_version(spark, names, db, first)
    assert shown() == [3, 3] and sinks.published_version(spark, db, "a") == first


def _land(spark, base, landing, waves):
    raw = _raw(spark, base)
    cuts = raw.select(F.percentile_approx(F.unix_micros("received_at"),
                                          [i / waves for i in range(1, waves)], 10000)).first()[0]
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        m = F.unix_micros("received_at")
        cond = F.lit(True)
        if lo is not None:
            cond &= m >= lo
        if hi is not None:
            cond &= m < hi
        yield raw.where(cond)


def test_streams_match_batch_and_survive_restart(spark, small_dir):
    work = _fresh()
    landing = f"{work}/landing"
    outs = {k: (f"{work}/{k}", f"{work}/{k}_ckpt") for k in ("ingest", "daily", "hourly", "alerts")}
    jobs = {"ingest": S.ingest_readings, "daily": S.maintain_daily_usage,
            "hourly": S.maintain_hourly_site_usage, "alerts": S.raise_peak_alerts}
    for part in _land(spark, small_dir, landing, 3):
        part.coalesce(1).write.mode("append").parquet(landing)
        for k, job in jobs.items():
            job(S.arrivals(spark, landing), *outs[k])
    for k, job in jobs.items():
        job(S.arrivals(spark, landing), *outs[k])
    raw = _raw(spark, small_dir)
    assert spark.read.parquet(outs["ingest"][0]).count() == raw.count()
    cur = current.current_from_raw(raw)
    daily = S.read_daily_usage(spark, outs["daily"][0])
    want = cur.groupBy("meter_id", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("usage_kwh").alias("total_usage"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in daily.collect()}
    exp = {(r[0], r[1]): (r[2], r[3]) for r in want.collect()}
    assert got.keys() == exp.keys()
    for key, (n, u) in exp.items():
        assert got[key][0] == n
        assert (u is None and got[key][1] is None) or got[key][1] == pytest.approx(u)
    hourly = S.read_hourly_site_usage(spark, outs["hourly"][0])
    want_h = report_jobs.reports.with_site(cur).groupBy(
        "site", F.date_trunc("hour", "reading_time").cast("timestamp_ntz").alias("w")).count()
    assert hourly.count() == want_h.count()
    assert hourly.agg(F.sum("n_readings")).first()[0] == cur.count()
    alerts = S.read_peak_alerts(spark, outs["alerts"][0])
    hot = cleaning.with_reading_time(raw).where("usage_kwh > 480 and reading_time is not null")
    assert alerts.count() == hot.select("meter_id", "reading_time").distinct().count()
    assert alerts.groupBy("meter_id", "reading_time").count().where("count > 1").count() == 0


def test_approximations_within_bounds(spark, small_dir):
    r = cleaning.with_reading_time(_raw(spark, small_dir))
    est = approx.approx_distinct_readings(r).collect()
    exact = {(x[0], x[1]): x[2] for x in r.where("reading_time is not null").withColumns(
        {"site": F.upper(F.trim("site_code")), "month": F.trunc(F.to_date("reading_time"), "month")}
    ).groupBy("site", "month").agg(F.count_distinct("meter_id", "reading_time")).collect()}
    for row in est:
        assert abs(row["est_distinct"] - exact[(row["site"], row["month"])]) <= \
            0.03 * exact[(row["site"], row["month"])]
    q = approx.approx_usage_quantiles(r).collect()
    pdf = r.where("reading_time is not null and usage_kwh is not null").withColumns(
        {"site": F.upper(F.trim("site_code")), "month": F.trunc(F.to_date("reading_time"), "month")}
    ).select("site", "month", "usage_kwh").toPandas()
    for row in q:
        vals = sorted(pdf[(pdf.site == row["site"]) & (pdf.month == row["month"])].usage_kwh)
        n = len(vals)
        for qq, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            import math
            lo = vals[max(1, math.ceil((qq - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((qq + 0.01) * n)) - 1]
            assert lo <= row[col] <= hi and row[col] in vals
    heavy = {x["meter_id"]: x["est_rows"] for x in approx.heavy_meters(r).collect()}
    counts = {x[0]: x[1] for x in r.groupBy("meter_id").count().collect()}
    total = sum(counts.values())
    assert {m for m, c in counts.items() if c >= 0.002 * total} <= set(heavy)
    assert all(counts[m] >= 0.0015 * total for m in heavy)


def test_header_checks(spark):
    # Made-up headers: a spelling variant, a BOM, a missing CO2 column, a collision.
    ups = spark.createDataFrame([
        (1, 7, "﻿date, Usage_kWh ,CO2(tCO2),Lagging_Current.Power Factor,WeekStatus,"
               "Day_of_week,Load_Type,Observação #1"),
        (2, 7, "date,Usage_kWh,Lagging_Current_Power_Factor,Week Status,Day_of_week,Load_Type"),
        (3, 7, "date,usage kwh,Usage_kWh,CO2(tCO2),Lagging_Current_Power_Factor,WeekStatus,"
               "Day_of_week,Load_Type,#"),
    ], "upload_id long, meter_id long, header_line string")
    from wattline.operators import uploads
    conf = {r["upload_id"]: r for r in uploads.header_conformance(ups).collect()}
    assert conf[1]["conforming"] and conf[1]["missing"] == []
    assert conf[1]["columns"][-1] == "observao_1" and conf[1]["columns"][0] == "date"
    assert conf[2]["missing"] == ["co2tco2"] and not conf[2]["conforming"]
    assert conf[3]["missing"] == [] and not conf[3]["conforming"]
    names = {(r["upload_id"], r["position"]): r for r in uploads.header_names(ups).collect()}
    assert names[(3, 2)]["problem"] == "collision" and names[(3, 9)]["problem"] == "empty"
    renamed = {(r["upload_id"], r["position"]): r["column_name"]
               for r in uploads.renamed_header_names(ups).collect()}
    assert renamed[(1, 5)] == "week_status" and renamed[(2, 4)] == "week_status"
