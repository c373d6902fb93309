"""Label dimensions and findings of single lines, against plain Python over the
copy of the tables with nulls and repeats."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from wattline.operators.dimensions import LOAD_TYPE_LABELS, WEEK_STATUS_LABELS
from wattline.plans import quality_jobs, report_jobs, schema_jobs


@pytest.fixture(scope="module")
def lines(odd_dir):
    rows = pq.read_table(f"{odd_dir}/meter_readings.parquet").to_pylist()
    for r in rows:
        r["t"] = r["date"] and datetime.strptime(r["date"], "%d/%m/%Y %H:%M")
        for c in ("load_type", "week_status", "day_of_week"):
            r[f"{c}_label"] = None if r[c] is None else r[c].strip().title()
    return rows


def missing(x):
    return x is None or math.isnan(x)


def issues(r):
    t = r["t"]
    return [name for name, found in {
        "null_date": t is None, "null_usage": missing(r["usage_kwh"]),
        "negative_usage": not missing(r["usage_kwh"]) and r["usage_kwh"] < 0,
        "null_power_factor": missing(r["lagging_current_power_factor"]),
        "day_mismatch": t is not None and r["day_of_week_label"] != t.strftime("%A"),
        "off_grid": t is not None and t.minute % 15 != 0,
        "unknown_load_type": r["load_type_label"] not in ("Light_Load", "Medium_Load", "Maximum_Load"),
        "unknown_week_status": r["week_status_label"] not in ("Weekday", "Weekend")}.items() if found]


def test_label_dimensions_and_domains(spark, odd_dir, lines):
    values = {c: {r[f"{c}_label"] for r in lines} for c in ("load_type", "week_status", "day_of_week")}
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    named = lambda c, names: sorted([(v, names.get(v, v)) for v in values[c]], key=str)
    assert rows(schema_jobs.dim_load_type(spark, odd_dir)) == named("load_type", LOAD_TYPE_LABELS)
    assert rows(schema_jobs.dim_week_status(spark, odd_dir)) == named("week_status", WEEK_STATUS_LABELS)
    assert rows(quality_jobs.category_domains(spark, odd_dir)) == sorted(
        [(c, v) for c, labels in values.items() for v in labels], key=str)


def test_load_type_mix(spark, odd_dir, lines):
    shift = lambda t: "Turno A" if 6 <= t.hour < 14 else "Turno B" if 14 <= t.hour < 22 else "Turno C"
    mix = Counter((r["site_code"].strip().upper(), shift(r["t"]), r["load_type_label"]) for r in lines if r["t"])
    whole = Counter()
    for (site, name, _), n in mix.items():
        whole[site, name] += n
    got = {(r.site, r.shift_name, r.load_type): (r.n_readings, r.share) for r in
           report_jobs.load_type_mix(spark, odd_dir).collect()}
    assert got == {k: (n, pytest.approx(n / whole[k[:2]])) for k, n in mix.items()}


def test_issue_flags_of_every_line(spark, odd_dir, lines):
    got = Counter(tuple(r) for r in quality_jobs.reading_issue_flags(spark, odd_dir).select(
        "meter_id", "upload_id", "date", "issue").collect())
    assert got == Counter((r["meter_id"], r["upload_id"], r["date"], i) for r in lines for i in issues(r))


def test_findings_of_every_meter(spark, odd_dir, lines):
    found, different = defaultdict(Counter), defaultdict(set)
    for r in lines:
        found[r["meter_id"]].update(["rows", *issues(r), *(["no_day"] if r["t"] is None else [])])
        different[r["meter_id"]].add(str(r))
    for row in quality_jobs.data_quality_report(spark, odd_dir).collect():
        n = found.pop(row.meter_id)
        assert (row.n_rows, row.n_null_date, row.n_null_usage, row.n_null_pf, row.n_off_grid, row.n_unknown_load) == (
            n["rows"], n["null_date"], n["null_usage"], n["null_power_factor"], n["off_grid"], n["unknown_load_type"])
        assert row.n_day_mismatch == n["day_mismatch"] + n["no_day"]
        assert row.n_repeats == n["rows"] - len(different[row.meter_id])
    assert not found


def steps_before_the_first_shuffle(df):
    """The plan's steps that each task does on the rows it reads."""
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain()
    return shown.getvalue().rpartition("Exchange")[2]
