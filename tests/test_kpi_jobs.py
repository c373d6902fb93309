"""Each KPI job against its plain-SQL statement, run on DuckDB over the
same tables (the small scale and the copy with nulls and repeated rows)."""

from __future__ import annotations

import pytest

from compare import compare_with_sql
from wattline.plans import kpi_jobs as J

CASES = [
    ("total_usage", ["meter_id", "day"]),
    ("min_usage", ["meter_id", "day"]),
    ("peak_usage", ["meter_id", "day"]),
    ("avg_usage", ["meter_id", "day"]),
    ("total_co2", ["meter_id", "day"]),
    ("avg_power_factor", ["meter_id", "day"]),
    ("off_target_hours", ["meter_id", "day"]),
    ("inefficiency_co2", ["meter_id", "day"]),
    ("monitored_hours", ["meter_id", "day"]),
    ("calculated_hours", ["meter_id", "day"]),
    ("performance_index", ["meter_id", "day"]),
    ("peak_exceedances", ["meter_id", "day"]),
    ("avg_daily_usage", ["meter_id"]),
    ("financial_deviation", ["meter_id"]),
    ("target_deviation", ["meter_id", "month"]),
    ("dynamic_target", ["meter_id", "month"]),
    ("calendar_target", ["meter_id"]),
    ("worst_shift", ["meter_id", "day"]),
    ("weekly_trend", ["meter_id", "anchor"]),
    ("month_over_month", ["meter_id", "month"]),
    ("daily_kpi_report", ["meter_id", "day"]),
]


# Built on current readings: where two copies tie on (received_at, upload_id)
# with different values, either may win, so only the tie-free scale compares.
TIE_SENSITIVE = {"daily_kpi_report"}


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_kpi_matches_sql(spark, request, name, keys, scale):
    if name in TIE_SENSITIVE and scale == "odd_dir":
        pytest.skip("copies tied on arrival may legitimately differ; see test_current_readings")
    base = request.getfixturevalue(scale)
    df = getattr(J, name)(spark, base)
    compare_with_sql(df, getattr(J, name.upper() + "_SQL"), base, keys)
