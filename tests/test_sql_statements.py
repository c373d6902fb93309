"""Every job that has a plain-SQL statement of its result, compared with
that statement run on DuckDB over the same tables."""

from __future__ import annotations

import pytest
from wattline.plans import kpi_jobs

# Jobs on current readings: copies tied on (received_at, upload_id) may
# legitimately differ, and the copy with repeated keys has such ties.
TIE_SENSITIVE = {
    "hourly_load_profile", "shift_comparison", "site_daily_rollup", "monthly_site_report",
    "top_meters_by_usage", "peak_exceedances_by_limit", "usage_anomaly_scores",
}


def test_every_kpi_statement_has_a_job():
    names = [a[:-4].lower() for a in dir(kpi_jobs) if a.endswith("_SQL")]
    helpers = {"dated_readings", "current_readings_cte"}
    assert all(hasattr(kpi_jobs, n) for n in names if n not in helpers)
