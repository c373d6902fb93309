"""Business constants of the plant KPIs.

Every KPI takes these as parameters; the defaults are the plant's published
figures. Units follow the meter: energy per 15-minute interval in kWh, power
factor on a 0-100 scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Hours represented by one 15-minute reading.
INTERVAL_HOURS = 0.25
# Readings per full day at the 15-minute cadence.
SLOTS_PER_DAY = 96
SLOT_SECONDS = 900

# Power factor below this (strictly) is off target.
PF_THRESHOLD = 92.0
# Contracted peak per interval; readings strictly above it are exceedances.
PEAK_LIMIT_KWH = 480.0
# Shift targets per interval reading, kWh: Turno A, Turno B, Turno C.
SHIFT_TARGETS = {"Turno A": 350.0, "Turno B": 380.0, "Turno C": 250.0}
# Daily energy target, the sum of the shift targets.
DAILY_TARGET_KWH = 980.0
# Daily target and tariff of the financial deviation KPI, with its divisor.
FINANCIAL_DAILY_TARGET = 12500.0
TARIFF = 0.70
FINANCIAL_DIVISOR = 100.0
# CO2 attributed to each off-target hour.
EMISSION_FACTOR = 0.03
# Days in the moving-average window, the anchor day included.
TREND_DAYS = 7
# Outage threshold between consecutive readings, seconds.
OUTAGE_SECONDS = 3600
# Days of silence after which a registered meter counts as stale.
STALE_DAYS = 7

# Load types and week statuses the plant defines, after label normalization.
KNOWN_LOAD_TYPES = ("Light_Load", "Medium_Load", "Maximum_Load")
KNOWN_WEEK_STATUSES = ("Weekday", "Weekend")

# Columns every logger file must carry, after name standardization.
REQUIRED_COLUMNS = (
    "date",
    "usage_kwh",
    "co2tco2",
    "lagging_current_power_factor",
    "week_status",
    "day_of_week",
    "load_type",
)


@dataclass(frozen=True)
class KpiParams:
    """Tunable KPI parameters, defaulting to the plant's figures."""

    interval_hours: float = INTERVAL_HOURS
    pf_threshold: float = PF_THRESHOLD
    peak_limit: float = PEAK_LIMIT_KWH
    daily_target: float = DAILY_TARGET_KWH
    financial_daily_target: float = FINANCIAL_DAILY_TARGET
    tariff: float = TARIFF
    financial_divisor: float = FINANCIAL_DIVISOR
    emission_factor: float = EMISSION_FACTOR
    trend_days: int = TREND_DAYS
    shift_targets: dict = field(default_factory=lambda: dict(SHIFT_TARGETS))


DEFAULTS = KpiParams()
