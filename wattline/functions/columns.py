"""Column expressions shared by every job.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; no row ever enters Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline import config

# Reading times are day-first wall-clock text; single-letter fields accept
# both padded ('01/02/2018 03:05') and unpadded ('1/2/2018 3:05') input.
READING_TIME_FORMAT = "d/M/yyyy H:m"

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the four ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# Boundary between a non-letter and the letter after it.
_WORD_START = r"(?<=\P{L})(?=\p{L})"

ENGLISH_DAY_FORMAT = "EEEE"

# Labels that normalization leaves as they are.
USUAL_LABELS = (*config.KNOWN_LOAD_TYPES, *config.KNOWN_WEEK_STATUSES, "Monday", "Tuesday",
                "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(c="date") -> Column:
    """Day-first reading-time text to a zone-less wall-clock timestamp.

    Null stays null. Text that is not a real calendar time (31/02/2018)
    fails the job instead of turning into null, whatever the ANSI setting.
    """
    text = _col(c)
    impossible = F.raise_error(F.concat(F.lit("unparseable reading time: "), text))
    return F.coalesce(F.to_timestamp_ntz(text, F.lit(READING_TIME_FORMAT)),
                      F.when(text.isNotNull(), impossible.cast("timestamp_ntz")))


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_label(c) -> Column:
    """Strip Unicode white space, then upper-case each letter that starts the
    text or follows a non-letter and lower-case every other letter.

    'light_load' -> 'Light_Load', ' weekday ' -> 'Weekday',
    'Light Load' -> 'Light Load'. Null stays null. Usual labels, which most
    values are, are recognized first, as taking a text apart is slow.
    """
    pieces = F.split(F.lower(strip_unicode(c)), _WORD_START)
    rewritten = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.when(_col(c).isin(*USUAL_LABELS), _col(c)).otherwise(rewritten)


def normalize_site(c="site_code") -> Column:
    """Site codes arrive lower-cased or padded; the canonical form is upper case."""
    return F.upper(strip_unicode(c))


def nan_to_null(c) -> Column:
    """NaN is a missing measurement, not a value ('NaN > 480' must not be true)."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def english_day_name(ts) -> Column:
    """English weekday name of a wall-clock timestamp, zone independent.

    The date is taken first, so the session time zone cannot move the
    timestamp across midnight.
    """
    return F.date_format(F.to_date(_col(ts)), ENGLISH_DAY_FORMAT)


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def is_on_grid(ts) -> Column:
    """True when the reading time sits on the 15-minute grid (xx:00/15/30/45:00)."""
    t = _col(ts)
    return (F.minute(t) % 15 == 0) & (F.extract(F.lit("SECOND"), t) == 0)


def shift_name(hour) -> Column:
    """Plant shift of an hour of day: A 06-13, B 14-21, C otherwise."""
    h = _col(hour)
    return (
        F.when((h >= 6) & (h < 14), F.lit("Turno A"))
        .when((h >= 14) & (h < 22), F.lit("Turno B"))
        .otherwise(F.lit("Turno C"))
    )


def shift_target(name, targets: dict | None = None) -> Column:
    """Per-reading target of a shift, from a small literal map."""
    targets = targets or config.SHIFT_TARGETS
    expr = None
    n = _col(name)
    for shift, value in targets.items():
        expr = (F.when(n == shift, F.lit(float(value))) if expr is None
                else expr.when(n == shift, F.lit(float(value))))
    return expr.otherwise(F.lit(None).cast("double"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds_ntz(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp, no zone shift."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t).cast("long") * 3600
        + F.minute(t).cast("long") * 60
        + F.extract(F.lit("SECOND"), t).cast("long")
    )


def seconds_between(later, earlier) -> Column:
    """Whole seconds between two wall-clock timestamps, computed on wall-clock
    values so no daylight-saving jump of the session zone enters the gap."""
    return epoch_seconds_ntz(later) - epoch_seconds_ntz(earlier)


def from_epoch_seconds_ntz(secs) -> Column:
    """Inverse of epoch_seconds_ntz."""
    s = _col(secs)
    return F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# Column names from header text
# ---------------------------------------------------------------------------

# A clean name holds lower-case ASCII letters and digits. What stands between
# two of them becomes one '_' if it has a space, dot or '_' in it, else nothing.
HEADER_RULE = (
    (r"[^a-z0-9]*[ ._][^a-z0-9]*", "_"),
    (r"[^a-z0-9_]+", ""),
)


def clean_name(name: str) -> str:
    """The column name for one header text."""
    text = name.strip().lower()
    for pattern, new in HEADER_RULE:
        text = re.sub(pattern, new, text)
    return text


def clean_name_col(c) -> Column:
    """The column names for header texts stored in a table."""
    text = F.lower(strip_unicode(c))
    for pattern, new in HEADER_RULE:
        text = F.regexp_replace(text, pattern, new)
    return text


# Business rename applied after standardization.
COLUMN_RENAMES = {"weekstatus": "week_status"}


def renamed_col(c) -> Column:
    x = _col(c)
    expr = None
    for src, dst in COLUMN_RENAMES.items():
        expr = F.when(x == src, F.lit(dst)) if expr is None else expr.when(x == src, F.lit(dst))
    return expr.otherwise(x)
