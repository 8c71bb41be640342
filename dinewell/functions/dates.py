"""Date and time expressions: file-date keys and run-log times.

Run-log times are wall-clock UTC text ``yyyy-MM-dd_HH:mm:ss``.  The helpers
convert explicitly between instants and UTC wall clock so results do not
depend on the session time zone, also in hours that its clocks skip or repeat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}$"
_ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def iso_date_in_name(name: Column) -> Column:
    """The last yyyy-MM-dd found in a file name or path ('' when none)."""
    return F.regexp_extract(name, r".*(\d{4}-\d{2}-\d{2})", 1)


def day_key_of_name(name: Column) -> Column:
    """The last two characters of a name: the legacy day-of-month key."""
    return F.substring(name, -2, 2)


def filedate_from_name(name: Column, key: str = "iso") -> Column:
    """Partition key cut from an extract name: full ISO date, or ``day``."""
    if key == "day":
        return day_key_of_name(name)
    if key != "iso":
        raise ValueError(f"unknown filedate key {key!r}")
    return F.nullif(iso_date_in_name(name), F.lit(""))


def is_iso_date(c: Column) -> Column:
    return c.rlike(_ISO_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def nth_day_after(run_date: str, ordinal: Column) -> Column:
    """run_date + (ordinal - 1) days as yyyy-MM-dd text."""
    return F.date_format(F.date_add(F.lit(run_date).cast("date"), (ordinal - 1).cast("int")), "yyyy-MM-dd")


def utc_wall_clock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz"))


def instant_of_utc_wall_clock(ntz: Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as an instant (TIMESTAMP)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ntz))


def parse_log_time(text: Column) -> Column:
    """Run-log time text as UTC wall clock (TIMESTAMP_NTZ); NULL when unreadable."""
    return F.when(text.rlike(_LOG_TIME_TEXT), F.translate(text, "_", " ").try_cast("timestamp_ntz"))


def epoch_seconds_of_wall_clock(ntz: Column) -> Column:
    return F.unix_seconds(instant_of_utc_wall_clock(ntz))


def format_log_time(ts: Column) -> Column:
    """An instant as run-log text ``yyyy-MM-dd_HH:mm:ss`` in UTC, cut down to whole seconds."""
    return F.translate(F.substring(utc_wall_clock(ts).cast("string"), 1, 19), " ", "_")
