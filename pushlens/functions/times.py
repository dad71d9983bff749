"""Send-time parsing and date formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushlens.functions.text import _col

# One or two digits, a colon, one or two digits, and nothing else.
CLOCK_TEXT = r"^[0-9]{1,2}:[0-9]{1,2}\z"


def send_time_hms(send_time: Column | str) -> Column:
    """Standardise 'H:M' text to 'HH:mm:ss'; NULL when malformed or out of range.

    Leading and trailing spaces are ignored.  '9:5' gives '09:05:00'; '24:00',
    '12:60', '09:05:30', 'n/a' and '' give NULL.
    """
    s = F.trim(_col(send_time))
    parts = F.split(s, ":", 2)
    hour = F.get(parts, 0).cast("int")
    minute = F.get(parts, 1).cast("int")
    ok = s.rlike(CLOCK_TEXT)
    return F.when(ok & (hour <= 23) & (minute <= 59), F.format_string("%02d:%02d:00", hour, minute))


def send_hour(hms: Column | str) -> Column:
    """Hour 0-23 of a standard 'HH:mm:ss' text; NULL stays NULL."""
    return F.substring(_col(hms), 1, 2).cast("int")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name of a date, e.g. 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def day_text(d: Column | str) -> Column:
    """A date as 'yyyy-MM-dd' text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def send_timestamp(hit_date: Column | str, hms: Column | str) -> Column:
    """The hit's date, a space and the standard send time; NULL if either is NULL."""
    return F.concat(day_text(hit_date), F.lit(" "), _col(hms))


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number of a date."""
    return F.weekofyear(_col(d)).cast("long")


def late_cutoff(hit_date: Column | str, run_hour: int = 6) -> Column:
    """The scheduled run time for a day's hits: the next day at ``run_hour`` o'clock."""
    return _col(hit_date).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(run_hour))
