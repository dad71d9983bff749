"""Reading the nested event list of a hit with higher-order functions.

Each hit carries an ordered list of (id, value) text pairs.  Plays match an id
by substring; durations look up one exact id and read its value as a whole
number of seconds.  No list is exploded: ``exists``, ``filter`` and
``transform`` work inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushlens.functions.text import EDGE_SPACE, _col

# Event ids the reports use.
VIDEO_PLAY = "251"
AD_PLAY = "723"
MEDIA_START = "718"
VIDEO_SECONDS = "722"
AD_SECONDS = "725"

# Optional sign and decimal digits, white space allowed around them.
INTEGER_TEXT = r"^[ \t\n\r\f\x0B]*[+-]?[0-9]+[ \t\n\r\f\x0B]*\z"
# Digits with exactly one decimal point, such as '12.5'.
DECIMAL_TEXT = r"^[ \t\n\r\f\x0B]*[+-]?([0-9]+\.[0-9]*|\.[0-9]+)[ \t\n\r\f\x0B]*\z"


def event_ids_text(events: Column | str = "event_list") -> Column:
    """The ids rendered as '[a, b]'; a NULL id shows as 'NULL'; NULL or empty gives '[]'."""
    ids = F.transform(_col(events), lambda e: e["id"])
    return F.concat(F.lit("["), F.coalesce(F.array_join(ids, ", ", "NULL"), F.lit("")), F.lit("]"))


def has_event(events: Column | str, code: str) -> Column:
    """True when some id contains ``code`` as a substring; false for NULL or empty lists."""
    return F.coalesce(F.exists(_col(events), lambda e: e["id"].contains(code)), F.lit(False))


def parse_whole_number(value: Column | str) -> Column:
    """A text read as a 64-bit integer, or NULL unless it is sign and digits in range."""
    v = _col(value)
    return F.when(v.rlike(INTEGER_TEXT), F.regexp_replace(v, EDGE_SPACE, "").try_cast("long"))


def event_value(events: Column | str, code: str) -> Column:
    """The value of the entry whose id is exactly ``code``; NULL if there is none.

    A list holding that id twice has no single value and fails the job.
    """
    matches = F.filter(_col(events), lambda e: e["id"] == code)
    return F.when(
        F.coalesce(F.size(matches), F.lit(0)) > 1,
        F.raise_error(F.lit(f"event id {code} occurs more than once in one event list")),
    ).otherwise(F.get(matches, 0)["value"])


def event_seconds(events: Column | str, code: str) -> Column:
    """Whole seconds carried by event ``code``; missing or malformed values give 0."""
    return F.coalesce(parse_whole_number(event_value(events, code)), F.lit(0).cast("long"))


def value_class(value: Column | str) -> Column:
    """Classify a duration value: null, integer, out_of_range, decimal or other."""
    v = _col(value)
    return (
        F.when(v.isNull(), "null")
        .when(v.rlike(INTEGER_TEXT) & parse_whole_number(v).isNotNull(), "integer")
        .when(v.rlike(INTEGER_TEXT), "out_of_range")
        .when(v.rlike(DECIMAL_TEXT), "decimal")
        .otherwise("other")
    )
