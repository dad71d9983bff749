"""The same expressions written as DuckDB SQL, for independent checks of each job.

Each function returns SQL text for one expression over the named column.  The
reference queries built from them state what a job returns in the plain,
row-at-a-time form (a left join followed by a GROUP BY), which the Spark plans
then reach by a different route.  DuckDB's dialect differs from Spark's in ways
these helpers absorb: ``regexp_replace`` needs the 'g' flag, integer casts
accept decimals, and sums of BIGINT are HUGEINT.
"""

from __future__ import annotations

WS = r"[ \t\n\r\f\x0B]"


def ascii_text(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace({x}, '[^\\x00-\\x7F]', '', 'g'), "
        f"'^{WS}+|{WS}+\\z', '', 'g')"
    )


def has_non_ascii(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '[^\\x00-\\x7F]'), false)"


def ascii_key(x: str) -> str:
    return f"lower({ascii_text(x)})"


def letters_key(x: str) -> str:
    return f"lower(regexp_replace({x}, '[^A-Za-z]', '', 'g'))"


def utf8_hex(x: str) -> str:
    return f"lower(hex(encode({x})))"


def device_os(x: str) -> str:
    return (
        f"CASE WHEN contains({x}, 'ios') THEN 'iOS' "
        f"WHEN contains({x}, 'android') THEN 'Android' ELSE 'Other' END"
    )


def platform_key(x: str) -> str:
    return (
        f"CASE WHEN contains(lower({x}), 'ios') THEN 'ios' "
        f"WHEN contains(lower({x}), 'android') THEN 'android' ELSE 'other' END"
    )


def tracking_arena(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL AND NOT contains({x}, chr(10)) "
        f"AND len(string_split({x}, '|')) >= 5 THEN string_split({x}, '|')[2] ELSE 'na' END"
    )


def category_arena(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL AND contains({x}, ',') AND NOT contains({x}, chr(10)) "
        f"THEN substr({x}, strpos({x}, ',') + 1) ELSE 'na' END"
    )


def send_time_hms(x: str) -> str:
    t = f"trim({x}, ' ')"
    h = f"CAST(split_part({t}, ':', 1) AS INTEGER)"
    m = f"CAST(split_part({t}, ':', 2) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"AND {h} <= 23 AND {m} <= 59 THEN printf('%02d:%02d:00', {h}, {m}) END"
    )


def weekday_name(x: str) -> str:
    return f"strftime({x}, '%A')"


def send_timestamp(day: str, hms: str) -> str:
    return f"(strftime({day}, '%Y-%m-%d') || ' ' || {hms})"


def whole_number(v: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({v}, '{WS}*[+-]?[0-9]+{WS}*') "
        f"THEN TRY_CAST(regexp_replace({v}, '^{WS}+|{WS}+\\z', '', 'g') AS BIGINT) END"
    )


def event_value(events: str, code: str) -> str:
    matches = f"list_filter({events}, lambda e: e.id = '{code}')"
    return (
        f"CASE WHEN len({matches}) > 1 THEN error('event id {code} occurs twice') "
        f"ELSE {matches}[1].value END"
    )


def event_seconds(events: str, code: str) -> str:
    return f"coalesce({whole_number(event_value(events, code))}, 0)"


def has_event(events: str, code: str) -> str:
    return f"coalesce(len(list_filter({events}, lambda e: contains(e.id, '{code}'))) > 0, false)"


def event_ids_text(events: str) -> str:
    ids = f"list_transform({events}, lambda e: coalesce(e.id, 'NULL'))"
    return f"('[' || coalesce(array_to_string({ids}, ', '), '') || ']')"


def count_where(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


def long_sum(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS BIGINT)"


def push_app_hits(suite: str, date_from: str, date_to: str) -> str:
    """The attributable hits: one property, a date range, push-tracked sports-app traffic."""
    return (
        f"SELECT * FROM hits WHERE suite = '{suite}' "
        f"AND hit_date BETWEEN DATE '{date_from}' AND DATE '{date_to}' "
        f"AND tracking_code NOT LIKE '%gametracker%' "
        f"AND app_id LIKE '%app%' AND app_id NOT LIKE '%fantasy_app%'"
    )
