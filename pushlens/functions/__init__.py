"""Column expressions shared by every job: text keys, labels, times and events."""

from pushlens.functions.events import (
    AD_PLAY,
    AD_SECONDS,
    MEDIA_START,
    VIDEO_PLAY,
    VIDEO_SECONDS,
    event_ids_text,
    event_seconds,
    event_value,
    has_event,
    parse_whole_number,
    value_class,
)
from pushlens.functions.labels import (
    category_arena,
    category_kind,
    device_os,
    is_page_event,
    platform_key,
    qualifies_web_visit,
    tracking_arena,
    web_platform,
)
from pushlens.functions.text import (
    ascii_key,
    ascii_text,
    contains_ignore_case,
    contains_in_order,
    has_non_ascii,
    letters_key,
    repaired_key,
    strip_edge_space,
    utf8_hex,
)
from pushlens.functions.times import (
    day_text,
    iso_week,
    late_cutoff,
    send_hour,
    send_time_hms,
    send_timestamp,
    weekday_name,
)

__all__ = [
    "AD_PLAY", "AD_SECONDS", "MEDIA_START", "VIDEO_PLAY", "VIDEO_SECONDS", "ascii_key", "ascii_text",
    "category_arena", "category_kind", "contains_ignore_case", "contains_in_order", "day_text",
    "device_os", "event_ids_text", "event_seconds", "event_value", "has_event", "has_non_ascii",
    "is_page_event", "iso_week", "late_cutoff", "letters_key", "parse_whole_number", "platform_key",
    "repaired_key",
    "qualifies_web_visit", "send_hour", "send_time_hms", "send_timestamp", "strip_edge_space",
    "tracking_arena", "utf8_hex", "value_class", "web_platform", "weekday_name",
]
