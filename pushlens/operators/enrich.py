"""Per-row enrichment of hits and alerts with derived labels and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlens.functions import (
    AD_PLAY,
    AD_SECONDS,
    MEDIA_START,
    VIDEO_PLAY,
    VIDEO_SECONDS,
    ascii_key,
    ascii_text,
    category_arena,
    device_os,
    event_ids_text,
    event_seconds,
    has_event,
    has_non_ascii,
    is_page_event,
    letters_key,
    platform_key,
    send_time_hms,
    tracking_arena,
    weekday_name,
)


def hit_label_columns() -> dict:
    """The hit labels every consumption report groups or joins by."""
    return {
        "device_os": device_os("app_id"),
        "platform_key": platform_key("app_id"),
        "alert_text_ascii": ascii_text("alert_text"),
        "has_emojis": has_non_ascii("alert_text"),
        "ascii_key": ascii_key("alert_text"),
        "letters_key": letters_key("alert_text"),
        "tracking_arena": tracking_arena("tracking_code"),
    }


def hit_event_columns() -> dict:
    """Play flags, the rendered id list and integer seconds from the event list."""
    return {
        "event_ids_text": event_ids_text("event_list"),
        "is_video_play": has_event("event_list", VIDEO_PLAY),
        "is_ad_play": has_event("event_list", AD_PLAY),
        "is_media_start": has_event("event_list", MEDIA_START),
        "video_seconds": event_seconds("event_list", VIDEO_SECONDS),
        "ad_seconds": event_seconds("event_list", AD_SECONDS),
    }


def enrich_hits(hits: DataFrame) -> DataFrame:
    """Add OS label, platform key, cleaned text, emoji flag, match keys and tracking arena."""
    return hits.withColumns(hit_label_columns())


def with_event_values(hits: DataFrame) -> DataFrame:
    """Add play flags, the rendered id list and seconds of video and ad viewing."""
    return hits.withColumns(hit_event_columns())


def alert_label_columns() -> dict:
    return {
        "category_arena": category_arena("category"),
        "send_time_hms": send_time_hms("send_time"),
        "send_weekday": weekday_name("send_date"),
        "letters_key": letters_key("message"),
        "platform_key": F.lower(F.col("alert_platform")),
    }


def enrich_alerts(alerts: DataFrame) -> DataFrame:
    """Add category arena, standard send time, weekday, letters key and platform key."""
    return alerts.withColumns(alert_label_columns())


def flag_page_event(hits: DataFrame) -> DataFrame:
    """Add ``pv_event``: 1 for a page-view type or any page name, else 0."""
    return hits.withColumn("pv_event", is_page_event("hit_type", "page_name"))


def tag_segment(df: DataFrame, columns: list[str], **labels: str) -> DataFrame:
    """Narrow to ``columns`` and add constant labels such as brand, platform or project."""
    return df.select(*columns, *[F.lit(v).alias(k) for k, v in labels.items()])
