"""Declared schemas of the three tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The clickstream hit log: one row per tracking call.
HITS_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("hit_date", T.DateType()),
    T.StructField("hit_ts", T.TimestampNTZType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_id", T.StringType()),
    T.StructField("visit_page_num", T.LongType()),
    T.StructField("suite", T.StringType()),
    T.StructField("hit_type", T.LongType()),
    T.StructField("page_name", T.StringType()),
    T.StructField("raw_page_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("referrer_type", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("app_build", T.StringType()),
    T.StructField("tracking_code", T.StringType()),
    T.StructField("alert_text", T.StringType()),
    T.StructField("event_list", T.ArrayType(EVENT_TYPE)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The push vendor's daily alert performance: one row per send, platform and load.
ALERTS_SCHEMA = T.StructType([
    T.StructField("send_date", T.DateType()),
    T.StructField("send_time", T.StringType()),
    T.StructField("send_week", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("alert_platform", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("audience", T.StringType()),
    T.StructField("opens", T.LongType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("open_rate_pct", T.DoubleType()),
])

# The fourteen columns that identify a row of the metrics table.
METRICS_KEYS = [
    "send_date", "device_os", "tracking_arena", "alert_text_ascii", "has_emojis", "category",
    "category_arena", "audience", "message", "alert_platform", "send_week", "send_timestamp",
    "send_time_hms", "send_weekday",
]
COUNTER_COLUMNS = ["opens", "deliveries", "open_rate_pct"]
MEASURE_COLUMNS = [
    "uniques", "visits", "page_views", "video_plays", "video_ad_plays",
    "video_time_spent_mins", "video_ad_time_spent_mins",
]

# The metrics table, partitioned by send_date and replaced one day at a time.
METRICS_SCHEMA = T.StructType([
    T.StructField("send_date", T.DateType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("tracking_arena", T.StringType()),
    T.StructField("alert_text_ascii", T.StringType()),
    T.StructField("has_emojis", T.BooleanType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_arena", T.StringType()),
    T.StructField("audience", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("alert_platform", T.StringType()),
    T.StructField("send_week", T.LongType()),
    T.StructField("send_timestamp", T.StringType()),
    T.StructField("send_time_hms", T.StringType()),
    T.StructField("send_weekday", T.StringType()),
    T.StructField("opens", T.LongType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("open_rate_pct", T.DoubleType()),
    T.StructField("uniques", T.LongType()),
    T.StructField("visits", T.LongType()),
    T.StructField("page_views", T.LongType()),
    T.StructField("video_plays", T.LongType()),
    T.StructField("video_ad_plays", T.LongType()),
    T.StructField("video_time_spent_mins", T.DoubleType()),
    T.StructField("video_ad_time_spent_mins", T.DoubleType()),
])

METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]
