"""Attribution of hits to alerts on loose text key, day and platform.

An alert row and a hit pair when ``hit_date = send_date``, their letters keys
are equal and the hit's platform key equals the lower-cased alert platform.
The join is many-to-many and every alert survives, with or without hits.

Two plans are offered:

* ``attribute_hits`` returns the pairs themselves.  Alerts are the small side:
  while they are small enough, Spark broadcasts them into an inner join that streams
  the hits without shuffling them, and alerts without any partner are added back
  by an anti-join against the distinct hit keys.

* ``consumption_report`` returns the per-alert consumption report without
  ever building the pairs.  Within one report group every alert row shares one
  join key, so the pairs of a group are all (alert row, hit) combinations of
  that key.  Hits are therefore aggregated first, per join key and hit labels,
  alerts per report key, and the two aggregates are joined: additive measures
  are the hit totals times the group's alert rows, distinct counts and maxima
  carry over unchanged.  The result equals a left join of alerts to hits
  followed by GROUP BY, with the fan-out computed by a multiplication instead of materialised,
  and with hot alert texts spread by partial aggregation instead of landing
  in one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlens.functions import (
    AD_PLAY,
    AD_SECONDS,
    VIDEO_PLAY,
    VIDEO_SECONDS,
    ascii_text,
    category_arena,
    device_os,
    event_seconds,
    has_event,
    has_non_ascii,
    letters_key,
    platform_key,
    send_time_hms,
    send_timestamp,
    tracking_arena,
    weekday_name,
)
from pushlens.operators.measures import alert_counters
from pushlens.sources.schemas import ALERTS_SCHEMA

ALERT_COLUMNS = [f.name for f in ALERTS_SCHEMA.fields]
PAIR_HIT_COLUMNS = ["hit_id", "visitor_id", "visit_id", "hit_date", "hit_type", "app_id", "tracking_code",
                    "alert_text", "event_list"]
# Labels of the paired hit that the consumption reports group by.
HIT_LABELS = ["device_os", "tracking_arena", "alert_text_ascii", "has_emojis"]
# What an alert without hits shows for those labels.
def hitless_labels() -> dict:
    return {"device_os": F.lit("Other"), "tracking_arena": F.lit("na"),
            "alert_text_ascii": F.lit(None).cast("string"), "has_emojis": F.lit(False)}


def with_alert_key(alerts: DataFrame) -> DataFrame:
    return alerts.withColumns({"_a_key": letters_key("message"), "_a_plat": F.lower(F.col("alert_platform"))})


def _hit_keyed(hits: DataFrame, *cols: str) -> DataFrame:
    return hits.select(*cols, letters_key("alert_text").alias("_h_key"), platform_key("app_id").alias("_h_plat"))


def same_key(hits: DataFrame, alerts: DataFrame) -> Column:
    return (
        (hits["_h_key"] == alerts["_a_key"])
        & (hits["hit_date"] == alerts["send_date"])
        & (hits["_h_plat"] == alerts["_a_plat"])
    )


def attribute_hits(alerts: DataFrame, hits: DataFrame) -> DataFrame:
    """Every alert row with each hit it is credited with; alerts without hits keep NULL hit columns."""
    a = with_alert_key(alerts.select(*ALERT_COLUMNS))
    h = _hit_keyed(hits, *PAIR_HIT_COLUMNS)
    pairs = h.join(a, same_key(h, a), "inner").select(*ALERT_COLUMNS, *PAIR_HIT_COLUMNS)
    hit_keys = h.select("_h_key", "hit_date", "_h_plat").distinct()
    lonely = a.join(hit_keys, same_key(hit_keys, a), "left_anti")
    hit_types = {f.name: f.dataType for f in hits.schema.fields}
    lonely = lonely.select(*ALERT_COLUMNS, *[F.lit(None).cast(hit_types[c]).alias(c) for c in PAIR_HIT_COLUMNS])
    return pairs.unionByName(lonely)


def alert_report_columns() -> dict:
    """Alert-side report columns derived from the raw alert columns."""
    return {"category_arena": category_arena("category"), "send_time_hms": send_time_hms("send_time"),
            "send_weekday": weekday_name("send_date")}


def group_alerts(alerts: DataFrame, alert_keys: list[str]) -> DataFrame:
    """Alerts collapsed to report groups, with counters, row counts and the attribution key.

    ``send_time_hms`` always joins the grouping, because it decides the
    ``send_timestamp`` of the group's matched rows.
    """
    group = list(dict.fromkeys([*alert_keys, "send_time_hms"]))
    return with_alert_key(
        alerts.withColumns(alert_report_columns())
        .groupBy(*group)
        .agg(*alert_counters(), F.count(F.lit(1)).alias("alert_rows"))
    )


HIT_TOTAL_KEYS = ["_h_key", "hit_date", "_h_plat"]
ROW_COLUMNS = ["hit_date", "visitor_id", "visit_id", "hit_type", "app_id", "tracking_code", "alert_text", "event_list"]


def hit_report_rows(hits: DataFrame, *carried: str) -> DataFrame:
    """Hits with their attribution key, labels, event values and ``carried`` columns."""
    return _labelled(_hit_keyed(hits, *ROW_COLUMNS, *carried), *carried)


def attributable_hit_rows(hits: DataFrame, grouped_alerts: DataFrame, *carried: str) -> DataFrame:
    """Those rows of ``hit_report_rows`` whose attribution key some alert carries.

    The key test runs first, as a semi-join (a broadcast one while the keys are few), so the text
    and event parsing only touch hits that can be credited.
    """
    keyed = _hit_keyed(hits, *ROW_COLUMNS, *carried)
    alert_key_set = grouped_alerts.select("_a_key", "send_date", "_a_plat").distinct()
    return _labelled(keyed.join(alert_key_set, same_key(keyed, alert_key_set), "left_semi"), *carried)


def _labelled(keyed: DataFrame, *carried: str) -> DataFrame:
    return keyed.select(
        *HIT_TOTAL_KEYS, "visitor_id", "visit_id", *carried,
        device_os("app_id").alias("device_os"),
        tracking_arena("tracking_code").alias("tracking_arena"),
        ascii_text("alert_text").alias("alert_text_ascii"),
        has_non_ascii("alert_text").alias("has_emojis"),
        F.coalesce(F.col("hit_type") == 0, F.lit(False)).alias("is_page_view"),
        has_event("event_list", VIDEO_PLAY).alias("is_video_play"),
        has_event("event_list", AD_PLAY).alias("is_ad_play"),
        event_seconds("event_list", VIDEO_SECONDS).alias("video_seconds"),
        event_seconds("event_list", AD_SECONDS).alias("ad_seconds"),
    )


def additive_hit_totals() -> list[Column]:
    """The hit totals that add up across any split of the hits."""
    return [
        F.count_if("is_page_view").alias("page_views"),
        F.count_if("is_video_play").alias("video_plays"),
        F.count_if("is_ad_play").alias("video_ad_plays"),
        F.sum("video_seconds").alias("video_seconds"),
        F.sum("ad_seconds").alias("ad_seconds"),
    ]


def hit_totals(rows: DataFrame, hit_labels: list[str] = HIT_LABELS, distinct_count=F.count_distinct) -> DataFrame:
    """Per attribution key and hit labels: distinct visitors and visits and the additive totals."""
    return rows.groupBy(*HIT_TOTAL_KEYS, *hit_labels).agg(
        distinct_count(F.col("visitor_id")).alias("uniques"),
        distinct_count(F.col("visit_id")).alias("visits"),
        *additive_hit_totals(),
    )


def combine_report(grouped_alerts: DataFrame, totals: DataFrame, alert_keys: list[str],
                   hit_labels: list[str] = HIT_LABELS) -> DataFrame:
    """Join alert groups to hit totals; additive measures scale with the group's alert rows.

    One left join from the alert groups keeps the groups whose key has no
    hits; they take the hitless labels and zero measures.  The joined rows are
    then grouped by the report key: a matched report group holds exactly one
    joined row (its alert group and hit labels decide every key column), so
    the maxima and sums return that row, while hitless groups that differ only
    in send time merge, with their counters' maxima.  Hits are scanned once,
    and the join and regrouping work on aggregates, not on hits.
    """
    joined = grouped_alerts.join(totals, same_key(totals, grouped_alerts), "left")
    hit = F.col("_h_key").isNotNull()
    n = F.col("alert_rows")
    labels = hitless_labels()

    def scaled(c: str):
        return F.coalesce(F.col(c) * n, F.lit(0)).alias(c)

    rows = joined.select(
        *alert_keys,
        *[F.when(hit, F.col(k)).otherwise(labels[k]).alias(k) for k in hit_labels],
        F.when(hit, send_timestamp("hit_date", "send_time_hms")).alias("send_timestamp"),
        "opens", "deliveries", "open_rate_pct",
        F.coalesce(F.col("uniques").cast("long"), F.lit(0).cast("long")).alias("uniques"),
        F.coalesce(F.col("visits").cast("long"), F.lit(0).cast("long")).alias("visits"),
        scaled("page_views"), scaled("video_plays"), scaled("video_ad_plays"),
        scaled("video_seconds"), scaled("ad_seconds"),
    )
    return rows.groupBy(*alert_keys, *hit_labels, "send_timestamp").agg(
        *alert_counters(),
        F.max("uniques").alias("uniques"), F.max("visits").alias("visits"),
        F.sum("page_views").alias("page_views"), F.sum("video_plays").alias("video_plays"),
        F.sum("video_ad_plays").alias("video_ad_plays"),
        (F.sum("video_seconds") / 60.0).alias("video_time_spent_mins"),
        (F.sum("ad_seconds") / 60.0).alias("video_ad_time_spent_mins"),
    )


def consumption_report(
    alerts: DataFrame,
    hits: DataFrame,
    alert_keys: list[str],
    distinct_count=F.count_distinct,
    hit_labels: list[str] = HIT_LABELS,
) -> DataFrame:
    """Delivery counters and consumption per report group.

    ``alerts`` and ``hits`` are already limited to the wanted days and
    traffic.  ``alert_keys`` are the alert-side report columns (among the raw
    alert columns and ``category_arena``, ``send_time_hms``,
    ``send_weekday``); they must include ``send_date``, ``message`` and
    ``alert_platform``, which determine the join key.  The result has the
    alert keys, the hit labels, ``send_timestamp``, the three counters and
    the seven measures.  ``distinct_count`` may be an approximate count for
    dashboards; ``hit_labels`` may be narrowed (to none, for one row per
    alert group and send time).
    """
    grouped_alerts = group_alerts(alerts, alert_keys)
    rows = attributable_hit_rows(hits, grouped_alerts)
    totals = hit_totals(rows, hit_labels, distinct_count)
    return combine_report(grouped_alerts, totals, alert_keys, hit_labels)
