"""Every library job against its reference SQL in DuckDB, on the regular and the odd tables.

The reference SQL states each result in the plain row-at-a-time form (a
left join then GROUP BY); the Spark plans reach it by other routes
(aggregating before joining, anti-joins for hitless alerts, range-partitioned
numbering), so agreement checks the rewrites.
"""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql
from pushlens.plans import (
    alert_reports,
    alert_timing,
    audience,
    audits,
    consumption,
    diagnostics,
    engagement,
    hit_reports,
    hit_views,
    metrics_reports,
    send_reports,
    visit_reports,
)
from pushlens.sinks import hit_store

CASES = {
    "consumption_backfill": (consumption.consumption_backfill_job, consumption.CONSUMPTION_BACKFILL_SQL),
    "consumption_daily": (consumption.consumption_daily_job, consumption.CONSUMPTION_DAILY_SQL),
    "scan_hits": (hit_views.scan_hits_job, hit_views.SCAN_HITS_SQL),
    "scan_alerts": (hit_views.scan_alerts_job, hit_views.SCAN_ALERTS_SQL),
    "push_app_hits": (hit_views.push_app_hits_job, hit_views.PUSH_APP_HITS_SQL),
    "enrich_hits": (hit_views.enrich_hits_job, hit_views.ENRICH_HITS_SQL),
    "hit_event_values": (hit_views.hit_event_values_job, hit_views.HIT_EVENT_VALUES_SQL),
    "enrich_alerts": (hit_views.enrich_alerts_job, hit_views.ENRICH_ALERTS_SQL),
    "attribute_hits": (hit_views.attribute_hits_job, hit_views.ATTRIBUTE_HITS_SQL),
    "flag_page_event": (hit_views.flag_page_event_job, hit_views.FLAG_PAGE_EVENT_SQL),
    "rank_hits": (hit_views.rank_hits_job, hit_views.RANK_HITS_SQL),
    "segment_allowlist": (hit_views.segment_allowlist_job, hit_views.SEGMENT_ALLOWLIST_SQL),
    "filter_country": (hit_views.filter_country_job, hit_views.FILTER_COUNTRY_SQL),
    "engagement_report": (engagement.engagement_report_job, engagement.ENGAGEMENT_REPORT_SQL),
    "engagement_report_web": (engagement.engagement_report_web_job, engagement.ENGAGEMENT_REPORT_WEB_SQL),
    "platform_visits": (engagement.platform_visits_job, engagement.PLATFORM_VISITS_SQL),
    "arena_consumption": (engagement.arena_consumption_job, engagement.ARENA_CONSUMPTION_SQL),
    "device_os_split": (engagement.device_os_split_job, engagement.DEVICE_OS_SPLIT_SQL),
    "media_starts": (engagement.media_starts_job, engagement.MEDIA_STARTS_SQL),
    "video_engagement_daily": (engagement.video_engagement_daily_job, engagement.VIDEO_ENGAGEMENT_DAILY_SQL),
    "match_audit": (audits.match_audit_job, audits.MATCH_AUDIT_SQL),
    "encoding_audit": (audits.encoding_audit_job, audits.ENCODING_AUDIT_SQL),
    "hit_drilldown": (audits.hit_drilldown_job, audits.HIT_DRILLDOWN_SQL),
    "alert_encoding_audit": (audits.alert_encoding_audit_job, audits.ALERT_ENCODING_AUDIT_SQL),
    "text_match_pairs": (audits.text_match_pairs_job, audits.TEXT_MATCH_PAIRS_SQL),
    "search_ordered_terms": (audits.search_ordered_terms_job, audits.SEARCH_ORDERED_TERMS_SQL),
    "top_alerts": (audits.top_alerts_job, audits.TOP_ALERTS_SQL),
    "alert_counters_latest": (alert_reports.alert_counters_latest_job, alert_reports.ALERT_COUNTERS_LATEST_SQL),
    "alert_fanout_audit": (alert_reports.alert_fanout_audit_job, alert_reports.ALERT_FANOUT_AUDIT_SQL),
    "letters_key_collisions": (alert_reports.letters_key_collisions_job, alert_reports.LETTERS_KEY_COLLISIONS_SQL),
    "category_arena_rollup": (alert_reports.category_arena_rollup_job, alert_reports.CATEGORY_ARENA_ROLLUP_SQL),
    "emoji_effect": (alert_reports.emoji_effect_job, alert_reports.EMOJI_EFFECT_SQL),
    "alerts_quality_report": (alert_reports.alerts_quality_report_job, alert_reports.ALERTS_QUALITY_REPORT_SQL),
    "duplicate_hits_audit": (hit_reports.duplicate_hits_audit_job, hit_reports.DUPLICATE_HITS_AUDIT_SQL),
    "daily_hit_volume": (hit_reports.daily_hit_volume_job, hit_reports.DAILY_HIT_VOLUME_SQL),
    "hits_quality_report": (hit_reports.hits_quality_report_job, hit_reports.HITS_QUALITY_REPORT_SQL),
    "event_value_quality": (hit_reports.event_value_quality_job, hit_reports.EVENT_VALUE_QUALITY_SQL),
    "visit_summary": (hit_reports.visit_summary_job, hit_reports.VISIT_SUMMARY_SQL),
    "visit_first_hits": (hit_reports.visit_first_hits_job, hit_reports.VISIT_FIRST_HITS_SQL),
    "unmatched_alerts": (diagnostics.unmatched_alerts_job, diagnostics.UNMATCHED_ALERTS_SQL),
    "attribution_match_rate": (diagnostics.attribution_match_rate_job, diagnostics.ATTRIBUTION_MATCH_RATE_SQL),
    "orphan_hit_texts": (diagnostics.orphan_hit_texts_job, diagnostics.ORPHAN_HIT_TEXTS_SQL),
    "hit_text_variants": (diagnostics.hit_text_variants_job, diagnostics.HIT_TEXT_VARIANTS_SQL),
    "key_match_comparison": (diagnostics.key_match_comparison_job, diagnostics.KEY_MATCH_COMPARISON_SQL),
    "double_credited_hits": (diagnostics.double_credited_hits_job, diagnostics.DOUBLE_CREDITED_HITS_SQL),
    "minutes_after_send": (diagnostics.minutes_after_send_job, diagnostics.MINUTES_AFTER_SEND_SQL),
    "send_hour_profile": (diagnostics.send_hour_profile_job, diagnostics.SEND_HOUR_PROFILE_SQL),
    "next_day_spillover": (diagnostics.next_day_spillover_job, diagnostics.NEXT_DAY_SPILLOVER_SQL),
    "daily_open_funnel": (diagnostics.daily_open_funnel_job, diagnostics.DAILY_OPEN_FUNNEL_SQL),
    "visit_window_attribution": (diagnostics.visit_window_attribution_job,
                                 diagnostics.VISIT_WINDOW_ATTRIBUTION_SQL),
    "alert_send_history": (diagnostics.alert_send_history_job, diagnostics.ALERT_SEND_HISTORY_SQL),
    "arena_week_consumption": (diagnostics.arena_week_consumption_job, diagnostics.ARENA_WEEK_CONSUMPTION_SQL),
    "visit_window_sweep": (diagnostics.visit_window_sweep_job, diagnostics.VISIT_WINDOW_SWEEP_SQL),
    "alert_scorecard": (send_reports.alert_scorecard_job, send_reports.ALERT_SCORECARD_SQL),
    "window_attribution": (lambda sp, d: send_reports.window_attribution(*_hits_alerts(sp, d)),
                           send_reports.WINDOW_ATTRIBUTION_SQL),
    "resend_lift": (send_reports.resend_lift_job, send_reports.RESEND_LIFT_SQL),
    "lost_match_recovery": (send_reports.lost_match_recovery_job, send_reports.LOST_MATCH_RECOVERY_SQL),
    "push_active_visitors": (audience.push_active_visitors_job, audience.PUSH_ACTIVE_VISITORS_SQL),
    "push_retention": (audience.push_retention_job, audience.PUSH_RETENTION_SQL),
    "push_visit_paths": (audience.push_visit_paths_job, audience.PUSH_VISIT_PATHS_SQL),
    "channel_engagement": (visit_reports.channel_engagement_job, visit_reports.CHANNEL_ENGAGEMENT_SQL),
    "push_cell_test": (visit_reports.push_cell_test_job, visit_reports.PUSH_CELL_TEST_SQL),
    "shared_visitor_ids": (visit_reports.shared_visitor_ids_job, visit_reports.SHARED_VISITOR_IDS_SQL),
    "visitor_push_profile": (visit_reports.visitor_push_profile_job, visit_reports.VISITOR_PUSH_PROFILE_SQL),
    "alert_fatigue": (alert_timing.alert_fatigue_job, alert_timing.ALERT_FATIGUE_SQL),
    "alert_traffic_lift": (alert_timing.alert_traffic_lift_job, alert_timing.ALERT_TRAFFIC_LIFT_SQL),
    "hit_store_load": (hit_store.hit_store_load_job, hit_store.HIT_STORE_LOAD_SQL),
    "inactive_visitor_purge": (hit_store.inactive_visitor_purge_job, hit_store.INACTIVE_VISITOR_PURGE_SQL),
    "weekly_consumption": (metrics_reports.weekly_consumption_job, metrics_reports.WEEKLY_CONSUMPTION_SQL),
    "weekday_profile": (metrics_reports.weekday_profile_job, metrics_reports.WEEKDAY_PROFILE_SQL),
    "resum_metrics": (metrics_reports.resum_metrics_job, metrics_reports.RESUM_METRICS_SQL),
    "metrics_table_audit": (metrics_reports.metrics_table_audit_job, metrics_reports.METRICS_TABLE_AUDIT_SQL),
    "metrics_day_diff": (metrics_reports.metrics_day_diff_job, metrics_reports.METRICS_DAY_DIFF_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


# The default days of the keyword reports hold no matching hits in the smaller tables, so these
# cases move the run date to days that do.
KEYWORD_CASES = {
    "match_audit": (lambda sp, d: audits.match_audit(*_hits_alerts(sp, d), run_date="2024-06-30"),
                    audits.match_audit_sql("2024-06-29")),
    "encoding_audit": (lambda sp, d: audits.encoding_audit(_hits_alerts(sp, d)[0], run_date="2024-06-30"),
                       audits.encoding_audit_sql("2024-06-29")),
    "hit_drilldown": (lambda sp, d: audits.hit_drilldown(_hits_alerts(sp, d)[0], run_date="2024-06-30"),
                      audits.hit_drilldown_sql("2024-06-29")),
    "engagement_report": (lambda sp, d: engagement.engagement_report(_hits_alerts(sp, d)[0], run_date="2024-06-15"),
                          engagement.engagement_report_sql("2024-06-14")),
}


def _hits_alerts(spark, tables_dir):
    from pushlens.sources import load_tables

    return load_tables(spark, tables_dir, "hits", "alerts")


@pytest.mark.parametrize("name", sorted(KEYWORD_CASES))
def test_keyword_reports_on_days_with_matches(spark, sf01, odd, name):
    run, sql = KEYWORD_CASES[name]
    for tables in (sf01, odd):
        df = run(spark, tables)
        assert df.count() > 0
        assert_matches_sql(df, tables, sql)
