"""Compare every query expressible in SQL with its DuckDB reference, on both sample and adversarial tables."""

from functools import partial

import pytest

from storepulse.queries import (
    ads,
    ads_sql,
    alerts,
    alerts_sql,
    deliveries,
    deliveries_sql,
    disorder,
    disorder_sql,
    items,
    items_sql,
    loading,
    loading_sql,
    logins,
    logins_sql,
    marketing,
    marketing_sql,
    orders,
    orders_sql,
    pages,
    pages_sql,
    payments,
    payments_sql,
    traffic,
    traffic_sql,
    users,
    users_sql,
)
from tests.support import (
    LARGE_INPUT_CONFIG,
    assert_matches_sql,
    session_settings,
    side_by_side,
)

EXPECTED_SQL = {
    loading.ingest_behavior: loading_sql.BEHAVIOR_EVENTS,
    loading.ingest_access_log: loading_sql.REQUESTS,
    loading.ingest_ad_clicks: loading_sql.AD_CLICKS,
    loading.ingest_logins: loading_sql.LOGINS,
    loading.ingest_order_events: loading_sql.ORDER_EVENTS,
    loading.ingest_receipts: loading_sql.RECEIPTS,
    loading.quarantine_bad_lines: loading_sql.BAD_LINES,
    loading.ingest_behavior_topic: loading_sql.TOPIC_EVENTS,
    loading.behavior_publish_job: loading_sql.PUBLISHED_MESSAGES,
    loading.kafka_ingest: loading_sql.TOPIC_EVENTS,
    loading.kafka_publish: loading_sql.BROKER_RECORDS,
    items.hot_items: items_sql.HOT_ITEMS,
    items.hot_items_report: items_sql.REPORTS,
    items.hot_items_changelog: items_sql.CHANGELOG,
    items.hot_item_streaks: items_sql.STREAKS,
    items.hot_items_by_category: items_sql.HOT_ITEMS_BY_CATEGORY,
    items.hot_items_without_fraud: items_sql.HOT_ITEMS_WITHOUT_FRAUD,
    items.trending_items: items_sql.TRENDING_ITEMS,
    items.view_to_buy_conversion: items_sql.VIEW_TO_BUY,
    items.item_views_sliding: items_sql.ITEM_VIEWS,
    items.stream_as_view: items_sql.BEHAVIOR_VIEW,
    items.item_views_sql: items_sql.ITEM_VIEWS,
    items.rank_within_window: items_sql.HOT_ITEMS,
    items.hot_items_sql: items_sql.HOT_ITEMS,
    items.hot_items_job: items_sql.DELIVERED_HOT_ITEMS,
    items.hot_items_sql_job: items_sql.DELIVERED_HOT_ITEMS,
    items.hot_items_topic_job: items_sql.TOPIC_HOT_ITEMS,
    pages.filter_get_requests: pages_sql.GET_REQUESTS,
    pages.filter_static_assets: pages_sql.REQUESTS_WITHOUT_ASSETS,
    pages.page_hits_sliding: pages_sql.PAGE_HITS,
    pages.allowed_lateness: pages_sql.ACCEPTED_PAGE_HITS,
    pages.hot_pages: pages_sql.HOT_PAGES,
    pages.topn_changelog: pages_sql.CHANGELOG,
    pages.topn_report: pages_sql.REPORTS,
    pages.page_hit_revisions: pages_sql.PAGE_HIT_REVISIONS,
    pages.hot_pages_revisions: pages_sql.HOT_PAGE_REVISIONS,
    pages.late_requests: pages_sql.LATE_REQUESTS,
    pages.hot_pages_job: pages_sql.DELIVERED_HOT_PAGES,
    traffic.filter_page_views: traffic_sql.PAGE_VIEWS,
    traffic.tumbling_window: traffic_sql.HOURLY_BEHAVIORS,
    traffic.sliding_window: traffic_sql.SLIDING_BEHAVIORS,
    traffic.project_window_result: traffic_sql.HOURLY_CATEGORY_VIEWS,
    traffic.pv_hourly: traffic_sql.HOURLY_VIEWS,
    traffic.uv_hourly: traffic_sql.HOURLY_VISITORS,
    traffic.uv_sliding: traffic_sql.SLIDING_VISITORS,
    traffic.uv_bitmap: traffic_sql.HOURLY_SET_BITS,
    traffic.uv_running: traffic_sql.RUNNING_VISITORS,
    traffic.uv_bitmap_sizing: traffic_sql.BITMAP_SIZING,
    traffic.traffic_rollup: traffic_sql.TRAFFIC_ROLLUP,
    traffic.visitor_retention: traffic_sql.RETENTION,
    traffic.page_views_job: traffic_sql.LOG_HOURLY_VIEWS,
    traffic.unique_visitors_job: traffic_sql.LOG_HOURLY_VISITORS,
    traffic.bitmap_visitors_job: traffic_sql.LOG_HOURLY_SET_BITS,
    traffic.traffic_dashboard_stream: traffic_sql.DASHBOARD,
    traffic.user_sessions_stream: traffic_sql.SESSIONS,
    traffic.behavior_dedup_stream: traffic_sql.DEDUPLICATED_EVENTS,
    disorder.out_of_order_events: disorder_sql.OUT_OF_ORDER_EVENTS,
    disorder.stream_disorder_profile: disorder_sql.EVENT_LAG_PROFILE,
    disorder.watermark_ascending: disorder_sql.BEHAVIOR_WATERMARKS,
    disorder.watermark_bounded: disorder_sql.LOGIN_WATERMARKS,
    disorder.late_events: disorder_sql.LATE_EVENTS,
    marketing.filter_uninstalls: marketing_sql.WITHOUT_UNINSTALLS,
    marketing.marketing_by_channel: marketing_sql.COUNTS_BY_CHANNEL,
    marketing.marketing_total: marketing_sql.TOTALS,
    marketing.marketing_channel_share: marketing_sql.CHANNEL_SHARES,
    marketing.marketing_funnel: marketing_sql.FUNNEL,
    marketing.install_to_buy_by_channel: marketing_sql.INSTALL_TO_BUY,
    marketing.marketing_by_channel_job: marketing_sql.COUNTS_BY_CHANNEL,
    marketing.marketing_total_job: marketing_sql.TOTALS,
    ads.ad_click_cap: ads_sql.PASSED_CLICKS,
    ads.ad_blacklist_warnings: ads_sql.WARNINGS,
    ads.ad_lifetime_cap: ads_sql.LIFETIME_WARNINGS,
    ads.ad_fraud_impact: ads_sql.FRAUD_IMPACT,
    ads.ad_clicks_by_province: ads_sql.PROVINCE_COUNTS,
    ads.top_ads_by_province: ads_sql.TOP_ADS_BY_PROVINCE,
    ads.ad_province_job: ads_sql.DELIVERED_PROVINCE_COUNTS,
    ads.ad_blacklist_stream: ads_sql.BLACKLIST,
    logins.login_fail_pairs: logins_sql.FAILURE_PAIRS,
    logins.login_fail_runs: logins_sql.FAILURE_RUNS,
    logins.login_runs_under_watermark: logins_sql.RUN_WATERMARK_COMPARISON,
    logins.login_attack_incidents: logins_sql.INCIDENTS,
    logins.login_spraying_ips: logins_sql.PASSWORD_SPRAYING_IPS,
    logins.login_attack_rings: logins_sql.ATTACK_RINGS,
    logins.login_fail_pairs_job: logins_sql.DELIVERED_FAILURE_PAIRS,
    logins.login_fail_runs_job: logins_sql.DELIVERED_FAILURE_RUNS,
    orders.order_payment_status: orders_sql.STATUSES,
    orders.split_outputs: orders_sql.OUTCOMES_WITH_GRACE,
    orders.order_paid_pattern: orders_sql.PAID_CREATES,
    orders.order_timeout_pattern: orders_sql.TIMED_OUT_CREATES,
    orders.open_orders_backlog: orders_sql.BACKLOG,
    orders.order_timeout_job: orders_sql.DELIVERED_OUTCOMES_WITH_GRACE,
    orders.order_pattern_job: orders_sql.DELIVERED_CREATE_OUTCOMES,
    payments.filter_payments: payments_sql.PAYMENTS,
    payments.tagged_union: payments_sql.ENTRIES,
    payments.pay_receipt_interval_join: payments_sql.INTERVAL_JOINED_RECEIPTS,
    payments.reconcile_matched: payments_sql.PAIRS,
    payments.reconcile_unmatched_pays: payments_sql.UNMATCHED_PAYMENTS,
    payments.reconcile_unmatched_receipts: payments_sql.UNMATCHED_RECEIPTS,
    payments.reconcile_without_limit: payments_sql.OUTCOMES_WITHOUT_LIMIT,
    payments.reconciliation_summary: payments_sql.DAILY_STATEMENT,
    payments.transaction_timeline: payments_sql.TIMELINE,
    payments.order_settlement: payments_sql.SETTLEMENT,
    payments.duplicate_payments: payments_sql.DUPLICATE_PAYMENTS,
    payments.payment_reconcile_job: payments_sql.DELIVERED_OUTCOMES,
    payments.payment_interval_join_job: payments_sql.DELIVERED_INTERVAL_JOINED_RECEIPTS,
    alerts.alert_feed: alerts_sql.ALERTS,
    alerts.labelled_sink: alerts_sql.ALERT_LINES,
    deliveries.traffic_hourly_upsert: deliveries_sql.MERGED_TRAFFIC,
    deliveries.hot_items_restatement: deliveries_sql.RESTATED_RANKS,
    deliveries.order_status_upsert: deliveries_sql.MERGED_STATUSES,
    deliveries.reconcile_carry_over: deliveries_sql.CARRIED_OVER_OUTCOMES,
    orders.order_alert_ledger_job: orders_sql.ORDER_ALERTS,
    payments.payment_arrival_match_job: payments_sql.OUTCOMES_BY_ARRIVAL,
    loading.topic_consumer_audit_job: loading_sql.OFFSET_RANGES,
    deliveries.daily_close_job: deliveries_sql.DAILY_REPORT,
    ads.ad_attribution_job: ads_sql.ATTRIBUTED_PURCHASES,
    users.user_profiles_job: users_sql.PROFILES,
    items.items_bought_together: items_sql.CO_PURCHASED_ITEMS,
}

pytestmark = pytest.mark.parametrize(
    "case", EXPECTED_SQL, ids=lambda query: query.__name__
)


def matching_rows(spark, data_dir: str, query) -> int:
    return assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, sample_dir):
        with side_by_side(
            request, partial(matching_rows, spark, sample_dir)
        ) as futures:
            yield futures

    def test_query_matches_sql(self, runs, case):
        assert runs[case].result() > 0


class TestOnHostileTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, hostile_dir):
        with (
            session_settings(
                spark,
                LARGE_INPUT_CONFIG | {"spark.sql.session.timeZone": "America/St_Johns"},
            ),
            side_by_side(
                request, partial(matching_rows, spark, hostile_dir)
            ) as futures,
        ):
            yield futures

    def test_query_matches_sql_with_hot_keys_in_non_utc_time_zone(self, runs, case):
        assert runs[case].result() > 0
