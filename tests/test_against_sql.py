"""Each job against an independent DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.plans import audience, checks, exports_audit, job_log, lifetime, marts, paths, refresh, traffic

CASES = {
    "full_rebuild": (marts.rebuilt_mart, refresh.FULL_REBUILD_SQL),
    "source_mart": (marts.source_mart, refresh.SOURCE_MART_SQL),
    "refresh_window": (marts.staging_window, refresh.REFRESH_WINDOW_SQL),
    "deep_backfill": (marts.backfill_window, refresh.DEEP_BACKFILL_SQL),
    "session_facts": (marts.session_window, refresh.SESSION_FACTS_SQL),
    "refresh_two_tier": (marts.two_tier_sessions, refresh.REFRESH_TWO_TIER_SQL),
    "mart_deep_repair": (marts.deep_repair, refresh.MART_DEEP_REPAIR_SQL),
    "check_volume": (checks.check_volume_report, checks.CHECK_VOLUME_SQL),
    "check_null_rates": (checks.check_null_rates_report, checks.CHECK_NULL_RATES_SQL),
    "check_event_drop": (checks.check_event_drop_report, checks.CHECK_EVENT_DROP_SQL),
    "check_consent": (checks.check_consent_report, checks.CHECK_CONSENT_SQL),
    "check_direct_share": (checks.check_direct_share_report, checks.CHECK_DIRECT_SHARE_SQL),
    "job_cost_report": (checks.job_cost_report_job, checks.JOB_COST_REPORT_SQL),
    "job_cost_daily": (job_log.job_cost_daily_report, job_log.JOB_COST_DAILY_SQL),
    "scan_budget_breaches": (job_log.scan_budget_report, job_log.SCAN_BUDGET_BREACHES_SQL),
    "late_arrival_profile": (exports_audit.late_arrival_report, exports_audit.LATE_ARRIVAL_PROFILE_SQL),
    "lookback_coverage": (exports_audit.lookback_coverage_report, exports_audit.LOOKBACK_COVERAGE_SQL),
    "shard_inventory": (exports_audit.shard_inventory_report, exports_audit.SHARD_INVENTORY_SQL),
    "export_reconciliation": (exports_audit.export_reconciliation_report, exports_audit.EXPORT_RECONCILIATION_SQL),
    "raw_duplicate_profile": (exports_audit.raw_duplicate_report, exports_audit.RAW_DUPLICATE_PROFILE_SQL),
    "shard_date_mismatch": (exports_audit.shard_date_mismatch_report, exports_audit.SHARD_DATE_MISMATCH_SQL),
    "attribution_gap": (exports_audit.attribution_gap_report, exports_audit.ATTRIBUTION_GAP_SQL),
    "export_freshness": (exports_audit.freshness_report, exports_audit.EXPORT_FRESHNESS_SQL),
}
CASES.update(
    {
        "consent_breakdown": (traffic.consent_breakdown_report, traffic.CONSENT_BREAKDOWN_SQL),
        "hourly_traffic": (traffic.hourly_traffic_report, traffic.HOURLY_TRAFFIC_SQL),
        "channel_daily": (traffic.channel_daily_report, traffic.CHANNEL_DAILY_SQL),
        "page_daily": (traffic.page_daily_report, traffic.PAGE_DAILY_SQL),
        "session_rollup": (traffic.session_rollup_report, traffic.SESSION_ROLLUP_SQL),
        "duplicate_transactions": (traffic.duplicate_transactions_report, traffic.DUPLICATE_TRANSACTIONS_SQL),
        "visitor_summary": (audience.visitor_summary_report, audience.VISITOR_SUMMARY_SQL),
        "conversion_paths": (paths.conversion_paths_report, paths.CONVERSION_PATHS_SQL),
        "cost_overruns": (job_log.cost_overruns_report, job_log.COST_OVERRUNS_SQL),
        "conversion_funnel": (traffic.conversion_funnel_report, traffic.CONVERSION_FUNNEL_SQL),
        "lifetime_value": (lifetime.stored_values, audience.LIFETIME_VALUE_SQL),
        "registration_attribution": (audience.registration_attribution_report, audience.REGISTRATION_ATTRIBUTION_SQL),
        "param_drift": (exports_audit.param_drift_report, exports_audit.PARAM_DRIFT_SQL),
        "device_geo_daily": (traffic.device_geo_report, traffic.DEVICE_GEO_DAILY_SQL),
        "landing_pages": (traffic.landing_pages_report, traffic.LANDING_PAGES_SQL),
        "ecommerce_daily": (traffic.ecommerce_daily_report, traffic.ECOMMERCE_DAILY_SQL),
        "engaged_sessions": (traffic.engaged_sessions_report, traffic.ENGAGED_SESSIONS_SQL),
        "top_pages_daily": (traffic.top_pages_report, traffic.TOP_PAGES_DAILY_SQL),
        "top_visitors_daily": (traffic.top_visitors_report, traffic.TOP_VISITORS_DAILY_SQL),
        "rolling_active_users": (audience.rolling_active_report, audience.ROLLING_ACTIVE_USERS_SQL),
        "cohort_retention": (audience.cohort_report, audience.COHORT_RETENTION_SQL),
        "param_key_profile": (exports_audit.param_key_report, exports_audit.PARAM_KEY_PROFILE_SQL),
        "new_vs_returning": (audience.new_vs_returning_report, audience.NEW_VS_RETURNING_SQL),
    }
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["shard_inventory", "raw_duplicate_profile", "attribution_gap", "late_arrival_profile"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_rebuild_keys_on_odd_rows(spark, odd):
    """Odd rows hold keys tied on export and load time with different content;
    any one of them may be kept (even one with another date), so compare the keys."""
    key = "user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id"
    got = marts.rebuilt_mart(spark, odd).select(*[c.strip() for c in key.split(",")])
    assert_same(got, odd, f"SELECT {key} FROM ({refresh.FULL_REBUILD_SQL})")
