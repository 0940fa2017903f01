"""Every analysis job against its independent DuckDB statement, on clean and odd data."""

import pytest

from sparkab.plans import analysis, quality
from sparkab.plans import duckdb_sql as Q
from tests.frames import assert_same_rows, duckdb_rows

CASES = {
    "typed_events": Q.TYPED_EVENTS,
    "dedup_events": Q.DEDUP_EVENTS,
    "ingest_redelivery": Q.INGEST_REDELIVERY,
    "user_facts": Q.USER_FACTS,
    "user_funnel_facts": Q.USER_FUNNEL_FACTS,
    "user_facts_without_flagged": Q.USER_FACTS_WITHOUT_FLAGGED,
    "variant_summary": Q.VARIANT_SUMMARY,
    "experiment_summary": Q.EXPERIMENT_SUMMARY,
    "signup_rate": Q.SIGNUP_RATE,
    "funnel_conversion": Q.FUNNEL_CONVERSION,
    "guardrail_rates": Q.GUARDRAIL_RATES,
    "guardrail_lift": Q.GUARDRAIL_LIFT,
    "holm_adjusted_comparisons": Q.HOLM_ADJUSTED_COMPARISONS,
    "srm_by_segment": Q.SRM_BY_SEGMENT,
    "daily_exposures": Q.DAILY_EXPOSURES,
    "pre_exposure_conversions": Q.PRE_EXPOSURE_CONVERSIONS,
    "session_summary": Q.SESSION_SUMMARY,
    "compare_to_control": Q.COMPARE_TO_CONTROL,
    "compare_subscription_rate": Q.COMPARE_SUBSCRIPTION_RATE,
    "lift": Q.LIFT,
    "ztest": Q.ZTEST,
    "lift_interval": Q.LIFT_INTERVAL,
    "lift_interval_unpooled": Q.LIFT_INTERVAL_UNPOOLED,
    "ship_decision": Q.SHIP_DECISION,
    "minimum_detectable_effect": Q.MINIMUM_DETECTABLE_EFFECT,
    "required_sample_size": Q.REQUIRED_SAMPLE_SIZE,
    "sample_ratio_check": Q.SAMPLE_RATIO_CHECK_SQL,
    "srm_goodness_of_fit": Q.SRM_GOODNESS_OF_FIT,
    "segment_summary": Q.SEGMENT_SUMMARY,
    "segment_cross_summary": Q.SEGMENT_CROSS_SUMMARY,
    "segment_lift": Q.SEGMENT_LIFT,
    "segment_lift_adjusted": Q.SEGMENT_LIFT_ADJUSTED,
    "segment_pivot": Q.SEGMENT_PIVOT,
    "best_variant": Q.BEST_VARIANT,
    "headline": Q.HEADLINE,
    "formatted_report": Q.FORMATTED_REPORT,
    "cumulative_daily_lift": Q.CUMULATIVE_DAILY_LIFT,
    "experiment_analysis": Q.EXPERIMENT_ANALYSIS,
    "dashboard_tables": Q.DASHBOARD_TABLES,
}

QUALITY_CASES = {
    "dq_required_columns": Q.DQ_REQUIRED_COLUMNS,
    "dq_stickiness": Q.DQ_STICKINESS,
    "dq_event_counts": Q.DQ_EVENT_COUNTS,
    "dq_exposure_counts": Q.DQ_EXPOSURE_COUNTS,
    "dq_flag_counts": Q.DQ_FLAG_COUNTS,
    "dq_report": Q.DQ_REPORT,
    "dataset_validation": Q.DATASET_VALIDATION,
    "raw_event_counts": Q.RAW_EVENT_COUNTS,
    "late_arrival_profile": Q.LATE_ARRIVAL_PROFILE,
    "event_name_anomalies": Q.EVENT_NAME_ANOMALIES,
    "unknown_experiment_variants": Q.UNKNOWN_EXPERIMENT_VARIANTS,
    "heavy_users": Q.HEAVY_USERS,
    "assign_variants": Q.ASSIGN_VARIANTS,
    "assignment_consistency": Q.ASSIGNMENT_CONSISTENCY,
    "unexposed_assignments": Q.UNEXPOSED_ASSIGNMENTS,
    "user_profile_facts": Q.USER_PROFILE_FACTS,
}


@pytest.mark.parametrize("name", sorted(QUALITY_CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(quality, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, QUALITY_CASES[name])
    assert list(df.columns) == list(cols)
    assert_same_rows(df, rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(analysis, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, CASES[name])
    assert list(df.columns) == list(cols)
    assert_same_rows(df, rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_users_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.experiment_id, r.variant): r for r in analysis.approx_users_by_variant(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, """
        SELECT experiment_id, variant, count(*) AS n, count(DISTINCT user_id) AS d FROM raw_events
        WHERE event_name = 'experiment_exposed' AND user_id IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(rows)
    for exp, var, n, d in rows:
        r = got[(exp, var)]
        assert r.exposure_rows == n and abs(r.approx_users - d) <= 0.05 * d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_to_activate_ranks_within_one_percent(spark, data_root, folder):
    import math

    data_dir = f"{data_root}/{folder}"
    got = {(r.experiment_id, r.variant): r for r in analysis.time_to_activate_percentiles(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, Q.FACTS_CTES + """
        SELECT experiment_id, variant, list_sort(list((epoch_us(onboarding_completed_at) - epoch_us(first_exposed_at)) / 3600e6))
        FROM funnel WHERE first_exposed_at IS NOT NULL AND onboarding_completed_at >= first_exposed_at GROUP BY ALL""")
    assert len(got) == len(rows)
    for exp, var, hours in rows:
        r = got[(exp, var)]
        assert r.users == len(hours)
        for q, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            target = math.ceil(q * len(hours))
            slack = 0.01 * len(hours)
            positions = [i + 1 for i, h in enumerate(hours) if abs(h - value) < 1e-9]
            assert positions and min(abs(p - target) for p in positions) <= slack, (exp, var, q)
