"""Analysis jobs: from raw events to facts, summaries, tests and decisions.

Each function reads the tables under ``data_dir`` and returns a lazy DataFrame;
nothing is collected.  All experiments are analysed in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkab.operators import bootstrap, compare, events, facts, reports, segments, sequential, srm, summaries, uplift
from sparkab.plans.tables import raw_events, table
from sparkab.session import materialize, run_dir

# The experiment and arms shown in the dashboard's segment matrix.
PIVOT_EXPERIMENT = "onboarding_flow_v2"
PIVOT_ARMS = ["control", "simplified", "guided_checklist"]


def _dedup(spark, data_dir) -> DataFrame:
    return events.dedup_events(raw_events(spark, data_dir))


def _facts(spark, data_dir) -> DataFrame:
    return facts.user_facts(_dedup(spark, data_dir))


def _funnel(spark, data_dir) -> DataFrame:
    return facts.user_funnel_facts(_dedup(spark, data_dir))


def _summary(spark, data_dir) -> DataFrame:
    return summaries.variant_summary(_facts(spark, data_dir))


def _shared_summary(spark, data_dir) -> DataFrame:
    """The variant summary computed once and stored, for jobs that read it
    along several branches (otherwise each branch would re-run the dedup)."""
    return materialize(_summary(spark, data_dir), "variant_summary")


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.typed_events(raw_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup(spark, data_dir)


def user_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir)


def user_funnel_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _funnel(spark, data_dir)


def user_facts_without_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.user_facts(events.dedup_events(raw_events(spark, data_dir), drop_flagged_duplicates=True))


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.variant_summary(_facts(spark, data_dir), ordered=True)


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.experiment_summary(_funnel(spark, data_dir))


def signup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.signup_rate(_facts(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.funnel_conversion(_funnel(spark, data_dir))


def guardrail_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.guardrail_rates(facts.build_facts(_dedup(spark, data_dir), guardrails=True))


def daily_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_exposures(_facts(spark, data_dir))


def pre_exposure_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.pre_exposure_conversions(_funnel(spark, data_dir))


def time_to_activate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.time_to_activate_percentiles(_funnel(spark, data_dir))


def approx_users_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_users_by_variant(raw_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.session_summary(_dedup(spark, data_dir))


def compare_to_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.compare_to_control(_summary(spark, data_dir))


def compare_subscription_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.compare_to_control(_summary(spark, data_dir), success="subscriptions")


def lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.lift(_summary(spark, data_dir))


def ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.ztest(_summary(spark, data_dir))


def lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.lift_interval(_summary(spark, data_dir), pooled=True)


def lift_interval_unpooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.lift_interval(_summary(spark, data_dir), pooled=False)


def ship_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.ship_decision(compare.compare_to_control(_summary(spark, data_dir)))


def minimum_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.minimum_detectable_effect(_summary(spark, data_dir))


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.required_sample_size(_summary(spark, data_dir))


def revenue_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.revenue_welch_test(_facts(spark, data_dir))


def cumulative_daily_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.cumulative_daily_lift(_facts(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return srm.sample_ratio_check(_summary(spark, data_dir))


def srm_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return srm.srm_goodness_of_fit(_facts(spark, data_dir), table(spark, data_dir, "experiments"))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_summary(_facts(spark, data_dir))


def segment_cross_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_cross_summary(_facts(spark, data_dir))


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_lift(segments.segment_summary(_facts(spark, data_dir)))


def segment_lift_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_lift_adjusted(segments.segment_summary(_facts(spark, data_dir)))


def segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segments.segment_summary(_facts(spark, data_dir))
    return segments.segment_pivot(seg, PIVOT_EXPERIMENT, PIVOT_ARMS)


def best_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_variant(compare.compare_to_control(_summary(spark, data_dir)))


def headline(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = _shared_summary(spark, data_dir)
    best = reports.best_variant(compare.compare_to_control(summary))
    return reports.headline(summary, best, srm.sample_ratio_check(summary))


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = _shared_summary(spark, data_dir)
    return reports.decision_report(compare.compare_to_control(summary), srm.sample_ratio_check(summary))


def formatted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.formatted_report(_summary(spark, data_dir))


def _materialized_facts(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Compute the facts once and read them back, so every table below starts
    from stored facts rather than re-running the dedup."""
    path = f"{work}/user_facts"
    facts.user_facts(_dedup(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def experiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis job: store variant summaries, comparisons and SRM checks for
    every experiment, and return the comparisons with their SRM verdict."""
    work = run_dir(spark, "experiment_analysis")
    summary = _store(summaries.variant_summary(_materialized_facts(spark, data_dir, work)), f"{work}/variant_summary")
    comparison = _store(compare.compare_to_control(summary), f"{work}/comparison")
    ratio = _store(srm.sample_ratio_check(summary), f"{work}/sample_ratio")
    verdict = ratio.select("experiment_id", F.col("p_value").alias("srm_p_value"), F.col("status").alias("srm_status"))
    return reports.join_by_experiment(comparison, verdict)


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's tables and return its comparison table."""
    work = run_dir(spark, "dashboard_tables")
    fact_rows = _materialized_facts(spark, data_dir, work)
    summary = _store(summaries.variant_summary(fact_rows), f"{work}/variant_summary")
    comparison = compare.compare_to_control(summary)
    ratio = srm.sample_ratio_check(summary)
    best = reports.best_variant(comparison)
    _store(reports.headline(summary, best, ratio), f"{work}/headline")
    seg = _store(segments.segment_summary(fact_rows), f"{work}/segment_summary")
    _store(segments.segment_lift(seg), f"{work}/segment_lift")
    _store(segments.segment_pivot(seg, PIVOT_EXPERIMENT, PIVOT_ARMS), f"{work}/segment_matrix")
    return _store(reports.dashboard_comparison(comparison, ratio), f"{work}/comparison")


def bootstrap_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap.bootstrap_revenue_lift(_facts(spark, data_dir))


def sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequential.sequential_test(user_funnel_facts(spark, data_dir))


def uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return uplift.uplift_model(_facts(spark, data_dir), table(spark, data_dir, "users"))


def ingest_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with redeliveries under one landing key collapsed to the last write."""
    return events.latest_landing(raw_events(spark, data_dir))


def guardrail_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guardrail rates of each treatment against control, flagged when significantly worse."""
    rates = summaries.guardrail_rates(facts.build_facts(_dedup(spark, data_dir), guardrails=True))
    return compare.guardrail_lift(rates)


def holm_adjusted_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment comparisons with Holm-adjusted p-values across each experiment's arms."""
    return compare.holm_adjusted(compare.compare_to_control(_summary(spark, data_dir)))


def srm_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-ratio check against planned weights within every segment value."""
    return srm.srm_by_segment(_facts(spark, data_dir), table(spark, data_dir, "experiments"))
