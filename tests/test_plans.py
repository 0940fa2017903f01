"""Physical-plan checks: work stays in the JVM, filters reach the scan, dedup is pre-limited."""

from sparkab.plans import analysis, quality


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_core_analysis_plans_have_no_python_evaluation(spark, small_dir):
    for job in (analysis.user_facts, analysis.compare_to_control, analysis.segment_lift, analysis.headline,
                quality.dq_report, analysis.sequential_test, analysis.uplift_model):
        text = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__


def test_dedup_limits_each_id_before_the_shuffle(spark, small_dir):
    text = plan_text(analysis.dedup_events(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_counts_read_only_needed_columns(spark, small_dir):
    text = plan_text(quality.raw_event_counts(spark, small_dir))
    schemas = [line.partition(": ")[2] for line in text.splitlines() if line.startswith("ReadSchema")]
    assert set(schemas) == {"struct<event_name:string,experiment_id:string,event_date:string>"}
