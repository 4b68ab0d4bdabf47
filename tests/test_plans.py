"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from starloom.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.dedup_preferences(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staging_reads_only_needed_columns_and_pushes_filters(spark, small_dir):
    df = jobs.stage_applicants(spark, small_dir).select("applicant_id", "email")
    formatted = df._jdf.queryExecution().simpleString()
    assert "PushedFilters: [IsNotNull(applicant_id)]" in formatted
    assert "ReadSchema: struct<applicant_id:string,email:string>" in formatted


def test_counts_are_partially_aggregated(spark, small_dir):
    plan = plan_of(jobs.raw_course_repeats(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
