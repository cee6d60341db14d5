"""Physical plan checks for the core transform and the summaries."""


from textpulse.plans import analytics
from textpulse.plans.context import Tables
from textpulse.sources.tables import read_table
from textpulse.streaming.pipeline import score_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_transform_is_one_python_step_without_shuffle(spark, sf001):
    t = Tables(spark, sf001)
    raw = read_table(spark, sf001, "post_messages")
    plan = _plan(score_messages(raw, t.scorer))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_platform_summary_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.sentiment_by_platform(spark, sf001))
    assert "partial_count" in plan and plan.count("ArrowEvalPython") == 1


def test_daily_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.most_polar_posts(spark, sf001))
    assert "WindowGroupLimit" in plan
