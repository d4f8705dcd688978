"""Physical plans: no Python in the hot path, filters at the scan, few shuffles."""

from __future__ import annotations

import contextlib
import io

from chorus.plans import dashboard, statuses, trends


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_panel_filters_reach_the_scan(spark, sf001):
    text = plan_text(dashboard.trend_sentiment_panel(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(measurement,sentiment)" in pushed[0]
    assert "GreaterThanOrEqual(time," in pushed[0] and "LessThanOrEqual(day," in pushed[0]
    assert "In(tag," in pushed[0]


def test_name_check_is_arrow_batched(spark, sf001):
    text = plan_text(trends.validate_keywords(spark, sf001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
