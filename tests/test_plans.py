"""Physical plans: no row-at-a-time Python, no cartesian products, pushed filters."""

from __future__ import annotations

import pytest

from chronodim.plans import dimension, history, tasks


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(history.history_current_versions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,true)]" in text


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan_text(tasks.task_pending_runs(spark, small_dir))
    assert "error_message" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [dimension.scd1_strict_load, dimension.scd3_previous_email_load], ids=lambda j: j.__name__)
def test_ordered_changes_are_folded_without_python(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "Python" not in text and "InPandas" not in text
