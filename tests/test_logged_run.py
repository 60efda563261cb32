"""Jobs over a logged scoring run agree with their reference SQL."""

from __future__ import annotations

import pytest

from foldwise.plans import logged_run, logged_run_sql
from tests.conftest import assert_same_rows

JOBS = [
    "fold_metrics",
    "confusion_matrix",
    "class_report",
    "tuning_selection",
    "cv_summary",
    "selection_bias",
    "icn_raw",
    "icn_normalized",
    "best_params_mode",
    "param_stability",
    "fold_spread",
    "best_model_per_target",
    "model_ranking",
    "metric_matrix",
    "metric_profile",
    "model_pair_delta",
    "best_per_variant",
    "target_difficulty",
    "top_confusions",
    "results_table",
    "zero_recall_classes",
    "low_support_classes",
    "candidate_grid",
    "fold_balance_audit",
    "feature_importance",
    "group_importance",
    "significance_report",
    "significant_pair_share",
    "pvalue_matrix",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    df = getattr(logged_run, name)(spark, mid_dir)
    sql = getattr(logged_run_sql, f"{name.upper()}_SQL")
    assert_same_rows(df, mid_dir, sql, tol=1e-7 if "significance" in name or "pvalue" in name else 1e-9)


@pytest.mark.parametrize("name", ["fold_metrics", "class_report", "significance_report", "fold_balance_audit"])
def test_job_matches_sql_on_odd_rows(spark, name):
    from tests.conftest import data_dir
    import os

    odd = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row copy of the tables")
    df = getattr(logged_run, name)(spark, odd)
    sql = getattr(logged_run_sql, f"{name.upper()}_SQL")
    assert_same_rows(df, odd, sql, tol=1e-7)
