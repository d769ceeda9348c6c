"""Evaluation jobs against their DuckDB statements, on the generated tables and the odd copy."""

from __future__ import annotations

import pytest

from labelforge.plans import evaluation
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.sensitivity_specificity, evaluation.SENSITIVITY_SPECIFICITY_SQL),
    (evaluation.per_class_report, evaluation.PER_CLASS_REPORT_SQL),
    (evaluation.global_metrics, evaluation.GLOBAL_METRICS_SQL),
    (evaluation.auc_macro_ovr, evaluation.AUC_MACRO_OVR_SQL),
    (evaluation.cross_entropy, evaluation.CROSS_ENTROPY_SQL),
    (evaluation.top_k_predictions, evaluation.TOP_K_PREDICTIONS_SQL),
    (evaluation.error_analysis, evaluation.ERROR_ANALYSIS_SQL),
    (evaluation.prediction_table, evaluation.PREDICTION_TABLE_SQL),
    (evaluation.most_confused_pairs, evaluation.MOST_CONFUSED_PAIRS_SQL),
    (evaluation.running_metrics, evaluation.RUNNING_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, digits=9)


MORE = [
    (evaluation.confusion_normalized, evaluation.CONFUSION_NORMALIZED_SQL),
    (evaluation.metric_table, evaluation.METRIC_TABLE_SQL),
    (evaluation.softmax_predict, evaluation.SOFTMAX_PREDICT_SQL),
    (evaluation.prediction_log_clean, evaluation.PREDICTION_LOG_CLEAN_SQL),
    (evaluation.leakage_impact, evaluation.LEAKAGE_IMPACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_oracle(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, digits=9)
