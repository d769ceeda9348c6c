"""Run analytics jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from labelforge.plans import runs
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (runs.training_history, runs.TRAINING_HISTORY_SQL),
    (runs.per_class_f1_by_epoch, runs.PER_CLASS_F1_BY_EPOCH_SQL),
    (runs.early_stopping, runs.EARLY_STOPPING_SQL),
    (runs.training_summary, runs.TRAINING_SUMMARY_SQL),
    (runs.throughput_by_architecture, runs.THROUGHPUT_BY_ARCHITECTURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(runs.compare_experiments, runs.COMPARE_EXPERIMENTS_SQL), (runs.run_leaderboard, runs.RUN_LEADERBOARD_SQL)],
    ids=["compare_experiments", "run_leaderboard"],
)
def test_selection_matches_oracle(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
