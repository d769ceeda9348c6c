"""Plan checks: no row-at-a-time Python, file bytes never shuffled, filters and pruning at the scan."""

from __future__ import annotations

import re

import pytest

from labelforge.plans import dataset, evaluation, models, runs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_test_split_filter_reaches_the_scan(spark):
    plan = _plan(evaluation.confusion_matrix(spark, data_dir("sf0.01")))
    assert "EqualTo(split,test)" in plan


def test_listing_views_read_paths_only(spark):
    plan = _plan(dataset.path_labels(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<path:string>" in plan


@pytest.mark.parametrize("job", [dataset.file_inventory, dataset.duplicate_groups, dataset.dedup_summary, dataset.audit_summary])
def test_reports_start_from_stored_digests(spark, job):
    assert not re.search(r"ReadSchema: struct<[^>]*content", _plan(job(spark, data_dir("sf0.001")))), "file bytes are read again"


def test_written_audit_summary_carries_the_distributions(spark, tmp_path):
    counts = dataset.audit_summary(spark, data_dir("sf0.001"), str(tmp_path / "audit")).first()
    written = spark.read.json(str(tmp_path / "audit" / "summary")).first()
    by_split = written["split_distribution"].asDict()
    assert set(by_split) == {"train", "val", "test"} and ".png" in written["extensions_used"]
    assert sum(written["class_distribution"].asDict().values()) <= counts["total_image_files"] == written["total_image_files"]


def test_vocabularies_of_scored_runs_are_not_taken_from_the_samples(spark):
    runs = spark.createDataFrame([(1, ["A", "B"]), (2, ["C"])], "run_id long, class_names array<string>")
    scored = spark.createDataFrame([(1, ["A", "B"])] * 5, "run_id long, class_names array<string>")
    keys = models.scored_runs(scored, runs)
    assert [tuple(r) for r in keys.collect()] == [(1, ["A", "B"], 2)]
    assert "SortAggregate" not in keys._jdf.queryExecution().executedPlan().toString()
