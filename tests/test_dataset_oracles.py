"""Dataset jobs against their DuckDB statements, on the generated tables and the odd copy."""

from __future__ import annotations

import pytest

from labelforge.plans import dataset
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (dataset.path_labels, dataset.PATH_LABELS_SQL),
    (dataset.extension_counts, dataset.EXTENSION_COUNTS_SQL),
    (dataset.scan_files, dataset.SCAN_FILES_SQL),
    (dataset.duplicate_groups, dataset.DUPLICATE_GROUPS_SQL),
    (dataset.deduplicate, dataset.DEDUPLICATE_SQL),
    (dataset.dedup_summary, dataset.DEDUP_SUMMARY_SQL),
    (dataset.label_conflicts, dataset.LABEL_CONFLICTS_SQL),
    (dataset.leakage_by_split_pair, dataset.LEAKAGE_BY_SPLIT_PAIR_SQL),
    (dataset.audit_distributions, dataset.AUDIT_DISTRIBUTIONS_SQL),
    (dataset.split_summary, dataset.SPLIT_SUMMARY_SQL),
    (dataset.class_catalog, dataset.CLASS_CATALOG_SQL),
    (dataset.stratify_check, dataset.STRATIFY_CHECK_SQL),
    (dataset.layout_violations, dataset.LAYOUT_VIOLATIONS_SQL),
    (dataset.class_mismatches, dataset.CLASS_MISMATCHES_SQL),
    (dataset.split_catalog, dataset.SPLIT_CATALOG_SQL),
    (dataset.dataset_overview, dataset.DATASET_OVERVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_split_quotas_match_oracle(spark):
    # the statement states the stratified case; on the largest tables every class has enough
    # files for both cuts to be stratified (on smaller ones a cut falls back and only its
    # totals are fixed)
    d = data_dir("sf0.1")
    assert_same(dataset.split_quotas(spark, d), duck(d), dataset.SPLIT_QUOTAS_SQL)
