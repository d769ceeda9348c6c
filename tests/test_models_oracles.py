"""Head and scoring jobs against their DuckDB statements."""

from __future__ import annotations

import os
import tempfile

import pytest

from labelforge.plans import models
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (models.checkpoint_upsert, models.CHECKPOINT_UPSERT_SQL),
    (models.batch_predict, models.BATCH_PREDICT_SQL),
    (models.features_ingest, models.FEATURES_INGEST_SQL),
    (models.class_distribution, models.CLASS_DISTRIBUTION_SQL),
    (models.evaluate_checkpoint, models.EVALUATE_CHECKPOINT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_class_weights_matches_oracle(spark):
    d = data_dir("sf0.01")
    assert_same(models.class_weights(spark, d), duck(d), models.CLASS_WEIGHTS_SQL)


def test_checkpoint_upsert_merges_into_the_stored_table(spark):
    d = data_dir("sf0.01")
    folder = os.path.join(tempfile.mkdtemp(prefix="models-"), "table")
    first = sorted(models.checkpoint_upsert(spark, d, folder).collect())
    again = sorted(models.checkpoint_upsert(spark, d, folder).collect())
    assert first == again
