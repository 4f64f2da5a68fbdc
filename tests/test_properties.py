"""Test invariants that must hold for a standard run on any claims dataset."""

import pytest

from claimsieve import STANDARD_SETTINGS, run_detectors, total_score
from claimsieve.detectors.hits import MODELS
from claimsieve.sources.tables import read_table
from tests.support import assert_rows, configured, collect_rows


@pytest.fixture(scope="module")
def hits(spark, data_dir):
    return run_detectors(read_table(spark, data_dir, "claims"))


def test_hits_do_not_depend_on_order_partitioning_or_batch_size(spark, data_dir, hits):
    repartitioned = read_table(spark, data_dir, "claims").repartition(5, "paid_amt")
    conf_overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, conf_overrides):
        rerun_hits = run_detectors(
            repartitioned, dict(reversed(STANDARD_SETTINGS.items()))
        )
    assert_rows(rerun_hits, collect_rows(hits), tolerance=1e-9)


def test_every_detector_produces_hits_and_scores_are_normalized(hits):
    scores = hits.toPandas().groupby("model").score
    assert set(scores.groups) == set(MODELS.values())
    assert scores.mean()[MODELS["weekends"]] == pytest.approx(1)
    for detector in ("combination", "periodic_often"):
        assert scores.median()[MODELS[detector]] == pytest.approx(1)


def test_total_score_is_between_0_and_100_and_invariant_to_weight_scaling(hits):
    totals = total_score(hits)
    assert totals.where("total_score NOT BETWEEN 0 AND 100").isEmpty()
    assert_rows(
        total_score(hits.withColumn("weight", hits.weight * 2)), collect_rows(totals)
    )
