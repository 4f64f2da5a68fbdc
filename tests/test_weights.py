import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest

from claimsieve import run_hybrid
from claimsieve.detectors.hits import MODELS
from claimsieve.detectors.settings import read_settings, get_standard_settings
from claimsieve.operators.concordance import concordance
from claimsieve.scoring.weights import (
    ALLOWED_WEIGHTS,
    tune_detector_weights,
    tune_weights,
)
from claimsieve.sources.tables import read_tables, get_table_path
from tests.support import assert_rows, day, frame, make_hits_df, collect_rows, table

INITIAL_WEIGHTS = {"a": 1, "b": 0.5, "c": 2, "unused": 1}


def make_investigations_df(spark, outcomes):
    rows = [
        (case_id, provider_id, day("2017-01-01"), None, outcome)
        for case_id, (provider_id, outcome) in enumerate(outcomes)
    ]
    return table(spark, "investigations", rows)


def compute_pairwise_auc(scores, outcomes):
    fraud_ids = {provider_id for provider_id, outcome in outcomes if outcome == "fraud"}
    cleared_ids = {
        provider_id for provider_id, outcome in outcomes if outcome == "cleared"
    } - fraud_ids
    score_pairs = [
        [round(scores.get(provider_id, 0), 8) for provider_id in pair]
        for pair in product(fraud_ids, cleared_ids)
    ]
    return Fraction(
        sum((a > b) + (a >= b) for a, b in score_pairs), 2 * len(score_pairs)
    )


def totals(hits, weights):
    hits_by_provider = defaultdict(list)
    components_by_provider = {}
    for provider_id, model, score, monetary, weight in hits:
        hits_by_provider[provider_id].append(
            (score, monetary, weights.get(model, weight))
        )
    for provider_id, rows in hits_by_provider.items():
        valid_hits = [
            (score, weight)
            for score, _, weight in rows
            if score not in (None, math.inf)
        ]
        severity = sum(s * w for s, w in valid_hits) / (
            sum(w for _, w in valid_hits) or math.inf
        )
        components_by_provider[provider_id] = (
            severity,
            sum(monetary for _, monetary, _ in rows),
            len(rows),
        )
    max_values = [
        max(column) or math.inf for column in zip(*components_by_provider.values())
    ]
    return {
        provider_id: sum(
            points * value / max_value
            for points, value, max_value in zip((40, 40, 20), components, max_values)
        )
        for provider_id, components in components_by_provider.items()
    }


def test_concordance_matches_brute_force_pair_count(spark, either_size):
    rng = random.Random(0)
    rows = [(i % 2, float(rng.randrange(40)), rng.random() < 0.3) for i in range(300)]
    expected = [(2, 0, 0)]
    for group in (0, 1):
        positives, negatives = (
            [s for g, s, y in rows if (g, y) == (group, label)]
            for label in (True, False)
        )
        points = sum((a > b) + (a >= b) for a, b in product(positives, negatives))
        expected.append((group, len(positives) * len(negatives), points))
    rows += [(0, None, True), (1, 5.0, None), (2, 1.0, True)]
    scored_df = frame(spark, rows, "trial int, score double, guilty boolean")
    assert_rows(concordance(scored_df, "score", "guilty", ["trial"]), expected)


def test_tuned_weights_are_a_local_optimum(spark):
    rng, hits = random.Random(1), []
    for provider_id, model in product(range(90), ["a", "b", "c", "c", "not tuned"]):
        fraud_signal = 3.0 * (model == "b" and provider_id % 3 == 0)
        score = rng.choice([None, math.inf, *(fraud_signal + n for n in range(4))])
        hits += [(provider_id, model, score, rng.choice([0.0, 50.0]), 1.5)] * (
            rng.random() < 0.6
        )
    outcomes = [
        (provider_id, "cleared" if provider_id % 3 else "fraud")
        for provider_id in range(10, 110)
    ]
    outcomes += [
        (12, "cleared"),
        (13, "fraud"),
        (1, "Fraud"),
        (2, None),
        (3, "inconclusive"),
    ]

    def compute_auc(weights):
        return compute_pairwise_auc(totals(hits, weights), outcomes)

    result = tune_weights(
        make_hits_df(spark, hits),
        make_investigations_df(spark, outcomes),
        INITIAL_WEIGHTS,
    )
    assert (
        result.quality
        == compute_auc(result.weights)
        > result.start_quality
        == compute_auc(INITIAL_WEIGHTS)
    )
    candidates = (
        {**result.weights, model: weight}
        for model, weight in product(INITIAL_WEIGHTS, ALLOWED_WEIGHTS)
    )
    assert max(map(compute_auc, candidates)) == result.quality
    assert result.weights["unused"] == 1


@pytest.mark.parametrize("other, quality", [("fraud", None), ("cleared", 0.5)])
def test_weights_are_unchanged_without_labeled_pairs_or_hits(spark, other, quality):
    result = tune_weights(
        make_hits_df(spark, []),
        make_investigations_df(spark, [(1, "fraud"), (2, other)]),
        INITIAL_WEIGHTS,
    )
    assert (result.weights, result.quality, result.start_quality) == (
        INITIAL_WEIGHTS,
        quality,
        quality,
    )


def test_run_hybrid_reproduces_tuned_auc_with_saved_settings(spark, data_dir, tmp_path):
    claims_df, investigations_df = read_tables(
        spark, data_dir, "claims", "investigations"
    )
    initial_settings = get_standard_settings(
        "combination", "periodic_often", "seasonality"
    )
    report_df = tune_detector_weights(
        claims_df, investigations_df, str(tmp_path), initial_settings
    )
    saved_settings = read_settings(spark, f"{tmp_path}/settings")
    weights = [
        (MODELS[name], options["weight"]) for name, options in saved_settings.items()
    ]
    assert_rows(report_df, weights, ["model", "tuned_weight"])

    ranking_df = run_hybrid(
        spark, get_table_path(data_dir, "claims"), saved_settings, f"{tmp_path}/run"
    )
    scores = dict(collect_rows(ranking_df, "provider_id", "total_score"))
    actual_auc = float(
        compute_pairwise_auc(
            scores, collect_rows(investigations_df, "provider_id", "outcome")
        )
    )
    assert (
        actual_auc
        == report_df.first().tuned_quality
        > report_df.first().standard_quality
    )
