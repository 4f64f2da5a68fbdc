"""Test the ML models for accuracy on held-out data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve import read_published
from claimsieve.features.mix import revenue_mix
from claimsieve.learning.forecast import forecast_revenue
from claimsieve.learning.fraud import train_fraud_classifier, score_providers
from claimsieve.learning.segments import build_peer_segments
from claimsieve.learning.specialisms import agreement, predict_specialisms
from claimsieve.scoring.tuning import fraud_labels
from claimsieve.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows,
    make_claims_df,
    day,
    claim_line,
    collect_rows,
    table,
)


@pytest.fixture
def claims(spark, data_dir):
    return read_table(spark, data_dir, "claims")


def area_under_roc(scored, score_col):
    labeled = scored.where("known_fraud IS NOT NULL").toPandas()
    score_diffs = np.subtract.outer(
        *(
            labeled[score_col][labeled.known_fraud == label].values
            for label in (True, False)
        )
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_segments_are_compact_and_report_distance_to_centroid(spark, claims, tmp_path):
    assignments = (
        build_peer_segments(claims, str(tmp_path))
        .toPandas()
        .set_index("provider_id")
        .sort_index()
    )
    shares = revenue_mix(claims).toPandas()
    mix = shares.pivot(
        index="provider_id", columns="procedure_code", values="share"
    ).fillna(0)
    centroids = mix.groupby(assignments.segment_id).mean()
    distances = np.linalg.norm(mix.values[:, None] - centroids.values, axis=2)

    assert assignments.segment_id.unique().tolist() == [0, 1, 2]
    assert np.allclose(
        assignments.distance,
        distances[range(len(mix)), assignments.segment_id],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments.segment_id).mean() >= 0.99
    assert (assignments.distance**2).sum() < 0.35 * (
        (mix - mix.mean()) ** 2
    ).values.sum()
    for segment, code, share in collect_rows(
        read_published(spark, f"{tmp_path}/segment_means")
    ):
        assert share == pytest.approx(centroids.loc[segment, code])


@pytest.mark.parametrize(
    "codes, segments",
    [
        ("A", [0]),
        ("BBA", [0, 0, 1]),
        ("C" * 40 + "AB", [0] * 40 + [1, 2]),
        (["f2", "i2", "A1"], [0, 1, 2]),
    ],
)
def test_up_to_three_distinct_revenue_mixes_get_separate_segments(
    spark, tmp_path, codes, segments
):
    claims = make_claims_df(
        spark, [claim_line(provider, code=code) for provider, code in enumerate(codes)]
    )
    assert_rows(
        build_peer_segments(claims, str(tmp_path)),
        [(*pair, 0) for pair in enumerate(segments)],
    )


def test_most_predicted_specialisms_match_declared(claims):
    per_specialism = collect_rows(
        agreement(predict_specialisms(claims)), "agreement", "n_providers"
    )
    agreement_rates, provider_counts = zip(*per_specialism)
    assert np.average(agreement_rates, weights=provider_counts) > 0.92


@pytest.mark.parametrize(
    "providers, predicted",
    [
        ([("A1", 1), ("A1", 1), ("A1", 7), ("B1", 2), ("B1", None)], [1, 1, 1, 1, 2]),
        ([("A1", 1), ("B1", None)], [None, 1]),
        ([("A1", 1), ("B1", 1)], [1, 1]),
    ],
    ids=["own declaration unseen", "nothing to learn from", "no code in common"],
)
def test_specialism_prediction_is_leave_one_out(spark, providers, predicted):
    lines = [
        claim_line(provider, code=code, specialism=declared)
        for provider, (code, declared) in enumerate(providers)
    ]
    assert_rows(
        predict_specialisms(make_claims_df(spark, lines)),
        enumerate(predicted),
        ["provider_id", "predicted"],
    )


@pytest.mark.parametrize(
    "billed, predicted",
    [
        ({"Z9": 10}, 1),
        ({"B1": 10}, 2),
        ({"Z9": 1000, "B1": 1}, 1),
        ({"Z9": 20, "A1": -10}, 2),
    ],
    ids=[
        "no code shared",
        "one class",
        "one class, faintly",
        "opposed to the largest class",
    ],
)
def test_own_declared_specialism_does_not_leak_into_prediction(
    spark, billed, predicted
):
    classes = [("A1", 1)] * 5 + [("B1", 2)] * 2 + [("C1", 3)] * 2
    other_lines = [
        claim_line(provider, code=code, specialism=label)
        for provider, (code, label) in enumerate(classes)
    ]
    for declared in (1, 2, 3, 4, None):
        own_lines = [
            claim_line(99, code=code, paid=paid, specialism=declared)
            for code, paid in billed.items()
        ]
        predictions = predict_specialisms(
            make_claims_df(spark, other_lines + own_lines)
        ).where("provider_id = 99")
        assert collect_rows(predictions, "declared", "predicted") == [
            (declared, predicted)
        ]


def test_classifier_detects_fraud_in_held_out_providers(spark, data_root, tmp_path):
    claims, investigations = read_tables(
        spark, str(data_root / "sf0.1"), "claims", "investigations"
    )
    auc = area_under_roc(
        train_fraud_classifier(claims, investigations, str(tmp_path)),
        "fraud_probability",
    )
    assert auc > 0.85
    assert read_published(
        spark, f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)
    [(provider, probability)] = collect_rows(
        score_providers(make_claims_df(spark, [claim_line(77)]), str(tmp_path))
    )
    assert provider == 77 and 0 <= probability <= 1

    train_fraud_classifier(
        make_claims_df(spark, [claim_line(77)]), investigations, str(tmp_path)
    )
    assert collect_rows(read_published(spark, f"{tmp_path}/quality")) == [
        (0, 0, None, None)
    ]
    with pytest.raises(FileNotFoundError):
        score_providers(claims, str(tmp_path))


def test_own_label_does_not_leak_into_fraud_probability(
    spark, claims, data_dir, tmp_path
):
    investigations = read_table(spark, data_dir, "investigations")
    cleared_provider = fraud_labels(investigations).where("NOT known_fraud").first()
    provider_filter = f"provider_id = {cleared_provider.provider_id}"
    relabeled = investigations.withColumn(
        "outcome", F.expr(f"if({provider_filter}, 'fraud', outcome)")
    )
    before, after = (
        train_fraud_classifier(claims, cases, str(tmp_path))
        .where(provider_filter)
        .first()
        for cases in (investigations, relabeled)
    )
    assert (before.known_fraud, after.known_fraud) == (False, True)
    assert before.fraud_probability == pytest.approx(after.fraud_probability, abs=1e-12)


def test_too_few_labels_yield_constant_probability(spark, tmp_path):
    cases = table(spark, "investigations", [(1, 1, day("2017-01-01"), None, "fraud")])
    scored = train_fraud_classifier(
        make_claims_df(spark, [claim_line(1), claim_line(2, paid=None)]),
        cases,
        str(tmp_path),
    )
    assert_rows(scored, [(1, True, 0.5), (2, None, 0.5)])


def test_forecast_is_competitive_with_quarterly_mean_baseline(claims):
    errors = forecast_revenue(claims).selectExpr(
        "sum(abs(excess_paid))", "double(sum(abs(actual_paid - past_paid / 3)))"
    )
    model_error, baseline_error = errors.first()
    assert model_error <= 1.02 * baseline_error


def test_last_quarter_does_not_leak_into_forecast(claims):
    columns = ["provider_id", "forecast_paid"]
    forecast_without_q4 = forecast_revenue(
        claims.where("treatment_date < '2016-10-01'")
    )
    assert_rows(
        forecast_revenue(claims),
        collect_rows(forecast_without_q4, *columns),
        columns,
        tolerance=1e-9,
    )


def test_forecast_learns_level_shifts_and_is_non_negative(spark):
    quarterly_paid = {1: [100, 300, 300], 2: [300, 100, 100], 3: [-5, -5, -5]}
    lines = [
        claim_line(provider, paid=paid, treated=f"2016-0{3 * quarter}-01")
        for provider in quarterly_paid
        for quarter, paid in enumerate(quarterly_paid[provider], 1)
    ]
    assert_rows(
        forecast_revenue(make_claims_df(spark, lines)),
        [(1, 300), (2, 100), (3, 0)],
        ["provider_id", "forecast_paid"],
    )
