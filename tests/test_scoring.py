from claimsieve import risk_ranking, top_suspects, total_score
from claimsieve.scoring.tuning import (
    hit_summary,
    model_overlap,
    model_precision,
    ranking_sensitivity,
)
from tests.support import assert_rows, day, make_hits_df, table

NAN, INF = float("nan"), float("inf")

HITS = [
    (1, "a", 2.0, 100.0, 1.0),
    (1, "b", 1.0, 0.0, 2.0),
    (2, "a", 1.0, 400.0, 0.5),
    (3, "c", 5.0, 50.0, 0.0),
]


def test_total_score_combines_severity_monetary_and_flag_count(spark):
    expected = [(1, 4 / 3, 100, 2, 70), (2, 1, 400, 1, 80), (3, None, 50, 1, 15)]
    assert_rows(total_score(make_hits_df(spark, HITS)), expected)


def test_total_score_accepts_custom_blend_weights(spark):
    totals_df = total_score(make_hits_df(spark, HITS), blend=(0, 100, 0))
    assert_rows(
        totals_df, [(1, 25), (2, 100), (3, 12.5)], ["provider_id", "total_score"]
    )


def test_null_non_finite_and_zero_max_values_do_not_contribute(spark):
    hits = [(1, "a", INF, NAN, 5.0), (1, "a", 2.0, None, 1.0), (2, "a", 9.0, -INF, NAN)]
    assert_rows(
        total_score(make_hits_df(spark, hits)), [(1, 2, 0, 2, 60), (2, None, 0, 1, 10)]
    )
    assert_rows(hit_summary(make_hits_df(spark, hits)), [("a", 3, 2, 2, 9, 5.5, 0)])


def test_ranking_breaks_floating_point_ties_by_provider_id(spark, either_size):
    totals_df = total_score(
        make_hits_df(
            spark,
            [
                (9, "a", 0.1 + 0.2, 0.0, 1.0),
                (4, "a", 0.3, 0.0, 1.0),
                (7, "a", 1.0, 0.0, 1.0),
            ],
        )
    )
    rank_columns = ["provider_id", "risk_rank"]
    assert_rows(risk_ranking(totals_df), [(7, 1), (4, 2), (9, 3)], rank_columns)
    assert_rows(top_suspects(totals_df, 2), [(7, 1), (4, 2)], rank_columns)
    assert_rows(top_suspects(totals_df, None), [(7, 1), (4, 2), (9, 3)], rank_columns)


def test_model_overlap_includes_disjoint_models(spark):
    expected = [
        ("a", "b", 2, 1, 1, 0.5),
        ("a", "c", 2, 1, 0, 0),
        ("b", "c", 1, 1, 0, 0),
    ]
    assert_rows(model_overlap(make_hits_df(spark, HITS * 2)), expected)


def test_any_fraud_outcome_labels_provider_as_fraudulent(spark):
    outcomes = [
        (1, "cleared"),
        (1, "fraud"),
        (2, "cleared"),
        (3, "Fraud"),
        (3, None),
        (8, "fraud"),
    ]
    cases = [
        (case_id, provider_id, day("2017-02-01"), None, outcome)
        for case_id, (provider_id, outcome) in enumerate(outcomes)
    ]
    precision_df = model_precision(
        make_hits_df(spark, HITS), table(spark, "investigations", cases)
    )
    assert_rows(
        precision_df,
        [("a", 2, 1, 1, 0.5, 0.5), ("b", 1, 1, 0, 1, 0.5), ("c", 1, 0, 0, None, 0)],
    )


def test_sensitivity_keeps_precision_when_omitting_model_with_huge_score(spark):
    hits_df = make_hits_df(
        spark,
        [
            (1, "huge", 1e30, 0.0, 1.0),
            (1, "small", 1.0, 0.0, 1.0),
            (2, "small", 2.0, 0.0, 1.0),
        ],
    )
    assert_rows(
        ranking_sensitivity(hits_df),
        [("huge", 1, 40, 2, 1), ("huge", 2, 60, 1, 2), ("small", 1, 60, 1, 1)],
    )


def test_sensitivity_is_empty_for_single_model(spark):
    assert_rows(ranking_sensitivity(make_hits_df(spark, HITS[:1])), [])
