"""Test the explanation and tuning jobs against hand-computed expected results."""

import math

import pytest

from claimsieve.operators.separation import adjusted_rand_index, silhouettes
from claimsieve.reports.drivers import cost_drivers
from claimsieve.scoring.cutoffs import apply_cutoffs, tune_cutoffs
from claimsieve.scoring.totals import score_breakdown
from claimsieve.sources.store import read_published
from tests.support import (
    assert_rows,
    make_claims_df,
    day,
    frame,
    make_hits_df,
    claim_line,
    table,
)


def test_score_breakdown_attributes_points_to_each_model(spark):
    hits = [
        (1, "a", 3.0, 100.0, 1.0),
        (1, "b", 1.0, None, 3.0),
        (1, "b", math.inf, 0.0, 9.0),
    ]
    hits += [
        (2, "b", 3.0, 25.0, 1.0),
        (2, "B", 3.0, 25.0, 1.0),
        (3, "a", None, None, None),
    ]
    flag_points = 20 / 3
    expected = [
        (1, "a", 1, 10.0, 40.0, flag_points, 1),
        (1, "b", 2, 10.0, 0.0, 2 * flag_points, 2),
    ]
    expected += [
        (2, "B", 1, 20.0, 10.0, flag_points, 1),
        (2, "b", 1, 20.0, 10.0, flag_points, 2),
    ]
    expected += [(3, "a", 1, 0.0, 0.0, flag_points, 1)]
    expected_with_totals = [(*row[:6], sum(row[3:6]), row[6]) for row in expected]
    assert_rows(score_breakdown(make_hits_df(spark, hits)), expected_with_totals)


def test_tune_cutoffs_publishes_highest_optimal_cutoff(spark, tmp_path, either_size):
    scores = [(1, 5.0), (1, 0.5), (2, 4.0), (3, 3.0), (4, 2.0), (5, 6.0), (6, None)]
    hits = [
        *((provider, "a", score, 0.0, 1.0) for provider, score in scores),
        (5, "b", 1.0, 0.0, 1.0),
    ]
    outcomes = [
        (1, "fraud"),
        (1, "cleared"),
        (2, "cleared"),
        (3, "fraud"),
        (4, "cleared"),
    ]
    cases = [
        (case_id, provider, day("2017-01-01"), None, outcome)
        for case_id, (provider, outcome) in enumerate(outcomes)
    ]
    cutoffs = tune_cutoffs(
        make_hits_df(spark, hits), table(spark, "investigations", cases), str(tmp_path)
    )
    assert_rows(cutoffs, [("a", 5.0, 5, 2, 2, 2, 1, 0), ("b", None, 1, 0, 0, 1, 0, 0)])
    expected_curve = [
        ("a", 5.0, 1, 0),
        ("a", 4.0, 1, 1),
        ("a", 3.0, 2, 1),
        ("a", 2.0, 2, 2),
    ]
    assert_rows(read_published(spark, f"{tmp_path}/curve"), expected_curve)
    filtered_hits = apply_cutoffs(
        make_hits_df(spark, hits), read_published(spark, f"{tmp_path}/cutoffs")
    )
    assert_rows(filtered_hits, [hit for hit in hits if hit[0] in (1, 5, 6)])


def test_cost_drivers_distinguishes_volume_mix_and_price(spark):
    lines = [
        claim_line(1),
        *[claim_line(2)] * 3,
        claim_line(3, code=None, paid=40),
        claim_line(4, paid=35),
    ]
    expected = [
        (1, 1, 1, 28.75, 115 / 6, 15.0, 10.0, "none"),
        (1, 2, 1, 28.75, 57.5, 45.0, 30.0, "volume"),
        (1, 3, 1, 28.75, 115 / 6, 40.0, 40.0, "mix"),
        (1, 4, 1, 28.75, 115 / 6, 15.0, 35.0, "price"),
    ]
    assert_rows(
        cost_drivers(make_claims_df(spark, [*lines, claim_line(5, specialism=None)])),
        expected,
    )


@pytest.mark.parametrize(
    "places, expected",
    [
        ({-1: [0, 2], 7: [5]}, [(-1, 2, (21 / 25 + 5 / 9) / 2), (7, 1, 0.0)]),
        ({1: [0.1] * 3, 2: [0.1] * 2}, [(1, 3, 0.0), (2, 2, 0.0)]),
        ({1: [0, 2]}, [(1, 2, None)]),
    ],
)
def test_silhouettes_for_separated_coincident_and_single_clusters(
    spark, places, expected
):
    points = enumerate(
        (cluster, float(x)) for cluster in places for x in places[cluster]
    )
    points_df = frame(
        spark,
        [(point_id, *point) for point_id, point in points],
        "who bigint, kind int, at double",
    )
    assert_rows(silhouettes(points_df, "who", "kind", ["at"]), expected)


@pytest.mark.parametrize(
    "overlaps, expected",
    [([(0, 0, 2), (1, 1, 1), (1, 2, 1)], 4 / 7), ([(0, 5, 3)], 1), ([], 1)],
)
def test_adjusted_rand_index(spark, overlaps, expected):
    contingency_df = frame(spark, overlaps, "a int, b int, count bigint")
    assert adjusted_rand_index(contingency_df, "a", "b") == pytest.approx(expected)
