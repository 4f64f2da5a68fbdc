from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.operators.histogram import histogram
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.outliers import peer_limits, peer_outliers, with_excess_score
from claimsieve.operators.quantiles import group_percentiles, relative_to_median
from claimsieve.operators.staging import stage
from tests.support import assert_rows, frame, collect_rows

PERCENTS = [0, 25, 50, 90, 95, 100]


def test_ranks_continue_across_partitions_and_include_null_group(spark, either_size):
    rng = np.random.default_rng(1)
    rows = [([None, "a", "a", "b"][i % 4], int(rng.integers(5)), i) for i in range(300)]
    ranked_df = rank_rows(
        frame(spark, rows, "team string, score int, id int"),
        [F.desc("score"), "id"],
        ["team"],
    )
    expected = [
        (
            *row,
            1
            + sum(
                other[0] == row[0] and (-other[1], other[2]) < (-row[1], row[2])
                for other in rows
            ),
        )
        for row in rows
    ]
    assert_rows(ranked_df, expected)


def test_percentiles_match_numpy_with_ties_and_nulls(spark, either_size):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=301).tolist(),
        "hot value": [5.0] * 200 + rng.normal(5, size=37).tolist(),
        "single": [-3.5],
        None: [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    staged_values = stage(
        frame(spark, [*rows, ("only nulls", None)], "name string, x double")
    )
    expected = [
        (name, len(values), *np.percentile(values, PERCENTS).tolist())
        for name, values in groups.items()
    ]
    assert_rows(
        group_percentiles(staged_values, "x", ["name"], PERCENTS),
        expected,
        tolerance=1e-12,
    )


def test_percentiles_of_large_decimals_are_exact(spark, either_size):
    base = Decimal("9999999999999000.00")
    staged_amounts = stage(
        frame(spark, [(base + Decimal(i) / 100,) for i in range(30)], "x decimal(18,2)")
    )
    assert_rows(
        group_percentiles(staged_amounts, "x", [], [25]),
        [(30, base + Decimal("0.0725"))],
    )


def test_relative_to_median_divides_by_median(spark, either_size):
    scored_df = relative_to_median(spark.range(1, 41), "id", "score")
    assert_rows(scored_df, [(i, i / 20.5) for i in range(1, 41)])


def test_computes_upper_limit_for_each_outlier_rule(spark):
    values_df = frame(
        spark, [(1, x) for x in (10.0, 20.0, 30.0, 40.0, 100.0)], "g int, x double"
    )
    expected = [("p90", 76.0, 30.0), ("p95", 88.0, 30.0), ("iqr", 70.0, 30.0)]
    assert_rows(
        peer_limits(values_df, "x", ["g"]),
        expected,
        ["outlier_rule", "upper_limit", "median_value"],
    )


def test_value_equal_to_upper_limit_is_not_an_outlier(spark):
    # In double precision, 0.3 + 1.5 * (0.3 - 0.2) evaluates to just below 0.45.
    values_df = frame(
        spark, [(1, x) for x in (0.1, 0.2, 0.25, 0.3, 0.45)], "g int, x double"
    )
    assert_rows(peer_outliers(values_df, "x", ["g"], ["iqr"]), [])


def test_spread_score_is_null_when_iqr_is_zero(spark):
    values_df = frame(spark, [(1, 5.0)] * 20 + [(1, 9.0), (1, 17.0)], "g int, x double")
    scored_df = with_excess_score(peer_outliers(values_df, "x", ["g"], ["iqr"]), ["g"])
    assert_rows(
        scored_df,
        [(9.0, None, 0.5), (17.0, None, 1.5)],
        ["x", "spread_score", "excess_score"],
    )


def test_rejects_unknown_outlier_rule(spark):
    with pytest.raises(ValueError, match="p99"):
        peer_limits(spark.range(3), "id", [], ["p99"])


def test_histogram_assigns_ratios_on_bin_edges_exactly(spark, either_size):
    rows = [
        (Decimal(cents) / 100, denominator)
        for cents in range(10, 161)
        for denominator in (1, 3, 7)
        if denominator * 10 <= cents
    ]
    ratios = [Fraction(total) / denominator for total, denominator in rows]
    min_ratio = min(ratios)
    span = max(ratios) - min(ratios)
    bins = [min(int(50 * (ratio - min_ratio) / span) + 1, 50) for ratio in ratios]
    histogram_df = histogram(
        frame(spark, rows, "total decimal(28,2), n bigint"), "total", per="n"
    )
    expected = [
        (
            bin_id,
            float(min_ratio + span * (bin_id - 1) / 50),
            float(min_ratio + span * bin_id / 50),
            bins.count(bin_id),
        )
        for bin_id in range(1, 51)
    ]
    assert_rows(histogram_df, expected)


def test_histogram_handles_constant_groups_and_empty_input(spark):
    values_df = frame(
        spark,
        [("flat", 4.0)] * 3 + [(None, 0.0), (None, 1.0), (None, None)],
        "g string, x double",
    )
    expected = [
        ("flat", 1, 4.0, 4.0, 3),
        ("flat", 2, 4.0, 4.0, 0),
        (None, 1, 0.0, 0.5, 1),
        (None, 2, 0.5, 1.0, 1),
    ]
    assert_rows(histogram(values_df, "x", 2, ["g"]), expected)
    assert collect_rows(histogram(values_df.where("x > 9"), "x")) == []
