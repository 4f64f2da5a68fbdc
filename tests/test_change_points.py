import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest

from claimsieve.features.timeline import revenue_change_points
from claimsieve.operators.change_points import fit_line_and_step
from tests.support import (
    assert_rows,
    make_claims_df,
    frame,
    claim_line,
    get_physical_plan,
)


def mean(values):
    return sum(values) / len(values)


def sum_squared_errors(values):
    return sum((value - mean(values)) ** 2 for value in values)


def compute_exact_fits(series):
    periods = range(min(series), max(series) + 1)
    values = [Fraction(series.get(period, 0)) for period in periods]
    centered = [period - Fraction(sum(periods), len(periods)) for period in periods]
    slope = sum(x * y for x, y in zip(centered, values)) / sum(x * x for x in centered)
    line_sse = sum_squared_errors([y - slope * x for x, y in zip(centered, values)])
    step_sse, split_index = min(
        (sum_squared_errors(values[:k]) + sum_squared_errors(values[k:]), k)
        for k in range(1, len(values))
    )
    line_r2, step_r2 = (
        (
            float(1 - sse / sum_squared_errors(values))
            if sum_squared_errors(values)
            else None
        )
        for sse in (line_sse, step_sse)
    )
    segment_means = float(mean(values[:split_index])), float(mean(values[split_index:]))
    return (
        len(values),
        float(slope),
        line_r2,
        periods[split_index],
        *segment_means,
        step_r2,
    )


def test_fits_match_exact_arithmetic_with_ties_gaps_and_large_amounts(spark):
    rng, all_series = random.Random(0), []
    for scale in [1, 37, 10**15 + 1, 10**21, 10**28 // 3 - 1] * 150:
        # Symmetric series have tied split points, so a one-cent perturbation can break the tie.
        half = [rng.randint(-3, 3) * scale for _ in range(rng.randint(1, 6))]
        cents = half + half[::-1][rng.randint(0, len(half) > 1) :]
        cents[rng.randrange(len(cents))] += rng.choice([0, 1, -1])
        start_period, endpoints = rng.randint(1, 13 - len(cents)), (0, len(cents) - 1)
        sparse_points = [
            (i, amount) for i, amount in enumerate(cents) if amount or i in endpoints
        ]
        all_series.append(
            {start_period + i: Decimal(f"{amount}e-2") for i, amount in sparse_points}
        )
    rows = [
        (series_id, *point)
        for series_id, series in enumerate(all_series)
        for point in series.items()
    ]
    points_df = frame(spark, rows, "id int, at int, y decimal(28,2)")
    result_df = fit_line_and_step(points_df, ["id"], "at", "y")
    expected = [
        (series_id, *compute_exact_fits(series))
        for series_id, series in enumerate(all_series)
    ]
    assert_rows(result_df, expected, tolerance=1e-12)


def test_fits_step_trend_and_constant_revenue_without_python_udfs(spark):
    monthly_revenue = {1: [10, 10, 10, 40, 40], 2: [10, 20, 30], 3: [7, 7], 4: [9]}
    lines = [
        claim_line(provider_id, paid=paid, treated=f"{2015 + month % 2}-{month:02}-01")
        for provider_id, amounts in monthly_revenue.items()
        for month, paid in enumerate(amounts, 3)
    ]
    lines += [claim_line(1, paid=5), claim_line(1, paid=-5), claim_line(None)]
    lines += [claim_line(4, paid=None, treated="2016-09-01")]
    result_df = revenue_change_points(make_claims_df(spark, lines))
    expected = [
        (1, 5, 9.0, 0.75, 6, 10.0, 40.0, 1.0),
        (2, 3, 10.0, 1.0, 4, 10.0, 25.0, 0.75),
    ]
    assert_rows(result_df, [*expected, (3, 2, 0.0, None, 4, 7.0, 7.0, None)])
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_raises_when_series_is_too_long_for_exact_sums(spark):
    points_df = spark.sql("SELECT 1 AS id, explode(array(1, 13)) AS at, 1.00 AS amount")
    with pytest.raises(Exception, match="too long"):
        fit_line_and_step(points_df, ["id"], "at", "amount").collect()
