"""Forecast each provider's Q4 revenue to detect implausible growth before it is fully paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.rollups import complete
from claimsieve.functions.dates import CLAIMS_YEAR, in_year
from claimsieve.operators.staging import materialize
from claimsieve.schemas import TOTAL_TYPE

_TRAINING_QUARTERS = (1, 2, 3)


def forecast_revenue(claims: DataFrame, year: int = CLAIMS_YEAR) -> DataFrame:
    """Return actual and forecast Q4 revenue for each provider that was active before Q4.

    The forecast is a weighted average of the provider's mean quarterly revenue and its latest
    quarter, both adjusted for population seasonality. The weight is fitted across providers by
    predicting Q3 from Q1 and Q2. Treatments after September do not affect the forecast.
    """
    quarters = materialize(
        complete(claims, "provider_id", "paid_amt")
        .where(in_year(year))
        .groupBy("provider_id", F.quarter("treatment_date").alias("quarter"))
        .agg(F.expr("sum(paid_amt) AS paid"))
        .groupBy("provider_id")
        .agg(
            F.expr("min(quarter) AS first_quarter"),
            *(
                F.expr(
                    f"CAST(sum(if(quarter = {qtr}, paid, 0)) AS {TOTAL_TYPE}) AS paid{qtr}"
                )
                for qtr in (*_TRAINING_QUARTERS, 4)
            ),
        )
        .where("first_quarter < 4")
    )
    levels = _deseasonalize(quarters)
    weight = _fit_latest_quarter_weight(levels)
    forecast = f"greatest((1 - {weight!r}D) * (level1 + level2 + level3) / 3 + {weight!r}D * level3, 0)"
    return levels.selectExpr(
        "provider_id",
        f"CAST(paid1 + paid2 + paid3 AS {TOTAL_TYPE}) AS past_paid",
        "paid4 AS actual_paid",
        f"{forecast} AS forecast_paid",
        f"paid4 - {forecast} AS excess_paid",
    )


def _deseasonalize(quarters: DataFrame) -> DataFrame:
    """Add a ``level`` column with the seasonally adjusted revenue of each training quarter."""
    sum_exprs = (f"double(coalesce(sum(paid{qtr}), 0))" for qtr in _TRAINING_QUARTERS)
    totals = quarters.selectExpr(*sum_exprs).first()
    average = sum(totals) / len(totals)
    factors = [average / paid if min(totals) > 0 else 1.0 for paid in totals]
    return quarters.selectExpr(
        "*",
        *(
            f"paid{qtr} * {factor!r}D AS level{qtr}"
            for qtr, factor in zip(_TRAINING_QUARTERS, factors)
        ),
    )


def _fit_latest_quarter_weight(levels: DataFrame) -> float:
    """Fit by least squares, weighted by inverse size because revenue variance grows with volume."""
    deltas = levels.selectExpr(
        "(level2 - level1) / 2 AS latest",
        "level3 - (level1 + level2) / 2 AS next",
        "1 / (1 + abs(level1) + abs(level2)) AS w",
    )
    weight_df = deltas.selectExpr(
        "try_divide(sum(w * latest * next), sum(w * latest * latest))"
    )
    return min(max(weight_df.first()[0] or 0.0, 0.0), 1.0)
