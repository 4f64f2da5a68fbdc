"""Time series features of provider revenue. Months are numbered 1 to 12 regardless of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.features.rollups import Claims, Rollups
from claimsieve.functions.dates import period_of_month
from claimsieve.functions.numbers import ratio, total
from claimsieve.operators.change_points import fit_line_and_step
from claimsieve.operators.staging import materialize
from claimsieve.schemas import TOTAL_TYPE

_PERIODS_PER_YEAR = 6


def cumulative_revenue(claims: Claims) -> DataFrame:
    """Compute ``revenue``, ``running_revenue`` and ``slope`` per provider and month with claims.

    The slope is the running revenue divided by the month number.
    """
    running_window = Window.partitionBy("provider_id").orderBy("month_no")
    return (
        Rollups.of(claims)
        .by_month()
        .select("provider_id", "month_no", "revenue")
        .withColumn(
            "running_revenue", F.sum("revenue").over(running_window).cast(TOTAL_TYPE)
        )
        .withColumn("slope", ratio("running_revenue", "month_no"))
    )


def revenue_change_points(claims: Claims) -> DataFrame:
    """Fit a linear trend and a single step change to each provider's monthly revenue.

    Each series spans ``n_months``, from the first to the last month with claims, with gaps filled
    with 0. Providers with a single month are omitted. ``slope`` is the monthly change of the
    least-squares line. The best-fitting step (earliest on ties) goes from ``mean_before`` to
    ``mean_after`` in ``step_month``. ``line_fit`` and ``step_fit`` are the fractions of variance
    explained by each model (R-squared), or null for constant revenue.
    """
    fits = fit_line_and_step(
        Rollups.of(claims).by_month(), ["provider_id"], "month_no", "revenue"
    )
    return fits.withColumnsRenamed({"length": "n_months", "step_at": "step_month"})


def seasonal_profile(claims: Claims) -> DataFrame:
    """Compare provider and population revenue shares for each two-month period with claims.

    ``uncertainty`` is the relative standard error of the ``n_lines`` count. ``deviation`` is the
    relative difference between the shares divided by that error. Division by zero yields null.
    """
    periods = materialize(
        Rollups.of(claims)
        .by_month()
        .repartition("provider_id")
        .groupBy("provider_id", period_of_month(F.col("month_no")).alias("period_no"))
        .agg(F.expr("sum(n_lines) AS n_lines"), total("revenue").alias("revenue"))
        .withColumn(
            "own_share",
            ratio("revenue", F.sum("revenue").over(Window.partitionBy("provider_id"))),
        )
    )
    period_sums = ", ".join(
        f"sum(revenue) FILTER (WHERE period_no = {period})"
        for period in range(_PERIODS_PER_YEAR)
    )
    population_totals = periods.selectExpr(
        f"struct(array({period_sums}) AS per_period, sum(revenue) AS whole)"
    )
    relative_diff = "try_divide(own_share - population_share, population_share)"
    return (
        periods.withColumn(
            "everyone", Rollups.of(claims).norms.value("seasons", population_totals)
        )
        .withColumn(
            "population_share",
            ratio(F.expr("everyone.per_period[period_no]"), "everyone.whole"),
        )
        .selectExpr(
            "provider_id",
            "period_no",
            "n_lines",
            "own_share",
            "population_share",
            "1 / sqrt(n_lines) AS uncertainty",
            f"{relative_diff} * sqrt(n_lines) AS deviation",
        )
    )
