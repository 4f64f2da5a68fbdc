"""Single change-point detection and linear regression for many short series.

Splitting ``n`` values with total ``T`` after the first ``k``, whose sum is ``P``, reduces the
squared error by ``(n * P - k * T)**2 / (n * k * (n - k))``, so one pass of prefix sums scores every
split. Splits are compared in integer arithmetic, since doubles would break exact ties arbitrarily
and lose cent precision next to very large amounts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LENGTH = 12

# Every `k * (n - k)` divides this, so scaling by it makes the gain of every split an integer.
_COMMON_DENOMINATOR = math.lcm(
    *(k * (n - k) for n in range(MAX_LENGTH + 1) for k in range(1, n))
)
# Scaled gains have up to 66 digits and a decimal holds 38, so each uses three limbs in this base.
_LIMB_BASE = 10**15
_INTEGER_DECIMAL = "decimal(38, 0)"


def fit_line_and_step(
    df: DataFrame, by: Sequence[str], position: str, value: str
) -> DataFrame:
    """Fit a line and a step function to each group's series, filling missing positions with 0.

    A series runs from its group's first ``position`` to its last. ``df`` has one row per group and
    position, spanning at most ``MAX_LENGTH``, and ``value`` is a decimal of up to 28 digits. For
    each series whose ``length`` is at least 2, the result contains:

    * ``slope`` and ``line_fit`` of the least-squares line;
    * ``step_at``, the first position after the best split (the earliest if tied), with
      ``mean_before``, ``mean_after`` and ``step_fit``.

    Each fit is the fraction of variance explained (R-squared), and null for a constant series.
    """
    scale_factor = 10 ** df.schema[value].dataType.scale
    entry = F.expr(
        f"struct({position}, CAST({value} * {scale_factor} AS decimal(28, 0)))"
    )
    series = (
        df.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("points"),
            F.expr(f"min({position}) AS first"),
            F.expr(f"int(max({position}) - min({position}) + 1) AS n"),
            F.expr(f"CAST(sum({value}) * {scale_factor} AS decimal(30, 0)) AS total"),
        )
        .where(f"if(n > {MAX_LENGTH}, raise_error('A series is too long'), n > 1)")
        .selectExpr("*", "explode(sequence(1, n)) AS k")
        .withColumn("y", F.expr("coalesce(try_element_at(points, first + k - 1), 0)"))
        .drop("points")
        .withColumn("before", F.sum("y").over(Window.partitionBy(*by).orderBy("k")))
        .withColumn("gap", F.expr("abs(n * before - k * total)"))
    )
    fitted = (
        _with_exact_gain(series)
        .groupBy(*by, "first", "n", "total")
        .agg(
            F.expr("max(struct(gain, -k AS earliness, k, before, gap)) AS best"),
            F.expr("double(sum((2 * k - n - 1) * y)) / 2 AS co_variation"),
            F.expr("sum(pow(double(n * y - total) / n, 2)) AS variation"),
        )
        .withColumn("rise", F.expr("co_variation / (n * (n * n - 1) / 12)"))
        .select("*", "best.k", "best.before", "best.gap")
    )
    return fitted.selectExpr(
        *by,
        "n AS length",
        f"rise / {scale_factor} AS slope",
        "try_divide(rise * co_variation, variation) AS line_fit",
        "first + k AS step_at",
        f"double(before) / (k * {scale_factor}) AS mean_before",
        f"double(total - before) / ((n - k) * {scale_factor}) AS mean_after",
        "try_divide(pow(double(gap), 2) / (n * k * (n - k)), variation) AS step_fit",
    )


def _with_exact_gain(splits: DataFrame) -> DataFrame:
    """Add ``gain``, an exact sort key ordering a series' splits by ``gap**2 / (k * (n - k))``."""

    def carry(limb: str) -> str:
        return f"CAST(({limb} - {limb} % {_LIMB_BASE}) / {_LIMB_BASE} AS {_INTEGER_DECIMAL})"

    column_exprs = {
        "factor": f"{_COMMON_DENOMINATOR} DIV greatest(k * (n - k), 1)",
        "high": carry("gap"),
        "low": f"CAST(gap % {_LIMB_BASE} AS {_INTEGER_DECIMAL})",
        "digit0": "low * low * factor",
        "digit1": f"2 * high * low * factor + {carry('digit0')}",
        "digit2": f"high * high * factor + {carry('digit1')}",
        "gain": f"struct(digit2, digit1 % {_LIMB_BASE} AS digit1, digit0 % {_LIMB_BASE} AS digit0)",
    }
    for name, expression in column_exprs.items():
        splits = splits.withColumn(name, F.expr(expression))
    return splits
