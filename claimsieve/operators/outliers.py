"""Outlier detection using upper limits computed per peer group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from claimsieve.functions.numbers import exceeds
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.norms import DEFAULT_NORMS, Norms
from claimsieve.operators.quantiles import group_percentiles, relative_to_median
from claimsieve.operators.staging import Staged, stage
from claimsieve.options import require_choices

# SQL expression for each outlier rule's upper limit, in terms of the peer group's percentiles.
UPPER_LIMITS = {
    "p90": "p90",
    "p95": "p95",
    "iqr": "p75 + 1.5 * (p75 - p25)",
}
RULES = tuple(UPPER_LIMITS)


def peer_limits(
    df: DataFrame | Staged,
    value_col: str,
    by: Sequence[str],
    rules: Sequence[str] = RULES,
) -> DataFrame:
    """Compute the ``upper_limit`` for each group and ``outlier_rule``.

    Includes the group statistics ``n_values``, ``min_value``, ``median_value`` and ``max_value``.
    """
    require_choices("rule", rules, RULES)
    rule_structs = ", ".join(
        f"struct('{rule}' AS outlier_rule, {UPPER_LIMITS[rule]} AS upper_limit)"
        for rule in rules
    )
    return group_percentiles(
        df, value_col, by, [0, 25, 50, 75, 90, 95, 100]
    ).selectExpr(
        *by,
        f"inline(array({rule_structs}))",
        "n_values",
        "p0 AS min_value",
        "p50 AS median_value",
        "p100 AS max_value",
    )


def compare_with_peers(
    df: DataFrame | Staged,
    value_col: str,
    by: Sequence[str],
    rules: Sequence[str],
    norms: Norms = DEFAULT_NORMS,
) -> DataFrame:
    """Join each row to its group's ``peer_limits``, producing one output row per rule.

    Rows strictly above the limit get their ``excess`` over it and a ``spread_score``: the excess
    divided by the distance from the median to the limit, or null if that distance is zero. Both
    are null for all other rows. Rows with a null group key have no peers and are dropped.
    """
    staged = stage(df)
    limits = norms.table(
        "limits",
        lambda: staged.derive(
            peer_limits(staged, value_col, by, rules), per_row=len(rules)
        ),
    )
    joined = lookup_join(staged.frame, limits, by)
    excess = F.when(
        _is_above_limit(staged.frame, value_col, norms),
        F.expr(f"{value_col} - upper_limit"),
    )
    spread_score = F.expr(
        "try_divide(double(excess), double(abs(upper_limit - median_value)))"
    )
    return joined.withColumn("excess", excess).withColumn("spread_score", spread_score)


def peer_outliers(
    df: DataFrame | Staged,
    value_col: str,
    by: Sequence[str],
    rules: Sequence[str],
    norms: Norms = DEFAULT_NORMS,
) -> DataFrame:
    """Return the rows of ``compare_with_peers`` that exceed their upper limit."""
    return compare_with_peers(df, value_col, by, rules, norms).where(
        "excess IS NOT NULL"
    )


def with_excess_score(
    outliers: DataFrame, by: Sequence[str], norms: Norms = DEFAULT_NORMS
) -> DataFrame:
    """Add ``excess_score``: an outlier's excess divided by the median for its group and rule."""
    return relative_to_median(
        outliers, "excess", "excess_score", [*by, "outlier_rule"], norms
    )


def _is_above_limit(df: DataFrame, value_col: str, norms: Norms) -> Column:
    is_above = F.expr(f"{value_col} > upper_limit")
    if not isinstance(df.schema[value_col].dataType, (DoubleType, FloatType)):
        return is_above
    if norms.is_stored:
        return exceeds(value_col, "upper_limit")
    # A percentile of the same data equals one of its values or lies between two adjacent ones, so
    # rounding cannot flip the comparison. Only a limit extrapolated beyond the quartiles can equal
    # a value by coincidence and needs a tolerance.
    is_extrapolated = F.expr("outlier_rule = 'iqr' AND upper_limit <> median_value")
    return F.when(is_extrapolated, exceeds(value_col, "upper_limit")).otherwise(
        is_above
    )
