"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects a whole group in one task, and ``percentile_approx`` does not
interpolate. This module only collects values when the input is known to be small. Otherwise it
counts each distinct value and uses a distributed cumulative count to find the requested positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.norms import DEFAULT_NORMS, Norms
from claimsieve.operators.ordering import group_key, running_total
from claimsieve.operators.staging import Staged, stage


def group_percentiles(
    df: DataFrame | Staged, value_col: str, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute ``n_values`` and a ``p<percent>`` column per group, for integer percents 0 to 100.

    Percentiles interpolate linearly at zero-based position ``percent / 100 * (n_values - 1)``.
    Null values are ignored. Decimal and integer values give exact decimal results.
    """
    positions = {}
    for percent in percents:
        positions[f"below{percent}"] = f"({percent} * (n_values - 1)) div 100"
        positions[f"above{percent}"] = f"({percent} * (n_values - 1) + 99) div 100"

    frame, fits_task = (
        (df.frame, df.fits_task) if isinstance(df, Staged) else (df, False)
    )
    values = frame.select(*by, F.col(value_col).alias("_value")).where(
        "_value IS NOT NULL"
    )
    order_stats = (_percentiles_by_sorting if fits_task else _percentiles_by_counting)(
        values, by, positions
    )
    return order_stats.selectExpr(
        *by,
        "n_values",
        *(
            f"below{p} + (above{p} - below{p})"
            f" * CAST({p} * (n_values - 1) % 100 * 0.01 AS decimal(2,2)) AS p{p}"
            for p in percents
        ),
    )


def lower_medians(
    df: DataFrame, value_col: str, by: Sequence[str], weight_expr: str = "1L"
) -> DataFrame:
    """Compute each group's ``median``, taking the lower middle value when the count is even.

    ``weight_expr`` is a SQL expression for each row's frequency weight. Null values are ignored.
    """
    values = df.select(
        *by, F.col(value_col).alias("_value"), F.expr(weight_expr).alias("_copies")
    )
    positions = {"median": "(n_values - 1) div 2"}
    medians = _percentiles_by_counting(
        values.where("_value IS NOT NULL"), by, positions, "sum(_copies)"
    )
    return medians.drop("n_values")


def relative_to_median(
    df: DataFrame | Staged,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
    norms: Norms = DEFAULT_NORMS,
) -> DataFrame:
    """Add ``output_col``: ``value_col`` divided by its group median, so a typical row scores 1."""
    staged = stage(df)

    def compute_medians() -> DataFrame:
        return group_percentiles(staged, value_col, by, [50]).selectExpr(
            *by, "double(p50) AS _median"
        )

    joined = norms.attach("medians", staged, compute_medians, by)
    return joined.withColumn(
        output_col, F.expr(f"try_divide(double({value_col}), _median)")
    ).drop("_median")


def _percentiles_by_sorting(
    values: DataFrame, by: Sequence[str], positions: dict[str, str]
) -> DataFrame:
    return (
        values.groupBy(*by)
        .agg(
            F.expr("sort_array(collect_list(_value)) AS _sorted"),
            F.expr("count(*) AS n_values"),
        )
        .where("n_values > 0")
        .selectExpr(
            *by,
            "n_values",
            *(f"_sorted[{pos}] AS {name}" for name, pos in positions.items()),
        )
    )


def _percentiles_by_counting(
    values: DataFrame,
    by: Sequence[str],
    positions: dict[str, str],
    count: str = "count(*)",
) -> DataFrame:
    value_counts = values.groupBy(*by, "_value").agg(F.expr(f"{count} AS _copies"))
    staged_counts = stage(value_counts.withColumn("_key", group_key(by)))
    group_sizes = staged_counts.derive(
        staged_counts.frame.groupBy("_key").agg(F.expr("sum(_copies) AS n_values"))
    )
    cumulative = running_total(
        staged_counts, F.col("_copies"), ["_value"], by, "_through"
    )
    agg_exprs = (
        f"min(if(_through > {pos}, _value, NULL)) AS {name}"
        for name, pos in positions.items()
    )
    return (
        lookup_join(cumulative, group_sizes, "_key")
        .groupBy(*by, "n_values")
        .agg(*map(F.expr, agg_exprs))
    )
