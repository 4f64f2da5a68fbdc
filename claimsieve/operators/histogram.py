"""Equal-width histograms whose bins are assigned in exact arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import group_key
from claimsieve.operators.staging import stage
from claimsieve.options import require_number

_INTEGER_DECIMAL = "decimal(38,0)"


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 50,
    by: Sequence[str] = (),
    per: str | None = None,
) -> DataFrame:
    """Count rows in ``bins`` equal-width bins over each group's range, including empty bins.

    The binned quantity is ``value``, divided by the positive count ``per`` if given. A bin includes
    its ``lower_edge`` and excludes its ``upper_edge``, except that the last includes the maximum.
    If all values are equal, they fall in bin 1. ``n_rows`` is the row count for each ``bin_no``.
    """
    require_number("bins", bins, whole=True, positive=True)
    fractions = stage(
        df.dropna(subset=[value]).select(
            group_key(by).alias("_group"), _as_fraction(df, value, per)
        )
    )
    ranges = fractions.derive(
        fractions.frame.groupBy("_group").agg(
            F.expr("min(x) AS low"), F.expr("max(x) AS high")
        )
    )
    counts = (
        lookup_join(fractions.frame, ranges, "_group")
        .groupBy("_group", _bin_index(bins).alias("bin_no"))
        .agg(F.expr("count(*) AS n_rows"))
    )
    all_bins = ranges.frame.selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
    return all_bins.join(counts, ["_group", "bin_no"], "left").selectExpr(
        *(f"_group.{name}" for name in by),
        "bin_no",
        f"low.number + (high.number - low.number) * (bin_no - 1) / {bins} AS lower_edge",
        f"low.number + (high.number - low.number) * bin_no / {bins} AS upper_edge",
        "coalesce(n_rows, 0) AS n_rows",
    )


def _as_fraction(df: DataFrame, value: str, per: str | None) -> Column:
    """Return the value as a double and, for decimal or integral types, as an exact fraction."""
    data_type = df.schema[value].dataType
    scale_factor = 10 ** data_type.scale if isinstance(data_type, DecimalType) else 1
    numerator = F.col(value) * scale_factor
    denominator = F.col(per) if per else F.lit(1)
    is_exact = F.lit(isinstance(data_type, (DecimalType, IntegralType)))
    return F.struct(
        (numerator.cast("double") / (denominator.cast("double") * scale_factor)).alias(
            "number"
        ),
        F.when(is_exact, numerator.try_cast(_INTEGER_DECIMAL)).alias("above"),
        denominator.cast(_INTEGER_DECIMAL).alias("below"),
    ).alias("x")


def _bin_index(bins: int) -> Column:
    """Compute the bin by cross-multiplying fractions, falling back to doubles beyond 38 digits."""

    def scaled_diff_from_low(target: str, other: str) -> str:
        terms = f"try_multiply({target}.above, low.below), try_multiply(low.above, {target}.below)"
        return f"try_multiply(try_subtract({terms}), {other}.below)"

    offset = scaled_diff_from_low("x", "high")
    width = scaled_diff_from_low("high", "x")
    exact = f"try_multiply({offset}, {bins}) div nullif({width}, 0)"
    approx = (
        f"floor(try_divide({bins} * (x.number - low.number), high.number - low.number))"
    )
    return F.expr(f"int(least(coalesce({exact}, {approx}, 0) + 1, {bins}))")
