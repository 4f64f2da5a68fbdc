"""Revenue mix: each provider's share of revenue per procedure code.

Providers whose payments sum to 0 are excluded. Repayments can push a share outside [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.features.rollups import Claims, Rollups
from claimsieve.functions.codes import STANDARD_CODES
from claimsieve.functions.numbers import ratio, total


def revenue_mix(claims: Claims) -> DataFrame:
    """Compute ``revenue`` and ``share`` per provider and code. A missing row implies share 0."""
    provider_total = F.sum("revenue").over(Window.partitionBy("provider_id"))
    shares = _aggregate_revenue_by_code(claims).withColumn(
        "share", ratio("revenue", provider_total)
    )
    return shares.where("share IS NOT NULL")


def get_share_columns(codes: Sequence[str] = STANDARD_CODES) -> list[str]:
    """Return the names of the share columns produced by ``revenue_mix_wide``."""
    return [f"share_{code.lower()}" for code in (*codes, "other")]


def revenue_mix_wide(
    claims: Claims, codes: Sequence[str] = STANDARD_CODES
) -> DataFrame:
    """Pivot the mix to one row per provider, with a column per code and one for all other codes."""
    code_position = F.array_position(F.lit(list(codes)), F.col("procedure_code"))
    positions = dict(zip(get_share_columns(codes), [*range(1, len(codes) + 1), 0]))
    return (
        _aggregate_revenue_by_code(claims)
        .withColumn("slot", code_position)
        .groupBy("provider_id")
        .agg(
            F.expr("sum(revenue) AS whole"),
            *(
                F.expr(
                    f"coalesce(sum(revenue) FILTER (WHERE slot = {position}), 0) AS `{name}`"
                )
                for name, position in positions.items()
            ),
        )
        .where("whole <> 0")
        .selectExpr(
            "provider_id",
            *(f"double(`{name}`) / double(whole) AS `{name}`" for name in positions),
        )
    )


def _aggregate_revenue_by_code(claims: Claims) -> DataFrame:
    by_code = Rollups.of(claims).by_code().repartition("provider_id")
    return by_code.groupBy("provider_id", "procedure_code").agg(
        total("revenue").alias("revenue")
    )
