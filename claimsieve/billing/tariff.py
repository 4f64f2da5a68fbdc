"""Look up list prices and detect payments above the tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.hits import build_violation_hits
from claimsieve.operators.joins import lookup_join


def tariff_lookup(claims: DataFrame, tariff: DataFrame) -> DataFrame:
    """Add ``rate_kind`` (fixed, free or unlisted), ``list_price`` and ``price_gap`` to each line."""
    rates = tariff.withColumn("rate_kind", F.expr("nvl2(list_price, 'fixed', 'free')"))
    return lookup_join(claims, rates, "procedure_code", "left").selectExpr(
        *claims.columns,
        "coalesce(rate_kind, 'unlisted') AS rate_kind",
        "list_price",
        "paid_amt - list_price AS price_gap",
    )


def paid_above_tariff(
    claims: DataFrame, *, tariff: DataFrame, weight: float = 1.0
) -> DataFrame:
    """Flag payments above the list price. Not built in; pass it to a run as a custom detector."""
    overpayments = (
        tariff_lookup(claims, tariff)
        .where("provider_id IS NOT NULL AND paid_amt > list_price")
        .groupBy("provider_id")
        .agg(F.expr("count(*) AS n_lines"), F.expr("sum(price_gap) AS overpaid"))
    )
    return build_violation_hits(
        overpayments, "n_lines", "overpaid", "Paid above tariff", weight
    )
