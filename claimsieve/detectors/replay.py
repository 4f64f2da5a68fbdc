"""Backtest the cost detector on the claims billed as of earlier dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.features.rollups import complete
from claimsieve.functions.numbers import ratio
from claimsieve.operators.outliers import peer_outliers


def replay_cost_flags(
    claims: DataFrame, as_of_dates: Sequence[dt.date], rule: str = "p90"
) -> DataFrame:
    """Find providers above their specialism's cost threshold at each ``as_of`` date.

    ``first_flagged`` is the earliest such date per provider and specialism. All dates are computed
    in a single pass, counting each member from their first billing date onward.
    """
    key_cols = ["prov_specialism", "provider_id"]
    cutoffs = {
        f"paid{i}": f"DATE '{day.isoformat()}'"
        for i, day in enumerate(sorted(set(as_of_dates)))
    }
    snapshot_structs = ", ".join(
        f"struct({day} AS as_of, count_if(first_bill <= {day}) AS n_members, sum({paid_col}) AS paid)"
        for paid_col, day in cutoffs.items()
    )
    costs = (
        complete(claims, *key_cols, "member_id", "paid_amt")
        .where(F.col("billing_date") <= max(as_of_dates))
        .groupBy(*key_cols, "member_id")
        .agg(
            F.expr("min(billing_date) AS first_bill"),
            *(
                F.expr(
                    f"sum(paid_amt) FILTER (WHERE billing_date <= {day}) AS {paid_col}"
                )
                for paid_col, day in cutoffs.items()
            ),
        )
        .groupBy(*key_cols)
        .agg(F.expr(f"array({snapshot_structs}) AS states"))
        .selectExpr(*key_cols, "inline(states)")
        .where("n_members > 0")
        .withColumn("cost", ratio("paid", "n_members"))
    )
    return (
        peer_outliers(costs, "cost", ["as_of", "prov_specialism"], [rule])
        .selectExpr(
            "as_of",
            *key_cols,
            "spread_score AS score",
            "excess * n_members AS monetary",
        )
        .withColumn("first_flagged", F.min("as_of").over(Window.partitionBy(*key_cols)))
    )
