"""Price-volume-mix analysis of each provider's cost per member against its specialism."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.providers import member_costs
from claimsieve.features.rollups import complete
from claimsieve.functions.numbers import ratio, total
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import stage
from claimsieve.session import run_concurrently

_GROUP_COLUMN = "prov_specialism"
_PROVIDER_KEY = [_GROUP_COLUMN, "provider_id"]
_COST_COLUMNS = "peer_cost", "cost_at_volume", "cost_at_mix", "own_cost"
_DRIVERS = "volume", "mix", "price"
_DECIMALS = 6


def cost_drivers(claims: DataFrame) -> DataFrame:
    """Decompose the gap between peer and own cost per member, per specialism and provider.

    Starting from ``peer_cost``, ``cost_at_volume`` uses the provider's own lines per member at the
    specialism's mean amount. ``cost_at_mix`` also uses its own code mix, at each code's mean amount,
    and ``own_cost`` its own prices. ``main_driver`` is the step with the largest increase: volume,
    mix or price (the first on a tie), or none. Null codes are treated as a separate code.
    """
    lines = complete(claims, *_PROVIDER_KEY, "member_id", "paid_amt")
    per_code = lines.groupBy(*_PROVIDER_KEY, F.struct("procedure_code").alias("code"))
    code_totals, provider_costs = run_concurrently(
        claims.sparkSession,
        [
            lambda: stage(
                per_code.agg(F.expr("count(*) AS n"), total("paid_amt").alias("paid"))
            ),
            lambda: stage(member_costs(lines, [_GROUP_COLUMN])),
        ],
    )
    rates = code_totals.frame.groupBy(_GROUP_COLUMN, "code").agg(
        ratio(total("paid"), F.sum("n")).alias("rate")
    )
    providers = stage(
        lookup_join(
            code_totals.frame, code_totals.derive(rates), [_GROUP_COLUMN, "code"]
        )
        .groupBy(*_PROVIDER_KEY)
        .agg(F.expr("sum(n) AS n_lines"), F.expr("sum(n * rate) AS at_peer_rates"))
        .join(provider_costs.frame, _PROVIDER_KEY)
    )
    peer_stats = providers.frame.groupBy(_GROUP_COLUMN).agg(
        ratio(total("total_paid"), F.sum("n_members")).alias("peer_cost"),
        ratio(total("total_paid"), F.sum("n_lines")).alias("peer_rate"),
    )
    costs = lookup_join(
        providers.frame, providers.derive(peer_stats), _GROUP_COLUMN
    ).selectExpr(
        *_PROVIDER_KEY,
        "n_members",
        "peer_cost",
        "n_lines * peer_rate / n_members AS cost_at_volume",
        "at_peer_rates / n_members AS cost_at_mix",
        "cost_per_member AS own_cost",
    )
    deltas = [
        F.round(F.col(after) - F.col(before), _DECIMALS)
        for before, after in pairwise(_COST_COLUMNS)
    ]
    max_increase = F.when(F.greatest(*deltas) > 0, F.greatest(*deltas))
    driver_labels = (
        F.when(delta == max_increase, name) for delta, name in zip(deltas, _DRIVERS)
    )
    return costs.withColumn("main_driver", F.coalesce(*driver_labels, F.lit("none")))
