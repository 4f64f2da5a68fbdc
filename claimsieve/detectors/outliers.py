"""Detectors that compare each provider with its peers.

The ``find_*_outliers`` functions for providers take lists of options and evaluate every combination
in a single scan of the claims. Each provider counts once in a peer group, regardless of volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.hits import MODELS, to_hits
from claimsieve.features.providers import member_costs
from claimsieve.features.rollups import Claims, Rollups, complete
from claimsieve.functions import codes
from claimsieve.functions.numbers import ratio, total
from claimsieve.operators.outliers import RULES, peer_outliers, with_excess_score
from claimsieve.operators.staging import materialize, stage
from claimsieve.options import require_choice, require_choices
from claimsieve.patterns import clustering
from claimsieve.patterns.baseline import noise_on_stored_map
from claimsieve.patterns.peers import (
    DECLARED_GROUPINGS,
    GROUPINGS,
    PEER_KEY,
    with_declared_groups,
)
from claimsieve.session import run_concurrently

UPCODING_MODES = ("number", "price")
FREE_RATE_MODES = ("pooled", "per_family")
SHARE_AND_RATE_RULES = ("p90", "iqr")

# Placeholder family assigned to all free-rate lines in pooled mode.
POOLED_FAMILY = "X"


def declared_costs(
    lines: DataFrame, groupings: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``member_costs`` for the peer groups derived directly from claim line columns."""
    return member_costs(with_declared_groups(lines, groupings), [*by, *PEER_KEY])


def peer_costs(claims: Claims, groupings: Sequence[str]) -> DataFrame:
    """Compute ``member_costs`` per peer group. A provider gets a row for each of its specialisms."""
    require_choices("grouping", groupings, GROUPINGS)
    rollups, cost_dfs = Rollups.of(claims), []
    if declared := [grouping for grouping in groupings if grouping != "learned"]:
        cost_dfs.append(rollups.summary(declared_costs, declared))
    if "learned" in groupings:
        costs, peers = run_concurrently(
            rollups.lines.sparkSession,
            [
                lambda: materialize(rollups.summary(member_costs)),
                lambda: clustering.learned_peers(claims),
            ],
        )
        cost_dfs.append(costs.join(peers, "provider_id"))
    return reduce(DataFrame.unionByName, cost_dfs)


def find_cost_outliers(
    claims: Claims,
    groupings: Sequence[str] = DECLARED_GROUPINGS,
    rules: Sequence[str] = RULES,
) -> DataFrame:
    """Find providers whose cost per member exceeds their peer group's outlier threshold.

    ``monetary`` is the excess per member multiplied by the number of members.
    """
    require_choices("rule", rules, RULES)
    rollups = Rollups.of(claims)
    costs = rollups.once(
        ("costs", *groupings), lambda: stage(peer_costs(rollups, groupings))
    )
    norms = rollups.norms.under("costs")
    return peer_outliers(costs, "cost_per_member", PEER_KEY, rules, norms).selectExpr(
        "peer_grouping",
        "outlier_rule",
        "peer_group",
        "provider_id",
        "spread_score AS score",
        "excess * n_members AS monetary",
    )


def find_upcoding_outliers(
    claims: Claims,
    groupings: Sequence[str] = DECLARED_GROUPINGS,
    modes: Sequence[str] = UPCODING_MODES,
    rules: Sequence[str] = SHARE_AND_RATE_RULES,
) -> DataFrame:
    """Find providers with an unusually high share of expensive tiers.

    Mode ``number`` measures the share of lines and sets ``monetary`` to 0. Mode ``price`` measures
    the share of revenue and sets ``monetary`` to the excess share times the expensive-tier revenue.
    """
    require_choices("mode", modes, UPCODING_MODES)
    require_choices("rule", rules, SHARE_AND_RATE_RULES)
    code_totals = (
        Rollups.of(claims).by_code().withColumn("expensive", codes.is_expensive())
    )
    expensive_paid = total(F.expr("if(expensive, revenue, NULL)"))
    metrics_by_mode = {
        "number": (F.expr("sum(if(expensive, n_lines, 0)) / sum(n_lines)"), F.lit(0.0)),
        "price": (
            ratio(expensive_paid, total("revenue")),
            expensive_paid.cast("double"),
        ),
    }
    mode_structs = F.array(
        *(F.struct(F.lit(mode), *metrics_by_mode[mode]) for mode in modes)
    )
    shares = (
        with_declared_groups(code_totals.where("expensive IS NOT NULL"), groupings)
        .groupBy(*PEER_KEY, "provider_id")
        .agg(mode_structs.alias("per_mode"))
        .selectExpr(
            *PEER_KEY,
            "provider_id",
            "inline(per_mode) AS (detector_mode, share, stake)",
        )
    )
    by = [*PEER_KEY, "detector_mode"]
    norms = Rollups.of(claims).norms.under("upcoding")
    flagged = peer_outliers(shares, "share", by, rules, norms)
    return with_excess_score(flagged, by, norms).selectExpr(
        "peer_grouping",
        "detector_mode",
        "outlier_rule",
        "peer_group",
        "provider_id",
        "excess_score AS score",
        "excess * stake AS monetary",
    )


def find_free_rate_outliers(
    claims: Claims,
    groupings: Sequence[str] = DECLARED_GROUPINGS,
    modes: Sequence[str] = FREE_RATE_MODES,
    rules: Sequence[str] = SHARE_AND_RATE_RULES,
    families: Sequence[str] = codes.FREE_RATE_FAMILIES,
) -> DataFrame:
    """Find providers with an unusually high mean free rate, either ``pooled`` or ``per_family``.

    ``monetary`` is the amount that would be saved by capping the mean rate at the threshold.
    """
    require_choices("mode", modes, FREE_RATE_MODES)
    require_choices("rule", rules, SHARE_AND_RATE_RULES)
    family_by_mode = {"pooled": F.lit(POOLED_FAMILY), "per_family": codes.family()}
    mode_structs = F.array(
        *(F.struct(F.lit(mode), family_by_mode[mode]) for mode in modes)
    )
    free_rate_totals = Rollups.of(claims).by_code().where(codes.in_families(families))
    by = [*PEER_KEY, "detector_mode", "family"]
    rates = (
        with_declared_groups(free_rate_totals, groupings)
        .select("*", F.inline(mode_structs).alias("detector_mode", "family"))
        .groupBy(*by, "provider_id")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            ratio(total("revenue"), F.sum("n_lines")).alias("rate"),
        )
    )
    norms = Rollups.of(claims).norms.under("free_rates")
    return with_excess_score(
        peer_outliers(rates, "rate", by, rules, norms), by, norms
    ).selectExpr(
        "peer_grouping",
        "detector_mode",
        "outlier_rule",
        "family",
        "peer_group",
        "provider_id",
        "excess_score AS score",
        "excess * n_lines AS monetary",
    )


def find_member_outliers(claims: Claims, rule: str = "iqr") -> DataFrame:
    """Find members whose total paid amount is unusually high within a specialism."""
    require_choice("rule", rule, RULES)
    by = ["prov_specialism"]
    grouped = complete(claims, *by, "member_id", "paid_amt").groupBy(*by, "member_id")
    outliers = peer_outliers(
        grouped.agg(total("paid_amt").alias("total_paid")), "total_paid", by, [rule]
    )
    return with_excess_score(outliers, by).selectExpr(
        *by,
        "member_id",
        "total_paid",
        "double(upper_limit) AS upper_limit",
        "spread_score",
        "excess_score",
    )


def cost_per_member(
    claims: Claims,
    *,
    grouping: str = "specialism",
    rule: str = "p90",
    weight: float = 1.0,
) -> DataFrame:
    """Flag providers with a high cost per member. Hits also include ``peer_group``."""
    flagged = find_cost_outliers(claims, [grouping], [rule])
    return to_hits(flagged, MODELS["costs"], weight, details=["peer_group"])


def fraction_expensive(
    claims: Claims,
    *,
    grouping: str = "specialism",
    mode: str = "price",
    rule: str = "p90",
    weight: float = 1.0,
) -> DataFrame:
    """Flag upcoding (a high share of expensive tiers). Hits also include ``peer_group``."""
    flagged = find_upcoding_outliers(claims, [grouping], [mode], [rule])
    return to_hits(
        flagged, MODELS["fraction_expensive"], weight, details=["peer_group"]
    )


def freely_billed(
    claims: Claims,
    *,
    grouping: str = "specialism",
    mode: str = "per_family",
    rule: str = "iqr",
    families: Sequence[str] = codes.FREE_RATE_FAMILIES,
    weight: float = 1.0,
) -> DataFrame:
    """Flag providers with high free rates. Hits also include ``peer_group`` and ``family``."""
    flagged = find_free_rate_outliers(claims, [grouping], [mode], [rule], families)
    return to_hits(
        flagged, MODELS["freely_billed"], weight, details=["peer_group", "family"]
    )


def billing_pattern(
    claims: Claims,
    *,
    k: int = clustering.COMPONENTS,
    eps: float = clustering.EPS,
    min_samples: int = clustering.MIN_SAMPLES,
    weight: float = 1.0,
) -> DataFrame:
    """Flag providers whose revenue mix is in no cluster, scored by distance to the nearest one.

    Returns no hits if there are no clusters, since there is no baseline to compare against.
    """
    rollups = Rollups.of(claims)
    find_noise = (
        noise_on_stored_map if rollups.norms.is_stored else clustering.noise_map
    )
    flagged = find_noise(rollups, k, eps, min_samples).where("nearest_id IS NOT NULL")
    return to_hits(
        flagged, MODELS["billing"], weight, score="relative_distance", monetary="0"
    )
