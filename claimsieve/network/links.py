"""An exact set-similarity join of providers on their members.

A self-join on member would be quadratic in the provider count of the most frequent member. Three
optimizations avoid that without losing a link:

* Prefix filtering (Bayardo, Ma and Srikant, 2007). A provider that needs ``t`` shared members for a
  link excludes up to ``t - 1`` of its most frequent ones (the suffix): any link must still match on
  the rest (the prefix). Suffix members are only looked up to verify the candidate pairs.
* Small practices whose members are all frequent are joined to each other on triples of members.
* Where only the topology matters, providers with identical shared members collapse into one node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.features.rollups import complete
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import Staged, materialize, stage

# A link requires at least this many shared members and this percentage of each provider's members.
MIN_SHARED = 3
MIN_PERCENT = 5

_PROVIDERS_PER_BLOCK = 256
_MAX_MEMBERS_IN_TRIPLES = 64


@dataclass(frozen=True)
class ProviderNetwork:
    """The ``edges`` between groups of equivalent providers, and the group mapping in ``twins``.

    Equivalent providers are linked to each other and have the same neighbours. ``node`` is the
    group's smallest ``provider_id`` and ``n_twins`` is its size. Providers that cannot have a link
    are excluded.
    """

    twins: Staged
    edges: Staged


def shared_member_links(
    claims: DataFrame, min_shared: int = MIN_SHARED, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each linked provider pair with member counts, ``n_shared`` and Jaccard ``overlap``."""
    endpoints = "struct(a.id, a.n_members), struct(b.id, b.n_members)"
    return (
        _find_links(*_shared_memberships(claims, min_shared, min_percent))
        .selectExpr(
            "n_shared", f"least({endpoints}) AS low", f"greatest({endpoints}) AS high"
        )
        .selectExpr(
            "low.id AS provider_a",
            "high.id AS provider_b",
            "n_shared",
            "low.n_members AS n_a",
            "high.n_members AS n_b",
            "n_shared / (low.n_members + high.n_members - n_shared) AS overlap",
        )
    )


def build_provider_network(
    claims: DataFrame,
    apart: Staged | None = None,
    min_shared: int = MIN_SHARED,
    min_percent: int = MIN_PERCENT,
) -> ProviderNetwork:
    """Build the link graph, collapsing each group of equivalent providers into one node.

    Providers in ``apart`` are only grouped with each other.
    """
    shared, providers = _shared_memberships(claims, min_shared, min_percent)
    digest = "struct(bit_xor(xxhash64(member_id)), bit_xor(xxhash64(1, member_id))) AS members"
    signatures = shared.groupBy("provider_id").agg(F.expr(digest))
    signatures = signatures.join(providers.frame, "provider_id")
    key_cols = ["members", "provider.needed"]
    if apart:
        flags = apart.select("provider_id", "true AS is_apart")
        signatures = lookup_join(signatures, flags, "provider_id", "left")
        key_cols.append("is_apart")
    signatures = stage(
        signatures.select(
            "provider_id", "provider", F.struct(*key_cols).alias("traits")
        )
    )
    groups = signatures.frame.groupBy("traits").agg(
        F.expr("min(provider_id) AS node"), F.expr("count(*) AS n_twins")
    )
    node_map = lookup_join(
        signatures.frame, signatures.derive(groups), "traits", frequency="n_twins"
    )
    node_map = stage(node_map.drop("traits"))
    representatives = node_map.where("provider_id = node").select(
        "provider_id", "provider"
    )
    edges = stage(
        _find_links(shared, representatives).selectExpr("a.id AS src", "b.id AS dst")
    )
    return ProviderNetwork(node_map.select("provider_id", "node", "n_twins"), edges)


def _shared_memberships(
    claims: DataFrame, min_shared: int, min_percent: int
) -> tuple[DataFrame, Staged]:
    """Return multi-provider memberships, and each ``provider`` with enough of them for a link.

    A provider's suffix is its ``n_aside`` members whose ``n_providers`` exceeds its ``cutoff``.
    ``by_triples`` is set if it has fewer member triples than its prefix would yield join matches.
    """
    keys = ["provider_id", "member_id"]
    memberships = materialize(complete(claims, *keys).select(*keys).distinct())
    threshold = (
        f"greatest({int(min_shared)}, (count(*) * {int(min_percent)} + 99) div 100, 1)"
    )
    sizes = memberships.groupBy("provider_id").agg(
        F.expr("count(*) AS n_members"), F.expr(f"{threshold} AS needed")
    )
    member_freq = memberships.groupBy("member_id").agg(
        F.expr("count(*) AS n_providers")
    )
    shared_freq = member_freq.where("n_providers > 1")
    shared = materialize(
        lookup_join(memberships, shared_freq, "member_id", frequency="n_providers")
    )

    frequency_window = Window.partitionBy("provider_id").orderBy(F.desc("n_providers"))
    profile = f"""struct(
        max(n_providers) AS cutoff, provider_id AS id, n_members, needed,
        min(so_far - count) AS n_aside,
        needed >= 3 AND max(so_far) <= {_MAX_MEMBERS_IN_TRIPLES}
            AND pow(max(so_far) - 1, 3) / 6 < sum(count * n_providers) AS by_triples)"""
    providers = (
        shared.groupBy("provider_id", "n_providers")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .join(sizes, "provider_id")
        .where("so_far >= needed")
        .groupBy("provider_id", "n_members", "needed")
        .agg(F.expr(f"{profile} AS provider"))
    )
    return shared, stage(providers.select("provider_id", "provider"))


def _find_links(shared: DataFrame, providers: Staged) -> DataFrame:
    """Return the linked providers ``a`` and ``b`` with their shared member count ``n_shared``."""
    members = lookup_join(shared, providers, "provider_id")
    threshold = "greatest(a.needed, b.needed)"
    # n members make n (n - 1) (n - 2) / 6 triples, which is just under (n - 1) ** 3 / 6.
    both_by_triples = "a.by_triples AND b.by_triples"
    n_from_triples = "ceil(cbrt(6 * count(*))) + 1"
    candidates = stage(
        _meet(_blocking_keys(members))
        .where(f"least(a.n_members, b.n_members) >= {threshold}")
        .groupBy("a", "b")
        .agg(F.expr(f"if({both_by_triples}, {n_from_triples}, count(*)) AS count"))
        .where(f"count + a.n_aside >= {threshold}")
    )
    # Shared members up to the lower cutoff (a's) are already counted, so only verify a's suffix.
    suffix = members.where("n_providers > provider.cutoff").selectExpr(
        "provider AS a", "member_id"
    )
    verified = lookup_join(
        candidates.frame.where(f"NOT ({both_by_triples})"), suffix, "a"
    ).join(
        members.selectExpr("provider AS b", "member_id"),
        ["b", "member_id"],
        "left_semi",
    )
    return (
        candidates.frame.union(verified.selectExpr("a", "b", "1"))
        .groupBy("a", "b")
        .agg(F.expr("sum(count) AS n_shared"))
        .where(f"n_shared >= {threshold}")
    )


def _blocking_keys(memberships: DataFrame) -> DataFrame:
    """Return the blocking keys of each ``provider``: single prefix members and member triples.

    ``hosts`` marks the rows on the build side of the self-join; the other rows only probe.
    """
    singles = memberships.where("n_providers <= provider.cutoff").selectExpr(
        "array(member_id) AS point", "provider", "NOT provider.by_triples AS hosts"
    )
    triples = (
        memberships.where("provider.by_triples")
        .groupBy("provider")
        .agg(F.expr("collect_list(member_id) AS members"))
        .withColumn("low", F.explode("members"))
        .withColumn(
            "middle", F.expr("explode(filter(members, member -> member > low))")
        )
        .withColumn(
            "high", F.expr("explode(filter(members, member -> member > middle))")
        )
        .selectExpr("array(low, middle, high)", "provider", "true")
    )
    return materialize(singles.union(triples))


def _meet(points: DataFrame) -> DataFrame:
    """Self-join on the blocking key to pair providers ``a < b``, salting hot keys to limit skew.

    A pair appears once per shared key for which at least one of the two has ``hosts`` set.
    """
    hot_keys = points.where("hosts").groupBy("point").count()
    hot_keys = hot_keys.where(f"count > {_PROVIDERS_PER_BLOCK}")
    points = lookup_join(points, hot_keys, "point", "left", "count")
    n_blocks = f"ceil(coalesce(count, 1) / {_PROVIDERS_PER_BLOCK})"
    build_side = points.where("hosts").selectExpr(
        "point", "provider AS host", f"pmod(xxhash64(provider.id), {n_blocks}) AS block"
    )
    probe_side = points.selectExpr(
        "point",
        "provider AS guest",
        "hosts",
        f"explode(sequence(0, {n_blocks} - 1)) AS block",
    )
    return (
        build_side.join(probe_side, ["point", "block"])
        .where("host < guest OR NOT hosts")
        .selectExpr("least(host, guest) AS a", "greatest(host, guest) AS b")
    )
