"""Provider peer group assignment: overall, by declared specialism or by learned cluster."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.rollups import Claims, complete
from claimsieve.options import require_choices
from claimsieve.patterns.clustering import learned_peers

# SQL expressions for the peer groups that can be derived directly from a claim line.
_PEER_GROUP_EXPRS = {"overall": "0", "specialism": "prov_specialism"}

DECLARED_GROUPINGS = tuple(_PEER_GROUP_EXPRS)
GROUPINGS = (*DECLARED_GROUPINGS, "learned")
PEER_KEY = ["peer_grouping", "peer_group"]


def with_declared_groups(df: DataFrame, groupings: Sequence[str]) -> DataFrame:
    """Explode each row into one per ``peer_grouping``, dropping rows with a null ``peer_group``."""
    require_choices("grouping", groupings, DECLARED_GROUPINGS)
    group_cols = [
        [
            F.lit(name).alias("peer_grouping"),
            F.expr(_PEER_GROUP_EXPRS[name]).alias("peer_group"),
        ]
        for name in groupings
    ]
    if len(group_cols) == 1:
        grouped = df.select("*", *group_cols[0])
    else:
        grouped = df.select("*", F.inline(F.array(*map(F.struct, group_cols))))
    return grouped.where("peer_group IS NOT NULL")


def peer_groups(claims: Claims, groupings: Sequence[str] = GROUPINGS) -> DataFrame:
    """Return one row per ``peer_grouping``, provider and ``peer_group``.

    ``overall`` assigns all providers to group 0. ``specialism`` assigns a provider to every
    specialism it declares, and ``learned`` to its billing pattern cluster, if it has one.
    """
    declared_groupings = [grouping for grouping in groupings if grouping != "learned"]
    dfs = []
    if declared_groupings:
        grouped = with_declared_groups(
            complete(claims, "provider_id"), declared_groupings
        )
        dfs.append(
            grouped.select("peer_grouping", "provider_id", "peer_group").distinct()
        )
    if "learned" in groupings:
        dfs.append(learned_peers(claims))
    return reduce(DataFrame.unionByName, dfs)
