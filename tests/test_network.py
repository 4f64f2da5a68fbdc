from itertools import combinations
from unittest import mock

import numpy as np

from claimsieve.network import links as link_search
from claimsieve.network.links import build_provider_network, shared_member_links
from claimsieve.network.rings import offender_distance, provider_rings
from tests.support import assert_rows, make_claims_df, day, claim_line, table


def brute_force_links(members):
    links = []
    for a, b in combinations(sorted(members), 2):
        n_shared = len(members[a] & members[b])
        sizes = (len(members[a]), len(members[b]))
        if n_shared >= 3 and 20 * n_shared >= max(sizes):
            links.append((a, b, n_shared, *sizes, n_shared / (sum(sizes) - n_shared)))
    return links


def check(spark, members):
    lines = [
        claim_line(provider, member)
        for provider in members
        for member in [*members[provider], None]
    ]
    expected = brute_force_links(members)
    assert_rows(shared_member_links(make_claims_df(spark, lines * 2)), expected)
    return expected


def test_links_match_brute_force_on_skewed_member_distribution(spark, either_size):
    rng = np.random.default_rng(11)
    samples = [
        rng.zipf(1.15, rng.integers(1, 160)) + 4 * (provider % 3)
        for provider in range(70)
    ]
    members = {provider: set(ids.tolist()) for provider, ids in enumerate(samples)}
    assert 100 < len(check(spark, members)) < 2000


def test_five_percent_overlap_threshold_is_inclusive(spark):
    members = {1: {0, 1, 2}, 2: set(range(60)), 3: {0, 1, 2, *range(100, 158)}}
    assert [link[:2] for link in check(spark, members)] == [(1, 2)]


def test_keeps_links_with_only_high_degree_members(spark):
    assert (
        len(check(spark, {provider: {1, 2, 3} for provider in range(300)}))
        == 300 * 299 / 2
    )


def test_members_shared_by_all_providers_do_not_cause_join_explosion(spark):
    member_ids_expr = "sequence(id div 2 * 10, id div 2 * 10 + id % 2)"
    claims = spark.range(100_000).selectExpr(
        "id AS provider_id",
        f"explode(concat(array(-1L, -2L), {member_ids_expr})) AS member_id",
    )
    links = shared_member_links(claims).groupBy("n_shared", "n_a", "n_b").count()
    assert_rows(links, [(3, 3, 4, 50_000)])


def test_candidate_pairs_are_bounded_for_small_overlapping_providers(spark):
    rng = np.random.default_rng(0)
    members = {
        provider: set(rng.choice(90, 3 + provider % 3, replace=False).tolist())
        for provider in range(2000)
    }
    original_meet = link_search._meet
    candidate_counts = []

    def count_candidates(df):
        candidate_counts.append(original_meet(df).count())
        return original_meet(df)

    with mock.patch.object(link_search, "_meet", count_candidates):
        n_links = len(check(spark, members))
    assert 0 < sum(candidate_counts) <= 2 * n_links


def test_large_clique_of_identical_providers_is_not_materialized(spark):
    n = 50_000
    clique = spark.range(n).selectExpr(
        "id AS provider_id", "explode(array(1L, 2L, 3L)) AS member_id"
    )
    chain_lines = [claim_line(n, member) for member in range(1, 7)]
    chain_lines += [claim_line(n + 1, member) for member in (4, 5, 6)]
    claims = clique.union(make_claims_df(spark, chain_lines).select(clique.columns))
    assert build_provider_network(claims).edges.rows == 2

    rings = provider_rings(claims).groupBy("ring_id", "ring_size", "n_links").count()
    assert_rows(rings, [(0, n + 2, n, n), (0, n + 2, n + 1, 1), (0, n + 2, 1, 1)])
    cases = [
        (provider, provider, day("2017-01-01"), None, "fraud")
        for provider in (70, 8, -1)
    ]
    distances = offender_distance(claims, table(spark, "investigations", cases))
    expected = [(0, 70, 1), (0, 8, 1), (0, -1, 1), (1, 8, n - 1), (2, 8, 1)]
    assert_rows(distances.groupBy("hops", "nearest_offender").count(), expected)
