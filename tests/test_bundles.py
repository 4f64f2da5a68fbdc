import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from claimsieve.billing.bundles import find_procedure_bundles
from claimsieve.operators import itemsets
from claimsieve.operators.itemsets import frequent_itemsets
from tests.support import (
    assert_rows,
    assert_scalable,
    make_claims_df,
    claim_line,
    recorded_plans,
    collect_rows,
)


def make_visit_lines(visits):
    return [
        claim_line(i % 3, i, code) for i, codes in enumerate(visits) for code in codes
    ]


def brute_force_association_rules(visits, min_support):
    counts = Counter(
        subset
        for codes in map(sorted, map(set, visits))
        for size in range(1, len(codes) + 1)
        for subset in combinations(codes, size)
    )
    for itemset, n in counts.items():
        for consequent in (
            itemset if len(itemset) > 1 and n >= min_support * len(visits) else ()
        ):
            antecedent = tuple(code for code in itemset if code != consequent)
            confidence = n / counts[antecedent]
            lift = confidence / (counts[(consequent,)] / len(visits))
            yield "+".join(antecedent), consequent, len(itemset), n, confidence, lift


def test_bundles_match_brute_force_association_rules(spark, either_size):
    rng = random.Random(0)
    codes = ["A1", "a1", " A1", "", "A1+B1", "B1", "é", "Ａ", "🙂"]
    visits = [
        rng.choices(codes, range(9, 0, -1), k=rng.randint(1, 7)) for _ in range(300)
    ]
    incomplete_lines = [
        claim_line(None),
        claim_line(1, None),
        claim_line(1, 999, None),
        claim_line(1, 1, "B1", treated=None),
    ]
    bundles_df = find_procedure_bundles(
        make_claims_df(spark, [*make_visit_lines(visits), *incomplete_lines]), 0.02
    )
    assert_rows(bundles_df, brute_force_association_rules(visits, Fraction(2, 100)))


@pytest.mark.parametrize(
    "n_visits, expected", [(2000, [("H1", "I1"), ("I1", "H1")]), (2001, [])]
)
def test_default_min_support_threshold_is_inclusive(spark, n_visits, expected):
    visits = (
        [["H1", "I1"]] * 2
        + [["A1", "B1"] * 3]
        + [[f"rare{i}"] for i in range(n_visits - 3)]
    )
    bundles_df = find_procedure_bundles(make_claims_df(spark, make_visit_lines(visits)))
    assert_rows(bundles_df, expected, ["given_codes", "added_code"])


def test_min_support_is_not_inflated_by_floating_point_error(spark):
    items_df = spark.range(100).selectExpr("id", "if(id < 7, -1, id) AS item")
    assert collect_rows(
        frequent_itemsets(items_df, ["id"], "item", 0.07).counts.frame
    ) == [([-1], 7)]


def test_bundle_size_is_unbounded_and_large_visits_avoid_combinatorial_explosion(spark):
    large_bundle = [f"L{i}" for i in range(8)]
    common_codes = [f"C{i}" for i in range(60)]
    all_codes = [*large_bundle, *common_codes, *(f"rare{i}" for i in range(700))]
    visits = [
        all_codes,
        large_bundle,
        large_bundle,
        *([code] for code in common_codes * 3),
    ]
    bundles_df = find_procedure_bundles(
        make_claims_df(spark, make_visit_lines(visits)), Fraction(3, len(visits))
    )
    size_counts = Counter(
        size for size, n_visits in collect_rows(bundles_df, "bundle_size", "n_visits")
    )
    assert size_counts == {
        size: size * len(list(combinations(large_bundle, size))) for size in range(2, 9)
    }


def test_baskets_are_grouped_once_without_collect_set(spark):
    items_df = spark.range(900).selectExpr("id DIV 3 AS item", "id % 3 AS bit")
    with recorded_plans() as plans:
        result = frequent_itemsets(items_df, ["item"], "bit", 0.5)
    subsets = [
        list(subset) for size in (1, 2, 3) for subset in combinations(range(3), size)
    ]
    assert_rows(result.counts.frame, [(subset, 300) for subset in subsets])
    all_plans = "".join(plans)
    assert all_plans.count("Range (0, 900") == 2 and "collect_set" not in all_plans
    assert_scalable(all_plans)


@pytest.mark.parametrize("max_bits", [129, 130])
def test_multiword_bitmask_and_collect_set_fallback_count_all_codes(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr(itemsets, "_MAX_BITS", max_bits)
    visits = [[f"C{i:03}", f"C{(i + 1) % 130:03}"] for i in range(130)] * 2 + [["rare"]]
    min_support = Fraction(2, len(visits))
    with recorded_plans() as plans:
        bundles_df = find_procedure_bundles(
            make_claims_df(spark, make_visit_lines(visits)), min_support
        )
    assert_rows(bundles_df, brute_force_association_rules(visits, min_support))
    assert ("collect_set" in "".join(plans)) == (max_bits < 130)


def test_heavily_duplicated_line_does_not_suppress_bundles(spark):
    visits = [["A1"] * 2000, ["H1", "I1"], ["H1", "I1"], ["H1"]]
    bundles_df = find_procedure_bundles(
        make_claims_df(spark, make_visit_lines(visits)), 0.5
    )
    assert_rows(
        bundles_df, [("H1", "I1", 2, 2, 2 / 3, 4 / 3), ("I1", "H1", 2, 2, 1.0, 4 / 3)]
    )


def test_returns_no_bundles_without_valid_visits(spark):
    assert find_procedure_bundles(make_claims_df(spark, [claim_line(None)])).isEmpty()


@pytest.mark.parametrize("share", [0, -0.1, 1.5])
def test_rejects_out_of_range_min_support(spark, share):
    with pytest.raises(ValueError, match="min_support"):
        find_procedure_bundles(make_claims_df(spark, []), share)
