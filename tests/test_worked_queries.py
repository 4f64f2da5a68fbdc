"""Test named queries on small datasets against hand-calculated results."""

import pytest

from claimsieve.catalog import discover_queries
from claimsieve.features.mix import get_share_columns
from claimsieve.functions.dates import quarter_ends
from tests.support import (
    MONDAY,
    SATURDAY,
    add_parquet_file,
    assert_rows,
    day,
    claim_line,
    to_decimal,
)

HOLIDAY = "2016-08-10"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table_name, rows in tables.items():
            add_parquet_file(tmp_path, table_name, rows)
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_claim_features_handle_edge_case_codes_and_dates(run):
    lines = [
        *[claim_line(code="A2", treated=HOLIDAY)] * 2,
        claim_line(code="é1x", treated="2016-02-29", paid=None),
        claim_line(code="", treated=SATURDAY, paid=None),
        claim_line(code="A٣", treated="2016-11-01"),
        claim_line(code=None, treated=None),
    ]
    expected = [
        *[("A", 2, True, 8, 3, True, 10)] * 2,
        ("é", 1, False, 2, 0, False, 0),
        ("", None, None, 3, 1, True, None),
        ("A", None, None, 11, 5, False, 0),
        (None,) * 7,
    ]
    assert_rows(
        run("claim_features", claims=lines),
        [claim + features for claim, features in zip(lines, expected)],
    )


def test_tariff_lookup_distinguishes_free_rates_from_unlisted_codes(run):
    expected_prices = {
        claim_line(paid="12.50"): ("fixed", 10, to_decimal("2.50")),
        claim_line(paid=None): ("fixed", 10, None),
        claim_line(code="C1"): ("free", None, None),
        **{
            claim_line(code=code): ("unlisted", None, None)
            for code in ("a1", "A1 ", None)
        },
    }
    actual_df = run(
        "tariff_lookup",
        claims=[*expected_prices] * 2,
        tariff=[("A1", to_decimal(10)), ("C1", None)],
    )
    assert_rows(
        actual_df, [claim + price for claim, price in expected_prices.items()] * 2
    )


def test_custom_detector_flags_payments_above_tariff_alongside_builtin_rules(run):
    lines = [
        *[claim_line(1, paid=11)] * 3,
        claim_line(2, paid="10.01"),
        claim_line(3),
        claim_line(3, paid=None),
    ]
    lines += [
        claim_line(None, paid=99),
        *(claim_line(3, code=code, paid=99) for code in ("C1", "H1", "I1")),
    ]
    expected = [
        (1, "Paid above tariff", 1.5, 3, 1),
        (2, "Paid above tariff", 0.5, 0.01, 1),
        (3, "Combination codes", 1, 34, 1),
    ]
    tariff = [("A1", to_decimal(10)), ("C1", None)]
    assert_rows(run("custom_detector", claims=lines, tariff=tariff), expected)


def test_detects_off_cycle_billing(run):
    friday = "2016-03-11"
    cycles = [
        (1, "month_end", None),
        (2, "week_end", 9),
        (3, "batch", None),
        (4, "lag", 2),
    ]
    cycles += [(5, "lag", None), (6, "Month_end", None)]
    lines = [
        claim_line(1, billed="2016-03-31"),
        *[claim_line(1, treated="2016-02-01", billed=friday)] * 2,
        claim_line(1, None, billed=friday, paid=5),
        claim_line(2, treated=friday),
        claim_line(3, billed=friday),
        claim_line(3, paid=None),
        claim_line(3, treated=friday),
        claim_line(4, billed="2016-03-09"),
        *(claim_line(provider_id, billed=friday) for provider_id in (4, 5, 6, 7)),
    ]
    batches = [(3, day(MONDAY)), (3, day(friday)), (3, day(friday)), (3, None)]
    actual_df = run(
        "off_cycle_billing",
        claims=lines,
        billing_cycles=cycles,
        billing_batches=batches,
    )
    expected = [
        (1, friday, 1, 2, 1, 25),
        (3, MONDAY, 1, 0, 1, 0),
        (4, friday, 0, 1, 1, 10),
    ]
    assert_rows(
        actual_df,
        [
            (provider_id, day(billed), *counts)
            for provider_id, billed, *counts in expected
        ],
    )


def test_detects_duplicate_payments_within_a_visit(run):
    lines = [
        claim_line(),
        claim_line(party="Patient"),
        claim_line(billed=HOLIDAY),
        claim_line(paid=-10),
        claim_line(paid=11),
    ]
    lines += [
        claim_line(member=2, paid=7),
        claim_line(2, None),
        claim_line(2, paid=0),
        claim_line(2, code=None),
    ] * 2
    assert_rows(run("repeated_billing", claims=lines), [(1, 3, 27, 2, 0.5)])


def test_returns_evidence_lines_for_all_three_rules(run):
    pair_lines = [
        claim_line(code="H1"),
        claim_line(code="H1"),
        claim_line(code="I1", paid=None),
    ]
    periodic_lines = [
        claim_line(code="B1", treated=f"2016-06-0{day_of_month}")
        for day_of_month in (1, 1, 2, 3, 3)
    ]
    # With ten providers at an off-day share of 1/2, a share of 1 is about three standard
    # deviations above the mean.
    baseline_lines = [
        claim_line(provider_id, treated=treated)
        for provider_id in range(10, 20)
        for treated in (MONDAY, SATURDAY)
    ]
    outlier_lines = [
        claim_line(9, treated=HOLIDAY),
        claim_line(9, treated=SATURDAY, paid=None),
    ]
    unpaired_lines = [
        claim_line(member=None, code="H1"),
        claim_line(member=None, code="I1"),
        claim_line(1, 2, "H1"),
    ]
    lines_by_reason = {
        "pair": pair_lines,
        "periodic": periodic_lines[3:],
        "off_day": outlier_lines[:1],
    }
    actual_df = run(
        "rule_evidence_lines",
        claims=pair_lines
        + periodic_lines
        + baseline_lines
        + outlier_lines
        + unpaired_lines,
    )
    assert_rows(
        actual_df,
        [
            (*claim, reason)
            for reason in lines_by_reason
            for claim in lines_by_reason[reason]
        ],
    )


def test_cost_flags_use_only_claims_billed_as_of_each_quarter_end(run):
    lines = [
        claim_line(1),
        claim_line(2, paid=20),
        claim_line(3, paid=30, billed="2016-03-31"),
    ]
    lines += [
        claim_line(1, paid=70, billed="2016-07-01"),
        claim_line(2, paid=999, billed="2017-01-01"),
    ]
    # Costs of 10, 20, 30 give a threshold of 28; from Q3, costs of 80, 20, 30 give 70.
    q1_end, q2_end, q3_end, q4_end = quarter_ends(2016)
    expected = [(as_of, 1, 3, 2 / 8, 2, q1_end) for as_of in (q1_end, q2_end)]
    expected += [(as_of, 1, 1, 10 / 40, 10, q3_end) for as_of in (q3_end, q4_end)]
    assert_rows(run("cost_flags_by_quarter", claims=lines), expected)


def test_scorecard_excludes_nulls_independently_per_metric(run):
    lines = [
        claim_line(code="C2", paid=30, treated=SATURDAY),
        claim_line(code="I1"),
        claim_line(code="H1", paid=None),
        claim_line(member=None, code=None, paid=5),
        *(claim_line(member=2, code=code, treated=None) for code in ("H1", "I1", "B1")),
        *(
            claim_line(
                member=3, code="B1", paid=None, treated=f"2016-06-0{day_of_month}"
            )
            for day_of_month in (1, 2, 3, 3)
        ),
        claim_line(2, paid=None),
        claim_line(None),
    ]
    expected = [
        (1, 11, 70 / 2, 1 / 3, 30 / 70, 50 / 3, 1, 1),
        (2, 1, None, None, None, None, 0, 0),
    ]
    assert_rows(run("provider_scorecard", claims=lines), expected)


def test_wide_revenue_mix_handles_refunds_and_unknown_codes(run):
    lines = [
        claim_line(),
        claim_line(),
        claim_line(code="I1", paid=-30),
        claim_line(code="a1"),
        claim_line(code=""),
    ]
    lines += [claim_line(code=None), claim_line(2), claim_line(2, paid=-10)]
    shares = dict.fromkeys(get_share_columns(), 0) | {
        "share_a1": 2,
        "share_i1": -3,
        "share_other": 2,
    }
    assert_rows(run("revenue_mix_wide", claims=lines), [(1, *shares.values())])


def test_provider_specialisms_handle_multiple_and_null_values(run):
    lines = [
        claim_line(),
        claim_line(),
        claim_line(specialism=9),
        claim_line(2, specialism=None),
        claim_line(None),
    ]
    assert_rows(run("provider_specialisms", claims=lines), [(1, 1, 2, 2), (1, 9, 1, 2)])


def test_pooled_free_rates_average_over_all_three_code_families(run):
    lines = [
        claim_line(provider_id, code="C1", paid=10 * provider_id)
        for provider_id in (1, 2, 3, 4)
    ]
    lines += [
        claim_line(5, code="F1", paid=50),
        claim_line(5, code="I1", paid=150, specialism=None),
    ]
    lines += [claim_line(1, code=code, paid=999) for code in ("c1", " C1", "A1")]
    # Provider 5 averages 100 overall but 50 within its specialism; the others range from 10 to 40.
    hits = [
        ("overall", "p90", 0, 48),
        ("overall", "iqr", 0, 60),
        ("specialism", "p90", 1, 4),
    ]
    actual_df = run("freely_billed_options", claims=lines).where(
        "detector_mode = 'pooled'"
    )
    assert_rows(
        actual_df,
        [
            (grouping, "pooled", rule, "X", group_id, 5, 1, loss)
            for grouping, rule, group_id, loss in hits
        ],
    )


# Five providers bill only A1, five bill only B1 and one bills both equally.
# The last has zero revenue and therefore no revenue mix.
TWO_CLUSTERS = [
    *(
        claim_line(provider_id, paid=paid)
        for provider_id, paid in enumerate([10, 20, 30, 40, 100])
    ),
    *(
        claim_line(provider_id, code="B1", paid=500, specialism=2)
        for provider_id in range(5, 10)
    ),
    claim_line(10, paid=900, specialism=3),
    claim_line(10, code="B1", paid=900, specialism=2),
    claim_line(11, paid=0, specialism=None),
]


def test_peer_groups_exclude_noise_points_and_null_specialisms(run):
    expected = [("overall", provider_id, 0) for provider_id in range(12)] + [
        ("specialism", 10, 2)
    ]
    expected += [
        ("specialism", provider_id, provider_id // 5 + 1) for provider_id in range(11)
    ]
    expected += [
        ("learned", provider_id, provider_id // 5) for provider_id in range(10)
    ]
    assert_rows(run("peer_groups", claims=TWO_CLUSTERS), expected)


def test_only_largest_radius_merges_clusters(run):
    expected = [("scaled", eps, 2, 10, 0, 1, 5) for eps in (0.125, 0.25, 0.5)]
    actual_df = run("cluster_radius_sweep", claims=TWO_CLUSTERS)
    assert_rows(actual_df, [*expected, ("plain", 2, 1, 11, 0, 0, 11)])


def test_cost_outliers_are_detected_within_learned_clusters(run):
    thresholds = {"p90": 76, "p95": 88, "iqr": 70}
    expected = [
        (rule, 4, 0, (100 - threshold) / (threshold - 30), 100 - threshold)
        for rule, threshold in thresholds.items()
    ]
    assert_rows(run("cost_per_member_learned_peers", claims=TWO_CLUSTERS), expected)


def test_pattern_report_score_is_null_for_zero_radius_cluster(run):
    expected = [
        (provider_id, 1, 0.5**0.5, 0, 0, 0, False, None) for provider_id in range(5)
    ]
    expected += [
        (provider_id, 2, -(0.5**0.5), 0, 0, 1, False, None)
        for provider_id in range(5, 10)
    ]
    actual_df = run("billing_pattern_report", claims=TWO_CLUSTERS)
    assert_rows(actual_df, [*expected, (10, 2, 0, 0, 0, -1, True, None)])
