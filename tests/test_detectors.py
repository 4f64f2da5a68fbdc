"""Test each detector on small inputs with hand-computed expected results."""

import pytest

from claimsieve import STANDARD_SETTINGS, detectors, run_detectors, validate_settings
from claimsieve.detectors.hits import MODELS
from claimsieve.detectors.outliers import find_member_outliers
from claimsieve.detectors.settings import validate_saved_settings
from claimsieve.schemas import HITS_SCHEMA
from tests.support import (
    MONDAY,
    SATURDAY,
    assert_rows,
    make_claims_df,
    claim_line,
    collect_rows,
    table,
)

FINDING_COLUMNS = ["provider_id", "score", "monetary"]
AMOUNT_BY_PROVIDER = dict(enumerate([10, 20, 30, 40, 100], start=1))


def make_off_day_claims(spark, off_day_lines, n_lines):
    return make_claims_df(
        spark,
        [
            claim_line(provider, treated=SATURDAY if i < n_off_day else MONDAY)
            for provider, n_off_day in enumerate(off_day_lines, start=1)
            for i in range(n_lines)
        ],
    )


def make_monthly_lines(provider, amounts):
    return [
        claim_line(provider, paid=paid, treated=f"2016-{month:02d}-15")
        for month, paid in enumerate(amounts, 1)
    ]


@pytest.mark.parametrize(
    "rule, score, money",
    [("p90", 0.521739, 48), ("p95", 0.206897, 24), ("iqr", 0.75, 60)],
)
def test_cost_per_member(spark, rule, score, money):
    lines = [
        claim_line(provider, paid=paid) for provider, paid in AMOUNT_BY_PROVIDER.items()
    ]
    lines += [
        claim_line(5, member=2, paid=100),
        claim_line(1, member=None, paid=9999),
        claim_line(1, paid=9999, specialism=None),
    ]
    assert_rows(
        detectors.cost_per_member(make_claims_df(spark, lines), rule=rule),
        [(5, score, money)],
        FINDING_COLUMNS,
    )


def test_equal_costs_are_not_flagged_regardless_of_member_count(spark):
    lines = [
        claim_line(size, member, paid="39.60")
        for size in range(1, 30)
        for member in range(size)
    ]
    assert_rows(detectors.cost_per_member(make_claims_df(spark, lines), rule="iqr"), [])


def test_weekends_holidays_all_mode_flags_any_off_day_claim(spark):
    hits = detectors.weekends_holidays(
        make_off_day_claims(spark, [1, 3, 0], 4), mode="all"
    )
    assert_rows(hits, [(1, 0.5, 10), (2, 1.5, 30)], FINDING_COLUMNS)


def test_weekends_holidays_baseline_excludes_providers_without_off_day_claims(spark):
    hits = detectors.weekends_holidays(
        make_off_day_claims(spark, [1] * 9 + [9] + [0] * 5, 10)
    )
    assert_rows(hits, [(10, 1, 19.263202)], FINDING_COLUMNS)


@pytest.mark.parametrize("off_day_lines", [[9, 0], [1] * 7], ids=["alone", "all equal"])
def test_weekends_holidays_returns_no_hits_without_variance(spark, off_day_lines):
    assert_rows(
        detectors.weekends_holidays(make_off_day_claims(spark, off_day_lines, 10)), []
    )


def test_holidays_are_configurable(spark):
    claims = make_claims_df(
        spark, [claim_line(1, treated=MONDAY), claim_line(2, treated="2016-08-10")]
    )
    assert_rows(
        detectors.weekends_holidays(claims, mode="all"), [(2, 1, 10)], FINDING_COLUMNS
    )
    assert_rows(
        detectors.weekends_holidays(claims, mode="all", holidays=[MONDAY]),
        [(1, 1, 10)],
        FINDING_COLUMNS,
    )


def test_rising_revenue_excludes_zero_mean_slope(spark):
    lines = [
        row
        for provider in range(1, 10)
        for row in make_monthly_lines(provider, [100] * 12)
    ]
    lines += make_monthly_lines(10, [100] * 6 + [300] * 6) + make_monthly_lines(
        11, ["0.10", "0.30", "-1.30"]
    )
    assert_rows(
        detectors.rising_revenue(make_claims_df(spark, lines)),
        [(10, 1.333333, 0)],
        FINDING_COLUMNS,
    )


def test_rising_revenue_ignores_uniform_growth(spark):
    lines = [
        row
        for provider in range(1, 8)
        for row in make_monthly_lines(provider, [provider, 3 * provider] * 6)
    ]
    assert_rows(detectors.rising_revenue(make_claims_df(spark, lines)), [])


def test_seasonality(spark):
    january = {"paid": 1, "treated": "2016-01-11"}
    march = {"paid": 1, "treated": "2016-03-11"}
    lines = (
        [claim_line(1, **january)] * 100
        + [claim_line(2, **january)] * 100
        + [claim_line(2, **march)] * 200
    )
    assert_rows(
        detectors.seasonality(make_claims_df(spark, lines)),
        [(1, 9, 0)],
        FINDING_COLUMNS,
    )


def test_combination_codes(spark):
    lines = [claim_line(1, code=code, paid=None) for code in ("H1", "H1", "I1")]
    lines += [
        claim_line(2, member, code) for member in range(3) for code in ("H1", "I1")
    ]
    lines += [
        claim_line(3, code="H1"),
        claim_line(3, code="I1", treated=SATURDAY),
        claim_line(3, code="I1 "),
        claim_line(3, code="i1"),
    ]
    lines += [claim_line(4, None, "H1"), claim_line(4, None, "I1")]
    assert_rows(
        detectors.combination_codes(make_claims_df(spark, lines)),
        [(1, 0.5, 34), (2, 1.5, 102)],
        FINDING_COLUMNS,
    )


def test_periodic_often(spark):
    visit_days = {
        (1, 1): [1, 2, 3, 3],
        (2, 1): [1, 2, 3, 4],
        (2, 2): [1, 2, 3],
        (3, 1): [5, 6],
    }
    lines = [
        claim_line(*provider_member, "B2", treated=f"2016-02-0{day}")
        for provider_member, days in visit_days.items()
        for day in days
    ]
    claims = make_claims_df(
        spark, [*lines, claim_line(3, 1, " B1"), claim_line(3, 1, "b1")]
    )
    assert_rows(
        detectors.periodic_often(claims), [(1, 0.5, 23), (2, 1.5, 69)], FINDING_COLUMNS
    )
    assert_rows(
        detectors.periodic_often(claims, max_number=3, unit_loss=5),
        [(2, 1, 5)],
        FINDING_COLUMNS,
    )


@pytest.mark.parametrize(
    "mode, rule, money",
    [("price", "p90", 24), ("price", "iqr", 30), ("number", "p90", 0)],
)
def test_fraction_expensive(spark, mode, rule, money):
    lines = [
        claim_line(provider, code="A2" if cumulative_paid < expensive_paid else "G1")
        for provider, expensive_paid in AMOUNT_BY_PROVIDER.items()
        for cumulative_paid in range(0, 100, 10)
    ]
    claims = make_claims_df(
        spark,
        [
            *lines,
            claim_line(5, code="FX", paid=5000),
            claim_line(5, code="A²", paid=5000),
        ],
    )
    assert_rows(
        detectors.fraction_expensive(claims, mode=mode, rule=rule),
        [(5, 1, money)],
        FINDING_COLUMNS,
    )


@pytest.mark.parametrize("rule, money", [("p90", 48), ("iqr", 60)])
def test_freely_billed(spark, rule, money):
    lines = [
        claim_line(provider, code="C1", paid=paid)
        for provider, paid in AMOUNT_BY_PROVIDER.items()
    ] * 2
    assert_rows(
        detectors.freely_billed(make_claims_df(spark, lines), rule=rule),
        [(5, 1, money)],
        FINDING_COLUMNS,
    )


def test_freely_billed_overall_grouping_compares_across_specialisms(spark):
    claims = make_claims_df(
        spark,
        [
            claim_line(provider, code="F1", paid=paid, specialism=provider)
            for provider, paid in AMOUNT_BY_PROVIDER.items()
        ],
    )
    assert_rows(detectors.freely_billed(claims), [])
    assert_rows(
        detectors.freely_billed(claims, grouping="overall"),
        [(5, 1, 30)],
        FINDING_COLUMNS,
    )


def test_billing_pattern_outlier_has_null_score_when_peers_are_identical(spark):
    lines = [
        claim_line(size, code=code, paid=paid)
        for size in range(1, 8)
        for code, paid in [("A1", "10.10"), ("B1", "20.20")] * size
    ]
    hits = detectors.billing_pattern(
        make_claims_df(spark, [*lines, claim_line(99, code="C1")])
    )
    assert_rows(hits, [(99, None, 0)], FINDING_COLUMNS)


def test_billing_pattern_returns_no_hits_without_clusters(spark):
    assert_rows(
        detectors.billing_pattern(
            make_claims_df(spark, [claim_line(1, code="A1"), claim_line(2, code="B1")])
        ),
        [],
    )


def test_member_outliers_must_strictly_exceed_upper_limit(spark):
    amounts = {
        1: ["0.10", "0.20", "0.25", "0.30", "0.45"],
        2: ["0.10", "0.20", "0.25", "0.30", "0.46"],
    }
    lines = [
        claim_line(1, member, paid=paid, specialism=specialism)
        for specialism in amounts
        for member, paid in enumerate(amounts[specialism])
    ]
    outliers = find_member_outliers(make_claims_df(spark, lines))
    assert_rows(
        outliers,
        [(2, 4, 0.45, 0.05)],
        ["prov_specialism", "member_id", "upper_limit", "spread_score"],
    )


def test_run_without_hits_returns_empty_df_with_hits_schema(spark):
    hits = run_detectors(make_claims_df(spark, [claim_line()]))
    assert hits.dtypes == list(HITS_SCHEMA.items())
    assert hits.isEmpty()


def test_run_detectors_filters_by_year(spark):
    claims = make_claims_df(
        spark, [claim_line(1, treated=SATURDAY), claim_line(2, treated="2017-01-07")]
    )
    hits = run_detectors(claims, {"weekends": {"weight": 3, "mode": "all"}}, year=2017)
    assert_rows(hits, [(2, MODELS["weekends"], 1, 10, 3)])


def big_bills(claims, *, weight, above):
    columns = [
        "provider_id",
        "'Big bill' AS model",
        "1D AS score",
        "double(paid_amt) AS monetary",
    ]
    return claims.where(f"paid_amt > {above}").selectExpr(
        *columns, f"double({weight}) AS weight", "member_id"
    )


def test_custom_detector_runs_alongside_builtin_detectors(spark):
    claims = make_claims_df(
        spark, [claim_line(1, paid=500), claim_line(2, treated=SATURDAY)]
    )
    settings = {
        "big": {"weight": 2, "above": 100},
        "weekends": {"weight": 1, "mode": "all"},
    }
    expected = [(1, "Big bill", 1, 500, 2), (2, MODELS["weekends"], 1, 10, 1)]
    assert_rows(run_detectors(claims, settings, {"big": big_bills}), expected)


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda hits: hits.drop("score"), "score double"),
        (
            lambda hits: hits.withColumn("monetary", hits.monetary.cast("int")),
            "monetary double",
        ),
        (lambda hits: hits.collect(), "not a DataFrame"),
    ],
)
def test_custom_detector_output_must_match_hits_schema(spark, spoil, complaint):
    custom_detectors = {
        "big": lambda claims, weight: spoil(big_bills(claims, weight=weight, above=0))
    }
    with pytest.raises(ValueError, match=complaint):
        run_detectors(
            make_claims_df(spark, [claim_line()]),
            {"big": {"weight": 1}},
            custom_detectors,
        )


@pytest.mark.parametrize(
    "settings, complaint",
    [
        ({}, "no detector"),
        ({"travel": {"weight": 1}}, "travel"),
        ({"seasonality": {}}, "missing weight"),
        ({"seasonality": {"weight": float("nan")}}, "weight"),
        ({"seasonality": {"weight": -1}}, "weight"),
        ({"seasonality": {"weight": 1, "colour": "red"}}, "colour"),
        ({"seasonality": {"weight": 1, "threshold": "high"}}, "threshold"),
        ({"billing": {"weight": 1, "eps": 0}}, "eps"),
        ({"combination": {"weight": 1, "codes": ["H1"]}}, "codes"),
        (
            {"weekends": {"weight": 1, "mode": "all", "holidays": ["2016-02-30"]}},
            "holidays",
        ),
        ({"costs": {"weight": 1, "grouping": "overall"}}, "missing rule"),
        ({"costs": {"weight": 1, "grouping": "Overall", "rule": "p90"}}, "grouping"),
        (
            {"freely_billed": {**STANDARD_SETTINGS["freely_billed"], "rule": "p95"}},
            "rule",
        ),
        ({"periodic_often": {"weight": 1, "max_number": 1.5}}, "max_number"),
    ],
)
def test_invalid_settings_are_rejected_before_reading_claims(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_detectors(None, settings)


def test_custom_detector_cannot_reuse_builtin_name():
    with pytest.raises(ValueError, match="built-in"):
        validate_settings(STANDARD_SETTINGS, {"costs": big_bills})


def test_validate_saved_settings_returns_first_matching_verdict(spark):
    verdict_by_setting = {
        ("fine", "periodic_often", 0.0, "needless", None, None, 0): ("ok", True),
        ("broken", "billing", 1.0, None, None, None, None): ("ok", False),
        ("broken", "Costs", None, None, None, None, None): ("unknown_detector", False),
        ("broken", "costs", float("inf"), None, None, None, None): (
            "bad_weight",
            False,
        ),
        ("broken", "seasonality", float("nan"), None, None, None, None): (
            "bad_weight",
            False,
        ),
        ("broken", "weekends", 1.0, None, None, None, None): ("bad_option", False),
        ("broken", "periodic_often", 1.0, None, None, None, -1): ("bad_option", False),
    }
    validated = validate_saved_settings(
        table(spark, "detector_settings", verdict_by_setting)
    )
    actual = collect_rows(validated, "profile_name", "detector", "verdict", "runnable")
    assert sorted(actual) == sorted(
        (*row[:2], *verdict) for row, verdict in verdict_by_setting.items()
    )


@pytest.mark.parametrize("rule", ["p90", "p95", "iqr"])
def test_cost_per_member_keeps_cent_precision_for_large_amounts(spark, rule):
    lines = [claim_line(provider, paid="10000000000000.00") for provider in range(20)]
    claims = make_claims_df(spark, [*lines, claim_line(20, paid="10000000000000.01")])
    assert_rows(detectors.cost_per_member(claims, rule=rule), [(20,)], ["provider_id"])
