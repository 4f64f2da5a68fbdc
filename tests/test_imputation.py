import random
from statistics import median_low, multimode
from claimsieve.operators.quantiles import lower_medians
from claimsieve.sources import queries
from claimsieve.sources.imputation import impute_claims
from tests.support import (
    assert_rows,
    make_claims_df,
    claim_line,
    to_decimal,
    get_physical_plan,
    recorded_plans,
    table,
)

TARIFF = {"A1": to_decimal("18.50"), "C1": None}


def brute_force_imputation(lines):
    def coalesce_with_source(**candidates):
        non_null = (
            (value, source) for source, value in candidates.items() if value is not None
        )
        return next(non_null, (None, "missing"))

    for member, provider, code, paid, treated, billed, specialism, party in lines:
        provider_lines = [
            row for row in lines if provider is not None and row[1] == provider
        ]
        provider_rates, code_rates = (
            [
                row[3]
                for row in rows
                if code is not None and row[2] == code and (row[3] or 0) > 0
            ]
            for rows in (provider_lines, lines)
        )
        paid, paid_source = coalesce_with_source(
            given=paid,
            tariff=TARIFF.get(code),
            provider=median_low(provider_rates or [None]),
            code=median_low(code_rates or [None]),
        )
        modal_specialism = min(
            multimode(row[6] for row in provider_lines if row[6] is not None),
            default=None,
        )
        specialism, specialism_source = coalesce_with_source(
            given=specialism, provider=modal_specialism
        )
        yield member, provider, code, paid, treated, billed, specialism, party, paid_source, specialism_source


def test_impute_claims_matches_brute_force(spark, either_size):
    rng = random.Random(0)
    options = {
        "provider": [None, *range(30)],
        "code": [None, "A1", "C1", "C1", "C1", "c1", "", "é"],
        "paid": [None, None, None, 0, -5, *range(1, 7)],
        "specialism": [None, 1, 2, 3],
    }
    lines = [
        claim_line(**{name: rng.choice(options[name]) for name in options})
        for _ in range(400)
    ]
    lines += [
        *lines[:30],
        claim_line(99, code="Z9", paid=None, specialism=None),
        (None,) * 8,
    ]
    expected = list(brute_force_imputation(lines))
    assert {row[8] for row in expected} == {
        "given",
        "tariff",
        "provider",
        "code",
        "missing",
    }
    imputed = impute_claims(
        make_claims_df(spark, lines), table(spark, "tariff", TARIFF.items())
    )
    assert_rows(imputed, expected)


def test_lower_medians_range_partitions_skewed_group(spark, nothing_is_small):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id < 80000, NULL, id % 2) AS code", "id", "2 AS n"
    )
    with recorded_plans() as plans:
        medians = lower_medians(skewed_df, "id", ["code"], "n")
    assert_rows(medians, [(None, 39_999), (0, 84_998), (1, 84_999)])
    plan_text = "".join([*plans, get_physical_plan(medians)])
    assert "rangepartitioning(code" in plan_text and "collect_list" not in plan_text
