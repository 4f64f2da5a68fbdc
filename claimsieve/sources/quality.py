"""Data quality checks for the completeness and value ranges that the detectors assume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.dates import CLAIMS_YEAR
from claimsieve.operators.joins import lookup_join
from claimsieve.schemas import CLAIMS_SCHEMA
from claimsieve.sources.store import publish_all


def get_failure_conditions(year: int = CLAIMS_YEAR) -> dict[str, str]:
    """Map each check name to the SQL predicate that is true when a line fails the check."""
    return {
        **{f"null_{name}": f"{name} IS NULL" for name in CLAIMS_SCHEMA},
        "unlisted_code": "procedure_code IS NOT NULL AND listed IS NULL",
        "amount_not_positive": "paid_amt <= 0",
        "outside_year": f"year(treatment_date) <> {int(year)}",
        "billed_before_treatment": "billing_date < treatment_date",
        "unknown_specialism": "prov_specialism NOT IN (1, 2, 3)",
        "unknown_party": "billing_party NOT IN ('Provider', 'Patient')",
    }


def with_failed_checks(
    claims: DataFrame, tariff: DataFrame, year: int = CLAIMS_YEAR
) -> DataFrame:
    """Add ``failed_checks``: the names of the checks that the line fails, or null if all pass."""
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in get_failure_conditions(year).items()
    )
    tariff_codes = tariff.selectExpr("procedure_code", "true AS listed")
    return lookup_join(claims, tariff_codes, "procedure_code", "left").selectExpr(
        *claims.columns,
        f"split(nullif(concat_ws(',', {checks_sql}), ''), ',') AS failed_checks",
    )


def check_quality(
    claims: DataFrame, tariff: DataFrame, output: str, year: int = CLAIMS_YEAR
) -> DataFrame:
    """Publish the ``passed`` and ``quarantined`` lines; return ``n_failed`` per ``check_name``.

    The last row, ``any``, counts the lines that fail at least one check.
    """
    checked = with_failed_checks(claims, tariff, year)
    is_valid = F.isnull("failed_checks")
    passed = checked.where(is_valid).drop("failed_checks")
    failed = checked.where(~is_valid)
    quarantined = publish_all(output, passed=passed, quarantined=failed)["quarantined"]
    count_exprs = (
        f"count_if(array_contains(failed_checks, '{name}')) AS {name}"
        for name in get_failure_conditions(year)
    )
    failure_counts = quarantined.selectExpr(*count_exprs, "count(*) AS `any`")
    return failure_counts.unpivot([], None, "check_name", "n_failed")
