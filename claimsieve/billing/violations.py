"""Detect duplicate billing and procedures billed together or too close in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.features.rollups import complete
from claimsieve.functions.numbers import total
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.quantiles import relative_to_median
from claimsieve.schemas import TOTAL_TYPE, VISIT_KEY


def find_code_rule_violations(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the violating visit count, loss and median-normalized score per rule and provider.

    A visit violates a rule if it contains ``second_code`` and the same provider billed the same
    member for ``first_code`` between ``min_days`` and ``max_days`` earlier. To avoid a self-join on
    visits, each first code defines an exclusion interval, and a running maximum of the interval
    end dates identifies the second codes that fall within one.
    """
    key_cols = ["member_id", "provider_id", "rule_id"]
    window = (
        Window.partitionBy(*key_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    violation_counts = (
        lookup_join(
            complete(claims, *VISIT_KEY), _expand_rules_by_code(rules), "procedure_code"
        )
        .groupBy(*key_cols, F.expr("unix_date(treatment_date) + ban_from AS day"))
        .agg(
            F.expr("max(unix_date(treatment_date) + ban_until) AS banned_until"),
            F.expr("any(ban_until IS NULL) AS has_second_code"),
        )
        .withColumn("banned_until", F.max("banned_until").over(window))
        .where("has_second_code AND day <= banned_until")
        .groupBy("rule_id", "provider_id")
        .agg(F.expr("count(*) AS n_visits"))
    )
    scored = relative_to_median(violation_counts, "n_visits", "score", ["rule_id"])
    return lookup_join(scored, rules, "rule_id").selectExpr(
        "rule_id",
        "provider_id",
        "n_visits",
        "score",
        f"CAST(n_visits * unit_loss AS {TOTAL_TYPE}) AS monetary",
    )


def _expand_rules_by_code(rules: DataFrame) -> DataFrame:
    """Unpivot each rule into a second-code row and one row per first-code exclusion interval.

    The second-code row has a null ``ban_until``. Interval bounds are day offsets from the treatment
    date. When both codes are equal, the interval is split around day 0 so that a treatment does not
    match itself.
    """
    stack_expr = """stack(4,
        second_code, 0L, NULL,
        if(first_code <> second_code, first_code, NULL), bigint(min_days), bigint(max_days),
        if(first_code = second_code, first_code, NULL), bigint(min_days), least(max_days, -1L),
        if(first_code = second_code, first_code, NULL), greatest(min_days, 1L), bigint(max_days)
    ) AS (procedure_code, ban_from, ban_until)"""
    return rules.selectExpr("rule_id", stack_expr).where(
        "ban_until IS NULL OR ban_from <= ban_until"
    )


def repeated_billing(claims: DataFrame) -> DataFrame:
    """Find providers paid more than once for the same procedure and amount within a visit."""
    # COUNT(DISTINCT) shuffles every combination of its arguments, including those with nulls.
    # Nulling both columns collapses a provider's non-duplicate lines into one row per task.
    duplicate_visit_key = (
        "if(extra > 0, member_id, NULL), if(extra > 0, treatment_date, NULL)"
    )
    return (
        complete(claims, *VISIT_KEY, "procedure_code")
        .where("paid_amt > 0")
        .groupBy(*VISIT_KEY, "procedure_code", "paid_amt")
        .agg(F.expr("count(*) - 1 AS extra"))
        .groupBy("provider_id")
        .agg(
            F.expr("sum(extra) AS n_extra"),
            total(F.expr("if(extra > 0, extra * paid_amt, NULL)")).alias("extra_paid"),
            F.expr(f"count(DISTINCT {duplicate_visit_key}) AS n_visits"),
            F.expr("sum(extra) / sum(extra + 1) AS extra_share"),
        )
        .where("n_extra > 0")
    )
