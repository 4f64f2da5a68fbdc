"""Detect business rule violations and retrieve the supporting claim lines."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.hits import MODELS, to_hits, build_violation_hits
from claimsieve.features import lines
from claimsieve.features.rollups import Claims, Rollups
from claimsieve.functions.codes import FORBIDDEN_PAIR, PERIODIC_FAMILY, in_families
from claimsieve.functions.dates import HOLIDAYS, Holidays, is_off_day
from claimsieve.functions.numbers import exceeds
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import materialize
from claimsieve.options import require_choice, require_number
from claimsieve.schemas import CLAIMS_SCHEMA, VISIT_KEY

# Loss per violation: the list prices of H1 and B1, respectively.
LOSS_PER_FORBIDDEN_PAIR = 34
LOSS_PER_PERIODIC_EXCESS = 23

OFF_DAY_MODES = ("all", "too_many")


def combination_codes(
    claims: Claims,
    *,
    codes: Sequence[str] = FORBIDDEN_PAIR,
    unit_loss: float = LOSS_PER_FORBIDDEN_PAIR,
    weight: float = 1.0,
) -> DataFrame:
    """Flag providers who bill both ``codes`` in one visit. Each such visit costs ``unit_loss``."""
    rollups = Rollups.of(claims)
    counts = rollups.summary(lines.pair_counts, codes)
    loss_expr = f"pair_visits * {float(unit_loss)}"
    return build_violation_hits(
        counts, "pair_visits", loss_expr, MODELS["combination"], weight, rollups.norms
    )


def periodic_often(
    claims: Claims,
    *,
    max_number: int = lines.MAX_PERIODIC_TREATMENTS,
    family: str = PERIODIC_FAMILY,
    unit_loss: float = LOSS_PER_PERIODIC_EXCESS,
    weight: float = 1.0,
) -> DataFrame:
    """Flag providers who give a member a periodic treatment on more than ``max_number`` dates."""
    require_number("max_number", max_number, whole=True)
    rollups = Rollups.of(claims)
    model = MODELS["periodic_often"]
    counts = rollups.summary(lines.periodic_counts, max_number, family)
    loss_expr = f"periodic_excess * {float(unit_loss)}"
    return build_violation_hits(
        counts, "periodic_excess", loss_expr, model, weight, rollups.norms
    )


def weekends_holidays(
    claims: Claims,
    *,
    mode: str = "too_many",
    holidays: Holidays = HOLIDAYS,
    sigmas: float = 2.0,
    weight: float = 1.0,
) -> DataFrame:
    """Flag providers who treat on weekends and holidays (off days).

    The score is the provider's share of off-day lines divided by the mean share of flagged
    providers. Mode ``all`` flags any off-day treatment and reports the full off-day amount paid.
    Mode ``too_many`` flags shares more than ``sigmas`` standard deviations above the mean of all
    nonzero shares, and multiplies that amount by the share in excess of the threshold.
    """
    require_choice("mode", mode, OFF_DAY_MODES)
    rollups = Rollups.of(claims)
    flagged = materialize(
        rollups.by_month(holidays)
        .groupBy("provider_id")
        .agg(
            F.expr("sum(off_day_lines) / sum(n_lines) AS share"),
            F.expr("double(sum(off_day_paid)) AS monetary"),
        )
        .where("share > 0")
    )
    if mode == "too_many":
        stddev = F.stddev_samp("share")
        mean = F.when(stddev == 0, F.max("share")).otherwise(F.avg("share"))
        threshold = rollups.norms.value(
            "off_day_limit", flagged.select(mean + sigmas * stddev)
        )
        flagged = flagged.withColumn("upper_limit", threshold).where(
            exceeds("share", "upper_limit")
        )
        flagged = flagged.withColumn(
            "monetary", F.expr("monetary * (share - upper_limit)")
        )
    mean_share = rollups.norms.value("off_day_mean", flagged.select(F.avg("share")))
    flagged = flagged.withColumn("mean_share", mean_share)
    return to_hits(flagged, MODELS["weekends"], weight, score="share / mean_share")


def get_rule_evidence(claims: DataFrame) -> DataFrame:
    """Return the claim lines supporting the three rules' hits under the standard settings.

    A line appears once per applicable ``reason``. All rules share one join key schema, so the full
    claim lines are read and joined only once.
    """
    candidate_filters = {
        "pair": F.col("procedure_code").isin(*FORBIDDEN_PAIR),
        "periodic": in_families([PERIODIC_FAMILY]),
        "off_day": is_off_day() & F.isnotnull("paid_amt"),
    }
    finding_dfs = {
        "pair": lines.pair_visits(claims),
        "periodic": lines.periodic_overruns(claims).drop("n_dates", "n_excess"),
        "off_day": weekends_holidays(claims).select("provider_id"),
    }
    join_keys = {
        reason: _finding_key(reason, df.columns) for reason, df in finding_dfs.items()
    }
    findings = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            df.withColumn("finding", join_keys[reason]).drop(*VISIT_KEY)
            for reason, df in finding_dfs.items()
        ),
    )
    candidate_keys = F.array(
        *(F.when(candidate_filters[reason], key) for reason, key in join_keys.items())
    )
    candidates = claims.where(reduce(operator.or_, candidate_filters.values()))
    return (
        lookup_join(
            candidates.withColumn("finding", F.explode(candidate_keys)),
            findings,
            "finding",
        )
        .where("first_excess_date IS NULL OR treatment_date >= first_excess_date")
        .select(*claims.columns, "finding.reason")
    )


def _finding_key(reason: str, rule_cols: Sequence[str]) -> Column:
    """Build a struct join key from the reason and visit key, nulling fields not in ``rule_cols``."""
    fields = (
        F.expr(name if name in rule_cols else "NULL")
        .cast(CLAIMS_SCHEMA[name])
        .alias(name)
        for name in VISIT_KEY
    )
    return F.struct(F.lit(reason).alias("reason"), *fields)
