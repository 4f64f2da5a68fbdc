"""Impute missing amounts and specialisms so that the detectors do not have to skip those lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.providers import main_specialisms
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.quantiles import lower_medians
from claimsieve.operators.staging import Staged, materialize, stage
from claimsieve.schemas import CLAIMS_SCHEMA
from claimsieve.session import run_concurrently

# Imputed column -> (column recording the source, {source label: value column} in priority order).
_FALLBACKS = {
    "paid_amt": (
        "amount_source",
        {
            "given": "paid_amt",
            "tariff": "list_price",
            "provider": "own_rate",
            "code": "code_rate",
        },
    ),
    "prov_specialism": (
        "specialism_source",
        {"given": "prov_specialism", "provider": "usual"},
    ),
}
_HAS_MISSING_VALUE = " OR ".join(f"{name} IS NULL" for name in _FALLBACKS)
_PROVIDER_CODE_KEY = ["provider_id", "procedure_code"]


def impute_claims(claims: DataFrame, tariff: DataFrame) -> DataFrame:
    """Impute missing values, recording their origin in ``amount_source`` and ``specialism_source``.

    A missing amount falls back to the code's list price (``tariff``), then the provider's median
    payment for the code (``provider``), then the median of all payments for the code (``code``).
    Medians are exact, use the lower of two middle values, and include only positive amounts. A
    missing specialism falls back to the provider's most frequent one (``provider``), or the
    smallest on a tie. Existing values (``given``) never change, and imputed values are never used
    to impute others. Values that cannot be imputed stay null (``missing``). A null provider or code
    never matches as a join key.

    Complete lines pass through without a join or shuffle.
    """
    claims = claims.select(*CLAIMS_SCHEMA)
    gaps = materialize(
        lookup_join(claims.where(_HAS_MISSING_VALUE), tariff, "procedure_code", "left")
    )
    specialism_modes = main_specialisms(claims).withColumnRenamed(
        "prov_specialism", "usual"
    )
    (provider_rates, code_rates), specialisms = run_concurrently(
        claims.sparkSession,
        [partial(_median_rates, claims, gaps), partial(stage, specialism_modes)],
    )
    enriched = lookup_join(gaps, provider_rates, _PROVIDER_CODE_KEY, "left")
    enriched = lookup_join(enriched, code_rates, "procedure_code", "left", gaps)
    enriched = lookup_join(enriched, specialisms, "provider_id", "left", gaps)

    value_cols, source_cols = {}, {}
    for name, (source_name, fallbacks) in _FALLBACKS.items():
        value_cols[name] = F.coalesce(*fallbacks.values())
        source_labels = (
            F.when(F.isnotnull(column), label) for label, column in fallbacks.items()
        )
        source_cols[source_name] = F.coalesce(*source_labels, F.lit("missing"))
    complete = claims.where(f"NOT ({_HAS_MISSING_VALUE})").withColumns(
        dict.fromkeys(source_cols, F.lit("given"))
    )
    return complete.union(
        enriched.withColumns(source_cols)
        .withColumns(value_cols)
        .select(complete.columns)
    )


def _median_rates(claims: DataFrame, gaps: DataFrame) -> list[Staged]:
    """Compute the median ``own_rate`` (per provider and code) and ``code_rate`` for unpriced lines.

    Payments are pre-aggregated by amount before any join, so the rows of a skewed procedure code
    are never shuffled to a single task.
    """
    unpriced = gaps.where("paid_amt IS NULL AND list_price IS NULL")
    provider_codes = stage(unpriced.select(*_PROVIDER_CODE_KEY).distinct())
    codes = provider_codes.derive(
        provider_codes.frame.select("procedure_code").distinct()
    )
    amount_counts = materialize(
        claims.where("paid_amt > 0").groupBy(*_PROVIDER_CODE_KEY, "paid_amt").count()
    )

    def compute_medians(keys: Staged, output_col: str) -> Staged:
        by = keys.frame.columns
        medians = lower_medians(
            lookup_join(amount_counts, keys, by, "left_semi"), "paid_amt", by, "count"
        )
        return stage(medians.withColumnRenamed("median", output_col))

    jobs = [
        partial(compute_medians, provider_codes, "own_rate"),
        partial(compute_medians, codes, "code_rate"),
    ]
    return run_concurrently(claims.sparkSession, jobs)
