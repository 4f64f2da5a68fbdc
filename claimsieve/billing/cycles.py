"""Compute billing due dates and find claim lines billed off-cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.dates import week_ending
from claimsieve.functions.numbers import total
from claimsieve.operators.joins import lookup_join


def add_next_batch_date(claims: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``next_batch``: the provider's first batch date strictly after the treatment, if any."""
    joined = lookup_join(claims, _collect_batch_dates(batches), "provider_id", "left")
    return joined.select(*claims.columns, _next_batch_expr().alias("next_batch"))


def add_billing_due_date(
    claims: DataFrame, cycles: DataFrame, batches: DataFrame
) -> DataFrame:
    """Add the provider's ``billing_cycle`` and the ``due_date`` derived from it, if any."""
    due_date_by_cycle = {
        "month_end": F.last_day("treatment_date"),
        "week_end": week_ending("Fri"),
        "batch": _next_batch_expr(),
        "lag": F.date_add("treatment_date", "lag_days"),
    }
    due_date = F.coalesce(
        *(
            F.when(F.col("billing_cycle") == cycle, day)
            for cycle, day in due_date_by_cycle.items()
        )
    )
    agreements = cycles.join(_collect_batch_dates(batches), "provider_id", "left")
    joined = lookup_join(claims, agreements, "provider_id", "left")
    return joined.select(*claims.columns, "billing_cycle", due_date.alias("due_date"))


def off_cycle_billing(
    claims: DataFrame, cycles: DataFrame, batches: DataFrame
) -> DataFrame:
    """Aggregate lines billed before or after their due date, by provider and billing date."""
    return (
        add_billing_due_date(claims, cycles, batches)
        .where("billing_date <> due_date")
        .groupBy("provider_id", "billing_date")
        .agg(
            F.expr("count_if(billing_date < due_date) AS n_early"),
            F.expr("count_if(billing_date > due_date) AS n_late"),
            F.expr("count(DISTINCT member_id) AS n_members"),
            total("paid_amt").alias("total_paid"),
        )
    )


def _collect_batch_dates(batches: DataFrame) -> DataFrame:
    """Collect batch dates per provider, so the as-of join is an equi-join with no fan-out."""
    return batches.groupBy("provider_id").agg(
        F.collect_set("batch_date").alias("batch_dates")
    )


def _next_batch_expr() -> Column:
    return F.expr("array_min(filter(batch_dates, day -> day > treatment_date))")
