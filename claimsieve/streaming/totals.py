"""Streaming aggregations of payments and hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.rollups import complete, provider_months
from claimsieve.functions import dates
from claimsieve.functions.numbers import ratio
from claimsieve.reports.activity import payments_by
from claimsieve.schemas import to_ddl
from claimsieve.scoring.totals import TOTALS_SCHEMA, blend_sums, hit_sums
from claimsieve.sources.store import publish, read_published
from claimsieve.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    start_upsert_stream,
    start,
)


def track_weekly_payments(
    claims: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Upsert line counts and payments per week and specialism; late data updates earlier weeks."""
    week_end = dates.week_ending(dates.PAYMENT_WEEK_END).alias("week_end")
    weekly_totals = payments_by(
        complete(claims, "prov_specialism"), week_end, "prov_specialism"
    )
    weekly_totals = weekly_totals.withColumn(
        "per_working_day", ratio("total_paid", F.lit(dates.WORKING_DAYS_PER_WEEK))
    )
    return start_upsert_stream(
        weekly_totals, ["week_end", "prov_specialism"], output, trigger
    )


def track_provider_months(
    claims: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW,
    holidays: dates.Holidays = dates.HOLIDAYS,
) -> StreamJob:
    """Upsert line counts, revenue and non-working-day activity per provider and month."""
    monthly_totals = provider_months(
        claims, F.trunc("treatment_date", "month").alias("month_start"), holidays
    )
    return start_upsert_stream(
        monthly_totals, ["provider_id", "month_start"], output, trigger
    )


def track_total_scores(
    hits: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Maintain the total risk score of each provider.

    A single hit can raise a maximum and thereby change every score, so each batch republishes the
    full table. Scores are computed from per-provider running sums, so hits are never reprocessed.
    """
    path = f"{output}/table"
    query = start(
        hit_sums(hits),
        "complete",
        lambda sums, _: publish(blend_sums(sums), path),
        output,
        trigger,
    )
    return StreamJob(
        query, lambda: read_published(hits.sparkSession, path, to_ddl(TOTALS_SCHEMA))
    )
