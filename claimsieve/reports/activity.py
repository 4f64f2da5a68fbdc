"""Treatment volume and payment totals, overall and over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.features.rollups import complete
from claimsieve.functions import dates
from claimsieve.functions.codes import family
from claimsieve.functions.numbers import ratio, total
from claimsieve.operators.staging import materialize
from claimsieve.schemas import VISIT_KEY


def claims_size(claims: DataFrame) -> DataFrame:
    """Return one row with line, provider, member and visit counts, total paid and date range."""
    return claims_size_from_visits(visit_totals(claims))


def visit_totals(claims: DataFrame) -> DataFrame:
    """Materialize ``n_lines`` and ``paid_amt`` per visit, including visits with null keys."""
    aggregates = F.expr("count(*) AS n_lines"), F.expr("sum(paid_amt) AS paid_amt")
    return materialize(claims.groupBy(*VISIT_KEY).agg(*aggregates))


def claims_size_from_visits(visits: DataFrame) -> DataFrame:
    """Compute ``claims_size`` from the output of ``visit_totals``."""
    # Count members separately: two distinct counts in one aggregate expand each row once per count.
    n_members = visits.selectExpr("count(DISTINCT member_id)").scalar()
    overall = visits.agg(
        F.expr("coalesce(sum(n_lines), 0) AS n_lines"),
        F.expr(f"count({', '.join(VISIT_KEY)}) AS n_visits"),
        F.expr("count(DISTINCT provider_id) AS n_providers"),
        total("paid_amt").alias("total_paid"),
        F.expr("min(treatment_date) AS first_treatment"),
        F.expr("max(treatment_date) AS last_treatment"),
    )
    return overall.select(
        "n_lines",
        "n_providers",
        n_members.alias("n_members"),
        "n_visits",
        "total_paid",
        "first_treatment",
        "last_treatment",
    )


def procedure_counts(claims: DataFrame) -> DataFrame:
    """Count lines per specialism and procedure family."""
    return (
        complete(claims, "prov_specialism", "procedure_code")
        .groupBy("prov_specialism", family().alias("family"))
        .agg(F.expr("count(*) AS n_lines"))
    )


def payments_by(claims: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate dated, paid lines to ``n_lines`` and ``total_paid`` per key, batch or streaming."""
    paid_lines = complete(claims, "treatment_date", "paid_amt")
    return paid_lines.groupBy(*keys).agg(
        F.expr("count(*) AS n_lines"), total("paid_amt").alias("total_paid")
    )


def daily_payments(claims: DataFrame) -> DataFrame:
    """Return the line count and total paid for each treatment date with payments."""
    return payments_by(claims, "treatment_date")


def weekly_payments(
    claims: DataFrame,
    week_end: str = dates.PAYMENT_WEEK_END,
    working_days: int = dates.WORKING_DAYS_PER_WEEK,
) -> DataFrame:
    """Return the total paid per week and ``per_working_day``, filling gaps between weeks."""
    weekly_totals = materialize(
        payments_by(claims, dates.week_ending(week_end).alias("week_end"))
    )
    week_spine = (
        weekly_totals.selectExpr(
            "min(week_end) AS first_week",
            "datediff(max(week_end), min(week_end)) AS days",
        )
        .selectExpr("first_week", "explode(sequence(0, days, 7)) AS day")
        .selectExpr("date_add(first_week, day) AS week_end")
    )
    return (
        weekly_totals.unionByName(week_spine, allowMissingColumns=True)
        .groupBy("week_end")
        .agg(total("total_paid").alias("total_paid"))
        .withColumn("per_working_day", ratio("total_paid", F.lit(working_days)))
    )


def working_calendar(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    holidays: dates.Holidays = dates.HOLIDAYS,
) -> DataFrame:
    """Return one row per ``calendar_date`` from start to end, flagging holidays and working days."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range((end - start).days + 1, numPartitions=1)
        .select(day.alias("calendar_date"))
        .withColumns(
            {
                "weekday_no": F.weekday("calendar_date"),
                "is_holiday": dates.is_holiday("calendar_date", holidays),
                "is_working_day": ~dates.is_off_day("calendar_date", holidays),
            }
        )
    )


def calendar_activity(
    claims: DataFrame,
    year: int = dates.CLAIMS_YEAR,
    holidays: dates.Holidays = dates.HOLIDAYS,
) -> DataFrame:
    """Return the year's working calendar with daily counts of lines and active providers."""
    calendar = working_calendar(
        claims.sparkSession, dt.date(year, 1, 1), dt.date(year, 12, 31), holidays
    )
    activity = (
        claims.where(dates.in_year(year))
        .groupBy(F.col("treatment_date").alias("calendar_date"))
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT provider_id) AS n_providers"),
        )
    )
    return calendar.join(activity, "calendar_date", "left").fillna(
        0, ["n_lines", "n_providers"]
    )
