"""Features at the claim line, visit and provider-member level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.rollups import Claims, complete
from claimsieve.functions import codes
from claimsieve.functions.dates import HOLIDAYS, Holidays, is_off_day, period_of_month
from claimsieve.schemas import AMOUNT_TYPE, VISIT_KEY

# Maximum number of periodic treatments allowed per member and provider.
MAX_PERIODIC_TREATMENTS = 2


def claim_features(claims: DataFrame, holidays: Holidays = HOLIDAYS) -> DataFrame:
    """Add family, tier, month, period and off-day columns. Null inputs propagate as null."""
    off_day = is_off_day(holidays=holidays)
    month_no = F.month("treatment_date")
    return claims.withColumns(
        {
            "family": codes.family(),
            "tier": codes.tier(),
            "is_expensive": codes.is_expensive(),
            "month_no": month_no,
            "period_no": period_of_month(month_no),
            "is_off_day": off_day,
            "off_day_amt": F.when(off_day, F.col("paid_amt"))
            .when(~off_day, 0)
            .cast(AMOUNT_TYPE),
        }
    )


def pair_visits(
    claims: Claims, pair: Sequence[str] = codes.FORBIDDEN_PAIR, by: Sequence[str] = ()
) -> DataFrame:
    """Return the visits in which both codes in ``pair`` were billed, regardless of amount."""
    has_first, has_second = (
        F.bool_or(F.col("procedure_code") == code) for code in pair
    )
    return (
        complete(claims, *VISIT_KEY)
        .where(F.col("procedure_code").isin(*pair))
        .groupBy(*by, *VISIT_KEY)
        .agg((has_first & has_second).alias("has_both"))
        .where("has_both")
        .select(*by, *VISIT_KEY)
    )


def pair_counts(
    claims: Claims, pair: Sequence[str] = codes.FORBIDDEN_PAIR, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``pair_visits`` per provider, omitting providers with none."""
    visits = pair_visits(claims, pair, by)
    return visits.groupBy(*by, "provider_id").agg(F.expr("count(*) AS pair_visits"))


def periodic_overruns(
    claims: Claims,
    max_number: int = MAX_PERIODIC_TREATMENTS,
    family: str = codes.PERIODIC_FAMILY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find members with periodic treatments on more than ``max_number`` dates at one provider.

    Returns ``n_dates``, ``n_excess`` and ``first_excess_date``. The collected set holds at most
    one entry per calendar day, so its size is bounded regardless of the number of lines.
    """
    return (
        complete(claims, *VISIT_KEY)
        .where(codes.in_families([family]))
        .groupBy(*by, "provider_id", "member_id")
        .agg(F.collect_set("treatment_date").alias("dates"))
        .where(f"size(dates) > {max_number}")
        .selectExpr(
            *by,
            "provider_id",
            "member_id",
            "bigint(size(dates)) AS n_dates",
            f"bigint(size(dates) - {max_number}) AS n_excess",
            f"sort_array(dates)[{max_number}] AS first_excess_date",
        )
    )


def periodic_counts(
    claims: Claims,
    max_number: int = MAX_PERIODIC_TREATMENTS,
    family: str = codes.PERIODIC_FAMILY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count treatments over the limit as ``periodic_excess``, for each provider that has any."""
    overruns = periodic_overruns(claims, max_number, family, by)
    return overruns.groupBy(*by, "provider_id").agg(
        F.expr("sum(n_excess) AS periodic_excess")
    )
