"""One ranking per treatment year, computed from scans shared across all years."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.detectors.run import run_detectors
from claimsieve.detectors.settings import Settings, validate_settings
from claimsieve.features.rollups import Rollups, Summarizer, complete, get_summary_name
from claimsieve.functions.dates import Holidays, has_holiday_in
from claimsieve.operators.staging import stage
from claimsieve.options import require_dates
from claimsieve.schemas import HITS_SCHEMA, to_ddl
from claimsieve.scoring.totals import TOTALS_SCHEMA, risk_ranking, total_score
from claimsieve.session import run_concurrently, unique_temp_path
from claimsieve.sources.exports import read_claims
from claimsieve.sources.store import publish, scan

log = logging.getLogger(__name__)

YEAR_COLUMN = "treatment_year"


def run_yearly(
    spark: SparkSession,
    claims_path: str,
    settings: Settings,
    holidays: Holidays,
    output: str,
    *,
    format: str = "parquet",
) -> DataFrame:
    """Run ``rank_years`` on a claims export, validating the settings before reading it."""
    validate_settings(settings)
    require_dates("holidays", holidays)
    return rank_years(
        read_claims(spark, claims_path, format), settings, holidays, output
    )


def rank_years(
    claims: DataFrame, settings: Settings, holidays: Holidays, output: str
) -> DataFrame:
    """Publish ``hits`` and ``ranking`` partitioned by ``treatment_year``, and return the ranking.

    Each year is scored independently, however few lines it has, with its own limits, clusters and
    maxima. Lines without a treatment date are dropped. ``holidays`` override those in the settings;
    a year without any is still scored, with a warning. Besides the total, each row has the
    provider's paid ``off_day_lines`` and ``previous_rank``, which is null unless the provider was
    ranked in the immediately preceding year.
    """
    validate_settings(settings)
    spark = claims.sparkSession
    rollups = _YearPartitionedSummaries(claims, holidays)
    if "weekends" in settings:
        settings = {
            **settings,
            "weekends": {**settings["weekends"], "holidays": holidays},
        }

    def run_detectors_for_year(year: int) -> DataFrame:
        if not has_holiday_in(year, holidays):
            log.warning(
                "None of the holidays lies in %d, so only weekends count as off days",
                year,
            )
        return run_detectors(rollups.of_year(year), settings).withColumn(
            YEAR_COLUMN, F.lit(year)
        )

    years = rollups.lines.select(YEAR_COLUMN).distinct().collect()
    yearly_hits = run_concurrently(
        spark, [partial(run_detectors_for_year, *row) for row in years]
    )
    empty_hits = scan(spark, to_ddl({**HITS_SCHEMA, YEAR_COLUMN: "int"}), [])
    hits = publish(
        reduce(DataFrame.unionByName, yearly_hits, empty_hits),
        f"{output}/hits",
        [YEAR_COLUMN],
    )

    off_day_counts = (
        rollups.by_month()
        .groupBy(YEAR_COLUMN, "provider_id")
        .agg(F.expr("sum(off_day_lines) n"))
    )
    previous_year_window = (
        Window.partitionBy("provider_id").orderBy(YEAR_COLUMN).rangeBetween(-1, -1)
    )
    ranking = (
        risk_ranking(stage(total_score(hits, [YEAR_COLUMN])), [YEAR_COLUMN])
        .join(off_day_counts, [YEAR_COLUMN, "provider_id"], "left")
        .select(
            YEAR_COLUMN,
            *TOTALS_SCHEMA,
            "risk_rank",
            F.expr("coalesce(n, 0) AS off_day_lines"),
            F.max("risk_rank").over(previous_year_window).alias("previous_rank"),
        )
    )
    return publish(ranking, f"{output}/ranking", [YEAR_COLUMN])


class _YearPartitionedSummaries(Rollups):
    """Computes each summary for all years in one scan, and writes it partitioned by year."""

    def __init__(self, claims: DataFrame, holidays: Holidays):
        dated_lines = complete(claims, "provider_id", "treatment_date")
        super().__init__(
            dated_lines.withColumn(YEAR_COLUMN, F.year("treatment_date")),
            False,
            holidays,
        )

    def summary(self, summarize: Summarizer, *options: object) -> DataFrame:
        def write_summary() -> DataFrame:
            folder = unique_temp_path(self.lines.sparkSession, "years")
            return publish(
                summarize(self.lines, *options, by=[YEAR_COLUMN]), folder, [YEAR_COLUMN]
            )

        return self.once(get_summary_name(summarize, options), write_summary)

    def of_year(self, year: int) -> Rollups:
        return _SingleYearSummaries(self, year)


class _SingleYearSummaries(Rollups):
    """A view of the year-partitioned summaries, filtered to a single year."""

    def __init__(self, whole: _YearPartitionedSummaries, year: int):
        self._whole = whole
        self._is_own = F.col(YEAR_COLUMN) == year
        super().__init__(
            whole.lines.where(self._is_own).drop(YEAR_COLUMN), False, whole.holidays
        )

    def summary(self, summarize: Summarizer, *options: object) -> DataFrame:
        return (
            self._whole.summary(summarize, *options)
            .where(self._is_own)
            .drop(YEAR_COLUMN)
        )
