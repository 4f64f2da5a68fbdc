"""End-to-end jobs over the tables in a data directory.

Jobs that write results take an ``output`` path, which defaults to a new path in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.billing.tariff import paid_above_tariff
from claimsieve.detectors import run
from claimsieve.detectors.settings import STANDARD_SETTINGS, get_standard_settings
from claimsieve.functions.dates import CLAIMS_YEAR, YEARLY_HOLIDAYS
from claimsieve.plans import baseline, hybrid, overviews, profiles, reruns, years
from claimsieve.plans.refresh import RankingStore
from claimsieve.plans.summaries import CachedSummaries
from claimsieve.schemas import CLAIMS_SCHEMA, HITS_SCHEMA
from claimsieve.session import run_concurrently, unique_temp_path
from claimsieve.sources.deliveries import load_delivery
from claimsieve.sources.tables import read_table, read_tables, get_table_path


def hybrid_risk_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all nine detectors with the standard settings, and rank the flagged providers."""
    output = output or unique_temp_path(spark, "ranking")
    return hybrid.run_hybrid(
        spark, get_table_path(data_dir, "claims"), STANDARD_SETTINGS, output
    )


def files_to_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines and compute the claims year's risk ranking in a single run."""
    csv_lines = read_table(spark, data_dir, "claim_files")
    return hybrid.rank_delivery(
        csv_lines, CLAIMS_YEAR, output or unique_temp_path(spark, "delivery-ranking")
    )


def yearly_risk_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank providers separately for each treatment year, including their prior-year rank."""
    claims_path = get_table_path(data_dir, "claims")
    output = output or unique_temp_path(spark, "yearly")
    return years.run_yearly(
        spark, claims_path, STANDARD_SETTINGS, YEARLY_HOLIDAYS, output
    )


def ranking_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh a stored ranking with visit corrections and return the rank changes."""
    store = RankingStore(spark, output or unique_temp_path(spark, "refreshed"))
    if not store.exists():
        store.create(read_table(spark, data_dir, "claims"))
    store.refresh(read_table(spark, data_dir, "visit_corrections"))
    return store.movements(since=0)


def baseline_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a baseline on the existing claims, add the new deliveries and rank against it."""
    claims, csv_lines = read_tables(spark, data_dir, "claims", "claim_files")
    output = output or unique_temp_path(spark, "baseline")
    summaries = CachedSummaries(claims)
    baseline_path = f"{output}/baseline"
    _, new_claims = run_concurrently(
        spark,
        [
            lambda: baseline.learn_baseline(summaries, baseline_path),
            lambda: load_delivery(csv_lines, f"{output}/delivery").select(
                *CLAIMS_SCHEMA
            ),
        ],
    )
    return baseline.score_against_baseline(
        baseline_path, summaries.plus(new_claims), output
    )


def run_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine detectors with the standard settings and return their hits."""
    return run.run_detectors(read_table(spark, data_dir, "claims"))


def custom_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of two built-in rules and a custom detector for payments above the tariff."""
    claims, tariff = read_tables(spark, data_dir, "claims", "tariff")
    settings = {
        **get_standard_settings("combination", "periodic_often"),
        "above_tariff": {"weight": 1, "tariff": tariff},
    }
    return run.run_detectors(
        claims, settings, custom={"above_tariff": paid_above_tariff}
    )


def hybrid_settings_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return total scores per runnable saved profile, to compare detectors, options and weights."""
    claims, saved_settings = read_tables(spark, data_dir, "claims", "detector_settings")
    return profiles.run_profiles(
        claims, saved_settings, output or unique_temp_path(spark, "profiles")
    )


def hybrid_run_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the business rules, then resume with all detectors that do not need clustering."""
    claims_path = get_table_path(data_dir, "claims")
    output = output or unique_temp_path(spark, "resumed")
    reruns.run_pending_detectors(
        spark,
        claims_path,
        get_standard_settings("combination", "periodic_often"),
        output,
    )
    non_clustering_settings = get_standard_settings(
        *(name for name in STANDARD_SETTINGS if name != "billing")
    )
    return reruns.resume_run(spark, claims_path, non_clustering_settings, output)


def hit_list_retune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a hit list, then replace its cost hits by rerunning that detector with the IQR rule."""
    claims, scenario_hits = read_tables(spark, data_dir, "claims", "scenario_hits")
    output = output or unique_temp_path(spark, "retuned")
    detector_hits = run.run_detectors(
        claims, get_standard_settings("costs", "periodic_often")
    )
    reruns.store_hit_list(
        scenario_hits.select(*HITS_SCHEMA).unionByName(detector_hits), output
    )
    return reruns.rerun_detector(
        claims, "costs", {**STANDARD_SETTINGS["costs"], "rule": "iqr"}, output
    )


def claims_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the standard provider, procedure and payment reports; return the ``size`` report."""
    claims = read_table(spark, data_dir, "claims")
    return overviews.summarize_claims(
        claims, output or unique_temp_path(spark, "summary")
    )


def cost_per_member_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report cost per member, upper limit, flagged providers and excess cost by specialism."""
    claims = read_table(spark, data_dir, "claims")
    group_stats = overviews.report_costs(
        claims, output or unique_temp_path(spark, "costs")
    )
    return group_stats.withColumnRenamed("peer_group", "prov_specialism")


def billing_pattern_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each provider's three PCA coordinates, cluster, specialism and outlier score."""
    claims = read_table(spark, data_dir, "claims")
    return overviews.report_patterns(
        claims, output or unique_temp_path(spark, "patterns")
    )
