"""Scoring and tuning queries over a data directory, for external hits and built-in detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.detectors.run import run_detectors
from claimsieve.scoring import cutoffs, totals, tuning, weights
from claimsieve.session import unique_temp_path
from claimsieve.sources.tables import read_table, read_tables


def total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one risk score per provider in the incoming hit list."""
    return totals.total_score(read_table(spark, data_dir, "scenario_hits"))


def top_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five riskiest providers in the incoming hit list, with amounts and flags."""
    return totals.top_suspects(total_score(spark, data_dir))


def hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the incoming hit list per model, to check that score scales are comparable."""
    return tuning.hit_summary(read_table(spark, data_dir, "scenario_hits"))


def ranking_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each provider's rank is to any one model in the incoming hit list."""
    return tuning.ranking_sensitivity(read_table(spark, data_dir, "scenario_hits"))


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the providers flagged by the nine detectors."""
    return tuning.model_overlap(run_detectors(read_table(spark, data_dir, "claims")))


def detector_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each of the nine detectors against closed investigations."""
    hits = run_detectors(read_table(spark, data_dir, "claims"))
    return tuning.model_precision(hits, read_table(spark, data_dir, "investigations"))


def tune_detector_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit weights that score confirmed fraud above cleared providers, and save them as settings."""
    claims, investigations = read_tables(spark, data_dir, "claims", "investigations")
    output = output or unique_temp_path(spark, "weights")
    return weights.tune_detector_weights(claims, investigations, output)


def tune_flag_cutoffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each detector's score cutoff that maximizes true positives minus false positives."""
    claims, investigations = read_tables(spark, data_dir, "claims", "investigations")
    output = output or unique_temp_path(spark, "cutoffs")
    return cutoffs.tune_cutoffs(run_detectors(claims), investigations, output)


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's contribution to a provider's total score in the incoming hit list."""
    return totals.score_breakdown(read_table(spark, data_dir, "scenario_hits"))
