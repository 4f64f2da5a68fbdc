"""Run every saved settings profile against the same claims."""

from __future__ import annotations

import json
import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.run import run_detector
from claimsieve.detectors.settings import (
    DETECTORS,
    SAVED_OPTION_COLUMNS,
    validate_saved_settings,
)
from claimsieve.features.rollups import Rollups
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import materialize, stage
from claimsieve.schemas import HITS_SCHEMA, to_ddl
from claimsieve.scoring.totals import total_score
from claimsieve.session import run_concurrently
from claimsieve.sources.store import publish, scan

log = logging.getLogger(__name__)


def run_profiles(
    claims: DataFrame, saved_settings: DataFrame, output: str
) -> DataFrame:
    """Publish ``hits`` and ``totals`` by ``profile_name``, and return the totals.

    Profiles with any invalid setting are skipped, and those settings are published as ``refused``.
    Each distinct combination of detector and options runs once across profiles, regardless of
    their weights.
    """
    spark = claims.sparkSession
    rollups = Rollups(claims)
    validated = stage(
        validate_saved_settings(saved_settings).withColumn(
            "options", _required_options_json()
        )
    )
    rejected = publish(
        validated.frame.where("verdict <> 'ok'").drop("options"), f"{output}/refused"
    )
    if n_rejected := rejected.select("profile_name").distinct().count():
        log.warning(
            "Refused %d profiles; their bad settings are in %s/refused",
            n_rejected,
            output,
        )

    def compute_hits(detector: str, options: str) -> DataFrame:
        hits = materialize(run_detector(rollups, detector, json.loads(options)))
        return hits.withColumns(
            {"detector": F.lit(detector), "options": F.lit(options)}
        )

    join_keys = ["detector", "options"]
    runnable = validated.where("runnable").select("profile_name", "weight", *join_keys)
    hit_dfs = run_concurrently(
        spark,
        [
            partial(compute_hits, *row)
            for row in runnable.frame.select(*join_keys).distinct().collect()
        ],
    )
    empty_df = scan(
        spark, to_ddl(HITS_SCHEMA | dict.fromkeys(join_keys, "string")), folders=[]
    )
    weighted_hits = lookup_join(
        reduce(DataFrame.unionByName, hit_dfs, empty_df).drop("weight"),
        runnable,
        join_keys,
    )
    hits = publish(weighted_hits.select("profile_name", *HITS_SCHEMA), f"{output}/hits")
    return publish(total_score(hits, ["profile_name"]), f"{output}/totals")


def _required_options_json() -> Column:
    """Serialize the options required by each row's detector to JSON, ignoring all others."""
    per_detector = (
        F.when(
            F.col("detector") == name,
            F.to_json(
                F.struct(
                    *(
                        F.col(SAVED_OPTION_COLUMNS[option]).alias(option)
                        for option in detector.required
                    )
                )
            ),
        )
        for name, detector in DETECTORS.items()
        if detector.required
    )
    return F.coalesce(*per_detector, F.lit("{}"))
