"""Partial reruns: resume an interrupted run, or rerun a single retuned detector."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.detectors.hits import MODELS
from claimsieve.detectors.run import run_detector
from claimsieve.detectors.settings import Settings, validate_settings
from claimsieve.features.rollups import Rollups
from claimsieve.schemas import HITS_SCHEMA, to_ddl
from claimsieve.scoring.totals import clean_hits, total_score
from claimsieve.session import run_concurrently
from claimsieve.sources.exports import read_claims
from claimsieve.sources.store import (
    get_latest_version_path,
    publish,
    read_published,
    write_version,
)

log = logging.getLogger(__name__)


def run_pending_detectors(
    spark: SparkSession, claims_path: str, settings: Settings, output: str
) -> dict[str, str]:
    """Run the detectors that have no stored hits yet, and return each detector's hits folder.

    Hits are written as each detector finishes, keyed by a fingerprint of its options and the claims
    files. Partially written hits, and hits from different options or claims, are never reused.
    """
    validate_settings(settings)
    rollups = Rollups(read_claims(spark, claims_path))
    claims_fingerprint = _files_fingerprint(spark, claims_path)

    def run_if_pending(name: str) -> str:
        cache_key = json.dumps(
            [claims_fingerprint, dict(settings[name])], sort_keys=True, default=str
        )
        path = f"{output}/hits/{name}-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
        if existing_path := get_latest_version_path(spark, path):
            log.info("Keeping the stored hits of %s", name)
            return existing_path
        return write_version(run_detector(rollups, name, settings[name]), path)

    return dict(
        zip(
            settings,
            run_concurrently(
                spark, [partial(run_if_pending, name) for name in settings]
            ),
        )
    )


def resume_run(
    spark: SparkSession, claims_path: str, settings: Settings, output: str
) -> DataFrame:
    """Start or resume a run over Parquet claims, then publish and return its ``totals``."""
    folders = run_pending_detectors(spark, claims_path, settings, output)
    hits = spark.read.schema(to_ddl(HITS_SCHEMA)).parquet(*folders.values())
    return publish(total_score(hits), f"{output}/totals")


def store_hit_list(hits: DataFrame, output: str) -> DataFrame:
    """Publish the cleaned ``hits`` and their ``totals``, and return the stored hits."""
    stored_hits = publish(clean_hits(hits.select(*HITS_SCHEMA)), f"{output}/hits")
    publish(total_score(stored_hits), f"{output}/totals")
    return stored_hits


def rerun_detector(
    claims: DataFrame, detector: str, options: Mapping[str, Any], output: str
) -> DataFrame:
    """Rerun one detector, and replace only its hits in the list stored under ``output``."""
    validate_settings({detector: options})
    stored_hits = read_published(claims.sparkSession, f"{output}/hits")
    other_hits = stored_hits.where(F.col("model") != MODELS[detector])
    return store_hit_list(
        other_hits.unionByName(run_detector(claims, detector, options)), output
    )


def _files_fingerprint(spark: SparkSession, path: str) -> int | None:
    files = spark.read.format("binaryFile").load(
        get_latest_version_path(spark, path) or path
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
