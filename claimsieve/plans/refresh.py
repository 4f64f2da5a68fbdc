"""A persisted ranking that applies visit corrections incrementally, without a full recompute.

Detectors read the claims only through per-provider summaries, which are persisted. Each summary
is additive over *histories*, the lines of one member at one provider. A refresh retracts the old
contribution of each corrected history, adds the new one, and runs the detectors on the updated
summaries. Limits, clusters and maxima are therefore all current, and the result equals a full run.
Skew does not affect the cost of a correction, even at a provider with a third of all lines.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.detectors.run import run_detectors
from claimsieve.detectors.settings import STANDARD_SETTINGS, Settings, validate_settings
from claimsieve.features.lines import pair_counts, periodic_counts
from claimsieve.features.rollups import Rollups, Summarizer, complete, get_summary_name
from claimsieve.functions.codes import FORBIDDEN_PAIR, PERIODIC_FAMILY, in_families
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.retraction import RETRACTED, to_changelog
from claimsieve.operators.staging import Staged, materialize, stage
from claimsieve.options import require_number
from claimsieve.plans.summaries import HISTORY_KEY, SUMMARY_MEASURES
from claimsieve.schemas import CLAIMS_SCHEMA, VISIT_KEY, to_ddl
from claimsieve.scoring.totals import rank_movements, risk_ranking, total_score
from claimsieve.session import run_concurrently, shuffle_partitions
from claimsieve.sources import corrections as fixes
from claimsieve.sources import store

log = logging.getLogger(__name__)

_STORED_LINES_SCHEMA = to_ddl({**CLAIMS_SCHEMA, "bucket": "int"})
# Detectors that read only a few procedure codes, mapped to their summaries.
_CODE_RULE_SUMMARIES = {"combination": pair_counts, "periodic_often": periodic_counts}


@dataclass(frozen=True)
class RankingStore:
    """Stores the claims as originally billed, plus one ranking version (*edition*) per run.

    A version contains ``hits``, ``ranking``, the summaries and all corrections so far, and after a
    refresh also ``movements`` and the ``unusable`` corrections. It is committed atomically, so an
    interrupted run changes nothing and can be retried. A refresh needs only the latest version.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether an initial ranking has been stored at this path."""
        return bool(self.editions())

    def editions(self) -> dict[int, str]:
        """Return the folder of each version, keyed by version number starting at 0."""
        return store.list_versions(self.spark, f"{self.path}/editions")

    def create(
        self,
        claims: DataFrame,
        settings: Settings = STANDARD_SETTINGS,
        buckets: int | None = None,
    ) -> DataFrame:
        """Store the claims and return their ranking. The ``settings`` apply to all refreshes.

        Histories are hash-partitioned into ``buckets`` folders, by default one per shuffle
        partition. A refresh reads only the buckets that contain a corrected history.
        """
        validate_settings(settings)
        buckets = shuffle_partitions(self.spark) if buckets is None else buckets
        require_number("buckets", buckets, whole=True, positive=True)
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a ranking")
        bucketed = claims.select(*CLAIMS_SCHEMA, _bucket_id(HISTORY_KEY, buckets)).hint(
            "rebalance", "bucket"
        )
        store.write_version(bucketed, f"{self.path}/lines", partitionBy="bucket")
        with store.new_version(self.spark, f"{self.path}/editions") as folder:
            config = {"settings": settings, "buckets": buckets, "dealt_by": HISTORY_KEY}
            store.write_json(self.spark, config, f"{folder}/setup.json")
            _keep(
                store.scan(self.spark, to_ddl(fixes.LATEST), []),
                f"{folder}/corrections",
            )
            return _write_ranking(
                _InitialSummaries(claims, folder, settings), settings, folder
            )

    def refresh(self, corrections: DataFrame) -> DataFrame:
        """Write a new version in which each visit has the lines of its latest correction.

        Returns the ``rank_movements`` since the previous version. Corrections may arrive out of
        order or more than once; those already applied or superseded are skipped.
        """
        previous_folder = self._edition()
        config = store.read_json(self.spark, f"{previous_folder}/setup.json")
        with store.new_version(self.spark, f"{self.path}/editions") as folder:
            store.write_json(self.spark, config, f"{folder}/setup.json")
            applied = store.scan(
                self.spark, to_ddl(fixes.LATEST), [f"{previous_folder}/corrections"]
            )
            pending = stage(
                fixes.not_yet_applied(fixes.latest_corrections(corrections), applied)
            )
            log.info(
                "Summing up the histories of %d corrected visits anew", pending.rows
            )
            merged_corrections = fixes.latest_per_visit(applied.union(pending.frame))
            changelog, *_ = run_concurrently(
                self.spark,
                [
                    partial(self._changed_histories, applied, pending, config),
                    partial(_keep, merged_corrections, f"{folder}/corrections"),
                    partial(
                        _keep,
                        fixes.unusable_corrections(corrections),
                        f"{folder}/unusable",
                    ),
                ],
            )
            ranking = _write_ranking(
                _IncrementalSummaries(changelog, folder, previous_folder),
                config["settings"],
                folder,
            )
            return _keep(
                rank_movements(self.table("ranking"), ranking), f"{folder}/movements"
            )

    def table(self, name: str, edition: int | None = None) -> DataFrame:
        """Read a table, such as ``ranking``, from the given version (default: the latest)."""
        return self.spark.read.parquet(f"{self._edition(edition)}/{name}")

    def movements(self, since: int = 0) -> DataFrame:
        """Return the ``rank_movements`` between version ``since`` and the latest version.

        If the two are consecutive, the table written by the refresh is read instead of recomputed.
        """
        if list(self.editions())[-2:] == [since, since + 1]:
            return self.table("movements")
        return rank_movements(self.table("ranking", since), self.table("ranking"))

    def _edition(self, number: int | None = None) -> str:
        editions = self.editions()
        folder = editions.get(max(editions, default=0) if number is None else number)
        if folder is None:
            raise FileNotFoundError(f"{self.path} holds no such ranking")
        return folder

    def _changed_histories(
        self, applied: DataFrame, news: Staged, config: dict
    ) -> DataFrame:
        """Return a changelog that retracts and replaces the histories corrected by ``news``."""
        history_keys = news.derive(news.frame.select(*HISTORY_KEY).distinct())
        # Stores that record no bucketing columns were bucketed by provider only.
        bucket = _bucket_id(config.get("dealt_by", ["provider_id"]), config["buckets"])
        affected_buckets = history_keys.frame.select(bucket).distinct().collect()
        billed = store.read_published(
            self.spark, f"{self.path}/lines", _STORED_LINES_SCHEMA
        )
        billed = billed.where(
            F.col("bucket").isin([row.bucket for row in affected_buckets])
        )
        filter_affected = partial(
            lookup_join, lookup=history_keys, on=HISTORY_KEY, how="left_semi"
        )
        before = materialize(
            fixes.apply_corrections(filter_affected(billed), filter_affected(applied))
        )
        return to_changelog(before, materialize(fixes.apply_corrections(before, news)))


class _VersionedSummaries(Rollups):
    """Writes every summary that a detector requests to the version's folder."""

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines, shared=False)
        self._folder = folder

    def summary(self, summarize: Summarizer, *options: object) -> DataFrame:
        name = get_summary_name(summarize, options)
        folder = f"{self._folder}/{name}"
        return self.once(name, lambda: _keep(self._sum_up(summarize, options), folder))

    def _sum_up(self, summarize: Summarizer, options: Sequence[object]) -> DataFrame:
        return summarize(self.lines, *options)


class _InitialSummaries(_VersionedSummaries):
    """Aggregates all claims. If both code rules are in ``settings``, they share one scan."""

    def __init__(self, claims: DataFrame, folder: str, settings: Settings):
        super().__init__(claims, folder)
        self._settings = settings

    def _sum_up(self, summarize: Summarizer, options: Sequence[object]) -> DataFrame:
        if (
            summarize in _CODE_RULE_SUMMARIES.values()
            and _CODE_RULE_SUMMARIES.keys() <= self._settings.keys()
        ):
            return summarize(self.once("rule_lines", self._rule_lines), *options)
        return super()._sum_up(summarize, options)

    def _rule_lines(self) -> DataFrame:
        """Return the visit key and procedure code of every line relevant to either rule."""
        pair = self._settings["combination"].get("codes", FORBIDDEN_PAIR)
        family = self._settings["periodic_often"].get("family", PERIODIC_FAMILY)
        is_rule_code = F.col("procedure_code").isin(*pair) | in_families([family])
        return materialize(
            complete(self, *VISIT_KEY)
            .where(is_rule_code)
            .select(*VISIT_KEY, "procedure_code")
        )


class _IncrementalSummaries(_VersionedSummaries):
    """Aggregates only the ``changelog`` and merges it into the previous version's summaries."""

    def __init__(self, changelog: DataFrame, folder: str, previous_folder: str):
        super().__init__(changelog, folder)
        self._earlier = previous_folder

    def _sum_up(self, summarize: Summarizer, options: Sequence[object]) -> DataFrame:
        deltas = summarize(self.lines, *options, by=[RETRACTED])
        folder = f"{self._earlier}/{get_summary_name(summarize, options)}"
        previous_summary = store.scan(
            deltas.sparkSession, deltas.drop(RETRACTED).schema, [folder]
        )
        return SUMMARY_MEASURES[summarize].patch(previous_summary, deltas)


def _write_ranking(summaries: Rollups, settings: Settings, folder: str) -> DataFrame:
    hits = _keep(run_detectors(summaries, settings), f"{folder}/hits")
    return _keep(risk_ranking(stage(total_score(hits))), f"{folder}/ranking")


def _keep(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return store.scan(df.sparkSession, df.schema, [folder])


def _bucket_id(by: Sequence[str], buckets: int) -> Column:
    """Hash the keys to a bucket, casting to the claims types first as the hash depends on type."""
    key_columns = (F.col(name).cast(CLAIMS_SCHEMA[name]) for name in by)
    return F.pmod(F.xxhash64(*key_columns), buckets).cast("int").alias("bucket")
