"""Cached detector summaries that are updated incrementally when claim lines are appended.

Every summary is additive over *histories*: all lines of one member at one provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.outliers import declared_costs
from claimsieve.features.lines import pair_counts, periodic_counts
from claimsieve.features.providers import member_costs
from claimsieve.features.rollups import (
    Rollups,
    Summarizer,
    code_totals,
    month_totals,
    get_summary_name,
)
from claimsieve.operators.joins import (
    can_use_bloom_filter,
    align_key_types,
    split_by_bloom_filter,
)
from claimsieve.operators.retraction import RETRACTED, AdditiveMeasures, to_changelog
from claimsieve.operators.staging import materialize, stage, stage_as_table

HISTORY_KEY = ["provider_id", "member_id"]

_UNUSED_COLUMNS = ("billing_date", "billing_party")
_COST_MEASURES = AdditiveMeasures(
    "n_members", ["total_paid"], {"cost_per_member": ("total_paid", "n_members")}
)
# A line's contribution to these summaries is independent of the rest of its history.
_LINE_MEASURES = {
    code_totals: AdditiveMeasures("n_lines", ["revenue"]),
    month_totals: AdditiveMeasures(
        "n_lines", ["revenue", "off_day_lines", "off_day_paid"]
    ),
}
SUMMARY_MEASURES = {
    **_LINE_MEASURES,
    member_costs: _COST_MEASURES,
    declared_costs: _COST_MEASURES,
    pair_counts: AdditiveMeasures("pair_visits"),
    periodic_counts: AdditiveMeasures("periodic_excess"),
}


class CachedSummaries(Rollups):
    """Wraps claim lines and caches every summary computed from them."""

    def __init__(self, lines: DataFrame):
        super().__init__(lines, shared=False)

    def summary(self, summarize: Summarizer, *options: object) -> DataFrame:
        name = get_summary_name(summarize, options)
        return self.once(name, lambda: materialize(self._sum_up(summarize, options)))

    def plus(self, new_lines: DataFrame) -> CachedSummaries:
        """Return summaries with ``new_lines`` appended, reusing this cache. Duplicates are kept."""
        return _AppendedSummaries(self, new_lines)

    def _sum_up(self, summarize: Summarizer, options: Sequence[object]) -> DataFrame:
        return summarize(self.lines, *options)


class _AppendedSummaries(CachedSummaries):
    """Merges ``new_lines`` into the ``base`` summaries when that is cheaper than recomputing."""

    def __init__(self, base: CachedSummaries, new_lines: DataFrame):
        super().__init__(base.lines.unionByName(new_lines))
        self._earlier, self._added = base, new_lines

    def _sum_up(self, summarize: Summarizer, options: Sequence[object]) -> DataFrame:
        changelog = None
        if summarize in _LINE_MEASURES:
            changelog = self._added.withColumn(RETRACTED, F.lit(False))
        elif summarize in SUMMARY_MEASURES:
            changelog = self.once("histories", self._changed_histories)
        if changelog is None:
            return super()._sum_up(summarize, options)
        deltas = summarize(changelog, *options, by=[RETRACTED])
        base_summary = self._earlier.summary(summarize, *options)
        return SUMMARY_MEASURES[summarize].patch(
            base_summary, deltas, together=["provider_id"]
        )

    def _changed_histories(self) -> DataFrame | None:
        """Return a changelog of the histories with new lines, or None if there are too many.

        Bloom filter false positives are harmless: they are retracted and re-added unchanged.
        """
        base_lines, new_lines = (
            lines.drop(*_UNUSED_COLUMNS) for lines in (self._earlier.lines, self._added)
        )
        history_keys = stage(
            align_key_types(base_lines, new_lines, HISTORY_KEY).distinct()
        )
        if not can_use_bloom_filter(history_keys):
            return None
        before = stage_as_table(split_by_bloom_filter(base_lines, history_keys)[0])
        if 2 * before.rows > base_lines.count():
            return None
        return to_changelog(before.frame, before.frame.unionByName(new_lines))
