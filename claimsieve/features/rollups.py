"""Claim aggregates shared between detectors, so that each is computed only once per run."""

from __future__ import annotations

import copy
import hashlib
import json
import threading
from collections.abc import Callable, Hashable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.dates import (
    HOLIDAYS,
    Holidays,
    in_year,
    is_off_day,
    split_holidays,
)
from claimsieve.functions.numbers import total_paid
from claimsieve.operators.norms import DEFAULT_NORMS, Norms
from claimsieve.operators.staging import materialize

T = TypeVar("T")

# Called as `summarizer(lines, *options, by=())`. Each output row is derived from the lines of a
# single provider that have the same values in the `by` columns.
Summarizer = Callable[..., DataFrame]


class Rollups:
    """Claim lines with a thread-safe cache of their aggregates.

    Functions that take ``Claims`` accept this in place of a DataFrame. Share one instance between
    them to scan the lines once per aggregate rather than once per function.
    ``norms`` supplies the baseline statistics that detectors compare providers against.
    """

    def __init__(
        self,
        lines: DataFrame,
        shared: bool = True,
        holidays: Holidays = HOLIDAYS,
        norms: Norms = DEFAULT_NORMS,
    ):
        self.lines = lines
        self.holidays = holidays
        self.norms = norms
        self._shared = shared
        self._results: dict[Hashable, object] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @classmethod
    def of(cls, claims: Claims) -> Rollups:
        """Return existing rollups unchanged, or wrap a DataFrame in lazy, single-use rollups."""
        return claims if isinstance(claims, cls) else cls(claims, shared=False)

    def with_norms(self, norms: Norms) -> Rollups:
        """Return a copy that shares the lines and cached aggregates but uses different norms."""
        clone = copy.copy(self)
        clone.norms = norms
        return clone

    def of_year(self, year: int) -> Rollups:
        """Return new rollups filtered to treatments in the given year."""
        return Rollups(
            self.lines.where(in_year(year)), self._shared, self.holidays, self.norms
        )

    def once(self, key: Hashable, compute: Callable[[], T]) -> T:
        """Return the cached result for ``key``, computing it on first access."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def summary(self, summarizer: Summarizer, *options: object) -> DataFrame:
        """Aggregate the lines. Detectors read only through this, so subclasses can store sums."""
        return summarizer(self.lines, *options)

    def by_code(self) -> DataFrame:
        """Return ``n_lines`` and ``revenue`` per provider, specialism (including null) and code."""
        return self._keep("code", self.summary(code_totals))

    def by_month(self, holidays: Holidays | None = None) -> DataFrame:
        """Return ``provider_months`` grouped by ``month_no`` (1 to 12), combining all years.

        Callers that do not use the off-day columns should omit ``holidays``.
        """
        holidays = self.holidays if holidays is None else holidays
        return self._keep(("month", *holidays), self.summary(month_totals, holidays))

    def _keep(self, key: Hashable, aggregate: DataFrame) -> DataFrame:
        # Single-use aggregates stay lazy to allow predicate pushdown and column pruning.
        return (
            self.once(key, lambda: materialize(aggregate))
            if self._shared
            else aggregate
        )


class MonthlyRollup(Rollups):
    """Rollups backed by a stored ``provider_months`` table grouped by ``month_start``.

    The off-day, growth and seasonality detectors can run on it without scanning claim lines. It is
    only valid for the ``holidays`` that the table was built with.
    """

    def __init__(self, months: DataFrame, holidays: Holidays = HOLIDAYS):
        super().__init__(months, shared=False, holidays=holidays)

    def of_year(self, year: int) -> Rollups:
        return MonthlyRollup(
            self.lines.where(in_year(year, "month_start")), self.holidays
        )

    def by_month(self, holidays: Holidays | None = None) -> DataFrame:
        if holidays is not None and split_holidays(holidays) != split_holidays(
            self.holidays
        ):
            raise ValueError("The stored months were kept with other holidays")
        sum_columns = ("n_lines", "revenue", "off_day_lines", "off_day_paid")
        grouped = self.lines.groupBy(
            "provider_id", F.month("month_start").alias("month_no")
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in sum_columns))


Claims = DataFrame | Rollups


def complete(claims: Claims, *columns: str) -> DataFrame:
    """Return the claim lines that are non-null in all of the given columns."""
    return Rollups.of(claims).lines.where(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def get_summary_name(summarizer: Summarizer, options: Sequence[object]) -> str:
    """Return a summary's directory name, which is stable across a JSON round trip of options."""
    serialized = json.dumps(options, default=str).encode()
    return f"{summarizer.__name__}-{hashlib.sha256(serialized).hexdigest()[:12]}"


def code_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate claim lines by provider, specialism and code for ``Rollups.by_code``."""
    paid_lines = complete(lines, "provider_id", "procedure_code", "paid_amt")
    grouped = paid_lines.groupBy(
        *by, "provider_id", "prov_specialism", "procedure_code"
    )
    return grouped.agg(*_volume_aggregates(lines))


def month_totals(
    lines: DataFrame, holidays: Holidays, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate claim lines by provider and month number for ``Rollups.by_month``."""
    return provider_months(
        lines, F.month("treatment_date").alias("month_no"), holidays, by
    )


def provider_months(
    lines: DataFrame,
    month: Column,
    holidays: Holidays = HOLIDAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute line count and revenue per provider and ``month``, in total and on off days."""
    off_day = is_off_day(holidays=holidays)
    return (
        complete(lines, "provider_id", "treatment_date", "paid_amt")
        .groupBy(*by, "provider_id", month)
        .agg(
            *_volume_aggregates(lines),
            F.count_if(off_day).alias("off_day_lines"),
            total_paid(lines, off_day).alias("off_day_paid"),
        )
    )


def _volume_aggregates(lines: DataFrame) -> list[Column]:
    return [F.expr("count(*) AS n_lines"), total_paid(lines).alias("revenue")]
