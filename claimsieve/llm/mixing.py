"""Sample a corpus so that its tokens match target shares by source, language and topic.

Documents with the same value in every dimension form a *cell*. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), rescales the cell weights to each dimension's targets in turn
until all are met. A cell's weight, capped at 1, is the sampling probability of its documents.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.documents import doc_key, hash_to_uniform, sanitized_text
from claimsieve.llm.topics import N_TOPICS, fit_topics, with_signatures
from claimsieve.operators.arrays import Batches
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import (
    LoopState,
    Staged,
    stage_and_observe,
    stage_as_table,
)
from claimsieve.options import require_number

log = logging.getLogger(__name__)

# A target is either a mapping from level to relative weight, or an exponent applied to the levels'
# current shares: 1 leaves them unchanged, 0 makes them uniform.
Target = Mapping[str | None, float] | float

STANDARD_TARGETS: Mapping[str, Target] = {"source": 0.7, "lang": 0.7, "topic": 0.9}

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FittedMix:
    """The fitted ``probability`` of each ``cell``, with its ``n_docs``, ``tokens`` and targets.

    ``last_change`` is the largest absolute change in any probability during the final sweep.
    """

    cells: Staged
    dimensions: Sequence[str]
    last_change: float

    @property
    def converged(self) -> bool:
        """Whether the final sweep changed no probability by more than the tolerance."""
        return self.last_change <= _TOLERANCE

    def sample(self, features_df: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``probability`` and ``kept`` to every row, replacing existing columns of those names.

        Sampling hashes ``doc_key``, so it is deterministic across runs and duplicate rows are kept
        or dropped together. Rows in a cell not seen during fitting get probability 0.
        """
        keyed_df = features_df.drop("probability", "kept").select(
            _cell_key(self.dimensions),
            hash_to_uniform(F.lit(seed), F.col("doc_key")).alias("draw"),
            F.struct("*").alias("row"),
        )
        probabilities = self.cells.select("cell", "probability", "n_docs")
        return lookup_join(
            keyed_df, probabilities, "cell", "left", "n_docs"
        ).selectExpr(
            "row.*",
            "coalesce(probability, 0) AS probability",
            "coalesce(draw < probability, false) AS kept",
        )

    def report(self) -> DataFrame:
        """Return the available, target and expected token counts per dimension and level."""
        per_dimension = [
            self.cells.frame.groupBy(
                F.lit(name).alias("dimension"), F.col("cell")[axis].alias("level")
            ).agg(
                F.expr("sum(tokens) AS available_tokens"),
                F.expr(f"max(goal{axis}) AS target_tokens"),
                F.expr("sum(tokens * probability) AS expected_tokens"),
            )
            for axis, name in enumerate(self.dimensions)
        ]
        return reduce(DataFrame.union, per_dimension)


def extract_mix_features(docs: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Return ``doc_key``, ``source``, ``lang``, ``n_tokens`` (word count) and ``topic`` per row.

    An existing ``topic`` column is used as is. Otherwise, ``n_topics`` topics are fitted on all
    texts. A null text has a word count of 0.
    """
    return _extract_mix_features(docs, n_topics)[0]


def fit_mix(
    features_df: DataFrame,
    targets: Mapping[str, Target] = STANDARD_TARGETS,
    keep_share: float = 0.6,
    max_sweeps: int = 200,
) -> FittedMix:
    """Fit sampling probabilities that keep ``keep_share`` of all ``n_tokens`` in the target shares.

    The keys of ``targets`` are the columns to balance. Null is treated as a regular level, levels
    without a weight are excluded, and the weight of a level missing from the data is redistributed.
    Documents are never upsampled, so a level with too few tokens is kept in full and misses its
    target. If targets conflict, the last one takes precedence; ``FittedMix.report`` shows the
    resulting token counts. Null or negative token counts are treated as 0, and those rows are
    sampled with their cell's probability. Empty input produces an empty mix.

    Raises ``ValueError`` if a target only gives weight to missing levels. If the fit does not
    converge within ``max_sweeps``, a warning is logged and ``converged`` is false.

    Rows are pre-aggregated per cell before the shuffle, so a dominant source causes no skew.
    """
    _validate_mix_options(targets, keep_share, max_sweeps)
    cells, [total_tokens] = stage_and_observe(
        features_df.groupBy(_cell_key(list(targets))).agg(
            F.expr("count(*) AS n_docs"),
            F.expr("double(sum(greatest(n_tokens, 0))) AS tokens"),
        ),
        ["coalesce(sum(tokens), 0)"],
    )
    initial_weight = F.lit(float(keep_share))
    weighted_df = cells.frame.withColumns(
        {"weight": initial_weight, "before": initial_weight}
    )
    for axis, (name, target) in enumerate(targets.items()):
        level_key = F.xxhash64(F.col("cell")[axis])
        targets_df = _compute_token_targets(
            cells.frame, axis, target, keep_share * total_tokens
        )
        if (
            total_tokens
            and isinstance(target, Mapping)
            and targets_df.where(f"goal{axis} > 0").isEmpty()
        ):
            raise ValueError(
                f"The target for {name} gives no weight to any level that has tokens"
            )
        weighted_df = lookup_join(
            weighted_df.withColumn(f"level{axis}", level_key),
            cells.derive(targets_df),
            f"level{axis}",
        )

    if cells.fits_task:
        rake = partial(_rake_in_task, n_axes=len(targets), max_sweeps=max_sweeps)
        raked_df = weighted_df.coalesce(1).mapInArrow(rake, weighted_df.schema)
    else:
        raked_df = _rake_by_joins(weighted_df, len(targets), max_sweeps)
    fitted_cells, [last_change] = stage_and_observe(
        raked_df.withColumn("probability", F.expr("least(weight, 1)")),
        ["coalesce(max(abs(probability - before)), 0)"],
    )
    mix = FittedMix(fitted_cells, list(targets), last_change)
    if not mix.converged:
        log.warning(
            "After %d sweeps, a probability still changed by %.2g",
            max_sweeps,
            last_change,
        )
    return mix


def mix_documents(
    docs: DataFrame, seed: int = 0, n_topics: int = N_TOPICS, **options: object
) -> DataFrame:
    """Sample documents to a target mix of source, language and topic, preserving their columns.

    Topics are assigned as in ``extract_mix_features``, so an existing ``topic`` column is used; no
    other column name can collide. ``options`` are passed to ``fit_mix``. Texts of any length are
    scanned twice and never shuffled.
    """
    features_df, full_rows_df = _extract_mix_features(docs, n_topics)
    return (
        fit_mix(features_df, **options)
        .sample(full_rows_df, seed)
        .where("kept")
        .select("whole.*")
    )


def _extract_mix_features(
    docs: DataFrame, n_topics: int
) -> tuple[DataFrame, DataFrame]:
    """Return the mix features, and a variant with the input row (``whole``) but no ``n_tokens``."""
    base_columns = [doc_key(), "source", "lang", "text", F.struct("*").alias("whole")]
    if "topic" in map(str.lower, docs.columns):
        keyed_df = docs.select(*base_columns, F.col("topic").alias("topic"))
        n_words = F.regexp_count(sanitized_text(), F.lit(r"[\p{L}\p{M}\p{N}]+")).cast(
            "bigint"
        )
        return (
            keyed_df.select(
                "doc_key", "source", "lang", n_words.alias("n_tokens"), "topic"
            ),
            keyed_df,
        )
    keyed_df = docs.select(base_columns)
    signatures_df = stage_as_table(with_signatures(keyed_df.drop("whole"))).frame
    topic_model = fit_topics(signatures_df, n_topics)
    return topic_model.assign(signatures_df), topic_model.label(keyed_df)


def _validate_mix_options(
    targets: Mapping[str, Target], keep_share: float, max_sweeps: int
) -> None:
    require_number("max_sweeps", max_sweeps, whole=True, positive=True)
    if not targets or not 0 < keep_share <= 1:
        raise ValueError("A mix needs a target, and a keep_share above 0 and at most 1")
    for name, target in targets.items():
        for value in target.values() if isinstance(target, Mapping) else [target]:
            require_number(f"The target for {name}", value)


def _cell_key(dimensions: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in dimensions)).alias("cell")


def _compute_token_targets(
    cells: DataFrame, axis: int, target: Target, token_budget: float
) -> DataFrame:
    """Compute the target token count for each level of one dimension."""
    levels_df = cells.groupBy(F.col("cell")[axis].alias("name")).agg(
        F.expr("sum(tokens) AS tokens")
    )
    if isinstance(target, Mapping):
        weights = {
            str(name): float(weight)
            for name, weight in target.items()
            if name is not None
        }
        weight_map = F.create_map(
            *(F.lit(item) for pair in weights.items() for item in pair)
        )
        level_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("name")
        )
        share = F.when(F.isnull("name"), target.get(None, 0)).otherwise(level_weight)
    else:
        share = F.pow("tokens", float(target))
    levels_df = levels_df.withColumn("share", F.when(F.col("tokens") > 0, share))
    target_tokens = token_budget * F.try_divide(
        "share", levels_df.agg(F.sum("share")).scalar()
    )
    return levels_df.select(
        F.xxhash64("name").alias(f"level{axis}"),
        F.coalesce(target_tokens, F.lit(0.0)).alias(f"goal{axis}"),
    )


def _rake_in_task(batches: Batches, n_axes: int, max_sweeps: int) -> Batches:
    batches = list(batches)
    if not batches:
        return
    level_columns = [f"level{axis}" for axis in range(n_axes)]
    cells = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in level_columns]
    )
    codes_by_axis = [
        np.unique(cells[name], return_inverse=True)[1] for name in level_columns
    ]
    tokens = cells["tokens"].to_numpy()
    weight = cells["weight"].to_numpy()
    for _ in range(max_sweeps):
        prev_probability = np.minimum(weight, 1)
        for axis, level_codes in enumerate(codes_by_axis):
            expected_tokens = np.bincount(level_codes, tokens * np.minimum(weight, 1))[
                level_codes
            ]
            target_tokens = cells[f"goal{axis}"].to_numpy()
            factor = np.divide(
                target_tokens,
                expected_tokens,
                out=np.ones(len(target_tokens)),
                where=expected_tokens > 0,
            )
            weight = np.minimum(weight * factor, 1 / _TOLERANCE)
        if np.abs(np.minimum(weight, 1) - prev_probability).max() <= _TOLERANCE:
            break
    for name, values in (("weight", weight), ("before", prev_probability)):
        field_index = cells.schema.get_field_index(name)
        cells = cells.set_column(field_index, cells.field(field_index), [values])
    yield from cells.to_batches()


def _rake_by_joins(cells: DataFrame, n_axes: int, max_sweeps: int) -> DataFrame:
    """Rake with joins when the cells do not fit in one task, e.g. with one source per website."""
    loop = LoopState()
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", F.expr("least(weight, 1)"))
        for axis in range(n_axes):
            marginals_df = cells.groupBy(f"level{axis}").agg(
                F.expr("sum(tokens * least(weight, 1)) AS drawn"),
                F.expr("count(*) AS n_cells"),
            )
            scaled_weight = F.col("weight") * F.expr(
                f"coalesce(try_divide(goal{axis}, drawn), 1)"
            )
            cells = (
                lookup_join(cells, marginals_df, f"level{axis}", frequency="n_cells")
                .withColumn("weight", F.least(scaled_weight, F.lit(1 / _TOLERANCE)))
                .drop("drawn", "n_cells")
            )
        cells = loop.advance(cells).frame
        if cells.where(f"abs(least(weight, 1) - before) > {_TOLERANCE}").isEmpty():
            break
    return cells
