"""Unsupervised topic clustering with spherical k-means (Dhillon and Modha, 2001).

A document's *signature* is its set of words, mapped to a short fixed-length vector by signed feature
hashing. Raw signatures would cluster by language, so each is first centred on its language's mean.
All values are integers, which makes every sum exact and the topics independent of how the rows are
partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.batches import to_python_list, with_computed_columns
from claimsieve.llm.documents import sanitized_text
from claimsieve.llm.word_crf import TokenizedTexts
from claimsieve.operators.arrays import Batches, to_list_array, to_matrix
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import Staged, stage, stage_as_table
from claimsieve.options import require_number

N_TOPICS = 8

_WIDTH, _LENGTH = 128, 1000
_CHUNK_BYTES = 2**20
_AFFINITY_SCHEMA = "affinity array<bigint>"


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids (``centres``) and each language's mean affinity to them (``baselines``)."""

    centres: np.ndarray
    baselines: Staged

    def assign(self, signatures_df: DataFrame) -> DataFrame:
        """Replace ``signature`` with the nearest ``topic``. Requires a ``lang`` column."""
        return self._nearest(_with_affinity(signatures_df, self.centres))

    def label(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with the nearest ``topic``. Requires a ``lang`` column."""
        centres = self.centres

        def compute_affinity(texts: pa.Array) -> list:
            return [
                to_list_array(_compute_signatures(TokenizedTexts(texts)) @ centres.T)
            ]

        affinity_df = with_computed_columns(
            docs,
            sanitized_text(),
            _AFFINITY_SCHEMA,
            compute_affinity,
            ["text"],
            _CHUNK_BYTES,
        )
        return self._nearest(affinity_df)

    def _nearest(self, affinity_df: DataFrame) -> DataFrame:
        keyed_df = affinity_df.withColumn("language", _language_join_key())
        centred_affinity = F.expr(
            "nvl(zip_with(affinity, baseline, (a, b) -> a - b), affinity)"
        )
        return (
            lookup_join(keyed_df, self.baselines, "language", "left", "n_docs")
            .withColumn("lead", centred_affinity)
            .withColumn(
                "topic",
                F.expr("concat('topic-', array_position(lead, array_max(lead)))"),
            )
            .select(*affinity_df.drop("affinity").columns, "topic")
        )


def with_signatures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` (word count) and ``signature``, all 0 if it has no words."""

    def compute_columns(texts: pa.Array) -> list:
        words = TokenizedTexts(texts)
        return [
            np.diff(words.firsts),
            to_list_array(_compute_signatures(words).astype(np.int16)),
        ]

    added_schema = "n_tokens bigint, signature array<smallint>"
    return with_computed_columns(
        docs, sanitized_text(), added_schema, compute_columns, ["text"], _CHUNK_BYTES
    )


def fit_topics(
    signatures_df: DataFrame, n_topics: int = N_TOPICS, n_iterations: int = 6
) -> TopicModel:
    """Fit k-means on all rows of ``lang`` and ``signature``, starting from random centroids."""
    require_number("n_topics", n_topics, whole=True, positive=True)
    keyed_df = signatures_df.select(_language_join_key().alias("language"), "signature")
    language_means = stage(
        keyed_df.selectExpr("language", "posexplode(signature)")
        .groupBy("language", "pos")
        .agg(
            F.expr("smallint(round(sum(col) / count(*))) AS mean"),
            F.expr("count(*) AS n"),
        )
        .groupBy("language")
        .agg(
            F.expr("sort_array(collect_list(struct(pos, mean))).mean AS mean"),
            F.expr("max(n) AS n_docs"),
        )
    )
    joined_df = lookup_join(keyed_df, language_means, "language", frequency="n_docs")
    centred_point = F.expr("zip_with(signature, mean, (a, b) -> a - b) AS point")
    points = stage_as_table(joined_df.select(centred_point))
    centres = _normalize_rows(np.random.default_rng(0).normal(size=(n_topics, _WIDTH)))
    for _ in range(n_iterations):
        sum_partition = partial(_sum_by_nearest_centroid, centres=centres)
        partial_sums = points.frame.mapInArrow(
            sum_partition, "place bigint, part bigint"
        ).groupBy("place")
        totals = np.zeros(centres.shape)
        for flat_index, total in partial_sums.sum("part").collect():
            totals.flat[flat_index] = total
        centres = np.where(
            totals.any(axis=1, keepdims=True), _normalize_rows(totals), centres
        )
    baselines_df = _with_affinity(
        language_means.frame.withColumnRenamed("mean", "signature"), centres
    )
    return TopicModel(
        centres, stage(baselines_df.withColumnRenamed("affinity", "baseline"))
    )


def _language_join_key() -> Column:
    """Return a null-safe join key for the ``lang`` column."""
    return F.array(F.col("lang").cast("string"))


def _compute_signatures(words: TokenizedTexts) -> np.ndarray:
    vocabulary = to_python_list(words.spellings.cast(pa.large_binary()))
    n_texts = len(words.firsts) - 1
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary), np.int64, len(vocabulary)
    )
    text_word_keys = np.sort(words.text_no << 32 | hashes[words.spelling_no])
    text_word_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) > 0]
    buckets = (text_word_keys >> 32) * _WIDTH + text_word_keys % _WIDTH
    signs = (text_word_keys >> 30 & 2) - 1
    return _normalize_rows(
        np.bincount(buckets, signs, n_texts * _WIDTH).reshape(n_texts, _WIDTH)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.rint(_LENGTH * matrix / np.where(norms > 0, norms, 1)).astype(np.int64)


def _with_affinity(signatures_df: DataFrame, centres: np.ndarray) -> DataFrame:
    def compute_affinity(signatures: pa.Array) -> list:
        return [to_list_array(to_matrix(signatures) @ centres.T)]

    return with_computed_columns(
        signatures_df,
        F.col("signature"),
        _AFFINITY_SCHEMA,
        compute_affinity,
        ["signature"],
    )


def _sum_by_nearest_centroid(batches: Batches, centres: np.ndarray) -> Batches:
    sums = np.zeros_like(centres)
    for batch in batches:
        points = to_matrix(batch["point"])
        assignments = (points @ centres.T).argmax(axis=1)
        sums += np.eye(len(centres), dtype=np.int64)[assignments].T @ points
    yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})
