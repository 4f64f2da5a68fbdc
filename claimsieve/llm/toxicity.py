"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on texts with labelled spans. When only document-level labels are available, the
spans are derived first: they cover the words that match a *cue*, a word or prefix that occurs almost
exclusively in toxic documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.batches import iter_chunks, map_texts, with_computed_columns
from claimsieve.llm.documents import doc_id, sanitized_text
from claimsieve.llm.fitting import (
    Adam,
    bounded_sample,
    load_model,
    save_model,
    build_span_array,
)
from claimsieve.llm.word_crf import BIAS_FEATURE, WordCrf, TokenizedTexts, fit_crf
from claimsieve.operators.arrays import Batches, to_list_array, to_matrix
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import materialize, stage_as_table
from claimsieve.options import require_number

MAX_CUES = 1_000_000

_CUE_COUNTS_SCHEMA = (
    "cue string, n_uses bigint, n_toxic bigint, contexts bigint, texts bigint"
)
_MIN_PURITY = 0.75
_MIN_TEXTS = 3
_FALSE_CUES = 0.2
_SEQUENCE_WORDS = 32
# Tokenized words and their features use about 40x the memory of the raw text.
_CHUNK_BYTES = 2**20
_CALIBRATION_STEPS = 500
# Regularize density heavily so that it only matters if the labels support it. This keeps padding
# from hiding a toxic passage.
_CALIBRATION_L2_PENALTIES = np.array([0.1, 0.1, 10])


@dataclass(frozen=True)
class ToxicityModel:
    """A word ``tagger`` and the logistic ``calibration`` that turns its marginals into a score."""

    tagger: WordCrf
    calibration: np.ndarray


def save_toxicity(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model so that later jobs can score without retraining."""
    save_model(
        spark,
        path,
        features=model.tagger.features.to_pylist(),
        weights=model.tagger.weights.tolist(),
        coupling=model.tagger.coupling,
        calibration=model.calibration.tolist(),
    )


def load_toxicity(spark: SparkSession, path: str) -> ToxicityModel:
    """Load the model most recently saved at ``path``."""
    params = load_model(spark, path)
    tagger = WordCrf(
        pa.array(params["features"]), np.array(params["weights"]), params["coupling"]
    )
    return ToxicityModel(tagger, np.array(params["calibration"]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 100_000,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Train on the documents that have ``labels``: rows of ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_documents`` are used, sampled by hash. Null ids and labels are ignored, and
    conflicting labels resolve to toxic. Duplicate texts carry no extra weight.
    ``max_cues`` is passed to ``label_spans``.
    """
    require_number("max_documents", max_documents, whole=True, positive=True)
    doc_labels_df = labels.select(doc_id(), F.expr("int(toxic) = 1 AS toxic")).dropna()
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(F.expr("any(toxic) AS toxic"))
    texts_df = docs.select(doc_id(), sanitized_text())
    labelled_df = lookup_join(
        texts_df, bounded_sample(doc_labels_df, max_documents), "doc_id"
    )
    labelled_df = _deduplicate(labelled_df.select("text", "toxic"))
    return calibrate(
        fit_tagger(label_spans(labelled_df, max_cues)), labelled_df, max_documents
    )


def label_spans(labelled_df: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Convert rows of ``text`` and ``toxic`` into rows of ``text`` and toxic ``spans``.

    Toxic texts without a cue are dropped, since their toxic words cannot be identified. Every task
    holds all cues in memory, so exceeding ``max_cues`` raises an error; cues are never truncated.
    """
    cues = (
        find_cues(labelled_df)
        .select("cue")
        .limit(max_cues + 1)
        .toArrow()["cue"]
        .combine_chunks()
    )
    if len(cues) > max_cues:
        raise ValueError(f"The labels give more than {max_cues} cues; raise max_cues")

    def find_cue_spans(texts: pa.Array) -> list:
        words = TokenizedTexts(texts)
        first_words, last_words = words.spans(words.weigh(cues, np.ones(len(cues))) > 0)
        bounds = words.char_bounds()
        span_fields = {"start": bounds[first_words, 0], "end": bounds[last_words, 1]}
        return [build_span_array(len(texts), words.text_no[first_words], **span_fields)]

    spans_schema = "spans array<struct<start: bigint, end: bigint>>"
    toxic_df = with_computed_columns(
        labelled_df.where("toxic"),
        F.col("text"),
        spans_schema,
        find_cue_spans,
        (),
        _CHUNK_BYTES,
    )
    clean_df = labelled_df.where("NOT toxic").withColumn("spans", F.array())
    return (
        materialize(toxic_df.where("size(spans) > 0"))
        .unionByName(clean_df)
        .drop("toxic")
    )


def find_cues(labelled_df: DataFrame) -> DataFrame:
    """Find all cues in rows of ``text`` and ``toxic``; return ``cue``, ``n_uses`` and ``n_toxic``.

    A word counts as one use per text, however often it is repeated there. A cue must occur in
    several toxic texts and pass a likelihood-ratio test corrected for multiple comparisons.
    Duplicates of one toxic text would make all its rare words significant, so uses are discounted
    unless they follow different words. Distinct texts and contexts are estimated with 64-bit sketches.
    """
    counts = stage_as_table(
        labelled_df.select(
            sanitized_text(), "toxic", F.xxhash64("text").alias("text_hash")
        )
        .dropna()
        .transform(map_texts, _count_features, _CUE_COUNTS_SCHEMA)
        .groupBy("cue")
        .agg(
            F.expr("sum(n_uses) AS n_uses"),
            F.expr("sum(n_toxic) AS n_toxic"),
            F.expr("bit_count(bit_or(contexts)) AS n_bits"),
            F.expr("bit_count(bit_or(texts)) AS n_texts"),
        )
        .where("n_toxic > 1")
    )
    prior = (
        counts.frame.where(F.col("cue") == BIAS_FEATURE)
        .selectExpr("n_toxic / n_uses")
        .scalar()
    )
    log_ratio = """n_toxic * ln(purity / prior)
        + coalesce((n_uses - n_toxic) * ln(try_divide(1 - purity, 1 - prior)), 0)"""
    independent_fraction = "least(1, -64 * ln(1 - n_bits / 64) / n_toxic)"
    return (
        counts.frame.withColumns({"prior": prior, "purity": F.expr("n_toxic / n_uses")})
        .withColumn("evidence", F.expr(f"({log_ratio}) * {independent_fraction}"))
        .where(f"purity >= greatest(prior, {_MIN_PURITY}) AND n_texts >= {_MIN_TEXTS}")
        .where(F.col("evidence") >= math.log((counts.rows + 1) / _FALSE_CUES))
        .select("cue", "n_uses", "n_toxic")
    )


def fit_tagger(examples_df: DataFrame, max_sequences: int = 24_000) -> WordCrf:
    """Train on rows of ``text`` and toxic ``spans``, each a ``start`` and ``end`` in code points.

    A word is toxic if it overlaps a span; null spans mean a clean text. Texts are split into
    32-word sequences, and at most ``max_sequences`` distinct ones are used: a quarter with toxic
    words, the rest from clean texts. If there are no toxic words, the model tags every word as clean.
    """
    require_number("max_sequences", max_sequences, whole=True, positive=True)
    texts_df = examples_df.select(sanitized_text(), "spans")
    has_spans = F.expr("coalesce(size(spans), 0) > 0")
    schema = "text string, tags bigint"
    toxic_df = map_texts(
        texts_df.where(has_spans), _encode_tagged_sequences, schema
    ).where("tags <> 0")
    clean_df = map_texts(texts_df.where(~has_spans), _encode_tagged_sequences, schema)
    max_toxic = -(-max_sequences // 4)
    sample_df = bounded_sample(toxic_df, max_toxic).union(
        bounded_sample(clean_df, max_sequences - max_toxic)
    )
    sequences = sample_df.toArrow().sort_by(
        [("text", "ascending"), ("tags", "ascending")]
    )
    words = TokenizedTexts(sequences["text"].combine_chunks())
    positions = np.arange(len(words.text_no)) - words.firsts[words.text_no]
    return fit_crf(
        words, sequences["tags"].to_numpy()[words.text_no] >> positions & 1 == 1
    )


def calibrate(
    tagger: WordCrf, labelled_df: DataFrame, max_documents: int = 100_000
) -> ToxicityModel:
    """Fit a logistic regression on toxic word count and density, non-decreasing in both.

    At most ``max_documents`` rows of ``text`` and ``toxic`` are used. Unless both classes are
    present, fitting is skipped and every text scores close to 0.
    """

    def compute_features(texts: pa.Array) -> list:
        words = TokenizedTexts(texts)
        return [to_list_array(_calibration_features(words, tagger.marginals(words)))]

    training_df = labelled_df.select(
        "text", "toxic", F.xxhash64("text").alias("text_hash")
    )
    added_schema = "evidence array<double>"
    training_df = with_computed_columns(
        training_df,
        sanitized_text(),
        added_schema,
        compute_features,
        ["text"],
        _CHUNK_BYTES,
    )
    sample = bounded_sample(training_df.dropna(), max_documents).toArrow()
    is_toxic = sample["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(tagger, np.array([-30.0, 0, 0]))
    features = to_matrix(sample["evidence"])
    weights = np.zeros(3)
    optimizer = Adam([weights])
    for step in range(_CALIBRATION_STEPS):
        errors = _predict_proba(features, weights) - is_toxic
        gradient = errors @ features + _CALIBRATION_L2_PENALTIES * weights
        optimizer.step([gradient], 0.3 * (1 - step / _CALIBRATION_STEPS))
        weights[1:] = weights[1:].clip(0)
    return ToxicityModel(tagger, weights)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``toxic_spans``, and remove the columns in ``drop``.

    The score ranges from 0 to 1 and increases with the expected count and density of toxic words.
    ``predicted`` is 1 at or above ``threshold``. A span is a run of words with a toxic probability
    above 0.5, given as its ``start`` and ``end`` in code points and its maximum ``probability``.

    The score depends only on the text, which is never truncated. Null texts and texts without words
    get the minimum score. Rows are scored independently without a shuffle, so duplicates get
    identical results. Existing columns with the output names are overwritten.
    """

    def score_texts(texts: pa.Array) -> list:
        words = TokenizedTexts(texts)
        marginals = model.tagger.marginals(words)
        bounds = words.char_bounds()
        scores = _predict_proba(
            _calibration_features(words, marginals), model.calibration
        )
        first_words, last_words = words.spans(marginals > 0.5)
        max_probs = np.maximum.reduceat(marginals, first_words)
        span_fields = {
            "start": bounds[first_words, 0],
            "end": bounds[last_words, 1],
            "probability": max_probs,
        }
        spans = build_span_array(len(texts), words.text_no[first_words], **span_fields)
        return [scores, (scores >= threshold).astype(np.int32), spans]

    spans_schema = (
        "toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"
    )
    added_schema = f"score double, predicted int, {spans_schema}"
    return with_computed_columns(
        docs, sanitized_text(), added_schema, score_texts, drop, _CHUNK_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(
        docs.selectExpr("text", "struct(*) AS row"), model, threshold, ["text"]
    )
    return scored_df.where("predicted = 0").select("row.*")


def _deduplicate(labelled_df: DataFrame) -> DataFrame:
    """Deduplicate rows by hash to avoid shuffling the text."""
    dedup_columns = {
        "key": F.xxhash64(*labelled_df.columns),
        "row_no": F.monotonically_increasing_id(),
    }
    keyed_df = stage_as_table(labelled_df.withColumns(dedup_columns)).frame
    key_counts_df = keyed_df.groupBy("key").agg(
        F.expr("min(row_no) AS first"), F.expr("count(*) AS n")
    )
    joined_df = lookup_join(keyed_df, key_counts_df.where("n > 1"), "key", "left", "n")
    return joined_df.where("first IS NULL OR first = row_no").select(
        labelled_df.columns
    )


def _calibration_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return per text an intercept and log1p of the expected toxic words, in total and per 1,000."""
    n_words = np.diff(words.firsts)
    expected_toxic = np.bincount(words.text_no, marginals, len(n_words))
    density = 1000 * expected_toxic / np.maximum(n_words, 1)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(expected_toxic), np.log1p(density)]
    )


def _predict_proba(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features * weights).sum(axis=1)))


def _count_features(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        features, feature_ids = words.numbered_features()
        uses = np.unique(words.text_no << 32 | words.spelling_no, return_index=True)[1]
        toxic_uses = uses[
            chunk["toxic"].to_numpy(zero_copy_only=False)[words.text_no[uses]]
        ]
        # Identify a word's context by hashing the bytes that precede it.
        text_ids = words.text_no[toxic_uses]
        context_offsets = words.bounds[toxic_uses, :1] - np.arange(2, 6)
        in_text = context_offsets >= words.bounds[words.firsts[text_ids], :1]
        context_hashes = (
            words.data.take(context_offsets, mode="clip") * in_text
        ) @ np.array([1, 7, 19, 37])
        counts = {"cue": features}
        text_hashes = chunk["text_hash"].to_numpy()[text_ids]
        for name, word_indices in [("n_uses", uses), ("n_toxic", toxic_uses)]:
            used_ids = feature_ids[:, words.spelling_no[word_indices]].ravel()
            counts[name] = np.bincount(used_ids, minlength=len(features))
        for name, hashes in [("contexts", context_hashes), ("texts", text_hashes)]:
            counts[name] = np.zeros(len(features), np.int64)
            np.bitwise_or.at(
                counts[name], used_ids, np.tile(1 << hashes % 64, len(feature_ids))
            )
        yield pa.record_batch(counts)


def _encode_tagged_sequences(batches: Batches) -> Batches:
    """Split texts into word sequences, each with a bitmask of its toxic words."""
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        spans = chunk["spans"].flatten()
        span_text_ids = np.repeat(
            np.arange(len(chunk)), chunk["spans"].value_lengths().fill_null(0)
        )
        word_starts, word_ends = (words.text_no[:, None] << 32 | words.char_bounds()).T
        coverage_deltas = np.zeros(len(word_starts) + 1, np.int64)
        span_starts, span_ends = (
            span_text_ids << 32 | spans.field(field) for field in ("start", "end")
        )
        np.add.at(coverage_deltas, np.searchsorted(word_ends, span_starts, "right"), 1)
        np.add.at(coverage_deltas, np.searchsorted(word_starts, span_ends), -1)
        positions = (
            np.arange(len(word_starts)) - words.firsts[words.text_no]
        ) % _SEQUENCE_WORDS
        first_words = np.flatnonzero(positions == 0)
        last_words = np.append(first_words, len(word_starts))[1:] - 1
        tags = np.add.reduceat(
            (coverage_deltas.cumsum()[:-1] > 0) << positions, first_words
        )
        yield pa.record_batch(
            {"text": words.stretches(first_words, last_words), "tags": tags}
        )
