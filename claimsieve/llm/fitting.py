"""Training utilities shared by both taggers: bounded sampling, an optimizer and model storage."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.documents import hash_to_uniform
from claimsieve.operators.staging import stage_as_table
from claimsieve.sources import store


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` distinct rows, selected by content hash.

    The rows are first downsampled to about twice that many, since a plain top-k would send ``size``
    rows from every partition to one task. The sampling rate is based on the distinct row count, so
    duplicates do not displace other rows.
    """
    hashed = stage_as_table(df.withColumn("_draw", hash_to_uniform(*df.columns))).frame
    n_distinct = hashed.select("_draw").distinct().count()
    downsampled = hashed.where(F.col("_draw") * n_distinct <= 2 * size + 100).distinct()
    return downsampled.orderBy("_draw", *df.columns).limit(size).drop("_draw")


def save_model(spark: SparkSession, path: str, **params: object) -> None:
    """Publish the model parameters (lists, strings and numbers) as a new JSON version."""
    with store.new_version(spark, path) as folder:
        store.write_json(spark, params, f"{folder}/model.json")


def load_model(spark: SparkSession, path: str) -> dict:
    """Load the latest model parameters saved under ``path``."""
    folder = store.get_latest_version_path(spark, path)
    if folder is None:
        raise FileNotFoundError(f"No model has been saved under {path}")
    return store.read_json(spark, f"{folder}/model.json")


def build_span_array(
    n_texts: int, text_indices: np.ndarray, **fields: Sequence
) -> pa.ListArray:
    """Group spans into one list per text. The spans must be sorted by ``text_indices``."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, spans)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weight arrays in place."""

    _MEAN_DECAY, _SQUARE_DECAY, _TINY = 0.9, 0.99, 1e-8

    def __init__(self, weights: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self._steps += 1
        lr *= (1 - self._SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self._MEAN_DECAY**self._steps
        )
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += (1 - self._MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - self._SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + self._TINY)
