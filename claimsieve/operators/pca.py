"""Principal component analysis of sparse feature tables, and column standardization.

MLlib's PCA neither centres its output nor handles wide data, and its scaler uses the sample
standard deviation. This module decomposes narrow tables with a tall-and-skinny QR (Demmel et al.,
2012), which stays accurate when a few extreme rows dominate the variance. Wide tables use subspace
iteration, which keeps the loadings distributed. Both methods work with singular values rather than
their squares, and use the same threshold to detect zero-variance components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.numbers import FLOAT_TOLERANCE
from claimsieve.operators.arrays import Batches, axis_names, to_list_array, to_matrix
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import (
    LoopState,
    Staged,
    materialize,
    stage_and_observe,
)

# Up to this many features, each task's R factor (features by features) is small enough to collect.
MAX_DENSE_WIDTH = 512
_FACTORS_PER_MERGE = 32

# Iterating with extra basis vectors speeds up convergence of the leading components.
_OVERSAMPLING = 9
_MAX_ITERATIONS = 500

# Relative tolerances for treating a residual as converged and a singular value as zero.
_CONVERGENCE_TOLERANCE = 1e-10
_VARIANCE_TOLERANCE = 1e-12
# Loadings that agree to this many decimals are tied.
_TIE_DIGITS = 10

MatrixReader = Callable[[Batches], Iterator[np.ndarray]]


def pca_project(
    features: DataFrame,
    key_col: str,
    feature_col: str,
    value_col: str,
    k: int = 3,
    max_dense_width: int = MAX_DENSE_WIDTH,
) -> DataFrame:
    """Project each key's centred, unscaled features onto the top ``k`` principal components.

    ``features`` has one row per integer key and feature name; missing pairs are treated as 0.
    Returns the key and ``pc1`` to ``pc<k>``. Each component's sign makes its largest absolute
    loading positive, with ties going to the first feature. Missing or zero-variance components
    yield 0.
    """
    entries = features.selectExpr(
        f"bigint({key_col}) AS id",
        f"{feature_col} AS feature",
        f"double({value_col}) AS value",
    )
    entries = materialize(entries.repartition("id").sortWithinPartitions("id"))
    feature_rows = entries.select("feature").distinct().take(max_dense_width + 1)
    if len(feature_rows) <= max_dense_width:
        projected = _project_narrow(
            entries, sorted(row.feature for row in feature_rows), k
        )
    else:
        projected = _project_wide(entries, k)
    return projected.withColumnRenamed("id", key_col)


def standardize(points: DataFrame, columns: Mapping[str, str]) -> Staged:
    """Add each column's z-score under its mapped name, using the population standard deviation.

    Constant columns yield 0 for every row.
    """
    moment_exprs = [
        f"{moment}(double({name}))"
        for name in columns
        for moment in ("avg", "stddev_pop")
    ]
    staged, moments = stage_and_observe(points, moment_exprs)
    scaled = {}
    for name, mean, stddev in zip(columns, moments[::2], moments[1::2]):
        if stddev and stddev > abs(mean) * FLOAT_TOLERANCE:
            scaled[columns[name]] = F.expr(f"({name} - {mean!r}D) / {stddev!r}D")
        else:
            # Avoid a literal: Spark would constant-fold derived join keys and lose the equi-join.
            scaled[columns[name]] = F.expr(f"abs({name}) * 0D")
    return staged.derive(staged.frame.withColumns(scaled))


def _project_narrow(
    entries: DataFrame, feature_names: Sequence[str], k: int
) -> DataFrame:
    def read_matrices(batches: Batches) -> Iterator[np.ndarray]:
        return (matrix for _, matrix in _dense_rows(batches, feature_names))

    mean, singular_values, components, data_norm = _centred_svd(
        entries, read_matrices, len(feature_names)
    )
    loadings = np.zeros((k, len(feature_names)))
    for axis, (singular_value, component) in enumerate(
        zip(singular_values[:k], components)
    ):
        if _has_variance(singular_value, data_norm):
            max_index = np.abs(component).round(_TIE_DIGITS).argmax()
            loadings[axis] = component * np.sign(component[max_index])

    def project(batches: Batches) -> Batches:
        for ids, matrix in _dense_rows(batches, feature_names):
            # Unlike a matrix product, row sums give identical rows exactly equal coordinates.
            coordinates = [
                ((matrix - mean) * loading).sum(axis=1) for loading in loadings
            ]
            yield pa.record_batch([ids, *coordinates], ["id", *axis_names(k)])

    axis_schema = ", ".join(f"{name} double" for name in axis_names(k))
    return entries.mapInArrow(project, f"id bigint, {axis_schema}")


def _dense_rows(
    batches: Batches, feature_names: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pivot entries sorted by id into ids and dense rows, buffering rows that may span batches."""
    pending_id = np.zeros(0, np.int64)
    pending_row = np.zeros((0, len(feature_names)))
    for batch in batches:
        ids = np.union1d(pending_id, batch["id"])
        col_indices = pc.index_in(batch["feature"], pa.array(feature_names))
        matrix = np.zeros((len(ids), len(feature_names)))
        matrix[: len(pending_id)] = pending_row
        matrix[ids.searchsorted(batch["id"]), col_indices] = batch["value"]
        yield ids[:-1], matrix[:-1]
        pending_id, pending_row = ids[-1:], matrix[-1:]
    yield pending_id, pending_row


def _project_wide(entries: DataFrame, k: int) -> DataFrame:
    loadings = materialize(_subspace_iteration(entries, k))
    sign_exprs = (
        f"min(struct(-round(abs(v[{axis}]), {_TIE_DIGITS}), feature, sign(v[{axis}]) AS sign)).sign"
        for axis in range(k)
    )
    signs = loadings.selectExpr(*sign_exprs).first()
    return _centred_scores(entries, loadings, k).selectExpr(
        "id",
        *(
            f"v[{axis}] * {signs[axis]} AS {name}"
            for axis, name in enumerate(axis_names(k))
        ),
    )


def _subspace_iteration(entries: DataFrame, k: int) -> DataFrame:
    """Multiply a basis by the data matrix and its transpose until the top ``k`` vectors converge.

    Scores are orthonormalized between the two products so that a dominant component cannot swamp
    the others. Each feature's ``v`` holds its row of the current basis, then of the previous one.
    """
    width = k + _OVERSAMPLING
    [data_norm] = entries.selectExpr("sqrt(sum(value * value))").first()
    random_vector = _vector(f"xxhash64({j}, feature) / 1e19" for j in range(width))
    initial = materialize(
        entries.select("feature").distinct().withColumn("v", random_vector)
    )
    to_basis = _orthonormalizing_transform(
        _tall_skinny_qr(initial.select("v"), _array_rows, width)
    )
    basis = _multiply_by_matrix(initial, np.hstack([to_basis, np.zeros_like(to_basis)]))
    current, previous, image = np.hsplit(np.eye(3 * width), 3)

    loop = LoopState()
    for _ in range(_MAX_ITERATIONS):
        scores = _centred_scores(entries, basis, width)
        mean, singular_values, rotation, _ = _centred_svd(
            scores.select("v"), _array_rows, width
        )
        inverse = 1 / np.where(
            singular_values > FLOAT_TOLERANCE * data_norm, singular_values, np.inf
        )
        back_projected = _weighted_sums(
            entries,
            _multiply_by_matrix(scores, rotation.T * inverse, mean),
            "id",
            "feature",
            width,
        )
        joined = basis.join(back_projected.toDF("feature", "image"), "feature")
        state = loop.advance(
            joined.selectExpr("feature", "concat(v, image) AS v")
        ).frame
        # The small R factor can replace the tall matrices because it has the same inner products.
        r_factor = _tall_skinny_qr(state.select("v"), _array_rows, 3 * width)
        orthogonal_part = image - current @ (r_factor @ current).T @ (r_factor @ image)
        residuals = np.linalg.norm(r_factor @ orthogonal_part, axis=0)
        if (
            residuals
            <= _CONVERGENCE_TOLERANCE * singular_values + FLOAT_TOLERANCE * data_norm
        )[:k].all():
            return _multiply_by_matrix(
                state, (rotation.T * _has_variance(singular_values, data_norm))[:, :k]
            )

        # Momentum damps all eigenvalues below the smallest one tracked. When they are close together,
        # this reduces the iteration count to its square root (De Sa et al., 2018).
        min_eigenvalue = singular_values[-1] ** 2
        scaled_rotation = rotation.T * inverse**2
        momentum = (
            min_eigenvalue / 2 * current + (min_eigenvalue / 4) ** 2 * previous
        ) @ scaled_rotation
        updated = current @ rotation.T + orthogonal_part * inverse - momentum
        to_basis = _orthonormalizing_transform(r_factor @ updated)
        basis = _multiply_by_matrix(
            state, np.hstack([updated @ to_basis, current @ scaled_rotation @ to_basis])
        )
    raise RuntimeError(
        f"The principal components did not settle in {_MAX_ITERATIONS} iterations"
    )


def _has_variance(
    singular_value: np.ndarray | float, data_norm: float
) -> np.ndarray | bool:
    return singular_value > _VARIANCE_TOLERANCE * data_norm


def _orthonormalizing_transform(matrix: np.ndarray) -> np.ndarray:
    """Return the transform to an orthonormal basis of the column space, padded with zero columns."""
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    return vt.T / np.where(
        _has_variance(singular_values, singular_values[0]), singular_values, np.inf
    )


def _centred_svd(df: DataFrame, reader: MatrixReader, width: int) -> tuple:
    """Return the mean, the centred data's singular values and right vectors, and the uncentred norm."""

    def prepend_ones(batches: Batches) -> Iterator[np.ndarray]:
        return (np.insert(matrix, 0, 1, axis=1) for matrix in reader(batches))

    # With a leading column of ones, the first row of R encodes the means and the rest is centred.
    r_factor = _tall_skinny_qr(df, prepend_ones, width + 1)
    _, singular_values, vt = np.linalg.svd(r_factor[1:, 1:])
    return (
        r_factor[0, 1:] / r_factor[0, 0],
        singular_values,
        vt,
        np.linalg.norm(r_factor[:, 1:]),
    )


def _centred_scores(entries: DataFrame, loadings: DataFrame, width: int) -> DataFrame:
    scores = materialize(_weighted_sums(entries, loadings, "feature", "id", width))
    mean = scores.select(_vector(f"avg(v[{j}])" for j in range(width))).scalar()
    centred = _vector(f"v[{j}] - mean[{j}]" for j in range(width))
    return scores.withColumn("mean", mean).select("id", centred)


def _weighted_sums(
    entries: DataFrame, vectors: DataFrame, on: str, by: str, width: int
) -> DataFrame:
    sums = _vector(f"sum(value * v[{j}])" for j in range(width))
    return lookup_join(entries, vectors, on).groupBy(by).agg(sums)


def _multiply_by_matrix(
    vectors: DataFrame, matrix: np.ndarray, origin: np.ndarray | float = 0.0
) -> DataFrame:
    """Compute ``(v - origin) @ matrix``, first truncating each ``v`` to the matrix's row count."""

    def multiply(batches: Batches) -> Batches:
        for batch in batches:
            product = (to_matrix(batch["v"])[:, : len(matrix)] - origin) @ matrix
            yield batch.set_column(1, "v", to_list_array(product))

    return vectors.mapInArrow(multiply, vectors.schema)


def _vector(elements: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})").alias("v")


def _array_rows(batches: Batches) -> Iterator[np.ndarray]:
    return (to_matrix(batch.column(0)) for batch in batches)


def _tall_skinny_qr(df: DataFrame, reader: MatrixReader, width: int) -> np.ndarray:
    """Compute the R factor of a QR decomposition by tree-reducing the per-partition factors."""

    def combine(blocks: Iterable[np.ndarray]) -> np.ndarray:
        r_factor = np.zeros((width, width))
        for block in blocks:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, np.reshape(block, (-1, width))]), mode="r"
            )
        return r_factor

    def factorize(batches: Batches) -> Batches:
        yield pa.record_batch({"factor": [combine(reader(batches)).ravel()]})

    factors = df.mapInArrow(factorize, "factor array<double>")
    n_factors = df.rdd.getNumPartitions()
    if n_factors <= _FACTORS_PER_MERGE:
        return combine(row.factor for row in factors.collect())
    repartitioned = materialize(
        factors.repartition(math.ceil(n_factors / _FACTORS_PER_MERGE))
    )
    return _tall_skinny_qr(repartitioned, _array_rows, width)
