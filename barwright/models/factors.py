"""Common factors in daily stock returns: the leading eigenvectors of the return profiles.

Each pass multiplies the profiles' day-by-day Gram matrix by a block of basis vectors; each task
does so for its own tickers and Spark sums the results. Only that product is collected, and its size
depends on the number of days, not tickers. The next pass extends the basis with the residuals of
the current eigenvector estimates (block Lanczos), until they converge.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, explode

from barwright.functions.statistics import NOISE_TOLERANCE
from barwright.models.passes import sum_over_batches
from barwright.operators.vectors import iter_dense_chunks
from barwright.workspace import materialize, small_table

_SCHEMA = "factor int, day int, score double, explained double"
_OVERSAMPLING = 29
# Maximum residual norm of an eigenvector, relative to its eigenvalue.
_CONVERGENCE_TOLERANCE = 1e-4


def market_factors(profiles: DataFrame, n_factors: int = 3) -> DataFrame:
    """Return each factor's ``score`` per date and its ``explained`` variance ratio."""
    profiles = materialize(profiles)
    n_tickers = profiles.count()
    calendar = profiles.select(explode("days").alias("day")).distinct()
    days = np.sort(calendar.toArrow()["day"].to_numpy())

    rows = []
    if n_tickers:
        eigenvalues, eigenvectors = _leading_eigenpairs(profiles, days, n_factors)
        for factor, (eigenvalue, vector) in enumerate(
            zip(eigenvalues, eigenvectors.T), start=1
        ):
            # The sign is arbitrary; make the largest-magnitude entry positive for reproducibility.
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (factor, day, score, eigenvalue / n_tickers)
                for day, score in zip(days, vector)
            ]
    return small_table(profiles.sparkSession, rows, _SCHEMA).select(
        "factor", date_from_unix_date("day").alias("trade_date"), "score", "explained"
    )


def _leading_eigenpairs(
    profiles: DataFrame, days: np.ndarray, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    block_size = n_factors + _OVERSAMPLING
    basis = product = np.zeros((len(days), 0))
    residuals = np.random.default_rng(0).normal(size=(len(days), block_size))
    while True:
        directions = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, directions])
        product = np.hstack(
            [
                product,
                sum_over_batches(profiles, partial(_gram_product, days, directions)),
            ]
        )
        values, rotation = np.linalg.eigh(basis.T @ product)
        values = values[::-1][:block_size]
        rotation = rotation[:, ::-1][:, :block_size]
        vectors = basis @ rotation
        residuals = product @ rotation - vectors * values
        significant = np.flatnonzero(values[:n_factors] > NOISE_TOLERANCE * values[0])
        converged = (
            np.linalg.norm(residuals, axis=0)
            <= _CONVERGENCE_TOLERANCE * values + NOISE_TOLERANCE * values[0]
        )
        if converged[significant].all():
            return values[significant], vectors[:, significant]


def _gram_product(
    days: np.ndarray, basis: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Multiply the Gram matrix (summed outer products) of a batch of profiles by ``basis``."""
    loadings = sum(
        chunk @ basis[np.searchsorted(days, chunk_days)]
        for chunk_days, chunk in iter_dense_chunks(batch)
    )
    product = np.zeros_like(basis)
    for chunk_days, chunk in iter_dense_chunks(batch):
        product[np.searchsorted(days, chunk_days)] = chunk.T @ loadings
    return product
