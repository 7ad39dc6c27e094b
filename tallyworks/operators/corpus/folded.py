"""Fast passes over the feature-hashed document-term matrix, for iterative model fitting.

The vocabulary grows with the corpus, so a model with a parameter per word cannot be broadcast.
Signed feature hashing maps words to a fixed number of columns and preserves dot products in
expectation (Weinberger et al., 2009). The model then has a fixed size, and a pass shuffles no
rows. Hashing is only used for initialization; exact passes refine the result.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

COLUMNS = 1 << 15
# Maximum number of partial sums sent to any one task or to the driver.
FAN_IN = 16
_ROTATION_STEPS = 40
# Convergence tolerance: the maximum relative change in any requested eigenvalue.
_SETTLED = 0.01
_NEGLIGIBLE = 1e-12


class HashedVectorBatch:
    """A batch of feature-hashed sparse vectors. A word ID gives the sign and, modulo `columns`, the column."""

    def __init__(self, word_ids: pa.ListArray, weights: pa.ListArray, columns: int):
        ids = word_ids.flatten().to_numpy()
        self.count, self.columns = len(word_ids), columns
        self.row = np.repeat(np.arange(self.count), word_ids.value_lengths().to_numpy())
        self.column = ids % columns
        self.value = np.where(ids < 0, -1.0, 1.0) * weights.flatten().to_numpy()

    def dot(self, directions: np.ndarray) -> np.ndarray:
        """Return the dot product of each direction with each row: ``(k, columns)`` -> ``(k, count)``."""
        return np.stack(
            [
                np.bincount(self.row, self.value * vec[self.column], self.count)
                for vec in directions
            ]
        )

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Return weighted sums of the rows: ``(k, count)`` -> ``(k, columns)``."""
        return np.stack(
            [
                np.bincount(self.column, self.value * vec[self.row], self.columns)
                for vec in coefficients
            ]
        )


BatchTerm = Callable[[HashedVectorBatch, np.ndarray], np.ndarray]


def leading_eigenpairs(
    symmetric_matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` non-negligible eigenvalues, largest first, and their eigenvectors as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(eigenvalues > _NEGLIGIBLE * eigenvalues[-1])[::-1][
        :count
    ]
    return eigenvalues[top_indices], eigenvectors.T[top_indices]


def quartimax_rotate(directions: np.ndarray) -> np.ndarray:
    """Apply a quartimax rotation to orthonormal directions so that each loads on its own columns."""
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd((directions * directions * directions) @ directions.T)
        directions = u @ vt @ directions
    return directions


def _orthonormalize_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the component of `block` orthogonal to the orthonormal `basis`."""
    scale = np.sum(block * block)
    for _ in range(2):
        block = block - (block @ basis.T) @ basis
        eigenvalues, eigenvectors = np.linalg.eigh(block @ block.T)
        is_nonzero = eigenvalues > _NEGLIGIBLE * scale
        block = (
            eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
        ).T @ block
        scale = 1.0
    return block


def _gram_product(rows: HashedVectorBatch, directions: np.ndarray) -> np.ndarray:
    return rows.combine(rows.dot(directions))


def _sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays, np.zeros(()))
    if total.ndim:
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})


def _sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_arrays(
        np.frombuffer(partial.as_buffer())
        for batch in batches
        for partial in batch["total"]
    )


class FoldedMatrix:
    """Checkpointed ``word_ids`` and ``weights``, not all empty, processed one `HashedVectorBatch` at a time."""

    def __init__(self, vectors: DataFrame, columns: int = COLUMNS):
        self.columns = columns
        self._vectors = vectors.select("word_ids", "weights")
        self._context = vectors.sparkSession.sparkContext
        self._tasks = min(
            vectors.rdd.getNumPartitions(), self._context.defaultParallelism
        )

    def total(self, batch_fn: BatchTerm, model: np.ndarray) -> np.ndarray:
        """Sum ``batch_fn(rows, model)`` over all batches. It must return one row per model row."""
        model_bc = self._context.broadcast(model)
        columns = self.columns
        num_tasks = self._tasks

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_arrays(
                batch_fn(HashedVectorBatch(*b.columns, columns), model_bc.value)
                for b in batches
            )

        partials = self._vectors.coalesce(num_tasks).mapInArrow(
            sum_partition, "total binary"
        )
        while num_tasks > FAN_IN:
            num_tasks = math.ceil(num_tasks / FAN_IN)
            partials = partials.repartition(num_tasks).mapInArrow(
                _sum_partials, "total binary"
            )
        total = sum(
            np.frombuffer(partial.as_buffer())
            for partial in partials.toArrow()["total"]
        )
        model_bc.destroy()
        return total.reshape(len(model), -1)

    def of_each_row(self, batch_fn: BatchTerm, model: np.ndarray) -> Column:
        """Return ``batch_fn(rows, model)`` as an array column. It must return one column per input row."""
        columns = self.columns

        def apply_to_batch(word_ids: pa.Array, weights: pa.Array) -> pa.Array:
            values = batch_fn(
                HashedVectorBatch(word_ids, weights, columns), model
            ).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, len(model), dtype=np.int32), values
            )

        return arrow_udf(apply_to_batch, "array<double>")("word_ids", "weights")

    def singular_directions(
        self, count: int, oversampling: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the top singular values and right vectors by block Krylov iteration (Musco and Musco, 2015).

        Returns ``count + oversampling`` of them, capped at the rank. Only the first `count` need to converge.
        """
        block_size = count + oversampling
        eigenvalues = np.empty(0)
        basis = gram_products = np.empty((0, self.columns))
        block = self.total(
            _gram_product,
            np.random.default_rng(seed).standard_normal((block_size, self.columns)),
        )
        while len(block := _orthonormalize_against(block, basis)):
            basis = np.vstack([basis, block])
            block = self.total(_gram_product, block)
            gram_products = np.vstack([gram_products, block])
            previous = eigenvalues
            eigenvalues, eigenvectors = leading_eigenpairs(
                basis @ gram_products.T, block_size
            )
            if len(previous) == len(eigenvalues) and np.allclose(
                previous[:count], eigenvalues[:count], rtol=_SETTLED
            ):
                break
        return np.sqrt(eigenvalues), eigenvectors @ basis
