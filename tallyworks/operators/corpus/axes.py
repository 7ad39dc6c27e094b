"""Latent semantic analysis: the leading singular vectors of the TF-IDF matrix.

Iterating on the feature-hashed matrix gives initial file loadings. Passes over the exact matrix refine
them: each maps the loadings to directions over the full vocabulary, rotates those to the principal axes
of their span, and projects the files again, until every axis has a small residual on the exact matrix.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tallyworks.operators.corpus import matrix
from tallyworks.operators.corpus.folded import (
    FoldedMatrix,
    HashedVectorBatch,
    leading_eigenpairs,
)
from tallyworks.operators.corpus.vectors import hashed_ids, build_vector_space
from tallyworks.operators.lookup import Lookup
from tallyworks.sources.scratch import checkpoint_with_metrics, scratch_table

_log = logging.getLogger(__name__)

# An axis has converged once its residual is below this fraction of its estimated singular value. A true
# singular value then lies within a relative distance of this tolerance divided by sqrt(2).
SETTLED_RESIDUAL = 0.04
_SPARE_DIRECTIONS = 4


class SemanticAxes(NamedTuple):
    """``(file_name, coordinates)`` for every file and ``(word, weights)`` for every word."""

    files: DataFrame
    words: DataFrame


def _linear_combinations(coefficients: np.ndarray, count: int) -> Column:
    """Return `count` linear combinations of the component columns, with zeros for missing rows or coefficients."""
    names = matrix.component_columns(coefficients.shape[1])
    sum_exprs = [
        " + ".join(f"{name} * {factor:.17e}" for name, factor in zip(names, row))
        for row in coefficients
    ]
    return array(
        *(expr(f"coalesce({terms}, 0D)") for terms in sum_exprs),
        *[lit(0.0)] * (count - len(sum_exprs)),
    )


class _AxisBasis(NamedTuple):
    """Word-space directions, the files' dot products with them, and the coefficients that map both to the axes."""

    words: DataFrame
    products: DataFrame
    mixes: np.ndarray
    strengths: np.ndarray


def _principal_axes_in_span(
    vectors: DataFrame, basis: Lookup, width: int
) -> _AxisBasis:
    """Compute the orthonormal principal axes within the span of `basis`, by descending singular value."""
    products = scratch_table(
        matrix.row_dot_products(vectors, basis, width, ["file_name"])
    )
    totals = (
        products.agg(
            *(value.alias(name) for name, value in matrix.gram_metrics(width).items())
        )
        .first()
        .asDict()
    )
    eigenvalues, eigenvectors = leading_eigenpairs(
        matrix.gram_matrix(basis.totals, width), width
    )
    orthonormal = eigenvectors / np.sqrt(eigenvalues)[:, None]
    squared_singular_values, rotation = leading_eigenpairs(
        orthonormal @ matrix.gram_matrix(totals, width) @ orthonormal.T, width
    )
    return _AxisBasis(
        basis.rows, products, rotation @ orthonormal, np.sqrt(squared_singular_values)
    )


def _compute_word_directions(
    vectors: DataFrame, loadings: Column, width: int
) -> Lookup:
    return matrix.weighted_word_sums(
        vectors.withColumn("loadings", loadings),
        [col("loadings")[i] for i in range(width)],
    )


def _fit_axes(vectors: DataFrame, count: int, seed: int) -> _AxisBasis:
    hashed_matrix = FoldedMatrix(vectors)
    singular_values, directions = hashed_matrix.singular_directions(
        count, _SPARE_DIRECTIONS, seed
    )
    width = len(singular_values)
    basis = _compute_word_directions(
        vectors,
        hashed_matrix.of_each_row(
            HashedVectorBatch.dot, directions / singular_values[:, None]
        ),
        width,
    )
    while True:
        axes = _principal_axes_in_span(vectors, basis, width)
        width = len(axes.strengths)
        loadings = _linear_combinations(axes.mixes / axes.strengths[:, None], width)
        basis = _compute_word_directions(
            vectors.join(axes.products, "file_name"), loadings, width
        )
        # Each new direction is the axis scaled by its singular value, plus an orthogonal residual.
        squared_residuals = (
            np.diag(matrix.gram_matrix(basis.totals, width)) / axes.strengths**2 - 1
        )
        max_residual = np.sqrt(squared_residuals[:count].max().clip(min=0))
        _log.info("the axes' largest relative residual is %.3g", max_residual)
        if max_residual <= SETTLED_RESIDUAL:
            return axes


def compute_semantic_axes(
    corpus: DataFrame, count: int = 8, seed: int = 0
) -> SemanticAxes:
    """Project every file onto the top `count` orthonormal axes, in order. Axes beyond the matrix rank are zero."""
    space = build_vector_space(corpus, hashed_ids)
    vectors, metrics = checkpoint_with_metrics(space.vectors, rows=F.count("*"))
    files = corpus.select("file_name")
    words = space.words
    coefficients = np.empty((0, 0))
    if metrics["rows"]:
        axes = _fit_axes(vectors, count, seed)
        files = files.join(axes.products, "file_name", "left")
        words = words.join(axes.words, "word_id", "left")
        coefficients = axes.mixes[:count]
    return SemanticAxes(
        files.select(
            "file_name", _linear_combinations(coefficients, count).alias("coordinates")
        ),
        words.select(
            "word", _linear_combinations(coefficients, count).alias("weights")
        ),
    )
