"""Exact products with the document-term matrix, whose rows are the files' vectors.

A model is a table with a few *components* per word, so its size is not limited by memory.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyworks.operators.corpus.vectors import entries
from tallyworks.operators.lookup import Lookup


def component_columns(count: int) -> list[str]:
    """Return the column names for a model with `count` components."""
    return [f"c{i}" for i in range(count)]


def gram_metrics(count: int) -> dict[str, Column]:
    """Return aggregate expressions for the pairwise dot products of the component columns."""
    names = component_columns(count)
    return {
        f"{a}_{b}": expr(f"sum({a} * {b})")
        for i, a in enumerate(names)
        for b in names[i:]
    }


def gram_matrix(metrics: dict, count: int) -> np.ndarray:
    """Build the symmetric Gram matrix from the values of `gram_metrics`."""
    names = component_columns(count)
    return np.array(
        [
            [metrics.get(f"{a}_{b}", metrics.get(f"{b}_{a}")) for b in names]
            for a in names
        ]
    )


def weighted_word_sums(vectors: DataFrame, coefficients: Sequence[Column]) -> Lookup:
    """Compute weighted sums of the vectors, as a lookup of ``word_id`` with one component per coefficient.

    The lookup's ``totals`` contain the `gram_metrics`.
    """
    names = component_columns(len(coefficients))
    sums = (
        vectors.withColumns(dict(zip(names, coefficients)))
        .select(*names, entries())
        .groupBy("word_id")
        .agg(
            F.count("*").alias("files"),
            *(F.sum(col(n) * col("weight")).alias(n) for n in names),
        )
    )
    return Lookup(sums, ["word_id"], "files", **gram_metrics(len(coefficients)))


def row_dot_products(
    vectors: DataFrame, model: Lookup, count: int, keys: Sequence[str]
) -> DataFrame:
    """Compute each vector's exact dot product with each component of a `weighted_word_sums` model."""
    products = (
        F.sum(col(name) * col("weight")).alias(name)
        for name in component_columns(count)
    )
    return model.attach(vectors.select(*keys, entries())).groupBy(*keys).agg(*products)
