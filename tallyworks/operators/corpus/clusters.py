"""K-means clustering of the files' L2-normalized TF-IDF vectors.

Individual files are too sparse to make good seeds, so centroids are initialized from the top
singular vectors. They are refined on the feature-hashed matrix, and the assignment is then
validated, and refined further if needed, against the exact centroids over the full vocabulary.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    lit,
    sqrt,
    struct,
    when,
)

from tallyworks.operators.corpus import matrix
from tallyworks.operators.corpus.folded import (
    FoldedMatrix,
    HashedVectorBatch,
    quartimax_rotate,
)
from tallyworks.operators.corpus.vectors import hashed_ids, build_vector_space
from tallyworks.sources.scratch import checkpoint_with_metrics, scratch_table

_MOST_FOLDED_PASSES = 20
# Iteration on the hashed matrix stops when the relative gain in explained variance is below this.
_SETTLED = 0.02
# Exact iteration stops when at most this fraction of the files would be reassigned.
_MAY_MOVE = 0.04
_NEGLIGIBLE = 1e-12


def _cluster_sums_and_counts(
    rows: HashedVectorBatch, centres: np.ndarray
) -> np.ndarray:
    """Return the sum of the rows nearest to each centroid, with their count in the last column."""
    similarity = 2 * rows.dot(centres) - np.sum(
        centres * centres, axis=1, keepdims=True
    )
    membership = similarity.argmax(axis=0) == np.arange(len(centres))[:, None]
    return np.column_stack([rows.combine(membership), membership.sum(axis=1)])


def folded_centres(folded: FoldedMatrix, count: int, seed: int) -> np.ndarray:
    """Fit up to `count` centroids on the feature-hashed matrix with Lloyd's algorithm.

    The initial candidates are the rotated top singular vectors and their negations. The first
    iteration keeps the half that explain the most variance.
    """
    _, directions = folded.singular_directions(count, count // 2, seed)
    rotated = quartimax_rotate(directions[:count])
    centres = np.vstack([rotated, -rotated])
    explained = 0.0
    for _ in range(_MOST_FOLDED_PASSES):
        totals = folded.total(_cluster_sums_and_counts, centres)
        sums, sizes = np.hsplit(totals[totals[:, -1] > 0], [-1])
        centres = sums / sizes
        gains = np.sum(sizes * (centres - sums.sum(axis=0) / sizes.sum()) ** 2, axis=1)
        top_indices = np.argsort(-gains)[:count]
        centres = centres[top_indices]
        prev_explained = explained
        explained = gains[top_indices].sum()
        if explained <= (1 + _SETTLED) * prev_explained:
            break
    return centres


def _argmin(values: Column) -> Column:
    return (array_position(values, array_min(values)) - 1).cast("int")


def _squared_distances(dot_products: list[Column], squared_norms: np.ndarray) -> Column:
    return array(
        *(
            1 - 2 * dot + float(sq_norm)
            for dot, sq_norm in zip(dot_products, squared_norms)
        )
    )


def _save_and_count_clusters(
    assignments: DataFrame, count: int
) -> tuple[DataFrame, np.ndarray]:
    """Checkpoint the assignments and count the files in each cluster."""
    size_metrics = {f"in_{i}": count_if(col("cluster_no") == i) for i in range(count)}
    checkpointed, sizes = checkpoint_with_metrics(assignments, **size_metrics)
    return checkpointed, np.array(list(sizes.values()))


def _evaluate_assignment(
    assignments: DataFrame, sizes: np.ndarray
) -> tuple[DataFrame, dict]:
    """Compute each file's exact ``distance`` to its centroid and its ``nearest`` cluster, plus summary metrics."""
    cluster, count = col("cluster_no"), len(sizes)
    mean_weights = [
        when(cluster == i, 1 / max(int(size), 1)).otherwise(0.0)
        for i, size in enumerate(sizes)
    ]
    centres = matrix.weighted_word_sums(assignments, mean_weights)
    squared_norms = np.where(
        sizes > 0, matrix.gram_matrix(centres.totals, count).diagonal(), np.inf
    )
    sq_dists = col("squares")
    current_sq_dist = col("squares")[cluster]
    nearest = when(
        array_min(sq_dists) < current_sq_dist - _NEGLIGIBLE, _argmin(sq_dists)
    ).otherwise(cluster)
    return checkpoint_with_metrics(
        matrix.row_dot_products(
            assignments, centres, count, ["file_name", "cluster_no"]
        )
        .withColumn(
            "squares",
            _squared_distances(
                list(map(col, matrix.component_columns(count))), squared_norms
            ),
        )
        .select(
            "file_name",
            "cluster_no",
            when(current_sq_dist > _NEGLIGIBLE, sqrt(current_sq_dist))
            .otherwise(0.0)
            .alias("distance"),
            nearest.alias("nearest"),
        ),
        would_move=avg((col("nearest") != cluster).cast("double")),
        widest=F.max("distance"),
        farthest_file=F.max(struct("distance", "file_name"))["file_name"],
    )


def _run_lloyd_iterations(
    vectors: DataFrame, assignments: DataFrame, count: int
) -> DataFrame:
    """Run exact Lloyd iterations until few files would be reassigned and no empty cluster can be reseeded.

    Every iteration reduces the sum of squared distances, so the loop terminates.
    """
    while True:
        assignments, sizes = _save_and_count_clusters(assignments, count)
        evaluated, metrics = _evaluate_assignment(assignments, sizes)
        empty_clusters = np.flatnonzero(sizes == 0).tolist()
        can_reseed = bool(empty_clusters) and metrics["widest"] > 0
        if metrics["would_move"] <= _MAY_MOVE and not can_reseed:
            return evaluated.drop("nearest")
        target = col("nearest")
        if can_reseed:
            target = when(
                col("file_name") == metrics["farthest_file"], empty_clusters[0]
            ).otherwise(target)
        reassigned = scratch_table(
            evaluated.select("file_name", target.alias("cluster_no"))
        )
        assignments = vectors.join(reassigned, "file_name")


def cluster_files(corpus: DataFrame, count: int = 8, seed: int = 0) -> DataFrame:
    """Return each file's ``cluster_no`` and ``distance`` to its centroid. Both are null for zero vectors."""
    vectors, metrics = checkpoint_with_metrics(
        build_vector_space(corpus, hashed_ids).vectors, rows=F.count("*")
    )
    file_names = corpus.select("file_name")
    if not metrics["rows"]:
        return file_names.withColumns(
            {"cluster_no": lit(None).cast("int"), "distance": lit(None).cast("double")}
        )
    folded = FoldedMatrix(vectors)
    centres = folded_centres(folded, count, seed)
    sq_dists = _squared_distances(
        [col("products")[i] for i in range(len(centres))], np.sum(centres**2, axis=1)
    )
    assignments = (
        vectors.withColumn(
            "products", folded.of_each_row(HashedVectorBatch.dot, centres)
        )
        .withColumn("cluster_no", _argmin(sq_dists))
        .drop("products")
    )
    return file_names.join(
        _run_lloyd_iterations(vectors, assignments, count), "file_name", "left"
    )
