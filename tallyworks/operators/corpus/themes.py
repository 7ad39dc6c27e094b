"""Unsupervised topic modeling: each theme is a distribution over words, and each file a mixture of themes.

Implements probabilistic latent semantic analysis (Hofmann, 1999) over the full vocabulary. The model is
a table with one row per word. Each expectation-maximization (EM) iteration fits every file's mixture
and sums the expected word counts per theme, until the log-likelihood converges.

No iteration shuffles the term matrix. Model rows for common words are broadcast, up to a size limit,
and rows for rarer words are joined only to the files that contain them.

With random initialization, EM takes dozens of iterations and often merges two topics. Initializing from
the leading singular vectors, quartimax-rotated so that each loads on distinct words, takes only a few.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from tallyworks.functions.numeric import transform_with_sum, sum_of
from tallyworks.functions.text import search_words
from tallyworks.operators.corpus import matrix, scoring
from tallyworks.operators.corpus.folded import (
    FoldedMatrix,
    HashedVectorBatch,
    quartimax_rotate,
)
from tallyworks.operators.corpus.vectors import entries, hashed_ids
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.partitions import spread
from tallyworks.sources.scratch import checkpoint, scratch_table

_log = logging.getLogger(__name__)

# Convergence tolerances: the maximum absolute change in a file's mixture proportions, and the
# relative improvement in the model's log-likelihood per iteration.
SETTLED_SHARE = 1e-3
SETTLED_LIKELIHOOD = 1e-3
_PSEUDO_COUNT = 0.01
_WORDS_SHOWN = 10
_FITTED = "file_name string, shares array<double>, log_likelihood double, word_id bigint, files bigint"


class Themes(NamedTuple):
    """Each file's ``mixture``, each theme's top ``words``, and each word's per-theme ``weights``."""

    files: DataFrame
    themes: DataFrame
    words: DataFrame


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return smoothed / smoothed.sum(axis=0)


def _fit_mixtures(
    word_probs: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Fit each file's theme mixture from its word counts and the word probabilities (one row per theme)."""
    mixtures = _normalize_counts(np.zeros((len(word_probs), len(lengths))))
    active_files = np.arange(len(lengths))
    while len(active_files):
        expected_counts = (
            np.repeat(mixtures[:, active_files], lengths, axis=1) * word_probs
        )
        expected_counts *= counts / expected_counts.sum(axis=0)
        updated = _normalize_counts(
            np.add.reduceat(expected_counts, np.cumsum(lengths) - lengths, axis=1)
        )
        unconverged = (
            np.abs(updated - mixtures[:, active_files]).max(axis=0) > SETTLED_SHARE
        )
        mixtures[:, active_files] = updated
        if not unconverged.all():
            entry_mask = np.repeat(unconverged, lengths)
            active_files = active_files[unconverged]
            lengths = lengths[unconverged]
            counts = counts[entry_mask]
            word_probs = word_probs.compress(entry_mask, axis=1)
    return mixtures


def _fit_files(
    totals: np.ndarray, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield a row per file (mixture, log-likelihood) and a row per word (expected counts by theme)."""
    theme_cols = matrix.component_columns(len(totals))
    for batch in batches:
        encoded_ids, counts = (
            batch["word_ids"].flatten().dictionary_encode(),
            batch["weights"].flatten().to_numpy(),
        )
        lengths = batch["weights"].value_lengths().to_numpy()
        rare_tables = (
            [pa.Table.from_struct_array(batch["rare"].flatten())]
            if "rare" in batch.column_names
            else []
        )
        model_rows = pa.concat_tables(
            [common.value, *rare_tables], promote_options="default"
        )
        words = model_rows.take(
            pc.index_in(encoded_ids.dictionary, model_rows["word_id"])
        )
        vocab_probs = (
            np.array([words[name].to_numpy() for name in theme_cols]) + _PSEUDO_COUNT
        ) / totals[:, None]
        word_probs = vocab_probs.take(encoded_ids.indices, axis=1)
        mixtures = _fit_mixtures(word_probs, counts, lengths)
        joint_probs = np.repeat(mixtures, lengths, axis=1) * word_probs
        log_likelihoods = np.add.reduceat(
            counts * np.log(joint_probs.sum(axis=0)), np.cumsum(lengths) - lengths
        )
        file_stats = {
            "file_name": batch["file_name"],
            "shares": list(mixtures.T),
            "log_likelihood": log_likelihoods,
        }
        expected_counts = joint_probs * (counts / joint_probs.sum(axis=0))
        word_stats = {
            name: np.bincount(encoded_ids.indices, weights)
            for name, weights in zip(["files", *theme_cols], [None, *expected_counts])
        }
        output_tables = pa.table(file_stats), pa.table(
            {"word_id": encoded_ids.dictionary, **word_stats}
        )
        yield from pa.concat_tables(
            output_tables, promote_options="default"
        ).to_batches()


def _build_model(expected_counts: DataFrame, count: int) -> Lookup:
    """Aggregate the expected counts per ``word_id`` and theme, along with per-theme totals."""
    theme_sums = {
        name: F.sum(name).alias(name) for name in matrix.component_columns(count)
    }
    words = expected_counts.groupBy("word_id").agg(
        F.sum("files").alias("files"), *theme_sums.values()
    )
    return Lookup(words, ["word_id"], "files", words=F.count("*"), **theme_sums)


def _smoothed_totals(model: Lookup, count: int) -> np.ndarray:
    totals = np.array(
        [model.totals[name] or 0 for name in matrix.component_columns(count)]
    )
    return totals + _PSEUDO_COUNT * model.totals["words"]


def _with_rare_words(vectors: DataFrame, model: Lookup, count: int) -> DataFrame:
    """Add a ``rare`` array of model rows for each file's non-broadcast words, unless the whole model is broadcast."""
    if model.fits_broadcast:
        return vectors
    common, rare = model.divided()
    words = vectors.select("file_name", explode("word_ids").alias("word_id"))
    rare_words = words.join(broadcast(common.select("word_id")), "word_id", "left_anti")
    grouped_by_file = spread(
        rare_words.join(rare.hint("merge"), "word_id"), "file_name"
    ).groupBy("file_name")
    rare_arrays = grouped_by_file.agg(
        collect_list(struct("word_id", *matrix.component_columns(count))).alias("rare")
    )
    return vectors.join(rare_arrays.hint("merge"), "file_name", "left")


def _run_e_step(vectors: DataFrame, model: Lookup, count: int) -> DataFrame:
    """Run `_fit_files` over all files and materialize the result."""
    theme_cols, (common, _) = matrix.component_columns(count), model.divided()
    common_broadcast = vectors.sparkSession.sparkContext.broadcast(
        common.select("word_id", *theme_cols).toArrow().combine_chunks()
    )
    schema = ", ".join([_FITTED, *(f"{name} double" for name in theme_cols)])
    fit_partition = partial(
        _fit_files, _smoothed_totals(model, count), common_broadcast
    )
    fitted = scratch_table(
        _with_rare_words(vectors, model, count).mapInArrow(fit_partition, schema)
    )
    common_broadcast.destroy()
    return fitted


@contextmanager
def _partitioned_by_file(vectors: DataFrame) -> Iterator[DataFrame]:
    """Repartition the vectors by file and cache them for all joins. Lost partitions are recomputed from the checkpoint."""
    cached = (
        spread(vectors, "file_name")
        .sortWithinPartitions("file_name")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # The planner only knows the partitioning of a cache once it is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _fit_model(
    vectors: DataFrame, model: Lookup, count: int
) -> tuple[DataFrame, Lookup]:
    """Run EM until convergence. Return each file's ``shares`` under the final model, and the model itself."""
    prev_log_likelihood = -math.inf
    while True:
        fitted = _run_e_step(vectors, model, count)
        log_likelihood = fitted.agg(F.sum("log_likelihood")).first()[0] or 0.0
        _log.info("the themes' log-likelihood is %.6g", log_likelihood)
        if log_likelihood - prev_log_likelihood <= SETTLED_LIKELIHOOD * abs(
            log_likelihood
        ):
            return (
                fitted.where(col("word_id").isNull()).select("file_name", "shares"),
                model,
            )
        model = _build_model(fitted.where(col("word_id").isNotNull()), count)
        prev_log_likelihood = log_likelihood


def _count_vectors(counts: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Build each file's ``word_ids``, their counts (``weights``) and a unit vector of word salience (``telling``)."""
    # Words that occur in only one file or in every file carry no topic signal, so their salience is 0.
    salience = (col("word_count") * col("idf") * (1 - 1 / col("doc_freq"))).alias(
        "telling"
    )
    words = collect_list(
        struct("word_id", col("word_count").cast("double").alias("weight"), salience)
    )
    values = col("words.telling")
    unit_vector = transform_with_sum(
        values,
        values,
        lambda value, total: sqrt(coalesce(try_divide(value, total), lit(0.0))),
    )
    return (
        spread(vocabulary.attach(counts), "file_name")
        .groupBy("file_name")
        .agg(words.alias("words"))
        .select("file_name", col("words.word_id"), col("words.weight"), unit_vector)
        .toDF("file_name", "word_ids", "weights", "telling")
    )


def _third_moments(rows: HashedVectorBatch, directions: np.ndarray) -> np.ndarray:
    return np.sum(rows.dot(directions) ** 3, axis=1)


def _dominant_direction_indicators(
    rows: HashedVectorBatch, directions: np.ndarray
) -> np.ndarray:
    """One-hot encode the direction with the largest projection for each file (one row per direction)."""
    return (
        rows.dot(directions).argmax(axis=0) == np.arange(len(directions))[:, None]
    ).astype(float)


def _initialize_model(vectors: DataFrame, count: int, seed: int) -> Lookup:
    """Assign all of a file's word counts to the rotated singular vector on which it has the largest projection."""
    salience_vectors = vectors.withColumns(
        {"weights": col("telling"), "counts": col("weights")}
    )
    assignments = lit([1.0] + [0.0] * (count - 1))
    if not vectors.where(array_max("telling") > 0).isEmpty():
        hashed_matrix = FoldedMatrix(salience_vectors)
        directions = quartimax_rotate(
            hashed_matrix.singular_directions(count, count, seed)[1][:count]
        )
        directions *= np.sign(hashed_matrix.total(_third_moments, directions))
        assignments = hashed_matrix.of_each_row(
            _dominant_direction_indicators,
            np.pad(directions, ((0, count - len(directions)), (0, 0))),
        )
    assigned_vectors = salience_vectors.select(
        "word_ids", col("counts").alias("weights"), assignments.alias("leanings")
    )
    theme_counts = {
        name: col("leanings")[i] * col("weight")
        for i, name in enumerate(matrix.component_columns(count))
    }
    return _build_model(
        assigned_vectors.select("leanings", entries()).withColumns(
            {**theme_counts, "files": lit(1)}
        ),
        count,
    )


def _top_theme_words(words: DataFrame) -> DataFrame:
    """Return the words that contribute most to each theme's KL divergence from the corpus, with their weights."""
    weight = col("weight")
    theme_words = words.select(
        "word", "overall", posexplode("weights").alias("theme_no", "weight")
    )
    order_by = [desc(weight * log(weight / col("overall"))), "word"]
    sorted_words = sort_array(collect_list(struct("place", "word", weight))).alias(
        "all"
    )
    top_words = (
        top_n_per_group(theme_words, ["theme_no"], order_by, _WORDS_SHOWN)
        .groupBy("theme_no")
        .agg(sorted_words)
    )
    return top_words.select(
        "theme_no", col("all.word").alias("words"), col("all.weight").alias("weights")
    )


def discover_themes(corpus: DataFrame, count: int = 8, seed: int = 0) -> Themes:
    """Fit `count` themes and compute each file's mixture proportions, which sum to 1.

    A file without words gets a uniform mixture and a null ``main_theme``.
    """
    counts = scratch_table(
        scoring.term_counts(
            corpus.select("file_name", "content"), tokenizer=search_words
        )
    )
    frequencies = scoring.with_idf(
        scoring.document_frequencies(counts), scoring.count_documents(corpus)
    )
    vocabulary = scoring.word_weights(hashed_ids(frequencies), "word_id")
    vectors = checkpoint(_count_vectors(counts, vocabulary))
    initial_model = _initialize_model(vectors, count, seed)
    count_vectors = vectors.drop("telling")
    with (
        nullcontext(count_vectors)
        if initial_model.fits_broadcast
        else _partitioned_by_file(count_vectors)
    ) as training_vectors:
        fitted, model = _fit_model(training_vectors, initial_model, count)

    theme_cols = matrix.component_columns(count)
    totals = _smoothed_totals(model, count).tolist()
    shares = col("shares")
    words = vocabulary.rows.join(model.rows, "word_id").select(
        "word",
        array(
            *(
                (col(name) + _PSEUDO_COUNT) / total
                for name, total in zip(theme_cols, totals)
            )
        ).alias("weights"),
        (sum_of(map(col, theme_cols)) / sum(totals)).alias("overall"),
    )
    files = (
        corpus.select("file_name")
        .join(fitted, "file_name", "left")
        .select(
            "file_name",
            coalesce(shares, array_repeat(lit(1 / count), count)).alias("mixture"),
            (array_position(shares, array_max(shares)) - 1)
            .cast("int")
            .alias("main_theme"),
        )
    )
    return Themes(files, _top_theme_words(words), words.drop("overall"))
