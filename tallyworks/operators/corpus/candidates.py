"""Candidate pair generation for similarity joins, without an all-pairs comparison.

Vectors are shuffled into posting lists, each vector with a compact summary. Unrelated vectors collide more
often as a corpus grows, but their summaries filter them out inside the task, so those pairs never become rows.

`by_prefix` has no false negatives. It uses prefix filtering with L2-norm bounds (Bayardo, Ma and Srikant,
2007; Anastasiu and Karypis, 2014). Words are ordered rarest first, and a vector's *prefix* is its
leading words up to where the norm of the suffix falls below the threshold. Two vectors can reach the
threshold only if their prefixes share a word, so frequent words are not indexed.

`by_signature` uses locality-sensitive hashing (LSH) and may miss a few pairs. Weighted MinHash samples words by
their squared weights, with the same random numbers for every vector (Moulton and Jiang, 2018). Vectors are paired
if they sampled the same words in a band and agree on enough SimHash bits (Charikar, 2002). Unrelated files often
share a single rare word but seldom a whole band, so this method scales better.

Its false negative bound depends only on the cosine, however differently two vectors weight their shared words.
With squared weights ``p`` and ``q``, one MinHash collides with probability ``J = sum(p[i] * q[i] / D[i])``, where
``D[i] = sum(max(p[j] * q[i], q[j] * p[i]) for all j)``. The ``D`` sum to at most 2, so by Cauchy-Schwarz
``cosine**2 <= 2 * J``. The number of bands is chosen from this lower bound on ``J``.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    substring,
    xxhash64,
)

from tallyworks.functions.numeric import integer_divide
from tallyworks.operators.lookup import Lookup
from tallyworks.partitions import spread, task_count
from tallyworks.sources.scratch import scratch_table

# Long posting lists are salted for joins: each slice of about this many files gets its own shuffle key.
SLICE_SIZE = 256
# Slice size for lists whose members are compared inside tasks, which hold two such slices at a time.
HELD_MEMBERS = 1 << 16
# Tolerance applied to bounds so that floating-point error cannot drop a pair.
SLACK = 1e-6
LEAST_BAND_WORDS = 2
# A vector is shuffled once per stem (band prefix). Bands stay short to respect this cap, costing time but not recall.
_MOST_STEMS = 64
# Expected number of matching endings (band suffixes) for a pair at the threshold that shares a stem.
_EXPECTED_ENDINGS = 1.5
# Probability that a pair at the threshold shares no band, and that it fails each stage of the SimHash check.
_BAND_MISS = 0.03
_LOOK_MISS = 0.003
_PLANES = 1024
_PLANES_PER_LOOK = 256
_NORMAL_NUMBERS = 1 << 20
# The dot product of two uint8 vectors of this length is exact in float32.
_OUTLINE_BINS = 256
# Rows per side of a comparison tile, and the number of random values that a task holds at a time.
_TILE_MEMBERS = 512
_CHUNK_DRAWS = 1 << 17

_MemberArrays = dict[str, np.ndarray]


def _last_slice_index(size: int) -> Column:
    return integer_divide(col("list_size") - 1, size)


def assign_slice(member_col: str, size: int | None = None) -> Column:
    """Hash a member of a list of length ``list_size`` to its slice index."""
    return pmod(xxhash64(member_col), _last_slice_index(size or SLICE_SIZE) + 1)


def explode_slices(size: int | None = None) -> Column:
    """Generate one row per slice index of a list of length ``list_size``."""
    return explode(sequence(lit(0), _last_slice_index(size or SLICE_SIZE)))


def side(rows: DataFrame, suffix: str, *shared: str) -> DataFrame:
    """Add a suffix to all column names except those in `shared`."""
    return rows.toDF(
        *(name if name in shared else f"{name}_{suffix}" for name in rows.columns)
    )


class _PairFilter(NamedTuple):
    """`places` returns the row indices of the matching pairs in two tiles. `reported` lists the output columns."""

    places: Callable[[_MemberArrays, _MemberArrays], tuple[np.ndarray, np.ndarray]]
    reported: tuple[str, ...] = ("vector",)


def _as_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column to NumPy. Fixed-length binary values become the rows of a uint8 matrix."""
    values = column.to_numpy()
    return (
        np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)
        if values.dtype == object
        else values
    )


def _split_into_tiles(start: int, stop: int) -> list[slice]:
    return [
        slice(offset, min(offset + _TILE_MEMBERS, stop))
        for offset in range(start, stop, _TILE_MEMBERS)
    ]


def _tile_pairs(
    cells: np.ndarray, is_guest: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield tile pairs of the sorted rows. A cell holds one slice of a list, or two, the second flagged `is_guest`."""
    bounds = np.flatnonzero(
        np.r_[True, (cells[:, 1:] != cells[:, :-1]).any(axis=0), True]
    )
    for cell in np.flatnonzero(np.diff(bounds) > 1):
        start, stop = bounds[cell : cell + 2].tolist()
        _, low, high = cells[:, start]
        if low == high:
            yield from combinations_with_replacement(_split_into_tiles(start, stop), 2)
        else:
            split = stop - np.count_nonzero(is_guest[start:stop])
            yield from product(
                _split_into_tiles(start, split), _split_into_tiles(split, stop)
            )


def _filter_pairs(
    table: pa.Table, key: str, pair_filter: _PairFilter
) -> Iterator[pa.RecordBatch]:
    table = table.sort_by(
        [(name, "ascending") for name in (key, "low", "high", "is_guest")]
    )
    members = {name: _as_numpy(table[name]) for name in table.column_names}
    cells = np.array([members.pop(name) for name in (key, "low", "high")])
    vector_ids = members["vector"]

    def to_record_batch(index_pairs: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.hstack(index_pairs)
        sides = zip(
            "ab",
            np.where(vector_ids[pairs[0]] < vector_ids[pairs[1]], pairs, pairs[::-1]),
        )
        return pa.record_batch(
            {
                f"{name}_{suffix}": members[name][idx]
                for suffix, idx in sides
                for name in pair_filter.reported
            }
        )

    buffer, n_buffered = [], 0
    for left, right in _tile_pairs(cells, members.pop("is_guest")):
        a, b = pair_filter.places(
            *(
                {name: values[tile] for name, values in members.items()}
                for tile in (left, right)
            )
        )
        if len(a):
            buffer.append(
                np.array([a + left.start, b + right.start])[
                    :, (a < b) | (left != right)
                ]
            )
            n_buffered += len(a)
        if n_buffered >= _TILE_MEMBERS**2:
            yield to_record_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield to_record_batch(buffer)


class _PostingLists:
    """An inverted index from key values to vectors. `members` is read several times, so it should be materialized."""

    def __init__(self, members: DataFrame, key: str):
        self._members, self._key = members, key

    def meetings(self, pair_filter: _PairFilter) -> DataFrame:
        """Return a row for each pair in a posting list that passes the filter, with ``vector_a < vector_b``."""
        members, key = self._members, self._key
        long_lists = (
            members.groupBy(key)
            .agg(count("*").alias("list_size"))
            .where(col("list_size") > HELD_MEMBERS)
        )
        own_slice = assign_slice("vector", HELD_MEMBERS)
        other_slice = col("other")
        cell_cols = {
            "low": least(own_slice, other_slice),
            "high": greatest(own_slice, other_slice),
            "is_guest": own_slice > other_slice,
        }
        n_buckets = max(
            members.count() // HELD_MEMBERS, 4 * task_count(members.sparkSession)
        )
        bucketed = (
            Lookup(long_lists, [key], "list_size")
            .attach(members, keep_unmatched=True)
            .fillna(1, "list_size")
            .withColumn("other", explode_slices(HELD_MEMBERS))
            .withColumns(cell_cols)
            .select(
                *members.columns,
                *cell_cols,
                pmod(xxhash64(key, "low", "high"), n_buckets).alias("bundle"),
            )
        )

        def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _filter_pairs(
                pa.Table.from_batches(batches).drop_columns("bundle"), key, pair_filter
            )

        dtypes = dict(members.dtypes)
        schema = ", ".join(
            f"{name}_{suffix} {dtypes[name]}"
            for suffix in "ab"
            for name in pair_filter.reported
        )
        return (
            spread(bucketed, "bundle")
            .groupBy("bundle")
            .applyInArrow(find_pairs, schema)
        )


def _summarize_vectors(
    vectors: DataFrame, make_summarizer: Callable[[], Callable[..., dict]], schema: str
) -> DataFrame:
    """Materialize a summary of each ``vector``'s word ids and weights. The summarizer is created once per task."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summarize = make_summarizer()
        for chunk in (
            batch[tile]
            for batch in batches
            for tile in _split_into_tiles(0, len(batch))
        ):
            sparse_vectors = zip(chunk["word_ids"], chunk["weights"])
            rows = [
                summarize(word_ids.values.to_numpy(), weights.values.to_numpy())
                for word_ids, weights in sparse_vectors
            ]
            yield pa.RecordBatch.from_pylist(rows).append_column(
                "vector", chunk["vector"]
            )

    non_empty = vectors.select("vector", "word_ids", "weights").where(
        F.size("weights") > 0
    )
    return scratch_table(
        non_empty.mapInArrow(summarize_partition, f"{schema}, vector bigint")
    )


def _exclude_self_pairs(
    mask: np.ndarray, a: _MemberArrays, b: _MemberArrays
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
    is_distinct = a["vector"][rows] != b["vector"][columns]
    return rows[is_distinct], columns[is_distinct]


def _prefix_summary(
    threshold: float, word_ids: np.ndarray, weights: np.ndarray
) -> dict:
    """Return a vector's prefix, the suffix norm after each prefix entry, its max and L1 norms, and a sketch.

    The sketch (``outline``) hashes words into bins and stores each bin's L2 norm, rounded up to a multiple of ``step``.
    By Cauchy-Schwarz, the dot product of two sketches is an upper bound on that of their vectors.
    """
    squares = weights * weights
    suffix_squares = np.r_[np.cumsum(squares[::-1])[::-1], 0.0]
    prefix_size = np.count_nonzero(suffix_squares[:-1] >= threshold**2 - SLACK)
    bin_norms = np.sqrt(
        np.bincount(
            (pd.util.hash_array(word_ids) % _OUTLINE_BINS).astype(int),
            squares,
            _OUTLINE_BINS,
        )
    )
    step = bin_norms.max() / 255
    return {
        "word_id": word_ids[:prefix_size],
        "weight": weights[:prefix_size],
        "rest": np.sqrt(suffix_squares[1 : prefix_size + 1]),
        "peak": weights.max(),
        "total": weights.sum(),
        "step": step,
        "outline": np.minimum(np.ceil(bin_norms / step), 255)
        .astype(np.uint8)
        .tobytes(),
    }


def _filter_by_upper_bound(
    threshold: float, a: _MemberArrays, b: _MemberArrays
) -> tuple[np.ndarray, np.ndarray]:
    sketch_bound = (
        a["outline"].astype(np.float32)
        @ b["outline"].astype(np.float32).T
        * a["step"][:, None]
        * b["step"]
    )
    rows, columns = _exclude_self_pairs(sketch_bound >= threshold - SLACK, a, b)
    norm_bound = np.minimum(
        a["peak"][rows] * b["total"][columns], a["total"][rows] * b["peak"][columns]
    )
    is_candidate = norm_bound >= threshold - SLACK
    return rows[is_candidate], columns[is_candidate]


def by_prefix(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return all vector pairs whose sketch, norm and prefix upper bounds reach the threshold.

    Past the prefix that ends first, that vector's remaining norm is below the threshold, and neither
    vector's remaining norm exceeds its suffix norm after their last shared word.
    """
    entry_cols = ["word_id", "weight", "rest"]
    prefixes = _summarize_vectors(
        vectors,
        lambda: partial(_prefix_summary, threshold),
        "word_id array<bigint>, weight array<double>, rest array<double>, "
        "peak double, total double, step double, outline binary",
    )
    prefix_dot = F.sum(col("weight_a") * col("weight_b"))
    suffix_norm_a = F.min("rest_a")
    suffix_norm_b = F.min("rest_b")
    return (
        _PostingLists(
            prefixes.select(
                *prefixes.drop(*entry_cols).columns, inline(arrays_zip(*entry_cols))
            ),
            "word_id",
        )
        .meetings(
            _PairFilter(
                partial(_filter_by_upper_bound, threshold), ("vector", "weight", "rest")
            )
        )
        .groupBy("vector_a", "vector_b")
        .agg(
            (
                prefix_dot
                + least(
                    threshold * greatest(suffix_norm_a, suffix_norm_b),
                    suffix_norm_a * suffix_norm_b,
                )
            ).alias("at_most")
        )
        .where(col("at_most") >= threshold - SLACK)
    )


def weighted_minhash(
    word_ids: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Return, per salt, the hash of the word that minimizes an exponential variate divided by its squared weight."""
    word_hashes = pd.util.hash_array(word_ids)
    salt_idx = np.arange(len(salts))
    chunk_size = _CHUNK_DRAWS // len(salts) + 1
    min_variates = np.full(len(salts), np.inf)
    signature = np.zeros(len(salts), np.uint64)
    for start in range(0, len(word_hashes), chunk_size):
        chunk = slice(start, start + chunk_size)
        salted = salts[:, None] * word_hashes[chunk]
        salted >>= 41
        variates = salted.view(np.int64).astype(np.float32)
        variates += 0.5
        variates /= 2**23
        np.log(variates, out=variates)
        variates /= -np.square(weights[chunk], dtype=np.float32)
        min_idx = variates.argmin(axis=1)
        signature = np.where(
            variates[salt_idx, min_idx] < min_variates,
            word_hashes[chunk][min_idx],
            signature,
        )
        min_variates = np.minimum(min_variates, variates[salt_idx, min_idx])
    return signature


def _simhash(word_ids: np.ndarray, weights: np.ndarray, normals: np.ndarray) -> bytes:
    """Return a vector's SimHash, one sign bit per random hyperplane. A word's hash selects its row of `normals`."""
    rows, weights = pd.util.hash_array(word_ids) % len(normals), weights.astype(
        np.float32
    )
    chunk_size = _CHUNK_DRAWS // _PLANES
    projections = sum(
        weights[i : i + chunk_size] @ normals[rows[i : i + chunk_size]]
        for i in range(0, len(rows), chunk_size)
    )
    return np.packbits(projections > 0).tobytes()


def _make_signer(n_stems: int, n_endings: int, band_words: int) -> Callable[..., dict]:
    rng = np.random.default_rng(0)
    salts = (
        rng.integers(
            1 << 64, size=(n_stems, n_endings + band_words - 1), dtype=np.uint64
        )
        | 1
    )
    normals = np.lib.stride_tricks.sliding_window_view(
        rng.standard_normal(_NORMAL_NUMBERS, np.float32), _PLANES
    )

    def compute_signature(word_ids: np.ndarray, weights: np.ndarray) -> dict:
        hashes = (
            weighted_minhash(word_ids, weights, salts.ravel()).reshape(salts.shape)
            * salts
        )
        return {
            "stems": (hashes[:, n_endings:].sum(axis=1) + salts[:, 0]).view(np.int64),
            "endings": (hashes[:, :n_endings] >> 48).astype(np.uint16).tobytes(),
            "signs": _simhash(word_ids, weights, normals),
        }

    return compute_signature


def choose_band_shape(threshold: float, band_words: int) -> tuple[int, int]:
    """Return ``(n_stems, n_endings)`` so a pair at the threshold shares no band with probability <= `_BAND_MISS`."""
    hash_match_prob = threshold**2 / 2
    n_endings = math.ceil(_EXPECTED_ENDINGS / hash_match_prob)
    stem_match_prob = hash_match_prob ** (band_words - 1) * (
        1 - (1 - hash_match_prob) ** n_endings
    )
    return math.ceil(math.log(_BAND_MISS) / math.log1p(-stem_match_prob)), n_endings


def _hamming_limits(threshold: float) -> list[int]:
    """Return the maximum Hamming distance after each stage. Each SimHash bit differs with probability angle / pi."""
    mismatch_prob = math.acos(threshold) / math.pi
    pmf = np.ones(1)
    limits = []
    for plane in range(1, _PLANES + 1):
        pmf = np.convolve(pmf, [1 - mismatch_prob, mismatch_prob])
        if plane % _PLANES_PER_LOOK == 0:
            limits.append(int(np.searchsorted(np.cumsum(pmf), 1 - _LOOK_MISS)))
    return limits


def _filter_by_signature(
    limits: list[int], a: _MemberArrays, b: _MemberArrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in a stem's posting list that share an ending and stay within the Hamming distance limits."""
    endings_a, endings_b = (tile["endings"].view(np.uint16).T.copy() for tile in (a, b))
    rows, columns = _exclude_self_pairs(
        (endings_a[:, :, None] == endings_b[:, None]).any(axis=0), a, b
    )
    simhash_a, simhash_b = (tile["signs"].view(np.uint64).T for tile in (a, b))
    distances = np.zeros(len(rows), np.uint16)
    stage_width = _PLANES_PER_LOOK // 64
    for stage, limit in enumerate(limits):
        if not len(rows):
            break
        segment = slice(stage * stage_width, (stage + 1) * stage_width)
        differing_bits = simhash_a[segment].take(rows, axis=1) ^ simhash_b[
            segment
        ].take(columns, axis=1)
        distances += np.bitwise_count(differing_bits).sum(axis=0, dtype=np.uint16)
        within_limit = np.flatnonzero(distances <= limit)
        rows = rows[within_limit]
        columns = columns[within_limit]
        distances = distances[within_limit]
    return rows, columns


class _LshBands(_PostingLists):
    """Posting lists keyed by ``stem``: a prefix of MinHashes shared by several bands, each with its own *ending*."""

    def __init__(self, vectors: DataFrame, threshold: float, band_words: int):
        n_stems, self._n_endings = choose_band_shape(threshold, band_words)
        make_signer = partial(_make_signer, n_stems, self._n_endings, band_words)
        bytes_per_stem = 2 * self._n_endings
        members = (
            _summarize_vectors(
                vectors,
                make_signer,
                "stems array<bigint>, endings binary, signs binary",
            )
            .select("*", posexplode("stems").alias("place", "stem"))
            .withColumn(
                "endings",
                substring("endings", col("place") * bytes_per_stem + 1, bytes_per_stem),
            )
        )
        super().__init__(members.drop("stems", "place"), "stem")

    @cached_property
    def n_meetings(self) -> float:
        """The estimated number of band collisions, extrapolated from each stem's first ending."""
        bucket_sizes = self._members.groupBy("stem", substring("endings", 1, 2)).count()
        size = col("count")
        return self._n_endings * (
            bucket_sizes.agg(F.sum(size / 2 * (size - 1))).first()[0] or 0
        )


def by_signature(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a band and enough SimHash bits. Recall exceeds 95% for pairs that reach the threshold.

    Longer bands give fewer false positives, but more of them are needed. Bands are lengthened while the
    collisions outnumber the bands that this would require, and the stems remain few enough to shuffle.
    """
    band_words = LEAST_BAND_WORDS
    n_vectors = vectors.count()
    bands = _LshBands(vectors, threshold, LEAST_BAND_WORDS)
    while True:
        n_stems, n_endings = choose_band_shape(threshold, band_words + 1)
        if n_stems > _MOST_STEMS or bands.n_meetings <= n_vectors * n_stems * n_endings:
            break
        longer_bands = _LshBands(vectors, threshold, band_words + 1)
        if longer_bands.n_meetings >= bands.n_meetings:
            break
        band_words, bands = band_words + 1, longer_bands
    return spread(
        bands.meetings(
            _PairFilter(partial(_filter_by_signature, _hamming_limits(threshold)))
        ).distinct(),
        "vector_a",
    )
