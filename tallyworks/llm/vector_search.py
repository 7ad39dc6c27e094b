"""Exact top-k inner product search over integer vectors, using a distributed M-tree.

The root partitions the vectors into regions, each with a pivot and a covering radius. A region's vectors
are hash-partitioned into trees of bounded size, so many identical vectors cannot skew a single task.

Consecutive trees are grouped into a ``grove``, sized to fit in one task. A query first searches its home
grove. The k-th match there becomes its pruning threshold: the query then visits only the groves that could
contain a better match, and prunes their trees from the start. Each task searches one grove for a block of queries.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    forall,
    format_string,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import is_finite, integer_divide
from tallyworks.llm import metric_tree
from tallyworks.llm.batches import to_list_array, sizes_to_offsets
from tallyworks.llm.metric_tree import FITS, NO_MATCH, BlockSearch, Page
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.partitions import compact_partitions, spread, task_count
from tallyworks.sources.scratch import scratch_table

TREE_VECTORS = 8192
BLOCK_QUERIES = 8192
# Approximate number of vector components per grove (32 MB). A grove always has at least one tree.
GROVE_VALUES = 1 << 22
# Target number of vectors per pivot, and the maximum number of pivots in the root.
REGION_VECTORS = 1024
MOST_REGIONS = 1024
# Maximum number of vector components in the pivot sample, which caps the root at 16 MB.
SAMPLE_VALUES = 1 << 21
_SAMPLED_PER_REGION = 8
# Batch size for comparing vectors against all pivots.
_ROUTED_ROWS = 1024

_PAGE = (
    "region bigint, tree bigint, page bigint, sphere double, is_leaf boolean, targets array<bigint>, "
    "vectors {}, parent_distances array<double>, radii array<double>"
)
_QUERY = ["query_id", "query_hash"]
_RANKING = ["tier", "complement", "vec_id"]
_MATCH = pa.schema(dict.fromkeys([*_QUERY, "place", *_RANKING], pa.int64()))


class VectorIndex(NamedTuple):
    """The two index tables. `root` has one row per ``region`` with its ``pivot``, ``radius`` and ``n_trees``.

    `pages` stores the trees, which are numbered consecutively across regions.
    """

    root: DataFrame
    pages: DataFrame


class _IndexRoot(NamedTuple):
    """In-memory form of the index root, broadcast to tasks."""

    regions: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray | None = None
    # Offset of each region's first tree, followed by the total number of trees.
    first_trees: np.ndarray | None = None
    grove_trees: int = 1


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, as a double, which represents any such integer exactly."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(embedding, quantize_component)


def _filter_valid_vectors(rows: DataFrame, id_col: str) -> DataFrame:
    """Keep rows with a non-null id and a finite vector, casting components to longs unless they are doubles."""
    is_double = dict(rows.dtypes)["vector"] == "array<double>"
    valid = rows.where(
        col(id_col).isNotNull() & forall("vector", lambda x: is_finite(x))
    )
    vector = col("vector").cast("array<double>" if is_double else "array<bigint>")
    return valid.select(
        col(id_col).cast("bigint").alias(id_col), vector.alias("vector")
    )


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding the rows to the same width."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _map_with_root(
    root: Broadcast, func: Callable[..., pa.Array], result_type: str, *extra_cols: str
) -> Column:
    """Return a column that evaluates ``func(root, vectors, *extra_cols)`` in small batches."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTED_ROWS):
                vectors, *extra_arrays = batch.slice(start, _ROUTED_ROWS).flatten()
                yield func(
                    root.value,
                    _to_matrix(vectors, root.value.pivots.shape[1]),
                    *extra_arrays,
                )

    return arrow_udf(apply_in_slices, result_type)(struct("vector", *extra_cols))


def _assign_regions(root: _IndexRoot, vectors: np.ndarray) -> pa.Array:
    nearest, distances = metric_tree.find_nearest_pivots(root.pivots, vectors)
    return pa.StructArray.from_arrays(
        [root.regions[nearest], distances], ["region", "distance"]
    )


def _with_regions(rows: DataFrame, root: Broadcast) -> DataFrame:
    """Deduplicate rows and add their ``home`` region. Materialized, as rounding could reassign a row on retry."""
    home = _map_with_root(
        root, _assign_regions, "struct<region bigint, distance double>"
    )
    return scratch_table(compact_partitions(rows.distinct()).withColumn("home", home))


def _select_pivots(rows: DataFrame) -> np.ndarray:
    count, width = rows.agg(F.count("*"), F.max(size("vector"))).first()
    n_regions = min(count // REGION_VECTORS + 1, MOST_REGIONS)
    sample_size = min(n_regions * _SAMPLED_PER_REGION, SAMPLE_VALUES // (width or 1))
    candidates = (
        rows.where(pmod(xxhash64("vec_id"), lit(max(count, 1))) < sample_size)
        .select("vector")
        .distinct()
    )
    sample = (
        candidates.orderBy(xxhash64("vector"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return metric_tree.select_farthest_pivots(_to_matrix(sample, width), n_regions)


def _build_tree_pages(members: pa.Table) -> pa.Table:
    members = members.sort_by("vec_id")
    pages, sphere = metric_tree.build_tree(
        members["vec_id"].to_numpy(), _to_matrix(members["vector"].combine_chunks())
    )
    (tree_key,) = members.select(["region", "tree"])[:1].to_pylist()
    return pa.Table.from_pylist(
        [
            {
                **tree_key,
                "page": page_id,
                "sphere": sphere,
                **page._replace(vectors=page.vectors.ravel())._asdict(),
            }
            for page_id, page in enumerate(pages)
        ]
    )


def _assign_trees(rows: DataFrame, root: DataFrame, lot: Column) -> DataFrame:
    """Assign each row a ``tree`` in its ``region`` by the hash `lot`. The root has at most `MOST_REGIONS` rows."""
    tree_counts = root.select(
        "region",
        "n_trees",
        F.sum("n_trees").over(Window.orderBy("region")).alias("through"),
    )
    return rows.join(broadcast(tree_counts), "region").withColumn(
        "tree", col("through") - 1 - pmod(lot, "n_trees")
    )


def build_index(vectors: DataFrame) -> VectorIndex:
    """Index rows of ``vec_id`` and an integer ``vector``, which may be stored as doubles, as `quantize` returns.

    Pivots are chosen from a sample capped by `SAMPLE_VALUES`. They affect how much a search can prune,
    never its results: every row is indexed and covered by the radii. The index is materialized.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may be of
    any size; shorter ones, including empty ones, are treated as zero-padded. Duplicate rows are indexed once,
    and other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = _filter_valid_vectors(vectors, "vec_id")
    pivots = _select_pivots(rows)
    regions = np.arange(len(pivots))
    with_regions = _with_regions(
        rows, spark.sparkContext.broadcast(_IndexRoot(regions, pivots))
    ).select(*rows.columns, "home.*")
    region_stats = with_regions.groupBy("region").agg(
        F.max("distance").alias("radius"),
        ceil(F.count("*") / TREE_VECTORS).alias("n_trees"),
    )
    pivots_df = spark.createDataFrame(
        pa.table({"region": regions, "pivot": list(pivots)})
    )
    root = scratch_table(region_stats.join(broadcast(pivots_df), "region").coalesce(1))
    with_trees = _assign_trees(with_regions, root, xxhash64("vec_id", "vector")).select(
        "region", "tree", *rows.columns
    )
    pages = (
        spread(with_trees, "tree")
        .groupBy("tree")
        .applyInArrow(_build_tree_pages, _PAGE.format(dict(rows.dtypes)["vector"]))
    )
    return VectorIndex(root, scratch_table(pages))


def _load_page(row: pa.StructScalar) -> Page:
    arrays = {name: row[name].values.to_numpy() for name in Page._fields[1:]}
    count = len(arrays["targets"])
    arrays["vectors"] = arrays["vectors"].reshape(
        count, len(arrays["vectors"]) // count
    )
    return Page(row["is_leaf"].as_py(), **arrays)


def _floors(*ranking: pa.Array) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in ranking])


def _search_grove(
    root: _IndexRoot, k: int, skip_own_id: bool, grove: pa.Table, block: pa.Table
) -> pa.Table:
    """Search each query's nearest tree by pivot first, then use its best matches to prune the other trees."""
    grove = grove.sort_by([("tree", "ascending"), ("page", "ascending")])
    tree_starts = np.flatnonzero(grove["page"].to_numpy() == 0)
    pages = [_load_page(row) for row in grove.to_struct_array()]
    trees = [
        (pages[start:stop], grove["sphere"][start].as_py())
        for start, stop in pairwise([*tree_starts, len(pages)])
    ]
    regions = np.searchsorted(root.regions, grove["region"].to_numpy()[tree_starts])
    queries = _to_matrix(block["vector"].combine_chunks(), root.pivots.shape[1])
    query_ids = block["query_id"].to_numpy()
    search = BlockSearch(
        queries,
        k,
        _floors(*block.select(_RANKING).columns),
        query_ids if skip_own_id else None,
    )
    nearest, _ = metric_tree.find_nearest_pivots(root.pivots[regions], queries)
    for tree_idx, tree in enumerate(trees):
        search.run(*tree, np.flatnonzero(nearest == tree_idx))
    for tree_idx, (tree, region) in enumerate(zip(trees, regions[:, None])):
        upper_bounds = metric_tree.inner_product_upper_bounds(
            root.pivots[region], root.radii[region], queries
        ).ravel()
        search.run(
            *tree,
            np.flatnonzero((nearest != tree_idx) & ~(upper_bounds < search.to_beat)),
        )
    rows, ranks, matches = search.matches()
    return pa.table(
        [*block.select(_QUERY).take(rows).columns, ranks, *matches.T.copy()],
        schema=_MATCH,
    )


def _matches(
    pages: DataFrame, root: Broadcast, k: int, skip_own_id: bool, visits: DataFrame
) -> DataFrame:
    """Return each query's top matches in each ``grove`` it visits. A hot grove's queries are split into blocks."""

    def search_block(grove: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_grove(root.value, k, skip_own_id, grove, block)
            if grove and block
            else _MATCH.empty_table()
        )

    query_counts = Lookup(
        compact_partitions(visits.groupBy("grove").count()), ["grove"], "count"
    )
    task_keys = ["grove", "block"]
    n_blocks = ceil(col("count") / BLOCK_QUERIES)
    groves = query_counts.attach(
        pages.withColumn("grove", integer_divide(col("tree"), root.value.grove_trees))
    )
    groves = groves.select(
        *pages.columns, "grove", explode(sequence(lit(0), n_blocks - 1)).alias("block")
    )
    block = pmod(xxhash64("query_hash"), n_blocks).alias("block")
    blocks = query_counts.attach(visits).select(
        "grove", block, *_QUERY, "vector", *_RANKING
    )
    cogrouped = (
        spread(groves, *task_keys)
        .groupBy(*task_keys)
        .cogroup(spread(blocks, *task_keys).groupBy(*task_keys))
    )
    return cogrouped.applyInArrow(
        search_block, ", ".join(f"{name} bigint" for name in _MATCH.names)
    )


def _candidate_grove_ranges(
    root: _IndexRoot, queries: np.ndarray, *ranking: pa.Array
) -> pa.Array:
    """Return, for each query, disjoint ranges of the groves with a region that could beat its k-th match."""
    upper_bounds = metric_tree.inner_product_upper_bounds(
        root.pivots, root.radii, queries
    )
    is_candidate = ~(
        upper_bounds < metric_tree.score_thresholds(_floors(*ranking))[:, None]
    )
    stops = np.maximum.accumulate(
        np.where(is_candidate, -(-root.first_trees[1:] // root.grove_trees), 0), axis=1
    )
    starts = np.maximum(
        root.first_trees[:-1] // root.grove_trees,
        np.pad(stops[:, :-1], ((0, 0), (1, 0))),
    )
    is_new = is_candidate & (starts < stops)
    return to_list_array(
        pa.StructArray.from_arrays([starts[is_new], stops[is_new]], ["start", "stop"]),
        is_new.sum(axis=1),
    )


def _broadcast_root(spark: SparkSession, entries: pa.Table) -> Broadcast:
    """Broadcast the root. Groves are as large as a task can hold, unless that would leave tasks idle."""
    pivots = _to_matrix(entries["pivot"].combine_chunks())
    first_trees = sizes_to_offsets(entries["n_trees"].to_numpy())
    max_trees = GROVE_VALUES // (TREE_VECTORS * max(pivots.shape[1], 1))
    trees_per_grove = max(min(max_trees, int(first_trees[-1]) // task_count(spark)), 1)
    regions = entries["region"].to_numpy()
    radii = entries["radius"].to_numpy()
    return spark.sparkContext.broadcast(
        _IndexRoot(regions, pivots, radii, first_trees, trees_per_grove)
    )


def search_index(
    index: VectorIndex, queries: DataFrame, k: int, *, skip_own_id: bool = False
) -> DataFrame:
    """Find the top `k` inner products for each row of ``query_id`` and ``vector``, or all if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    `skip_own_id` excludes the vector with the same id as the query. Queries are filtered by the same rules
    as vectors in `build_index`. The result is empty if there are no vectors or no queries. Inner products are
    exact at any magnitude, and the job fails only if a score that it would return overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    entries = index.root.toArrow().sort_by("region")
    if not len(entries):
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    root = _broadcast_root(spark, entries)
    search = partial(_matches, index.pages, root, k, skip_own_id)
    no_match = lit(NO_MATCH).cast("bigint")
    query_df = _with_regions(
        _filter_valid_vectors(queries, "query_id"), root
    ).withColumn("query_hash", xxhash64("query_id", "vector"))
    query_df = _assign_trees(
        query_df.withColumn("region", col("home.region")), index.root, col("query_hash")
    )
    query_df = query_df.select(
        *_QUERY,
        "vector",
        integer_divide(col("tree"), root.value.grove_trees).alias("home"),
    )
    home_matches = scratch_table(
        search(
            query_df.withColumns(
                {"grove": col("home"), **dict.fromkeys(_RANKING, no_match)}
            )
        )
    )

    with_thresholds = query_df.join(
        home_matches.where(col("place") == k).hint("merge"), _QUERY, "left"
    ).fillna(NO_MATCH, _RANKING)
    ranges = _map_with_root(
        root,
        _candidate_grove_ranges,
        "array<struct<start bigint, stop bigint>>",
        *_RANKING,
    )
    routed = scratch_table(
        compact_partitions(with_thresholds).withColumn("ranges", ranges)
    ).select("*", inline("ranges"))
    visits = routed.withColumn("grove", explode(sequence("start", col("stop") - 1)))
    other_matches = search(visits.where(col("grove") != col("home")))

    overflow_message = format_string(
        "the score of query %d and vector %d does not fit a long", "query_id", "vec_id"
    )
    score = when(col("tier") == FITS, bitwise_not("complement")).otherwise(
        raise_error(overflow_message)
    )
    top_k = top_n_per_group(
        home_matches.unionByName(other_matches), _QUERY, _RANKING, k
    )
    return top_k.select(
        "query_id", col("place").alias("rank"), "vec_id", score.alias("score")
    )
