"""Cosine similarity search over files: `candidates` generates candidate pairs, which are then verified exactly.

Words that occur in only one file do not contribute to a dot product. Files whose shared-word weights
are proportional, such as copies and filled-in templates, form a *group* and are searched once. The
cosine of two files is then the cosine of their groups (``alignment``) times the L2 norm of each file's
shared-word vector (``length``).
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    map_from_arrays,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import array_sum, to_fixed_point
from tallyworks.operators.corpus.candidates import (
    SLACK,
    by_prefix,
    by_signature,
    explode_slices,
    assign_slice,
    side,
)
from tallyworks.operators.corpus.vectors import (
    FIRST_SHARED_ID,
    rarest_first_ids,
    build_vector_space,
)
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.partitions import spread
from tallyworks.sources.scratch import (
    checkpoint,
    checkpoint_with_partitioning,
    checkpoint_without_coalescing,
)

# Decimal places used to compare a cosine with the threshold, to compare proportions, and to report a cosine.
_COSINE_DECIMALS = 9
_PROPORTION_DECIMALS = 11
_REPORTED_DECIMALS = 13
_SIZE_SHIFT = 56


def _shared_word_vectors(
    corpus: DataFrame, threshold: float, exact: bool = True
) -> DataFrame:
    """Return each file's vector over shared words, with its norm (``length``) and 128-bit ``group`` hash.

    Vectors whose norm is below the threshold are dropped. Partitioning is preserved, so a join on
    ``file_key`` does not shuffle the vectors.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    num_unshared = size(F.filter("word_ids", lambda word_id: word_id < FIRST_SHARED_ID))
    weights = col("weights")
    proportions = transform(
        weights,
        lambda weight: to_fixed_point(log(weight / weights[0]), _PROPORTION_DECIMALS),
    )
    group_hash = array(
        xxhash64("word_ids", proportions), xxhash64(proportions, "word_ids")
    )
    # Null join keys never match, so the key is "/" plus the file name, or an empty string if the name is null.
    keyed_corpus = corpus.withColumn("file_name", concat_ws("/", lit(""), "file_name"))
    file_key = col("file_key")
    vectors = (
        build_vector_space(keyed_corpus, partial(rarest_first_ids, stable=not exact))
        .vectors.withColumns(
            {
                name: F.slice(name, num_unshared + 1, size(name))
                for name in ("word_ids", "weights")
            }
        )
        .withColumns(
            {
                "length": sqrt(array_sum(transform(weights, lambda w: w * w))),
                "group": group_hash,
            }
        )
        .withColumnRenamed("file_name", "file_key")
        .withColumn("file_name", when(file_key != "", substr(file_key, lit(2))))
    )
    return checkpoint_with_partitioning(vectors).where(
        col("length") >= threshold - SLACK
    )


def _similar_group_pairs(
    vectors: DataFrame, threshold: float, exact: bool = True
) -> DataFrame:
    """Return ``group_a``, ``group_b`` and their exact ``alignment`` for groups with similar representatives.

    A group's representative is its member with the largest norm. Representatives are selected by key and
    then joined to the vectors, so only the vectors of candidate pairs are shuffled.
    """
    # A pair's first vector is shuffled to its second, so ids increase with word count to move the smaller one.
    size_class = shiftleft(floor(log2(size("weights") + 1)), _SIZE_SHIFT)
    members = vectors.select(
        "group", "file_key", "length", size_class.alias("size_class")
    )
    representatives = checkpoint(
        top_n_per_group(members, ["group"], [desc("length")], 1).select(
            "file_key",
            (col("size_class") + monotonically_increasing_id()).alias("vector"),
        )
    )
    candidate_pairs = (by_prefix if exact else by_signature)(
        vectors.join(representatives, "file_key"), threshold
    )
    pairs = checkpoint_with_partitioning(candidate_pairs.select("vector_a", "vector_b"))

    def get_side_vectors(suffix: str) -> DataFrame:
        vector_ids = pairs.select(col(f"vector_{suffix}").alias("vector")).distinct()
        return side(
            vectors.join(
                representatives.join(vector_ids, "vector", "left_semi"), "file_key"
            ),
            suffix,
        )

    products = map_zip_with(
        map_from_arrays("word_ids_a", "weights_a"),
        map_from_arrays("word_ids_b", "weights_b"),
        lambda _, a, b: coalesce(a * b, lit(0.0)),
    )
    # Near-duplicate pairs compress so well that Spark would coalesce them into too few partitions.
    scored_pairs = checkpoint_without_coalescing(
        pairs.join(get_side_vectors("a"), "vector_a")
        .join(get_side_vectors("b"), "vector_b")
        .select(
            "group_a",
            "group_b",
            "length_a",
            "length_b",
            array_sum(map_values(products)).alias("cosine"),
        )
    )
    return scored_pairs.where(col("cosine") >= threshold - SLACK).select(
        "group_a",
        "group_b",
        (col("cosine") / col("length_a") / col("length_b")).alias("alignment"),
    )


def _self_pairs(groups: DataFrame) -> DataFrame:
    group = col("group")
    return groups.select(
        group.alias("group_a"), group.alias("group_b"), lit(1.0).alias("alignment")
    )


def _rounded_cosine(product: Column) -> Column:
    """Round off floating-point error so that identical files get a cosine of exactly 1."""
    return (
        to_fixed_point(product, _REPORTED_DECIMALS) / 10**_REPORTED_DECIMALS
    ).alias("cosine")


def similar_pairs(corpus: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return every pair ``file_a < file_b`` whose ``cosine``, to nine decimal places, meets the threshold.

    Group pairs are expanded to file pairs last, using a join salted by ``slice``, so that the pairs
    of one large group are distributed across many tasks.
    """
    vectors = _shared_word_vectors(corpus, threshold)
    members = vectors.select("group", col("file_name").alias("file"), "length")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("list_size"), F.max("length").alias("longest")
    )
    groups = Lookup(group_stats, ["group"], "list_size")
    group_pairs = _similar_group_pairs(vectors, threshold).unionByName(
        _self_pairs(groups.rows.where(col("list_size") > 1))
    )
    partial_cosine = col("alignment") * col("length_a")
    file_group_pairs = (
        groups.attach(group_pairs.withColumnRenamed("group_b", "group"))
        .join(side(members, "a"), "group_a")
        .where(partial_cosine * col("longest") >= threshold - SLACK)
    )
    replicated_pairs = spread(
        spread(file_group_pairs, "file_a").withColumn("slice", explode_slices()),
        "group",
        "slice",
    )
    salted_members = groups.attach(members).select(
        *members.columns, assign_slice("file").alias("slice")
    )
    left_file = col("file_a")
    right_file = col("file")
    return (
        replicated_pairs.join(salted_members.hint("merge"), ["group", "slice"])
        .where((col("group_a") != col("group")) | (left_file < right_file))
        .select(
            least(left_file, right_file),
            greatest(left_file, right_file),
            _rounded_cosine(partial_cosine * col("length")),
        )
        .toDF("file_a", "file_b", "cosine")
        .where(
            to_fixed_point("cosine", _COSINE_DECIMALS)
            >= to_fixed_point(lit(threshold), _COSINE_DECIMALS)
        )
    )


def related_files(
    corpus: DataFrame, count: int = 5, threshold: float = 0.5, *, exact: bool = False
) -> DataFrame:
    """Return each file's `count` nearest neighbors among the files that meet the threshold.

    A group's members with the largest norms are the most similar to any file, so only the top
    ``count + 1`` are considered and the cost stays linear in the group size. Cosines are always exact,
    but unless `exact` is set the search is approximate and misses a few files near the threshold.
    """
    vectors = _shared_word_vectors(corpus, threshold, exact)
    members = vectors.select("group", "file_name", "length")
    top_members = top_n_per_group(
        members, ["group"], [desc("length"), "file_name"], count + 1
    )
    group_pairs = _similar_group_pairs(vectors, threshold, exact)
    symmetric_pairs = group_pairs.unionByName(
        group_pairs.toDF("group_b", "group_a", "alignment")
    ).unionByName(_self_pairs(top_members.where(col("place") == 2)))
    candidates = symmetric_pairs.join(side(top_members, "b"), "group_b").select(
        col("group_a").alias("group"),
        col("file_name_b").alias("related_file"),
        (col("alignment") * col("length_b")).alias("pull"),
    )
    top_candidates = (
        top_n_per_group(
            candidates,
            ["group"],
            [to_fixed_point("pull", _PROPORTION_DECIMALS).desc(), "related_file"],
            count + 1,
        )
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("place", "related_file", "pull"))).alias(
                "shortlist"
            )
        )
        .join(members.groupBy("group").count(), "group")
    )
    neighbors = F.filter(
        "shortlist", lambda candidate: candidate["related_file"] != col("file_name")
    )
    return (
        Lookup(top_candidates, ["group"], "count")
        .attach(members)
        .select("file_name", "length", inline(F.slice(neighbors, 1, count)))
        .select(
            "file_name", "related_file", _rounded_cosine(col("pull") * col("length"))
        )
        .where(col("cosine") >= threshold)
    )
