"""Top-N rows, ranks and exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import (
    Sequences,
    with_global_row_number,
    running_sum,
    sequence_total,
)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the group limit before the shuffle, so each task shuffles at most `n` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def with_global_rank(
    df: DataFrame, score: Column, id_col: str, output_col: str
) -> DataFrame:
    """Rank all rows by descending score. As with SQL ``RANK``, ties share a rank and leave a gap."""
    numbered_df = with_global_row_number(
        df.withColumn("_score", -score), ["_score", id_col], "_place"
    )
    ranks_df = numbered_df.groupBy("_score").agg(
        F.min("_place").alias(output_col), F.count("*").alias("_tied")
    )
    return (
        Lookup(ranks_df, ["_score"], "_tied")
        .attach(numbered_df)
        .select(*df.columns, output_col)
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, *, mean_of: str | None = None
) -> DataFrame:
    """Compute ``n``, ``mean``, ``min``, ``max`` and the exact ``median`` of a non-null column per group.

    Spark's built-in median holds all of a group's distinct values in one task. This counts each distinct
    value first, then locates the median from cumulative counts across range partitions. `mean_of`
    selects a different column for the mean.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("_count"), F.sum(mean_of or value_col).alias("_sum")
    )
    value = col(value_col)
    count = col("_count")
    cumulative_count = col("_through")
    total_count = col("_total")
    sequences = Sequences.by_range(counts_df, keys, [value_col])
    cumulative_df = sequences.with_columns(
        _through=running_sum(count), _total=sequence_total(count)
    ).rows
    lower_median = F.min(when(2 * cumulative_count >= total_count, value))
    upper_median = F.min(when(2 * cumulative_count > total_count, value))
    return cumulative_df.groupBy(*keys).agg(
        F.sum(count).alias("n"),
        (F.sum("_sum") / F.sum(count)).alias("mean"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
