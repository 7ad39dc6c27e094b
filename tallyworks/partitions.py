"""Helpers for partitioning DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

# Part file numbers have five digits; beyond that, file name order would no longer match row order.
MAX_PARTITIONS = 100_000
_TASKS_PER_SUMMARY_PARTITION = 32


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage whose input size does not reflect its workload."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out or expensive step, using an explicit count so AQE won't coalesce partitions."""
    return df.repartition(task_count(df.sparkSession), *keys)


def compact_partitions(df: DataFrame, *, shuffle: bool = True) -> DataFrame:
    """Reduce the partition count of a narrow summary that would otherwise be written as many small files.

    Shuffling preserves upstream parallelism, but requires rows that are deterministic across retries.
    """
    num_tasks = task_count(df.sparkSession)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_tasks // _TASKS_PER_SUMMARY_PARTITION,
    )
    if 4 * num_partitions >= num_tasks:
        return df
    return df.repartition(num_partitions) if shuffle else df.coalesce(num_partitions)


def sort_into_range_partitions(
    df: DataFrame, sort_cols: Sequence[str], *, merge_small: bool = True
) -> DataFrame:
    """Range-partition and sort by `sort_cols`, using at most `MAX_PARTITIONS` partitions."""
    num_partitions = task_count(df.sparkSession)
    if merge_small and num_partitions <= MAX_PARTITIONS:
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return df.repartitionByRange(
        min(num_partitions, MAX_PARTITIONS), *sort_cols
    ).sortWithinPartitions(*sort_cols)
