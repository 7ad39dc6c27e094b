"""Checkpoints and scratch tables that survive executor loss.

All data is written under the shared folder set in ``spark.checkpoint.dir``. Only a local session
may leave it unset, in which case a temporary folder is used.
"""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.session import settings
from tallyworks.sources.tables import write_table

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task falls back to sorting by partition at this many open files. Two partitions stay below the limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
_DISABLE_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Without this lock, threads overriding a planner setting concurrently could restore the wrong value.
_PLANNING_LOCK = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder, also setting it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{_get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and truncate its lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_partitioning(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and preserve its partitioning, so joins on the partition key avoid a shuffle."""
    # Adaptive plans don't report their output partitioning. The AQE setting is restored before any task runs.
    with _PLANNING_LOCK, settings(rows.sparkSession, _DISABLE_AQE_CONF):
        rows._jdf.queryExecution().executedPlan()
    return checkpoint(rows)


def checkpoint_without_coalescing(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is compute-heavy for its size. AQE splits skewed partitions but merges none."""
    with _PLANNING_LOCK, settings(rows.sparkSession, _DISABLE_COALESCE_CONF):
        return checkpoint(rows)


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and return it with the values of the given aggregate metrics."""
    # An `Observation` would avoid this extra job, but in Spark 4.1 it leaves the session unserializable,
    # which breaks every MLlib model that the caller fits afterwards.
    checkpointed_df = checkpoint(rows)
    (metrics_row,) = checkpointed_df.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).collect()
    return checkpointed_df, metrics_row.asDict()


def scratch_table(
    rows: DataFrame,
    *,
    free_shuffles: bool = False,
    compression: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Truncate lineage by writing the DataFrame to a scratch table and reading it back.

    Use this for iterative joins instead of `checkpoint`, which keeps the planner's size estimate
    and lets it grow with each iteration. With `free_shuffles`, Spark deletes the write's shuffle
    files as soon as it finishes rather than at a later garbage collection. `split_by` names a
    boolean partition column, so filters on it benefit from partition pruning.
    """
    conf = (_SHUFFLE_CLEANUP_CONF if free_shuffles else {}) | (
        _CONCURRENT_WRITERS_CONF if split_by else {}
    )
    with settings(rows.sparkSession, conf):
        return write_table(
            rows, new_scratch_path(rows.sparkSession, "table"), compression, split_by
        )
