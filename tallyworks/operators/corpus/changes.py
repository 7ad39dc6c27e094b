"""Change data capture for a corpus: puts and deletes that may be late, duplicated or malformed.

A file's version is its ``(modified_at, change_id)``. Stored tables keep versioned tombstones for
deleted files, so that an older, late-arriving put cannot restore them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from tallyworks.operators.ranking import top_n_per_group


def is_put() -> Column:
    """Return true for put changes with non-null content."""
    return col("kind").eqNullSafe("put") & col("content").isNotNull()


def _is_valid() -> Column:
    return is_put() | col("kind").eqNullSafe("delete")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated by ``change_id``, with a rejection ``reason``."""
    reason = when(col("kind") == "put", "put_without_content").otherwise("unknown_kind")
    return (
        changes.where(~_is_valid())
        .dropDuplicates(["change_id"])
        .withColumn("reason", reason)
    )


def with_initial_versions(corpus: DataFrame) -> DataFrame:
    """Initialize the ``change_id`` and ``deleted`` columns for files with no changes applied yet."""
    return corpus.withColumns(
        {"change_id": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def get_new_versions(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Get each file's latest valid change, if it is newer than the file's row in `stored`.

    Returns ``file_name``, ``modified_at``, ``change_id``, ``deleted``, ``content`` and the
    struct ``replaced``, which holds the stored row or is null for a new file. If timestamps
    are equal, a change supersedes a stored row with a null change id.
    """
    newest_first = [desc("changed_at"), desc("change_id")]
    latest = top_n_per_group(
        changes.where(_is_valid()), ["file_name"], newest_first, 1
    ).select(
        "file_name",
        col("changed_at").alias("modified_at"),
        "change_id",
        (~is_put()).alias("deleted"),
        when(is_put(), col("content")).alias("content"),
    )
    existing = stored.select(
        "file_name", struct(*stored.drop("file_name").columns).alias("replaced")
    )
    is_newer = struct("modified_at", "change_id") > struct(
        "replaced.modified_at", "replaced.change_id"
    )
    return latest.join(existing, "file_name", "left").where(is_newer)
