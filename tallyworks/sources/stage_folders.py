"""Readers for scoring jobs' stage output, stored as ``<job>/<stage>/<part files>`` or a ``stage_lines`` table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    posexplode_outer,
    size,
    when,
)

from tallyworks.functions.keyed_lines import VALUE_PATTERNS
from tallyworks.functions.text import text_lines
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import Sequences, running_sum
from tallyworks.sources import files
from tallyworks.sources.listing import (
    is_hidden,
    list_folder,
    empty_listing,
    path_segment,
)
from tallyworks.sources.tables import has_table, load_table
from tallyworks.sources.text_files import parse_folder_id, read_numbered_lines

# Sidecar file next to a job's stage folders that stores its corpus size.
CORPUS_SIZE_FILE = "num_docs"

_TABLE = "stage_lines"
_COLUMNS = ["job_id", "stage", "line_no", "num_docs", "line"]


class StageFolders(NamedTuple):
    """The contents of a set of stage folders.

    `lines` has the ``stage_lines`` columns plus each line's ``part_file`` and ``position`` in that file.
    `folders` has the ``job_id`` and ``stage`` of every listed folder, including empty ones. `skipped_files`
    has the ``job_id``, ``stage`` and ``file_name`` of files that start with ``_`` or ``.``.
    """

    lines: DataFrame
    folders: DataFrame
    skipped_files: DataFrame


def _folder_columns(index: int) -> list[Column]:
    """Extract ``job_id`` and ``stage`` from ``path``, given the negative index of its stage segment."""
    path = col("path")
    return [
        parse_folder_id(path, index - 1, "job").alias("job_id"),
        path_segment(path, index).alias("stage"),
    ]


def _is_in_stage_folder(index: int, stage_depth: int) -> Column:
    """Return whether the ``path`` segment at `index` is a stage folder, excluding hidden job folders under the root."""
    is_stage = path_segment(col("path"), index).isin(*VALUE_PATTERNS)
    job = path_segment(col("path"), index - 1)
    return is_stage if stage_depth == 1 else is_stage & ~is_hidden(job)


def _find_folders_and_hidden_files(
    entries: DataFrame, stage_depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stage folders in a listing and the hidden files they contain."""
    depth, name = col("depth"), col("name")
    folders = entries.where(
        (depth == stage_depth) & col("is_folder") & _is_in_stage_folder(-1, stage_depth)
    )
    hidden_files = entries.where(
        (depth > stage_depth) & is_hidden(name) & _is_in_stage_folder(-2, stage_depth)
    )
    return folders.select(*_folder_columns(-1)), hidden_files.select(
        *_folder_columns(-2), name.alias("file_name")
    )


def read_stage_folders(
    spark: SparkSession, root: str, num_docs: int = 0
) -> StageFolders:
    """Read the stage folders under `root`, which is either a single job folder or a parent of job folders.

    Lines are numbered consecutively across a folder's part files in name order. A job folder named like
    ``7`` or ``job_7`` gets id 7, and any other gets a negative id from a hash of its path. The corpus size
    comes from the job's ``num_docs`` file, falling back to `num_docs`. A non-empty root with no stages raises
    `FileNotFoundError`. Hidden folders such as ``_temporary`` and subfolders of a stage are ignored.
    """
    is_single_job = any(
        files.exists(spark, f"{root}/{stage}") for stage in VALUE_PATTERNS
    )
    job_glob, stage_depth = (
        (files.literal(root), 1) if is_single_job else (f"{files.literal(root)}/*", 2)
    )
    entries = list_folder(spark, root, stage_depth + 1)
    name = col("name")
    job_entry_name = when(
        (col("depth") == stage_depth) & name.isin(*VALUE_PATTERNS, CORPUS_SIZE_FILE),
        name,
    )
    n_entries, found_names = entries.agg(
        count("*"), collect_set(job_entry_name)
    ).first()
    stages = [stage for stage in VALUE_PATTERNS if stage in found_names]
    if n_entries and not stages:
        raise FileNotFoundError(f"no stage folders and no {_TABLE} table in {root!r}")

    numbered_lines = read_numbered_lines(
        spark, f"{job_glob}/{{{','.join(stages)}}}" if stages else files.literal(root)
    )
    lines = numbered_lines.where(_is_in_stage_folder(-2, stage_depth)).select(
        *_folder_columns(-2),
        "line_no",
        "line",
        path_segment(col("path"), -1).alias("part_file"),
        "position",
    )
    declared_sizes = (
        spark.read.text(
            [f"{job_glob}/{CORPUS_SIZE_FILE}"]
            if CORPUS_SIZE_FILE in found_names
            else []
        )
        .groupBy(parse_folder_id(col("_metadata.file_path"), -2, "job").alias("job_id"))
        .agg(F.max(col("value").try_cast("bigint")).alias("num_docs"))
    )
    sizes = Lookup(
        lines.groupBy("job_id")
        .count()
        .join(declared_sizes, "job_id", "left")
        .fillna(num_docs),
        ["job_id"],
        "count",
    )
    return StageFolders(
        sizes.attach(lines).select(*_COLUMNS, "part_file", "position"),
        *_find_folders_and_hidden_files(entries, stage_depth),
    )


def load_stage_lines(spark: SparkSession, root: str, num_docs: int = 0) -> DataFrame:
    """Load the ``stage_lines`` table if it exists, falling back to the lines of the stage folders."""
    if has_table(spark, root, _TABLE):
        return load_table(spark, root, _TABLE)
    return read_stage_folders(spark, root, num_docs).lines.select(*_COLUMNS)


def load_stage_folders(
    spark: SparkSession, root: str, num_docs: int = 0
) -> StageFolders:
    """Like `read_stage_folders`, but also accept a ``stage_lines`` table, treating each stage as one unnamed part file.

    Table rows with embedded line breaks are split into separate lines, as they would be in a file.
    """
    if not has_table(spark, root, _TABLE):
        return read_stage_folders(spark, root, num_docs)
    known_stages = load_table(spark, root, _TABLE).where(
        col("stage").isin(*VALUE_PATTERNS)
    )
    line_arrays = known_stages.withColumn(
        "line", text_lines(concat_ws("", "line", lit("\n")))
    )
    sequences = Sequences.by_position(line_arrays, ["job_id", "stage"], "line_no")
    offsets = sequences.with_columns(
        before=running_sum(size("line"), include_own=False)
    ).rows
    exploded = offsets.select(
        "job_id",
        "stage",
        "num_docs",
        "before",
        posexplode_outer("line").alias("place", "line"),
    )
    lines = exploded.withColumn("line_no", col("before") + col("place") + 1).select(
        *_COLUMNS,
        lit(None).cast("string").alias("part_file"),
        col("line_no").alias("position"),
    )
    return StageFolders(lines, *_find_folders_and_hidden_files(empty_listing(spark), 1))
