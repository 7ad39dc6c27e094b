"""Parquet table I/O. Each input is ``<name>.parquet`` in a data folder, as a single file or a folder of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from tallyworks.sources import files

_RUN_LINES_SCHEMA = "sweep_id bigint, run_name string, line_no bigint, collected_at timestamp_ntz, line string"

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "corpus_files": "file_name string, modified_at timestamp_ntz, topic string, content string",
    "corpus_changes": (
        "change_id bigint, file_name string, kind string, changed_at timestamp_ntz, content string"
    ),
    "stage_lines": "job_id bigint, stage string, line_no bigint, num_docs bigint, line string",
    "search_requests": "request_id bigint, query_text string",
    "series_points": "series_id bigint, i bigint, x double, y double, received_at timestamp_ntz",
    "grid_runs": (
        "run_id bigint, study_id bigint, fn_name string, ngrid bigint, blocking_type int, "
        "gather_type int, started_at timestamp_ntz, seconds double"
    ),
    "rtt_samples": (
        "probe_id bigint, pair_no int, size_bytes bigint, trial int, host_a string, host_b string, "
        "sent_at timestamp_ntz, seconds double"
    ),
    "cluster_hosts": "host_name string, switch_name string",
    "run_log_lines": _RUN_LINES_SCHEMA,
    "power_lines": _RUN_LINES_SCHEMA,
    "mesh_elements": (
        "elem_id bigint, mesh_id bigint, ix int, iy int, iz int, node_list array<bigint>, mass double, "
        "energy double, pressure double, viscosity double, rel_volume double, volume_rate double"
    ),
    "mesh_nodes": (
        "mesh_id bigint, node_no bigint, x double, y double, z double, xd double, yd double, zd double"
    ),
    "block_elements": (
        "sim_id bigint, cycle_no bigint, rank_no bigint, elem_no bigint, node_list array<bigint>, "
        "mass double, energy double"
    ),
    "block_nodes": (
        "sim_id bigint, cycle_no bigint, rank_no bigint, node_no bigint, ix int, iy int, iz int, "
        "x double, y double, z double, xd double, yd double, zd double"
    ),
}

# Minimum input per scan task: one row group for text tables, otherwise Spark's minimum split size.
_ROW_GROUP_BYTES = 32 << 20
_MIN_SPLIT_BYTES = 4 << 20
# Lines are repartitioned in buckets of 1,024 consecutive rows.
_LINE_BUCKET_BITS = 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the data folder contains the named table. The folder must exist."""
    files.require_folder(spark, data_dir)
    return files.exists(spark, table_path(data_dir, name))


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(
            f"input table not found: {table_path(data_dir, name)!r}"
        )
    return table_path(data_dir, name)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.literal(_require_table_path(spark, data_dir, name))
    )


def write_table(
    rows: DataFrame,
    path: str,
    compression: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it back."""
    files.require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(
        path, partitionBy=split_by, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))


def _repartition_if_small(
    rows: DataFrame, path: str, bytes_per_core: int, *keys: Column
) -> DataFrame:
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = files.total_bytes(rows.sparkSession, path) < num_cores * bytes_per_core
    return rows.repartition(num_cores, *keys) if is_small else rows


def load_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table with an inferred schema, repartitioning it if it is too small for one split per core."""
    path = _require_table_path(spark, data_dir, name)
    df = spark.read.parquet(files.literal(path))
    return _repartition_if_small(df, path, _MIN_SPLIT_BYTES, df[0])


def load_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of full-text documents whose first column is the document id.

    Tokenizing costs far more than reading, so a table with too few row groups to use every core
    is repartitioned. Large tables are never shuffled.
    """
    df = load_table(spark, data_dir, name)
    return _repartition_if_small(
        df, table_path(data_dir, name), _ROW_GROUP_BYTES, df[0]
    )


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw, unparsed lines.

    Lines compress so well that one scan task may get millions. A table too small for one split per core is
    repartitioned in buckets of consecutive rows, which keeps adjacent lines together regardless of their keys.
    """
    bucket_keys = col("_metadata.file_name"), shiftright(
        "_metadata.row_index", _LINE_BUCKET_BITS
    )
    df = load_table(spark, data_dir, name)
    return _repartition_if_small(
        df, table_path(data_dir, name), _MIN_SPLIT_BYTES, *bucket_keys
    )
