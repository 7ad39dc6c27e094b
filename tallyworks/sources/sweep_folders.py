"""Readers for benchmark output files: one folder per sweep, with a log and a power trace per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from tallyworks.sources import files
from tallyworks.sources.listing import path_segment
from tallyworks.sources.tables import has_table, load_lines
from tallyworks.sources.text_files import to_chunks, parse_folder_id, add_line_numbers

# A run's files are named <prefix><run_name>.txt.
FILE_PREFIXES = {"run_log_lines": "cycles_", "power_lines": "freq_"}


def read_sweep_folders(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Recursively read the ``<prefix><run_name>.txt`` files in a folder as numbered lines.

    A folder named like ``7`` or ``sweep_7`` gets sweep id 7. Any other gets a negative id hashed from
    its path. Lines are split on LF, and a preceding CR is preserved. Large files are read in parallel splits.
    """
    files.require_folder(spark, folder)
    reader = spark.read.options(
        lineSep="\n", pathGlobFilter=f"{prefix}*.txt", recursiveFileLookup=True
    )
    return add_line_numbers(
        to_chunks(reader.text(files.literal(folder))), keep_marks=False
    ).select(
        parse_folder_id(col("path"), -2, "sweep").alias("sweep_id"),
        regexp_extract(
            path_segment(col("path"), -1), rf"(?s)\A{prefix}(.*)\.txt\z", 1
        ).alias("run_name"),
        col("position").alias("line_no"),
        "line",
    )


def load_run_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``run_log_lines`` or ``power_lines`` from its Parquet table, falling back to the text files."""
    if has_table(spark, folder, name):
        return load_lines(spark, folder, name).drop("collected_at")
    return read_sweep_folders(spark, folder, FILE_PREFIXES[name])
