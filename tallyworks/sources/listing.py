"""Folder listings as DataFrames.

Spark's scans omit empty files, hidden files and folders. This module streams the file system's
listing iterator to shared storage, so the driver holds only one page at a time and does no
sorting. The entries can then be queried with Spark.
"""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    split_part,
    substring_index,
    url_decode,
    when,
)

from tallyworks.sources import files
from tallyworks.sources.scratch import new_scratch_path

_LISTING_SCHEMA = (
    "depth int, is_folder boolean, size bigint, modified bigint, path string"
)
# The loop runs in the JVM to avoid several Py4J calls per entry.
# Spaces and newlines are safe delimiters because a URI cannot contain them.
_LISTER_SOURCE = r"""
import java.io.IOException;
import java.io.OutputStream;
import org.apache.hadoop.fs.*;

public void list(FileSystem files, Path folder, int depth, int deepest, OutputStream out) throws IOException {
    for (RemoteIterator entries = files.listStatusIterator(folder); entries.hasNext(); ) {
        FileStatus entry = (FileStatus) entries.next();
        String facts = depth + " " + entry.isDirectory() + " " + entry.getLen() + " " + entry.getModificationTime();
        out.write((facts + " " + entry.getPath().toUri() + "\n").getBytes("UTF-8"));
        if (entry.isDirectory() && depth < deepest) list(files, entry.getPath(), depth + 1, deepest, out);
    }
}
"""


@cache
def _compile_lister(gateway):
    """Compile and instantiate the lister with Janino, the compiler Spark bundles for code generation."""
    compiler = gateway.jvm.org.codehaus.janino.ClassBodyEvaluator()
    # Use a unique name: Py4J caches methods by class name, and concurrent threads may each compile a class.
    compiler.setClassName(f"Lister{uuid.uuid4().hex}")
    compiler.cook(_LISTER_SOURCE)
    return compiler.getClazz().newInstance()


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI or part of one."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def path_segment(uri: Column, index: int) -> Column:
    """Return one decoded segment of a file URI, indexed from the end: -1 is the base name."""
    return decode_uri(split_part(uri, lit("/"), lit(index)))


def is_hidden(name: Column) -> Column:
    """Return whether the name denotes a non-data file, such as a marker, checksum or incomplete upload."""
    return name.rlike(r"\A[._]|\._COPYING_\z")


def is_compressed(name: Column) -> Column:
    """Return whether the name has an extension that Spark's text reader decompresses."""
    return name.rlike(r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z")


def scan_files(
    spark: SparkSession, pattern: str, source: str, schema: str | None = None, **options
) -> DataFrame:
    """Scan the non-hidden files that match a glob or are direct children of a matching folder.

    Partition discovery is disabled, or Spark would treat a subfolder like ``a=b`` as a partition and
    read it instead of these files.
    """
    df = spark.read.load(pattern, source, schema, recursiveFileLookup=True, **options)
    path = col("_metadata.file_path")
    max_segments = files.depth(spark, pattern) + 2
    with_authority, no_authority = (
        substring_index(path, "/", n) == path for n in (max_segments + 2, max_segments)
    )
    is_within_depth = when(path.contains("://"), with_authority).otherwise(no_authority)
    return df.where(is_within_depth & ~is_hidden(col("_metadata.file_name")))


def _entries(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.csv(paths, _LISTING_SCHEMA, sep=" ").withColumn(
        "name", path_segment(col("path"), -1)
    )


def list_folder(spark: SparkSession, folder: str, depth: int = 1) -> DataFrame:
    """Return one row per entry down to `depth`, unordered. Direct children have depth 1.

    The columns are ``depth``, ``is_folder``, ``size``, ``modified``, ``path`` (a URI) and ``name`` (the base name).
    """
    files.require_folder(spark, folder)
    path = new_scratch_path(spark, "listing")
    with files.created(spark, path) as stream:
        _compile_lister(spark.sparkContext._gateway).list(
            *files.resolve_hadoop_path(spark, folder), 1, depth, stream
        )
    return _entries(spark, [files.literal(path)])


def empty_listing(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the listing schema."""
    return _entries(spark, []).limit(0)
