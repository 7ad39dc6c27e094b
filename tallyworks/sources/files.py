"""Path checks, globbing and marker files for any Hadoop file system available to the session."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_SPARK_OUTPUT_GLOB = "{_temporary,part-*,*=*}"


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, class_name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments from the file system root, resolving relative paths first."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless the path is an existing folder."""
    if path:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        if file_system.isDirectory(hadoop_path):
            return
    raise FileNotFoundError(f"input folder not found: {path!r}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the path holds data that is not a Spark job's output."""
    file_system, target = resolve_hadoop_path(spark, path)
    # The _SUCCESS marker identifies committed output, which avoids listing its part files.
    if (
        not file_system.exists(target)
        or file_system.isDirectory(target)
        and exists(spark, f"{path}/_SUCCESS")
    ):
        return
    if file_system.listStatusIterator(target).hasNext():
        if not file_system.globStatus(
            resolve_hadoop_path(spark, f"{literal(path)}/{_SPARK_OUTPUT_GLOB}")[1]
        ):
            raise FileExistsError(
                f"will not replace {path!r}, which is not a job's output"
            )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _to_java_list(spark: SparkSession, array):
    """Convert a Java array to a Java list. Py4J passes only an exact ``Object[]`` to ``Arrays.asList``."""
    objects = spark.sparkContext._gateway.new_array(
        _get_java_class(spark, "java.lang.Object"), len(array)
    )
    _get_java_class(spark, "java.lang.System").arraycopy(
        array, 0, objects, 0, len(array)
    )
    return _get_java_class(spark, "java.util.Arrays").asList(objects)


def _get_sorted_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths of a ``FileStatus`` array, fetched from the JVM in a single transfer."""
    if not statuses:
        return []
    paths = _to_java_list(
        spark,
        _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
    )
    return sorted(
        _get_java_class(spark, "org.apache.hadoop.util.StringUtils")
        .join("\0", paths)
        .split("\0")
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under the folder that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    return _get_sorted_paths(spark, file_system.globStatus(hadoop_path))


def read_file_headers(
    spark: SparkSession, folder: str, num_bytes: int
) -> dict[str, bytes]:
    """Return the first `num_bytes` of each file directly in the folder, keyed by file name.

    Files whose names start with ``.`` or ``_`` are skipped.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    paths = (
        status.getPath()
        for status in file_system.listStatus(hadoop_path)
        if status.isFile()
    )
    visible_paths = {
        name: path
        for path in paths
        if not (name := path.getName()).startswith((".", "_"))
    }

    def read_header(path) -> bytes:
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    with ThreadPoolExecutor() as pool:
        return dict(zip(visible_paths, pool.map(read_header, visible_paths.values())))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Publish a finished file or folder by renaming it. The destination must not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise FileExistsError(
            f"could not publish {new_path!r}; is another job writing there?"
        )


@contextmanager
def created(spark: SparkSession, path: str) -> Iterator:
    """Create or overwrite a file and yield its JVM output stream."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        yield stream
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text marker file."""
    with created(spark, path) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
