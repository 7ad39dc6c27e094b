"""Readers for corpora stored as one document per file or as a ``corpus_files`` table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count_if,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from tallyworks.sources import files
from tallyworks.sources.listing import (
    is_compressed,
    is_hidden,
    list_folder,
    empty_listing,
    path_segment,
    scan_files,
)
from tallyworks.sources.tables import has_table, load_texts, table_path
from tallyworks.sources.text_files import to_chunks

_log = logging.getLogger(__name__)

_TABLE = "corpus_files"
# If a folder contains this streaming sink log, Spark reads only the files listed in the log.
_SINK_LOG = "_spark_metadata"
# Files above this size are read in splits when the caller only needs their lines.
WHOLE_FILE_BYTES = 32 << 20


def _names(entries: DataFrame) -> DataFrame:
    return entries.select(col("name").alias("file_name"))


def _empty_chunks(spark: SparkSession) -> DataFrame:
    return to_chunks(spark.read.text([])).limit(0)


class CorpusFolder:
    """A corpus with one document per file. A single folder listing supplies the entries that Spark scans omit.

    Files are read as binary, so byte-order marks are preserved and ``.gz`` files are not decompressed.
    Invalid UTF-8 is replaced with U+FFFD. File names containing a colon are rejected because Hadoop
    cannot open them. Subfolders are ignored regardless of their names.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._entries = list_folder(spark, folder)
        name = col("name")
        self._is_document = ~col("is_folder") & ~is_hidden(name)
        self._totals = self._entries.agg(
            count_if(self._is_document).alias("n_documents"),
            F.max(when(self._is_document, col("size"))).alias("longest"),
            bit_xor(
                when(self._is_document, xxhash64("path", "size", "modified"))
            ).alias("fingerprint"),
            count_if(is_hidden(name)).alias("n_hidden"),
            F.min(when(name.contains(":") & ~is_hidden(name), name)).alias(
                "unreadable"
            ),
            bool_or(name == _SINK_LOG).alias("has_sink_log"),
        ).first()
        if self._totals.unreadable:
            raise ValueError(
                f"cannot read {self._totals.unreadable!r} in {folder!r}: file names must not hold a colon"
            )

    def documents(self) -> DataFrame:
        """Return one ``(file_name, content)`` row per file. Each row is limited to 2 GB."""
        return self._whole_files(lit(True))

    def in_splits(self) -> tuple[DataFrame, DataFrame]:
        """Return small files in the `documents` format and large files in the `to_chunks` format.

        Large files are split across tasks and have no size limit. Files with a compression
        extension are always read whole.
        """
        if (self._totals.longest or 0) <= WHOLE_FILE_BYTES:
            return self.documents(), _empty_chunks(self._spark)
        is_large = (col("_metadata.file_size") > WHOLE_FILE_BYTES) & ~is_compressed(
            col("_metadata.file_name")
        )
        return self._whole_files(~is_large), to_chunks(
            self._scan("text", lineSep="\n").where(is_large)
        )

    def skipped_files(self) -> DataFrame:
        """Return the ``file_name`` of each hidden entry, such as those starting with ``.`` or ``_``."""
        if self._totals.n_hidden:
            _log.warning(
                "%d hidden files in %s are not documents",
                self._totals.n_hidden,
                self._folder,
            )
        return _names(self._entries.where(is_hidden(col("name"))))

    def count(self) -> int:
        """Return the number of documents."""
        return self._totals.n_documents

    def fingerprint(self) -> int:
        """Return a hash of the path, size and modification time of all documents."""
        return self._totals.fingerprint or 0

    def _scan(self, source: str, **options) -> DataFrame:
        pattern = files.literal(self._folder)
        # An empty brace group turns the path into a glob, which makes Spark ignore the sink log.
        pattern = pattern.rstrip("/") + "{}" if self._totals.has_sink_log else pattern
        return scan_files(self._spark, pattern, source, **options)

    def _whole_files(self, condition: Column) -> DataFrame:
        non_empty_files = (
            self._scan("binaryFile")
            .where(condition)
            .select(
                path_segment(col("_metadata.file_path"), -1).alias("file_name"),
                make_valid_utf8(col("content").cast("string")).alias("content"),
            )
        )
        # Scans skip zero-byte files, but they still count as documents.
        empty_files = _names(
            self._entries.where(self._is_document & (col("size") == 0))
        )
        return non_empty_files.unionByName(empty_files.withColumn("content", lit("")))


class TableCorpus:
    """A corpus backed by a ``corpus_files`` table, with the same interface as `CorpusFolder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def documents(self) -> DataFrame:
        return load_texts(self._spark, self._folder, _TABLE).select(
            "file_name", "content"
        )

    def in_splits(self) -> tuple[DataFrame, DataFrame]:
        return self.documents(), _empty_chunks(self._spark)

    def skipped_files(self) -> DataFrame:
        return _names(empty_listing(self._spark))

    def count(self) -> int:
        return self.documents().count()

    def fingerprint(self) -> int:
        part_files = self._spark.read.format("binaryFile").load(
            files.literal(table_path(self._folder, _TABLE))
        )
        return (
            part_files.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
            or 0
        )


Corpus = CorpusFolder | TableCorpus


def open_corpus(spark: SparkSession, folder: str) -> Corpus:
    """Open the folder's ``corpus_files`` table if it exists, falling back to the folder's files."""
    return (TableCorpus if has_table(spark, folder, _TABLE) else CorpusFolder)(
        spark, folder
    )


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder as one ``(file_name, content)`` row; see `CorpusFolder`."""
    return CorpusFolder(spark, folder).documents()


def load_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as ``(file_name, content)`` rows from either storage layout."""
    return open_corpus(spark, folder).documents()
