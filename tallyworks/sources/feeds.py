"""Incremental batch and streaming ingestion of an append-only table, to load or backfill a store.

Source files are tracked by path. Each read copies the rows of new files into a *delivery*, a
snapshot of that increment split into chunks. Deliveries are immutable and published atomically,
so every row is ingested exactly once regardless of the table's layout or growth.
"""

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.operators.lookup import Lookup
from tallyworks.sources import files
from tallyworks.sources.tables import SCHEMAS, load_table

_FILE_MANIFEST_SCHEMA = (
    "path string, size bigint, modified bigint, n_rows bigint, checksum decimal(38, 0)"
)


def stream_folder(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files under a folder, using the named table's schema."""
    # By default Spark ignores files more than a week older than the newest file it has seen.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(files.literal(folder))
    )


class Feed:
    """An incremental reader for one table that stores its deliveries under the job's folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str, num_chunks: int):
        if num_chunks < 1:
            raise ValueError("a feed needs at least one piece")
        self._spark = spark
        self._name = name
        self._pieces = num_chunks
        self._folder = f"{folder}/{name}"
        self._delivered = f"{self._folder}/delivered"
        files.make_folder(spark, self._delivered)

    def catch_up(self, data_dir: str) -> "Feed":
        """Ingest the table's new files as a delivery.

        A previously ingested file may have a new modification time, but changed rows raise `ValueError`.
        """
        spark = self._spark
        columns = StructType.fromDDL(SCHEMAS[self._name]).names
        path = col("_metadata.file_path").alias("path")
        modified = col("_metadata.file_modification_time")
        metadata_cols = [
            path,
            col("_metadata.file_size").alias("size"),
            unix_micros(modified).alias("modified"),
        ]
        table = load_table(spark, data_dir, self._name)
        manifest = self._ledger()
        # Only open files that are at least as recent as the oldest new or modified file.
        changed = (
            table.select(*metadata_cols)
            .distinct()
            .join(manifest, ["path", "size", "modified"], "left_anti")
        )
        if (min_modified := changed.agg(F.min("modified")).first()[0]) is None:
            return self
        recent_df = table.where(modified >= timestamp_micros(lit(min_modified))).select(
            *metadata_cols, *columns
        )
        file_stats = recent_df.groupBy("path", "size", "modified").agg(
            count("*").alias("n_rows"),
            F.sum(xxhash64(*columns).cast("decimal(38, 0)")).alias("checksum"),
        )
        is_new = col("known").isNull()
        lookup = Lookup(
            file_stats.join(
                manifest.select("path", col("checksum").alias("known")), "path", "left"
            ),
            ["path"],
            "n_rows",
            new_rows=F.sum(when(is_new, col("n_rows"))),
            rewritten=F.min(when(col("known") != col("checksum"), col("path"))),
        )
        if lookup.totals["rewritten"]:
            raise ValueError(
                f"{lookup.totals['rewritten']} changed after it was loaded; new rows need new files"
            )
        if lookup.totals["new_rows"]:
            new_df = (
                lookup.attach(recent_df.select("path", *columns))
                .where(is_new)
                .select(*columns)
            )
            self._deliver(
                new_df,
                lookup.totals["new_rows"],
                lookup.rows.where(is_new).drop("known"),
            )
        return self

    def stream(self) -> DataFrame:
        """Stream all deliveries, with micro-batches sized to roughly one chunk of the latest delivery."""
        latest_parts = [
            part
            for delivery in self._deliveries()[-1:]
            for part in self._parts(delivery)
        ]
        return stream_folder(
            self._spark,
            self._delivered,
            self._name,
            max(1, len(latest_parts) // self._pieces),
        )

    def loads(self) -> Iterator[DataFrame]:
        """Yield the chunks of pending deliveries, with each row's file path in a ``source`` column.

        A delivery is marked as loaded only once the caller advances the iterator past its last chunk.
        """
        reader = self._spark.read.schema(SCHEMAS[self._name])
        source = col("_metadata.file_path")
        for delivery in self._deliveries():
            if not files.exists(
                self._spark, marker_path := f"{self._delivered}/{delivery}/_LOADED"
            ):
                parts = [files.literal(part) for part in self._parts(delivery)]
                chunk_size = max(1, len(parts) // self._pieces)
                for start in range(0, len(parts), chunk_size):
                    yield reader.parquet(*parts[start : start + chunk_size]).withColumn(
                        "source", source
                    )
                files.write_marker(self._spark, marker_path)

    def _deliveries(self) -> list[str]:
        return [
            path.rsplit("/", 1)[1]
            for path in files.glob_paths(self._spark, self._delivered, "[0-9]*")
        ]

    def _parts(self, delivery: str) -> list[str]:
        return files.glob_paths(self._spark, f"{self._delivered}/{delivery}", "part-*")

    def _ledger(self) -> DataFrame:
        """Read the manifest of source files across all deliveries."""
        paths = [
            files.literal(f"{self._folder}/sources/{delivery}")
            for delivery in self._deliveries()
        ]
        return self._spark.read.schema(_FILE_MANIFEST_SCHEMA).parquet(*paths)

    def _deliver(self, df: DataFrame, n_rows: int, manifest: DataFrame) -> None:
        name = f"{len(self._deliveries()):09d}-{uuid.uuid4().hex}"
        manifest.write.parquet(f"{self._folder}/sources/{name}")
        df.write.option("maxRecordsPerFile", math.ceil(n_rows / self._pieces)).parquet(
            f"{self._folder}/staged/{name}"
        )
        files.rename(
            self._spark, f"{self._folder}/staged/{name}", f"{self._delivered}/{name}"
        )
