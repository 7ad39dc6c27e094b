"""Persistent series storage that handles duplicate and corrected samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyworks.operators.series import points
from tallyworks.operators.series.points import POINT_KEY, SERIES_KEY
from tallyworks.sources.store import Store, TableSpec
from tallyworks.sources.tables import SCHEMAS


class StoredSeries:
    """A table with one row per point, into which batches of samples are upserted."""

    def __init__(self, spark: SparkSession, path: str):
        source_series_key = ["source", *SERIES_KEY]
        tables = {
            "points": TableSpec(SCHEMAS["series_points"], POINT_KEY),
            "received": TableSpec(
                "source string, series_id bigint, n_rows bigint, n_rejected bigint",
                source_series_key,
            ),
            "rejected": TableSpec(
                f"source string, {SCHEMAS['series_points']}",
                source_series_key,
                "received",
            ),
        }
        self.store = Store(spark, path, tables)

    def merge(self, samples: DataFrame) -> None:
        """Upsert samples that are newer than the stored points, and quarantine invalid ones.

        Each sample carries its ``source`` file, so reloading a file does not count or quarantine
        its rows twice.
        """
        incoming = points.get_latest_points(samples).withColumn(
            "version", points.sample_version()
        )
        stored = self.store.read_with_replaced("points").withColumn(
            "version", points.sample_version()
        )
        is_stale = [
            *(incoming[name] == stored[name] for name in POINT_KEY),
            incoming["version"] <= stored["version"],
        ]
        received_counts = samples.groupBy("source", *SERIES_KEY).agg(
            count("*").alias("n_rows"),
            count_if(~points.is_valid_sample()).alias("n_rejected"),
        )
        self.store.commit(
            {
                "points": incoming.join(stored, is_stale, "left_anti"),
                "received": received_counts,
                "rejected": samples.where(~points.is_valid_sample()),
            }
        )

    def coverage(self) -> DataFrame:
        """Return each series' stored, rejected and superseded row counts, with its range and gap statistics."""
        received_counts = (
            self.store.read("received")
            .groupBy(*SERIES_KEY)
            .agg(
                F.sum("n_rows").alias("n_rows"), F.sum("n_rejected").alias("n_rejected")
            )
        )
        n_superseded = col("n_rows") - col("n_rejected") - col("n_points")
        return (
            received_counts.join(
                points.coverage(self.store.read("points")), SERIES_KEY, "left"
            )
            .fillna(0, ["n_points", "n_missing", "longest_gap"])
            .select(
                *SERIES_KEY,
                "n_points",
                "n_rejected",
                n_superseded.alias("n_superseded"),
                *("first_i", "last_i", "min_y", "max_y", "n_missing", "longest_gap"),
            )
        )
