"""Streaming jobs over corpus files and change events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyworks.operators.corpus import scoring, search
from tallyworks.operators.corpus.changes import (
    invalid_changes,
    is_put,
    get_new_versions,
)
from tallyworks.operators.corpus.stored import FILE_VERSIONS, INVALID_CHANGES
from tallyworks.sources.scratch import checkpoint
from tallyworks.sources.store import APPEND, TableSpec
from tallyworks.streaming.monitor import Monitor


class VocabularyMonitor(Monitor):
    """Track the vocabulary and document count of a growing corpus.

    IDF is computed at read time, since storing it would update every word in every batch.
    """

    feeds = ["corpus_files"]
    tables = {
        "vocabulary": TableSpec(
            "word string, doc_freq bigint, total_count bigint, first_seen timestamp_ntz",
            ["word"],
        ),
        "corpus_sizes": TableSpec("num_docs bigint", APPEND),
    }

    def updates(self, files: DataFrame) -> DataFrame:
        """Aggregate running totals per word. Each file is also counted under a null word to track the corpus size."""
        counts = scoring.term_counts(files.select("modified_at", "content"))
        return (
            counts.unionByName(files.select("modified_at"), allowMissingColumns=True)
            .groupBy("word")
            .agg(
                count("*").alias("doc_freq"),
                F.sum("word_count").alias("total_count"),
                F.min("modified_at").alias("first_seen"),
            )
        )

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        batch = checkpoint(batch)
        is_word = col("word").isNotNull()
        corpus_size = batch.where(~is_word).select(col("doc_freq").alias("num_docs"))
        return {"vocabulary": batch.where(is_word), "corpus_sizes": corpus_size}

    def result(self) -> DataFrame:
        num_docs = self.store.read("corpus_sizes").agg(F.max("num_docs")).scalar()
        return scoring.with_idf(self.store.read("vocabulary"), num_docs)


class TermCountMonitor(Monitor):
    """Maintain each file's current word counts from puts and deletes that may arrive out of order.

    Changes are compared against the stored versions, so no text is kept in streaming state and only
    puts that become a file's latest version are tokenized.
    """

    feeds = ["corpus_changes"]
    tables = {
        "files": FILE_VERSIONS,
        "word_counts": TableSpec(
            "file_name string, word string, change_id bigint, word_count bigint, doc_size bigint",
            ["file_name"],
            owner="files",
        ),
        "invalid_changes": INVALID_CHANGES,
    }

    def updates(self, changes: DataFrame) -> DataFrame:
        return changes

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        versions = checkpoint(get_new_versions(batch, self.store.read("files")))
        counts = scoring.term_counts(
            versions.select("file_name", "change_id", "content")
        )
        return {
            "files": versions,
            "word_counts": counts,
            "invalid_changes": invalid_changes(batch),
        }

    def result(self) -> DataFrame:
        return self.store.read("word_counts")


class SearchAlertMonitor(Monitor):
    """Emit one alert per incoming document and saved search when the document contains all the search terms."""

    feeds = ["corpus_changes"]
    tables = {
        "alerts": TableSpec(
            "request_id bigint, change_id bigint, file_name string, changed_at timestamp_ntz",
            APPEND,
        )
    }

    def __init__(self, spark: SparkSession, folder: str, requests: DataFrame):
        super().__init__(spark, folder)
        self._requests = requests

    def updates(self, changes: DataFrame) -> DataFrame:
        """Return puts deduplicated by ``change_id``. Only the ids are kept in state."""
        return changes.where(is_put()).drop("kind").dropDuplicates(["change_id"])

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        # Checkpoint first: with no requests, Spark could prune the batch from the join and never commit its state.
        return {"alerts": search.boolean_search(checkpoint(batch), self._requests)}

    def result(self) -> DataFrame:
        return self.store.read("alerts")
