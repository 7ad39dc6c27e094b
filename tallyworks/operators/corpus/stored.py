"""Persisted corpus and statistics tables, updated incrementally from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyworks.operators.corpus import scoring
from tallyworks.operators.corpus.changes import (
    with_initial_versions,
    invalid_changes,
    get_new_versions,
)
from tallyworks.operators.lookup import Lookup
from tallyworks.sources.scratch import checkpoint_with_metrics
from tallyworks.sources.store import REPLACE, Store, TableSpec
from tallyworks.sources.tables import SCHEMAS

_FILE_KEY = ["file_name"]
FILE_VERSIONS = TableSpec(
    "file_name string, modified_at timestamp_ntz, change_id bigint, deleted boolean",
    _FILE_KEY,
)
INVALID_CHANGES = TableSpec(
    f"{SCHEMAS['corpus_changes']}, reason string", ["change_id"]
)
DOC_FREQS = TableSpec("word string, doc_freq bigint", ["word"])
CORPUS_SIZE = TableSpec("num_docs bigint", REPLACE)


class StoredCorpus:
    """A corpus table that accepts out-of-order changes across any number of batches."""

    def __init__(self, spark: SparkSession, path: str):
        files_spec = TableSpec(
            f"{SCHEMAS['corpus_files']}, change_id bigint, deleted boolean", _FILE_KEY
        )
        self.store = Store(
            spark, path, {"files": files_spec, "invalid_changes": INVALID_CHANGES}
        )

    def start_from(self, corpus: DataFrame) -> None:
        """Write the initial files if the store is empty."""
        if self.store.is_empty():
            self.store.commit({"files": with_initial_versions(corpus)})

    def merge(self, changes: DataFrame) -> None:
        """Upsert newer file versions and quarantine invalid changes."""
        versions = get_new_versions(changes, self.store.read("files").drop("content"))
        self.store.commit(
            {
                "files": versions.withColumn("topic", col("replaced.topic")),
                "invalid_changes": invalid_changes(changes),
            }
        )

    def files(self) -> DataFrame:
        """Return the current files, excluding deleted ones."""
        return self.store.read("files").where(~col("deleted")).drop("deleted")


class StoredStatistics:
    """Persisted word counts, document frequencies and corpus size, from which all scores are derived.

    Updates are incremental: they tokenize only the changed files and write only those files' counts
    and the affected document frequencies.
    """

    def __init__(self, spark: SparkSession, path: str):
        table_specs = {
            "files": FILE_VERSIONS,
            "word_counts": TableSpec(
                "file_name string, word string, word_count bigint, doc_size bigint",
                _FILE_KEY,
                "files",
            ),
            "doc_freqs": DOC_FREQS,
            "corpus_size": CORPUS_SIZE,
        }
        self.store = Store(spark, path, table_specs)

    def start_from(self, corpus: DataFrame) -> None:
        """Write the statistics of the initial files if the store is empty."""
        if self.store.is_empty():
            counts = scoring.term_counts(corpus.select("file_name", "content"))
            self.store.commit(
                {
                    "files": with_initial_versions(corpus),
                    "word_counts": counts,
                    **_build_frequency_tables(corpus),
                }
            )

    def update(self, changes: DataFrame) -> None:
        """Apply the changes that are newer than the stored files."""
        previously_existed = col("replaced.deleted").eqNullSafe(False)
        versions, metrics = checkpoint_with_metrics(
            get_new_versions(changes, self.store.read("files")),
            rows=count("*"),
            growth=count_if(~col("deleted")) - count_if(previously_existed),
        )
        if not metrics["rows"]:
            return
        new_counts = scoring.term_counts(versions.select("file_name", "content"))
        old_counts = self.store.read("word_counts").join(
            versions.select("file_name"), "file_name", "left_semi"
        )
        doc_freq_deltas = (
            new_counts.select("word", lit(1).alias("shift"))
            .unionByName(old_counts.select("word", lit(-1).alias("shift")))
            .groupBy("word")
            .agg(F.sum("shift").alias("shift"))
            .where(col("shift") != 0)
        )
        doc_freqs = doc_freq_deltas.join(
            self.store.read("doc_freqs"), "word", "left"
        ).withColumn("doc_freq", coalesce("doc_freq", lit(0)) + col("shift"))
        num_docs = coalesce(F.max("num_docs"), lit(0)) + metrics["growth"]
        corpus_size = self.store.read("corpus_size").agg(num_docs.alias("num_docs"))
        self.store.commit(
            {
                "files": versions,
                "word_counts": new_counts,
                "doc_freqs": doc_freqs,
                "corpus_size": corpus_size,
            }
        )

    def scores(self) -> DataFrame:
        """Return the current TF-IDF score for every file and word."""
        return scoring.score(self.store.read("word_counts"), _load_weights(self.store))


class FrozenWeights:
    """A one-time snapshot of a corpus's size and document frequencies, used to score unseen texts."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(
            spark, path, {"doc_freqs": DOC_FREQS, "corpus_size": CORPUS_SIZE}
        )

    def start_from(self, corpus: DataFrame) -> None:
        """Write the corpus size and document frequencies if the store is empty."""
        if self.store.is_empty():
            self.store.commit(_build_frequency_tables(corpus))

    def score(self, texts: DataFrame) -> DataFrame:
        """Score texts against the snapshot. Out-of-vocabulary words get frequency 0 and a null score."""
        scores = scoring.score(
            scoring.term_counts(texts), _load_weights(self.store), keep_unknown=True
        )
        return scores.fillna(0, "doc_freq")


def _build_frequency_tables(corpus: DataFrame) -> dict[str, DataFrame]:
    return {
        "doc_freqs": scoring.document_frequencies(scoring.distinct_words(corpus)),
        "corpus_size": corpus.agg(count("*").alias("num_docs")),
    }


def _load_weights(store: Store) -> Lookup:
    doc_freqs = store.read("doc_freqs").where(col("doc_freq") > 0)
    return scoring.word_weights(
        scoring.with_idf(doc_freqs, store.read("corpus_size").scalar())
    )
