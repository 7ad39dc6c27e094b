"""Jobs that apply the ``corpus_changes`` change feed to a stored corpus and its statistics."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.corpus.changes import is_put
from tallyworks.operators.corpus.stored import (
    FrozenWeights,
    StoredCorpus,
    StoredStatistics,
)
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_table, load_texts


def corpus_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a change feed with late, duplicate and invalid rows into the corpus stored in `output`."""
    corpus = StoredCorpus(spark, output or new_scratch_path(spark, "corpus"))
    corpus.start_from(load_table(spark, data_dir, "corpus_files"))
    corpus.merge(load_table(spark, data_dir, "corpus_changes"))
    return corpus.files()


def tfidf_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the statistics in `output` from a change feed; the scores match a full rebuild."""
    statistics = StoredStatistics(
        spark, output or new_scratch_path(spark, "statistics")
    )
    statistics.start_from(load_texts(spark, data_dir, "corpus_files"))
    statistics.update(load_table(spark, data_dir, "corpus_changes"))
    return statistics.scores().select(
        "file_name", "word", "word_count", "doc_freq", "tfidf"
    )


def score_new_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming document against IDF weights that are frozen in `output` on first use.

    Out-of-vocabulary words have a document frequency of 0 and a null score.
    """
    weights = FrozenWeights(spark, output or new_scratch_path(spark, "weights"))
    weights.start_from(load_texts(spark, data_dir, "corpus_files"))
    puts = (
        load_table(spark, data_dir, "corpus_changes")
        .where(is_put())
        .select("change_id", "content")
    )
    scores = weights.score(puts.dropDuplicates(["change_id"]))
    return scores.select("change_id", "word", "word_count", "doc_freq", "tfidf")
