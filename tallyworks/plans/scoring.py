"""Jobs that compute and publish a corpus's TF-IDF scores and their intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.keyed_lines import (
    TFIDF,
    build_composite_key,
    format_keyed_line,
)
from tallyworks.functions.text import space_tokens, whitespace_tokens
from tallyworks.operators.corpus import scoring
from tallyworks.operators.corpus.lines import split_corpus_lines
from tallyworks.operators.packed_sort import with_packed_row_number, save_with_sample
from tallyworks.session import run_concurrently
from tallyworks.sources.corpus_folder import load_corpus, open_corpus
from tallyworks.sources.keyed_text import write_report
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_texts, write_table
from tallyworks.sources.text_files import write_lines


def tfidf(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compute TF-IDF for every file and word in a corpus directory and write the sorted report.

    The directory contains either one document per file, including empty files, or a packed
    ``corpus_files`` table. The report is written to ``<output>/TFIDF`` as ``file@word<TAB>score``
    lines. Hidden files are excluded from the corpus and listed in ``<output>/skipped_files``.
    """
    corpus, output = open_corpus(spark, data_dir), output or new_scratch_path(
        spark, "tfidf"
    )
    scores = scoring.tfidf(corpus.documents())
    run_concurrently(
        spark,
        [
            lambda: write_report(scores, f"{output}/{TFIDF}"),
            lambda: write_table(corpus.skipped_files(), f"{output}/skipped_files"),
        ],
    )
    return scores


def tfidf_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ``documents`` table's scores as a globally sorted report and return them with line numbers.

    One shuffle of compressed ranges is reused for both the numbering and the files in ``<output>/TFIDF``.
    Each score is shuffled as its three underlying counts, which compress far better than a double and
    reproduce the same value.
    """
    documents = load_texts(spark, data_dir, "documents")
    # Collect the count eagerly to avoid rescanning the table on every action.
    (num_docs,) = (
        spark.range(1, numPartitions=1)
        .select(scoring.count_documents(documents))
        .first()
    )
    counts, sample = save_with_sample(
        scoring.term_counts(documents, "text"), "doc_id", "word"
    )
    scores = scoring.tfidf(documents, "text", num_docs=num_docs, counts=counts)
    report_key = build_composite_key("doc_id", "word").alias("report_key")
    keyed_counts = scores.select(report_key, "word_count", "doc_size", "doc_freq")
    numbered_rows = scoring.with_idf(
        with_packed_row_number(
            keyed_counts, "report_key", "line_no", sample.select(report_key)
        ),
        num_docs,
    )
    report = scoring.with_tfidf(numbered_rows).select("line_no", "report_key", "tfidf")
    report_dir = f"{output or new_scratch_path(spark, 'report')}/{TFIDF}"
    write_lines(report, format_keyed_line(col("report_key"), "tfidf"), report_dir)
    return report


def tfidf_variant_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each file's score differences between the whitespace and single-space tokenizers.

    Every (file, word) pair that differs is written to ``<output>/differences`` with both scores.
    """
    corpus = load_corpus(spark, data_dir)
    comparison = scoring.compare_tokenizers(corpus, whitespace_tokens, space_tokens)
    differences_dir = f"{output or new_scratch_path(spark, 'variants')}/differences"
    write_table(comparison.where(col("outcome") != "same"), differences_dir)
    return scoring.count_outcomes(comparison, corpus)


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a corpus directory as one row per file, identified by its base name."""
    return load_corpus(spark, data_dir)


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a corpus directory as one row per line, with its file name and byte offset."""
    return split_corpus_lines(*open_corpus(spark, data_dir).in_splits())


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a corpus before scoring: count its documents, bytes, words, distinct words and expected score rows."""
    return scoring.corpus_size(load_corpus(spark, data_dir))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's tokens with their positions, splitting on runs of whitespace."""
    return scoring.tokenize(load_corpus(spark, data_dir))


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's tokens with their positions, splitting each line on single spaces."""
    return scoring.tokenize(load_corpus(spark, data_dir), tokenizer=space_tokens)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in each file."""
    return doc_sizes(spark, data_dir).drop("doc_size")


def doc_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each word in each file, along with the file's total word count."""
    return scoring.term_counts(load_corpus(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency as each word's count divided by its file's total word count."""
    return scoring.with_term_frequency(doc_sizes(spark, data_dir)).select(
        "file_name", "word", "tf"
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of the ``documents`` table: document frequency, total count and IDF."""
    documents = load_texts(spark, data_dir, "documents")
    return scoring.vocabulary(
        scoring.term_counts(documents, "text"), scoring.count_documents(documents)
    )


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF for each (file, word) pair."""
    return scoring.tfidf(load_corpus(spark, data_dir)).select(
        "file_name", "word", "doc_freq", "idf"
    )
