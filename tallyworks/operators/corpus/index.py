"""Inverted indexes and keyword rankings over a corpus of ``(file_name, content)`` rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    flatten,
    size,
    sort_array,
    struct,
)

from tallyworks.functions.numeric import to_fixed_point, integer_divide
from tallyworks.operators.corpus import scoring
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import Sequences, row_number
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.scratch import scratch_table

# Scores are compared to this many decimal places, with ties broken by word.
_SCORE_DECIMALS = 12
# Maximum length of a posting list sorted by a single task.
SORTED_NAMES = 1 << 16


def _sorted_file_names() -> Column:
    return sort_array(collect_list("file_name")).alias("file_names")


def _paginate_postings(postings: DataFrame, page_size: int) -> DataFrame:
    ranked = (
        Sequences.by_range(postings, ["word"], ["file_name"])
        .with_columns(place=row_number())
        .rows
    )
    return ranked.groupBy(
        "word", integer_divide(col("place") - 1, page_size).alias("page_no")
    ).agg(_sorted_file_names())


def inverted_index(corpus: DataFrame) -> DataFrame:
    """Return one row per word with its sorted posting list in ``file_names``.

    A frequent word's list is range-partitioned, sorted in parallel and concatenated at the end. It
    must still fit in one row; `paged_index` has no such limit.
    """
    postings = scratch_table(scoring.distinct_words(corpus))
    frequent_words = scoring.document_frequencies(postings).where(
        col("doc_freq") > SORTED_NAMES
    )
    frequent_lookup = Lookup(frequent_words, ["word"], "doc_freq")
    rare_postings = frequent_lookup.attach(postings, keep_unmatched=True).where(
        col("doc_freq").isNull()
    )
    posting_lists = rare_postings.groupBy("word").agg(_sorted_file_names())
    if frequent_lookup.totals["weight"]:
        sorted_pages = array_sort(collect_list(struct("page_no", "file_names")))
        pages = _paginate_postings(frequent_lookup.attach(postings), SORTED_NAMES)
        posting_lists = posting_lists.union(
            pages.groupBy("word").agg(flatten(sorted_pages["file_names"]))
        )
    return posting_lists.select(
        "word", size("file_names").cast("bigint").alias("doc_freq"), "file_names"
    )


def paged_index(corpus: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return the inverted index with each sorted posting list split into pages, numbered from 0.

    A word that occurs in every file is spread across many tasks and rows.
    """
    return _paginate_postings(scoring.distinct_words(corpus), page_size)


def top_keywords(corpus: DataFrame, count: int = 10) -> DataFrame:
    """Return each file's top words by TF-IDF, excluding ``''`` and words that occur in every file."""
    scores = scoring.tfidf(corpus).where((col("tfidf") > 0) & (col("word") != ""))
    order_by = [to_fixed_point("tfidf", _SCORE_DECIMALS).desc(), "word"]
    return top_n_per_group(scores, ["file_name"], order_by, count).select(
        "file_name", "place", "word", "tfidf"
    )


def top_documents(corpus: DataFrame, count: int = 10) -> DataFrame:
    """Return each word's top files by TF-IDF.

    A word's IDF is constant across files, so they are ranked by term frequency first and the
    vocabulary join receives at most `count` rows per word.
    """
    counts = scoring.with_term_frequency(scoring.term_counts(corpus))
    top_files = top_n_per_group(counts, ["word"], [desc("tf"), "file_name"], count)
    return top_files.join(scoring.corpus_idf(corpus).hint("merge"), "word").select(
        "word",
        "place",
        "file_name",
        (col("tf") * col("idf")).alias("tfidf"),
        "doc_freq",
    )


def topic_keywords(corpus: DataFrame, count: int = 20) -> DataFrame:
    """Return each ``topic``'s top words by mean TF-IDF. Unlabelled files contribute only to the IDF."""
    by_topic = (
        scoring.with_term_frequency(
            scoring.term_counts(corpus.select("topic", "content"))
        )
        .where(col("word") != "")
        .groupBy("word", "topic")
        .agg(F.sum("tf").alias("tf_sum"), F.count("*").alias("n_files"))
        .withColumn("doc_freq", F.sum("n_files").over(Window.partitionBy("word")))
    )
    topic_sizes = Lookup(
        corpus.groupBy("topic").agg(F.count("*").alias("topic_size")),
        ["topic"],
        "topic_size",
    )
    means = topic_sizes.attach(
        scoring.with_idf(by_topic, scoring.count_documents(corpus))
    ).withColumn("mean_tfidf", col("tf_sum") * col("idf") / col("topic_size"))
    order_by = [to_fixed_point("mean_tfidf", _SCORE_DECIMALS).desc(), "word"]
    return top_n_per_group(means, ["topic"], order_by, count).select(
        "topic", "place", "word", "mean_tfidf", "n_files"
    )
