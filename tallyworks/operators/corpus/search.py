"""Batch search: evaluate a table of ``(request_id, query_text)`` requests in one pass over the texts.

Requests are equi-joined to the texts on the word. Spark broadcasts a small request table, so only
matching words are shuffled; otherwise it handles frequent words with a skew join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    col,
    explode,
    posexplode,
    size,
    when,
)

from tallyworks.functions.numeric import to_fixed_point
from tallyworks.functions.text import search_words
from tallyworks.operators.corpus import scoring
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.scratch import checkpoint


def _request_terms(requests: DataFrame) -> DataFrame:
    terms = array_distinct(search_words(col("query_text")))
    return requests.select("request_id", terms.alias("terms")).select(
        "request_id",
        size("terms").alias("terms_wanted"),
        explode("terms").alias("word"),
    )


def ranked_search(corpus: DataFrame, requests: DataFrame, count: int = 10) -> DataFrame:
    """Return the top files for each request, ranked by the summed TF-IDF of the matching query terms."""
    terms = _request_terms(requests)
    hits = checkpoint(
        scoring.term_counts(corpus).join(
            terms.select("word").distinct(), "word", "left_semi"
        )
    )
    matches = (
        scoring.score_counts(
            hits, scoring.count_documents(corpus), scoring.document_frequencies(hits)
        )
        .join(terms, "word")
        .groupBy("request_id", "file_name")
        .agg(F.sum("tfidf").alias("score"), F.count("*").alias("n_terms"))
    )
    top_matches = top_n_per_group(
        matches, ["request_id"], [to_fixed_point("score", 9).desc(), "file_name"], count
    )
    return top_matches.select("request_id", "place", "file_name", "score", "n_terms")


def boolean_search(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every text that contains all of a request's terms, with their total occurrences in ``n_hits``.

    All columns of `texts` except ``content`` form the document key and are included in the result.
    """
    doc_keys = texts.drop("content").columns
    return (
        scoring.term_counts(texts)
        .join(_request_terms(requests), "word")
        .groupBy("request_id", "terms_wanted", *doc_keys)
        .agg(F.count("*").alias("terms_found"), F.sum("word_count").alias("n_hits"))
        .where(col("terms_found") == col("terms_wanted"))
        .select("request_id", *doc_keys, "n_hits")
    )


def _bigrams(words: Column) -> Column:
    """Pair each word with the next one, or with null for the last word."""
    return arrays_zip(
        words.alias("word"), F.slice(words, 2, array_size(words)).alias("following")
    )


def phrase_search(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """Find exact phrase matches, returning ``n_matches`` and ``first_position`` per request and file.

    Each bigram shared by a file and a phrase implies a candidate start position; a candidate is a
    match if all of the phrase's bigrams imply it. Bigrams are much more selective than single
    words, so common words add little shuffle volume.
    """
    words = col("words")
    query_bigrams = (
        requests.select("request_id", search_words(col("query_text")).alias("words"))
        .withColumn("length", size(words))
        .select(
            "request_id",
            "length",
            posexplode(_bigrams(words)).alias("offset", "wanted"),
        )
    )
    doc_bigrams = corpus.select(
        "file_name", search_words(col("content")).alias("words")
    ).select("file_name", posexplode(_bigrams(words)).alias("index", "found"))
    is_single_word = col("length") == 1
    join_condition = (col("found.word") == col("wanted.word")) & (
        is_single_word | (col("found.following") == col("wanted.following"))
    )
    start = (col("index") - col("offset") + 1).cast("bigint")
    # Every occurrence of a single-word query is a match, so count them in one group per file.
    candidates = (
        doc_bigrams.join(query_bigrams, join_condition)
        .groupBy("request_id", "file_name", "length", when(~is_single_word, start))
        .agg(F.count("*").alias("votes"), F.min(start).alias("start"))
    )
    return (
        candidates.where(col("votes") >= col("length") - 1)
        .groupBy("request_id", "file_name")
        .agg(
            F.sum(when(is_single_word, col("votes")).otherwise(1)).alias("n_matches"),
            F.min("start").alias("first_position"),
        )
    )
