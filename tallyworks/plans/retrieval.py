"""Jobs that index, search and summarize a corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.corpus import index, search, similarity, sketches
from tallyworks.operators.corpus.vectors import build_vector_space, with_zero_vectors
from tallyworks.sources.corpus_folder import load_corpus
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_table, load_texts, write_table


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each word to the files that contain it."""
    return index.inverted_index(load_corpus(spark, data_dir))


def inverted_index_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Build a paginated inverted index, for posting lists too large for a single row."""
    return index.paged_index(load_corpus(spark, data_dir), page_size)


def top_keywords(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` words for each file by TF-IDF."""
    return index.top_keywords(load_corpus(spark, data_dir), count)


def top_documents_per_word(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the `count` highest-scoring files for each word as a truncated, ranked index."""
    return index.top_documents(load_corpus(spark, data_dir), count)


def topic_keywords(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top `count` words for each labeled topic by mean TF-IDF."""
    return index.topic_keywords(load_texts(spark, data_dir, "corpus_files"), count)


def ranked_search(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` files for each saved search by summed TF-IDF."""
    requests = load_table(spark, data_dir, "search_requests")
    return search.ranked_search(load_corpus(spark, data_dir), requests, count)


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that contain all the terms of each saved search."""
    return search.boolean_search(
        load_corpus(spark, data_dir), load_table(spark, data_dir, "search_requests")
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact phrase matches for each saved search."""
    return search.phrase_search(
        load_corpus(spark, data_dir), load_table(spark, data_dir, "search_requests")
    )


def tfidf_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each file as a sparse, L2-normalized TF-IDF vector and write the word IDs to ``<output>/vocabulary``."""
    corpus = load_corpus(spark, data_dir)
    vocabulary, vectors = build_vector_space(corpus)
    vocabulary_dir = f"{output or new_scratch_path(spark, 'vectors')}/vocabulary"
    write_table(vocabulary.select("word_id", "word", "idf"), vocabulary_dir)
    return with_zero_vectors(vectors, corpus)


def similar_document_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find all file pairs whose TF-IDF cosine similarity is at least `threshold`."""
    return similarity.similar_pairs(load_corpus(spark, data_dir), threshold)


def approx_related_documents(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    threshold: float = 0.5,
    exact: bool = False,
) -> DataFrame:
    """Find each file's nearest neighbors, trading some recall for speed unless `exact` is set."""
    return similarity.related_files(
        load_corpus(spark, data_dir), count, threshold, exact=exact
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly vocabulary growth."""
    return sketches.vocabulary_growth(load_texts(spark, data_dir, "corpus_files"))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent words (heavy hitters) without counting the full vocabulary."""
    return sketches.frequent_words(load_corpus(spark, data_dir), share)
