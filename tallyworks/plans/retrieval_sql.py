"""DuckDB reference queries for the jobs in `tallyworks.plans.retrieval`."""

from tallyworks.plans.scoring_sql import DOC_SIZES, TFIDF, whitespace_tokens_expr


def search_tokens_expr(text_col: str) -> str:
    """Return a SQL expression that splits `text_col` into a list of non-empty tokens."""
    return f"list_filter({whitespace_tokens_expr(text_col)}, lambda word: word <> '')"


REQUEST_TERMS = f"""
    SELECT *, count(*) OVER (PARTITION BY request_id) AS wanted
    FROM (SELECT DISTINCT request_id, unnest({search_tokens_expr("query_text")}) AS word FROM search_requests)"""

INVERTED_INDEX = f"""
    SELECT word, count(*) AS doc_freq, list(file_name ORDER BY file_name) AS file_names
    FROM ({DOC_SIZES}) GROUP BY word"""

INVERTED_INDEX_PAGES = f"""
    SELECT word, page_no, list(file_name ORDER BY file_name) AS file_names
    FROM (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY file_name) - 1) // 1000 AS page_no
          FROM ({DOC_SIZES}))
    GROUP BY word, page_no"""

TOP_KEYWORDS = f"""
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(tfidf, 12) DESC, word)::INT AS place,
           word, tfidf
    FROM ({TFIDF}) WHERE tfidf > 0 AND word <> '' QUALIFY place <= 10"""

TOP_DOCUMENTS_PER_WORD = f"""
    SELECT word, row_number() OVER (PARTITION BY word ORDER BY tf DESC, file_name)::INT AS place,
           file_name, tfidf, doc_freq
    FROM ({TFIDF}) QUALIFY place <= 10"""

TOPIC_KEYWORDS = f"""
    WITH labelled AS (
        SELECT file_name, topic, count(*) OVER (PARTITION BY topic) AS size
        FROM corpus_files WHERE topic IS NOT NULL),
    means AS (
        SELECT topic, word, sum(tfidf) / size AS mean_tfidf, count(*) AS n_files
        FROM ({TFIDF}) JOIN labelled USING (file_name) WHERE word <> '' GROUP BY topic, word, size)
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(mean_tfidf, 12) DESC, word)::INT AS place,
           word, mean_tfidf, n_files
    FROM means QUALIFY place <= 20"""

RANKED_SEARCH = f"""
    WITH matches AS (
        SELECT request_id, file_name, sum(tfidf) AS score, count(*) AS n_terms
        FROM ({TFIDF}) JOIN ({REQUEST_TERMS}) USING (word) GROUP BY request_id, file_name)
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, file_name)::INT AS place,
           file_name, score, n_terms
    FROM matches QUALIFY place <= 10"""

BOOLEAN_SEARCH = f"""
    SELECT request_id, file_name, sum(word_count)::BIGINT AS n_hits
    FROM ({DOC_SIZES}) JOIN ({REQUEST_TERMS}) USING (word)
    GROUP BY request_id, file_name, wanted HAVING count(*) = wanted"""

PHRASE_SEARCH = f"""
    WITH texts AS (
        SELECT file_name, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM (SELECT file_name, {search_tokens_expr("content")} AS words FROM corpus_files)),
    phrases AS (
        SELECT request_id, len(words) AS size, generate_subscripts(words, 1) AS step, unnest(words) AS word
        FROM (SELECT request_id, {search_tokens_expr("query_text")} AS words FROM search_requests)),
    matches AS (
        SELECT request_id, file_name, place - step + 1 AS start
        FROM texts JOIN phrases USING (word)
        GROUP BY request_id, file_name, start, size HAVING count(*) = size)
    SELECT request_id, file_name, count(*) AS n_matches, min(start) AS first_position
    FROM matches GROUP BY request_id, file_name"""

_NORMALIZED_WEIGHTS = f"""
    SELECT file_name, word_id, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY file_name)) AS norm,
           tfidf / norm AS weight
    FROM (SELECT *, dense_rank() OVER (ORDER BY word) - 1 AS word_id FROM ({TFIDF}))
    WHERE tfidf > 0"""

TFIDF_VECTORS = f"""
    SELECT file_name,
           coalesce(list(word_id ORDER BY word_id) FILTER (word_id IS NOT NULL), []) AS word_ids,
           coalesce(list(weight ORDER BY word_id) FILTER (word_id IS NOT NULL), []) AS weights,
           coalesce(max(norm), 0) AS norm
    FROM corpus_files LEFT JOIN ({_NORMALIZED_WEIGHTS}) USING (file_name) GROUP BY file_name"""

PAIRWISE_COSINES = f"""
    WITH weights AS ({_NORMALIZED_WEIGHTS})
    SELECT a.file_name AS file_a, b.file_name AS file_b, sum(a.weight * b.weight) AS cosine
    FROM weights a JOIN weights b ON a.word_id = b.word_id AND a.file_name < b.file_name
    GROUP BY file_a, file_b"""

SIMILAR_DOCUMENT_PAIRS = (
    f"SELECT * FROM ({PAIRWISE_COSINES}) WHERE round(cosine, 9) >= 0.8"
)
