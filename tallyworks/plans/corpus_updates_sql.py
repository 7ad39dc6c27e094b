"""DuckDB reference queries for the jobs in `tallyworks.plans.corpus_updates`."""

from tallyworks.plans.scoring_sql import (
    CONTENT_TOKENS,
    TFIDF,
    build_word_count_query,
    build_tfidf_query,
)

PUTS = (
    "SELECT DISTINCT * FROM corpus_changes WHERE kind = 'put' AND content IS NOT NULL"
)

LATEST_CHANGES = """
    SELECT * FROM corpus_changes WHERE kind = 'delete' OR (kind = 'put' AND content IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1"""

CORPUS_UPSERT = f"""
    WITH applied AS (
        SELECT c.*, f.topic FROM ({LATEST_CHANGES}) c LEFT JOIN corpus_files f USING (file_name)
        WHERE f.modified_at IS NULL OR f.modified_at <= c.changed_at)
    SELECT file_name, changed_at AS modified_at, topic, content, change_id FROM applied WHERE kind = 'put'
    UNION ALL
    SELECT file_name, modified_at, topic, content, NULL FROM corpus_files ANTI JOIN applied USING (file_name)"""

TFIDF_INCREMENTAL = f"""
    WITH merged AS ({CORPUS_UPSERT})
    SELECT file_name, word, word_count, doc_freq, tfidf FROM ({build_tfidf_query("merged", "file_name", CONTENT_TOKENS)})"""

SCORE_NEW_DOCUMENTS = f"""
    WITH puts AS ({PUTS})
    SELECT change_id, word, word_count, coalesce(doc_freq, 0) AS doc_freq, word_count / doc_size * idf AS tfidf
    FROM ({build_word_count_query("puts", "change_id", CONTENT_TOKENS)})
    LEFT JOIN (SELECT DISTINCT word, doc_freq, idf FROM ({TFIDF})) USING (word)"""
