"""DuckDB reference queries for the jobs in `tallyworks.plans.scoring`."""


def whitespace_tokens_expr(text_expr: str) -> str:
    """Build a SQL expression that splits text into a list of tokens on runs of whitespace."""
    return rf"""
        CASE WHEN regexp_full_match({text_expr}, '[ \t-\r]+') THEN [] ELSE list_transform(
            string_split_regex(regexp_replace({text_expr}, '[ \t-\r]+$', ''), '[ \t-\r]+'),
            lambda piece: regexp_replace(piece, '^[\x00- ]+|[\x00- ]+$', '', 'g')) END"""


def space_tokens_expr(text_expr: str) -> str:
    """Build a SQL expression that tokenizes text by splitting each line on single spaces."""
    return rf"""
        CASE WHEN {text_expr} = '' THEN [] ELSE flatten(list_transform(
            string_split_regex(regexp_replace({text_expr}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'),
            lambda line: CASE WHEN regexp_full_match(line, ' +') THEN []
                              ELSE string_split(rtrim(line, ' '), ' ') END)) END"""


def build_word_count_query(table: str, doc_col: str, tokens_expr: str) -> str:
    """Build a query for the word counts and size of each document in a table."""
    return f"""
        SELECT {doc_col}, word, count(*) AS word_count,
               (sum(count(*)) OVER (PARTITION BY {doc_col}))::BIGINT AS doc_size
        FROM (SELECT {doc_col}, unnest({tokens_expr}) AS word FROM {table})
        GROUP BY {doc_col}, word"""


def build_tfidf_query(table: str, doc_col: str, tokens_expr: str) -> str:
    """Build a query for the TF-IDF of each (document, word) pair in a table."""
    return f"""
        SELECT * EXCLUDE (n), word_count / doc_size AS tf, ln(n / doc_freq) AS idf, tf * idf AS tfidf
        FROM (SELECT *, count(*) OVER (PARTITION BY word) AS doc_freq, (SELECT count(*) FROM {table}) AS n
              FROM ({build_word_count_query(table, doc_col, tokens_expr)}))"""


def _build_tokenize_query(tokens_expr: str) -> str:
    return f"""
        SELECT file_name, generate_subscripts(words, 1) AS position, unnest(words) AS word,
               len(words) AS doc_size
        FROM (SELECT file_name, {tokens_expr} AS words FROM corpus_files)"""


CONTENT_TOKENS = whitespace_tokens_expr("content")

READ_CORPUS = "SELECT file_name, content FROM corpus_files"

READ_CORPUS_LINES = r"""
    WITH files AS (
        SELECT file_name, regexp_extract_all(content, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
        FROM corpus_files),
    ended AS (SELECT file_name, generate_subscripts(lines, 1) AS place, unnest(lines) AS raw FROM files)
    SELECT file_name,
           (sum(strlen(raw)) OVER (PARTITION BY file_name ORDER BY place) - strlen(raw))::BIGINT AS byte_offset,
           rtrim(raw, chr(13) || chr(10)) AS line
    FROM ended"""

TOKENIZE_WHITESPACE = _build_tokenize_query(CONTENT_TOKENS)

TOKENIZE_SPACE = _build_tokenize_query(space_tokens_expr("content"))

DOC_SIZES = build_word_count_query("corpus_files", "file_name", CONTENT_TOKENS)

TERM_COUNTS = f"SELECT file_name, word, word_count FROM ({DOC_SIZES})"

TERM_FREQUENCY = (
    f"SELECT file_name, word, word_count / doc_size AS tf FROM ({DOC_SIZES})"
)

TFIDF = build_tfidf_query("corpus_files", "file_name", CONTENT_TOKENS)

INVERSE_DOCUMENT_FREQUENCY = f"SELECT file_name, word, doc_freq, idf FROM ({TFIDF})"

TFIDF_REPORT = f"""
    SELECT row_number() OVER (ORDER BY report_key) AS line_no, *
    FROM (SELECT doc_id || '@' || word AS report_key, tfidf
          FROM ({build_tfidf_query("documents", "doc_id", whitespace_tokens_expr("text"))}))"""

DOCUMENT_FREQUENCY = f"""
    SELECT word, count(*) AS doc_freq, sum(word_count)::BIGINT AS total_count,
           ln((SELECT count(*) FROM documents) / count(*)) AS idf
    FROM ({build_word_count_query("documents", "doc_id", whitespace_tokens_expr("text"))})
    GROUP BY word"""

CORPUS_SIZE = f"""
    SELECT (SELECT count(*) FROM corpus_files) AS num_docs,
           (SELECT count(*) FROM corpus_files) - count(DISTINCT file_name) AS n_wordless,
           (SELECT coalesce(sum(strlen(content)), 0)::BIGINT FROM corpus_files) AS n_bytes,
           coalesce(sum(word_count), 0)::BIGINT AS n_words,
           count(DISTINCT word) AS n_distinct_words,
           count(*) AS n_pairs,
           coalesce(max(doc_size), 0) AS max_doc_size
    FROM ({DOC_SIZES})"""

TFIDF_VARIANT_DIFF = f"""
    WITH compared AS (
        SELECT file_name, a.tfidf AS a, b.tfidf AS b,
               abs(a.tfidf - b.tfidf) <= 1e-12 * greatest(a.tfidf, b.tfidf) AS same
        FROM ({TFIDF}) a
        FULL JOIN ({build_tfidf_query("corpus_files", "file_name", space_tokens_expr("content"))}) b USING (file_name, word))
    SELECT file_name,
           count(*) FILTER (same) AS n_same,
           count(*) FILTER (NOT same) AS n_changed,
           count(a) FILTER (b IS NULL) AS n_only_a,
           count(b) FILTER (a IS NULL) AS n_only_b,
           n_changed + n_only_a + n_only_b = 0 AS identical
    FROM corpus_files LEFT JOIN compared USING (file_name)
    GROUP BY file_name"""
