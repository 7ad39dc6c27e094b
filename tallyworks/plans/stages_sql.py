"""DuckDB reference queries for the jobs in `tallyworks.plans.stages`."""

from tallyworks.plans.scoring_sql import DOC_SIZES, build_tfidf_query, space_tokens_expr

_IS_VALID_FILE_NAME = r"NOT regexp_matches(file_name, '[@\t\r\n]')"
_STAGED_TOKENS = (
    f"CASE WHEN {_IS_VALID_FILE_NAME} THEN {space_tokens_expr('content')} END"
)

TFIDF_STAGED = f"""
    SELECT file_name, word, word_count, doc_size, tfidf
    FROM ({build_tfidf_query("corpus_files", "file_name", _STAGED_TOKENS)})"""

WRITE_KEYED_TEXT = f"""
    SELECT word || '@' || file_name || chr(9) || word_count AS line FROM ({DOC_SIZES}) WHERE {_IS_VALID_FILE_NAME}"""

READ_KEYED_TEXT = r"""
    WITH halves AS (
        SELECT *, regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 1) AS key,
               regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 2) AS value
        FROM stage_lines),
    parts AS (
        SELECT *, regexp_extract(key, '(?s)^(.*)@([^@]*)$', 1) AS w,
               regexp_extract(key, '(?s)^(.*)@([^@]*)$', 2) AS d,
               try_cast(split_part(value, '/', 1) AS BIGINT) AS n,
               try_cast(split_part(value, '/', 2) AS BIGINT) AS size
        FROM halves),
    judged AS (
        SELECT *, CASE
            WHEN stage NOT IN ('WordCount', 'DocSize', 'TF', 'IDF') THEN 'bad_stage'
            WHEN coalesce(d, '') = '' THEN 'bad_key'
            WHEN stage = 'WordCount' AND regexp_full_match(value, '\d{1,9}') AND n > 0 THEN 'ok'
            WHEN stage = 'DocSize' AND regexp_full_match(value, '\d{1,9}/\d{1,9}') AND n > 0 AND size > 0 THEN 'ok'
            WHEN stage IN ('TF', 'IDF') AND regexp_full_match(value, '\d+\.\d+(E-?\d\d?)?') THEN 'ok'
            ELSE 'bad_value' END AS status
        FROM parts)
    SELECT job_id, stage, line_no, status,
           CASE WHEN status = 'ok' THEN w END AS word,
           CASE WHEN status = 'ok' THEN d END AS doc,
           CASE WHEN status = 'ok' AND stage IN ('WordCount', 'DocSize') THEN n END AS word_count,
           CASE WHEN status = 'ok' AND stage = 'DocSize' THEN size END AS doc_size,
           CASE WHEN status = 'ok' AND stage IN ('TF', 'IDF') THEN try_cast(value AS DOUBLE) END AS score
    FROM judged"""

STAGE_SIZE_AUDIT = f"""
    WITH kept AS (
        SELECT * FROM ({READ_KEYED_TEXT}) WHERE doc_size IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY job_id, doc, word))
    SELECT job_id, doc, max(doc_size) AS stated_size, sum(word_count)::BIGINT AS counted_size,
           stated_size - counted_size AS n_lost, count(DISTINCT doc_size) > 1 AS sizes_disagree
    FROM kept GROUP BY job_id, doc HAVING n_lost <> 0 OR sizes_disagree"""

COMBINE_SCORES = f"""
    SELECT job_id, doc, word, product(score) AS score,
           count(*) FILTER (stage = 'TF') AS n_tf, count(*) FILTER (stage = 'IDF') AS n_idf
    FROM ({READ_KEYED_TEXT}) WHERE score IS NOT NULL
    GROUP BY job_id, doc, word"""

TFIDF_RESUME = f"""
    WITH furthest AS (
        SELECT * FROM ({READ_KEYED_TEXT}) WHERE word_count IS NOT NULL
        QUALIFY stage = 'DocSize' OR count(doc_size) OVER (PARTITION BY job_id) = 0),
    kept AS (
        SELECT * FROM furthest QUALIFY line_no = max(line_no) OVER (PARTITION BY job_id, doc, word)),
    counted AS (
        SELECT job_id, doc, word, word_count,
               coalesce(doc_size, sum(word_count) OVER (PARTITION BY job_id, doc))::BIGINT AS doc_size,
               count(*) OVER (PARTITION BY job_id, word) AS doc_freq
        FROM kept)
    SELECT counted.*, CASE WHEN n >= 1 THEN word_count / doc_size * ln(n / doc_freq) END AS tfidf
    FROM counted JOIN (SELECT job_id, max(num_docs) AS n FROM stage_lines GROUP BY job_id) USING (job_id)"""

_PART_LINES = r"""
    SELECT job_id, stage, row_number() OVER (PARTITION BY job_id, stage ORDER BY line_no, place) AS line_no,
           piece AS line
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
          FROM (SELECT *, regexp_split_to_array(coalesce(line, '') || chr(10), '\r\n|\r|\n')[:-2] AS pieces
                FROM stage_lines))"""

STAGE_FOLDER_LOAD = f"""
    WITH judged AS (
        SELECT *, status = 'ok' AND line_no = max(line_no) OVER (PARTITION BY job_id, stage, doc, word) AS is_entry
        FROM ({READ_KEYED_TEXT.replace("FROM stage_lines", f"FROM ({_PART_LINES})")}) WHERE status <> 'bad_stage')
    SELECT job_id, stage, count(*) FILTER (is_entry) AS n_entries,
           count(*) FILTER (status = 'ok' AND NOT is_entry) AS n_superseded,
           count(*) FILTER (status <> 'ok') AS n_rejected,
           count(DISTINCT doc) AS n_docs, count(DISTINCT word) AS n_words,
           coalesce(sum(coalesce(score, word_count)) FILTER (is_entry), 0) AS value_sum
    FROM judged GROUP BY job_id, stage"""

REPORT_COMPARISON = f"""
    WITH keys AS (
        SELECT job_id, doc, word, stage, arg_max(score, line_no) AS score, count(*) AS n_lines
        FROM ({READ_KEYED_TEXT}) WHERE score IS NOT NULL GROUP BY ALL),
    fresh AS (
        SELECT job_id, doc, word, ln(n / count(*) OVER (PARTITION BY job_id, word)) AS actual
        FROM keys JOIN (SELECT job_id, greatest(max(num_docs), 1) AS n FROM stage_lines GROUP BY job_id) USING (job_id)
        WHERE stage = 'TF')
    SELECT job_id, doc, word,
           CASE WHEN actual IS NULL THEN 'missing' WHEN score IS NULL THEN 'extra'
                WHEN abs(actual - score) > 1e-9 * greatest(abs(actual), abs(score)) THEN 'changed'
                WHEN n_lines > 1 THEN 'repeated' END AS finding,
           score AS expected, actual
    FROM fresh FULL JOIN (SELECT * FROM keys WHERE stage = 'IDF') USING (job_id, doc, word)
    WHERE finding IS NOT NULL"""
