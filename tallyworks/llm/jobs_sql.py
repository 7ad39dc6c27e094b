"""Independent reference implementations of some of the jobs, in plain DuckDB SQL."""

_WORDS_EXPR = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"
_TEXTS_CTE = """
texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents)
"""
_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
# Bitwise CRC-32 of the ID's decimal string; 3988292384 is the reflected CRC-32 polynomial.
_ID_CHECKSUM_EXPR = """
xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, next_bit: xor(crc >> 1, 3988292384 * (xor(crc, next_bit) & 1)),
    4294967295
))
"""

QUALITY_CASCADE = rf"""
WITH {_TEXTS_CTE},
words AS (SELECT row_no, unnest({_WORDS_EXPR}) AS word, generate_subscripts({_WORDS_EXPR}, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
    FROM words
),
starts AS (SELECT *, len(ahead) = 8 AND count(*) OVER (PARTITION BY row_no, ahead) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS inside FROM starts
),
by_words AS (
    SELECT row_no, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (inside) AS n_repeat_words,
        count(*) FILTER (NOT regexp_matches(word, '\pL')) AS n_letterless_words
    FROM texts LEFT JOIN covered USING (row_no)
    GROUP BY row_no
),
measured AS (
    SELECT *, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
        [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM texts JOIN by_words USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines <= len(lines) AND 2 * n_capitals <= word_chars
        AND 100 * n_letterless_words <= 30 * n_words AS kept
FROM measured
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
products AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 10
"""

COMMON_LINES = rf"""
WITH {_TEXTS_CTE},
lines AS (
    SELECT row_no, doc_id, unnest(split(text, chr(10))) AS line, generate_subscripts(split(text, chr(10)), 1) AS place
    FROM texts
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER_ARGS}) AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT row_no) >= 5
),
judged AS (
    SELECT keyed.*, common.key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS goes
    FROM keyed LEFT JOIN common ON keyed.key = common.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
"""

# The empty string serves as both the end-of-text and the start-of-text token.
BACKOFF_SCORES = f"""
WITH {_TEXTS_CTE},
listed AS (
    SELECT row_no, doc_id, coalesce({_ID_CHECKSUM_EXPR} % 5 <> 1, false) AS trains, list_append({_WORDS_EXPR}, '') AS words
    FROM (SELECT * REPLACE (translate(text, {_ASCII_LOWER_ARGS}) AS text) FROM texts)
),
tokens AS (SELECT row_no, doc_id, trains, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM listed),
ngrams AS (
    SELECT *, lag(token, 1, '') OVER along AS last_token,
        CASE WHEN place > 1 THEN lag(token, 2, '') OVER along END AS earlier_token
    FROM tokens
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
),
counted AS (
    SELECT *, count(*) FILTER (trains) OVER (PARTITION BY token) AS unigram,
        count(*) FILTER (trains) OVER (PARTITION BY last_token, token) AS bigram,
        count(*) FILTER (trains) OVER (PARTITION BY earlier_token, last_token, token) AS trigram,
        count(*) FILTER (trains) OVER (PARTITION BY last_token) AS short_history,
        count(*) FILTER (trains) OVER (PARTITION BY earlier_token, last_token) AS long_history,
        (SELECT count(*) FROM tokens WHERE trains) AS train_tokens,
        (SELECT count(DISTINCT token) FROM tokens WHERE trains) AS vocabulary
    FROM ngrams
),
chances AS (
    SELECT *, (unigram + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)) AS alone,
        (bigram + 1000 * alone) / (short_history + 1000) AS after_one,
        if(place = 1, after_one, (trigram + 1000 * after_one) / (long_history + 1000)) AS after_two
    FROM counted
)
SELECT doc_id, NOT trains AS held_out, count(*) AS n_tokens, count(*) FILTER (unigram > 0) AS n_known, train_tokens,
    sum(log10(alone)) AS base_score, sum(log10(after_two)) AS score, pow(10, -score / n_tokens) AS perplexity
FROM chances
GROUP BY row_no, doc_id, trains, train_tokens
"""
