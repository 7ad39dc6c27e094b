"""DuckDB reference queries for the final results of the jobs in `tallyworks.plans.monitors`, after all rows arrive."""

from tallyworks.plans.corpus_updates_sql import LATEST_CHANGES, PUTS
from tallyworks.plans.retrieval_sql import REQUEST_TERMS
from tallyworks.plans.runs_sql import LOG_LINES, RUN_ENERGY
from tallyworks.plans.scoring_sql import CONTENT_TOKENS, TFIDF, build_word_count_query
from tallyworks.plans.series_sql import SERIES_DERIVATIVE

STREAM_DOCUMENT_FREQUENCY = f"""
    SELECT word, doc_freq, sum(word_count)::BIGINT AS total_count, min(modified_at) AS first_seen, idf
    FROM ({TFIDF}) JOIN corpus_files USING (file_name) GROUP BY word, doc_freq, idf"""

STREAM_TERM_COUNTS = f"""
    WITH puts AS (SELECT * FROM ({LATEST_CHANGES}) WHERE kind = 'put')
    SELECT file_name, word, change_id, word_count, doc_size
    FROM ({build_word_count_query("puts", "change_id", CONTENT_TOKENS)}) JOIN puts USING (change_id)"""

STREAM_SEARCH_ALERTS = f"""
    WITH puts AS ({PUTS})
    SELECT request_id, change_id, file_name, changed_at
    FROM ({build_word_count_query("puts", "change_id", CONTENT_TOKENS)})
    JOIN ({REQUEST_TERMS}) USING (word) JOIN puts USING (change_id)
    GROUP BY request_id, change_id, file_name, changed_at, wanted HAVING count(*) = wanted"""

STREAM_SERIES_DERIVATIVE = (
    f"SELECT series_id, i, x, dydx FROM ({SERIES_DERIVATIVE}) WHERE dydx IS NOT NULL"
)

STREAM_HOURLY_LATENCY = """
    SELECT date_trunc('hour', sent_at) AS hour_start, size_bytes, count(timed) AS n_timed,
           count(*) - count(timed) AS n_failed, avg(timed) AS mean_s, stddev_pop(timed) AS stddev_s,
           max(timed) AS max_s
    FROM (SELECT DISTINCT *, CASE WHEN isfinite(seconds) AND seconds > 0 THEN seconds END AS timed
          FROM rtt_samples WHERE trial BETWEEN 1 AND 9)
    GROUP BY hour_start, size_bytes"""

STREAM_RUN_PROGRESS = f"""
    SELECT sweep_id, run_name,
           coalesce(arg_max(CASE WHEN elapsed_s IS NOT NULL THEN 'finished' WHEN dt IS NOT NULL THEN 'running' END,
                            line_no), 'starting') AS status,
           count(dt) AS n_steps, arg_max(sim_time, line_no) AS sim_time,
           arg_max(sim_time, line_no) / nullif(arg_max(stop_time, line_no), 0) AS progress,
           max(collected_at) AS last_seen
    FROM ({LOG_LINES}) GROUP BY sweep_id, run_name"""

STREAM_RUN_ENERGY = f"SELECT sweep_id, run_name, elapsed_s, n_active, active_watts, energy_j FROM ({RUN_ENERGY})"
