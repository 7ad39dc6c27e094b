"""DuckDB reference queries for the jobs in `tallyworks.plans.runs`."""

_INT_PATTERN = r"(\d{1,18})"
_FLOAT_PATTERN = r"(\d+\.\d+(?:e[+-]\d\d)?)"
_SIZE_PATTERN = rf"Running problem size {_INT_PATTERN}\^3 per domain until completion"
_PROGRESS_PATTERN = (
    f"time = {_FLOAT_PATTERN}, dt={_FLOAT_PATTERN}, stop_time = {_FLOAT_PATTERN}"
)
_ELAPSED_PATTERN = rf"Elapsed Time = {_FLOAT_PATTERN} seconds\."
_COUNTER_PATTERN = f"{_INT_PATTERN} {_INT_PATTERN} {_INT_PATTERN}"
_READING_PATTERN = r"(\d+(?:\.\d+)?)"
_RUN_WINDOW = "run AS (PARTITION BY sweep_id, run_name ORDER BY line_no)"
_MHZ = r"""
    round(try_cast(regexp_extract(run_name, '(?i)^(\d+(\.\d+)?)[gm]hz$', 1) AS DECIMAL(28, 10))
          * CASE WHEN run_name ILIKE '%ghz' THEN 1000 ELSE 1 END)::BIGINT"""


def _extract_field(pattern: str, group_index: int, sql_type: str) -> str:
    return rf"try_cast(regexp_extract(line, '^{pattern}\r?$', {group_index}) AS {sql_type})"


LOG_LINES = f"""
    SELECT DISTINCT *,
           {_extract_field(_SIZE_PATTERN, 1, "BIGINT")} AS problem_size,
           {_extract_field(f"Num processors: {_INT_PATTERN}", 1, "BIGINT")} AS ranks,
           {_extract_field(f"Num threads: {_INT_PATTERN}", 1, "BIGINT")} AS threads,
           {_extract_field(f"Total number of elements: {_INT_PATTERN}", 1, "BIGINT")} AS elements,
           {_extract_field(_ELAPSED_PATTERN, 1, "DOUBLE")} AS elapsed_s,
           {_extract_field(_PROGRESS_PATTERN, 1, "DOUBLE")} AS sim_time,
           {_extract_field(_PROGRESS_PATTERN, 2, "DOUBLE")} AS dt,
           {_extract_field(_PROGRESS_PATTERN, 3, "DOUBLE")} AS stop_time,
           {_extract_field(_COUNTER_PATTERN, 1, "BIGINT")} AS rank,
           {_extract_field(_COUNTER_PATTERN, 2, "BIGINT")} AS resource,
           {_extract_field(_COUNTER_PATTERN, 3, "BIGINT")} AS no_issue
    FROM run_log_lines"""

_POWER_LINES = f"SELECT DISTINCT *, {_extract_field(_READING_PATTERN, 1, 'DOUBLE')} AS watts FROM power_lines"

_COUNTERS = f"""
    SELECT * FROM ({LOG_LINES}) WHERE rank IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY sweep_id, run_name, rank)"""

_STALLS = f"""
    SELECT sweep_id, run_name, rank, unnest(['resource', 'no_issue']) AS counter, unnest([resource, no_issue]) AS stalls
    FROM ({_COUNTERS})"""

PARSE_RUN_LOGS = f"""
    SELECT sweep_id, run_name, arg_max(problem_size, line_no) AS problem_size, arg_max(ranks, line_no) AS ranks,
           arg_max(threads, line_no) AS threads, arg_max(elements, line_no) AS elements,
           arg_max(elapsed_s, line_no) AS elapsed_s, count(sim_time) AS n_steps,
           count(DISTINCT rank) AS n_counter_ranks,
           count(*) FILTER (coalesce(problem_size, ranks, threads, elements, elapsed_s, dt, rank) IS NULL) AS n_noise
    FROM ({LOG_LINES}) GROUP BY sweep_id, run_name"""

ACTIVE_POWER = f"""
    SELECT sweep_id, run_name, count(watts) AS n_readings, count(*) - count(watts) AS n_bad,
           avg(watts) AS mean_watts, max(watts) AS peak_watts,
           count(*) FILTER (watts >= 640) AS n_active, avg(watts) FILTER (watts >= 640) AS active_watts
    FROM ({_POWER_LINES}) GROUP BY sweep_id, run_name"""

SCALING_SUMMARY = f"""
    WITH stalls AS (
        SELECT sweep_id, run_name, count(*) AS n, avg(resource) AS mean_resource_stalls,
               avg(no_issue) AS mean_no_issue_stalls
        FROM ({_COUNTERS}) GROUP BY sweep_id, run_name)
    SELECT sweep_id, run_name, {_MHZ} AS mhz, elapsed_s, coalesce(n, 0) AS n_ranks,
           mean_resource_stalls, mean_no_issue_stalls, active_watts
    FROM ({PARSE_RUN_LOGS}) LEFT JOIN stalls USING (sweep_id, run_name)
    FULL JOIN ({ACTIVE_POWER}) USING (sweep_id, run_name)"""

RUN_STEPS = f"""
    SELECT sweep_id, run_name, row_number() OVER run AS step_no, line_no, sim_time, dt, stop_time,
           sim_time / nullif(stop_time, 0) AS progress, dt / nullif(lag(dt) OVER run, 0) AS dt_growth
    FROM ({LOG_LINES}) WHERE dt IS NOT NULL WINDOW {_RUN_WINDOW}"""

RUN_LOG_AUDIT = f"""
    WITH details AS (
        SELECT sweep_id, run_name, arg_max(sim_time >= stop_time, line_no) AS finished,
               count(problem_size) AS launches, max(rank) AS top_rank
        FROM ({LOG_LINES}) GROUP BY sweep_id, run_name),
    checked AS (
        SELECT sweep_id, run_name, unnest([
            CASE WHEN problem_size + ranks + threads + elements IS NULL THEN 'no_header' END,
            CASE WHEN ranks NOT IN (SELECT side * side * side FROM range(1, 1000001) sides(side))
                 THEN 'ranks_not_cube' END,
            CASE WHEN elements <> ranks::HUGEINT * capped * capped * capped THEN 'wrong_elements' END,
            CASE WHEN finished IS NOT TRUE THEN 'unfinished' END,
            CASE WHEN elapsed_s IS NULL THEN 'no_elapsed' END,
            CASE WHEN n_counter_ranks <> ranks OR top_rank >= ranks THEN 'wrong_counters' END,
            CASE WHEN launches > 1 THEN 'relaunched' END]) AS finding
        FROM (SELECT *, CASE WHEN problem_size > 1000000 THEN 1000001 ELSE problem_size END AS capped
              FROM ({PARSE_RUN_LOGS}))
        JOIN details USING (sweep_id, run_name))
    SELECT * FROM checked WHERE finding IS NOT NULL"""

LOST_RUN_LINES = """
    WITH numbers AS (
        SELECT 'log' AS feed, sweep_id, run_name, line_no FROM run_log_lines
        UNION SELECT 'power', sweep_id, run_name, line_no FROM power_lines)
    SELECT feed, sweep_id, run_name,
           lag(line_no, 1, 0) OVER (PARTITION BY feed, sweep_id, run_name ORDER BY line_no) + 1 AS first_line,
           line_no - 1 AS last_line, line_no - first_line AS n_lost
    FROM numbers QUALIFY n_lost > 0"""

STALL_IMBALANCE = f"""
    SELECT sweep_id, run_name, counter, count(*) AS n_ranks, avg(stalls) AS mean_stalls, min(stalls) AS min_stalls,
           max(stalls) AS max_stalls, first(rank ORDER BY stalls DESC, rank) AS worst_rank,
           max_stalls / nullif(mean_stalls, 0) AS imbalance
    FROM ({_STALLS}) GROUP BY sweep_id, run_name, counter"""

STEP_TRACE_AGREEMENT = f"""
    WITH voted AS (
        SELECT *, count(*) OVER (PARTITION BY sweep_id, step_no, sim_time, dt) AS votes FROM ({RUN_STEPS})),
    judged AS (
        SELECT *, rank() OVER (PARTITION BY sweep_id, step_no ORDER BY votes DESC, sim_time, dt) > 1 AS differs
        FROM voted)
    SELECT sweep_id, run_name, count(*) AS n_steps, count(*) FILTER (differs) AS n_different,
           min(step_no) FILTER (differs) AS first_different_step
    FROM judged GROUP BY sweep_id, run_name"""

STALL_FREQUENCY_TREND = f"""
    WITH runs AS (
        SELECT sweep_id, counter, {_MHZ} AS mhz, avg(stalls) AS stalls
        FROM ({_STALLS}) GROUP BY sweep_id, run_name, counter)
    SELECT sweep_id, counter, count(*) AS n_runs,
           CASE WHEN min(mhz) < max(mhz) THEN regr_slope(stalls, mhz) END AS slope,
           CASE WHEN min(mhz) < max(mhz) AND min(stalls) < max(stalls) THEN corr(stalls, mhz) END AS correlation
    FROM runs WHERE mhz IS NOT NULL GROUP BY sweep_id, counter"""

POWER_PHASES = f"""
    WITH islands AS (
        SELECT *, watts >= 640 AS active,
               row_number() OVER run
               - row_number() OVER (PARTITION BY sweep_id, run_name, active ORDER BY line_no) AS island
        FROM ({_POWER_LINES}) WHERE watts IS NOT NULL WINDOW {_RUN_WINDOW})
    SELECT sweep_id, run_name, row_number() OVER (PARTITION BY sweep_id, run_name ORDER BY min(line_no)) AS phase_no,
           active, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n_readings,
           avg(watts) AS mean_watts
    FROM islands GROUP BY sweep_id, run_name, active, island"""

POWER_THRESHOLD_FIT = f"""
    WITH RECURSIVE readings AS MATERIALIZED (
        SELECT sweep_id, run_name, watts FROM ({_POWER_LINES}) WHERE watts IS NOT NULL),
    moves(sweep_id, run_name, threshold, n_idle, n_active, idle_watts, active_watts, settled) AS (
        SELECT sweep_id, run_name, avg(watts), -1::BIGINT, -1::BIGINT, NULL::DOUBLE, NULL::DOUBLE, false
        FROM readings GROUP BY sweep_id, run_name
        UNION ALL
        SELECT sweep_id, run_name,
               coalesce((avg(watts) FILTER (idle) + avg(watts) FILTER (NOT idle)) / 2, threshold),
               count(*) FILTER (idle), count(*) FILTER (NOT idle),
               avg(watts) FILTER (idle), avg(watts) FILTER (NOT idle), count(*) FILTER (idle) = n_idle
        FROM (SELECT *, round(watts, 6) < round(threshold, 6) AS idle
              FROM moves JOIN readings USING (sweep_id, run_name) WHERE NOT settled)
        GROUP BY sweep_id, run_name, threshold, n_idle)
    SELECT * EXCLUDE (settled) FROM moves WHERE settled"""

RUN_ENERGY = f"""
    SELECT *, {_MHZ} AS mhz, elapsed_s * active_watts AS energy_j
    FROM ({PARSE_RUN_LOGS}) JOIN ({ACTIVE_POWER}) USING (sweep_id, run_name) WHERE energy_j IS NOT NULL"""

FREQUENCY_TRADEOFF = f"""
    SELECT sweep_id, run_name, mhz, elapsed_s, active_watts, energy_j,
           elapsed_s / first_value(elapsed_s) OVER by_clock AS slowdown,
           energy_j / first_value(energy_j) OVER by_clock AS energy_ratio,
           row_number() OVER (PARTITION BY sweep_id ORDER BY energy_j, run_name) = 1 AS best
    FROM ({RUN_ENERGY}) WHERE mhz IS NOT NULL AND elapsed_s > 0
    WINDOW by_clock AS (PARTITION BY sweep_id ORDER BY mhz DESC, run_name)"""

ENERGY_TIME_FRONTIER = f"""
    WITH runs AS (SELECT *, round(energy_j, 3) AS joules FROM ({RUN_ENERGY}) WHERE elements IS NOT NULL)
    SELECT sweep_id, run_name, elements, elapsed_s, energy_j FROM runs own
    WHERE NOT EXISTS (
        SELECT 1 FROM runs rival
        WHERE rival.elements = own.elements AND rival.elapsed_s <= own.elapsed_s AND rival.joules <= own.joules
          AND (rival.elapsed_s < own.elapsed_s OR rival.joules < own.joules))"""

PARALLEL_EFFICIENCY = f"""
    WITH steps AS (
        SELECT sweep_id, run_name, count(sim_time) AS steps
        FROM (SELECT * FROM ({LOG_LINES})
              QUALIFY line_no > max(line_no) FILTER (problem_size IS NOT NULL) OVER (PARTITION BY sweep_id, run_name))
        GROUP BY ALL),
    settings AS (
        SELECT problem_size, mhz, ranks, threads, count(*) AS n_runs, median(elapsed_s / steps) AS step_s
        FROM (SELECT *, {_MHZ} AS mhz FROM ({PARSE_RUN_LOGS}) JOIN steps USING (sweep_id, run_name))
        WHERE problem_size > 0 AND mhz > 0 AND ranks > 0 AND threads > 0 AND elapsed_s > 0 AND steps > 0
        GROUP BY ALL)
    SELECT *, first(step_s) OVER by_threads / step_s AS speedup,
           speedup * first(threads) OVER by_threads / threads AS thread_efficiency,
           first(step_s) OVER (PARTITION BY problem_size, mhz, threads ORDER BY ranks) / step_s AS weak_efficiency
    FROM settings WINDOW by_threads AS (PARTITION BY problem_size, mhz, ranks ORDER BY threads)"""
