"""DuckDB reference queries for the jobs in `tallyworks.plans.studies`."""

VALID_RUNS = """
    SELECT * FROM grid_runs
    WHERE blocking_type IN (0, 1) AND gather_type IN (0, 1) AND isfinite(seconds) AND seconds > 0"""

RANK_CONFIGS = f"""
    WITH configs AS (
        SELECT study_id, blocking_type, gather_type, count(*) AS n_runs, avg(seconds) AS mean_s,
               median(seconds) AS median_s, min(seconds) AS min_s, max(seconds) AS max_s
        FROM ({VALID_RUNS}) GROUP BY ALL)
    SELECT own.*,
           (1 + count(*) FILTER (own.mean_s - rival.mean_s > 1e-10))::INT AS rank_by_mean,
           (1 + count(*) FILTER (own.median_s - rival.median_s > 1e-10))::INT AS rank_by_median
    FROM configs own JOIN configs rival USING (study_id) GROUP BY ALL"""

CONFIG_EFFECTS = f"""
    WITH sides AS (
        SELECT study_id, factor, CASE WHEN level = 0 THEN seconds END AS s0, CASE WHEN level = 1 THEN seconds END AS s1
        FROM (SELECT *, unnest(['blocking_type', 'gather_type']) AS factor,
                     unnest([blocking_type, gather_type]) AS level
              FROM ({VALID_RUNS})))
    SELECT study_id, factor, count(s0) AS n0, count(s1) AS n1, avg(s0) AS mean0_s, avg(s1) AS mean1_s,
           CASE WHEN n0 >= 2 AND n1 >= 2 AND (min(s0) < max(s0) OR min(s1) < max(s1))
                THEN (mean1_s - mean0_s) / sqrt(var_samp(s0) / n0 + var_samp(s1) / n1) END AS t_value
    FROM sides GROUP BY study_id, factor"""
