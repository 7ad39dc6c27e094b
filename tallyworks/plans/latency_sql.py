"""DuckDB reference queries for the jobs in `tallyworks.plans.latency`."""

VALID_RTT_SAMPLES = "SELECT DISTINCT * FROM rtt_samples WHERE trial BETWEEN 1 AND 9 AND isfinite(seconds) AND seconds > 0"

_SMALL_MESSAGE_SAMPLES = f"""
    SELECT *, least(host_a, host_b) AS host_low, greatest(host_a, host_b) AS host_high
    FROM ({VALID_RTT_SAMPLES}) WHERE size_bytes <= 1024 AND host_a IS NOT NULL AND host_b IS NOT NULL"""

_GROUP_MEANS = f"SELECT probe_id, pair_no, size_bytes, avg(seconds) AS mean_s FROM ({VALID_RTT_SAMPLES}) GROUP BY ALL"

TRIAL_STATS = """
    SELECT probe_id, pair_no, size_bytes, count(used) AS n_trials, avg(used) AS mean_s, stddev_pop(used) AS stddev_s
    FROM (SELECT DISTINCT *, CASE WHEN trial BETWEEN 1 AND 9 AND isfinite(seconds) THEN seconds END AS used
          FROM rtt_samples)
    GROUP BY ALL"""

TRIAL_REPORT = f"""
    SELECT probe_id, size_bytes, list(pair_no ORDER BY pair_no) AS pair_nos,
           list(mean_s ORDER BY pair_no) AS mean_s, list(stddev_s ORDER BY pair_no) AS stddev_s
    FROM ({TRIAL_STATS}) WHERE n_trials > 0 GROUP BY probe_id, size_bytes"""

WARMUP_OVERHEAD = f"""
    SELECT size_bytes, count(*) AS n_groups, avg(seconds - mean_s) AS mean_extra_s,
           median(seconds / mean_s) AS median_ratio
    FROM (SELECT DISTINCT * FROM rtt_samples WHERE trial = 0 AND isfinite(seconds) AND seconds > 0)
    JOIN ({_GROUP_MEANS}) USING (probe_id, pair_no, size_bytes) GROUP BY size_bytes"""

LATENCY_ODD_SIZES = f"""
    SELECT *, lead(size_bytes) OVER curve AS next_size, lead(mean_s) OVER curve AS next_mean_s,
           mean_s / next_mean_s AS ratio
    FROM ({_GROUP_MEANS}) WINDOW curve AS (PARTITION BY probe_id, pair_no ORDER BY size_bytes)
    QUALIFY round(ratio, 9) > 1.5"""

LATENCY_SPIKES = f"""
    SELECT probe_id, pair_no, size_bytes, trial, seconds,
           median(seconds) OVER (PARTITION BY probe_id, pair_no, size_bytes) AS median_s, seconds / median_s AS ratio
    FROM ({VALID_RTT_SAMPLES}) QUALIFY round(ratio, 9) > 3"""

LATENCY_BANDWIDTH_FIT = f"""
    SELECT probe_id, pair_no, count(*) AS n_trips, regr_intercept(seconds, size_bytes) AS latency_s,
           CASE WHEN min(seconds) < max(seconds) THEN regr_slope(seconds, size_bytes) ELSE 0 END AS seconds_per_byte,
           CASE WHEN seconds_per_byte > 0 THEN 2 / seconds_per_byte END AS bytes_per_second,
           CASE WHEN min(seconds) < max(seconds) THEN regr_r2(seconds, size_bytes) END AS r2
    FROM ({VALID_RTT_SAMPLES}) GROUP BY probe_id, pair_no HAVING count(DISTINCT size_bytes) > 1"""

SWITCH_LATENCY = f"""
    SELECT least(a.switch_name, b.switch_name) AS switch_a, greatest(a.switch_name, b.switch_name) AS switch_b,
           size_bytes, a.switch_name = b.switch_name AS same_switch,
           count(*) AS n_trips, avg(seconds) AS mean_s, median(seconds) AS median_s
    FROM ({VALID_RTT_SAMPLES}) JOIN cluster_hosts a ON a.host_name = host_a JOIN cluster_hosts b ON b.host_name = host_b
    WHERE a.switch_name IS NOT NULL AND b.switch_name IS NOT NULL GROUP BY ALL"""

SLOW_HOSTS = f"""
    WITH trips AS (
        SELECT *, seconds / median(seconds) OVER (PARTITION BY size_bytes) AS slowdown FROM ({VALID_RTT_SAMPLES})),
    ends AS (
        SELECT host_a AS host_name, host_b AS peer, slowdown FROM trips
        UNION ALL
        SELECT host_b, host_a, slowdown FROM trips WHERE host_a IS DISTINCT FROM host_b)
    SELECT host_name, count(*) AS n_trips, count(DISTINCT peer) FILTER (peer <> host_name) AS n_peers,
           avg(slowdown) AS mean_slowdown, rank() OVER (ORDER BY round(avg(slowdown), 6) DESC)::INT AS place
    FROM ends WHERE host_name IS NOT NULL GROUP BY host_name"""

LATENCY_DRIFT = f"""
    SELECT *, count(*) OVER earlier AS n_earlier, avg(mean_s) OVER earlier AS baseline_s, mean_s / baseline_s AS ratio
    FROM (SELECT host_low, host_high, probe_id, min(sent_at) AS started_at, avg(seconds) AS mean_s
          FROM ({_SMALL_MESSAGE_SAMPLES}) GROUP BY ALL)
    WINDOW earlier AS (
        PARTITION BY host_low, host_high ORDER BY started_at, probe_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

SWITCH_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT host_low, host_high, avg((seconds < 6e-5)::INT) > 0.5 AS near FROM ({_SMALL_MESSAGE_SAMPLES}) GROUP BY ALL),
    edges AS (SELECT host_low AS a, host_high AS b, near FROM links UNION SELECT host_high, host_low, near FROM links),
    reached(host_name, other) AS (
        SELECT a, a FROM edges
        UNION
        SELECT host_name, b FROM reached JOIN edges ON other = a WHERE near)
    SELECT host_name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY host_name"""
