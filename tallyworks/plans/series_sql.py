"""DuckDB reference queries for the jobs in `tallyworks.plans.series`."""

_POINTS = """
    SELECT series_id, i, x, y FROM series_points WHERE isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY series_id, i ORDER BY received_at DESC, y DESC, x DESC) = 1"""

_SERIES_WINDOW = "series AS (PARTITION BY series_id ORDER BY i)"

SERIES_DERIVATIVE = f"""
    WITH points AS ({_POINTS})
    SELECT p.*, (b.y - a.y) / nullif(b.x - a.x, 0) AS dydx
    FROM points p
    LEFT JOIN points a ON a.series_id = p.series_id AND a.i = p.i - 1
    LEFT JOIN points b ON b.series_id = p.series_id AND b.i = p.i + 1"""

SERIES_UPSERT = f"""
    WITH received AS (
        SELECT series_id, count(*) AS n_rows, count(*) FILTER (isfinite(x) AND isfinite(y)) AS n_usable
        FROM series_points GROUP BY series_id),
    gaps AS (SELECT *, i - lag(i) OVER series - 1 AS gap FROM ({_POINTS}) WINDOW {_SERIES_WINDOW})
    SELECT series_id, count(i) AS n_points, n_rows - n_usable AS n_rejected, n_usable - count(i) AS n_superseded,
           min(i) AS first_i, max(i) AS last_i, min(y) AS min_y, max(y) AS max_y,
           coalesce(max(i) - min(i) + 1 - count(i), 0) AS n_missing, coalesce(max(gap), 0) AS longest_gap
    FROM received LEFT JOIN gaps USING (series_id) GROUP BY series_id, n_rows, n_usable"""

SERIES_GAP_FILL = f"""
    WITH points AS ({_POINTS}),
    gaps AS (
        SELECT *, lead(i) OVER series AS i2, lead(x) OVER series AS x2, lead(y) OVER series AS y2
        FROM points WINDOW {_SERIES_WINDOW} QUALIFY i2 - i - 1 BETWEEN 1 AND 100)
    SELECT *, false AS filled FROM points
    UNION ALL
    SELECT series_id, k, x + (x2 - x) * (k - i) / (i2 - i), y + (y2 - y) * (k - i) / (i2 - i), true
    FROM (SELECT *, unnest(range(i + 1, i2)) AS k FROM gaps)"""

SERIES_INTEGRAL = f"""
    WITH areas AS (
        SELECT *, (x - lag(x) OVER series) * (y + lag(y) OVER series) / 2 AS area
        FROM ({_POINTS}) WINDOW {_SERIES_WINDOW})
    SELECT series_id, i, x, coalesce(sum(area) OVER (PARTITION BY series_id ORDER BY i), 0) AS integral
    FROM areas"""

SERIES_TURNING_POINTS = f"""
    WITH islands AS (
        SELECT *, row_number() OVER series - row_number() OVER (PARTITION BY series_id, y ORDER BY i) AS island
        FROM ({_POINTS}) WINDOW {_SERIES_WINDOW}),
    levels AS (
        SELECT series_id, min(i) AS first_i, max(i) AS last_i, arg_min(x, i) AS x, y
        FROM islands GROUP BY series_id, y, island)
    SELECT series_id, first_i, last_i,
           CASE WHEN y > lag(y) OVER beside AND y > lead(y) OVER beside THEN 'peak'
                WHEN y < lag(y) OVER beside AND y < lead(y) OVER beside THEN 'trough' END AS kind, x, y
    FROM levels WINDOW beside AS (PARTITION BY series_id ORDER BY first_i) QUALIFY kind IS NOT NULL"""

SERIES_SMOOTHED_SLOPE = f"""
    WITH points AS ({_POINTS}),
    wanted AS (SELECT series_id, i AS centre, unnest(generate_series(i - 5, i + 5)) AS i FROM points)
    SELECT series_id, centre AS i, count(*) AS n_used,
           CASE WHEN count(*) >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope
    FROM wanted JOIN points USING (series_id, i) GROUP BY series_id, centre"""

SERIES_PLOT_BUCKETS = f"""
    WITH placed AS (
        SELECT *, ((i::HUGEINT - min(i) OVER whole) * 100
                   // ((max(i) OVER whole)::HUGEINT - min(i) OVER whole + 1))::INT AS bucket_no
        FROM ({_POINTS}) WINDOW whole AS (PARTITION BY series_id))
    SELECT series_id, bucket_no, count(*) AS n_points, min(y) AS min_y, max(y) AS max_y,
           arg_min(x, i) AS first_x, arg_min(y, i) AS first_y, arg_max(x, i) AS last_x, arg_max(y, i) AS last_y
    FROM placed GROUP BY series_id, bucket_no"""
