"""DuckDB reference queries for the jobs in `tallyworks.plans.grids`."""

_REQUESTS = """
    SELECT DISTINCT study_id, fn_name, ngrid FROM grid_runs
    WHERE ngrid >= 2 AND fn_name IN ('sin', 'cos', 'square')"""


def _value(x: str) -> str:
    return f"CASE fn_name WHEN 'sin' THEN sin({x}) WHEN 'cos' THEN cos({x}) ELSE ({x}) * ({x}) END"


def _errors_sql(grids_query: str, size_col: str) -> str:
    return f"""
        SELECT *, 99 / ({size_col} - 1) AS dx, 1 + 99 * (i - 1) / ({size_col} - 1) AS x,
               abs(({_value("x + dx")} - {_value("x - dx")}) / (2 * dx)
                   - CASE fn_name WHEN 'sin' THEN cos(x) WHEN 'cos' THEN -sin(x) ELSE 2 * x END) AS miss
        FROM (SELECT *, unnest(generate_series(1, {size_col})) AS i FROM ({grids_query}))"""


def _study_function_sql(x: str) -> str:
    return f"""
        CASE function_name WHEN 'linear' THEN ({x}) / 100 WHEN 'quintic' THEN pow(({x}) / 100, 5)
             WHEN 'log' THEN ln(CASE WHEN {x} > 0 THEN {x} END) ELSE (({x}) * ({x}) > 2000)::DOUBLE END"""


def _zero_below_precision_sql(expr: str) -> str:
    return f"CASE WHEN {expr} < 1e-6 THEN 0 ELSE {expr} END"


SAMPLE_FUNCTION = f"""
    SELECT *, 1 + 99 * (i - 1) / (ngrid - 1) AS x, {_value("x")} AS y
    FROM (SELECT *, unnest(generate_series(1, ngrid)) AS i FROM ({_REQUESTS}))"""

FUNCTION_DERIVATIVE = f"""
    SELECT * EXCLUDE (dx),
           (coalesce(lead(y) OVER grid, {_value("100 + dx")}) - coalesce(lag(y) OVER grid, {_value("1 - dx")}))
           / (2 * dx) AS dydx
    FROM (SELECT *, (1 + 99 / (ngrid - 1)) - 1 AS dx FROM ({SAMPLE_FUNCTION}))
    WINDOW grid AS (PARTITION BY study_id, fn_name, ngrid ORDER BY i)"""

DERIVATIVE_ACCURACY = f"""
    SELECT study_id, fn_name, ngrid, dx, {_zero_below_precision_sql("max(miss)")} AS max_error,
           {_zero_below_precision_sql("sqrt(avg(miss * miss))")} AS rms_error
    FROM ({_errors_sql(_REQUESTS, "ngrid")}) GROUP BY study_id, fn_name, ngrid, dx"""

GRID_REFINEMENT = f"""
    WITH RECURSIVE tried(study_id, fn_name, ngrid, rounds, size, max_error) AS (
        SELECT *, -1, NULL::BIGINT, 'inf'::DOUBLE FROM ({_REQUESTS})
        UNION ALL
        SELECT study_id, fn_name, ngrid, rounds + 1, finer, max(miss)
        FROM ({_errors_sql("SELECT *, coalesce(2 * size - 1, ngrid) AS finer FROM tried WHERE max_error > 0.001", "finer")})
        GROUP BY ALL)
    SELECT study_id, fn_name, ngrid, rounds, size AS final_ngrid, {_zero_below_precision_sql("max_error")} AS max_error
    FROM tried WHERE max_error <= 0.001"""

FUNCTION_ACCURACY_STUDY = f"""
    WITH grids AS (
        SELECT *, unnest([ngrid, 2 * ngrid - 1]) AS size
        FROM (SELECT DISTINCT ngrid, unnest(['linear', 'quintic', 'log', 'step']) AS function_name
              FROM grid_runs WHERE ngrid >= 2)),
    points AS (
        SELECT *, 99 / (size - 1) AS h, 1 + 99 * (i - 1) / (size - 1) AS x,
               abs(({_study_function_sql("x + h")} - {_study_function_sql("x - h")}) / (2 * h)
                   - CASE function_name WHEN 'linear' THEN 0.01 WHEN 'quintic' THEN pow(x / 100, 4) / 20
                          WHEN 'log' THEN 1 / x ELSE 0 END) AS miss
        FROM (SELECT *, unnest(generate_series(1, size)) AS i FROM grids))
    SELECT function_name, ngrid, 99 / (ngrid - 1) AS dx, count(*) FILTER (size = ngrid AND miss IS NULL) AS n_undefined,
           max(miss) FILTER (size = ngrid) AS max_error, max(miss) FILTER (size > ngrid) AS refined_error
    FROM points GROUP BY function_name, ngrid"""


def _uneven_function_sql(x: str) -> str:
    return f"""
        CASE function_name WHEN 'wave' THEN sin(5 * {x}) WHEN 'log' THEN ln({x}) ELSE ({x} * {x} > 2000)::DOUBLE END"""


_EVALUATED_CELLS = f"""
    SELECT *, (ngrid - 1) * pow(2, depth) AS n, 1 + 99 * cell_no / n AS a, 1 + 99 * (cell_no + 1) / n AS b,
           (a + b) / 2 AS x, ({_uneven_function_sql("b")} - {_uneven_function_sql("a")}) / (b - a) AS dydx,
           abs(dydx - CASE function_name WHEN 'wave' THEN 5 * cos(5 * x) WHEN 'log' THEN 1 / x ELSE 0 END) <= 0.001
               AS accurate,
           NOT accurate AND 99 / n / 2 >= 1e-6 AS is_halved
    FROM cells"""

ADAPTIVE_DERIVATIVE = f"""
    WITH RECURSIVE cells(ngrid, function_name, depth, cell_no) AS (
        SELECT *, 0, unnest(range(ngrid - 1))
        FROM (SELECT DISTINCT ngrid, unnest(['wave', 'log', 'step']) FROM grid_runs WHERE ngrid >= 2)
        UNION ALL
        SELECT ngrid, function_name, depth + 1, 2 * cell_no + unnest([0, 1]) FROM ({_EVALUATED_CELLS}) WHERE is_halved)
    SELECT function_name, ngrid, depth, cell_no, x, dydx, accurate FROM ({_EVALUATED_CELLS}) WHERE NOT is_halved"""
