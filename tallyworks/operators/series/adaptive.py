"""Numerical differentiation with adaptive grid refinement.

A cell is identified by its ``depth`` (the number of bisections) and its ``cell_no`` among all cells of that width.
Its endpoints are derived from those two integers, so rounding errors do not accumulate and cells are independent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode_outer,
    lit,
    sin,
    when,
)

from tallyworks.operators.series import grids
from tallyworks.operators.series.grids import (
    DEFAULT_INTERVAL,
    FILE_PRECISION,
    Functions,
    KnownFunction,
)
from tallyworks.partitions import spread
from tallyworks.sources.scratch import scratch_table

# Bisections per pass. Unfinished cells are repartitioned between passes, so heavily refined regions do not skew one task.
HALVINGS_PER_PASS = 9
# "wave" needs refinement everywhere, "log" only near one endpoint, and "step" never converges at its discontinuity.
UNEVEN_FUNCTIONS = {
    "wave": KnownFunction(lambda x: sin(5 * x), lambda x: 5 * cos(5 * x)),
    "log": grids.STUDY_FUNCTIONS["log"],
    "step": grids.STUDY_FUNCTIONS["step"],
}


def _span_width(n_cells: Column | float) -> Column:
    interval_length = DEFAULT_INTERVAL.end - DEFAULT_INTERVAL.start
    return interval_length * n_cells / ((col("ngrid") - 1) * F.pow(2, "depth"))


def _cell_metrics(functions: Functions, tolerance: float) -> dict[str, Column]:
    low, high = (
        DEFAULT_INTERVAL.start + _span_width(col("cell_no") + offset)
        for offset in (0, 1)
    )
    x = (low + high) / 2
    slope = (
        grids.named_function(high, functions) - grids.named_function(low, functions)
    ) / (high - low)
    is_accurate = coalesce(
        F.abs(slope - grids.named_derivative(x, functions)) <= tolerance, lit(False)
    )
    return {
        "x": x,
        "y": grids.named_function(x, functions),
        "dydx": slope,
        "accurate": is_accurate,
    }


def adaptive_cells(
    grid_sizes_df: DataFrame, functions: Functions, tolerance: float = 0.001
) -> DataFrame:
    """Return the fully refined cells for each function and each distinct ``ngrid`` of at least 2.

    Each cell has its midpoint ``x``, the function value ``y`` at ``x``, and the slope ``dydx`` between its
    endpoints. A cell is ``accurate`` if that slope is defined and within `tolerance` of the derivative at
    ``x``. Inaccurate cells are bisected until the halves would be narrower than `FILE_PRECISION`.
    """
    if not tolerance > 0:
        raise ValueError("the tolerance must be positive")
    metrics = _cell_metrics(functions, tolerance)
    is_open = col("is_open")
    cell_no = col("cell_no")
    needs_refinement = ~metrics["accurate"] & (_span_width(0.5) >= FILE_PRECISION)
    next_cell_no = explode_outer(
        when(is_open, array(2 * cell_no, 2 * cell_no + 1)).otherwise(array(cell_no))
    )
    cells_df = grids.grid_indices(
        grids.cross_with_functions(grid_sizes_df, functions), last=col("ngrid") - 1
    )
    finished_dfs = []
    cells_df = cells_df.withColumns(
        {"depth": lit(0), "cell_no": col("i") - 1}
    ).withColumn("is_open", needs_refinement)
    while cells_df is not None:
        for _ in range(HALVINGS_PER_PASS):
            next_depth = (col("depth") + is_open.cast("int")).alias("depth")
            cells_df = cells_df.select(
                "fn_name", "ngrid", next_depth, next_cell_no.alias("cell_no"), is_open
            )
            cells_df = cells_df.withColumn("is_open", is_open & needs_refinement)
        saved_df = scratch_table(cells_df)
        finished_dfs.append(saved_df.where(~is_open))
        cells_df = (
            None
            if saved_df.where(is_open).isEmpty()
            else spread(saved_df.where(is_open))
        )
    result_df = reduce(DataFrame.union, finished_dfs).withColumns(metrics)
    return result_df.select(
        col("fn_name").alias("function_name"), "ngrid", "depth", "cell_no", *metrics
    )


def outcomes(cells_df: DataFrame) -> DataFrame:
    """Summarize refinement per function and grid: cell counts, maximum depth and whether all cells are accurate."""
    return cells_df.groupBy("function_name", "ngrid").agg(
        count("*").alias("n_cells"),
        F.max("depth").alias("max_depth"),
        count_if(~col("accurate")).alias("n_inaccurate"),
        bool_and("accurate").alias("all_accurate"),
    )
