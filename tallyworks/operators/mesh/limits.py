"""Find the rows that determine or violate a limit, in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tallyworks.functions.numeric import is_finite

# The maximum relative volume change per time step, the epsilon added to the rate to guard
# against division by zero, and the maximum allowed viscosity.
VOLUME_CHANGE_PER_STEP = 0.1
RATE_EPSILON = 1e-20
MAX_VISCOSITY = 1e12


def min_per_group(
    df: DataFrame, keys: Sequence[str], value_column: str, id_column: str
) -> DataFrame:
    """Return each group's minimum non-null value, the lowest id with that value, and ``n_eligible``."""
    return (
        df.where(col(value_column).isNotNull())
        .groupBy(*keys)
        .agg(
            min_by(id_column, struct(value_column, id_column)).alias(id_column),
            F.min(value_column).alias(value_column),
            count("*").alias("n_eligible"),
        )
    )


def audit_rules(
    df: DataFrame,
    keys: Sequence[str],
    violation_conditions: Mapping[str, Column],
    id_column: str,
) -> DataFrame:
    """Return ``n_rows``, ``n_violations`` and the lowest violating id for each group and named rule."""
    rule_results = (
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("n_rows"),
            count_if(is_violation).alias("n_violations"),
            F.min(when(is_violation, col(id_column))).alias(f"first_{id_column}"),
        )
        for name, is_violation in violation_conditions.items()
    )
    return (
        df.groupBy(*keys)
        .agg(array(*rule_results).alias("verdicts"))
        .select(*keys, inline("verdicts"))
    )


def time_step_limits(elements: DataFrame) -> DataFrame:
    """Find, per mesh, the element whose volume change rate imposes the smallest time step, ``dt_limit``."""
    rate = col("volume_rate")
    eligible = elements.where(is_finite(rate) & (rate != 0))
    limits = eligible.withColumn(
        "dt_limit", VOLUME_CHANGE_PER_STEP / (F.abs(rate) + RATE_EPSILON)
    )
    return min_per_group(limits, ["mesh_id"], "dt_limit", "elem_id")


def audit_bounds(elements: DataFrame) -> DataFrame:
    """Count, per mesh, elements with non-positive volume, excessive viscosity, or a non-finite value of either."""
    violation_conditions = {
        "volume": is_finite("rel_volume") & (col("rel_volume") <= 0),
        "viscosity": is_finite("viscosity") & (col("viscosity") > MAX_VISCOSITY),
        "not_finite": ~(is_finite("rel_volume") & is_finite("viscosity")),
    }
    return audit_rules(
        elements, ["mesh_id"], violation_conditions, "elem_id"
    ).withColumnRenamed("n_rows", "n_elements")
