"""Train/test split helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

_HOLDOUT_MODULUS = 5


def assign_split(is_labelled: Column, group_col: str) -> Column:
    """Assign ``train``, ``test`` or ``unlabelled``. Whole groups are held out because their rows are correlated."""
    split = when(col(group_col) % _HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return when(is_labelled, split).otherwise("unlabelled")


def is_training() -> Column:
    """Return true for rows whose ``role`` is ``train``."""
    return col("role") == "train"
