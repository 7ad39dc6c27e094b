"""Jobs that compare the benchmark runs in ``grid_runs``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import studies
from tallyworks.sources.tables import load_table


def rank_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's communication configurations by mean and median runtime. The rankings may differ."""
    return studies.rank_configurations(load_table(spark, data_dir, "grid_runs"))


def config_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the blocking mode or the gather mode significantly affects runtime in each study."""
    return studies.factor_effects(load_table(spark, data_dir, "grid_runs"))


def config_win_chances(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Bootstrap the probability that each configuration is the fastest in its study."""
    return studies.bootstrap_win_probabilities(
        load_table(spark, data_dir, "grid_runs"), seed
    )
