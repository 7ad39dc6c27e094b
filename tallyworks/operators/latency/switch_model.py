"""Predict whether two hosts share a switch from their round-trip times alone."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    min_by,
    struct,
    when,
)

from tallyworks.functions.numeric import array_median
from tallyworks.functions.splits import assign_split, is_training
from tallyworks.operators.latency.hosts import (
    HOST_COLUMNS,
    SMALL_MESSAGE_BYTES,
    with_switches,
)
from tallyworks.operators.latency.trials import PAIR, timed_groups
from tallyworks.operators.lookup import Lookup
from tallyworks.sources.scratch import checkpoint, checkpoint_with_metrics

# Keeps useful precision while masking nondeterminism from the order in which Spark sums gradients.
_PROBABILITY_DECIMALS = 6


def _labelled_pairs(groups: DataFrame, cluster_hosts: DataFrame) -> DataFrame:
    first_hosts = min_by(struct(*HOST_COLUMNS), struct("size_bytes", "first_trial"))
    pairs = (
        groups.groupBy(*PAIR).agg(first_hosts.alias("hosts")).select(*PAIR, "hosts.*")
    )
    label = col("switch_a") == col("switch_b")
    return with_switches(pairs, cluster_hosts).select(
        *PAIR,
        assign_split(label.isNotNull(), "probe_id").alias("role"),
        label.alias("label")
    )


def _with_features(groups: DataFrame) -> DataFrame:
    """Build features from each pair's log latency relative to the training mean for the same message size.

    Medians are robust to spikes, and per-size baselines handle probes that stopped early. One feature
    upweights small messages, where a switch hop is most visible; the other is an unweighted mean.
    """
    baselines = groups.groupBy("size_bytes").agg(
        avg(when(is_training(), col("log_seconds"))).alias("usual"),
        count("*").alias("groups"),
    )
    residual = coalesce(col("log_seconds") - col("usual"), lit(0.0))
    size_weight = 1 / greatest("size_bytes", lit(SMALL_MESSAGE_BYTES))
    features = array(F.sum(residual * size_weight) / F.sum(size_weight), avg(residual))
    with_baseline = Lookup(baselines, ["size_bytes"], "groups").attach(groups)
    return with_baseline.groupBy(*PAIR, "role", "label").agg(
        array_to_vector(features).alias("features")
    )


def predict_shared_switch(samples: DataFrame, cluster_hosts: DataFrame) -> DataFrame:
    """Return each probed pair's ``role``, known ``label`` and predicted ``probability`` of a shared switch.

    Trains a logistic regression on the pairs whose switches are known, holding out every fifth probe.
    Unless the training set contains both classes, all pairs get the Laplace-smoothed base rate.
    """
    timing_groups = timed_groups(samples, *HOST_COLUMNS)
    groups = checkpoint(
        timing_groups.select(
            *PAIR, "size_bytes", log(array_median(col("timings"))).alias("log_seconds")
        ).join(_labelled_pairs(timing_groups, cluster_hosts), PAIR)
    )
    pairs, metrics = checkpoint_with_metrics(
        _with_features(groups),
        examples=count_if(is_training()),
        shared=count_if(is_training() & col("label")),
    )
    probability = lit((metrics["shared"] + 1) / (metrics["examples"] + 2))
    if 0 < metrics["shared"] < metrics["examples"]:
        train_df = pairs.where(is_training()).withColumn(
            "target", col("label").cast("double")
        )
        pairs = (
            LogisticRegression(labelCol="target", regParam=0.01, tol=1e-4)
            .fit(train_df)
            .transform(pairs)
        )
        probability = F.round(
            vector_to_array(col("probability"))[1], _PROBABILITY_DECIMALS
        )
    return pairs.select(*PAIR, "role", "label", probability.alias("probability"))
