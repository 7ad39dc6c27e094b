"""Host, link and switch latency metrics derived from round-trip times."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    nullif,
    size,
    struct,
    when,
)

from tallyworks.functions.numeric import array_sum
from tallyworks.operators.components import connected_components
from tallyworks.operators.latency.trials import timed_groups
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import with_global_row_number, with_bounded_windows
from tallyworks.operators.ranking import exact_medians, with_global_rank
from tallyworks.sources.scratch import checkpoint

HOST_COLUMNS = ["host_a", "host_b"]
_LINK_KEY = ["host_low", "host_high"]
# Up to this size, round-trip time is dominated by latency rather than bandwidth.
SMALL_MESSAGE_BYTES = 1024


def with_switches(df: DataFrame, cluster_hosts: DataFrame) -> DataFrame:
    """Add ``switch_a`` and ``switch_b`` for the row's two hosts, null where unknown."""
    for side in "ab":
        switches = cluster_hosts.select("host_name", "switch_name").toDF(
            f"host_{side}", f"switch_{side}"
        )
        df = df.join(switches, f"host_{side}", "left")
    return df


def _trip_count() -> Column:
    return F.sum(size("timings"))


def _total_seconds() -> Column:
    return F.sum(array_sum(col("timings")))


def _small_messages(samples: DataFrame) -> DataFrame:
    """Return the timed groups of small messages between non-null hosts, with an undirected link key."""
    small_samples = samples.where(col("size_bytes") <= SMALL_MESSAGE_BYTES).dropna(
        subset=HOST_COLUMNS
    )
    return timed_groups(
        small_samples.withColumns(
            {"host_low": least(*HOST_COLUMNS), "host_high": greatest(*HOST_COLUMNS)}
        ),
        *_LINK_KEY,
    )


def switch_latency(samples: DataFrame, cluster_hosts: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of round-trip times per unordered switch pair and message size."""
    switch_cols = ["switch_a", "switch_b"]
    trips = (
        with_switches(timed_groups(samples, *HOST_COLUMNS), cluster_hosts)
        .where(col("switch_a").isNotNull() & col("switch_b").isNotNull())
        .select(
            least(*switch_cols),
            greatest(*switch_cols),
            "size_bytes",
            explode("timings"),
        )
        .toDF(*switch_cols, "size_bytes", "seconds")
    )
    return exact_medians(trips, [*switch_cols, "size_bytes"], "seconds").select(
        *switch_cols,
        "size_bytes",
        (col("switch_a") == col("switch_b")).alias("same_switch"),
        col("n").alias("n_trips"),
        col("mean").alias("mean_s"),
        col("median").alias("median_s"),
    )


def rank_slow_hosts(samples: DataFrame) -> DataFrame:
    """Rank hosts by mean slowdown: round-trip time divided by the median for the message size."""
    groups = checkpoint(
        timed_groups(samples, *HOST_COLUMNS).select(
            *HOST_COLUMNS, "size_bytes", "timings"
        )
    )
    trips = groups.select("size_bytes", explode("timings").alias("seconds"))
    medians_by_size = exact_medians(trips, ["size_bytes"], "seconds").select(
        "size_bytes", "n", "median"
    )
    endpoints = array_distinct(
        array(
            *(
                struct(col(a).alias("host_name"), col(b).alias("peer"))
                for a, b in (HOST_COLUMNS, HOST_COLUMNS[::-1])
            )
        )
    )
    host_stats = (
        Lookup(medians_by_size, ["size_bytes"], "n")
        .attach(groups)
        .select(inline(endpoints), "timings", "median")
        .where(col("host_name").isNotNull())
        .groupBy("host_name")
        .agg(
            _trip_count().alias("n_trips"),
            count_distinct(nullif("peer", "host_name")).alias("n_peers"),
            (F.sum(array_sum(col("timings")) / col("median")) / _trip_count()).alias(
                "mean_slowdown"
            ),
        )
    )
    ranked = with_global_rank(
        host_stats, F.round("mean_slowdown", 6), "host_name", "place"
    )
    return ranked.withColumn("place", col("place").cast("int"))


def link_drift(samples: DataFrame, lookback: int = 5) -> DataFrame:
    """Compare each probe's mean small-message latency on a link with the link's previous `lookback` probes."""
    probes = (
        _small_messages(samples)
        .groupBy(*_LINK_KEY, "probe_id")
        .agg(
            F.min("started_at").alias("started_at"),
            (_total_seconds() / _trip_count()).alias("mean_s"),
        )
    )

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-lookback, -1)
        return {
            "n_earlier": count("*").over(trailing_window),
            "baseline_s": avg("mean_s").over(trailing_window),
        }

    ordered_probes = with_global_row_number(
        probes, [*_LINK_KEY, "started_at", "probe_id"], "place"
    )
    with_baseline = with_bounded_windows(
        ordered_probes, _LINK_KEY, "place", lookback, build_baseline_columns
    ).drop("place")
    return with_baseline.withColumn("ratio", col("mean_s") / col("baseline_s"))


def infer_switch_groups(
    samples: DataFrame, threshold_seconds: float = 0.00006
) -> DataFrame:
    """Group hosts into connected components over links where most round trips are under `threshold_seconds`."""
    fast_trip_count = F.sum(
        size(F.filter("timings", lambda seconds: seconds < threshold_seconds))
    )
    links = (
        _small_messages(samples)
        .groupBy(*_LINK_KEY)
        .agg((2 * fast_trip_count > _trip_count()).alias("close"))
    )
    edges = links.withColumn("a", explode(array(*_LINK_KEY))).select(
        "a", when(col("close"), col("host_low")).otherwise(col("a")).alias("b")
    )
    hosts = connected_components(edges)
    groups = hosts.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    hosts_with_groups = Lookup(groups, ["component"], "group_size").attach(hosts)
    return hosts_with_groups.select(
        col("node").alias("host_name"), "group_name", "group_size"
    )
