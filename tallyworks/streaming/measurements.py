"""Streaming jobs over series samples, round-trip times and benchmark runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    lit,
    make_dt_interval,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    stddev_pop,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tallyworks.functions.log_lines import ELAPSED, PROGRESS, POWER_READING
from tallyworks.functions.numeric import is_positive, zero_if_constant
from tallyworks.operators.latency.trials import GROUP, is_measured
from tallyworks.operators.runs import RUN_KEY, logs, power
from tallyworks.operators.series import points
from tallyworks.operators.series.points import POINT_KEY
from tallyworks.sources.store import TableSpec
from tallyworks.streaming.arrivals import (
    deduplicate_by_position,
    deduplicate_by_sequence_number,
)
from tallyworks.streaming.monitor import Monitor

# Each state row covers a bucket of eight series indices.
_INDEX_BUCKET_BITS = 3
# Spark's bitmaps have 32,768 positions.
_BITMAP_BITS = 15


class DerivativeMonitor(Monitor):
    """Compute central differences for series with late, duplicate or corrected samples."""

    feeds = ["series_points"]
    tables = {
        "derivatives": TableSpec(
            "series_id bigint, i bigint, x double, dydx double", POINT_KEY
        )
    }

    def updates(self, samples: DataFrame) -> DataFrame:
        """Compute derivatives per index bucket from the latest sample at each index, plus one neighbor on each side.

        State is therefore never keyed by a whole series, and a sample updates at most two buckets. A
        null ``dydx`` retracts an earlier value.
        """
        i = col("i")
        start = shiftleft("stretch", _INDEX_BUCKET_BITS)
        width = 1 << _INDEX_BUCKET_BITS
        affected_buckets = sequence(
            shiftright(i - 1, _INDEX_BUCKET_BITS), shiftright(i + 1, _INDEX_BUCKET_BITS)
        )
        latest_samples = (
            F.max(when(i - start == slot, points.sample_version()))
            for slot in range(-1, width + 1)
        )
        previous, current, following = (
            col("latest")[col("place") + offset] for offset in range(3)
        )
        return (
            samples.where(points.is_valid_sample())
            .withColumn("stretch", explode(affected_buckets))
            .groupBy("series_id", "stretch")
            .agg(array(*latest_samples).alias("latest"))
            .withColumn("place", explode(lit(list(range(width)))))
            .where(previous.isNotNull() & current.isNotNull() & following.isNotNull())
            .select(
                "series_id",
                start + col("place"),
                current["x"],
                points.slope_between(previous, following),
            )
            .toDF(*POINT_KEY, "x", "dydx")
        )

    def result(self) -> DataFrame:
        return self.store.read("derivatives").where(col("dydx").isNotNull())


class HourlyLatencyMonitor(Monitor):
    """Aggregate round-trip times and lost replies by hour and message size."""

    feeds = ["rtt_samples"]
    tables = {
        "hours": TableSpec(
            "hour_start timestamp_ntz, size_bytes bigint, n_timed bigint, n_failed bigint, "
            "mean_s double, stddev_s double, max_s double",
            ["hour_start", "size_bytes"],
        )
    }

    def updates(self, samples: DataFrame) -> DataFrame:
        # Deduplication runs in pandas, whose timestamps overflow in 2262, so the hour is encoded as two integers.
        # `date_trunc` would also be affected by the session time zone and its daylight-saving gaps.
        day = unix_date(col("sent_at").cast("date")).alias("day")
        hour = F.hour("sent_at").alias("hour")
        hour_start = date_from_unix_date("day").cast(
            "timestamp_ntz"
        ) + make_dt_interval(hours=col("hour"))
        valid_seconds = when(is_positive("seconds"), col("seconds"))
        trials = samples.where(is_measured()).select(
            *GROUP, "trial", day, hour, valid_seconds.alias("seconds")
        )
        return (
            deduplicate_by_position(
                trials,
                ["probe_id", "pair_no"],
                shiftright(xxhash64("size_bytes"), 1) + col("trial"),
            )
            .withColumn("hour_start", hour_start)
            .groupBy("hour_start", "size_bytes")
            .agg(
                count("seconds").alias("n_timed"),
                count_if(col("seconds").isNull()).alias("n_failed"),
                avg("seconds").alias("mean_s"),
                zero_if_constant(stddev_pop, "seconds").alias("stddev_s"),
                F.max("seconds").alias("max_s"),
            )
        )

    def result(self) -> DataFrame:
        return self.store.read("hours")


class RunProgressMonitor(Monitor):
    """Track the status of each benchmark run. Relaunching a finished run sets it back to running."""

    feeds = ["run_log_lines"]
    tables = {
        "status": TableSpec(
            "sweep_id bigint, run_name string, block bigint, n_steps bigint, last_step bigint, last_end bigint, "
            "sim_time double, stop_time double, last_seen timestamp_ntz",
            [*RUN_KEY, "block"],
        )
    }

    def updates(self, lines: DataFrame) -> DataFrame:
        """Aggregate each run by block of lines, counting distinct steps with a bitmap. Most runs fit in one block.

        Setting a bit and taking a maximum are idempotent, so duplicate lines need no deduplication state.
        """
        line_no = col("line_no")
        step_line_no, end_line_no = (
            when(isnotnull(name), line_no) for name in ("sim_time", "elapsed_s")
        )
        return (
            logs.parse_lines(lines, [PROGRESS, ELAPSED])
            .groupBy(*RUN_KEY, shiftright(line_no, _BITMAP_BITS).alias("block"))
            .agg(
                bitmap_count(
                    bitmap_construct_agg(pmod(step_line_no, lit(1 << _BITMAP_BITS)))
                ).alias("n_steps"),
                F.max(step_line_no).alias("last_step"),
                F.max(end_line_no).alias("last_end"),
                logs.last_value("sim_time"),
                logs.last_value("stop_time"),
                F.max("collected_at").alias("last_seen"),
            )
        )

    def result(self) -> DataFrame:
        last_step = F.max("last_step")
        last_end = F.max("last_end")
        status = (
            when(last_end == greatest(last_step, last_end), "finished")
            .when(last_step.isNotNull(), "running")
            .otherwise("starting")
        )
        return (
            self.store.read("status")
            .groupBy(*RUN_KEY)
            .agg(
                status.alias("status"),
                F.sum("n_steps").alias("n_steps"),
                max_by("sim_time", "last_step").alias("sim_time"),
                max_by(try_divide("sim_time", "stop_time"), "last_step").alias(
                    "progress"
                ),
                F.max("last_seen").alias("last_seen"),
            )
        )


class RunEnergyMonitor(Monitor):
    """Compute each run's energy use from its log and power trace, which may arrive in either order."""

    feeds = ["run_log_lines", "power_lines"]
    tables = {
        "energy": TableSpec(
            "sweep_id bigint, run_name string, elapsed_s double, n_active bigint, active_watts double, "
            "energy_j double",
            RUN_KEY,
        )
    }

    def updates(self, log_lines: DataFrame, power_lines: DataFrame) -> DataFrame:
        """Union both feeds into one aggregation, which needs no watermark, unlike a stream-stream join."""
        elapsed = logs.parse_records(log_lines, ELAPSED)
        active = logs.parse_records(power_lines, POWER_READING).where(
            col("watts") >= power.LOAD_THRESHOLD_WATTS
        )
        return (
            elapsed.unionByName(
                deduplicate_by_sequence_number(active, RUN_KEY, "line_no"),
                allowMissingColumns=True,
            )
            .groupBy(*RUN_KEY)
            .agg(
                logs.last_value("elapsed_s"),
                count("watts").alias("n_active"),
                avg("watts").alias("active_watts"),
            )
            .withColumn("energy_j", col("elapsed_s") * col("active_watts"))
            .where(col("energy_j").isNotNull())
        )

    def result(self) -> DataFrame:
        return self.store.read("energy")
