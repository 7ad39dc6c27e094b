"""Mix sources to target weights and distribute the result across shuffled shards, using only Spark SQL.

1. Each source gets a target word count, proportional to its weight and capped at a maximum number of epochs.
2. Its documents are permuted, concatenated once per epoch up to the target, and split into blocks.
3. A binary splitting tree assigns the sources' blocks to shards. Each node samples its left half without
   replacement, from the multivariate hypergeometric distribution, so the shard contents are distributed
   as in a global shuffle of the blocks, and every quota is met exactly.
4. Each shard takes its disjoint share of the permuted blocks and shuffles their documents.

All randomness comes from hashes of the seed and the data, so reruns and task retries are deterministic. This
also lets sources pass through the tree in independent bundles: each bundle recomputes the few draws that it
shares with the others.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.functions.numeric import is_positive, integer_divide
from tallyworks.llm.rows import (
    wrap_rows,
    let,
    row_key,
    text_or_empty,
    unwrap_rows,
    word_count,
)
from tallyworks.operators.lookup import HotKeyLookup, Lookup
from tallyworks.operators.ordered import Sequences, with_global_row_number, running_sum
from tallyworks.partitions import compact_partitions, spread, task_count
from tallyworks.sources.scratch import scratch_table

# Number of tree levels between repartitions of the nodes.
LEVELS_PER_STAGE = 12
# Maximum number of sources bundled into one row of the splitting tree.
BUNDLE_SOURCES = 512
# A prime larger than any source's block count, so modular multiplication by it permutes the blocks.
_STRIDE = 1_000_000_000_039
_PLACES = ["epoch", "shard", "position"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weight` is evaluated on a table with one row per ``source``, along with its ``source_size`` and ``source_no``,
    which is numbered from 1 in code point order with the null source last. A null, negative or non-finite
    weight is treated as zero. The mix contains `volume` times the corpus's word count, and no source is read
    more than `max_epochs` times.
    """

    weight: Column
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 4096
    shard_blocks: int = 128
    seed: int = 0

    def __post_init__(self):
        if min(self.volume, self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "the volume, the epochs and the sizes of blocks and shards must be positive"
            )


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cycled_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, in code point order with the null source last."""
    return lit([float(weight) for weight in weights])[
        (col("source_no") - 1) % len(weights)
    ]


def _with_target_sizes(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` size, proportional to its weight, redistributing any excess over a source's cap.

    Each iteration at least halves the excess or the weight of the uncapped sources, so the loop converges quickly.
    """
    size = col("source_size")
    weight = col("weight")
    raw_weight = config.weight.cast("double")
    weighted = sources.withColumn(
        "weight", when(is_positive(raw_weight), raw_weight).otherwise(0.0)
    )
    total_size, max_weight = weighted.agg(F.sum(size), F.max(weight)).first()
    # Scale the weights below 1 so they can be summed as decimals, which makes the sum order-independent.
    weighted = weighted.withColumn(
        "weight", weight / 2.0 ** (math.frexp(max_weight or 1)[1] - 1) / 2
    )
    cap, rate = size * float(config.max_epochs), 0.0
    while True:
        is_capped = cap < weight * rate
        capped_size, uncapped_weight = weighted.agg(
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight).cast("decimal(28, 27)")),
        ).first()
        next_rate = uncapped_weight and (
            config.volume * total_size - config.max_epochs * (capped_size or 0)
        ) / float(uncapped_weight)
        if not next_rate or next_rate <= rate:
            return weighted.withColumn("target", least(cap, weight * rate))
        rate = next_rate


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, salt: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement, deterministically for a given salt.

    Uses the Gumbel-max trick: add Gumbel noise to each log-probability and take the argmax. Values further than
    `max_deviation` from the mean hold less than 1e-21 of the mass (Hoeffding), which is below double precision.
    """
    mean = successes.cast("double") * draws / population
    max_deviation = 5 * sqrt(least(successes, draws))
    min_value = greatest(
        floor(mean - max_deviation), draws - (population - successes), lit(0)
    )
    max_value = least(ceil(mean + max_deviation), successes, draws)

    def make_candidate(score: Column, value: Column) -> Column:
        return struct(score.alias("score"), value.alias("value"))

    def make_state(log_mass: Column, best: Column) -> Column:
        return struct(log_mass.alias("log_mass"), best.alias("best"))

    def update_state(acc: Column, value: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(salt, value), 12) + 0.5) / 2.0**52
        candidate = make_candidate(acc["log_mass"] - log(-log(uniform)), value)
        pmf_ratio = (
            (successes - value)
            / (value + 1)
            * (draws - value)
            / (population - successes - draws + value + 1)
        )
        return make_state(
            acc["log_mass"] + log(pmf_ratio), greatest(acc["best"], candidate)
        )

    initial_state = make_state(lit(0.0), make_candidate(lit(-math.inf), min_value))
    return aggregate(sequence(min_value, max_value), initial_state, update_state)[
        "best"
    ]["value"]


def _make_quota(source_no: Column, first: Column, count: Column) -> Column:
    return struct(
        source_no.alias("source_no"), first.alias("first"), count.alias("count")
    )


def _split_node(shard_blocks: int, seed: int) -> Column:
    """Split the node for the shard range ``[low, high)`` into child nodes. Only the last shard can be partly filled."""
    low = col("low")
    high = col("high")
    quotas = col("quotas")
    middle = integer_divide(low + high, 2)

    def make_state(size: Column, n_draws: Column, drawn: Column) -> Column:
        return struct(size.alias("size"), n_draws.alias("wanted"), drawn.alias("drawn"))

    def sample_quota(acc: Column, quota: Column) -> Column:
        # Sibling branches both compute the even branch's draw. The odd branch takes the remainder.
        source_no = quota["source_no"]
        remaining_size = acc["size"] - quota["count"]
        is_odd_branch = source_no % 2 == -1
        salt = xxhash64(
            lit(seed),
            low,
            high,
            when(source_no < 0, integer_divide(source_no, 2)).otherwise(source_no),
        )

        def update_state(drawn: Column) -> Column:
            n_left = when(is_odd_branch, acc["wanted"] - drawn).otherwise(drawn)
            return make_state(
                remaining_size,
                acc["wanted"] - n_left,
                array_append(acc["drawn"], n_left),
            )

        successes = when(is_odd_branch, remaining_size).otherwise(quota["count"])
        return let(
            sample_hypergeometric(acc["size"], successes, acc["wanted"], salt),
            update_state,
        )

    def make_node(start: Column, stop: Column, node_quotas: Column) -> Column:
        non_empty = F.filter(node_quotas, lambda quota: quota["count"] > 0)
        return struct(start.alias("low"), stop.alias("high"), non_empty.alias("quotas"))

    def make_children(drawn: Column) -> Column:
        left = zip_with(
            quotas,
            drawn,
            lambda q, n_left: _make_quota(q["source_no"], q["first"], n_left),
        )
        right = zip_with(
            quotas,
            drawn,
            lambda q, n_left: _make_quota(
                q["source_no"], q["first"] + n_left, q["count"] - n_left
            ),
        )
        children = array(make_node(low, middle, left), make_node(middle, high, right))
        return F.filter(
            children,
            lambda child: exists(
                child["quotas"], lambda quota: quota["source_no"] >= 0
            ),
        )

    size = aggregate(
        quotas["count"], lit(0).cast("bigint"), lambda total, count: total + count
    )
    initial_state = make_state(
        size, (middle - low) * shard_blocks, array().cast("array<bigint>")
    )
    child_nodes = let(
        aggregate(quotas, initial_state, sample_quota)["drawn"], make_children
    )
    return when(high - low > 1, child_nodes).otherwise(
        array(make_node(low, high, quotas))
    )


def _allocate_bundle_quotas(sources: DataFrame, max_source_no: int) -> DataFrame:
    """Build each ``bundle``'s ``quotas`` array, which accounts for the blocks of all sources.

    Bundles are the leaves of a binary tree whose branches are numbered as in a binary heap. The array starts
    with the total of each sibling branch along the bundle's path, from the root down, using the negated branch
    number as ``source_no``. The bundle's own sources come last.
    """
    zero = lit(0).cast("bigint")
    depth = (max_source_no // BUNDLE_SOURCES).bit_length()
    source_quotas = sort_array(
        collect_list(
            _make_quota(col("source_no").cast("bigint"), zero, col("n_blocks"))
        )
    )
    by_bundle = sources.groupBy(
        integer_divide(col("source_no"), BUNDLE_SOURCES).alias("bundle")
    )
    bundles = by_bundle.agg(source_quotas.alias("quotas"))
    if not depth:
        return bundles
    branch = col("branch")
    path = (shiftright(col("bundle") + (1 << depth), height) for height in range(depth))
    paths = by_bundle.agg(F.sum("n_blocks").alias("n_blocks")).withColumn(
        "branch", explode(array(*path))
    )
    totals = paths.groupBy(branch).agg(
        F.sum("n_blocks").alias("total"), F.count("*").alias("n_bundles")
    )
    siblings = Lookup(totals, ["branch"], "n_bundles").attach(
        paths.withColumn("branch", branch.bitwiseXOR(1))
    )
    sibling_quotas = sort_array(
        collect_list(_make_quota(-branch, zero, col("total"))), asc=False
    ).alias("others")
    joined = bundles.join(
        siblings.groupBy("bundle").agg(sibling_quotas).hint("merge"), "bundle", "left"
    )
    return spread(
        joined.select(
            "bundle", coalesce(concat("others", "quotas"), "quotas").alias("quotas")
        ),
        "bundle",
    )


def assign_blocks_to_shards(
    sources: DataFrame, n_shards: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``source_no``, given the source's ``n_blocks``."""
    non_empty = sources.where(col("n_blocks") > 0).select("source_no", "n_blocks")
    size_lookup = Lookup(non_empty, ["source_no"], "n_blocks", last=F.max("source_no"))
    root = {"low": lit(0).cast("bigint"), "high": lit(n_shards).cast("bigint")}
    nodes = _allocate_bundle_quotas(
        size_lookup.rows, size_lookup.totals["last"] or 0
    ).withColumns(root)
    children = _split_node(shard_blocks, seed)
    for level in range(1, max(n_shards - 1, 0).bit_length() + 1):
        nodes = nodes.select("bundle", inline(children))
        if level % LEVELS_PER_STAGE == 0:
            nodes = spread(nodes, "bundle", "low")
    shard_quotas = size_lookup.attach(
        nodes.select(col("low").alias("shard"), inline("quotas")).where(
            col("source_no") >= 0
        )
    )
    slots = shard_quotas.withColumn(
        "slot", explode(sequence("first", col("first") + col("count") - 1))
    )
    permuted_slot = col("slot").cast("decimal(19, 0)") * _STRIDE + xxhash64(
        lit(seed), "source_no"
    )
    return slots.select(
        "source_no",
        pmod(permuted_slot, "n_blocks").cast("bigint").alias("block"),
        "shard",
    )


class MixPlan(NamedTuple):
    """The sampling plan for a mix, without the document texts.

    `documents` has each document's ``key``, ``size``, ``source_size``, ``target`` and ``n_rows``.
    `draws` has one row for each time a document is sampled: ``key``, ``epoch``, ``shard`` and ``position``.
    """

    documents: DataFrame
    draws: DataFrame


def _mix_key() -> Column:
    return row_key().withField("source", col("source"))


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how often each document is sampled and where each copy goes. `docs` must also have a ``source`` column.

    A document's size is its word count. Documents are never split, so a source's sampled word count is within
    half a document of its target. Null, empty and blank texts have size 0 and are never sampled. The null
    source is treated like any other. Rows with the same id, source and text are sampled together.
    There is no limit on the size or number of sources.
    """
    doc_sizes = docs.select(
        _mix_key().alias("key"), word_count(text_or_empty()).alias("size")
    )
    distinct_docs = scratch_table(
        compact_partitions(
            doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_rows"))
        )
    )
    n_words = col("size") * col("n_rows")
    source_key = struct("source").alias("origin")

    totals = distinct_docs.groupBy("key.source").agg(
        F.sum(n_words).alias("source_size"), F.count("*").alias("n_units")
    )
    ranked = with_global_row_number(
        totals.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        "source_no",
    )
    quotas = _with_target_sizes(ranked, config).select(
        source_key,
        ceil(col("target") / config.block_words).alias("n_blocks"),
        *("source_no", "source_size", "target", "n_units"),
    )
    source_lookup = Lookup(quotas, ["origin"], "n_units", n_blocks=F.sum("n_blocks"))
    documents = source_lookup.attach(
        distinct_docs.withColumn("origin", struct("key.source"))
    )

    # Bucket the random sort key so that one source's running sum can be computed by many tasks in parallel.
    hashed_docs = documents.where(col("size") > 0).withColumn(
        "lot", xxhash64(lit(config.seed), "key")
    )
    bucket = shiftright("lot", 64 - task_count(docs.sparkSession).bit_length())
    sequences = Sequences.by_block(hashed_docs, ["source_no"], ["lot", "key"], bucket)
    with_offsets = sequences.with_columns(
        before=running_sum(n_words, include_own=False)
    ).rows
    start = col("epoch") * col("source_size") + col("before")
    sampled = (
        with_offsets.withColumn(
            "epoch",
            explode(sequence(lit(0), floor(col("target") / col("source_size")))),
        )
        .where(start + n_words / 2 < col("target"))
        .select(
            "key",
            "epoch",
            "source_no",
            integer_divide(start, config.block_words).alias("block"),
        )
    )

    n_shards = math.ceil((source_lookup.totals["n_blocks"] or 0) / config.shard_blocks)
    sharded = sampled.join(
        assign_blocks_to_shards(
            source_lookup.rows, n_shards, config.shard_blocks, config.seed
        ),
        ["source_no", "block"],
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), "key", "epoch"), "key", "epoch"
    )
    return MixPlan(
        documents.select("key", "size", "source_size", "target", "n_rows"),
        sharded.select(
            "key",
            "epoch",
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
        ),
    )


def _replicate_rows(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each wrapped row once per draw. Each text is shuffled only once, however often it is sampled."""
    plan = plan_mix(docs, config)
    copies = plan.draws.groupBy("key").agg(
        collect_list(struct(*_PLACES)).alias("copies")
    )
    copies_lookup = HotKeyLookup(
        copies.join(plan.documents.select("key", "n_rows"), "key"), ["key"], "n_rows"
    )
    return copies_lookup.attach(wrap_rows(docs, key=_mix_key())).select(
        "row", inline("copies")
    )


def sample_rows(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs`, untruncated, as many times as `plan_mix` samples it, with its copies adjacent.

    This avoids the second shuffle of `mix_sources` when a later step, such as packing, determines the order.
    """
    return unwrap_rows(_replicate_rows(docs, config))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `sample_rows` plus ``epoch``, ``shard`` and ``position``, with each shard sorted within one partition."""
    sorted_rows = spread(_replicate_rows(docs, config), "shard").sortWithinPartitions(
        "shard", "position"
    )
    return unwrap_rows(sorted_rows, **{name: col(name) for name in _PLACES})
