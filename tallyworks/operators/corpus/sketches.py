"""Approximate corpus statistics from fixed-size sketches, which avoid shuffling the full vocabulary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    trunc,
)

from tallyworks.functions.text import search_words

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def vocabulary_growth(corpus: DataFrame) -> DataFrame:
    """Return the file count and the estimated monthly and cumulative distinct words per ``modified_at`` month.

    One HyperLogLog sketch per month is shuffled, and the cumulative estimate is a running union of them.
    """
    words = corpus.select(
        trunc(col("modified_at").cast("date"), "month").alias("month_start"), "content"
    ).select(
        "month_start",
        posexplode_outer(search_words(col("content"))).alias("index", "word"),
    )
    monthly_sketches = words.groupBy("month_start").agg(
        count_if(coalesce("index", lit(0)) == 0).alias("n_files"),
        hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_files",
        hll_sketch_estimate("sketch").alias("month_words"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_words"),
    )


def frequent_words(corpus: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return the words whose fraction of all occurrences is approximately `min_support` or more.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives. A second
    pass counts the candidates, aggregating all other words under a null key, and keeps those that reach
    75% of `min_support`. Only the candidates are broadcast and windowed.
    """
    words = corpus.select(explode(search_words(col("content"))).alias("word"))
    candidates = words.stat.freqItems(["word"], min_support / 2).select(
        explode("word_freqItems").alias("candidate")
    )
    counts = (
        words.join(broadcast(candidates), col("word") == col("candidate"), "left")
        .groupBy(col("candidate").alias("word"))
        .agg(count("*").alias("est_count"))
        .withColumn("total_words", F.sum("est_count").over(Window.partitionBy()))
    )
    return counts.where(
        col("word").isNotNull()
        & (col("est_count") >= 0.75 * min_support * col("total_words"))
    )
