"""A nearest-centroid topic classifier. The model is stored as DataFrames, so it scales to any vocabulary size."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    sqrt,
    struct,
    transform,
    when,
)

from tallyworks.functions.numeric import to_fixed_point
from tallyworks.operators.corpus import scoring
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import with_global_row_number
from tallyworks.sources.scratch import checkpoint


class TopicModel(NamedTuple):
    """``words`` has each word's ``doc_freq``, ``idf`` and per-topic ``weights``; ``topics`` has file counts and norms."""

    words: DataFrame
    topics: DataFrame


def with_holdout_roles(corpus: DataFrame) -> DataFrame:
    """Add each file's ``role``, holding out the newest 20% of the labelled files for testing.

    Only file names and timestamps are sorted to find the training cutoff, so no content is shuffled.
    """
    order_cols = ["modified_at", "file_name"]
    is_labelled = col("topic").isNotNull()
    labelled = with_global_row_number(
        corpus.where(is_labelled).select(*order_cols), order_cols, "earlier", start=0
    )
    train_files = labelled.where(
        col("earlier") * 5 < scoring.count_documents(labelled) * 4
    )
    train_cutoff = checkpoint(train_files.agg(F.max(struct(*order_cols)))).scalar()
    role = (
        when(~is_labelled, "unlabelled")
        .when(struct(*order_cols) <= train_cutoff, "train")
        .otherwise("test")
    )
    return corpus.withColumn("role", role)


def train(examples: DataFrame) -> TopicModel:
    """Fit a model on ``(topic, content)`` rows. A topic's centroid is the direction of its summed vectors.

    Term frequencies are square-rooted, which weights every file equally regardless of length
    and stops a word repeated in a single file from dominating a topic.
    """
    counts = scoring.with_term_frequency(
        scoring.term_counts(examples.select("topic", "content"))
    )
    word_stats = (
        counts.groupBy("word", "topic")
        .agg(count("*").alias("files"), F.sum(sqrt("tf")).alias("weight"))
        .groupBy("word")
        .agg(
            F.sum("files").alias("doc_freq"),
            collect_list(struct("topic", "weight")).alias("weights"),
        )
    )
    idf_weighted = transform(
        "weights", lambda entry: entry.withField("weight", entry["weight"] * col("idf"))
    )
    words = checkpoint(
        scoring.with_idf(word_stats, scoring.count_documents(examples)).withColumn(
            "weights", idf_weighted
        )
    )
    topics = (
        words.select(inline("weights"))
        .unionByName(examples.select("topic"), allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            count_if(col("weight").isNull()).alias("n_files"),
            sqrt(F.sum(F.pow("weight", 2))).alias("length"),
        )
    )
    return TopicModel(words, topics)


def predict(model: TopicModel, texts: DataFrame) -> DataFrame:
    """Replace ``content`` with ``predicted_topic``, defaulting to the most frequent topic if no word is informative.

    The remaining columns must uniquely identify a text.
    """
    counts = scoring.term_counts(texts)
    key_cols = texts.drop("content").columns
    dot_products = (
        scoring.score(
            counts, scoring.word_weights(model.words.where(col("idf") > 0), "weights")
        )
        .select(*key_cols, (sqrt("tf") * col("idf")).alias("value"), inline("weights"))
        .groupBy(*key_cols, "topic")
        .agg(F.sum(col("value") * col("weight")).alias("product"))
    )
    negated_similarity = -to_fixed_point(col("product") / col("length"), 9)
    scored = Lookup(model.topics, ["topic"], "n_files").attach(dot_products)
    candidates = scored.select(
        *key_cols, struct(negated_similarity, "topic").alias("choice")
    )
    most_frequent_topic = model.topics.agg(
        F.min(struct(-col("n_files"), "topic"))["topic"]
    ).scalar()
    return (
        candidates.unionByName(texts.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(F.min("choice").alias("choice"))
        .select(
            *key_cols,
            coalesce("choice.topic", most_frequent_topic).alias("predicted_topic")
        )
    )
