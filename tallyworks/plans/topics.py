"""Document classification, clustering and topic modeling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallyworks.functions.splits import is_training
from tallyworks.operators.corpus import axes, classifier, clusters, themes
from tallyworks.session import run_concurrently
from tallyworks.sources.corpus_folder import load_corpus
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_texts, write_table


def topic_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a topic classifier on the older labelled files and predict a topic for every file.

    The model is saved to ``<output>/words`` and ``<output>/topics``, and predictions use the saved
    copy. Compare them with the labels of the ``test`` files to measure accuracy.
    """
    output = output or new_scratch_path(spark, "classifier")
    corpus = classifier.with_holdout_roles(load_texts(spark, data_dir, "corpus_files"))
    model = classifier.train(corpus.where(is_training()))
    model_tables = run_concurrently(
        spark,
        [
            lambda: write_table(model.words, f"{output}/words"),
            lambda: write_table(model.topics, f"{output}/topics"),
        ],
    )
    return classifier.predict(
        classifier.TopicModel(*model_tables),
        corpus.select("file_name", "role", "content"),
    )


def document_clusters(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Cluster the files by content similarity, without using labels."""
    return clusters.cluster_files(load_corpus(spark, data_dir), count)


def latent_semantic_axes(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 8
) -> DataFrame:
    """Project each file onto the TF-IDF matrix's top components, which are saved to ``<output>/word_axes``."""
    lsa_result = axes.compute_semantic_axes(load_corpus(spark, data_dir), count)
    write_table(
        lsa_result.words, f"{output or new_scratch_path(spark, 'axes')}/word_axes"
    )
    return lsa_result.files


def topic_mixtures(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 8
) -> DataFrame:
    """Fit a topic model to the word counts and return each file's topic distribution.

    The result includes each file's dominant topic and that topic's top words. Topics and their top-word
    weights are written to ``<output>/themes``, and the weights of all words to ``<output>/word_themes``.
    """
    model = themes.discover_themes(load_corpus(spark, data_dir), count)
    output = output or new_scratch_path(spark, "themes")
    themes_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(model.themes, f"{output}/themes"),
            lambda: write_table(model.words, f"{output}/word_themes"),
        ],
    )
    labels = themes_df.select(
        col("theme_no").alias("main_theme"), col("words").alias("theme_words")
    )
    return model.files.join(broadcast(labels), "main_theme", "left").select(
        *model.files.columns, "theme_words"
    )
