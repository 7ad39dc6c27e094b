"""Word counts and exact TF-IDF.

The score is ``(word_count / doc_size) * ln(num_docs / doc_freq)``, without smoothing. Functions
that take `texts` treat each row as one document and pass its other columns through, so the
document ID can have any name and type.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    map_from_entries,
    map_zip_with,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from tallyworks.functions.numeric import is_finite
from tallyworks.functions.text import Tokenizer, split_at_spaces, whitespace_tokens
from tallyworks.operators.lookup import Lookup
from tallyworks.sources.scratch import scratch_table


def _non_null_size(words: str) -> Column:
    """Return the array size, or 0 for null, so Spark doesn't infer a not-null filter that re-runs the tokenizer."""
    return coalesce(array_size(words), lit(0)).cast("bigint")


def _run_boundaries(words: Column) -> Column:
    """Return the start index of each run of equal words in a sorted array, followed by the array's length."""
    return F.filter(
        sequence(lit(0), array_size(words)),
        lambda i: ~get(words, i).eqNullSafe(get(words, i - 1)),
    )


def _runs(words: Column, bounds: Column) -> Column:
    """Run-length encode a sorted array as ``(word, word_count)`` structs, given its `_run_boundaries`."""
    return transform(
        F.slice(bounds, 2, array_size(bounds)),
        lambda end, i: struct(
            words[end - 1].alias("word"),
            (end - bounds[i]).cast("bigint").alias("word_count"),
        ),
    )


def tokenize(
    texts: DataFrame, text: str = "content", tokenizer: Tokenizer = whitespace_tokens
) -> DataFrame:
    """Return one row per token, with its 1-based ``position``, ``word`` and ``doc_size``."""
    passthrough_cols = [name for name in texts.columns if name != text]
    return (
        texts.select(*passthrough_cols, tokenizer(col(text)).alias("_words"))
        .withColumn("doc_size", _non_null_size("_words"))
        .select(
            *passthrough_cols,
            posexplode_outer("_words").alias("_index", "word"),
            "doc_size",
        )
        .where(col("word").isNotNull())
        .select(
            *passthrough_cols,
            (col("_index").cast("bigint") + 1).alias("position"),
            "word",
            "doc_size",
        )
    )


def term_counts(
    texts: DataFrame, text: str = "content", tokenizer: Tokenizer = whitespace_tokens
) -> DataFrame:
    """Return one row per document and distinct word, with ``word_count`` and ``doc_size``.

    Words are sorted and counted within each document's row, which avoids a shuffle.
    """
    passthrough_cols = [name for name in texts.columns if name != text]
    words, bounds = col("_words"), col("_bounds")
    # With a plain `inline`, Spark would push a size filter below these projections and re-run the
    # tokenizer for every word.
    return (
        texts.select(
            *passthrough_cols, sort_array(tokenizer(col(text))).alias("_words")
        )
        .withColumn("_bounds", _run_boundaries(words))
        .select(
            *passthrough_cols,
            _runs(words, bounds).alias("_runs"),
            _non_null_size("_words").alias("doc_size"),
        )
        .select(*passthrough_cols, inline_outer("_runs"), "doc_size")
        .where(col("word").isNotNull())
    )


def line_term_counts(
    lines: DataFrame, tokenizer: Tokenizer = split_at_spaces
) -> DataFrame:
    """Compute ``word_count`` per document and ``word`` from ``line`` rows, for documents too large for one row."""
    doc_keys = lines.drop("line").columns
    words = lines.select(*doc_keys, explode_outer(tokenizer(col("line"))).alias("word"))
    return (
        words.where(col("word").isNotNull())
        .groupBy(*doc_keys, "word")
        .agg(F.count("*").alias("word_count"))
    )


def with_doc_sizes(counts: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Add ``doc_size`` to word counts that were saved without it."""
    sizes = counts.groupBy(*doc_keys).agg(
        F.sum("word_count").alias("doc_size"), F.count("*").alias("_rows")
    )
    return (
        Lookup(sizes, doc_keys, "_rows")
        .attach(counts)
        .select(*counts.columns, "doc_size")
    )


def with_term_frequency(counts: DataFrame) -> DataFrame:
    """Add ``tf``, the word count divided by the document size."""
    return counts.withColumn("tf", col("word_count") / col("doc_size"))


def count_documents(texts: DataFrame) -> Column:
    """Return the number of documents, including empty ones, as a lazy scalar subquery."""
    return texts.agg(F.count("*")).scalar()


def with_idf(doc_freqs: DataFrame, num_docs: Column | int) -> DataFrame:
    """Add ``idf`` to rows that have a ``doc_freq``. It is null unless `num_docs` is positive."""
    return doc_freqs.withColumn("idf", log(lit(num_docs) / col("doc_freq")))


def distinct_words(
    texts: DataFrame, text: str = "content", tokenizer: Tokenizer = whitespace_tokens
) -> DataFrame:
    """Return one row per document and distinct ``word``. Cheaper than `term_counts` if counts aren't needed."""
    return texts.withColumn("word", explode(array_distinct(tokenizer(col(text))))).drop(
        text
    )


def document_frequencies(terms: DataFrame) -> DataFrame:
    """Compute each word's ``doc_freq``, given one row per document and word."""
    return terms.groupBy("word").agg(F.count("*").alias("doc_freq"))


def corpus_idf(corpus: DataFrame) -> DataFrame:
    """Compute ``doc_freq`` and ``idf`` for each word in the ``content`` column."""
    return with_idf(
        document_frequencies(distinct_words(corpus)), count_documents(corpus)
    )


def vocabulary(counts: DataFrame, num_docs: Column | int) -> DataFrame:
    """Return one row per word, with ``doc_freq``, ``total_count`` and ``idf``."""
    words = counts.groupBy("word").agg(
        F.count("*").alias("doc_freq"), F.sum("word_count").alias("total_count")
    )
    return with_idf(words, num_docs)


def word_weights(words: DataFrame, *extra_cols: str) -> Lookup:
    """Build the vocabulary lookup for `score`. Frequent words are the hot keys of that join."""
    return Lookup(
        words.select("word", "doc_freq", "idf", *extra_cols), ["word"], "doc_freq"
    )


def with_tfidf(counts_with_idf: DataFrame) -> DataFrame:
    """Add ``tf`` and ``tfidf`` to word counts that have an ``idf``."""
    return with_term_frequency(counts_with_idf).withColumn(
        "tfidf", col("tf") * col("idf")
    )


def score(
    counts: DataFrame, weights: Lookup, *, keep_unknown: bool = False
) -> DataFrame:
    """Join word counts to `weights` and add ``tf`` and ``tfidf``."""
    return with_tfidf(weights.attach(counts, keep_unmatched=keep_unknown))


def score_counts(
    counts: DataFrame, num_docs: Column | int, doc_freqs: DataFrame
) -> DataFrame:
    """Add ``doc_freq``, ``tf``, ``idf`` and ``tfidf`` to word counts, given their `document_frequencies`."""
    scores = score(counts, word_weights(with_idf(doc_freqs, num_docs)))
    return scores.select(*counts.columns, "doc_freq", "tf", "idf", "tfidf")


def tfidf(
    texts: DataFrame,
    text: str = "content",
    tokenizer: Tokenizer = whitespace_tokens,
    num_docs: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute TF-IDF for every word in every document. `num_docs` overrides the corpus size.

    The texts are tokenized once and the word counts are materialized, so the result is cheap to reuse.
    If the `term_counts` are already materialized, pass them as `counts`.
    """
    doc_count = count_documents(texts) if num_docs is None else num_docs
    if counts is None:
        counts = scratch_table(term_counts(texts, text, tokenizer), compression="zstd")
    return score_counts(counts, doc_count, document_frequencies(counts))


def corpus_size(texts: DataFrame, text: str = "content") -> DataFrame:
    """Return one row of corpus statistics: counts of documents, bytes, words, distinct words and expected scores.

    The texts are scanned once. Each document emits a sentinel row with a null word, which carries
    its document-level statistics through the aggregation by word.
    """
    documents = texts.select(
        octet_length(text).alias("bytes"),
        coalesce(whitespace_tokens(col(text)), array()).alias("words"),
    ).withColumn("size", size("words").cast("bigint"))
    words_with_sentinel = concat(array_distinct("words"), array(lit(None)))
    by_word = (
        documents.select("bytes", "size", explode(words_with_sentinel).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("documents"),
            count_if(col("size") == 0).alias("wordless"),
            F.sum("bytes").alias("bytes"),
            F.sum("size").alias("words"),
            F.max("size").alias("largest"),
        )
    )
    is_word = col("word").isNotNull()

    def get_corpus_stat(name: str) -> Column:
        return F.max(when(~is_word, col(name)))

    return by_word.agg(
        get_corpus_stat("documents").alias("num_docs"),
        get_corpus_stat("wordless").alias("n_wordless"),
        get_corpus_stat("bytes").alias("n_bytes"),
        get_corpus_stat("words").alias("n_words"),
        F.count("word").alias("n_distinct_words"),
        F.sum(when(is_word, col("documents"))).alias("n_pairs"),
        get_corpus_stat("largest").alias("max_doc_size"),
    ).fillna(0)


def combine_scores(
    tables: Sequence[DataFrame], keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Multiply the ``score`` of all rows with the same key; a key with one row keeps its value.

    If a partial product overflows or underflows a double, the product is computed in log space, so
    the result doesn't depend on row order. `extra_aggs` adds further aggregates per key.
    """
    value = col("score")
    direct_product = F.product(value)
    sign = when(count_if(value < 0) % 2 == 1, -1).otherwise(1)
    product = (
        when(bool_or(value == 0), 0.0)
        .when(is_finite(direct_product) & (direct_product != 0), direct_product)
        .otherwise(sign * exp(F.sum(log(F.abs(value)))))
    )
    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy(*keys)
        .agg(product.alias("score"), *extra_aggs)
    )


def is_close(a: Column, b: Column, tolerance: float) -> Column:
    """Check whether two scores are equal within `tolerance`, relative to the larger magnitude."""
    return F.abs(a - b) <= tolerance * greatest(F.abs(a), F.abs(b))


def _paired_term_frequencies(
    corpus: DataFrame, tokenizers: dict[str, Tokenizer]
) -> DataFrame:
    """Return one row per file and word produced by either tokenizer, with a term frequency column for each."""

    def build_tf_map(name: str) -> Column:
        counts = map_from_entries(_runs(col(name), col(f"_bounds_{name}")))
        return transform_values(counts, lambda _, count: count / _non_null_size(name))

    tf_pairs = map_zip_with(*map(build_tf_map, tokenizers), lambda _, a, b: array(a, b))
    return (
        corpus.select(
            "file_name",
            *(sort_array(fn(col("content"))).alias(n) for n, fn in tokenizers.items()),
        )
        .withColumns(
            {f"_bounds_{name}": _run_boundaries(col(name)) for name in tokenizers}
        )
        .select("file_name", explode(tf_pairs).alias("word", "tf"))
        .select(
            "file_name",
            "word",
            *(col("tf")[i].alias(name) for i, name in enumerate(tokenizers)),
        )
    )


def compare_tokenizers(
    corpus: DataFrame, a: Tokenizer, b: Tokenizer, tolerance: float = 1e-12
) -> DataFrame:
    """Score a corpus with two tokenizers, returning ``tfidf_a``, ``tfidf_b`` and ``outcome`` per file and word.

    The outcome is ``same`` within the relative tolerance, otherwise ``changed``, ``only_a`` or ``only_b``.
    The two token lists are merged within each file's row, which avoids joining two score tables.
    """
    terms = scratch_table(_paired_term_frequencies(corpus, {"a": a, "b": b}))
    num_docs = corpus.count()
    idf_aggs = (
        log(try_divide(lit(num_docs), F.count(side))).alias(f"idf_{side}")
        for side in "ab"
    )
    idf_lookup = Lookup(
        terms.groupBy("word").agg(*idf_aggs, F.count("*").alias("n_files")),
        ["word"],
        "n_files",
    )
    tfidf_a, tfidf_b = (col(side) * col(f"idf_{side}") for side in "ab")
    outcome = (
        when(tfidf_b.isNull(), "only_a")
        .when(tfidf_a.isNull(), "only_b")
        .when(is_close(tfidf_a, tfidf_b, tolerance), "same")
        .otherwise("changed")
    )
    scores = tfidf_a.alias("tfidf_a"), tfidf_b.alias("tfidf_b")
    return idf_lookup.attach(terms).select(
        "file_name", "word", *scores, outcome.alias("outcome")
    )


def count_outcomes(comparison: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count the `compare_tokenizers` outcomes for every file in the corpus, including files with no words."""
    rows = comparison.unionByName(corpus.select("file_name"), allowMissingColumns=True)
    outcomes = ("same", "changed", "only_a", "only_b")
    return rows.groupBy("file_name").agg(
        *(
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in outcomes
        ),
        (count_if(col("outcome") != "same") == 0).alias("identical"),
    )
