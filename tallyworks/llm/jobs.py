"""Jobs that run each operator on a full table from a data directory, using production settings.

The jobs return counts and checksums instead of text and token IDs, so two runs are cheap to compare.
These reports are much smaller than the input, so shuffled reports are compacted to avoid small files.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    explode,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyworks.llm import (
    anchors,
    language_model,
    line_dedup,
    manifest,
    mixing,
    packing,
    personal_data,
    proofs,
    quality,
    repeats,
    secret_scan,
    simhash,
    spelling,
    token_store,
    vector_search,
)
from tallyworks.llm.batches import limit_arrow_batches
from tallyworks.llm.rows import text_or_empty
from tallyworks.llm.tokens import Vocabulary
from tallyworks.partitions import compact_partitions
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_table_with_inferred_schema

SEQUENCE_TOKENS = 4096
NEIGHBOURS = 10
VECTOR_SCALE = 1024
# Sampling intervals: one in N vectors is used as a query, and one in N documents is held out from training.
QUERY_EVERY = 100
HELD_OUT_EVERY = 5


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load all columns of the ``documents`` table and limit the session's Arrow batch size for large texts."""
    limit_arrow_batches(spark)
    return load_table_with_inferred_schema(spark, folder, "documents")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=1, by_word=True)


def default_mix_config() -> mixing.MixConfig:
    """Return the default mix: 1.5x the corpus size, source weights cycling 5, 2, 1, and at most two epochs."""
    return mixing.MixConfig(mixing.cycled_weights(5, 2, 1), volume=1.5, max_epochs=2)


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None, shuffle_seed: int | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token IDs."""
    chunks_df = packing.tokenize_into_pieces(
        docs, load_word_vocabulary(tokenizer_dir), SEQUENCE_TOKENS
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return compact_partitions(packing.pack(checksums_df, SEQUENCE_TOKENS, shuffle_seed))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages duplicated from an earlier document, and report the removals per document.

    ``removed_chars`` is the sum of ``line_chars`` (whole lines) and ``passage_chars`` (passages).
    """
    deduped_df = repeats.remove_repeats(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    spans = transform(
        "removed", lambda span: concat_ws(":", span["start"], span["end"])
    )
    lengths = transform(
        "removed", lambda span: (span["end"] - span["start"]).cast("bigint")
    )
    report_df = deduped_df.select(
        "doc_id",
        size("removed").cast("bigint").alias("n_removed"),
        aggregate(
            lengths, lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("removed_chars"),
        coalesce(array_max(lengths), lit(0)).alias("longest_removed"),
        array_join(spans, ",").alias("removed_spans"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
        "line_chars",
    )
    return compact_partitions(report_df).withColumn(
        "passage_chars", col("removed_chars") - col("line_chars")
    )


def grammar_token_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a compressed token store, then read back each document's location and checksum."""
    store_dir = output or new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        load_documents(spark, data_dir), load_word_vocabulary(tokenizer_dir), store_dir
    )
    return (
        token_store.read_token_store(spark, store_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document. ``base_failed`` flags those that are too short or repetitive."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.judge(load_documents(spark, data_dir), report=metrics)
    metric_cols = {name: col(name) for name in metrics}
    base_failed = quality.TOO_SHORT.rejects(metric_cols) | quality.REPETITIVE.rejects(
        metric_cols
    )
    return quality_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(load_documents(spark, data_dir))
    return compact_partitions(groups_df).withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose ID is a multiple of 100."""
    embeddings_df = load_table_with_inferred_schema(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", vector_search.quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    queries_df = vectors_df.where(col("vec_id") % QUERY_EVERY == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return vector_search.search_index(
        vector_search.build_index(vectors_df), queries_df, NEIGHBOURS, skip_own_id=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and report each document's sampled word count (``taken``) and each copy's ``shard:position``."""
    plan = mixing.plan_mix(load_documents(spark, data_dir), default_mix_config())
    copies_df = plan.draws.groupBy("key").agg(
        count("*").alias("copies"),
        array_join(
            sort_array(collect_list(concat_ws(":", "shard", "position"))), ","
        ).alias("places"),
    )
    docs_df = plan.documents.join(copies_df, "key", "left").fillna(
        {"copies": 0, "places": ""}
    )
    exploded_df = docs_df.withColumn("row_no", explode(sequence(lit(1), "n_rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return compact_partitions(
        exploded_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "key.source",
            "places",
        )
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by at least five documents, and report line counts and a checksum per document."""
    deduped_df = line_dedup.drop_common_lines(load_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on an 80% split, selected by a checksum of the ID.

    ``score`` is dominated by text length, so use the per-token ``perplexity`` to compare documents.
    """
    is_training = crc32(col("doc_id").cast("string")) % HELD_OUT_EVERY != 1
    scores_df = language_model.score_documents(
        load_documents(spark, data_dir), is_training
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the whole corpus into sequences of 4,096 tokens; see `build_packing_report`."""
    return build_packing_report(load_documents(spark, data_dir), tokenizer_dir)


def _build_span_report(
    findings_df: DataFrame, spans_col: str, pattern_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    return findings_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(secret_scan.format_spans(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col(spans_col)).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets. Report counts and a checksum of the pattern matches, plus all spans, per document."""
    findings_df = secret_scan.find_secrets(load_documents(spark, data_dir))
    return _build_span_report(
        findings_df,
        "secrets",
        [pattern.kind for pattern in secret_scan.SECRET_PATTERNS],
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for PII. Report counts and a checksum of the format-based matches, plus all spans, per document."""
    findings_df = personal_data.find_personal_data(load_documents(spark, data_dir))
    return _build_span_report(
        findings_df,
        "personal_data",
        [detector.name for detector in anchors.FORMAT_DETECTORS],
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent long word in the corpus to its canonical spelling."""
    return spelling.group_variants(
        spelling.extract_words(load_documents(spark, data_dir))
    )


def build_verification_report(
    published_manifest: manifest.Manifest, docs: DataFrame
) -> DataFrame:
    """Report whether each document matches the manifest, replacing its inclusion proof with a checksum."""
    results_df = proofs.verify_documents(published_manifest, docs).withColumn(
        "proof", sha2(proofs.concat_sibling_digests(col("proof")), 256)
    )
    return results_df.withColumnRenamed("proof", "proof_sha256")


def dataset_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus's Merkle manifest to `output`, and return every document's leaf and inclusion proof."""
    published_manifest = manifest.write_manifest(
        load_documents(spark, data_dir), output or new_scratch_path(spark, "manifest")
    )
    root = lit(published_manifest.root).cast("string").alias("root")
    return proofs.with_inclusion_proofs(published_manifest).select(
        "doc_id", "leaf", "subroot", root, "proof"
    )


def verify_dataset(
    spark: SparkSession, manifest_dir: str, data_dir: str, root: str | None = None
) -> DataFrame:
    """Verify every document in a copy of the corpus against the manifest written by `dataset_manifest`.

    Pass a separately published Merkle `root` to also detect a manifest that was tampered with along with the data.
    """
    published_manifest = manifest.read_manifest(spark, manifest_dir)
    trusted_manifest = (
        published_manifest
        if root is None
        else published_manifest._replace(root=root.lower())
    )
    return build_verification_report(trusted_manifest, load_documents(spark, data_dir))


def dataset_differences(
    spark: SparkSession, manifest_dir: str, data_dir: str
) -> DataFrame:
    """List the documents removed, added or modified in a copy of the corpus since the manifest was written."""
    return manifest.differences(
        manifest.read_manifest(spark, manifest_dir), load_documents(spark, data_dir)
    )
