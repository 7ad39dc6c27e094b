"""Tests for the quality filter cascade."""

import json
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path
from textwrap import dedent

from pyspark.sql.functions import avg, col, lit, raise_error, repeat, sha2, when

from tallyworks.llm import jobs, measures, quality
from tallyworks.llm.quality import Rule, RuleProfile
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    split_words,
    write_documents,
)
from tests.support import assert_rows_equal, collect_rows


def reference_verdict(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_words, n_chars, n_symbols = (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
    )
    n_duplicate_lines = len(lines) - len(set(lines))
    fails_base_rules = n_words < 20 or 100 * n_repeated_words > 30 * n_words
    fails_extra_rules = (
        not 3 * n_words <= n_chars <= 12 * n_words
        or 10 * n_symbols > n_words
        or 2 * n_duplicate_lines > len(lines)
        or 2 * sum(map(str.isupper, text)) > n_chars
        or 100 * sum(not any(map(str.isalpha, word)) for word in words) > 30 * n_words
    )
    return (
        n_words,
        n_chars,
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        fails_base_rules,
        not (fails_base_rules or fails_extra_rules),
    )


def test_metrics_and_verdicts_match_reference(spark, corpus):
    expected = [
        (doc_id, *reference_verdict(text or "")) for doc_id, text, _ in corpus.rows
    ]
    assert_rows_equal(jobs.quality_cascade(spark, corpus.folder), expected)


def test_chunked_metrics_match_unchunked_metrics(spark, monkeypatch):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a\n", "É# ", "\n\n", " \t", "7\r\n", "\U0001f600"]
    docs = make_documents_df(
        spark,
        *("".join(rng.choices(fragments[: 4 + n % 6], k=n % 70)) for n in range(400)),
    )
    unchunked_rows = collect_rows(quality.judge(docs, [], list(measures.MEASURES)))
    monkeypatch.setattr(measures, "LONG_TEXT_BYTES", 0)
    monkeypatch.setattr(measures, "PIECE_UNITS", 3)
    assert_rows_equal(quality.judge(docs, [], list(measures.MEASURES)), unchunked_rows)


def test_34_mb_document_gets_exact_metrics_with_small_heap(tmp_path):
    lines = [
        " ".join(f"w{i:06x}" for i in range(start, start + 10))
        for start in range(0, 4_000_000, 10)
    ]
    text = "\n".join(lines + lines[:30_000])
    script = f"""
        import json
        from tallyworks.llm import jobs
        from tallyworks.session import build_session
        spark = build_session("local[2]", {{"spark.driver.memory": "1800m", "spark.sql.shuffle.partitions": "4"}})
        print(json.dumps(jobs.quality_cascade(spark, {write_documents(tmp_path, [(1, text, "web")])!r}).collect()))
    """
    command = [sys.executable, "-c", dedent(script)]
    repo_root = Path(__file__).parents[2]
    result = subprocess.run(command, cwd=repo_root, capture_output=True, timeout=600)
    assert len(text) > 34_000_000 and result.returncode == 0, result.stderr[-2000:]
    assert json.loads(result.stdout.splitlines()[-1]) == [
        [1, 4_300_000, 7 * 4_300_000, 0, 30_000, 600_000, False, True]
    ]


def test_each_rule_rejects_violating_document(spark):
    clean_text = generate_text(1, 60)
    text_by_rule = {
        None: clean_text,
        "too_short": generate_text(2, 19),
        "repetitive": f"{clean_text} {clean_text}".replace("\n", " "),
        "odd_word_length": " ".join(word * 4 for word in clean_text.split()),
        "symbols": clean_text.replace(" ", "# "),
        "repeated_lines": "\nmenu\n".join(generate_text(3, 60, 12).split("\n"))
        + "\nmenu" * 4,
        "shouting": clean_text.upper(),
        "few_letters": " ".join(
            f"{word} {1000 + i}" for i, word in enumerate(clean_text.split())
        ),
    }
    result_df = quality.judge(make_documents_df(spark, *text_by_rule.values())).orderBy(
        "doc_id"
    )
    assert [(row.rejected_by, row.kept) for row in result_df.collect()] == [
        (name, name is None) for name in text_by_rule
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule("a", lambda x: x),
        Rule("b", lambda y: y),
        Rule("c", lambda z: z),
        Rule("d", lambda z, text: z),
    ]
    verdicts = [[True, True, False, False], [False, False, True, False], [False] * 4]
    profiles = [
        RuleProfile(violations, 10, [1, 1, 1, 5], {"x": 100, "y": 200, "z": 500})
        for violations in verdicts
    ]

    def get_rule_order(*args) -> str:
        return "".join(rule.name for rule in quality.order_rules(rules, *args))

    assert (
        get_rule_order(profiles),
        get_rule_order(profiles, ["y"]),
        get_rule_order([]),
    ) == ("acdb", "bcda", "abcd")


def test_cheaper_rule_runs_first_when_selectivity_is_equal(spark):
    slow_rule = Rule("slow", lambda text: sha2(repeat(text, 200_000), 512) != "")
    fast_rule = Rule("fast", lambda text: text != "")
    result_df = quality.judge(
        make_documents_df(spark, *(generate_text(seed, 10) for seed in range(8))),
        [slow_rule, fast_rule],
    )
    assert {row.rejected_by for row in result_df.collect()} == {"fast"}


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda text: when(text == "short", raise_error(lit("evaluated"))).isNotNull(),
    )
    result_df = quality.judge(
        make_documents_df(spark, "short", generate_text(1, 30)),
        [quality.TOO_SHORT, raising_rule],
        sample_rows=0,
    )
    assert_rows_equal(result_df.select("doc_id", "kept"), [(0, False), (1, True)])


def test_rules_agree_with_manual_labels_for_documents_meeting_min_length(
    spark, sample_dir
):
    result_df = jobs.quality_cascade(spark, sample_dir).where("n_words >= 20")
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.05
