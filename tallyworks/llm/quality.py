"""Apply quality rules as a short-circuiting cascade, using only Spark SQL expressions.

A document is rejected by the first rule that it fails, and later rules aren't evaluated for it.
Each rule's cost and results are profiled on a sample, and the rules are ordered by rejections per
unit of cost. The order affects only the run time and which rule a rejection is attributed to, never
which documents are kept.
"""

import inspect
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    java_method,
    lit,
    struct,
    transform,
    when,
)

from tallyworks.llm.measures import MEASURES, is_long_text, with_chunked_measures
from tallyworks.llm.rows import wrap_rows, let, text_or_empty, unwrap_rows

_log = logging.getLogger(__name__)

SAMPLE_ROWS = 2000


class Rule(NamedTuple):
    """A named rejection predicate. Parameter names of `test` must be `MEASURES` keys or ``text``; a null result passes."""

    name: str
    test: Callable[..., Column]

    @property
    def inputs(self) -> list[str]:
        """The predicate's parameter names."""
        return list(inspect.signature(self.test).parameters)

    def rejects(self, columns: Mapping[str, Column]) -> Column:
        """Return whether the rule rejects a row, given its input columns by name."""
        return coalesce(self.test(*(columns[name] for name in self.inputs)), lit(False))


TOO_SHORT = Rule("too_short", lambda n_words: n_words < 20)
REPETITIVE = Rule(
    "repetitive", lambda n_repeat_words, n_words: 100 * n_repeat_words > 30 * n_words
)

# Based on Rae et al. (2021), excluding the English-specific rules.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        lambda word_chars, n_words: ~word_chars.between(3 * n_words, 12 * n_words),
    ),
    Rule("symbols", lambda n_symbols, n_words: 10 * n_symbols > n_words),
    Rule("repeated_lines", lambda n_dup_lines, n_lines: 2 * n_dup_lines > n_lines),
    Rule("shouting", lambda n_capitals, word_chars: 2 * n_capitals > word_chars),
    Rule(
        "few_letters",
        lambda n_letterless_words, n_words: 100 * n_letterless_words > 30 * n_words,
    ),
)


class RuleProfile(NamedTuple):
    """The count of sampled documents that fail the same rules, with their total nanoseconds per rule and measure."""

    broken: Sequence[bool]
    n_docs: int
    rule_times: Sequence[int]
    measure_times: Mapping[str, int]


def _measure_column(name: str) -> Column:
    return MEASURES[name](text_or_empty()).cast("bigint")


def _with_timings(columns: Sequence[Column]) -> Column:
    """Return an array of each column's ``value`` and evaluation ``time``, measured with the JVM's ``System.nanoTime``."""

    def with_timestamp(value: Column) -> Column:
        now = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
        return struct(value.alias("value"), now.alias("time"))

    def to_durations(timestamped: Column) -> Column:
        tail = F.slice(timestamped, 2, len(columns))
        return transform(
            tail, lambda x, i: x.withField("time", x["time"] - timestamped[i]["time"])
        )

    return let(array(*map(with_timestamp, [lit(None), *columns])), to_durations)


def _profile_rules(sample_df: DataFrame, rules: Sequence[Rule]) -> list[RuleProfile]:
    """Evaluate and time every rule on every sampled row, grouping rows by the rules they fail."""
    measure_names = [
        name for name in MEASURES if any(name in rule.inputs for rule in rules)
    ]
    measures = col("measures")
    rule_results = col("verdicts")
    columns = {
        "text": text_or_empty(),
        **{name: measures[i]["value"] for i, name in enumerate(measure_names)},
    }

    def sum_times(timings: Column, count: int) -> Column:
        return array(*(F.sum(timings[i]["time"]) for i in range(count)))

    profiles_df = (
        sample_df.withColumn(
            "measures", _with_timings([_measure_column(name) for name in measure_names])
        )
        .withColumn(
            "verdicts", _with_timings([rule.rejects(columns) for rule in rules])
        )
        .groupBy(rule_results["value"])
        .agg(
            F.count("*"),
            sum_times(rule_results, len(rules)),
            sum_times(measures, len(measure_names)),
        )
    )
    return [
        RuleProfile(*row[:3], dict(zip(measure_names, row[3])))
        for row in profiles_df.collect()
    ]


def order_rules(
    rules: Sequence[Rule],
    profiles: Sequence[RuleProfile],
    precomputed: Collection[str] = (),
) -> list[Rule]:
    """Order rules greedily by rejections per unit of cost among the documents not yet rejected.

    A rule's cost covers its predicate and any measures that aren't `precomputed` or needed by an earlier
    rule. Rules that reject none of the remaining documents come last, cheapest first.
    """
    order, remaining, computed = [], list(profiles), {"text", *precomputed}

    def estimate_cost(rule_index: int, subset: Sequence[RuleProfile]) -> int:
        missing = set(rules[rule_index].inputs) - computed
        return sum(
            profile.rule_times[rule_index]
            + sum(profile.measure_times[name] for name in missing)
            for profile in subset
        )

    def score_rule(rule_index: int) -> tuple[float, int]:
        n_rejected = sum(
            profile.n_docs for profile in remaining if profile.broken[rule_index]
        )
        return n_rejected / max(
            estimate_cost(rule_index, remaining), 1
        ), -estimate_cost(rule_index, profiles)

    while len(order) < len(rules):
        order.append(
            max((i for i in range(len(rules)) if i not in order), key=score_rule)
        )
        remaining = [profile for profile in remaining if not profile.broken[order[-1]]]
        computed.update(rules[order[-1]].inputs)
    return [rules[i] for i in order]


def _first_failed_rule(rules: Sequence[Rule], columns: Mapping[str, Column]) -> Column:
    """Return the name of the first failed rule, or null. Each measure is computed lazily and at most once."""
    if not rules:
        return lit(None).cast("string")
    if missing := next((name for name in rules[0].inputs if name not in columns), None):
        return let(
            _measure_column(missing),
            lambda value: _first_failed_rule(rules, {**columns, missing: value}),
        )
    return when(rules[0].rejects(columns), rules[0].name).otherwise(
        _first_failed_rule(rules[1:], columns)
    )


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``rejected_by`` (the first rule in the cascade that a document fails) and a boolean ``kept`` column.

    The measures named in `report` are also added as columns; they are computed for every row and
    reused by the rules. Rule order is chosen from a sample of about `sample_rows` rows, and every row
    is evaluated on its full text. A null text is treated as empty and is too short. Rows are evaluated
    independently, so ids, duplicates and other columns don't affect the result. An empty input leaves
    the rule order unchanged.

    Texts over a megabyte produce the same result in bounded memory. All their measures are computed
    in chunks before the cascade runs, and they are excluded from the sample.
    """
    is_long = is_long_text(text_or_empty())
    n_docs, n_long = docs.agg(F.count("*"), count_if(is_long)).first()
    regular_df = docs.where(~is_long) if n_long else docs
    sample_df = regular_df.select("text").sample(
        min(1.0, sample_rows / max(n_docs - n_long, 1)), seed=0
    )
    ordered_rules = order_rules(rules, _profile_rules(sample_df, rules), report)
    _log.info("the cascade runs %s", ", ".join(rule.name for rule in ordered_rules))

    def get_rejection_reason(precomputed: Collection[str]) -> Column:
        return _first_failed_rule(
            ordered_rules,
            {"text": text_or_empty(), **{name: col(name) for name in precomputed}},
        )

    evaluated_df = regular_df.withColumns(
        {name: _measure_column(name) for name in report}
    ).withColumn("rejected_by", get_rejection_reason(report))
    if n_long:
        long_df = with_chunked_measures(
            wrap_rows(docs.where(is_long), text=col("text"))
        )
        report_columns = {name: col(name) for name in report}
        evaluated_df = evaluated_df.union(
            unwrap_rows(
                long_df, **report_columns, rejected_by=get_rejection_reason(MEASURES)
            )
        )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule in `judge`, with their columns unchanged."""
    evaluated_df = judge(docs.select(struct("*").alias("row"), "text"), rules)
    # Avoid a filter: predicate pushdown would move it below any repartition and run the cascade in fewer tasks.
    return evaluated_df.select(inline(when(col("kept"), array("row"))))
