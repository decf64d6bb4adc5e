"""Quality rules, run as a short-circuit cascade of built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. To minimise cost, rules
with the most rejections per unit of cost run first. Rejection rate and cost are estimated on a sample. The
order affects which rule is reported as failed, but never whether a document is kept.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    get,
    java_method,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from earmark.llm.columns import bind, restore_row, text_or_empty, whole_row, words_of

_WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``fails`` builds its rejection condition from ``text``, ``words`` and the ``quality_metrics``."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleEstimate:
    rule: Rule
    rejected_share: float
    nanoseconds: float


RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 20),
    Rule(
        "repeated_passages",
        lambda doc: 100 * doc["n_repeat_words"] > 30 * doc["n_words"],
    ),
    Rule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    Rule("symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    Rule(
        "word_length",
        lambda doc: ~doc["word_chars"].between(2 * doc["n_words"], 12 * doc["n_words"]),
    ),
    Rule("shouting", lambda doc: 2 * doc["n_capital_runs"] > doc["n_words"]),
    Rule("few_letters", lambda doc: 10 * doc["n_letter_words"] < 6 * doc["n_words"]),
)


def quality_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules, keyed by name. Blank lines are not counted."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}")),
        "n_letter_words": size(F.filter(words, lambda word: word.rlike(r"\p{L}"))),
        "n_lines": size(lines),
        "n_dup_lines": bind(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": bind(words, _words_in_repeated_windows),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Add the metrics named in ``report``, ``kept`` and ``failed_rule`` (null if kept) to ``docs`` (text, ...).

    Null text is treated as empty, which the default rules reject as too short. A null condition does not reject
    a document. Each text is evaluated in full and independently, so duplicate rows get the same result and empty
    input produces empty output. Tied rules keep their input order. Existing columns with the same names as the
    added ones are overwritten.
    """
    metrics_df, rule_inputs = _with_metrics(docs, report)
    failed_rule = when(lit(False), lit(None).cast("string"))
    for estimate in estimate_rules(docs, rules, report=report, sample_rows=sample_rows):
        failed_rule = failed_rule.when(
            estimate.rule.fails(rule_inputs), estimate.rule.name
        )
    return restore_row(
        metrics_df.withColumn("failed_rule", failed_rule),
        **{name: col(name) for name in report},
        kept=col("failed_rule").isNull(),
        failed_rule=col("failed_rule"),
    )


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> list[RuleEstimate]:
    """Estimate each rule's rejection rate and time per document on about ``sample_rows`` documents.

    Results are sorted by rejections per unit of time, highest first. Metrics in ``report`` are computed for every
    document anyway, so they do not count towards a rule's cost.
    """
    if not rules:
        return []
    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    metrics_df, rule_inputs = _with_metrics(sample, report)
    timings = metrics_df.select(
        posexplode(array(*(_timed(rule.fails(rule_inputs)) for rule in rules)))
    )
    means = (
        timings.groupBy("pos")
        .agg(avg("col.rejected"), avg("col.nanoseconds"))
        .collect()
    )
    rule_stats = {idx: (rejection_rate, cost) for idx, rejection_rate, cost in means}
    estimates = [
        RuleEstimate(rule, *rule_stats.get(idx, (0.0, 0.0)))
        for idx, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda est: (
            -est.rejected_share / max(est.nanoseconds, 1),
            est.nanoseconds,
        ),
    )


def _with_metrics(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with the ``report`` metrics as columns, and the input expressions for rules.

    All other metrics are computed on demand.
    """
    words_df = docs.select(
        whole_row(),
        text_or_empty().alias("text"),
        words_of(text_or_empty()).alias("words"),
    )
    metric_exprs = quality_metrics(col("text"), col("words"))
    precomputed = {name: col(name) for name in ("text", "words", *report)}
    return (
        words_df.withColumns({name: metric_exprs[name] for name in report}),
        metric_exprs | precomputed,
    )


def _timed(condition: Column) -> Column:
    """Return a struct with the result of ``condition`` and its evaluation time on the executor."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    rejected = when(condition, 1.0).otherwise(0.0)
    return bind(
        nano_time(),
        lambda start: struct(
            rejected.alias("rejected"), (nano_time() - start).alias("nanoseconds")
        ),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once, including their first occurrence.

    If all window hashes are distinct, no window repeats, so the exact sort and comparison is skipped.
    """
    num_windows = size(words) - _WINDOW_WORDS + 1

    def map_windows(func: Callable[[Column, Column], Column]) -> Column:
        return transform(
            sequence(lit(1), num_windows),
            lambda pos: func(F.slice(words, pos, _WINDOW_WORDS), pos),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            return window["text"].isin(
                get(windows, idx - 1)["text"], get(windows, idx + 1)["text"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda pos, idx: least(pos - get(starts, idx - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = map_windows(lambda window, _: xxhash64(window))
    window_texts = map_windows(
        lambda window, pos: struct(
            concat_ws(" ", window).alias("text"), pos.alias("start")
        )
    )
    exact_count = bind(
        bind(sort_array(window_texts), find_duplicate_starts), count_covered_words
    )
    return (
        when(num_windows < 2, 0)
        .when(size(array_distinct(hashes)) == num_windows, 0)
        .otherwise(exact_count)
    )
