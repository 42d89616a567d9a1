"""A cascade of heuristic quality rules that short-circuits on a document's first failure. Uses only Spark built-ins.

Rules and metrics are profiled on a sample to measure their cost and what each rule rejects. Rules are then ordered
greedily by the remaining documents they reject per unit of cost, including the cost of metrics that no earlier rule
needs. The order affects run time and which rule is reported, but never whether a document is kept.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exists,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crankwatch.llm.columns import (
    let,
    unwrap_input_columns,
    sanitize_text,
    with_struct_fields,
)
from crankwatch.operators.frames import aggregate, filter_without_pushdown

WINDOW_WORDS = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SPACE = r"\x20\x09-\x0D"

# A rule is a SQL predicate on ``text`` and the ``build_text_metrics`` fields that rejects a document when true.
BASE_RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
RULES = {
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "mostly_capitals": r"2 * regexp_count(text, r'\p{Lu}') > word_chars",
    "mostly_digits": r"2 * regexp_count(text, r'[0-9]') > word_chars",
    "words_without_letters": (
        rf"100 * regexp_count(text, r'(?<![^{_SPACE}])[^\p{{L}}{_SPACE}]++(?![^{_SPACE}])') > 40 * n_words"
    ),
    "bullet_lines": r"n_lines > 2 AND 100 * regexp_count(text, r'(?md)^[ \t]*+[-*•‣◦] ') > 90 * n_lines",
    "truncated_lines": r"n_lines > 2 AND 100 * regexp_count(text, r'(?md)(?:\.\.\.|…)[ \t\r]*+$') > 30 * n_lines",
    "placeholder_text": "text RLIKE '[Ll]orem [Ii]psum'",
    "broken_encoding": "100 * regexp_count(text, '\ufffd') > word_chars",
}


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its marginal cost per sampled document and the fraction of documents it rejects."""

    name: str
    condition: str
    nanoseconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    sample_rows: int = 2000,
    text: str = "text",
) -> list[CascadeStep]:
    """Order the base rules and ``rules`` by profiling them on a sample of about ``sample_rows`` documents.

    Rules that reject no additional sampled documents come last, cheapest first. Empty input keeps the original order.
    """
    rules = {**BASE_RULES, **rules}
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    texts = sample.select(sanitize_text(text).alias("text"))
    timed_metrics = array(
        *(
            _with_timing(build_text_metrics(col("text"), [name])[name])
            for name in MEASURES
        )
    )
    metric_exprs = (
        f"taken[{index}].value AS {name}" for index, name in enumerate(MEASURES)
    )
    timed_rules = array(
        *(
            _with_timing(expr(f"coalesce({condition}, false)"))
            for condition in rules.values()
        )
    )
    profiled = (
        texts.withColumn("taken", timed_metrics)
        .selectExpr("*", *metric_exprs)
        .withColumn("trials", timed_rules)
    )

    def sum_durations(column: str, count: int) -> str:
        return f"array({', '.join(f'sum({column}[{i}].stop - {column}[{i}].start)' for i in range(count))})"

    agg_exprs = (
        f"{sum_durations('trials', len(rules))} AS times",
        f"{sum_durations('taken', len(MEASURES))} AS measure_times",
    )
    outcomes = aggregate(
        profiled, ["trials.value AS rejects"], "count(*) AS n", *agg_exprs
    ).collect()
    metric_times = map(sum, zip(*(outcome.measure_times for outcome in outcomes)))
    return order_rules(rules, outcomes, dict(zip(MEASURES, metric_times)))


def _with_timing(value: Column) -> Column:
    start, stop = (
        expr(f"bigint(java_method('java.lang.System', 'nanoTime')) AS {name}")
        for name in ("start", "stop")
    )
    return struct(start, value.alias("value"), stop)


def order_rules(
    rules: Mapping[str, str],
    outcomes: Sequence[Row],
    metric_times: Mapping[str, int] | None = None,
) -> list[CascadeStep]:
    """Order rules greedily by additional rejections per unit of cost.

    Each outcome holds a combination of per-rule ``rejects`` flags, its document count ``n`` and the per-rule ``times``
    for those documents. ``metric_times`` gives the total time spent on each metric across all outcomes.
    """
    sample_size = max(1, sum(outcome.n for outcome in outcomes))
    pending_rules, metric_costs, remaining_outcomes, cascade = (
        dict(enumerate(rules.items())),
        dict(metric_times or {}),
        outcomes,
        [],
    )

    def count_rejected(index: int, subset: Sequence[Row]) -> int:
        return sum(outcome.n for outcome in subset if outcome.rejects[index])

    def estimate_cost(index: int) -> float:
        metric_cost = sum(
            metric_costs.get(name, 0)
            for name in _find_referenced_metrics(pending_rules[index][1])
        )
        return max(
            1.0,
            (metric_cost + sum(outcome.times[index] for outcome in outcomes))
            / sample_size,
        )

    while pending_rules:
        best_index = max(
            pending_rules,
            key=lambda index: (
                count_rejected(index, remaining_outcomes) / estimate_cost(index),
                -estimate_cost(index),
            ),
        )
        cascade.append(
            CascadeStep(
                *pending_rules[best_index],
                estimate_cost(best_index),
                count_rejected(best_index, outcomes) / sample_size,
            )
        )
        metric_costs.update(
            dict.fromkeys(_find_referenced_metrics(pending_rules.pop(best_index)[1]), 0)
        )
        remaining_outcomes = [
            outcome for outcome in remaining_outcomes if not outcome.rejects[best_index]
        ]
    return cascade


def _find_referenced_metrics(condition: str) -> list[str]:
    return [
        name for name in MEASURES if re.search(rf"\b{name}\b", condition, re.IGNORECASE)
    ]


def drop_rejected(
    docs: DataFrame, cascade: Sequence[CascadeStep], *, text: str = "text"
) -> DataFrame:
    """Return the documents that ``with_rule_verdicts`` would keep, with their columns unchanged.

    Each metric is computed only for the documents that reach the first rule that needs it.
    """
    df = docs.select(struct("*").alias("row"), sanitize_text(text).alias("text"))
    for step in cascade:
        if missing_metrics := [
            name
            for name in _find_referenced_metrics(step.condition)
            if name not in df.columns
        ]:
            df = with_struct_fields(
                df, build_text_metrics(col("text"), missing_metrics)
            )
        df = filter_without_pushdown(df, f"({step.condition}) IS NOT TRUE")
    return df.select("row.*")


def with_rule_verdicts(
    docs: DataFrame, cascade: Sequence[CascadeStep], *, text: str = "text"
) -> DataFrame:
    """Add the ``build_text_metrics`` fields, ``base_failed``, ``kept`` and ``rejected_by`` (the first failed rule).

    A null or empty text has no words and is rejected. A value exactly at a threshold passes. Texts are never
    truncated, duplicate rows are evaluated independently, empty input yields empty output, and existing columns with
    the same names are overwritten. Nothing is shuffled. A task processes one text at a time, using about 150 bytes of
    heap per word.
    """
    wrapped = docs.select(struct("*").alias("row"), sanitize_text(text).alias("text"))
    first_failure = when(lit(False), None)
    for step in cascade:
        first_failure = first_failure.when(expr(step.condition), step.name)
    evaluated = (
        with_struct_fields(wrapped, build_text_metrics(col("text")))
        .withColumn("base_failed", expr(" OR ".join(BASE_RULES.values())))
        .withColumn("rejected_by", first_failure.cast("string"))
        .withColumn("kept", col("rejected_by").isNull())
    )
    return unwrap_input_columns(evaluated.drop("text"))


def build_text_metrics(text: Column, metric_names: Sequence[str] = MEASURES) -> Column:
    """Build a struct of the metrics used by the rules, computing only those in ``metric_names``.

    ``n_words`` and ``word_chars`` count the words, split on ASCII whitespace, and their code points. ``n_symbols``
    counts the characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any eight-word window that occurs more than once.
    """

    def build_struct(words: Column, lines: Column) -> Column:
        builders = {
            "n_words": lambda: size(words),
            "word_chars": lambda: length(concat_ws("", words)),
            "n_symbols": lambda: regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": lambda: size(lines),
            "n_dup_lines": lambda: size(lines) - size(array_distinct(lines)),
            "n_repeat_words": lambda: when(
                size(words) > WINDOW_WORDS, _repeat_words(words)
            ).otherwise(0),
        }
        return struct(
            *(builders[name]().cast("long").alias(name) for name in metric_names)
        )

    def bind_if_reused(
        value: Column, is_reused: bool, body: Callable[[Column], Column]
    ) -> Column:
        # Spark keeps a ``let`` value in memory until the next row, which is expensive for the words of a long text.
        return let(value, body) if is_reused else body(value)

    all_words = regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    reuses_words = "n_repeat_words" in metric_names or {"n_words", "word_chars"} <= set(
        metric_names
    )
    return bind_if_reused(
        all_words,
        reuses_words,
        lambda words: bind_if_reused(
            all_lines,
            "n_dup_lines" in metric_names,
            lambda lines: build_struct(words, lines),
        ),
    )


def _repeat_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are stored as hashes to save memory. Most texts have no repeats, so a check for distinct hashes runs first.
    """

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, lit(0), lambda acc, x: acc + x)

    n_windows = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    start_mask = F.pow(lit(2), length(F.bin(n_windows))).cast("long") - 1
    repeated_starts = let(
        start_mask, lambda mask: _find_repeated_window_starts(words, starts, mask)
    )
    return when(
        size(array_distinct(hashes)) < n_windows,
        let(repeated_starts, count_covered_words),
    ).otherwise(0)


def _find_repeated_window_starts(words: Column, starts: Column, mask: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once.

    Each window is encoded as its hash with its start position in the ``mask`` bits, so sorting groups equal windows.
    Words are compared only when hashes match. Non-adjacent entries are searched only on a hash collision.
    """

    def encode_entry(start: Column) -> Column:
        return (
            xxhash64(F.slice(words, start, WINDOW_WORDS)).bitwiseOR(mask) - mask + start
        )

    def decode_start(entry: Column) -> Column:
        return entry.bitwiseAND(mask).cast("int")

    def have_same_hash(left: Column, right: Column) -> Column:
        return left.bitwiseOR(mask).eqNullSafe(right.bitwiseOR(mask))

    def are_duplicates(left: Column, right: Column) -> Column:
        left_words, right_words = (
            F.slice(words, decode_start(entry), WINDOW_WORDS) for entry in (left, right)
        )
        return (
            have_same_hash(left, right) & (left != right) & (left_words == right_words)
        )

    def find_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            neighbors = {
                offset: get(sorted_entries, index + offset) for offset in (-2, -1, 1, 2)
            }
            has_nonadjacent_hash_match = have_same_hash(
                entry, neighbors[-2]
            ) | have_same_hash(entry, neighbors[2])
            has_nonadjacent_duplicate = has_nonadjacent_hash_match & exists(
                sorted_entries, lambda other: are_duplicates(entry, other)
            )
            return (
                are_duplicates(entry, neighbors[-1])
                | are_duplicates(entry, neighbors[1])
                | has_nonadjacent_duplicate
            )

        return F.filter(sorted_entries, has_duplicate)

    return sort_array(
        transform(
            let(sort_array(transform(starts, encode_entry)), find_duplicates),
            decode_start,
        )
    )
