"""Tests for the quality metrics against a pure Python reference, and for rule ordering in the cascade."""

import random
import re
from collections import Counter

from pyspark.sql import Row
from pyspark.sql.functions import array_contains, lit, raise_error, sequence, when

from crankwatch.llm import quality_rules
from crankwatch.llm.quality_rules import (
    BASE_RULES,
    RULES,
    CascadeStep,
    drop_rejected,
    order_rules,
    plan_cascade,
    with_rule_verdicts,
)
from crankwatch.llm.queries import rule_verdicts
from crankwatch.llm.tables import read_table
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)

STEPS_IN_DECLARED_ORDER = [
    CascadeStep(name, condition, 1, 0)
    for name, condition in {**BASE_RULES, **RULES}.items()
]


def brute_force(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "#😀 ", "\r\n", "\x0b"], k=size))
        for size in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 9,
        generate_text(30_000, 1) + generate_text(500, 1),
        "go " * 30_000,
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "n_words", "kept", "rejected_by"
    )
    verdicts_df = with_rule_verdicts(docs, plan_cascade(docs, sample_rows=50))
    rows = collect_sorted(verdicts_df)
    actual = [
        (
            r.n_words,
            r.word_chars,
            r.n_symbols,
            r.n_dup_lines,
            r.n_repeat_words,
            r.base_failed,
        )
        for r in rows
    ]
    assert actual == [brute_force(text or "") for text in texts]
    assert not any(row.kept and row.base_failed for row in rows)
    assert [(row.text, row.row) for row in rows] == [(text, "clash") for text in texts]


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    words = generate_text(60, 1).split()
    lines = [" ".join(words[start : start + 6]) for start in range(0, 60, 6)]
    # Synthetic, deliberately low-quality texts, keyed by the rule that should reject them (None if valid).
    cases = {
        None: generate_text(20, 1),
        "too_few_words": generate_text(19, 1),
        "repeated_passages": " ".join(words + words[:20]),
        "odd_word_length": " ".join(word * 4 for word in words),
        "many_symbols": " #".join(words),
        "repeated_lines": "\nmenu\n".join(lines),
        "mostly_capitals": generate_text(60, 1).upper(),
        "mostly_digits": " ".join(f"n{number}" for number in range(1000, 1060)),
        "words_without_letters": " -- ".join(words),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "truncated_lines": "…\n".join(lines),
        "placeholder_text": f"Lorem ipsum {generate_text(60, 1)}",
        "broken_encoding": "\ufffd ".join(words),
    }
    docs = documents(spark, cases.values())
    for cascade in (STEPS_IN_DECLARED_ORDER, STEPS_IN_DECLARED_ORDER[::-1]):
        assert [
            row.rejected_by for row in collect_sorted(with_rule_verdicts(docs, cascade))
        ] == list(cases)
        assert drop_rejected(docs, cascade).collect() == [(0, cases[None])]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = dict.fromkeys(["slow", "idle", "twin", "broad", "narrow"], "false")
    costs = [100, 3, 2, 1, 4]
    patterns = {
        (True, False, True, True, False): 50,
        (False, False, False, False, True): 10,
        (True, *[False] * 4): 20,
    }
    outcomes = [
        Row(rejects=rejects, n=n, times=[cost * n for cost in costs])
        for rejects, n in patterns.items()
    ]
    assert [step.name for step in order_rules(rules, outcomes)] == [
        "broad",
        "narrow",
        "slow",
        "twin",
        "idle",
    ]


def test_metric_cost_is_attributed_to_first_rule_that_uses_it():
    rules = {
        "windows": "n_repeat_words > 9",
        "same_windows": "n_repeat_words = 8",
        "plain": "false",
        "dear": "false",
    }
    rule_costs = [1, 1, 10, 500]
    outcomes = [
        Row(rejects=[n == rule_index for n in range(4)], n=1, times=rule_costs)
        for rule_index in range(4)
    ]
    cascade = order_rules(rules, outcomes, {"n_repeat_words": 4 * 100})
    expected = [("plain", 10), ("windows", 101), ("same_windows", 1), ("dear", 500)]
    assert [(step.name, step.nanoseconds) for step in cascade] == expected


def test_filtering_skips_word_windows_for_already_rejected_text(spark, monkeypatch):
    def raise_on_spam(words):
        return when(
            array_contains(words, "spam"), raise_error("windows were built")
        ).otherwise(0)

    monkeypatch.setattr(quality_rules, "_repeat_words", raise_on_spam)
    docs = with_clashing_columns(
        documents(spark, ["spam " * 30, generate_text(30, 1), None]), "n_words"
    ).repartition(1)
    assert drop_rejected(
        docs,
        [CascadeStep("spam", "contains(text, 'spam')", 1, 1), *STEPS_IN_DECLARED_ORDER],
    ).collect() == [docs.where("doc_id = 1").first()]


def test_window_hash_collisions_are_resolved_by_comparing_words(spark):
    words = random.Random(2).choices("ab", k=300)
    windows = [words[start : start + 8] for start in range(293)]
    # This mask leaves only two bits of the hash, which forces collisions.
    starts = quality_rules._find_repeated_window_starts(
        lit(words), sequence(lit(1), lit(293)), lit(2**62 - 1)
    )
    expected = [
        start for start, window in enumerate(windows, 1) if windows.count(window) > 1
    ]
    assert spark.range(1).select(starts).first()[0] == expected


def test_costs_and_selectivities_are_measured(spark):
    docs = documents(
        spark,
        [f"{generate_text(30, seed)} {'spam' * (seed % 2)}" for seed in range(100)],
    ).repartition(1)
    rules = {
        "costly": "contains(concat(sha2(repeat(text, 20000), 512), text), 'spam')",
        "cheap": "endswith(text, 'spam')",
    }
    cascade = plan_cascade(docs, rules)
    assert (cascade[0].name, cascade[0].selectivity, cascade[-1].name) == (
        "cheap",
        0.5,
        "costly",
    )


def test_cascade_short_circuits_after_rejection(spark):
    cascade = [
        STEPS_IN_DECLARED_ORDER[0],
        CascadeStep("trap", "raise_error(text) IS NULL", 1, 0),
    ]
    assert not with_rule_verdicts(documents(spark, ["short"]), cascade).first().kept


def test_verdicts_match_quality_labels_without_python_udfs(spark, larger_sample_dir):
    verdicts_df = rule_verdicts(spark, larger_sample_dir)
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    labelled_rows = verdicts_df.join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    ).collect()
    is_correct = [
        row.kept == bool(row.quality) for row in labelled_rows if not row.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
