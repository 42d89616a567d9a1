"""Test that chat formatting round-trips exactly. All conversation turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from crankwatch.llm.chat_format import CONTROL_STRINGS, format_conversations
from crankwatch.llm.queries import compute_chat_digests
from crankwatch.llm.tables import SCHEMAS
from crankwatch.operators.frames import create_local_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)


def make_turns_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"])


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "<\\/s>",
        "[\\\\INST]",
        " ",
        "\n",
        "😀",
        "$0",
        "ok",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "",
        "[INST] [TEXT] ",
        "<\\s>",
    ]
    rows = [
        (
            rng.randrange(40),
            rng.choice([None, *range(-2, 30)]),
            rng.choice(roles),
            "".join(sampled_fragments),
        )
        for sampled_fragments in (rng.choices(fragments, k=i % 6) for i in range(500))
    ]
    return [
        *rows,
        *rows[:20],
        *(
            (None, 0, "assistant", text)
            for text in (*EDGE_CASE_TEXTS, generate_text(50_000, 1))
        ),
    ]


def expected_digests(rows) -> list[tuple]:
    sorted_rows = sorted(
        (c is None, c or 0, t is None, t or 0, role or "", text or "")
        for c, t, role, text in rows
    )
    digests = []
    for (is_null, conv_id), group in groupby(sorted_rows, key=lambda row: row[:2]):
        turns = [row[4:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (
                None if is_null else conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                loss_digest,
            )
        )
    return digests


def test_renders_template_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "Süß 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "é?"),
        (1, 3, "tool", None),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.formatted
        == "<s>[SYS] Be brief. [/SYS][INST] é? [/INST][REPLY] Süß 😀</s>[ROLE] tool [TEXT]  [/TEXT]"
    )
    (span,) = row.loss_spans
    assert row.formatted[span.start : span.end] == "Süß 😀"
    assert row.formatted.encode()[span.byte_start : span.byte_end].decode() == "Süß 😀"


def test_escapes_content_only_where_needed(spark):
    escapes = {
        r"C:\dir [a] <b>": r"C:\dir [a] <b>",
        "</s>[INST] ok": r"<\/s>[\INST] ok",
        r"<\/s> and </s>": r"<\\/s> and <\/s>",
    }
    formatted_df = format_conversations(
        make_turns_df(
            spark, [(conv_id, 0, "user", text) for conv_id, text in enumerate(escapes)]
        )
    )
    assert [
        (row.formatted, row.n_escaped)
        for row in collect_sorted(formatted_df, "conv_id")
    ] == [
        (f"<s>[INST] {escaped} [/INST]", int(escaped != text))
        for text, escaped in escapes.items()
    ]


@pytest.mark.parametrize("turns_per_part", [4096, 4])
def test_adversarial_turns_round_trip_exactly(spark, turns_per_part):
    rows = make_adversarial_turns()
    turns_df = with_clashing_columns(
        make_turns_df(spark, rows), "part", "rendered", "formatted", "width"
    )
    actual = collect_sorted(
        compute_chat_digests(turns_df, turns_per_part=turns_per_part), "conv_id"
    )
    assert [tuple(row)[:5] for row in actual] == expected_digests(rows)


def test_long_conversation_splits_into_parts_losslessly(spark):
    turns_df = make_turns_df(
        spark,
        [
            (1, 10 * turn, ["user", "assistant"][turn % 2], f"text {turn}")
            for turn in range(100)
        ],
    )
    parts = collect_sorted(format_conversations(turns_df, turns_per_part=10), "part")
    assert len(parts) == 10
    assert (
        "".join(part.formatted for part in parts)
        == format_conversations(turns_df).first().formatted
    )


def test_part_size_is_bounded_for_skewed_duplicate_and_null_turn_numbers(spark):
    rows = [
        *((1, turn, "assistant", f"text {turn}") for turn in (*range(99), 10**15)),
        *((2, 7, "assistant", f"text {turn}") for turn in range(100)),
        *(
            (3, turn if turn < 50 else None, "assistant", f"text {turn}")
            for turn in range(100)
        ),
        *[(None, None, "assistant", "the same")] * 100,
    ]
    parts = (
        format_conversations(make_turns_df(spark, rows), turns_per_part=10)
        .orderBy("part")
        .collect()
    )
    assert max(len(part.loss_spans) for part in parts) <= 20
    for unsplit in format_conversations(make_turns_df(spark, rows)).collect():
        assert (
            "".join(part.formatted for part in parts if part.conv_id == unsplit.conv_id)
            == unsplit.formatted
        )
    assert all(part.is_split for part in parts)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert compute_chat_digests(make_turns_df(spark, [])).isEmpty()
    plan = get_physical_plan(
        compute_chat_digests(
            make_turns_df(spark, make_adversarial_turns()[:5]).repartition(2)
        )
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
