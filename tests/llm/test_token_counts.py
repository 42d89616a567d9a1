"""Test that token counts match the tokenizer libraries regardless of how texts are split and batched."""

import json
from functools import cache
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crankwatch.llm.batches import split_by_size
from crankwatch.llm.token_counts import with_token_counts
from crankwatch.llm.vocabularies import Encoder, VocabularyFile
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(VocabularyFile(name))


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=tokenizer_path(name)
                ).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 1)]
    docs_df = with_clashing_columns(documents(spark, texts), "n_tokens", "n_bytes")
    rows = collect_sorted(
        with_token_counts(docs_df, name, piece_chars=20, batch_bytes=300)
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(
        name, [text or "" for text in texts]
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert {row.key for row in rows} == {"clash"}


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(fragments=st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_splitting_at_every_safe_boundary_preserves_tokens(name, fragments):
    text = "".join(fragments)
    expected_tokens, *encoded_pieces = encoder(name).encode(
        [text, *encoder(name).pieces(text, 1)]
    )
    assert encoder(name).can_cut
    assert expected_tokens == [token for piece in encoded_pieces for token in piece]


def test_text_is_not_split_when_splitting_would_change_tokens(tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_path(TOKENIZER_FILES[0])).read_text())
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (tmp_path / "marked.json").write_text(json.dumps(tokenizer_config))
    assert list(encoder(str(tmp_path / "marked.json")).pieces("one two three", 1)) == [
        "one two three"
    ]


def test_batches_are_split_by_size():
    sizes = [4, 4, 1, 20, 0, 0, 9, 2]
    assert [sizes[batch_slice] for batch_slice in split_by_size(sizes, 9)] == [
        [4, 4, 1],
        [20],
        [0, 0, 9],
        [2],
    ]


def test_invalid_utf8_bytes_are_tokenized_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    row = (
        with_token_counts(docs_df, TOKENIZER_FILES[0])
        .select("n_bytes", "n_tokens")
        .first()
    )
    assert tuple(row) == (3, *reference_token_counts(TOKENIZER_FILES[0], ["a\ufffdb"]))
