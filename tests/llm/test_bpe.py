"""Test that encoding with chunk reuse matches running the reference tokenizer on the full text."""

from array import array
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from crankwatch.llm.bpe import (
    ChunkEncoder,
    stage_shared_chunks,
    with_decoded_text,
    with_token_ids,
)
from crankwatch.llm.chunking import find_chunk_boundaries
from crankwatch.llm.vocabularies import VocabularyFile
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def chunk_encoder(name: str) -> ChunkEncoder:
    return ChunkEncoder(VocabularyFile(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, chunk_bytes, cramped",
    [
        (TOKENIZER_FILES[0], 16, False),
        (TOKENIZER_FILES[0], 512, True),
        (TOKENIZER_FILES[1], 5, False),
    ],
)
def test_encoding_and_decoding_match_reference(
    spark, cramped_spark, alongside, name, chunk_bytes, cramped
):
    def check(name, chunk_bytes, cramped):
        shared_text = generate_text(400, 1) + "".join(EDGE_CASE_TEXTS[1:])
        texts = [
            *EDGE_CASE_TEXTS * 2,
            *(
                generate_text(seed, seed) + shared_text + generate_text(9, seed)
                for seed in range(9)
            ),
            generate_text(30_000, 2),
        ]
        docs_df = with_clashing_columns(
            documents(cramped_spark if cramped else spark, texts), "token_ids", "chunks"
        )
        rows = collect_sorted(
            with_decoded_text(
                with_token_ids(docs_df, name, chunk_bytes=chunk_bytes), name
            )
        )
        expected = [reference_token_ids(name, text) for text in texts]
        assert [row.token_ids for row in rows] == expected
        assert [row.decoded_text for row in rows] == library(name).decode_batch(
            expected, skip_special_tokens=False
        )
        assert [(row.text, row.chunks) for row in rows] == [
            (text, "clash") for text in texts
        ]

    alongside(check)


def test_token_ids_match_reference_when_shared_text_lookup_exceeds_broadcast_limit(
    screening_spark,
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(30, seed % 300) for seed in range(500))]
    rows = collect_sorted(
        with_token_ids(
            documents(screening_spark, texts), TOKENIZER_FILES[0], chunk_bytes=64
        )
    )
    assert [row.token_ids for row in rows] == [
        reference_token_ids(TOKENIZER_FILES[0], text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(fragments=st.lists(st.sampled_from(FRAGMENTS), max_size=30), data=st.data())
def test_stitching_matches_reference_for_arbitrary_chunk_boundaries(
    name, fragments, data
):
    text = "".join(fragments)
    boundaries = sorted(
        {0, len(text), *data.draw(st.lists(st.integers(0, len(text)), max_size=6))}
    )
    chunks = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    packed_ids = chunk_encoder(name).memo.encode(chunks)
    assert [list(array("H", ids)) for ids in packed_ids] == [
        reference_token_ids(name, chunk) for chunk in chunks
    ]
    assert list(
        chunk_encoder(name).stitch(list(zip(chunks, packed_ids)))
    ) == reference_token_ids(name, text)


def test_chunk_boundaries_are_shift_invariant():
    passage = generate_text(2000, 1).encode()
    prefix = generate_text(33, 2).encode()
    base_ends, empty_ends, shifted_ends = find_chunk_boundaries(
        [passage, b"", prefix + passage], 128
    )
    assert empty_ends == [] and base_ends[-1] == len(passage) and len(base_ends) > 50
    assert (
        base_ends[3:]
        == [end - len(prefix) for end in shifted_ends][-len(base_ends) + 3 :]
    )
    assert all(passage[:end].decode() for end in base_ends)


def test_shared_chunks_are_staged_for_every_document_containing_them(spark):
    passage = generate_text(3000, 1)
    docs_df = documents(
        spark,
        [
            f"{generate_text(50, 2)} {passage}",
            f"{passage} {generate_text(50, 3)}",
            generate_text(3000, 4),
        ],
    )
    shared_df = stage_shared_chunks(
        docs_df.toDF("text_key", "text"), VocabularyFile(TOKENIZER_FILES[0]), 256
    )
    covered_bytes = {
        row.text_key: sum(chunk.length for chunk in row.chunks)
        for row in shared_df.collect()
    }
    assert set(covered_bytes) == {0, 1}
    assert min(covered_bytes.values()) > 0.9 * len(passage.encode())


def test_null_ids_decode_to_empty_string(spark):
    df = spark.range(1).select(
        expr("explode(array(NULL, array(), array(320, NULL)))").alias("token_ids")
    )
    assert [
        row.decoded_text for row in with_decoded_text(df, TOKENIZER_FILES[0]).collect()
    ] == ["", "", "a</w>"]
