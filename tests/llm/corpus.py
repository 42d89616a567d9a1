"""Synthetic texts and helpers for building small test DataFrames."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crankwatch.llm.tables import SCHEMAS
from crankwatch.llm.vocabularies import TOKENIZER_DIR_ENV_VAR
from crankwatch.operators.frames import create_local_df
from crankwatch.sources.tables import table_path

_SYLLABLES = ["ka", "lo", "min", "ter", "su", "vé", "ra", "ßo", "pin", "du", "el", "or"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "word",
    "It's 12,345.6 o'clock, isn't it?  Two  spaces\n\n\nand lines \n ",
    "naïve café e\u0301 İstanbul ΟΔΟΣ 世界，你好。 😀😀 \u00a0 \u2003x\u0085y \x1c! \x00",
    "before<|endoftext|>after <|startoftext|> <s> </s> <|ENDOFTEXT|>",
    "a" * 3000,
]

# Fragments that tokenizers treat specially. Tests concatenate them at random.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u1680",
        "\u2003",
        "\u205f",
        "\u3000",
    ),
    *("a", "It", " international", " ization", "9", "é", "\u0301", "世"),
    *("'s", "'", ".", ",", "/", "_", "，", "▁", "<|endoftext|>", "</s>"),
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)

    def next_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "a"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    words = [next_word() for _ in range(n_words)]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of zero-based ``doc_id`` and ``text``, with at most three partitions."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in ("fields", "row", "key", "input0", *names)}
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


def run_statement(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(statement).arrow())
