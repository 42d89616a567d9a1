"""Fixtures for edge-case and empty corpus tables, and Spark sessions with low broadcast and batch size limits."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crankwatch.llm import packing
from crankwatch.llm.tables import SCHEMAS
from crankwatch.settings import BROADCAST_BYTES
from crankwatch.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def _write_tables(data_dir, tables: dict[str, list[tuple]]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="session")
def screening_spark(spark) -> SparkSession:
    """Return a session whose broadcast limit fits a Bloom filter of thousands of keys, but not a 200-row lookup."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "8500")
    return session


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200, 1),
        generate_text(200, 1),
        generate_text(200, 1) + " more",
        generate_text(20_000, 2),
        generate_text(30, 3),
    ]
    html = generate_text(300, 4)
    tables = {
        "documents": [
            (i, text, [None, "en"][i % 2], [None, "a", "b"][i % 3], i % 5 or None)
            for i, text in enumerate(texts)
        ],
        "labels": [(i, [0, 1, None][i % 3], None) for i in range(len(texts) + 2)],
        "benchmark": [
            (1, generate_text(30, 3)),
            (10, generate_text(15, 1)),
            (10, "WORD"),
            (2, generate_text(12, 1)),
            (3, None),
            (4, "?!"),
        ],
        "pages": [
            (1, None, None),
            (2, "", ""),
            (3, "http://a.example/", html),
            (4, "http://a.example/", html),
        ],
    }
    return _write_tables(tmp_path_factory.mktemp("odd_corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture
def portioning_spark(spark, monkeypatch) -> SparkSession:
    """Return a session that simulates oversized buckets: each chunk's output for a bucket is a separate batch."""
    monkeypatch.setattr(packing, "_PORTION_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    return session
