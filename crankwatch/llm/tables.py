"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and text of every document."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
