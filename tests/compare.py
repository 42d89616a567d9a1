"""Helpers for comparing Spark results with DuckDB and pandas, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crankwatch.plans.catalog import load_shared_ctes
from crankwatch.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return to_pandas(pa.table(connection.sql(statement).arrow()))


def view(data_dir: str, statement: str) -> pd.DataFrame:
    """Call ``run_sql`` with the shared CTEs prepended to the statement."""
    return run_sql(data_dir, load_shared_ctes() + statement)


def to_pandas(result: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark or Arrow result to a pandas DataFrame with timezone-naive UTC timestamps."""
    if isinstance(result, pd.DataFrame):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, including duplicates, in any row order. Floats are compared with a tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in expected.columns
        if "f" in (expected[name].dtype.kind, actual[name].dtype.kind)
    ]
    sort_cols = [
        name for name in expected.columns if name not in float_cols
    ] + float_cols

    def sort_rows(df: pd.DataFrame) -> pd.DataFrame:
        df = df.reset_index(drop=True)
        return df.loc[
            df.round({name: 6 for name in float_cols}).sort_values(sort_cols).index
        ].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        sort_rows(actual),
        sort_rows(expected),
        check_dtype=False,
        rtol=1e-9,
        atol=tolerance,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with untruncated filters, columns and partitions."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a query and count the rows its scans decode before filtering. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute a query and return the number of rows written by each shuffle, last shuffle first."""

    def collect_counts(node) -> list[int]:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return collect_counts(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if name == "ShuffleExchangeExec"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def count_bytes_read(df: DataFrame) -> int:
    """Execute a query and count the bytes it reads from files. No other query may run concurrently.

    Vectored reads are temporarily disabled because Hadoop's counters do not include them.
    """
    spark = df.sparkSession
    vectored_io_conf = "parquet.hadoop.vectored.io.enabled"

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    spark.conf.set(vectored_io_conf, "false")
    try:
        bytes_before = get_total_bytes_read()
        df.write.format("noop").mode("append").save()
        return get_total_bytes_read() - bytes_before
    finally:
        spark.conf.unset(vectored_io_conf)


def count_listed_files(spark: SparkSession) -> int:
    """Return the cumulative number of files Spark has listed for its scans."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Map the relative path of each data file under ``directory`` to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("part-*")
    }
