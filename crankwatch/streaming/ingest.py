"""Streaming ingestion of live readings and uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.storage import has_prefix
from crankwatch.jobs.failures import FailureTracker
from crankwatch.jobs.revisions import RevisionLog
from crankwatch.jobs.uploads import ProcessedFiles
from crankwatch.session import run_concurrently
from crankwatch.settings import DEFAULT_SPECS, Specs
from crankwatch.sinks.lake import RAW_PREFIX
from crankwatch.sources.tables import SCHEMAS, filter_timestamped
from crankwatch.streaming.job import ROW_DAY_EXPR, AppendOnlyTable, StreamJob


class ReadingIngest(StreamJob):
    """Writes deduplicated readings to ``readings``, partitioned by day. Rows with no timestamp go to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.readings = AppendOnlyTable(
            spark,
            f"{output}/readings",
            f"{SCHEMAS['engine_readings']}, reading_date date",
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{output}/quarantine",
            f"{SCHEMAS['engine_readings']}, received_date date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr("*", f"{ROW_DAY_EXPR} AS reading_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        null_ts_rows = batch.filter("ts IS NULL").withColumnRenamed(
            "reading_date", "received_date"
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.append(
                self.readings.unseen(filter_timestamped(batch), batch_id), batch_id
            ),
            lambda: self.quarantine.append(
                self.quarantine.unseen(null_ts_rows, batch_id), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.readings.read()


class UploadProcessor(StreamJob):
    """Enriches the files that arrive under ``input_prefix``; a newer version of a file replaces the previous one."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Specs = DEFAULT_SPECS,
        input_prefix: str = f"{RAW_PREFIX}/",
    ):
        super().__init__(spark, output, specs)
        self.input_prefix = input_prefix
        self.store = ProcessedFiles(spark, output, specs=specs)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_prefix(self.input_prefix))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.add(batch)

    def result(self) -> DataFrame:
        return self.store.manifest.read()


class UploadReprocessor(UploadProcessor):
    """Processes uploads and logs the differences between consecutive versions of a file in ``changes``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Specs = DEFAULT_SPECS,
        input_prefix: str = f"{RAW_PREFIX}/",
    ):
        super().__init__(spark, output, specs, input_prefix)
        self.revisions = RevisionLog(spark, output, specs)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark, lambda: self.store.add(batch), lambda: self.revisions.add(batch)
        )

    def result(self) -> DataFrame:
        return self.revisions.read()


class UploadAuditor(UploadProcessor):
    """Processes uploads, records the outcome of every file version, and tracks failures in ``ledger``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Specs = DEFAULT_SPECS,
        input_prefix: str = f"{RAW_PREFIX}/",
    ):
        super().__init__(spark, output, specs, input_prefix)
        self.ledger = FailureTracker(spark, output)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_with_size = batch.selectExpr(
            "*", "bigint(octet_length(file_text)) AS size_bytes"
        )
        run_concurrently(
            self.spark,
            lambda: self.store.add(batch),
            lambda: self.ledger.add(batch_with_size),
        )

    def result(self) -> DataFrame:
        return self.ledger.read()
