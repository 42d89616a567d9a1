"""Track uploads that failed to parse, with the error reason, its location and the later upload that repaired it."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.storage import OBJECT_KEY
from crankwatch.jobs.file_store import VERSION_ORDER
from crankwatch.jobs.uploads import key_partition_date
from crankwatch.operators.running import with_following_min
from crankwatch.operators.slices import with_slices
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.uploads import diagnose_files
from crankwatch.staging import StagingArea

_UPLOAD_OUTCOME_FIELDS = (
    "upload_id bigint, engine_id string, bucket_name string, object_key string, uploaded_at timestamp, "
    "size_bytes bigint, reason string, bad_line_no bigint, bad_sensor string"
)


class FailureTracker:
    """Records the outcome of every file version in ``upload_outcomes``, and failed versions in ``failures``.

    A failure is repaired by the next successful version of the same object key. Versions are ordered by upload
    time even if they arrive late, so failure records are recomputed for every key in an incoming batch.
    """

    def __init__(self, spark: SparkSession, output: str):
        outcome_schema = f"{_UPLOAD_OUTCOME_FIELDS}, outcome string, key_day string"
        failure_schema = f"{_UPLOAD_OUTCOME_FIELDS}, repaired_by bigint, repaired_at timestamp, key_day string"
        self.outcomes = PartitionedTable(
            spark, f"{output}/upload_outcomes", outcome_schema, shard_by=OBJECT_KEY
        )
        self.failures = PartitionedTable(
            spark, f"{output}/failures", failure_schema, shard_by=OBJECT_KEY
        )

    def add(self, uploads: DataFrame) -> None:
        """Record upload outcomes idempotently. ``uploads`` must include a ``size_bytes`` column."""
        outcomes = diagnose_files(uploads).selectExpr(
            "*",
            "if(reason IS NULL, 'success', 'failed') AS outcome",
            f"{key_partition_date('object_key')} AS key_day",
        )
        with StagingArea(uploads.sparkSession) as staging:
            incoming = staging.stage(outcomes)
            self.outcomes.upsert(incoming, ["upload_id"])
            affected_keys = incoming.select(*OBJECT_KEY).distinct()
            versions = staging.stage(
                self.outcomes.read_around(incoming).join(
                    affected_keys, list(OBJECT_KEY), "left_semi"
                )
            )
            if not versions.filter("reason IS NOT NULL").isEmpty():
                self.failures.upsert(
                    _with_repairs(versions).filter("reason IS NOT NULL"), ["upload_id"]
                )

    def read(self) -> DataFrame:
        return self.failures.read().drop("key_day")


def _with_repairs(versions: DataFrame) -> DataFrame:
    sliced = with_slices(versions, OBJECT_KEY, VERSION_ORDER, has_copies=False)
    success_expr = "if(reason IS NULL, struct(uploaded_at, upload_id), NULL)"
    return with_following_min(
        sliced, OBJECT_KEY, VERSION_ORDER, success_expr
    ).selectExpr(
        "*",
        "later_min.upload_id AS repaired_by",
        "later_min.uploaded_at AS repaired_at",
    )
