"""A change log of the differences between consecutive versions of uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.enrichment import enrich_files
from crankwatch.analysis.storage import OBJECT_KEY
from crankwatch.functions.health import mean_score
from crankwatch.jobs.file_store import VERSION_ORDER
from crankwatch.jobs.uploads import key_partition_date
from crankwatch.operators.frames import aggregate, stack_expr
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.running import with_preceding_max
from crankwatch.operators.slices import with_slices
from crankwatch.settings import DEFAULT_SPECS, Specs
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.tables import SCHEMAS
from crankwatch.sources.uploads import split_files
from crankwatch.staging import StagingArea

_CHANGE_FIELDS = (
    "upload_id bigint, bucket_name string, object_key string, replaced_upload_id bigint, lines_added bigint, "
    "lines_removed bigint, old_avg_score double, new_avg_score double, key_day string"
)


class RevisionLog:
    """Stores all ``versions`` of each file, and each version's diff against its predecessor in ``changes``.

    A late-arriving version is ordered by upload time, and its successor's diff is recomputed.
    """

    def __init__(self, spark: SparkSession, output: str, specs: Specs = DEFAULT_SPECS):
        self.specs = specs
        schema = f"{SCHEMAS['upload_files']}, key_day string"
        self.versions = PartitionedTable(
            spark, f"{output}/versions", schema, shard_by=OBJECT_KEY
        )
        self.changes = PartitionedTable(
            spark, f"{output}/changes", _CHANGE_FIELDS, shard_by=OBJECT_KEY
        )

    def add(self, uploads: DataFrame) -> None:
        """Upsert the uploads and diff them against adjacent versions only. This operation is idempotent."""
        incoming = uploads.selectExpr(
            "*", f"{key_partition_date('object_key')} AS key_day"
        )
        self.versions.upsert(incoming, ["upload_id"])
        stored_versions = self.versions.read(self.versions.partitions_of(incoming))
        with StagingArea(uploads.sparkSession) as staging:
            pairs = staging.stage(
                _get_affected_version_pairs(stored_versions, incoming)
            )
            self.changes.upsert(self._compared(pairs, stored_versions), ["upload_id"])

    def read(self) -> DataFrame:
        return self.changes.read().drop("key_day")

    def _compared(self, pairs: DataFrame, stored_versions: DataFrame) -> DataFrame:
        unpivot_expr = stack_expr(
            [["upload_id", "1"], ["replaced_upload_id", "-1"]], ["upload_id", "sign"]
        )
        signed_versions = pairs.selectExpr("upload_id AS pair", unpivot_expr)
        files = Lookup(signed_versions, ["upload_id"]).join(stored_versions)
        lines = split_files(files).selectExpr("pair", "sign", "explode(lines) AS cells")
        line_deltas = aggregate(
            lines, ["pair", "array_join(cells, ',') AS line"], "sum(sign) AS surplus"
        )
        diff_counts = aggregate(
            line_deltas,
            ["pair AS upload_id"],
            "sum(greatest(surplus, 0)) AS lines_added",
            "sum(greatest(-surplus, 0)) AS lines_removed",
        )
        mean_scores = aggregate(
            enrich_files(files, self.specs), ["pair", "sign"], f"{mean_score()} AS mean"
        )
        pair_scores = aggregate(
            mean_scores,
            ["pair AS upload_id"],
            "max(if(sign < 0, mean, NULL)) AS old_avg_score",
            "max(if(sign > 0, mean, NULL)) AS new_avg_score",
        )
        return (
            pairs.join(pair_scores, "upload_id")
            .join(diff_counts, "upload_id", "left")
            .fillna(0, diff_counts.columns[1:])
        )


def _get_affected_version_pairs(
    stored_versions: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Pair each version with its predecessor (``replaced_upload_id``) where either one is in ``incoming``."""
    versions = (
        stored_versions.select(*OBJECT_KEY, *VERSION_ORDER, "key_day")
        .join(incoming.select(*OBJECT_KEY).distinct(), list(OBJECT_KEY))
        .join(incoming.selectExpr("upload_id", "true AS is_new"), "upload_id", "left")
    )
    sliced = with_slices(versions, OBJECT_KEY, VERSION_ORDER)
    return (
        with_preceding_max(
            sliced, OBJECT_KEY, VERSION_ORDER, "struct(uploaded_at, upload_id, is_new)"
        )
        .filter("earlier_max IS NOT NULL AND (is_new OR earlier_max.is_new)")
        .selectExpr(
            "upload_id",
            *OBJECT_KEY,
            "earlier_max.upload_id AS replaced_upload_id",
            "key_day",
        )
    )
