"""Jobs that enrich uploaded files, store the results and handle S3 event notifications."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.analysis.enrichment import enrich_files, summarize_files
from crankwatch.analysis.storage import OBJECT_KEY, output_key
from crankwatch.functions.clock import utc_date
from crankwatch.functions.health import STATUS_COUNT_FIELDS
from crankwatch.functions.text import string_literal
from crankwatch.operators.frames import aggregate, expand_per_sensor
from crankwatch.operators.lookup import Lookup
from crankwatch.settings import DEFAULT_SPECS, Specs
from crankwatch.sinks.lake import PROCESSED_PREFIX, RAW_PREFIX
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.notices import parse_s3_notifications
from crankwatch.sources.tables import SENSOR_FIELDS
from crankwatch.staging import StagingArea, stage

_LINE_FIELDS = (
    "bucket_name string, object_key string, output_key string, upload_id bigint, engine_id string, line_no int, "
    f"timestamp_text string, {SENSOR_FIELDS}, fault_injected boolean, other_cells string, health_score double, "
    f"health_status string, {', '.join(expand_per_sensor('<s>_zscore double'))}, processed_at timestamp, key_day string"
)
_MANIFEST_FIELDS = (
    "bucket_name string, object_key string, output_key string, upload_id bigint, uploaded_at timestamp, "
    "engine_id string, outcome string, error string, total_rows bigint, avg_health_score double, "
    f"min_health_score double, {STATUS_COUNT_FIELDS}, "
    "critical_sensors array<struct<sensor: string, critical_count: bigint, max_zscore: double>>, "
    "processed_at timestamp, source string, key_day string"
)
_OUTCOME_FIELDS = (
    "event_id bigint, record_no int, input_key string, outcome string, error string, output_key string, "
    "total_rows bigint, avg_health_score double, min_health_score double, notice_date date"
)
_OUTPUT_KEY = ("bucket_name", "output_key")


def key_partition_date(key_expr: str) -> str:
    """Build a SQL expression for the partition date in an object key's path, shared by all versions of a file."""
    date_expr = rf"regexp_replace(regexp_substr({key_expr}, r'\d{{4}}/month=\d\d/day=\d\d'), r'\D+', '-')"
    return f"coalesce(string(try_cast({date_expr} AS date)), 'undated')"


class ProcessedFiles:
    """Store of the enriched CSV ``lines`` of each file's latest version, with a ``manifest`` of processing outcomes.

    Both tables are written under ``<output>/<output_prefix>``, separate from the input even when the prefix leaves
    a key unchanged. Input files are compacted into a few large output files and looked up by output key.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        output_prefix: str = PROCESSED_PREFIX,
        specs: Specs = DEFAULT_SPECS,
        source: str = "crankwatch-uploads",
    ):
        if output_prefix.strip("/").split("/")[0] in ("", RAW_PREFIX):
            raise ValueError(
                f"the output prefix must not be empty or lie under {RAW_PREFIX}, where inputs arrive"
            )
        self.output_prefix = output_prefix
        self.specs = specs
        self.source = source
        base_path = f"{output}/{output_prefix}"
        sort_columns = ["upload_id", "line_no"]
        self.lines = PartitionedTable(
            spark,
            f"{base_path}/lines",
            _LINE_FIELDS,
            "csv",
            sort_columns,
            shard_by=_OUTPUT_KEY,
        )
        self.manifest = PartitionedTable(
            spark, f"{base_path}/manifest", _MANIFEST_FIELDS, shard_by=_OUTPUT_KEY
        )

    def add(self, uploads: DataFrame, only: DataFrame | None = None) -> None:
        """Process the uploads not superseded by a newer version. Invalid files are recorded without failing the batch.

        ``only`` restricts processing to the given bucket names and object keys. Lines for new keys are appended as
        new files. The manifest is written first and identifies the shards that may contain stale lines to replace.
        """
        with StagingArea(uploads.sparkSession) as staging:
            enriched = staging.stage(
                self._addressed(enrich_files(self._newest(uploads, only), self.specs))
            )
            object_keys = enriched.selectExpr(*OBJECT_KEY).distinct()
            stale_partitions = self.lines.partitions_of(
                self.manifest_for(object_keys).join(
                    object_keys, list(OBJECT_KEY), "left_semi"
                )
            )
            summaries = self._addressed(summarize_files(enriched)).selectExpr(
                "*", f"{string_literal(self.source)} AS source"
            )
            self.manifest.upsert(summaries, OBJECT_KEY)

            lines = enriched.filter("line_no IS NOT NULL").selectExpr(
                *self.lines.columns
            )
            self.lines.rewrite(
                stale_partitions,
                lambda existing: existing.join(
                    object_keys, list(OBJECT_KEY), "left_anti"
                ).unionByName(lines),
            )

    def read_output(self, bucket_name: str, key: str) -> DataFrame:
        """Read the enriched lines for one output key, scanning only that key's partition."""
        bucket_name = string_literal(bucket_name)
        key = string_literal(key)
        key_df = self.lines.spark.sql(
            f"SELECT {bucket_name} bucket_name, {key} output_key, {key_partition_date(key)} key_day"
        )
        return self.lines.read(self.lines.partitions_of(key_df)).filter(
            f"bucket_name = {bucket_name} AND output_key = {key}"
        )

    def manifest_for(self, objects: DataFrame) -> DataFrame:
        """Read the manifest partitions that may contain the given bucket names and object keys."""
        if not self.manifest.periods():
            return self.manifest.read([])
        return self.manifest.read(self.manifest.partitions_of(self._addressed(objects)))

    def _addressed(self, objects: DataFrame) -> DataFrame:
        key_expr = output_key(self.output_prefix)
        return objects.selectExpr(
            "*",
            f"{key_expr} AS output_key",
            f"{key_partition_date(key_expr)} AS key_day",
        )

    def _newest(self, uploads: DataFrame, only: DataFrame | None) -> DataFrame:
        """Filter the uploads to the latest version of each file, comparing metadata only.

        An upload matching the stored version is also kept, so an interrupted ``add`` can be retried.
        """
        versions = uploads.selectExpr(*OBJECT_KEY, "uploaded_at", "upload_id")
        if only is not None:
            versions = versions.join(only, list(OBJECT_KEY), "left_semi")
        all_versions = versions.unionByName(
            self.manifest_for(versions).selectExpr(*versions.columns)
        )
        latest_versions = aggregate(
            all_versions,
            OBJECT_KEY,
            "max(struct(uploaded_at, upload_id)).upload_id AS upload_id",
        )
        return Lookup(latest_versions.select("upload_id"), ["upload_id"]).join(
            uploads, "left_semi"
        )


def process_notifications(
    events: DataFrame,
    uploads: DataFrame,
    output: str,
    output_prefix: str = PROCESSED_PREFIX,
    specs: Specs = DEFAULT_SPECS,
) -> DataFrame:
    """Process the files referenced by S3 notifications, upsert one row per record into ``outcomes`` and return it.

    Each file is enriched once, even if multiple records reference it.
    """
    store = ProcessedFiles(events.sparkSession, output, output_prefix, specs)
    records = stage(parse_s3_notifications(events))
    object_keys = records.selectExpr(*OBJECT_KEY).dropna().distinct()
    store.add(uploads, only=object_keys)

    outcomes = records.join(
        store.manifest_for(object_keys), list(OBJECT_KEY), "left"
    ).selectExpr(
        "event_id",
        "record_no",
        "object_key AS input_key",
        "coalesce(outcome, 'failed') AS outcome",
        "CASE WHEN bucket_name IS NULL OR object_key IS NULL THEN 'the record names no object' "
        "WHEN upload_id IS NULL THEN 'no such object' ELSE error END AS error",
        "if(outcome = 'success', output_key, NULL) AS output_key",
        "total_rows",
        "avg_health_score",
        "min_health_score",
        f"{utc_date('received_at')} AS notice_date",
    )
    table = PartitionedTable(events.sparkSession, f"{output}/outcomes", _OUTCOME_FIELDS)
    table.upsert(outcomes, ["event_id"])
    return table.read().drop("notice_date")
