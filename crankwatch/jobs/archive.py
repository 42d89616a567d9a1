"""Archive readings in the date-partitioned data lake and query them."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.functions.health import mean_score, rounded_mean_score
from crankwatch.functions.text import string_literal
from crankwatch.operators.frames import aggregate, expand_per_sensor
from crankwatch.operators.lookup import Lookup
from crankwatch.session import run_concurrently
from crankwatch.settings import ENGINE_KEYS, RUN_KEYS
from crankwatch.sinks.files import save_output
from crankwatch.sinks.lake import (
    PROCESSED_PREFIX,
    RAW_PREFIX,
    LakeDataset,
    date_partition_exprs,
)
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.listing import list_folder
from crankwatch.sources.tables import SCHEMAS, SCORED_FIELDS, clean_sensors

_ARCHIVED_RUN_FIELDS = (
    "engine_id string, run_id bigint, uploaded_at timestamp, folder string, readings bigint, "
    "avg_health_score double, run string, source string"
)


def store_raw_readings(
    readings: DataFrame, root: str, prefix: str = RAW_PREFIX, load: str = ""
) -> LakeDataset:
    """Write readings as CSV partitioned by upload date, preserving other data in those partitions.

    Readings stored by an earlier load are skipped, so reruns create no duplicates. A named ``load`` bypasses
    that check and overwrites the load of the same name in the partitions it writes to.
    """
    return _write_load(
        readings,
        LakeDataset(
            readings.sparkSession, root, "readings", SCHEMAS["engine_readings"], prefix
        ),
        load,
    )


def store_scored_readings(
    scored: DataFrame, root: str, prefix: str = PROCESSED_PREFIX, load: str = ""
) -> LakeDataset:
    """Write scored readings as Parquet, with the same load semantics as ``store_raw_readings``."""
    return _write_load(
        scored,
        LakeDataset(
            scored.sparkSession, root, "scored", SCORED_FIELDS, prefix, "parquet"
        ),
        load,
    )


def _write_load(readings: DataFrame, lake: LakeDataset, load: str) -> LakeDataset:
    if load:
        lake.write(readings, "received_at", string_literal(load))
    else:
        lake.add(readings, "received_at", "reading_id")
    return lake


def open_readings_archive(spark: SparkSession, root: str) -> LakeDataset:
    """Return the dataset of archived scored readings, stored as one load per run."""
    return LakeDataset(spark, root, "runs", SCORED_FIELDS)


def summarize_day_partitions(lake: LakeDataset) -> DataFrame:
    """Read a readings dataset and return counts and the time range for each daily partition."""
    return aggregate(
        clean_sensors(lake.read()),
        [f"{lake.day_folder()} AS folder"],
        "count(*) AS readings",
        "count(DISTINCT engine_id) AS engines",
        "count_if(fault_injected) AS faults",
        f"{' + '.join(expand_per_sensor('count(<s>)'))} AS sensor_values",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )


def query_monthly_average(
    lake: LakeDataset, year: int, month: int, view: str = "scored_readings"
) -> DataFrame:
    """Query one month's mean score with Spark SQL, leaving the dataset registered as ``view``.

    Partitions for other months are pruned, so their files are neither read nor listed.
    """
    lake.register(view)
    return lake.spark.sql(
        f"SELECT :year AS lake_year, :month AS lake_month, count(*) AS readings, {mean_score()} AS avg_health_score "
        "FROM IDENTIFIER(:view) WHERE year = :year AND month = :month",
        args={"view": view, "year": f"{year:04d}", "month": f"{month:02d}"},
    )


def archive_latest_runs(
    scored: DataFrame, root: str, source: str = "crankwatch-archive"
) -> DataFrame:
    """Archive each engine's most recently received run as CSV, in its own directory under its upload date partition.

    Returns ``archived_runs``, which records each run's mean score and ``source``. Also writes ``archive_listing``,
    which lists the stored files with their sizes and timestamps.
    """
    spark = scored.sparkSession
    run_upload_times = aggregate(scored, RUN_KEYS, "max(received_at) AS uploaded_at")
    latest_runs = aggregate(
        run_upload_times, ENGINE_KEYS, "max(struct(uploaded_at, run_id)) AS newest"
    ).selectExpr(
        "engine_id",
        "newest.*",
        # Hash engine IDs for use in paths, since they may differ only by case or contain arbitrary characters.
        "concat(newest.run_id, '-', substring(sha2(engine_id, 256), 1, 16)) AS run",
    )
    run_readings = Lookup(latest_runs, RUN_KEYS).join(scored)
    lake = open_readings_archive(spark, root)
    run_metadata = (
        aggregate(
            run_readings,
            latest_runs.columns,
            "count(*) AS readings",
            f"{rounded_mean_score()} AS avg_health_score",
        )
        .selectExpr("*", *date_partition_exprs("uploaded_at"))
        .selectExpr(
            "*", f"{lake.day_folder()} AS folder", f"{string_literal(source)} AS source"
        )
    )
    runs_table = PartitionedTable(
        spark,
        f"{root}/archived_runs",
        _ARCHIVED_RUN_FIELDS,
        shard_by=RUN_KEYS,
        by_period=False,
    )
    run_concurrently(
        spark,
        lambda: lake.write(run_readings, "uploaded_at", "run", ["ts"]),
        lambda: runs_table.upsert(run_metadata, RUN_KEYS),
    )
    save_output(list_folder(spark, lake.folder.path), root, "archive_listing")
    return runs_table.read()
