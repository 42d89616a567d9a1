"""Publish metric data points to tables."""

import logging

from pyspark.sql import DataFrame

from crankwatch.analysis.metrics import build_reading_metrics, session_metrics
from crankwatch.functions.clock import utc_date
from crankwatch.settings import ENGINE_KEYS, RUN_KEYS
from crankwatch.sinks.table import PartitionedTable

log = logging.getLogger(__name__)

PUBLISHED_AT = "current_timestamp() AS published_at"
READING_POINT_FIELDS = (
    "reading_id bigint, engine_id string, ts timestamp, metric_name string, metric_value double, unit string, "
    "received_at timestamp"
)
_SESSION_FIELDS = "engine_id string, run_id bigint, metric_name string, metric_value double, unit string, published_at timestamp"


def publish_reading_metrics(scored: DataFrame, output: str) -> DataFrame:
    """Upsert per-reading metrics into ``reading_metrics``, keyed by ``reading_id``."""
    schema = f"{READING_POINT_FIELDS}, day date"
    table = PartitionedTable(
        scored.sparkSession,
        f"{output}/reading_metrics",
        schema,
        shard_by=ENGINE_KEYS,
        found_by="received_at",
    )
    table.upsert(
        build_reading_metrics(scored).selectExpr("*", f"{utc_date('ts')} AS day"),
        ["reading_id"],
    )
    return table.read().drop("received_at", "day")


def publish_session_metrics(scored: DataFrame, output: str) -> DataFrame:
    """Upsert run summary metrics into ``session_metrics``, keyed by run.

    Nothing is published if the input has no ``health_score`` column.
    """
    table = PartitionedTable(
        scored.sparkSession,
        f"{output}/session_metrics",
        _SESSION_FIELDS,
        shard_by=RUN_KEYS,
        by_period=False,
    )
    if "health_score" in scored.columns:
        table.upsert(session_metrics(scored).selectExpr("*", PUBLISHED_AT), RUN_KEYS)
    else:
        log.warning(
            "the readings have no health_score, so no session metrics were published"
        )
    return table.read()
