"""Data retention: old raw readings are rolled up into hourly summaries to limit storage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crankwatch.functions.clock import HOUR, period_start, utc_date
from crankwatch.functions.moments import Moments
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    over,
    stack_sensors_expr,
)
from crankwatch.operators.slices import deduplicate_with_locality
from crankwatch.settings import ENGINE_KEYS
from crankwatch.sinks.table import PartitionedTable
from crankwatch.sources.folders import HadoopFolder
from crankwatch.sources.tables import SCHEMAS, filter_timestamped

_VALUE_MOMENTS = Moments.named("value")
_RAW_FIELDS = f"{SCHEMAS['engine_readings']}, load_no bigint, day date"
_EXPIRED_FIELDS = "id_block bigint, id_bits bigint, engine_id string, day date"
_EXPIRED_KEY = ["id_block", "engine_id", "day"]
_SUMMARY_KEY = ["engine_id", "sensor", "hour_start", "day"]
_SUMMARY_FIELDS = (
    "engine_id string, sensor string, hour_start timestamp, value_count bigint, value_mean double, "
    "value_variance double, min_value double, max_value double, load_no bigint, day date"
)

# IDs are grouped into blocks of 64, and each ID maps to one bit in its block's bitmap.
_ID_BLOCK = "shiftright(reading_id, 6) AS id_block"
_ID_BITMASK = "shiftleft(1L, int(reading_id & 63))"


class RetainedReadings:
    """Store of recent readings in ``raw`` and older rollups in ``hourly_summaries``, both partitioned by day.

    Each expired reading ID is tracked as one bit in ``expired_bitmaps``, so reloaded readings are deduplicated.
    Loads are numbered, and each summary records its last merged load as a high-water mark. Each raw value is
    therefore merged and counted exactly once, even if expiration is interrupted at any point.
    """

    def __init__(self, spark: SparkSession, root: str):
        if (HadoopFolder(spark, root) / "expired_ids").exists():
            raise FileExistsError(
                f"{root} lists its expired readings row by row, a layout that is no longer read"
            )
        self.loads = HadoopFolder(spark, root) / "_loads"
        self.raw = PartitionedTable(
            spark, f"{root}/raw", _RAW_FIELDS, shard_by=ENGINE_KEYS
        )
        self.summaries = PartitionedTable(
            spark, f"{root}/hourly_summaries", _SUMMARY_FIELDS, shard_by=ENGINE_KEYS
        )
        self.expired = PartitionedTable(
            spark, f"{root}/expired_bitmaps", _EXPIRED_FIELDS, shard_by=ENGINE_KEYS
        )

    def load(self, readings: DataFrame) -> None:
        """Append previously unseen, timestamped readings as new files."""
        load_no = len(self.loads.names())
        (self.loads / str(load_no)).make()
        incoming = filter_timestamped(readings).selectExpr(
            "*", f"{load_no}L AS load_no", f"{utc_date('ts')} AS day"
        )
        new_readings = deduplicate_with_locality(incoming)
        if self.raw.periods():
            new_readings = new_readings.join(
                self.raw.read_around(incoming), "reading_id", "left_anti"
            )
        if self.expired.periods():
            with_bitmaps = new_readings.selectExpr("*", _ID_BLOCK).join(
                self.expired.read_around(incoming), _EXPIRED_KEY, "left"
            )
            new_readings = with_bitmaps.filter(
                f"(coalesce(id_bits, 0) & {_ID_BITMASK}) = 0"
            )
        self.raw.rewrite([], lambda _: new_readings)

    def expire(self, before: date) -> None:
        """Roll up and drop the raw partitions older than the UTC date ``before``. Other days are untouched."""
        self.raw.recover()
        expiring_partitions = self.raw.partitions(
            day for day in self.raw.periods() if day < f"{before:%Y-%m-%d}"
        )
        if not expiring_partitions:
            return
        expiring_readings = self.raw.read(expiring_partitions)
        id_masks = expiring_readings.selectExpr(
            _ID_BLOCK, f"{_ID_BITMASK} AS id_bits", "engine_id", "day"
        )
        self.expired.merge(
            id_masks,
            lambda existing: aggregate(
                existing.union(id_masks), _EXPIRED_KEY, "bit_or(id_bits) AS id_bits"
            ),
        )
        self.summaries.merge(
            expiring_readings,
            lambda existing: _merge_summaries(
                existing.unionByName(
                    _summarize_unmerged_readings(expiring_readings, existing)
                ),
                _SUMMARY_KEY,
            ),
        )
        self.raw.rewrite(expiring_partitions, lambda existing: existing.limit(0))

    def statistics(self) -> DataFrame:
        """Return retention counts and the mean, std and range of all raw and expired values, per engine and sensor."""
        summaries = self.summaries.read()
        partial_summaries = summaries.selectExpr("*", "true AS is_expired").unionByName(
            _summarize_unmerged_readings(self.raw.read(), summaries).selectExpr(
                "*", "false AS is_expired"
            )
        )
        count_exprs = {
            "raw_values": "sum(if(is_expired, 0, value_count))",
            "expired_values": "sum(if(is_expired, value_count, 0))",
            "summary_hours": "count_if(is_expired)",
        }
        merged = _merge_summaries(
            partial_summaries,
            ["engine_id", "sensor"],
            *(f"{sql} AS {name}" for name, sql in count_exprs.items()),
        )
        stat_exprs = [
            f"{_VALUE_MOMENTS.mean} AS mean_value",
            f"{_VALUE_MOMENTS.std} AS std_value",
            "min_value",
            "max_value",
        ]
        return merged.selectExpr("engine_id", "sensor", *count_exprs, *stat_exprs)


def _summarize_unmerged_readings(raw: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build hourly summaries, per load, of the raw values not yet merged into ``summaries``."""
    hourly_stats = aggregate(
        raw,
        ["engine_id", f"{period_start('ts', HOUR)} AS hour_start", "day", "load_no"],
        *expand_per_sensor(
            *Moments.of("<s>").aliased("<s>"),
            "min(<s>) AS <s>_min",
            "max(<s>) AS <s>_max",
        ),
    )
    moments = dict(zip(_VALUE_MOMENTS, Moments.named("<s>")))
    unpivot_expr = stack_sensors_expr(
        {**moments, "min_value": "<s>_min", "max_value": "<s>_max"}
    )
    return (
        hourly_stats.selectExpr(
            "engine_id", "hour_start", "day", "load_no", unpivot_expr
        )
        .join(
            summaries.selectExpr(*_SUMMARY_KEY, "load_no AS last_folded"),
            _SUMMARY_KEY,
            "left",
        )
        .filter("value_count > 0 AND load_no > coalesce(last_folded, -1)")
        .drop("last_folded")
    )


def _merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Merge summaries by key, using deviations from the combined mean to keep the variance numerically stable."""
    mean_expr = (
        f"sum(value_count * value_mean) {over(keys)} / sum(value_count) {over(keys)}"
    )
    variance_expr = "sum(value_count * (value_variance + pow(value_mean - common_mean, 2))) / sum(value_count)"
    is_constant = "min(min_value) = max(max_value)"
    return aggregate(
        summaries.selectExpr("*", f"{mean_expr} AS common_mean"),
        keys,
        "sum(value_count) AS value_count",
        f"if({is_constant}, min(min_value), max(common_mean)) AS value_mean",
        f"if({is_constant}, 0D, {variance_expr}) AS value_variance",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        "max(load_no) AS load_no",
        *extra_aggs,
    )
