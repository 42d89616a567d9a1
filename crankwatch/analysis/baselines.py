"""Fit sensor baselines per engine or run, and compute z-scores against them."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from crankwatch.functions.clock import HOUR, period_index
from crankwatch.functions.moments import sample_std
from crankwatch.functions.numeric import double, round_half_even
from crankwatch.functions.zscores import is_static_critical, reaches_threshold, zscore
from crankwatch.operators.frames import (
    aggregate,
    expand_per_sensor,
    top_n_per_group,
    over,
    get_sensor_columns,
    stack_expr,
    stack_sensors_expr,
)
from crankwatch.operators.lookup import Lookup
from crankwatch.settings import (
    DEFAULT_SPECS,
    DEFAULT_THRESHOLDS,
    ENGINE_KEYS,
    READING_ORDER,
    SENSORS,
    Specs,
)
from crankwatch.sources.tables import filter_timestamped

# Six hours at one reading per minute; shorter histories train on their first quarter.
MAX_TRAINING_ROWS = 360
TRAINING_ROWS_DIVISOR = 4

IS_NORMAL = "NOT fault_injected"


def _baseline_agg_exprs(df: DataFrame, condition: str) -> list[str]:
    value_expr = f"if({condition}, <s>, NULL)"
    return expand_per_sensor(
        f"count({value_expr}) AS <s>_count",
        f"avg({value_expr}) AS <s>_mean",
        f"{sample_std(value_expr)} AS <s>_std",
        sensors=get_sensor_columns(df),
    )


class Baselines:
    """The mean and sample standard deviation of each sensor, per group.

    Stored as one wide row per group, so that detection joins each reading once, not once per sensor.
    """

    _GROUP_FACTS: Sequence[str] = ()

    def __init__(self, wide_df: DataFrame, keys: Sequence[str] = ENGINE_KEYS):
        self.wide = wide_df
        self.keys = list(keys)
        self.sensors = [
            sensor for sensor in SENSORS if f"{sensor}_mean" in wide_df.columns
        ]

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        keys: Sequence[str] = ENGINE_KEYS,
        normal: str = IS_NORMAL,
    ) -> Self:
        """Fit baselines on all readings matching the ``normal`` predicate; by default those labelled fault-free."""
        return cls(
            aggregate(readings, keys, *_baseline_agg_exprs(readings, normal)), keys
        )

    @classmethod
    def from_table(cls, long_df: DataFrame, keys: Sequence[str] = ENGINE_KEYS) -> Self:
        """Rebuild baselines from the long-format output of ``table``."""
        pivot_exprs = expand_per_sensor(
            "max(value_count) FILTER (WHERE sensor = '<s>') AS <s>_count",
            "max(baseline_mean) FILTER (WHERE sensor = '<s>') AS <s>_mean",
            "if(any(sensor = '<s>'), max(baseline_std) FILTER (WHERE sensor = '<s>'), 0D) AS <s>_std",
        )
        return cls(aggregate(long_df, keys, *pivot_exprs), keys)

    def table(self) -> DataFrame:
        """Unpivot to one row per group and sensor, for storage and reporting."""
        columns = {
            "value_count": "<s>_count",
            "baseline_mean": "<s>_mean",
            "baseline_std": "<s>_std",
        }
        unpivot_expr = stack_sensors_expr(
            {**{column: column for column in self._GROUP_FACTS}, **columns},
            self.sensors,
        )
        return self.wide.selectExpr(*self.keys, unpivot_expr)

    def with_zscores(self, readings: DataFrame) -> DataFrame:
        """Add the unrounded ``<sensor>_z`` for every sensor column.

        The z-score is null for a group without a usable baseline, and 0 for a sensor that was absent at fit time.
        Raises ``ValueError`` if ``readings`` is non-empty but no baselines were fitted.
        """
        if self.is_empty and not readings.isEmpty():
            raise ValueError(
                "no baselines were fitted; fit them before detecting anomalies"
            )
        return self._lookup.join(readings, "left").selectExpr(
            *readings.columns, *self._zscores(readings)
        )

    @property
    def is_empty(self) -> bool:
        return self._lookup.is_empty

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.wide, self.keys)

    def _zscores(self, readings: DataFrame) -> list[str]:
        return [
            f"{zscore(s, f'{s}_mean', f'{s}_std') if s in self.sensors else '0D'} AS {s}_z"
            for s in get_sensor_columns(readings)
        ]


def get_initial_readings(
    readings: DataFrame,
    keys: Sequence[str] = ENGINE_KEYS,
    limit: int = MAX_TRAINING_ROWS,
    count_copies: bool = True,
) -> DataFrame:
    """Return each group's first ``limit`` readings, with their row number (``place``) and the group's ``total_rows``.

    Hourly counts identify the hour in which the limit is reached, so the rest of the history is never sorted.
    """
    timestamped_df = filter_timestamped(readings)
    hour_expr = period_index("ts", HOUR)
    rows_to_count = (
        timestamped_df
        if count_copies
        else timestamped_df.selectExpr(*keys, *READING_ORDER).distinct()
    )
    hourly_counts = aggregate(
        rows_to_count, [*keys, f"{hour_expr} AS hour"], "count(*) AS size"
    ).selectExpr("*", f"sum(size) {over(keys, ['hour'])} - size AS earlier")
    cutoffs = aggregate(
        hourly_counts,
        keys,
        "sum(size) AS total_rows",
        f"max(if(earlier < {limit}, hour, NULL)) AS last_hour",
    )
    candidates = (
        Lookup(cutoffs, keys)
        .join(timestamped_df)
        .filter(f"{hour_expr} <= last_hour")
        .drop("last_hour")
    )
    return top_n_per_group(
        candidates if count_copies else candidates.distinct(),
        keys,
        READING_ORDER,
        limit,
    )


class InitialWindowBaselines(Baselines):
    """Baselines fitted on the fault-free rows among each group's first ``min(limit, n // divisor)`` readings."""

    _GROUP_FACTS = ("slice_rows", "normal_rows")

    def __init__(
        self,
        readings: DataFrame,
        keys: Sequence[str] = ENGINE_KEYS,
        *,
        limit: int = MAX_TRAINING_ROWS,
        divisor: int = TRAINING_ROWS_DIVISOR,
        count_copies: bool = True,
    ):
        self.readings = filter_timestamped(readings)
        initial_readings = get_initial_readings(
            readings, keys, limit, count_copies
        ).selectExpr(
            "*",
            f"least({limit}, total_rows DIV {divisor}) AS size",
            f"place + 1 - rank() {over(keys, READING_ORDER)} AS copy_no",
        )
        is_training_row = f"place <= size AND {IS_NORMAL}"
        wide_df = aggregate(
            initial_readings,
            keys,
            "max(size) AS slice_rows",
            f"count_if({is_training_row}) AS normal_rows",
            *(
                f"max(if(place = size, {column}, NULL)) AS last_{column}"
                for column in (*READING_ORDER, "copy_no")
            ),
            *_baseline_agg_exprs(readings, is_training_row),
        )
        super().__init__(wide_df, keys)

    def held_out(self) -> DataFrame:
        """Return the readings after the training window, with z-scores; each row represents ``copies`` input rows.

        The window can end partway through the duplicates of a reading. The remaining duplicates become one row.
        """
        columns = self.readings.columns
        joined_df = self._lookup.join(self.readings).selectExpr(
            *columns,
            *self._zscores(self.readings),
            "last_ts",
            "last_reading_id",
            "last_copy_no",
        )
        after_cutoff_df = joined_df.filter(
            "last_ts IS NULL OR ts > last_ts OR (ts = last_ts AND reading_id > last_reading_id)"
        )
        boundary_duplicates = aggregate(
            joined_df.filter("reading_id = last_reading_id"),
            joined_df.columns,
            "count(*) - last_copy_no AS copies",
        )
        return (
            after_cutoff_df.selectExpr("*", "1L AS copies")
            .unionByName(boundary_duplicates.filter("copies > 0"))
            .drop("last_ts", "last_reading_id", "last_copy_no")
        )


def with_group_zscores(
    readings: DataFrame, keys: Sequence[str] = ENGINE_KEYS
) -> DataFrame:
    """Return the timestamped readings with z-scores against their group's initial-window baselines."""
    return InitialWindowBaselines(readings, keys).with_zscores(
        filter_timestamped(readings)
    )


def refit_static_baselines(
    readings: DataFrame, specs: Specs = DEFAULT_SPECS
) -> DataFrame:
    """Fit a new fleet-wide baseline per sensor, and count critical false alarms under the old and new baselines."""
    normal_df = readings.filter(IS_NORMAL)
    fleet_stats = normal_df.selectExpr(*_baseline_agg_exprs(readings, "true")).first()
    count_exprs, sensor_rows = [], []
    for sensor in get_sensor_columns(readings):
        mean = double(fleet_stats[f"{sensor}_mean"])
        std = double(fleet_stats[f"{sensor}_std"])
        is_refit_critical = reaches_threshold(
            round_half_even(zscore(sensor, mean, std), 3), DEFAULT_THRESHOLDS.critical
        )
        count_exprs += [
            f"count_if({is_static_critical(specs[sensor])}) AS {sensor}_old",
            f"count_if({is_refit_critical}) AS {sensor}_new",
        ]
        sensor_rows.append(
            [
                repr(sensor),
                f"{fleet_stats[f'{sensor}_count']}L",
                mean,
                std,
                f"{sensor}_old",
                f"{sensor}_new",
            ]
        )
    output_cols = [
        "sensor",
        "value_count",
        "new_mean",
        "new_std",
        "old_false_alarms",
        "new_false_alarms",
    ]
    return normal_df.selectExpr(*count_exprs).selectExpr(
        stack_expr(sensor_rows, output_cols)
    )
