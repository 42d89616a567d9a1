"""Low-latency alarms for paging. Each window is finalized once, shortly after it ends, and never updated."""

import json
from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crankwatch.analysis.alarms import (
    ALARM_WINDOW_MICROS,
    WINDOW_START,
    alarm_state,
    is_below_alarm_threshold,
)
from crankwatch.analysis.scoring import with_health
from crankwatch.functions.clock import (
    DAY,
    MINUTE,
    elapsed_micros,
    to_micros,
    add_micros,
    utc_date,
)
from crankwatch.functions.health import SCORE_HUNDREDTHS, mean_score
from crankwatch.operators.frames import aggregate
from crankwatch.session import run_concurrently
from crankwatch.settings import DEFAULT_SPECS, Specs
from crankwatch.sources.tables import SCHEMAS, filter_timestamped
from crankwatch.staging import StagingArea
from crankwatch.streaming.alarm_state import detect_alarm_transitions
from crankwatch.streaming.job import ROW_DAY_EXPR, AppendOnlyTable, StreamJob

CLOCK_TOLERANCE = 5 * MINUTE

# Spark's watermark starts at the Unix epoch and treats earlier rows as late, so shift event times forward 2,000 years.
_EVENT_TIME_OFFSET = 730_485 * DAY

_STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MEAN_SCORE_EXPR = mean_score("hundredths", "readings")


class WatermarkAlarm(StreamJob):
    """Base class for alarms that finalize a window once any reading is received more than ``wait`` after it ends.

    The watermark is based on ``received_at``, so clock skew on one logger cannot close another engine's windows.
    Spark's state store holds reading ids and aggregates for open windows only, and evicts them when the watermark
    reaches their deadline. The watermark advances between micro-batches, so a window is finalized in the batch after
    the one containing the triggering reading.

    Rejected readings are written once to the ``set_aside`` quarantine table with the reason ``no_time``,
    ``clock_ahead`` or ``too_late``. This includes readings that were received on time but are delivered or redelivered
    after their window was finalized.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Specs,
        wait: timedelta,
        table_name: str,
        fields: str,
    ):
        super().__init__(spark, output, specs)
        self.wait = to_micros(wait)
        if self.wait % 1000:
            raise ValueError("the wait must be a whole number of milliseconds")
        self.notices = AppendOnlyTable(
            spark,
            f"{output}/{table_name}",
            f"{fields}, day date",
            found_by="window_start",
        )
        self.set_aside = AppendOnlyTable(
            spark,
            f"{output}/set_aside",
            f"{SCHEMAS['engine_readings']}, reason string, day date",
        )

    @abstractmethod
    def windows_to_report(self, valid_readings: DataFrame) -> DataFrame:
        """Return the finalized windows that require a notification, given the stream of valid readings.

        Each window is keyed by ``engine_id`` and the event-time column ``deadline``, and includes the ``readings`` and
        ``hundredths`` aggregates.
        """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the union of ``notice`` rows and ``reading`` rows with their ``deadline`` and any rejection ``reason``."""
        deadline_offset = ALARM_WINDOW_MICROS + self.wait + _EVENT_TIME_OFFSET
        with_event_times = stream.selectExpr("*", WINDOW_START).selectExpr(
            "*",
            f"{add_micros('window_start', deadline_offset)} AS deadline",
            # Subtract 1 microsecond: Spark closes a window when the watermark equals its deadline, but the window is
            # only due strictly after that.
            f"{add_micros('received_at', _EVENT_TIME_OFFSET - 1)} AS clock",
        )
        rejection_reason = (
            f"CASE WHEN ts IS NULL THEN 'no_time' WHEN {elapsed_micros('received_at', 'ts')} > {CLOCK_TOLERANCE} "
            "THEN 'clock_ahead' WHEN clock >= deadline THEN 'too_late' END"
        )
        # A filter that references `clock` is not pushed below the watermark, so the readings it rejects still advance it.
        watermarked = filter_timestamped(with_event_times).withWatermark(
            "clock", "0 seconds"
        )
        valid_readings = (
            with_health(watermarked.filter(f"{rejection_reason} IS NULL"), self.specs)
            .selectExpr(
                "reading_id",
                "engine_id",
                "deadline",
                "health_score",
                f"{SCORE_HUNDREDTHS} AS hundredths",
            )
            .withMetadata("deadline", watermarked.schema["clock"].metadata)
            .dropDuplicates(["deadline", "reading_id"])
        )
        windows = self.windows_to_report(valid_readings).selectExpr(
            "* EXCEPT (deadline)",
            f"{add_micros('deadline', -deadline_offset)} AS window_start",
            f"{_MEAN_SCORE_EXPR} AS avg_health_score",
        )
        readings = with_event_times.selectExpr(
            f"struct({', '.join(stream.columns)}) AS reading",
            "deadline",
            f"{rejection_reason} AS reason",
        )
        return windows.selectExpr("struct(*) AS notice").unionByName(
            readings, allowMissingColumns=True
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. In local mode, use one shuffle partition per core unless a count is configured.

        The state store's partition count is permanently fixed by the session's shuffle partitions, and every
        micro-batch processes all of them. Spark's default is far too high for a single machine.
        """
        conf = stream.sparkSession.conf
        sc = self.spark.sparkContext
        if conf.get(_STATE_PARTITIONS_CONF, None) or not sc.master.startswith("local"):
            return super().start(stream, every)
        conf.set(_STATE_PARTITIONS_CONF, str(sc.defaultParallelism))
        try:
            return super().start(stream, every)
        finally:
            conf.unset(_STATE_PARTITIONS_CONF)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_dropped = (
            f"deadline <= timestamp_millis({self._watermark_of(batch_id - 1)}L)"
        )
        with StagingArea(self.spark) as staging:
            # Evaluating the batch updates the state store, so materialize it exactly once and in full.
            staged = staging.stage(
                batch.filter(
                    f"notice IS NOT NULL OR reason IS NOT NULL OR {is_dropped}"
                )
            )
            notices = staged.filter("notice IS NOT NULL").select("notice.*")
            rejected = staged.filter("notice IS NULL").selectExpr(
                "reading.*", "coalesce(reason, 'too_late') AS reason"
            )
            run_concurrently(
                self.spark,
                lambda: self._issue(notices, batch_id),
                lambda: self._set_aside(rejected, batch_id),
            )

    def result(self) -> DataFrame:
        return self.notices.read().drop("day")

    def _issue(self, windows: DataFrame, batch_id: int) -> None:
        if not windows.isEmpty():
            notices = windows.selectExpr(
                "*",
                f"{add_micros('window_start', ALARM_WINDOW_MICROS)} AS window_end",
                f"{add_micros('window_start', ALARM_WINDOW_MICROS + self.wait)} AS due_at",
                f"{alarm_state('avg_health_score')} AS new_state",
                f"{utc_date('window_start')} AS day",
            )
            self.notices.append(notices, batch_id)

    def _set_aside(self, readings: DataFrame, batch_id: int) -> None:
        if not readings.isEmpty():
            new_readings = self.set_aside.unseen(
                readings.selectExpr("*", f"{ROW_DAY_EXPR} AS day"), batch_id
            )
            self.set_aside.append(new_readings, batch_id)

    def _watermark_of(self, batch_id: int) -> int:
        """Read a batch's watermark, in milliseconds, from the checkpoint's offset log.

        In later batches, Spark silently drops rows that are behind this watermark.
        """
        if batch_id < 0:
            return 0
        _, metadata, *_ = (
            (self.checkpoint / f"offsets/{batch_id}").read_bytes().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]


class AlarmOutbox(WatermarkAlarm):
    """Appends a final notification to ``outbox`` whenever an engine's alarm is raised or cleared."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Specs = DEFAULT_SPECS,
        wait: timedelta = timedelta(minutes=1),
    ):
        fields = (
            "engine_id string, window_start timestamp, due_at timestamp, new_state string, readings bigint, "
            "avg_health_score double"
        )
        super().__init__(spark, output, specs, wait, "outbox", fields)

    def windows_to_report(self, valid_readings: DataFrame) -> DataFrame:
        return detect_alarm_transitions(valid_readings)


class LiveAlarm(WatermarkAlarm):
    """Appends every window below the alarm threshold to ``low_windows`` for as long as an engine stays in alarm."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Specs = DEFAULT_SPECS,
        wait: timedelta = timedelta(minutes=10),
    ):
        fields = (
            "engine_id string, window_start timestamp, window_end timestamp, readings bigint, "
            "avg_health_score double, min_health_score double"
        )
        super().__init__(spark, output, specs, wait, "low_windows", fields)

    def windows_to_report(self, valid_readings: DataFrame) -> DataFrame:
        agg_exprs = (
            "count(*) AS readings",
            "sum(hundredths) AS hundredths",
            "min(health_score) AS min_health_score",
        )
        return aggregate(valid_readings, ["engine_id", "deadline"], *agg_exprs).filter(
            is_below_alarm_threshold(_MEAN_SCORE_EXPR)
        )
