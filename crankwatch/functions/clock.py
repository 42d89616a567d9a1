"""SQL expression builders for UTC date and time arithmetic. Durations are integer microseconds."""

from datetime import UTC, datetime, timedelta

from crankwatch.functions.numeric import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a positive duration to microseconds."""
    if duration <= timedelta(0):
        raise ValueError(f"the length of time must be positive, not {duration}")
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> str:
    """Return a SQL timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"timestamp_micros({(aware_dt - _EPOCH) // timedelta(microseconds=1)}L)"


def add_micros(ts: str, micros: int) -> str:
    """Add ``micros`` microseconds to ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + {micros}L)"


def elapsed_micros(start: str, end: str) -> str:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def period_index(ts: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return floor_div(f"unix_micros({ts})", period_micros)


def period_start(ts: str, period_micros: int) -> str:
    """Truncate ``ts`` to the start of its fixed-length period."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {period_micros}L))"


def utc_date(ts: str) -> str:
    """Return the UTC date of ``ts``."""
    return f"date_from_unix_date(int({period_index(ts, DAY)}))"


def format_utc(ts: str) -> str:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return f"string(timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00'))"


def calendar_labels(day: str) -> str:
    """Return an array of a date's period labels: its day, its month and ``'all'``."""
    return (
        f"array(date_format({day}, 'yyyy-MM-dd'), date_format({day}, 'yyyy-MM'), 'all')"
    )
