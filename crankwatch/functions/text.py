"""SQL expression builders for parsing numbers, timestamps, labels and object keys from strings."""

from collections.abc import Iterable

_SIMPLE_DECIMAL_PATTERN = r"\d++\.\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_LOCAL_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def all_numeric(fields: Iterable[str]) -> str:
    """Check whether every field is a decimal number, NaN, empty or null. Fields must not contain commas.

    A single regex match validates all fields, trying the common decimal format first.
    """
    pattern = rf"\A(?:{_SIMPLE_DECIMAL_PATTERN},|(?:{_NUMBER_PATTERN}|NaN)?+,)*+\z"
    return f"(concat_ws(',', {', '.join(fields)}, '') RLIKE r'{pattern}')"


def parse_timestamp(field: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Malformed or invalid timestamps become null."""
    return (
        f"try_cast(CASE WHEN {field} RLIKE r'{_LOCAL_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\\z' THEN {field} "
        f"WHEN {field} RLIKE r'{_LOCAL_DATETIME_PATTERN}\\z' THEN concat({field}, 'Z') END AS timestamp)"
    )


def parse_label(field: str) -> str:
    """Parse a boolean label: true for ``True`` or ``1``, false for ``False`` or ``0``, otherwise null."""
    return f"CASE WHEN {field} IN ('True', '1') THEN true WHEN {field} IN ('False', '0') THEN false END"


def url_decode_key(key: str) -> str:
    """URL-decode an object key, preserving any ``%`` that does not start a valid escape sequence.

    Invalid UTF-8 bytes become U+FFFD. Java emits a single replacement character for an encoded surrogate,
    whereas Unicode recommends one per byte, so its lead byte is replaced with the invalid ``%FF`` first.
    """
    escaped = f"regexp_replace({key}, '%(?![0-9A-Fa-f]{{2}})', '%25')"
    return f"url_decode(regexp_replace({escaped}, '(?i)%ED(?=%[AB])', '%FF'))"
