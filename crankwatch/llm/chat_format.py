"""Render conversations with a chat template and validate the round trip, using only Spark built-in functions.

Grammar, where ``text`` and ``role`` contain no control strings:

    conversation = "<s>" turn*
    turn         = "[SYS] " text " [/SYS]"  |  "[INST] " text " [/INST]"  |  "[REPLY] " text "</s>"
                 | "[ROLE] " role " [TEXT] " text " [/TEXT]"

Each turn is rendered unescaped, parsed, and compared with its source. On a mismatch, the next escaping level is
tried. The first level inserts a backslash after the first character of each control string, so ``</s>`` becomes
``<\\/s>``. The second also escapes sequences that already look escaped. All other content is left unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    forall,
    format_string,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crankwatch.llm.columns import let, sanitize_text
from crankwatch.operators.frames import aggregate, over
from crankwatch.operators.lookup import Lookup
from crankwatch.staging import StagingArea, stage

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
ROLE_OPENING = "[ROLE] "
ROLE_DIVIDER = " [TEXT] "
ROLE_CLOSING = " [/TEXT]"
LOSS_ROLE = "assistant"

_OPENING_MARKERS = [*(opening for opening, _ in ROLE_DELIMITERS.values()), ROLE_OPENING]
_CLOSING_MARKERS = [*(closing for _, closing in ROLE_DELIMITERS.values()), ROLE_CLOSING]
CONTROL_STRINGS = [
    marker.strip()
    for marker in (BOS_TOKEN, *_OPENING_MARKERS, ROLE_DIVIDER, *_CLOSING_MARKERS)
]


def _build_control_pattern(template: str) -> str:
    return "|".join(
        template.format(first=re.escape(token[0]), rest=re.escape(token[1:]))
        for token in CONTROL_STRINGS
    )


def _build_marker_pattern(markers: list[str]) -> str:
    """Build a regex for the markers that checks the first character up front to reject most positions cheaply."""
    first_chars = re.escape("".join(sorted({marker[0] for marker in markers})))
    suffixes = "|".join(
        f"(?<={re.escape(marker[0])}){re.escape(marker[1:])}" for marker in markers
    )
    return f"[{first_chars}](?:{suffixes})"


_CONTROL_PATTERN = _build_marker_pattern(CONTROL_STRINGS)
_ESCAPE_PATTERNS = (
    None,
    _build_control_pattern("{first}(?={rest})"),
    _build_control_pattern(r"{first}(?=\\*{rest})"),
)
_ESCAPE_BACKSLASH_PATTERN = (
    r"\\(?:" + _build_control_pattern(r"(?<={first}\\)(?=\\*{rest})") + ")"
)
_TURN_START_PATTERN = f"(?={_build_marker_pattern(_OPENING_MARKERS)})"

_PART_KEY = ["conv_key", "part"]


def format_conversations(df: DataFrame, *, turns_per_part: int = 4096) -> DataFrame:
    """Render conversations from turns (``conv_id``, ``turn``, ``role``, ``text``), ignoring other columns.

    The output has ``conv_id``, ``part``, ``is_split``, ``formatted``, ``n_escaped`` (number of escaped turns) and
    ``loss_spans`` (end-exclusive offsets of the assistant's texts, in both code points and UTF-8 bytes).
    A conversation normally produces one row with ``part`` 0. Conversations with more than ``turns_per_part`` rows are
    split so that no task has to hold one in full. Each part has at most ``2 * turns_per_part`` rows, regardless of turn
    numbering. Concatenating parts in ``part`` order restores the conversation; part numbers are not contiguous.
    The job fails if any row does not parse back to its source turns.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls last), then by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces empty output.
    """
    turns_df = df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    rendered_df = _with_parts(turns_df, turns_per_part).withColumn(
        "rendered", _render_with_minimal_escaping()
    )

    part_cols = ["conv_id", "part", "is_split"]
    turn_window = Window.partitionBy(part_cols).orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bos_prefix = when(col("part") == 0, BOS_TOKEN).otherwise("")
    opening, closing = ROLE_DELIMITERS[LOSS_ROLE]

    def get_span(prefix: str, length_fn) -> list[Column]:
        end = length_fn(bos_prefix) + F.sum(length_fn("rendered")).over(
            cumulative_window
        )
        return [
            (end - length_fn("rendered") + len(opening)).alias(f"{prefix}start"),
            (end - len(closing)).alias(f"{prefix}end"),
        ]

    turn_struct = struct(
        row_number().over(turn_window).alias("place"),
        "rendered",
        _fingerprint(col("role"), col("text")).alias("source"),
        (col("rendered") != _render_turn(col("role"), col("text"), None)).alias(
            "is_escaped"
        ),
        when(
            col("role") == LOSS_ROLE,
            struct(*get_span("", length), *get_span("byte_", octet_length)),
        ).alias("loss"),
    )
    grouped = rendered_df.select(*part_cols, turn_struct.alias("turn")).groupBy(
        part_cols
    )
    grouped = grouped.agg(sort_array(collect_list("turn")).alias("turns"))

    def validate_round_trip(formatted: Column) -> Column:
        parsed_hashes = transform(
            parse_turns(formatted),
            lambda turn: _fingerprint(turn["role"], turn["text"]),
        )
        error = raise_error(
            format_string("conversation %s does not parse back", "conv_id")
        )
        return when(parsed_hashes == col("turns.source"), formatted).otherwise(error)

    return grouped.select(
        *part_cols,
        let(
            concat(bos_prefix, array_join("turns.rendered", "")), validate_round_trip
        ).alias("formatted"),
        size(array_remove("turns.is_escaped", False)).alias("n_escaped"),
        array_compact("turns.loss").alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into ``role`` and unescaped ``text`` per turn, with null for malformed turns."""
    segments = F.filter(
        split(formatted, _TURN_START_PATTERN),
        lambda segment, i: (i > 0) | ~segment.isin(BOS_TOKEN, ""),
    )
    return transform(segments, _parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract(encoded: Column, span: Column) -> Column:
        return unescape(
            encoded.substr(
                span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
            ).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda encoded: transform(loss_spans, lambda span: extract(encoded, span)),
    )


def unescape(content: Column) -> Column:
    return regexp_replace(content, _ESCAPE_BACKSLASH_PATTERN, "")


def _with_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``is_split``. Conversation and part sizes are computed without reading the text column.

    Long conversations are bucketed into equal-width ranges of turn numbers, which avoids a sort. Part numbers leave
    gaps so that parts left oversized by skewed, duplicate or missing turn numbers can be split again.
    """
    keyed_df = turns_df.withColumn("conv_key", xxhash64("conv_id"))
    bound_exprs = (
        "coalesce(double(min(turn)), 0) AS low",
        "coalesce(double(max(turn)), 0) AS high",
    )
    sizes_df = aggregate(keyed_df, ["conv_key"], "count(*) AS n", *bound_exprs)
    width_expr = f"(high - low + 1) * {turns_per_part} / n AS width"
    long_conversations = Lookup(
        sizes_df.filter(f"n > {turns_per_part}").selectExpr("*", width_expr),
        ["conv_key"],
    )
    parts_df = long_conversations.join(keyed_df, "left").selectExpr(
        *keyed_df.columns,
        f"coalesce(floor((coalesce(turn, high) - low) / width) * ceil(n / {turns_per_part}), 0) AS part",
        "width IS NOT NULL AS is_split",
    )
    if long_conversations.is_empty:
        return parts_df
    counts_df = aggregate(parts_df.filter("is_split"), _PART_KEY, "count(*) AS n")
    oversized_parts = Lookup(
        counts_df.filter(f"n > {2 * turns_per_part}").drop("n"), _PART_KEY
    )
    if oversized_parts.is_empty:
        return parts_df
    resplit_df = _split_parts_by_rank(
        oversized_parts.join(parts_df, "left_semi"), turns_per_part
    )
    return oversized_parts.join(parts_df, "left_anti").unionByName(resplit_df)


def _split_parts_by_rank(parts_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Start a new part every ``turns_per_part`` rows, sorting within range partitions and combining only row counts."""
    sort_exprs = ["turn IS NULL", "turn", "role", "text", "row_no"]
    with StagingArea(parts_df.sparkSession) as staging:
        # Row IDs spread duplicate rows across range partitions. Stage them so they stay stable across task retries.
        numbered_df = staging.stage(
            parts_df.withColumn("row_no", monotonically_increasing_id())
        )
        partitioned_df = numbered_df.repartitionByRange(
            *_PART_KEY, *map(expr, sort_exprs)
        )
        ranges_df = stage(partitioned_df.withColumn("range_no", spark_partition_id()))

    keys = [*_PART_KEY, "range_no"]
    sizes_df = aggregate(ranges_df, keys, "count(*) AS n")
    offsets = Lookup(
        sizes_df.selectExpr(
            *keys, f"sum(n) {over(_PART_KEY, ['range_no'])} - n AS rows_before"
        ),
        keys,
    )
    part_expr = f"part + (rows_before + row_number() {over(keys, sort_exprs)} - 1) div {turns_per_part}"
    return (
        offsets.join(ranges_df)
        .withColumn("part", expr(part_expr))
        .select(*parts_df.columns)
    )


def _fingerprint(role: Column, text: Column) -> Column:
    return xxhash64(role, text)


def _render_turn(role: Column, text: Column, escape_pattern: str | None) -> Column:
    def escape(content: Column) -> Column:
        return (
            regexp_replace(content, escape_pattern, r"$0\\")
            if escape_pattern
            else content
        )

    opening = concat(lit(ROLE_OPENING), escape(role), lit(ROLE_DIVIDER))
    closing = lit(ROLE_CLOSING)
    for role_name, markers in ROLE_DELIMITERS.items():
        opening = when(role == role_name, markers[0]).otherwise(opening)
        closing = when(role == role_name, markers[1]).otherwise(closing)
    return concat(opening, escape(text), closing)


def _render_with_minimal_escaping() -> Column:
    """Render a turn with the lowest escaping level that round-trips. Higher levels run only if lower ones fail."""
    role, text = col("role"), col("text")

    def keep_if_round_trips(rendered: Column) -> Column:
        return when(parse_turns(rendered) == array(struct(role, text)), rendered)

    return coalesce(
        *(
            let(_render_turn(role, text, pattern), keep_if_round_trips)
            for pattern in _ESCAPE_PATTERNS
        )
    )


def _parse_turn(segment: Column) -> Column:
    def strip_markers(opening: str, closing: str) -> Column:
        body_length = length(segment) - len(opening) - len(closing)
        has_markers = (
            segment.startswith(opening) & segment.endswith(closing) & (body_length >= 0)
        )
        return when(has_markers, segment.substr(lit(len(opening) + 1), body_length))

    def parse_fields(fields: Column) -> Column:
        is_valid = (size(fields) == 2) & forall(
            fields, lambda field: ~field.rlike(_CONTROL_PATTERN)
        )
        role, text = (unescape(get(fields, i)) for i in (0, 1))
        return when(is_valid, struct(role.alias("role"), text.alias("text")))

    fields = split(
        strip_markers(ROLE_OPENING, ROLE_CLOSING), re.escape(ROLE_DIVIDER), 2
    )
    for role, markers in ROLE_DELIMITERS.items():
        fields = when(
            segment.startswith(markers[0]), array(lit(role), strip_markers(*markers))
        ).otherwise(fields)
    return let(fields, parse_fields)
