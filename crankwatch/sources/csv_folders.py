"""Read a folder of CSV files of any size and with mixed column layouts, splitting large files across tasks.

Spark's CSV reader needs one scan per layout and does not expose source line numbers, so all files are read in a
single scan with the text reader instead. A metadata row per input split then supplies the file's header and the
split's line offset.
"""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.operators.frames import aggregate, over
from crankwatch.operators.lookup import Lookup
from crankwatch.operators.running import with_position
from crankwatch.operators.slices import SLICE
from crankwatch.session import materialize
from crankwatch.sources.folders import HadoopFolder, relative_file_path
from crankwatch.sources.uploads import (
    header_layout_exprs,
    parse_cells,
    engine_id_from_key,
)
from crankwatch.staging import StagingArea

_SPLIT_KEYS = ["upload_id", "split_start"]


def parse_folder(
    spark: SparkSession, path: str, engine_id: str, staging: StagingArea
) -> DataFrame:
    """Parse the data lines of all CSV files under ``path`` with ``parse_cells``. The path must exist.

    ``engine_id`` is the default for files that are not in an ``engine_id=<name>`` folder.
    """
    folder = HadoopFolder(spark, path).require()
    lines_df = staging.stage(read_lines(folder))
    key_expr = relative_file_path(folder, "address")
    splits_df = _get_split_metadata(lines_df).selectExpr(
        "* EXCEPT (address, header)",
        f"{key_expr} AS object_key",
        f"{engine_id_from_key(key_expr, engine_id)} AS engine_id",
        *header_layout_exprs(),
    )
    joined_df = (
        Lookup(splits_df, _SPLIT_KEYS)
        .join(lines_df)
        .selectExpr("*", "place + id_shift AS line_id")
    )
    numbered_df = joined_df.selectExpr(
        "*", "line_id - header_id AS line_no", "split(text, ',') AS cells"
    )
    return parse_cells(numbered_df.filter("line_no > 0"))


def read_lines(folder: HadoopFolder) -> DataFrame:
    """Read non-empty lines with their file and split metadata. ``place`` is consecutive within a split."""
    raw_df = folder.spark.read.text(
        folder.path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return raw_df.filter(r"value NOT IN ('', '\r')").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS upload_id",
        "_metadata.file_path AS address",
        "_metadata.file_modification_time AS uploaded_at",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
    )


def _get_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Return each split's ``id_shift`` (offset from ``place`` to line ID), file ``header`` and ``header_id``."""
    counts_df = aggregate(
        lines_df,
        [*_SPLIT_KEYS, "address"],
        "count(*) AS n_lines",
        "min(place) AS first_place",
    )
    sliced_df = materialize(
        counts_df.selectExpr("*", f"shiftright(upload_id, 52) AS {SLICE}")
    )
    splits_df = with_position(sliced_df, [], _SPLIT_KEYS, "n_lines").selectExpr(
        *_SPLIT_KEYS,
        "address",
        "position - first_place AS id_shift",
        f"min(position) {over(['upload_id'])} AS header_id",
    )
    header_positions_df = aggregate(
        sliced_df, ["upload_id"], "min_by(first_place, split_start) AS place"
    ).select("place")
    headers_df = (
        Lookup(header_positions_df, ["place"])
        .join(lines_df)
        .selectExpr("upload_id", "split(text, ',') AS header")
    )
    return splits_df.join(headers_df, "upload_id")
