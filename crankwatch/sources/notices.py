"""Parse the JSON event notifications that an object store sends when files are uploaded."""

from pyspark.sql import DataFrame

from crankwatch.functions.text import url_decode_key

PAYLOAD_SCHEMA = "struct<Records: array<string>>"
RECORD_SCHEMA = (
    "struct<s3: struct<bucket: struct<name: string>, object: struct<key: string>>>"
)


def parse_s3_notifications(events_df: DataFrame) -> DataFrame:
    """Deduplicate events and explode them into one row per record: event ID, time, ``record_no``, bucket, decoded key.

    Invalid JSON produces no rows. Records are parsed individually, so a malformed record gets a null bucket and key
    without affecting the others.
    """
    # Wrap the payload in a JSON array so that truncation or trailing content invalidates the whole document.
    documents_expr = f"from_json(concat('[', payload, ']'), 'array<{PAYLOAD_SCHEMA}>', map('allowSingleQuotes', 'false'))"
    return (
        events_df.select("event_id", "received_at", "payload")
        .distinct()
        .selectExpr("*", f"{documents_expr} AS documents")
        .selectExpr(
            "*",
            "posexplode(if(size(documents) = 1, get(documents, 0).Records, NULL)) AS (i, text)",
        )
        .selectExpr("*", f"from_json(text, '{RECORD_SCHEMA}').s3 AS s3")
        .selectExpr(
            "event_id",
            "received_at",
            "i + 1 AS record_no",
            "s3.bucket.name AS bucket_name",
            f"{url_decode_key('s3.object.key')} AS object_key",
        )
    )
