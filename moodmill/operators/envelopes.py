"""Parsing and validation of raw feed lines into tweets.

A *line* is one received message, ``(line_id, received_at, payload)``. Its payload is split on
newlines into *pieces*. Each piece should be an *envelope*: a JSON object whose members are
*records*. Field names vary by sender, so the first field in name order is read as the label and
the second as the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.domain import BATCH_SECONDS, CLASSES
from moodmill.functions.cleaning import strip_text
from moodmill.operators.tallies import with_running_totals

_LAYOUT_COLUMNS = ("label_field", "text_field", "field_count")
_JSON_OBJECT_TYPE = "'map<string, variant>'"


def timestamp_to_batch_id(
    timestamp_col: str, batch_seconds: int = BATCH_SECONDS
) -> Column:
    """Convert a timestamp to the number of whole batch intervals since the Unix epoch."""
    if batch_seconds < 1:
        raise ValueError(f"a batch must last at least one second, not {batch_seconds}")
    return F.expr(f"floor(unix_seconds({timestamp_col}) / {batch_seconds})")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines and lines with a null payload.

    Duplicates are identical in all columns and are combined before the shuffle.
    """
    key_cols = [name for name in lines.columns if name != "payload"]
    return lines.filter("payload IS NOT NULL").dropDuplicates(key_cols)


def filter_non_blank(pieces: DataFrame) -> DataFrame:
    """Keep pieces whose ``content`` has a character other than space, tab or carriage return."""
    return pieces.filter(r"content RLIKE r'[^ \t\r]'")


def split_lines(lines: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Explode payloads into one row per non-blank piece, with its position, batch and content."""
    key_cols = [
        name for name in lines.columns if name not in ("received_at", "payload")
    ]
    return filter_non_blank(
        lines.withColumn(
            "batch_id", timestamp_to_batch_id("received_at", batch_seconds)
        )
        .selectExpr(
            *key_cols,
            "batch_id",
            r"posexplode(split(payload, '\n')) AS (place, content)",
        )
        .selectExpr(*key_cols, "place + 1 AS piece", "batch_id", "content")
    )


def parse_records(pieces: DataFrame, *, classes_only: bool = False) -> DataFrame:
    """Parse each piece's ``content`` into one row per record, valid or rejected.

    Valid records have ``sentiment`` and ``tweet``. Rejected records have a ``reason``, and ``raw``
    holds their JSON as re-serialized by Spark. A piece that is not a valid envelope is kept
    verbatim with an empty ``record_key``. With ``classes_only``, records labelled with neither
    class are also rejected.
    """
    key_cols = [name for name in pieces.columns if name != "content"]
    class_check_sql = (
        f"WHEN sentiment NOT IN {CLASSES} THEN 'other_class'" if classes_only else ""
    )
    validated_df = (
        _explode_envelope_members(pieces, key_cols)
        .selectExpr("*", f"try_variant_get(record, '$', {_JSON_OBJECT_TYPE}) AS fields")
        .selectExpr("*", "sort_array(map_keys(fields)) AS names")
        .selectExpr("*", "get(names, 0) AS label_field", "get(names, 1) AS text_field")
        .selectExpr("*", "fields[label_field] AS label", "fields[text_field] AS text")
        .selectExpr(
            "*",
            "size(names) AS field_count",
            r"""CASE WHEN schema_of_variant(label) IN ('BIGINT', 'STRING')
                      AND CAST(label AS STRING) RLIKE r'\A-?[0-9]{1,9}\z'
                     THEN TRY_CAST(label AS INT) END AS sentiment""",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN unreadable IS NOT NULL THEN 'bad_envelope'
                     WHEN text_field IS NULL THEN 'bad_record'
                     WHEN sentiment IS NULL THEN 'bad_label'
                     WHEN schema_of_variant(text) IS DISTINCT FROM 'STRING' THEN 'bad_text'
                     {class_check_sql} END AS reason""",
        )
    )
    result_struct = F.struct(
        "sentiment",
        strip_text(F.expr("IF(reason IS NULL, CAST(text AS STRING), NULL)")).alias(
            "tweet"
        ),
        "reason",
        F.expr(
            "IF(reason IS NULL, NULL, coalesce(unreadable, to_json(record))) AS raw"
        ),
        *_LAYOUT_COLUMNS,
    )
    # The generator blocks predicate pushdown; each pushed-down filter would re-parse every record.
    return validated_df.select(
        *key_cols, "record_key", F.inline(F.array(result_struct))
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``parse_records``."""
    return records.filter("reason IS NULL").drop("reason", "raw", *_LAYOUT_COLUMNS)


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of ``parse_records``."""
    return records.filter("reason IS NOT NULL").drop(
        "sentiment", "tweet", *_LAYOUT_COLUMNS
    )


def parse_feed(lines: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Deduplicate and split a table of lines, then parse it with ``parse_records``."""
    return parse_records(split_lines(deduplicate_lines(lines), batch_seconds))


def summarize_layouts(records: DataFrame) -> DataFrame:
    """Count total and valid records per batch, by the field names read as label and text."""
    return (
        records.filter("text_field IS NOT NULL")
        .groupBy("batch_id", "label_field", "text_field")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(reason IS NULL) AS n_valid"),
            F.expr("max(field_count) AS max_fields"),
        )
    )


def batch_progress(lines: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Number the non-empty batches and compute running record counts for each interval in seconds.

    The feed is parsed once, using the greatest common divisor of the intervals as the batch length.
    """
    base_interval = math.gcd(*intervals)
    batch_counts = (
        filter_valid_records(parse_feed(lines, base_interval))
        .groupBy("batch_id")
        .count()
        .withColumn("interval_seconds", F.explode(F.lit(list(intervals))))
        .groupBy(
            "interval_seconds",
            F.expr(f"floor(batch_id * {base_interval} / interval_seconds) AS batch_id"),
        )
        .agg(F.expr("sum(count) AS n_records"))
    )
    return with_running_totals(
        batch_counts, ["n_records"], "interval_seconds"
    ).selectExpr(
        "interval_seconds",
        "batch_id",
        "batch_number",
        "n_records",
        "running_n_records AS total_records",
    )


def _explode_envelope_members(pieces: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return one row per envelope member, and one with ``unreadable`` content per malformed piece.

    Spark's JSON readers ignore trailing content after the first value. To detect it, the piece is
    parsed as the first element of an array, followed by its checksum. The checksum ends up as the
    second element only if the piece is exactly one complete JSON value.
    """
    return (
        pieces.selectExpr("*", "crc32(content) AS seal")
        .selectExpr(
            "*", "try_parse_json(concat('[', content, ',', seal, ']')) AS sealed"
        )
        .selectExpr(
            "*",
            f"""CASE WHEN try_variant_get(sealed, '$[1]', 'bigint') = seal
                     THEN try_variant_get(sealed, '$[0]', {_JSON_OBJECT_TYPE}) END AS envelope""",
        )
        .selectExpr(
            *key_cols, "envelope", "IF(envelope IS NULL, content, NULL) AS unreadable"
        )
        .selectExpr(
            *key_cols, "unreadable", "explode_outer(envelope) AS (name, record)"
        )
        .filter("name IS NOT NULL OR unreadable IS NOT NULL")
        .selectExpr(
            *key_cols, "coalesce(name, '') AS record_key", "record", "unreadable"
        )
    )
