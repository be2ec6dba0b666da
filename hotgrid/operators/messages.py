"""Wire messages: decode, deduplicate, parse, quarantine and encode.

A wire message is ``<x>, <y>, <text>``: fields split at every comma followed
by a space, no quoting. The counting job reads x and y as numbers and joins
the remaining fields with nothing between them, so every comma-space inside
the text disappears; ``keep_commas=True`` keeps the text after the second
comma-space verbatim instead.

Parsing is written with ``instr``/``substring_index`` rather than a full
``split``, so a 20,000-character post is never turned into an array, and all
of it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.numbers import format_number, parse_number

RECORD_KEY = ["topic_partition", "record_offset"]
DELIMITER = ", "

REASON_NULL_PAYLOAD = "null_payload"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_X = "bad_x"
REASON_BAD_Y = "bad_y"


def decode_payloads(records: DataFrame) -> DataFrame:
    """Landed rows with the payload decoded as UTF-8 text and the unused record key dropped.

    One row per input row: ``topic_partition, record_offset, value``.
    """
    return records.select("topic_partition", "record_offset", F.col("payload").cast("string").alias("value"))


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record: rows landed twice are identical, so any copy will do.

    Call it after projecting to the columns a job needs, so the shuffle on the
    record key carries as little as possible; partial deduplication runs
    before the exchange.
    """
    return df.dropDuplicates(key or RECORD_KEY)


def _fields(value: Column, keep_commas: bool) -> dict[str, Column]:
    first = F.instr(value, DELIMITER)
    after_x = F.substr(value, first + F.lit(2))
    second = F.instr(after_x, DELIMITER)
    raw_text = F.when(second > 0, F.substr(after_x, second + F.lit(2))).otherwise(F.lit(""))
    return {
        "fields_ok": first > 0,
        "x_raw": F.substring_index(value, DELIMITER, 1),
        "y_raw": F.substring_index(after_x, DELIMITER, 1),
        "text": raw_text if keep_commas else F.replace(raw_text, F.lit(DELIMITER), F.lit("")),
    }


def classify_messages(messages: DataFrame, value: str = "value", keep_commas: bool = False) -> DataFrame:
    """Add ``x, y, text`` and ``reason``: null for a parsable message, else why it is not.

    ``reason`` is the first that applies: ``null_payload``, ``too_few_fields``
    (no comma-space at all), ``bad_x``, ``bad_y``. Other columns pass through.
    """
    v = F.col(value)
    parts = _fields(v, keep_commas)
    x = parse_number(parts["x_raw"])
    y = parse_number(parts["y_raw"])
    reason = (
        F.when(v.isNull(), F.lit(REASON_NULL_PAYLOAD))
        .when(~parts["fields_ok"], F.lit(REASON_TOO_FEW_FIELDS))
        .when(x.isNull(), F.lit(REASON_BAD_X))
        .when(y.isNull(), F.lit(REASON_BAD_Y))
    )
    return messages.select(
        "*",
        F.when(parts["fields_ok"], x).alias("x"),
        F.when(parts["fields_ok"], y).alias("y"),
        F.when(parts["fields_ok"], parts["text"]).alias("text"),
        reason.alias("reason"),
    )


def parse_messages(messages: DataFrame, value: str = "value", keep_commas: bool = False) -> DataFrame:
    """Parsable messages only, with ``x DOUBLE, y DOUBLE, text STRING`` added."""
    return classify_messages(messages, value, keep_commas).where(F.col("reason").isNull()).drop("reason")


def rejected_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Unparsable messages only, with the ``reason`` they were set aside."""
    return (
        classify_messages(messages, value)
        .where(F.col("reason").isNotNull())
        .drop("x", "y", "text")
    )


def parsed_records(records: DataFrame, keep_commas: bool = False) -> DataFrame:
    """One row per parsable record of a landed table: key, ``x, y, text``."""
    decoded = decode_payloads(records)
    parsed = parse_messages(decoded, keep_commas=keep_commas)
    return distinct_records(parsed.select(*RECORD_KEY, "x", "y", "text"))


def quarantined_records(records: DataFrame) -> DataFrame:
    """One row per unparsable record: key, decoded ``payload`` and ``reason``."""
    decoded = decode_payloads(records)
    bad = rejected_messages(decoded)
    return distinct_records(bad.select(*RECORD_KEY, F.col("value").alias("payload"), "reason"))


def encode_message(x: Column | str, y: Column | str, text: Column | str) -> Column:
    """The wire string ``<x>, <y>, <text>``; null when any part is null.

    ``concat`` (not ``concat_ws``) so that a missing field never shifts the others.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    text = F.col(text) if isinstance(text, str) else text
    return F.concat(format_number(x), F.lit(DELIMITER), format_number(y), F.lit(DELIMITER), text)
