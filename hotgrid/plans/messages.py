"""Jobs over the landed topic's payloads: decode, parse, quarantine, re-emit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.operators.messages import (
    RECORD_KEY,
    decode_payloads,
    encode_message,
    parsed_records,
    quarantined_records,
)
from hotgrid.plans import inputs
from hotgrid.plans.sql_statements import PARSED_CTE, RECORDS_CTE
from hotgrid.sources.storage import new_job_dir


def decoded_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with its payload as text; repeated landings kept."""
    return decode_payloads(inputs.records(spark, folder))


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per parsable record: ``x, y`` and the text with comma-spaces removed."""
    return parsed_records(inputs.records(spark, folder))


def parsed_messages_keep_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`parsed_messages`, keeping the text after the second comma-space verbatim."""
    return parsed_records(inputs.records(spark, folder), keep_commas=True)


def quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every unparsable record, with the reason, to a quarantine table and return it.

    Counting jobs route the same records here instead of failing on them.
    """
    bad = quarantined_records(inputs.records(spark, folder))
    target = out or new_job_dir(spark, "quarantine")
    bad.write.parquet(target)
    return spark.read.parquet(target)


def republished_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsable record re-encoded in canonical wire form."""
    parsed = parsed_records(inputs.records(spark, folder))
    return parsed.select(*RECORD_KEY, encode_message("x", "y", "text").alias("value"))


DECODED_PAYLOADS_SQL = """
SELECT topic_partition, record_offset, decode(payload) AS value FROM wire_records
"""

PARSED_MESSAGES_SQL = "WITH" + PARSED_CTE + """
SELECT topic_partition, record_offset, x, y, text FROM parsed
"""

PARSED_MESSAGES_KEEP_COMMAS_SQL = "WITH" + PARSED_CTE + """
SELECT topic_partition, record_offset, x, y,
       CASE WHEN len(string_split(value, ', ')) <= 2 THEN ''
            ELSE substr(value, strpos(value, ', ') + 2 + strpos(substr(value, strpos(value, ', ') + 2), ', ') + 1)
       END AS text
FROM parsed
"""

QUARANTINE_SQL = "WITH" + RECORDS_CTE + """
, judged AS (
  SELECT topic_partition, record_offset, value AS payload,
    CASE WHEN value IS NULL THEN 'null_payload'
         WHEN len(f) < 2 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f[1], '\\s*[+-]?(?:NaN|Infinity|(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*') THEN 'bad_x'
         WHEN NOT regexp_full_match(f[2], '\\s*[+-]?(?:NaN|Infinity|(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*') THEN 'bad_y'
    END AS reason
  FROM fields
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""
