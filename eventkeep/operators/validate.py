"""Record validation: which records fit the event schema and carry a usable key.

Every field of the event schema is required, and the action table's
partition key (``user_id``) may not be the empty string. Landed text records
must also parse into the schema's integer types. Rows are never dropped here:
each gets ``valid`` and, for landed text, a ``reject_reason``, so callers can
route rejects to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.schema import EVENT_COLUMNS

# The usual value lists, checked only when strict validation is asked for.
EVENT_TYPES = ["click", "pageview", "login", "download"]
DEVICE_TYPES = ["mobile", "tablet", "laptop"]

# ASCII space, tab and line breaks, trimmed from both ends of numeric text.
_EDGE_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_integer(text: Column, spark_type: str) -> Column:
    """Signed decimal integer text to ``spark_type``; null unless it is plain digits in range."""
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast(spark_type))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def conform_typed_events(records: DataFrame) -> DataFrame:
    """Flag typed records that may be published: all fields present, user id non-empty."""
    present = F.lit(True)
    for c in EVENT_COLUMNS:
        present = present & F.col(c).isNotNull()
    valid = present & (F.col("user_id") != F.lit(""))
    return records.select(*EVENT_COLUMNS, F.coalesce(valid, F.lit(False)).alias("valid"))


def conform_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse landed text records into the event schema and flag the ones that fit.

    One row per (source_file, line_no): repeated landing lines are copies. With
    ``strict``, event and device types must also be in their value lists.
    """
    lines = raw.dropDuplicates(["source_file", "line_no"])
    ts = parse_integer(F.col("event_timestamp"), "bigint")
    eid = parse_integer(F.col("event_id"), "int")
    typed = lines.select(
        "source_file",
        "line_no",
        ts.alias("event_timestamp"),
        eid.alias("event_id"),
        "event_type",
        "device_type",
        "user_id",
        F.col("event_timestamp").isNull().alias("_ts_missing"),
        F.col("event_id").isNull().alias("_id_missing"),
    )
    checks = [
        (F.col("_ts_missing"), "missing event_timestamp"),
        (F.col("event_timestamp").isNull(), "event_timestamp is not an integer"),
        (F.col("_id_missing"), "missing event_id"),
        (F.col("event_id").isNull(), "event_id is not a 32-bit integer"),
        (F.col("event_type").isNull(), "missing event_type"),
        (F.col("device_type").isNull(), "missing device_type"),
        (F.col("user_id").isNull(), "missing user_id"),
        (F.col("user_id") == F.lit(""), "empty user_id"),
    ]
    if strict:
        checks += [
            (~F.col("event_type").isin(EVENT_TYPES), "unknown event_type"),
            (~F.col("device_type").isin(DEVICE_TYPES), "unknown device_type"),
        ]
    reason = _first_reason(checks)
    return typed.select(
        "source_file",
        "line_no",
        *EVENT_COLUMNS,
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
    )


def conform_events_strict(raw: DataFrame) -> DataFrame:
    return conform_events(raw, strict=True)


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a flagged frame."""
    return flagged.where(F.col("valid")), flagged.where(~F.col("valid"))
