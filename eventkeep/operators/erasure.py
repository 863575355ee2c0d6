"""Removal of one user's data from a topic archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.avro import decode_records
from eventkeep.operators.codec import DEFAULT_SUBJECT, compatible_layouts, reader_fields, writer_layouts
from eventkeep.sources.tables import ENVELOPE_COLUMNS


def without_user(messages: DataFrame, schemas: DataFrame, user_id: str, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """All envelope rows of ``messages`` but those of ``user_id``, unchanged and as often as they occur.

    A row is the user's if its key is the id, if its value decodes to a record
    with this id, or if its value doesn't decode but holds the id's bytes. Ids
    compare exactly.
    """
    if not user_id:
        raise ValueError("user_id must not be empty")
    reader = reader_fields(schemas, subject)
    layouts = compatible_layouts(writer_layouts(schemas), reader)
    only_id = [f for f in reader if f.name == "user_id"]
    decoded = decode_records(messages, layouts, only_id, ENVELOPE_COLUMNS)
    raw = F.lit(user_id.encode("utf-8"))
    theirs = (
        F.coalesce(F.col("key") == raw, F.lit(False))
        | F.coalesce(F.col("user_id") == F.lit(user_id), F.lit(False))
        | (F.col("reject_reason").isNotNull() & F.coalesce(F.contains(F.col("value"), raw), F.lit(False)))
    )
    return decoded.where(~theirs).select(*ENVELOPE_COLUMNS)
