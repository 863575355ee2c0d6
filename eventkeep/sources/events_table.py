"""Adapter from a generic event table to action records.

The generic table has ``event_id bigint, ts timestamp_ntz, user_id bigint,
event_type string, props string`` (a JSON object with an integer ``k``). It
carries no device column, so one is derived from ``k``. Everything is a
column expression over the scan, so the adapter adds no stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.schema import EVENT_COLUMNS

# Device types in the order that k mod 3 = 0, 1, 2 selects them.
DEVICE_BY_K = ["mobile", "tablet", "laptop"]


def events_as_actions(events: DataFrame) -> DataFrame:
    """Valid generic events as action records, with a ``valid`` flag on every row.

    ``event_timestamp`` is the whole seconds from the epoch to ``ts`` read as
    wall time (no zone shift), rounded down. A row is invalid when a field is
    null, ``event_id`` does not fit an int, or ``props`` has no non-negative
    integer ``k``.
    """
    k_text = F.get_json_object(F.col("props"), "$.k")
    k = F.when(k_text.rlike(r"^[0-9]+$"), k_text.try_cast("decimal(38,0)"))
    # guarded: element_at over a literal array does not return null for a null index here
    device = F.when(k.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in DEVICE_BY_K]), (k % 3).cast("int") + 1))
    event_id = F.when(
        F.col("event_id").between(-(2**31), 2**31 - 1), F.col("event_id").cast("int")
    )
    seconds = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', CAST(ts AS TIMESTAMP_NTZ))")
    # timestampdiff truncates toward zero; step down one for fractions before the epoch
    frac_before_epoch = F.expr(
        "CAST(ts AS TIMESTAMP_NTZ) < timestampadd(SECOND, "
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', CAST(ts AS TIMESTAMP_NTZ)), "
        "TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    ts = (seconds - F.when(frac_before_epoch, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
    records = events.select(
        ts.alias("event_timestamp"),
        event_id.alias("event_id"),
        F.col("event_type"),
        device.alias("device_type"),
        F.col("user_id").cast("string").alias("user_id"),
    )
    valid = F.lit(True)
    for c in EVENT_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    return records.select(*EVENT_COLUMNS, valid.alias("valid"))
