"""The appended action table merged with the decoded topic, against a plain-Python model."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

import avro_model
from test_codec import catalogue_layouts
from test_ingest import MAIN
from eventkeep.plans import jobs


def test_backfill_keeps_the_latest_write_of_either_side(spark, small_dir):
    table: dict = {}

    def write(order: tuple, fields: dict) -> None:
        key = (fields["user_id"], fields["event_timestamp"])
        if key not in table or order > table[key][0]:
            table[key] = (order, fields)

    for row in pq.read_table(os.path.join(small_dir, "action_log.parquet")).to_pylist():
        order = tuple(row.pop(c) for c in ("write_ts", "write_partition", "write_offset"))
        write(order, row | {"channel": "web"})
    logged = len(table)
    layouts = catalogue_layouts(small_dir)
    for m in pq.read_table(os.path.join(small_dir, "messages.parquet")).to_pylist():
        fields, reason = avro_model.decode(m["value"], layouts)
        if m["topic"] == MAIN and reason is None and fields["user_id"]:
            write((m["timestamp"], m["partition"], m["offset"]), {"channel": "web"} | fields)
    merged = jobs.backfill_actions_job(spark, small_dir)
    want = sorted(tuple(fields[c] for c in merged.columns) for _, fields in table.values())
    assert len(want) > logged
    assert sorted(map(tuple, merged.collect())) == want
