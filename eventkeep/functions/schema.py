"""Flat Avro record schemas: parsing and the event record's own shape."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

SPARK_TYPES = {"int": "int", "long": "bigint", "string": "string"}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    default: Any = None
    has_default: bool = False

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


def parse_record_schema(schema_json: str) -> list[Field]:
    """Fields of a flat Avro record schema; only int, long and string are supported.

    Anything else needs a full Avro codec, so it fails here, before any job starts.
    """
    doc = json.loads(schema_json)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("writer and reader schemas must be Avro records")
    fields = []
    for f in doc["fields"]:
        kind = f["type"]
        if not isinstance(kind, str) or kind not in SPARK_TYPES:
            raise ValueError(f"field {f['name']!r}: Avro type {kind!r} is not supported")
        fields.append(Field(f["name"], kind, f.get("default"), "default" in f))
    return fields


# The event record as published under schema id 1: field names and Avro types
# in wire order.
EVENT_FIELDS = [
    Field("event_timestamp", "long"),
    Field("event_id", "int"),
    Field("event_type", "string"),
    Field("device_type", "string"),
    Field("user_id", "string"),
]
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]
