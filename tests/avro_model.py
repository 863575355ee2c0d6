"""A plain-Python model of schema-tagged Avro values for flat int/long/string records.

Tests compare the Spark codec with it row by row. It follows the wire format
directly: magic byte 0, a 4-byte big-endian schema id, then each field in
order, integers as zig-zag varints and strings as a varint byte length plus
UTF-8 bytes.
"""

from __future__ import annotations

MASK64 = (1 << 64) - 1


def varint(u: int) -> bytes:
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def zigzag(n: int) -> int:
    return ((n << 1) ^ (n >> 63)) & MASK64


def encode(fields: list[tuple[str, str]], record: dict, schema_id: int) -> bytes | None:
    if any(record[name] is None for name, _ in fields):
        return None
    out = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for name, kind in fields:
        value = record[name]
        if kind == "string":
            raw = value.encode("utf-8")
            out += varint(zigzag(len(raw))) + raw
        else:
            out += varint(zigzag(value))
    return bytes(out)


def read_varint(buf: bytes, pos: int) -> tuple[int, int] | None:
    z = 0
    for i in range(10):
        if pos + i >= len(buf):
            return None
        byte = buf[pos + i]
        z |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            z &= MASK64
            value = (z >> 1) ^ -(z & 1)
            return value, pos + i + 1
    return None


def decode(value: bytes | None, layouts: dict[int, list[tuple[str, str]]]) -> tuple[dict | None, str | None]:
    """(fields by name, None) or (None, reject reason)."""
    if value is None:
        return None, "null_payload"
    if len(value) < 5:
        return None, "short_header"
    if value[0] != 0:
        return None, "bad_magic"
    sid = int.from_bytes(value[1:5], "big")
    if sid not in layouts:
        return None, "unknown_schema"
    pos, out = 5, {}
    for name, kind in layouts[sid]:
        got = read_varint(value, pos)
        if got is None:
            return None, "bad_body"
        n, pos = got
        if kind == "int" and not -(2**31) <= n < 2**31:
            return None, "bad_body"
        if kind == "string":
            if n < 0 or n > len(value) - pos:
                return None, "bad_body"
            try:
                out[name] = value[pos : pos + n].decode("utf-8")
            except UnicodeDecodeError:
                return None, "bad_body"
            pos += n
        else:
            out[name] = n
    if pos != len(value):
        return None, "bad_body"
    return out, None
