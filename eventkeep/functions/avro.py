"""Schema-tagged Avro values as Spark column expressions.

A message value is one magic byte ``0x00``, the writer schema id as a 4-byte
big-endian integer, then the Avro binary body of one flat record: the fields in
schema order, ``int`` and ``long`` as zig-zag base-128 varints (low group
first), ``string`` as the varint of its UTF-8 byte length followed by the
bytes.

Everything here builds plain Catalyst expressions (``substring``, ``ascii``,
bit shifts, ``concat``), so encoding and decoding run inside whole-stage
codegen on the executors, need no ``spark-avro`` package and no Python worker.
Decoding is a chain of projections, a few for each field, because a field's
position depends on the length of the one before it; a generator barrier at the
end stops later filters from being pushed back into the chain. The projections
are written as SQL text, which is parsed at once, and writer schemas of the same
layout share them, so neither fields nor schema ids make planning slow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.schema import Field

MAGIC = 0
HEADER_BYTES = 5
MAX_VARINT_BYTES = 10
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Reject reasons, in the order the checks are applied.
NULL_PAYLOAD = "null_payload"
SHORT_HEADER = "short_header"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
REJECT_REASONS = (NULL_PAYLOAD, SHORT_HEADER, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY)


# ---------------------------------------------------------------------------
# encoding


def zigzag(x: Column) -> Column:
    """Zig-zag map a signed long onto an unsigned one (as a long bit pattern)."""
    x = x.cast("long")
    return F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))


def varint_hex(z: Column) -> Column:
    """Hex text of the base-128 varint of ``z`` read as an unsigned 64-bit value."""
    parts = []
    for i in range(MAX_VARINT_BYTES):
        rest = F.shiftrightunsigned(z, 7 * i)
        # the last group never continues (and a shift by 70 would wrap to 6)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if i + 1 < MAX_VARINT_BYTES else F.lit(False)
        byte = rest.bitwiseAND(F.lit(127)).bitwiseOR(F.when(more, F.lit(128)).otherwise(F.lit(0)))
        group = F.lpad(F.hex(byte), 2, "0")
        parts.append(group if i == 0 else F.when(rest != 0, group).otherwise(F.lit("")))
    return F.concat(*parts)


def header_hex(schema_id: int) -> str:
    return f"{MAGIC:02x}{schema_id:08x}"


def encode_record(fields: list[Field], schema_id: int, columns: dict[str, Column]) -> Column:
    """Binary message value of one record; null when any field is null."""
    pieces = [F.unhex(F.lit(header_hex(schema_id)))]
    for f in fields:
        c = columns[f.name]
        if f.kind == "string":
            utf8 = F.encode(c, "UTF-8")
            pieces.append(F.unhex(varint_hex(zigzag(F.octet_length(utf8)))))
            pieces.append(utf8)
        else:
            pieces.append(F.unhex(varint_hex(zigzag(c))))
    # concat is null as soon as one piece is null
    return F.concat(*pieces)


# ---------------------------------------------------------------------------
# decoding


@dataclass(frozen=True)
class WriterLayout:
    """The fields of one writer schema, in wire order."""

    schema_id: int
    fields: tuple[Field, ...]


# In the latin-1 view of a value, each byte is a character; these continue a varint.
CONTINUED = "".join(map(chr, range(0x80, 0x100)))


def _among(column: str, wanted: list[int], total: int) -> str:
    """SQL for ``column`` being one of ``wanted``, out of the numbers below ``total``."""
    if len(wanted) == total:
        return "true"
    return f"{column} IN ({', '.join(map(str, wanted))})" if wanted else "false"


def _select(query: str, *columns: str) -> str:
    """SQL for a further projection over ``query``."""
    return f"SELECT {', '.join(columns)} FROM ({query})"


def _barrier(query: str, *columns: str) -> str:
    """SQL for the same ``columns``, with the projections below compiled to a method of their own.

    The JVM only interprets methods beyond a size that a few fields exceed.
    """
    return f"SELECT inline(array(struct({', '.join(columns)}))) FROM ({query})"


def _header(ids: list[list[int]], keep: list[str], value_col: str) -> str:
    """``keep`` and the state of decoding: value _v, latin-1 text _t, length _n, id _sid, layout _lay, reason _r, position _p."""
    byte = "cast(ascii(substring(_t, {}, 1)) AS bigint)"
    sid = " + ".join(f"{byte.format(i + 2)} * {1 << 8 * (3 - i)}" for i in range(4))
    layout = "".join(f" WHEN _sid IN ({', '.join(map(str, group))}) THEN {i}" for i, group in enumerate(ids))
    start = f"SELECT {', '.join(keep)}, `{value_col}` AS _v FROM {{messages}}"
    start = _select(start, *keep, "_v", "decode(_v, 'ISO-8859-1') AS _t", "octet_length(_v) AS _n")
    start = _select(start, *keep, "_v", "_t", "_n", f"CASE WHEN _n >= {HEADER_BYTES} THEN {sid} END AS _sid")
    start = _select(start, *keep, "_v", "_t", "_n", "_sid", f"CASE{layout} END AS _lay" if ids else "cast(NULL AS int) AS _lay")
    return _select(
        start,
        *keep, "_v", "_t", "_n", "_sid", "_lay",
        f"CASE WHEN _v IS NULL THEN '{NULL_PAYLOAD}' WHEN _n < {HEADER_BYTES} THEN '{SHORT_HEADER}' "
        f"WHEN ascii(substring(_t, 1, 1)) != {MAGIC} THEN '{BAD_MAGIC}' WHEN _lay IS NULL THEN '{UNKNOWN_SCHEMA}' END AS _r",
        f"cast({HEADER_BYTES + 1} AS bigint) AS _p",
    )


def decode_records(
    df: DataFrame,
    layouts: list[WriterLayout],
    reader: list[Field],
    keep: list[str],
    value_col: str = "value",
) -> DataFrame:
    """Decode ``value`` of every row by the writer layout that its header names, in the reader's shape.

    Returns the ``keep`` columns, the reader's fields, ``schema_id`` (the
    header's, null if there is none) and ``reject_reason`` (null if the value is
    one whole record). Numbers widen to the reader's type, fields the writer
    lacks take the reader's default, others are dropped. Rejected rows have null
    fields. Without ``reader`` fields only the reasons are worked out.
    """
    groups: dict[tuple[tuple[str, str], ...], list[int]] = {}
    for lay in layouts:
        groups.setdefault(tuple((f.name, f.kind) for f in lay.fields), []).append(lay.schema_id)
    kinds = [[kind for _, kind in shape] for shape in groups]
    names = [[name for name, _ in shape] for shape in groups]
    keep = [f"`{c}`" for c in keep]
    cur = _header(list(groups.values()), keep, value_col)
    state, outs = ["_v", "_t", "_n", "_sid", "_lay"], []
    for i in range(max(map(len, kinds), default=0)):
        of = lambda *wanted: [g for g, k in enumerate(kinds) if i < len(k) and k[i] in wanted]
        total = len(of("int", "long", "string"))
        text, narrow = _among("_lay", of("string"), total), _among("_lay", of("int"), total)
        active = f"_r IS NULL AND {_among('_lay', of('int', 'long', 'string'), len(kinds))}"
        # up to ten bytes from here, of which those that continue the varint are cut off in front
        cur = _select(cur, *keep, *outs, *state, "_r", "_p", f"substring(_t, cast(_p AS int), {MAX_VARINT_BYTES}) AS _s")
        left = f"length(trim(LEADING '{CONTINUED}' FROM _s))"
        cur = _select(cur, *keep, *outs, *state, "_r", "_p", "_s", f"{left} AS _left")
        cur = _select(
            cur, *keep, *outs, *state, "_r", "_p", "CASE WHEN _left > 0 THEN substring(_s, 1, length(_s) - _left + 1) END AS _s"
        )
        bits = " | ".join(
            f"shiftleft(cast(ascii(substring(_s, {j + 1}, 1)) & 127 AS bigint), {7 * j})" for j in range(MAX_VARINT_BYTES)
        )
        cur = _select(cur, *keep, *outs, *state, "_r", "_p", "_p + length(_s) AS _q", f"{bits} AS _z")
        cur = _select(cur, *keep, *outs, *state, "_r", "_p", "_q", "shiftrightunsigned(_z, 1) ^ -(_z & 1L) AS _x")
        cur = _barrier(cur, *keep, *outs, *state, "_r", "_p", "_q", "_x")
        # compare with the bytes left, never add _x: it may be any 64-bit number
        cur = _select(
            cur, *keep, *outs, *state, "_r", "_p", "_q", "_x",
            f"CASE WHEN {text} AND _x >= 0 AND _x <= _n - _q + 1 THEN "
            "cast(substring(_v, cast(_q AS int), cast(_x AS int)) AS string) END AS _w",
        )
        bad = (
            f"_q IS NULL OR ({narrow} AND NOT _x BETWEEN {INT_MIN} AND {INT_MAX}) "
            f"OR ({text} AND (_w IS NULL OR NOT is_valid_utf8(_w)))"
        )
        wanted = {f.name for f in reader} & {n[i] for n in names if i < len(n)}
        new = [f"_x AS _num{i}"] * bool(wanted and of("int", "long")) + [f"_w AS _str{i}"] * bool(wanted and of("string"))
        cur = _select(
            cur, *keep, *outs, *state, f"CASE WHEN {active} AND ({bad}) THEN '{BAD_BODY}' ELSE _r END AS _r",
            f"CASE WHEN {active} THEN _q + coalesce(octet_length(_w), 0) ELSE _p END AS _p", *new,
        )
        outs += [n.split()[-1] for n in new]
        cur = _barrier(cur, *keep, *outs, *state, "_r", "_p")
    cur = _select(cur, *keep, *outs, "_sid", "_lay", f"CASE WHEN _r IS NULL AND _p != _n + 1 THEN '{BAD_BODY}' ELSE _r END AS _r")
    # all at once: each further DataFrame would analyse the whole chain again
    decoded = df.sparkSession.sql(cur, messages=df)
    fields = []
    for f in reader:
        default = F.lit(f.default).cast(f.spark_type)
        value = F.lit(None).cast(f.spark_type)
        for g, shape in enumerate(names):
            found = F.col(f"_{'str' if f.kind == 'string' else 'num'}{shape.index(f.name)}") if f.name in shape else default
            value = F.when(F.col("_lay") == g, found.try_cast(f.spark_type)).otherwise(value)
        fields.append(F.when(F.col("_r").isNull(), value).alias(f.name))
    decoded = decoded.select(*keep, *fields, F.col("_sid").cast("bigint").alias("schema_id"), F.col("_r").alias("reject_reason"))
    # Generator barrier: keeps filters on the decoded columns from being
    # rewritten into (and multiplying) the decode chain above.
    return decoded.select(F.inline(F.array(F.struct(*[f"`{c}`" for c in decoded.columns]))))
