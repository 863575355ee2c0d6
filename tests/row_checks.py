"""Results as plain rows, compared with what SQL over the same tables gives."""

from __future__ import annotations

import collections
import glob
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_rows(df: DataFrame) -> list[tuple]:
    """Rows with binary as hex text and timestamps as epoch microseconds."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BinaryType):
            c = F.lower(F.hex(c))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = []
    for name, kind in zip(rel.columns, [str(t) for t in rel.types]):
        q = f'"{name}"'
        if kind == "BLOB":
            cols.append(f"lower(hex({q})) AS {q}")
        elif kind.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        else:
            cols.append(q)
    return list(rel.columns), con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()


def assert_same_rows(df: DataFrame, table_dir: str, sql: str) -> None:
    names, want = duck_rows(table_dir, sql)
    assert df.columns == names
    got = collections.Counter(plain_rows(df))
    expected = collections.Counter(want)
    assert got == expected, (list((got - expected).elements())[:3], list((expected - got).elements())[:3])
