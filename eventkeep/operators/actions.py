"""The keyed action table: appends, the upsert that reads it, layout and lookups.

The table is keyed by ``(user_id, event_timestamp)`` and, like a log-structured
store, is written by appending rows that carry their write position
``(write_ts, write_partition, write_offset)``. Reading it *through the upsert*
keeps, per key, the row with the greatest write position, so replays and
retried appends never change what readers see. Compaction rewrites the table
as its upserted form, clustered by user and newest first.

Every key-level step is an aggregate on the full key (evenly spread, with
map-side combine), and per-user steps are split into bounded (user, day) slices,
so one very active user never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventkeep.functions.schema import EVENT_COLUMNS, Field
from eventkeep.sources.tables import ENVELOPE_COLUMNS

KEY = ["user_id", "event_timestamp"]
WRITE_COLUMNS = ["write_ts", "write_partition", "write_offset"]
ACTION_COLUMNS = [*EVENT_COLUMNS, *WRITE_COLUMNS]
LOOKUP_COLUMNS = ["position", "event_timestamp", "event_id", "event_type", "device_type", "user_id"]

DEFAULT_BUCKETS = 64
SECONDS_PER_DAY = 86_400
BUCKET_COLUMNS = ["buckets", "user_bucket"]


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


# ---------------------------------------------------------------------------
# upsert


def latest_by_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns compare greatest.

    A ``max`` over a struct led by the order columns, which
    is combined map-side before the shuffle; rows tied on the whole struct are
    identical, so any of them is the answer.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def upsert_actions(actions: DataFrame) -> DataFrame:
    """The action table read through the upsert: latest write per (user_id, event_timestamp).

    Rows are dealt by key before they are sorted for the aggregate, as a whole
    part of a file takes much memory. It also spreads a busy user's rows where a
    join has brought them together.
    """
    dealt = actions.select(*ACTION_COLUMNS).repartition(*KEY)
    return latest_by_key(dealt, KEY, WRITE_COLUMNS).select(*ACTION_COLUMNS)


def superseded_writes(actions: DataFrame) -> DataFrame:
    """Writes that a later write of the same key replaced, with the replacing write's position."""
    # a key is one user's second, so few writes share it
    newest = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc() for c in WRITE_COLUMNS])
    place = F.struct("write_partition", "write_offset")
    return (
        actions.select(*ACTION_COLUMNS)
        .withColumns({"_winner": F.first(place).over(newest), "_newer": F.lag(place).over(newest)})
        .where((place != F.col("_winner")) & (place != F.col("_newer")))
        .select(
            *ACTION_COLUMNS,
            F.col("_winner.write_partition").alias("winner_write_partition"),
            F.col("_winner.write_offset").alias("winner_write_offset"),
        )
    )


def daily_changes(actions: DataFrame) -> DataFrame:
    """What each UTC day changed in the table: new keys, and keys with other values than at the end of the day before.

    Applied day by day, the changes rebuild the table as of any day's end.
    Writes that were replaced on their own day leave no trace.
    """
    values = ["event_id", "event_type", "device_type"]
    # With the writes of a key in one place, both steps below do without a further shuffle.
    writes = actions.select(*ACTION_COLUMNS, utc_day(F.col("write_ts")).alias("day")).repartition(*KEY)
    daily = latest_by_key(writes, ["day", *KEY], WRITE_COLUMNS).withColumn("_now", F.struct(*values))
    daily = daily.withColumn("_before", F.lag("_now").over(Window.partitionBy(*KEY).orderBy("day")))
    return daily.where(~F.col("_now").eqNullSafe(F.col("_before"))).select(
        "day", *KEY, F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"),
        *values, *[F.col(f"_before.{v}").alias(f"previous_{v}") for v in values],
    )


# ---------------------------------------------------------------------------
# appends and batches


def messages_as_actions(decoded: DataFrame) -> DataFrame:
    """Decoded message rows as action rows, the envelope position becoming the write position."""
    return decoded.select(
        *[c for c in decoded.columns if c not in (*ENVELOPE_COLUMNS, "schema_id", "reject_reason")],
        F.col("timestamp").alias("write_ts"),
        F.col("partition").alias("write_partition"),
        F.col("offset").alias("write_offset"),
    )


def append_actions(batch: DataFrame, table: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append a batch to the action table as is; merging happens when the table is read.

    ``fmt`` and ``options`` name the sink, such as a connector to a key-value store.
    """
    batch.select(*ACTION_COLUMNS).write.mode("append").format(fmt).options(**(options or {})).save(table)


# ---------------------------------------------------------------------------
# positions within a user


def newest_first_positions(df: DataFrame, user: str = "user_id", ts: str = "event_timestamp") -> DataFrame:
    """Add ``position``: 1 for each user's greatest ``ts``, rising toward older rows.

    ``df`` must be keyed by (user, ts). Ranking runs inside (user, day) slices,
    which hold at most 86,400 rows because the key is unique per second; a small
    table of slice sizes, summed newest day first, offsets each slice. No
    window ever spans a whole user.
    """
    day = F.floor(F.col(ts) / SECONDS_PER_DAY)
    sliced = df.withColumn("_day", day)
    in_slice = Window.partitionBy(user, "_day").orderBy(F.col(ts).desc())
    ranked = sliced.withColumn("_local", F.row_number().over(in_slice))
    sizes = sliced.groupBy(user, "_day").agg(F.count(F.lit(1)).alias("_size"))
    newer = Window.partitionBy(user).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(user, "_day", F.coalesce(F.sum("_size").over(newer), F.lit(0)).alias("_before"))
    return ranked.join(offsets, [user, "_day"]).select(
        *df.columns, (F.col("_before") + F.col("_local")).cast("int").alias("position")
    )


# ---------------------------------------------------------------------------
# layout


def user_bucket(user: Column, buckets: int | Column) -> Column:
    """Storage bucket of a user: a stable hash of the exact user id."""
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


def cluster_by_user(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS, files: int | None = None) -> None:
    """Write ``df`` with each user's rows in one bucket folder, newest first.

    Rows are range-partitioned on (bucket, user, time desc), so one busy user
    is spread over several files of its bucket instead of one task; each file
    is sorted the same way. The number of buckets is kept with the table, as the
    folder level above them. The output path must be new.
    """
    n_files = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    order = [F.col("user_bucket"), F.col("user_id"), F.col("event_timestamp").desc()]
    (
        df.withColumns({"buckets": F.lit(buckets), "user_bucket": user_bucket(F.col("user_id"), buckets)})
        .repartitionByRange(int(n_files), *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy(*BUCKET_COLUMNS)
        .parquet(path)
    )


def of_user(clustered: DataFrame, user_id: str) -> DataFrame:
    """One user's rows of a table in bucket folders, reading only that user's bucket."""
    user = F.lit(user_id)
    return clustered.where((F.col("user_bucket") == user_bucket(user, F.col("buckets"))) & (F.col("user_id") == user))


def compact_actions(actions: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Write the upserted table (all eight columns) to a new ``path``, clustered by user."""
    cluster_by_user(upsert_actions(actions), path, buckets)
    return actions.sparkSession.read.parquet(path).select(*ACTION_COLUMNS)


def clustered_positions(actions: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Cluster the upserted table by user at ``path`` and read it back with positions."""
    table = upsert_actions(actions).select(*EVENT_COLUMNS)
    cluster_by_user(table, path, buckets)
    stored = actions.sparkSession.read.parquet(path)
    return newest_first_positions(stored).select(
        "user_id", "event_timestamp", "position", "event_id", "event_type", "device_type"
    )


# ---------------------------------------------------------------------------
# lookups


def most_active_user(actions: DataFrame) -> str | None:
    """The user id with the most rows (ties: smallest by code point); a single value."""
    top = (
        actions.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.col("_rows").desc(), F.col("user_id").asc())
        .limit(1)
        .collect()
    )
    return top[0].user_id if top else None


def user_history(table: DataFrame, user_id: str, limit: int | None = None) -> DataFrame:
    """One user's rows newest first with positions; the key lookup of the store.

    The user filter is an equality on a grouping key, so it is pushed below the
    upsert into the scan. ``limit`` keeps the newest ``limit`` rows.
    """
    rows = table.where(F.col("user_id") == F.lit(user_id)).select(*EVENT_COLUMNS)
    if limit is not None:
        newest = rows.orderBy(F.col("event_timestamp").desc()).limit(limit)
        w = Window.orderBy(F.col("event_timestamp").desc())
        return newest.select(F.row_number().over(w).alias("position"), *EVENT_COLUMNS).select(*LOOKUP_COLUMNS)
    return newest_first_positions(rows).select(*LOOKUP_COLUMNS)


def histories_of(actions: DataFrame, users: DataFrame) -> DataFrame:
    """The histories of all ``users`` (user_id) from the appended table, as ``user_history`` gives each.

    Rows of other users are left out before the upsert, so only the histories
    asked for are shuffled by key. Of a table in bucket folders, only buckets
    with such users are read, which Spark finds out while it runs. ``users`` may
    have any number of rows; repeated, null and empty ids add nothing.
    """
    users, keys = users.select("user_id").where("user_id != ''").distinct(), ["user_id"]
    if set(BUCKET_COLUMNS) <= set(actions.columns):
        # one number unless the table's layout was changed
        layouts = [r.buckets for r in actions.select("buckets").distinct().collect()]
        users = users.withColumn("buckets", F.explode(F.array(*map(F.lit, layouts)).cast("array<int>")))
        users = users.withColumn("user_bucket", user_bucket(F.col("user_id"), F.col("buckets")))
        keys = [*BUCKET_COLUMNS, *keys]
    table = upsert_actions(actions.join(users, keys, "left_semi"))
    return newest_first_positions(table.select(*EVENT_COLUMNS)).select("user_id", "position", *EVENT_COLUMNS[:-1])


def _of_keys(actions: DataFrame, keys: DataFrame) -> DataFrame:
    """The writes of a few keys: ``keys`` is limited to the rows of a preview, so it is broadcast."""
    return actions.join(F.broadcast(keys), KEY, "left_semi")


def preview_actions(actions: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the table that ``actions`` were appended to."""
    keys = actions.select(*KEY).distinct().limit(n)
    return upsert_actions(_of_keys(actions, keys)).select(*EVENT_COLUMNS)


def preview_actions_ordered(actions: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (user ascending, newest first), numbered."""
    order = [F.col("user_id").asc(), F.col("event_timestamp").desc()]
    keys = actions.select(*KEY).distinct().orderBy(*order).limit(n)
    first = upsert_actions(_of_keys(actions, keys))
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *EVENT_COLUMNS).select(
        *LOOKUP_COLUMNS
    )


def latest_action_per_user(actions: DataFrame) -> DataFrame:
    """Each user's row with the greatest event_timestamp, in its latest write."""
    order = ["event_timestamp", *WRITE_COLUMNS]
    return latest_by_key(actions.select(*ACTION_COLUMNS), ["user_id"], order).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------------------
# schema migration and merges


def in_reader_shape(actions: DataFrame, reader: list[Field], keep: tuple[str, ...] = ()) -> DataFrame:
    """Event rows with the fields of ``reader``: numbers widened, missing fields at their default.

    ``keep`` names further columns carried after the reader's fields.
    """

    def field(f: Field) -> Column:
        value = F.col(f.name) if f.name in actions.columns else F.lit(f.default)
        return value.cast(f.spark_type).alias(f.name)

    return actions.select(*map(field, reader), *keep)


def merge_writes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union two write sets of one shape and keep the latest write per key.

    Both sides carry (write_ts, write_partition, write_offset) and compare as
    one order.
    """
    both = existing.unionByName(incoming)
    return latest_by_key(both, KEY, WRITE_COLUMNS).select(*[c for c in existing.columns if c not in WRITE_COLUMNS])
