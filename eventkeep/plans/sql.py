"""Results of the jobs stated in SQL, used to test them.

Each constant is a DuckDB query over the input tables registered as views
under their names (``action_log``, ``messages``, ``schemas``,
``event_records``, ``raw_events``, ``events``). They describe what a job
returns, not how it runs: the jobs themselves are Spark plans.
"""

# The keyed action table read through the upsert: per (user_id, event_timestamp)
# the write with the greatest (write_ts, write_partition, write_offset).
UPSERTED_ACTIONS = """
SELECT event_timestamp, event_id, event_type, device_type, user_id, write_ts, write_partition, write_offset
FROM (SELECT DISTINCT * FROM action_log)
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_timestamp
    ORDER BY write_ts DESC, write_partition DESC, write_offset DESC) = 1
"""

_MOST_ACTIVE_USER = """
SELECT user_id FROM action_log GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
"""

# The most active user's rows of the upserted table, newest first, numbered.
MOST_ACTIVE_USER_HISTORY = f"""
WITH up AS ({UPSERTED_ACTIONS})
SELECT CAST(row_number() OVER (ORDER BY event_timestamp DESC) AS INTEGER) AS position,
       event_timestamp, event_id, event_type, device_type, user_id
FROM up WHERE user_id = ({_MOST_ACTIVE_USER})
"""

# The same user's five newest rows.
MOST_ACTIVE_USER_LATEST_FIVE = f"""
SELECT * FROM ({MOST_ACTIVE_USER_HISTORY}) WHERE position <= 5
"""

# The first ten keys of the upserted table in key order: user ascending, newest first.
FIRST_TEN_IN_KEY_ORDER = f"""
WITH up AS ({UPSERTED_ACTIONS}),
numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY user_id, event_timestamp DESC) AS INTEGER) AS position, *
    FROM up)
SELECT position, event_timestamp, event_id, event_type, device_type, user_id
FROM numbered WHERE position <= 10
"""

# Each user's newest event in the upserted table.
NEWEST_ACTION_PER_USER = f"""
SELECT event_timestamp, event_id, event_type, device_type, user_id
FROM ({UPSERTED_ACTIONS})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC) = 1
"""

# Writes that lost to a later write of their key, with the winner's position.
SUPERSEDED_WRITES = f"""
WITH up AS ({UPSERTED_ACTIONS})
SELECT w.*, up.write_partition AS winner_write_partition, up.write_offset AS winner_write_offset
FROM (SELECT DISTINCT * FROM action_log) w
JOIN up USING (user_id, event_timestamp)
WHERE w.write_partition <> up.write_partition OR w.write_offset <> up.write_offset
"""

# Every key of the upserted table with its rank by recency within the user.
USER_POSITIONS = f"""
SELECT user_id, event_timestamp,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC) AS INTEGER) AS position,
       event_id, event_type, device_type
FROM ({UPSERTED_ACTIONS})
"""

# The upserted table in the latest reader shape: event_id widened, channel defaulted.
UPSERTED_IN_READER_SHAPE = f"""
SELECT event_timestamp, CAST(event_id AS BIGINT) AS event_id, event_type, device_type, user_id,
       'web' AS channel
FROM ({UPSERTED_ACTIONS})
"""

# Distinct messages, first and last offset per topic partition.
TOPIC_PARTITION_OFFSETS = """
SELECT topic, partition, count(DISTINCT "offset") AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM messages GROUP BY topic, partition
"""

# Each subject's latest schema version.
LATEST_SCHEMA_PER_SUBJECT = """
SELECT subject, version, schema_id, schema_json FROM (SELECT DISTINCT * FROM schemas)
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1
"""

_HEADER_ID = """CASE WHEN octet_length(value) >= 5
    THEN ('0x' || substring(hex(value), 3, 8))::BIGINT END"""

# Every distinct message with the id in its header and that id's schema text.
WRITER_SCHEMA_PER_MESSAGE = f"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", {_HEADER_ID} AS schema_id FROM messages),
s AS (SELECT DISTINCT CAST(schema_id AS BIGINT) AS schema_id, schema_json FROM schemas)
SELECT m.topic, m.partition, m."offset", m.schema_id, s.schema_json
FROM m LEFT JOIN s ON m.schema_id = s.schema_id
"""

# Distinct messages per topic and writer id (null without a zero magic byte),
# and whether the catalogue knows the id.
MESSAGES_PER_WRITER_ID = f"""
WITH m AS (
    SELECT DISTINCT topic, partition, "offset",
        CASE WHEN octet_length(value) >= 5 AND substring(hex(value), 1, 2) = '00'
             THEN ('0x' || substring(hex(value), 3, 8))::BIGINT END AS schema_id
    FROM messages)
SELECT topic, schema_id,
       schema_id IS NOT NULL AND schema_id IN (SELECT CAST(schema_id AS BIGINT) FROM schemas) AS known,
       count(*) AS messages
FROM m GROUP BY topic, schema_id
"""

# Every archived envelope row, as stored.
ALL_MESSAGES = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM messages
"""

# One row per position of the main topic.
MAIN_TOPIC_POSITIONS = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType
FROM messages WHERE topic = 'events-topic'
"""

# Typed records flagged: every field present and a non-empty user id.
TYPED_RECORDS_FLAGGED = """
SELECT event_timestamp, event_id, event_type, device_type, user_id,
       coalesce(event_timestamp IS NOT NULL AND event_id IS NOT NULL AND event_type IS NOT NULL
                AND device_type IS NOT NULL AND user_id IS NOT NULL AND user_id <> '', false) AS valid
FROM event_records
"""

_TRIMMED_TS = r"regexp_replace(event_timestamp, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g')"
_TRIMMED_ID = r"regexp_replace(event_id, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g')"


def _landed_records_flagged(strict: bool) -> str:
    value_lists = (
        """
        WHEN event_type NOT IN ('click', 'pageview', 'login', 'download') THEN 'unknown event_type'
        WHEN device_type NOT IN ('mobile', 'tablet', 'laptop') THEN 'unknown device_type'"""
        if strict
        else ""
    )
    return f"""
WITH lines AS (SELECT DISTINCT * FROM raw_events),
typed AS (
    SELECT source_file, line_no,
        CASE WHEN regexp_full_match({_TRIMMED_TS}, '[+-]?[0-9]+')
             THEN TRY_CAST({_TRIMMED_TS} AS BIGINT) END AS ts,
        CASE WHEN regexp_full_match({_TRIMMED_ID}, '[+-]?[0-9]+')
             THEN TRY_CAST({_TRIMMED_ID} AS INTEGER) END AS id,
        event_timestamp IS NULL AS ts_missing, event_id IS NULL AS id_missing,
        event_type, device_type, user_id
    FROM lines),
reasons AS (
    SELECT *, CASE
        WHEN ts_missing THEN 'missing event_timestamp'
        WHEN ts IS NULL THEN 'event_timestamp is not an integer'
        WHEN id_missing THEN 'missing event_id'
        WHEN id IS NULL THEN 'event_id is not a 32-bit integer'
        WHEN event_type IS NULL THEN 'missing event_type'
        WHEN device_type IS NULL THEN 'missing device_type'
        WHEN user_id IS NULL THEN 'missing user_id'
        WHEN user_id = '' THEN 'empty user_id'{value_lists}
        END AS reject_reason
    FROM typed)
SELECT source_file, line_no, ts AS event_timestamp, id AS event_id, event_type, device_type, user_id,
       reject_reason IS NULL AS valid, reject_reason
FROM reasons
"""


# Landed text records parsed into the event schema, flagged, with the first failed check.
LANDED_RECORDS_FLAGGED = _landed_records_flagged(strict=False)
# The same with event and device types held to their value lists.
LANDED_RECORDS_FLAGGED_STRICT = _landed_records_flagged(strict=True)

# User '7' of the generic events table after adapting it to action records and
# collapsing each (user, second) to the greatest (event_id, event_type, device_type).
SHARED_EVENTS_USER_7 = """
WITH records AS (
    SELECT CAST(floor(epoch(ts)) AS BIGINT) AS event_timestamp,
           CASE WHEN event_id BETWEEN -2147483648 AND 2147483647 THEN CAST(event_id AS INTEGER) END AS event_id,
           event_type,
           CASE WHEN regexp_full_match(json_extract_string(props, '$.k'), '[0-9]+')
                THEN ['mobile', 'tablet', 'laptop'][
                    CAST(CAST(json_extract_string(props, '$.k') AS DECIMAL(38, 0)) % 3 AS INTEGER) + 1] END
               AS device_type,
           CAST(user_id AS VARCHAR) AS user_id
    FROM events),
valid AS (
    SELECT DISTINCT * FROM records
    WHERE event_timestamp IS NOT NULL AND event_id IS NOT NULL AND event_type IS NOT NULL
      AND device_type IS NOT NULL AND user_id IS NOT NULL),
kept AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp
                               ORDER BY event_id DESC, event_type DESC, device_type DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY event_timestamp DESC) AS INTEGER) AS position,
       event_timestamp, event_id, event_type, device_type, user_id
FROM kept WHERE user_id = '7'
"""

# Each user's actions in order of time, cut where more than half an hour passes without one.
USER_SESSIONS = f"""
WITH paused AS (
    SELECT user_id, event_timestamp,
           event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
    FROM ({UPSERTED_ACTIONS})),
numbered AS (
    SELECT user_id, event_timestamp,
           count(*) FILTER (WHERE pause IS NULL OR pause > 1800)
               OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session
    FROM paused)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS actions
FROM numbered GROUP BY user_id, session
"""

# The histories of all users with a record that lacks a field.
AFFECTED_USER_HISTORIES = f"""
SELECT user_id, position, event_timestamp, event_id, event_type, device_type
FROM ({USER_POSITIONS})
WHERE user_id <> '' AND user_id IN (
    SELECT user_id FROM event_records
    WHERE event_timestamp IS NULL OR event_id IS NULL OR event_type IS NULL OR device_type IS NULL)
"""

# Neighbouring offsets of a topic partition that lie more than one apart.
MISSING_OFFSETS = """
WITH present AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM messages),
pairs AS (
    SELECT *, lead("offset") OVER later AS next_offset, lead(timestamp) OVER later AS after_ts
    FROM present WINDOW later AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT topic, partition, "offset" + 1 AS first_missing, next_offset - 1 AS last_missing,
       timestamp AS before_ts, after_ts
FROM pairs WHERE next_offset > "offset" + 1
"""

# The last write of each key on each day, if its values differ from those of the key's day before.
DAILY_CHANGES = """
WITH days AS (
    SELECT *, CAST(to_timestamp(floor(epoch_us(write_ts) / 1000000)) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT DISTINCT * FROM action_log)),
ends AS (
    SELECT * FROM days
    QUALIFY row_number() OVER (PARTITION BY day, user_id, event_timestamp
                               ORDER BY write_ts DESC, write_partition DESC, write_offset DESC) = 1),
pairs AS (
    SELECT *, lag(event_id) OVER earlier AS previous_event_id, lag(event_type) OVER earlier AS previous_event_type,
           lag(device_type) OVER earlier AS previous_device_type
    FROM ends WINDOW earlier AS (PARTITION BY user_id, event_timestamp ORDER BY day))
SELECT day, user_id, event_timestamp, CASE WHEN previous_event_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       event_id, event_type, device_type, previous_event_id, previous_event_type, previous_device_type
FROM pairs
WHERE previous_event_id IS NULL
   OR (event_id, event_type, device_type) <> (previous_event_id, previous_event_type, previous_device_type)
"""

# The action table with all valid landed lines written after it, in order of file and line.
WITH_LANDED_LINES = f"""
WITH writes AS (
    SELECT event_timestamp, event_id, event_type, device_type, user_id, 0 AS landed,
           write_ts, write_partition, write_offset, '' AS source_file, 0 AS line_no
    FROM action_log
    UNION ALL
    SELECT event_timestamp, event_id, event_type, device_type, user_id, 1, NULL, NULL, NULL, source_file, line_no
    FROM ({LANDED_RECORDS_FLAGGED}) WHERE valid)
SELECT event_timestamp, event_id, event_type, device_type, user_id
FROM writes
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_timestamp
    ORDER BY landed DESC, write_ts DESC, write_partition DESC, write_offset DESC, source_file DESC, line_no DESC) = 1
"""
