"""DuckDB reference SQL that defines the expected results of the intake queries over the input tables."""

from tillwatch.plans.sql import (
    LOG_LINES,
    LOGIN_LINES,
    ORDER_LINES,
    SECOND,
    parse_behavior_lines,
    timed,
    filter_valid,
)

_FILES = parse_behavior_lines("behavior_files")
_TOPIC = parse_behavior_lines("behavior_topic")

INGEST_BEHAVIORS = f"""
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(t) AS ts FROM {filter_valid(_FILES)}"""

INGEST_ACCESS_LOGS = f"SELECT seq, ip, user_id, make_timestamp(t) AS ts, http_method, url FROM {filter_valid(LOG_LINES)}"

INGEST_LOGINS = f"SELECT seq, user_id, ip, event_type, make_timestamp(t) AS ts FROM {filter_valid(LOGIN_LINES)}"

INGEST_ORDERS = f"SELECT seq, order_id, event_type, make_timestamp(t) AS ts FROM {filter_valid(ORDER_LINES)}"

LAND_BEHAVIOR_TOPIC = f"""
SELECT DISTINCT topic_partition, msg_offset, user_id, item_id, category_id, behavior, make_timestamp(t) AS ts
FROM {filter_valid(_TOPIC)}"""

REJECTED_LINES = f"""
SELECT * FROM (
    SELECT 'behavior_topic' AS source_table, msg_offset AS line_ref, reason, line FROM {_TOPIC}
    UNION ALL SELECT 'behavior_files', seq, reason, line FROM {_FILES}
    UNION ALL SELECT 'access_log_files', seq, reason, line FROM {LOG_LINES}
    UNION ALL SELECT 'login_feed', seq, reason, line FROM {LOGIN_LINES}
    UNION ALL SELECT 'order_feed', seq, reason, line FROM {ORDER_LINES}
) WHERE reason IS NOT NULL"""

STRICT_LOG_LOAD = f"""
SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines,
       min(seq) FILTER (reason IS NOT NULL) AS first_bad_seq,
       bad_lines = 0 AS accepted, if(accepted, line_count, 0) AS rows_loaded
FROM {LOG_LINES} GROUP BY file_name"""

PUBLISH_BEHAVIOR_FILES = "SELECT NULL::VARCHAR AS msg_key, line FROM behavior_files"

REPLAY_BEHAVIORS = rf"""
SELECT concat_ws(',', user_id, item_id, category_id, behavior, t // {SECOND}) AS line
FROM {timed("behaviors", "user_id", "item_id", "category_id", "behavior")}
WHERE year(make_timestamp(t)) BETWEEN 2000 AND 2099
  AND NOT regexp_matches(behavior, '[,\x00-\x1f]') AND behavior = trim(behavior, ' ')"""

MERGE_BEHAVIOR_FILES = f"""
WITH archived AS (
    SELECT * FROM {timed("behaviors", "user_id", "item_id", "behavior")}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id, behavior, t ORDER BY seq DESC) = 1
), uploaded AS (
    SELECT * FROM {filter_valid(_FILES)}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id, behavior, t ORDER BY seq DESC) = 1
)
SELECT user_id, item_id, behavior, make_timestamp(t) AS ts, coalesce(u.category_id, a.category_id) AS category_id,
       CASE WHEN a.seq IS NULL THEN 'inserted'
            WHEN u.seq IS NULL OR u.category_id = a.category_id THEN 'kept' ELSE 'updated' END AS outcome
FROM archived a FULL JOIN uploaded u USING (user_id, item_id, behavior, t)"""

TOPIC_OFFSET_AUDIT = """
SELECT topic_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count,
       count(DISTINCT msg_offset) FILTER (line IS NULL) AS null_messages
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS step
      FROM behavior_topic)
GROUP BY topic_partition"""


def _quality_metrics_sql(
    table: str, key_col: str, type_col: str, known_types: str, *other_cols: str
) -> str:
    return f"""
    SELECT '{table}' AS source_table, make_timestamp(epoch_us(ts))::DATE AS event_date, count(*) AS row_count,
           row_count - count({key_col}) AS null_keys, row_count - count(*) FILTER ({type_col} IN ({known_types})) AS odd_types,
           row_count - count(DISTINCT row({", ".join([key_col, type_col, *other_cols])}, ts)) AS resent_rows
    FROM {table} GROUP BY event_date"""


ARCHIVE_QUALITY_REPORT = " UNION ALL ".join(
    [
        _quality_metrics_sql(
            "behaviors",
            "item_id",
            "behavior",
            "'pv', 'cart', 'fav', 'buy'",
            "user_id",
            "category_id",
        ),
        _quality_metrics_sql(
            "web_requests",
            "url",
            "http_method",
            "'GET', 'POST', 'HEAD', 'OPTIONS'",
            "ip",
            "user_id",
        ),
        _quality_metrics_sql(
            "login_events",
            "user_id",
            "event_type",
            "'fail', 'success', 'logout', 'captcha'",
            "ip",
        ),
        _quality_metrics_sql(
            "order_events", "order_id", "event_type", "'create', 'pay', 'other'"
        ),
    ]
)

DISORDER_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, delay_s::BIGINT AS delay_s, count(*) AS row_count,
           count(*) FILTER (lag_s > delay_s) AS late_rows, max(lag_s) AS max_lag_s
    FROM (SELECT (max(t) OVER (ORDER BY seq) - t) // {SECOND} AS lag_s, unnest([0, 1, 10, 60, 600, 3600]) AS delay_s
          FROM {timed(table)})
    GROUP BY delay_s"""
    for table in ("behaviors", "web_requests", "login_events", "order_events")
)
