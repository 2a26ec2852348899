"""Helpers for building the DuckDB reference queries that tests compare Spark results against.

The queries favour readability over speed and share no code with the Spark jobs. Timestamps are handled
as epoch microseconds in column ``t`` and returned as timezone-naive UTC timestamps.
"""

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _fields(table: str, line_expr: str, separator: str) -> str:
    trim_expr = r"regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"(SELECT *, [{trim_expr} FOR part IN string_split({line_expr}, '{separator}')] AS f FROM {table})"


def _number(position: int, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match(f[{position}], '[+-]?[0-9]+'), try_cast(f[{position}] AS {sql_type}), NULL)"


def _with_reject_reason(
    parse_query: str, min_fields: int, bad_id_condition: str
) -> str:
    """Add ``t`` and a rejection ``reason`` to parsed lines with epoch seconds in column ``s``."""
    return f"""(
    SELECT *, if(s BETWEEN 946684800 AND 4102444799, s, NULL) * {SECOND} AS t,
           CASE WHEN line IS NULL OR regexp_full_match(line, '[\\x00-\\x20]*') THEN 'blank'
                WHEN len(f) < {min_fields} THEN 'too_few_fields'
                WHEN {bad_id_condition} THEN 'bad_id'
                WHEN t IS NULL THEN 'bad_time' END AS reason
    FROM ({parse_query}))"""


def parse_behavior_lines(table: str) -> str:
    """Parse and validate the behavior lines in ``table``, keeping invalid rows with their rejection reason."""
    parse_query = f"""SELECT *, {_number(1)} AS user_id, {_number(2)} AS item_id, {_number(3, "INTEGER")} AS category_id,
                f[4] AS behavior, {_number(5)} AS s FROM {_fields(table, "line", ",")}"""
    return _with_reject_reason(
        parse_query, 5, "user_id IS NULL OR item_id IS NULL OR category_id IS NULL"
    )


LOGIN_LINES = _with_reject_reason(
    f"""SELECT *, {_number(1)} AS user_id, f[2] AS ip, f[3] AS event_type, {_number(4)} AS s
        FROM {_fields("login_feed", "line", ",")}""",
    4,
    "user_id IS NULL",
)

ORDER_LINES = _with_reject_reason(
    f"""SELECT *, {_number(1)} AS order_id, f[2] AS event_type, {_number(3)} AS s
        FROM {_fields("order_feed", "line", ",")}""",
    3,
    "order_id IS NULL",
)

LOG_LINES = _with_reject_reason(
    rf"""SELECT *, f[1] AS ip, f[2] AS user_id, f[6] AS http_method, f[7] AS url,
                if(regexp_full_match(f[4], '\d\d?/\d\d?/\d\d\d\d:\d\d?:\d\d?:\d\d?'),
                   epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT, NULL) AS s
         FROM {_fields("access_log_files", "rtrim(line, ' ')", " ")}""",
    7,
    "false",
)


def filter_valid(parsed_lines: str) -> str:
    """Select the parsed lines that passed validation."""
    return f"(SELECT * FROM {parsed_lines} WHERE reason IS NULL)"


def timed(table: str, *required_cols: str) -> str:
    """Select rows with non-null ``ts`` and ``required_cols``, replacing ``ts`` with epoch microseconds in ``t``."""
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in ("ts", *required_cols)
    )
    return f"(SELECT * EXCLUDE (ts), epoch_us(ts) AS t FROM {table} WHERE {not_null_condition})"


def assign_windows(events: str, size: int, slide: int) -> str:
    """Explode each event into one row per sliding window containing it, with the window end in ``w``."""
    return f"(SELECT *, (t // {slide} + unnest(range(1, {size // slide + 1}))) * {slide} AS w FROM {events})"


def top_n_per_window(windowed_events: str, key: str, n: int) -> str:
    """Select the top ``n`` keys by event count in each window."""
    return f"""
    SELECT make_timestamp(w) AS window_end,
           row_number() OVER (PARTITION BY w ORDER BY count(*) DESC, {key}) AS rank_no, {key}, count(*) AS cnt
    FROM {windowed_events} GROUP BY w, {key} QUALIFY rank_no <= {n}"""


def sessions(events: str, key: str) -> str:
    """Sessionize events by ``key``, adding a ``session`` number that increments after a gap of 30 minutes or more."""
    return f"""(
    SELECT *, sum(starts) OVER (PARTITION BY {key} ORDER BY t, seq) AS session
    FROM (SELECT *, if(t - lag(t) OVER (PARTITION BY {key} ORDER BY t, seq) < {30 * MINUTE}, 0, 1) AS starts
          FROM {events}))"""
