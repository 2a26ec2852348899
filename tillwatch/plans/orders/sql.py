"""DuckDB SQL reference queries that define the expected results of the order queries."""

from tillwatch.plans.sql import (
    DAY,
    HOUR,
    MINUTE,
    ORDER_LINES,
    SECOND,
    timed,
    filter_valid,
    assign_windows,
)

_ARCHIVE = timed("order_events", "order_id")
_FEED = filter_valid(ORDER_LINES)
_DEADLINE = 10 * MINUTE


def _creates_with_payments(events: str) -> str:
    """Build a subquery that returns each create with its next payment time ``pay_t`` and an ``in_time`` flag."""
    return f"""(
    SELECT c.seq, c.order_id, c.t, min(p.t) AS pay_t, coalesce(pay_t - c.t < {_DEADLINE}, false) AS in_time
    FROM {events} c LEFT JOIN (SELECT * FROM {events} WHERE event_type = 'pay') p
      ON p.order_id = c.order_id AND (p.t, p.seq) > (c.t, c.seq)
    WHERE c.event_type = 'create' GROUP BY c.seq, c.order_id, c.t)"""


_CREATES = _creates_with_payments(_ARCHIVE)
_CREATE_COLUMNS = "seq AS create_seq, order_id, make_timestamp(t) AS create_ts"

PAYMENT_WAITS = (
    f"SELECT {_CREATE_COLUMNS}, (pay_t - t) / {SECOND} AS wait_s FROM {_CREATES}"
)

ORDER_STATUS = f"""
SELECT {_CREATE_COLUMNS}, make_timestamp(t + {_DEADLINE}) AS deadline_ts,
       make_timestamp(if(in_time, pay_t, NULL)) AS pay_ts, if(in_time, 'paid', 'timeout') AS status
FROM {_CREATES}"""

ORDER_TIMEOUT_JOB = f"""
SELECT {_CREATE_COLUMNS}, make_timestamp(t + {_DEADLINE}) AS deadline_ts,
       make_timestamp(if(in_time, pay_t, NULL)) AS pay_ts,
       if(in_time, 'pay successfully!', 'timeout!') AS result_msg,
       if(in_time, 'pay order', 'timeout order') AS label
FROM {_creates_with_payments(_FEED)}"""

UNPAID_ORDERS_JOB = f"""
SELECT {_CREATE_COLUMNS}, make_timestamp(t + {15 * MINUTE}) AS deadline_ts, make_timestamp(pay_t) AS late_pay_ts
FROM {_CREATES} WHERE pay_t IS NULL OR pay_t >= t + {15 * MINUTE}"""

ORDER_TIMEOUT_RATE_STREAM = f"""
SELECT make_timestamp(w) AS window_end, count(*) AS created, count(*) FILTER (NOT in_time) AS timed_out,
       timed_out / created AS timeout_rate, created >= 10 AND 2 * timed_out > created AS alarm
FROM {assign_windows(_creates_with_payments(_FEED), HOUR, 5 * MINUTE)} GROUP BY w"""

PAYMENT_OUTAGES = f"""
SELECT make_timestamp(min(w)) AS first_window_end, make_timestamp(max(w)) AS last_window_end,
       count(*) AS window_count, max(rate) AS peak_timeout_rate
FROM (SELECT w, avg(if(in_time, 0, 1)) AS rate, w // {5 * MINUTE} - row_number() OVER (ORDER BY w) AS outage
      FROM {assign_windows(_CREATES, HOUR, 5 * MINUTE)} GROUP BY w HAVING count(*) >= 10 AND rate > 0.5)
GROUP BY outage"""

ORDER_STATE_UPSERT_STREAM = f"""
SELECT order_id, count(*) AS event_count,
       make_timestamp(min(t) FILTER (event_type = 'create')) AS first_create_ts,
       make_timestamp(min(t) FILTER (event_type = 'pay')) AS first_pay_ts,
       make_timestamp(max(t)) AS last_ts, last(event_type ORDER BY t, from_feed, seq) AS last_event_type
FROM (SELECT order_id, event_type, t, seq, false AS from_feed FROM {_ARCHIVE}
      UNION ALL SELECT order_id, event_type, t, seq, true FROM {_FEED})
GROUP BY order_id"""

RESUME_ORDER_WATCH = f"""
SELECT *, if(pay_ts IS NULL, 'timeout', 'paid') AS status
FROM (SELECT {_CREATE_COLUMNS},
             (SELECT make_timestamp(min(p.t)) FROM {_FEED} p
              WHERE p.order_id = c.order_id AND p.event_type = 'pay'
                AND p.t >= c.t AND p.t < c.t + {_DEADLINE}) AS pay_ts
      FROM {_CREATES} c WHERE pay_t IS NULL AND t + {_DEADLINE} > epoch_us(TIMESTAMP '2024-03-04'))"""

SIGNUP_TO_PURCHASE = f"""
SELECT *, if(purchase_ts IS NULL, 'timeout', 'matched') AS status
FROM (SELECT event_id, user_id, ts AS signup_ts,
             (SELECT min(p.ts) FROM events p
              WHERE p.user_id = s.user_id AND p.event_type = 'purchase'
                AND (p.ts, p.event_id) > (s.ts, s.event_id) AND epoch_us(p.ts) - epoch_us(s.ts) < {DAY}) AS purchase_ts
      FROM events s WHERE event_type = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL)"""

ORDER_CONVERSION_HOURLY = f"""
SELECT make_timestamp(t - t % {HOUR}) AS hour_start, count(*) AS created, count(*) FILTER (in_time) AS paid,
       created - paid AS timed_out, paid / created AS pay_rate,
       avg((pay_t - t) / {SECOND}) FILTER (in_time) AS mean_wait_s,
       median((pay_t - t) / {SECOND}) FILTER (in_time) AS median_wait_s
FROM {_CREATES} GROUP BY hour_start"""

ORDER_DEADLINE_SWEEP = f"""
SELECT deadline_min, count(seq) FILTER (pay_t - t < deadline_min * {MINUTE}) AS paid, count(seq) - paid AS timed_out,
       paid - count(seq) FILTER (pay_t - t < (deadline_min - 1) * {MINUTE}) AS gained
FROM range(1, 61) deadlines(deadline_min) LEFT JOIN {_CREATES} ON true GROUP BY deadline_min"""

OPEN_ORDERS_BACKLOG = f"""
SELECT make_timestamp(m) AS minute_ts, count(*) AS open_creates, count(DISTINCT order_id) AS open_orders,
       make_timestamp(min(t)) AS oldest_create_ts
FROM (SELECT *, (t // {MINUTE} + unnest(range(11))) * {MINUTE} AS m FROM {_CREATES})
WHERE m >= t AND m < if(in_time, pay_t, t + {_DEADLINE}) GROUP BY m"""

PAYMENT_ANOMALIES = f"""
WITH placed AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY t, seq) AS place FROM {_ARCHIVE}),
history AS (
    SELECT *, max(t) FILTER (event_type = 'create') OVER earlier AS create_t,
           max(place) FILTER (event_type = 'create') OVER earlier AS create_place,
           max(place) FILTER (event_type = 'pay') OVER earlier AS pay_place
    FROM placed
    WINDOW earlier AS (PARTITION BY order_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq AS pay_seq, order_id, make_timestamp(t) AS pay_ts, make_timestamp(create_t) AS create_ts,
       CASE WHEN create_t IS NULL THEN 'orphan' WHEN pay_place > create_place THEN 'repeated'
            WHEN t - create_t >= {_DEADLINE} THEN 'late' END AS anomaly
FROM history WHERE event_type = 'pay' AND anomaly IS NOT NULL"""

ORDER_OUTCOMES_LOST_TO_LATENESS = f"""
WITH on_time AS (SELECT * FROM {_ARCHIVE} QUALIFY max(t) OVER (ORDER BY seq) - t < {SECOND})
SELECT {_CREATE_COLUMNS}, if(whole.in_time, 'paid', 'timeout') AS true_status,
       CASE live.in_time WHEN true THEN 'paid' WHEN false THEN 'timeout' ELSE 'missed' END AS live_status
FROM {_CREATES} whole LEFT JOIN {_creates_with_payments("on_time")} live USING (seq, order_id, t)
WHERE true_status <> live_status"""
