"""DuckDB SQL reference queries that define the expected results of the login queries."""

from tillwatch.plans.sql import (
    HOUR,
    LOGIN_LINES,
    MINUTE,
    SECOND,
    parse_behavior_lines,
    timed,
    filter_valid,
    assign_windows,
)

_FEED = filter_valid(LOGIN_LINES)
_HORIZON = 2 * SECOND


def _with_row_number(events: str) -> str:
    return f"(SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, seq) AS place FROM {events})"


def _failure_pairs_sql(numbered_events: str) -> str:
    return f"""(
    SELECT a.seq AS first_seq, b.seq AS last_seq, a.user_id, a.t AS first_t, b.t AS last_t,
           a.ip AS first_ip, b.ip AS last_ip
    FROM {numbered_events} a JOIN {numbered_events} b ON b.user_id = a.user_id AND b.place = a.place + 1
    WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND b.t - a.t < {_HORIZON})"""


_LOGINS = _with_row_number(timed("login_events", "user_id"))

# When a timer fires, it counts the failures since the previous timer or the last non-failure event, whichever is later.
_BURSTS = f"""(
WITH timers AS (
    SELECT *, lag(fires, 1, 0) OVER (PARTITION BY user_id ORDER BY fires) AS fired_before
    FROM (SELECT DISTINCT user_id, t + {_HORIZON} AS fires FROM {_LOGINS} WHERE event_type = 'fail')
), resets AS (
    SELECT user_id, t, max(place) AS place FROM {_LOGINS} WHERE event_type IS DISTINCT FROM 'fail' GROUP BY ALL
)
SELECT m.user_id, fires, min(e.t) AS first_t, max(e.t) AS last_t, count(*) AS fail_count,
       count(DISTINCT e.ip) AS ip_count
FROM timers m ASOF LEFT JOIN resets r ON r.user_id = m.user_id AND r.t <= m.fires
JOIN {_LOGINS} e ON e.user_id = m.user_id AND e.t > fired_before AND e.t <= fires
WHERE e.event_type = 'fail' AND e.place > coalesce(r.place, 0)
GROUP BY m.user_id, fires HAVING fail_count >= 2)"""

_SUSPECT_LOGINS = f"""(
WITH series AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail')
                  OVER (PARTITION BY user_id ORDER BY place DESC) AS series
    FROM {_LOGINS}
)
SELECT s.seq, s.user_id, s.ip, s.t, s.place, count(*) AS fail_count
FROM series s JOIN series e USING (user_id, series)
WHERE s.event_type = 'success' AND e.event_type = 'fail' AND s.t - e.t < {10 * MINUTE}
GROUP BY ALL HAVING fail_count >= 3)"""

_FAIL_TIMES = (
    "make_timestamp(first_t) AS first_fail_ts, make_timestamp(last_t) AS last_fail_ts"
)

LOGIN_FAIL_BURSTS = f"""
SELECT user_id, make_timestamp(fires) AS alert_ts, {_FAIL_TIMES}, fail_count, ip_count FROM {_BURSTS}"""

LOGIN_FAIL_BURSTS_JOB = f"""
SELECT user_id, {_FAIL_TIMES}, fail_count, '2秒内连续登陆失败' || fail_count || '次' AS warning_msg FROM {_BURSTS}"""

LOGIN_FAIL_PAIRS = f"SELECT first_seq, last_seq, user_id, {_FAIL_TIMES}, first_ip, last_ip FROM {_failure_pairs_sql(_LOGINS)}"

LOGIN_FAIL_PAIRS_JOB = f"""
SELECT first_seq, user_id, {_FAIL_TIMES}, '在2秒内连续2次登陆失败！' AS warning_msg FROM {_failure_pairs_sql(_with_row_number(_FEED))}"""

FALSE_LOGIN_ALERTS = f"""
SELECT make_timestamp(first_t)::DATE AS alert_date, count(*) AS alerts, count(*) FILTER (NOT genuine) AS false_alerts,
       count(DISTINCT user_id) AS alerted_users,
       alerted_users - count(DISTINCT user_id) FILTER (genuine) AS falsely_alerted_users
FROM (SELECT *, first_t <> last_t OR first_ip IS DISTINCT FROM last_ip AS genuine FROM {_failure_pairs_sql(_LOGINS)})
GROUP BY alert_date"""

LOGIN_FAIL_RUNS = f"""
SELECT min_by(seq, place) AS first_seq, user_id, make_timestamp(min(t)) AS first_fail_ts,
       make_timestamp(max(t)) AS last_fail_ts, count(*) AS fail_count, count(DISTINCT ip) AS ip_count
FROM (SELECT e.*, count(*) FILTER (last_seq IS NULL) OVER (PARTITION BY e.user_id ORDER BY place) AS run
      FROM {_LOGINS} e LEFT JOIN {_failure_pairs_sql(_LOGINS)} ON last_seq = seq)
GROUP BY user_id, run HAVING fail_count >= 2"""

LOGINS_AFTER_FAILURES = f"""
SELECT seq, user_id, ip, make_timestamp(t) AS ts, fail_count,
       EXISTS (FROM {_LOGINS} e
               WHERE e.user_id = s.user_id AND e.ip = s.ip
                 AND e.event_type = 'success' AND e.place < s.place) AS known_ip
FROM {_SUSPECT_LOGINS} s"""

PASSWORD_SPRAYING = f"""
SELECT make_timestamp(w) AS window_end, ip, count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
       count(*) FILTER (event_type = 'fail') AS failures, count(*) FILTER (event_type = 'success') AS successes
FROM {assign_windows(timed("login_events", "user_id", "ip"), 10 * MINUTE, MINUTE)}
GROUP BY w, ip HAVING failed_users >= 5"""

LOGIN_ALERT_DIGEST = f"""
WITH bursts AS (SELECT user_id, make_timestamp(first_t)::DATE AS alert_date, count(*) AS n FROM {_BURSTS} GROUP BY ALL),
pairs AS (
    SELECT user_id, make_timestamp(first_t)::DATE AS alert_date, count(*) AS n FROM {_failure_pairs_sql(_LOGINS)} GROUP BY ALL
), attempts AS (
    SELECT user_id, make_timestamp(t)::DATE AS alert_date, count(*) FILTER (event_type = 'fail') AS failures,
           count(*) FILTER (event_type = 'success') AS successes
    FROM {_LOGINS} GROUP BY ALL
)
SELECT user_id, alert_date, coalesce(bursts.n, 0) AS burst_alerts, coalesce(pairs.n, 0) AS pair_alerts,
       failures, successes
FROM bursts FULL JOIN pairs USING (user_id, alert_date) JOIN attempts USING (user_id, alert_date)"""

PURCHASES_AFTER_SUSPECT_LOGIN = f"""
SELECT b.seq AS buy_seq, user_id, item_id, make_timestamp(b.t) AS buy_ts,
       make_timestamp(s.t) AS login_ts, ip AS login_ip
FROM {timed("behaviors")} b JOIN {_SUSPECT_LOGINS} s USING (user_id)
WHERE behavior = 'buy' AND s.t <= b.t AND b.t - s.t < {HOUR}
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY place DESC) = 1"""

ALERTED_IP_WEB_ACTIVITY = f"""
WITH alerts AS (SELECT last_ip AS ip, last_t AS t FROM {_failure_pairs_sql(_LOGINS)} WHERE last_ip IS NOT NULL),
near AS (
    SELECT * FROM {timed("web_requests")} r
    WHERE EXISTS (FROM alerts a WHERE a.ip = r.ip AND abs(a.t - r.t) <= {10 * MINUTE})
)
SELECT ip, alerts, count(seq) AS requests, count(DISTINCT url) AS url_count,
       make_timestamp(min(t)) AS first_request_ts, make_timestamp(max(t)) AS last_request_ts
FROM (SELECT ip, count(*) AS alerts FROM alerts GROUP BY ip) LEFT JOIN near USING (ip) GROUP BY ip, alerts"""

DEDUP_LOGINS_STREAM = (
    f"SELECT DISTINCT user_id, ip, event_type, make_timestamp(t) AS ts FROM {_FEED}"
)

_KNOWN_USER_IPS = """(
SELECT DISTINCT user_id, ip FROM login_events
WHERE event_type = 'success' AND user_id IS NOT NULL AND ip IS NOT NULL)"""

NEW_IP_LOGINS_STREAM = f"""
SELECT seq, user_id, e.ip, make_timestamp(t) AS ts, count(*) AS known_ips
FROM {_FEED} e JOIN {_KNOWN_USER_IPS} k USING (user_id)
WHERE event_type = 'success' GROUP BY ALL HAVING NOT bool_or(k.ip = e.ip)"""

BUYS_AFTER_FAILED_LOGINS_STREAM = f"""
SELECT topic_partition, msg_offset, user_id, item_id, make_timestamp(b.t) AS buy_ts,
       count(*) AS fail_count, make_timestamp(max(e.t)) AS last_fail_ts
FROM (SELECT DISTINCT * FROM {filter_valid(parse_behavior_lines("behavior_topic"))} WHERE behavior = 'buy') b
JOIN {_FEED} e USING (user_id)
WHERE event_type = 'fail' AND e.t <= b.t AND b.t - e.t < {30 * MINUTE} GROUP BY ALL"""

ACCOUNT_LOCKOUTS_STREAM = f"""
WITH RECURSIVE alerts AS MATERIALIZED (SELECT user_id, last_t AS t FROM {_failure_pairs_sql(_with_row_number(_FEED))}),
locks(user_id, since) AS (
    SELECT user_id, min(t) FROM alerts GROUP BY user_id
    UNION ALL
    SELECT user_id, min(t) FROM locks JOIN alerts USING (user_id) WHERE t >= since + {15 * MINUTE} GROUP BY user_id
)
SELECT user_id, make_timestamp(since) AS locked_ts, make_timestamp(since + {15 * MINUTE}) AS unlock_ts,
       count(*) AS alert_count
FROM locks JOIN alerts USING (user_id) WHERE t >= since AND t < since + {15 * MINUTE} GROUP BY user_id, since"""

ATTACK_RINGS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT user_id, ip FROM login_events WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL
    EXCEPT SELECT user_id, ip FROM login_events WHERE event_type = 'success'
), hubs AS MATERIALIZED (SELECT user_id, min(user_id) OVER (PARTITION BY ip) AS hub FROM links),
ties AS MATERIALIZED (SELECT user_id AS a, hub AS b FROM hubs UNION SELECT hub, user_id FROM hubs),
reached(user_id, origin) AS (
    SELECT hub, hub FROM hubs
    UNION SELECT b, origin FROM reached JOIN ties ON a = user_id WHERE origin < b
)
SELECT user_id, ip, ring_id, count(DISTINCT user_id) OVER ring AS ring_users, count(DISTINCT ip) OVER ring AS ring_ips
FROM links JOIN (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id) USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)"""

ACCOUNT_RISK_DISTANCE = f"""
WITH RECURSIVE links AS MATERIALIZED {_KNOWN_USER_IPS},
bad AS (
    SELECT ip FROM ip_reviews WHERE malicious IS NOT NULL
    GROUP BY ip HAVING last(malicious ORDER BY reviewed_at, review_id)
), reached(user_id, distance) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 1::BIGINT FROM links JOIN bad USING (ip)
    UNION ALL
    SELECT DISTINCT user_id, distance + 1
    FROM (SELECT DISTINCT ip, distance FROM reached JOIN links USING (user_id)) JOIN links USING (ip)
    WHERE user_id NOT IN (SELECT user_id FROM recurring.reached)
)
SELECT * FROM reached"""

LOGIN_RULE_BACKTEST = f"""
WITH failures AS (SELECT * FROM {_LOGINS} WHERE event_type = 'fail'),
rules AS (SELECT min_fails, unnest([2, 5, 10, 60, 600])::BIGINT AS within_s FROM range(2, 6) counts(min_fails)),
spans AS (
    SELECT min_fails, e.ip, e.t - min(f.t) AS span, count(*) AS fails
    FROM range(2, 6) counts(min_fails), failures e, failures f
    WHERE f.user_id = e.user_id AND f.place BETWEEN e.place - 4 AND e.place AND f.place > e.place - min_fails
    GROUP BY min_fails, e.seq, e.ip, e.t
), addresses AS (
    SELECT min_fails, within_s, ip, count(*) FILTER (fails = min_fails AND span < within_s * {SECOND}) AS n
    FROM rules JOIN spans USING (min_fails) GROUP BY ALL
), verdicts AS (
    SELECT ip, malicious FROM ip_reviews WHERE malicious IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT min_fails, within_s, coalesce(sum(n), 0)::BIGINT AS alerts, count(ip) FILTER (n > 0) AS flagged_ips,
       count(*) FILTER (n > 0 AND malicious) AS true_ips, count(*) FILTER (n > 0 AND NOT malicious) AS false_ips,
       count(*) FILTER (n = 0 AND malicious) AS missed_ips
FROM rules LEFT JOIN addresses USING (min_fails, within_s) LEFT JOIN verdicts USING (ip) GROUP BY ALL"""
