"""DuckDB reference queries that compute the expected traffic results from the input tables."""

from tillwatch.plans.sql import (
    HOUR,
    LOG_LINES,
    MINUTE,
    SECOND,
    top_n_per_window,
    sessions,
    timed,
    filter_valid,
    assign_windows,
)

_SLIDE = 5 * SECOND
_WITH_URL = timed("web_requests", "url")
_URL_WINDOWS = assign_windows(_WITH_URL, MINUTE, _SLIDE)
_IP_WINDOWS = assign_windows(timed("web_requests", "ip"), MINUTE, _SLIDE)

_PAGES = sessions(
    f"""(SELECT *, split_part(url, '?', 1) AS page FROM {timed("web_requests", "ip")}
         WHERE NOT starts_with(url, '/static/'))""",
    "ip",
)
_VISIT = "(PARTITION BY ip, session ORDER BY t, seq)"

TOP_URLS_JOB = top_n_per_window(
    assign_windows(filter_valid(LOG_LINES), MINUTE, _SLIDE), "url", 5
)

TOP_IPS = top_n_per_window(_IP_WINDOWS, "ip", 5)

TOP_IPS_JOB = TOP_IPS

TOP_URLS = top_n_per_window(_URL_WINDOWS, "url", 5)

TOP_URLS_REPORT = f"""
SELECT window_end,
       repeat('=', 29) || chr(10) || '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
       || string_agg('No' || rank_no || ':URL=' || url || '流量=' || cnt || chr(10), '' ORDER BY rank_no)
       || repeat('=', 29) || chr(10) AS report
FROM ({TOP_URLS}) GROUP BY window_end"""

URL_WINDOW_COUNTS = f"SELECT make_timestamp(w) AS window_end, url, count(*) AS cnt FROM {_URL_WINDOWS} GROUP BY w, url"

WINDOW_VISITORS = f"""
SELECT make_timestamp(w) AS window_end, count(*) AS requests, count(DISTINCT ip) AS ips FROM {_IP_WINDOWS} GROUP BY w"""

_ARRIVALS = (
    f"(SELECT *, max(t) OVER (ORDER BY seq) - {MINUTE} AS progress FROM {_WITH_URL})"
)

URL_LATE_DROP_COUNTS = f"""
SELECT make_timestamp(w) AS window_end, url,
       count(*) FILTER (w > progress) AS counted, count(*) FILTER (w <= progress) AS dropped
FROM {assign_windows(_ARRIVALS, MINUTE, _SLIDE)} GROUP BY w, url HAVING dropped > 0"""

WEB_VISITS_STREAM = f"""
SELECT ip, make_timestamp(min(t)) AS start_ts, make_timestamp(max(t)) AS end_ts,
       count(*) AS requests, count(*) FILTER (http_method = 'POST') AS posts
FROM {sessions(filter_valid(LOG_LINES), "ip")} GROUP BY ip, session"""

SITE_SECTION_TRAFFIC = f"""
SELECT *, requests / sum(requests) OVER (PARTITION BY hour_start) AS hour_share
FROM (SELECT make_timestamp(t - t % {HOUR}) AS hour_start, regexp_extract(url, '^[^/?]*(/[^/?]*)?') AS section,
             count(*) AS requests, count(DISTINCT ip) AS ip_count, count(*) FILTER (http_method = 'POST') AS posts,
             count(*) FILTER (user_id <> '' AND user_id <> '-') AS signed_in
      FROM {_WITH_URL} GROUP BY hour_start, section)"""

URL_TRAFFIC_SPIKES = f"""
WITH minutes AS (SELECT url, t // {MINUTE} AS m, count(*) AS cnt FROM {_WITH_URL} GROUP BY ALL)
SELECT a.url, make_timestamp(a.m * {MINUTE}) AS minute_start, a.cnt, coalesce(sum(b.cnt), 0)::BIGINT AS prior_cnt
FROM minutes a LEFT JOIN minutes b ON b.url = a.url AND b.m BETWEEN a.m - 30 AND a.m - 1
WHERE a.cnt >= 10 GROUP BY a.url, a.m, a.cnt HAVING 6 * a.cnt >= prior_cnt"""

IP_FLOOD_EPISODES = f"""
WITH flooded AS (
    SELECT ip, w, count(*) AS cnt, w // {_SLIDE} - row_number() OVER (PARTITION BY ip ORDER BY w) AS episode
    FROM {_IP_WINDOWS} GROUP BY ip, w HAVING cnt > 30
)
SELECT ip, make_timestamp(min(w)) AS first_window_end, make_timestamp(max(w)) AS last_window_end,
       max(cnt) AS peak_cnt, count(DISTINCT seq) AS requests
FROM flooded JOIN {_IP_WINDOWS} USING (ip, w) GROUP BY ip, episode"""

LANDING_PAGE_STATS = f"""
SELECT pages[1] AS landing_page, count(*) AS visits, count(*) FILTER (len(pages) = 1) AS bounces,
       count(*) FILTER (list_contains(pages, '/checkout')) AS checkouts, sum(len(pages))::BIGINT AS page_requests
FROM (SELECT list(page ORDER BY t, seq) AS pages FROM {_PAGES} GROUP BY ip, session) GROUP BY landing_page"""

TOP_NAVIGATION_PATHS = f"""
WITH changes AS (SELECT * FROM {_PAGES} QUALIFY page IS DISTINCT FROM lag(page) OVER {_VISIT}),
paths AS (SELECT lag(page, 2) OVER {_VISIT} AS page_1, lag(page) OVER {_VISIT} AS page_2, page AS page_3 FROM changes)
SELECT row_number() OVER (ORDER BY count(*) DESC, page_1, page_2, page_3) AS rank_no, *, count(*) AS cnt
FROM paths WHERE page_1 IS NOT NULL GROUP BY page_1, page_2, page_3 QUALIFY rank_no <= 100"""

PAGE_TRANSITIONS = f"""
SELECT page, next_page, count(*) AS steps
FROM (SELECT page, lead(page) OVER {_VISIT} AS next_page FROM {_PAGES}) GROUP BY page, next_page"""

CHECKOUT_PROBABILITY = f"""
WITH RECURSIVE moves AS MATERIALIZED ({PAGE_TRANSITIONS}),
chances(taken, page, requests, chance) AS (
    SELECT DISTINCT 0, page, 0::BIGINT, (page = '/checkout')::DOUBLE FROM moves
    UNION ALL
    SELECT taken + 1, m.page, sum(steps),
           if(m.page = '/checkout', 1, sum(if(next_page IS NULL, 0, steps * chance)) / sum(steps))
    FROM moves m JOIN chances c ON c.page = coalesce(next_page, m.page) WHERE taken < 10 GROUP BY taken, m.page
)
SELECT page, requests, chance FROM chances WHERE taken = 10"""

PURCHASE_ATTRIBUTION = f"""
WITH touches AS (
    SELECT user_id, t, split_part(url, '?', 1) AS landing_page
    FROM {timed("web_requests", "user_id")} WHERE NOT starts_with(url, '/static/')
    QUALIFY (t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) < {30 * MINUTE}) IS NOT TRUE
), purchases AS (
    SELECT DISTINCT user_id, item_id, t FROM {timed("behaviors", "user_id", "item_id")} WHERE behavior = 'buy'
), credits AS (
    SELECT landing_page, row_number() OVER (purchase ORDER BY c.t) AS place, count(*) OVER purchase AS shares
    FROM purchases p
    LEFT JOIN touches c ON c.user_id = p.user_id::VARCHAR AND c.t <= p.t AND c.t > p.t - {24 * 60 * MINUTE}
    WINDOW purchase AS (PARTITION BY p.user_id, p.item_id, p.t)
)
SELECT landing_page, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = shares) AS last_touch,
       sum(1 / shares) AS linear_credit
FROM credits GROUP BY ALL"""
