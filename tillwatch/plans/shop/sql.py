"""DuckDB reference queries that compute the expected shop results from the input tables."""

from tillwatch.plans.sql import (
    DAY,
    HOUR,
    MINUTE,
    parse_behavior_lines,
    top_n_per_window,
    sessions,
    timed,
    filter_valid,
    assign_windows,
)

_SLIDE = 5 * MINUTE
_TOPIC = filter_valid(parse_behavior_lines("behavior_topic"))
_VIEWS = f"(SELECT * FROM {timed('behaviors', 'item_id')} WHERE behavior = 'pv')"
_VIEW_WINDOWS = assign_windows(_VIEWS, HOUR, _SLIDE)
_PAGE_VIEWS = "count(*) FILTER (behavior = 'pv')"
_BUYS = "count(*) FILTER (behavior = 'buy')"
_BEHAVIOR_COUNTS = f"""{_PAGE_VIEWS} AS page_views, count(*) FILTER (behavior = 'cart') AS carts,
               count(*) FILTER (behavior = 'fav') AS favs, {_BUYS} AS buys"""

TOPIC_VIEWS = f"(SELECT user_id, item_id, t FROM {_TOPIC} WHERE behavior = 'pv')"

HOT_ITEMS_JOB = top_n_per_window(
    assign_windows(TOPIC_VIEWS, HOUR, _SLIDE), "item_id", 3
)

HOT_ITEMS = top_n_per_window(_VIEW_WINDOWS, "item_id", 3)

ITEM_WINDOW_COUNTS = f"""
SELECT make_timestamp(w) AS window_end, item_id, count(*) AS cnt FROM {_VIEW_WINDOWS} GROUP BY w, item_id"""

HOT_ITEMS_REPORT = f"""
SELECT window_end,
       repeat('=', 30) || chr(10) || '时间： ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
       || string_agg('No' || rank_no || ': 商品ID=' || item_id || '浏览量=' || cnt || chr(10), '' ORDER BY rank_no)
       || repeat('=', 30) || chr(10) AS report
FROM ({HOT_ITEMS}) GROUP BY window_end"""

HOT_ITEMS_PER_CATEGORY = f"""
SELECT make_timestamp(w) AS window_end, category_id,
       row_number() OVER (PARTITION BY w, category_id ORDER BY count(*) DESC, item_id) AS rank_no,
       item_id, count(*) AS cnt
FROM {_VIEW_WINDOWS} WHERE category_id IS NOT NULL GROUP BY w, category_id, item_id QUALIFY rank_no <= 3"""

_ARRIVALS = assign_windows(
    f"(SELECT *, max(t) OVER (ORDER BY seq) AS progress FROM {timed('behaviors')})",
    HOUR,
    _SLIDE,
)

HOT_ITEMS_LOST_TO_LATENESS = f"""
WITH in_time AS (FROM {_ARRIVALS} WHERE behavior = 'pv' AND item_id IS NOT NULL AND w > progress)
SELECT window_end, rank_no, whole.item_id AS true_item_id, whole.cnt AS true_cnt,
       live.item_id AS live_item_id, live.cnt AS live_cnt
FROM ({HOT_ITEMS}) whole LEFT JOIN ({top_n_per_window("in_time", "item_id", 3)}) live USING (window_end, rank_no)
WHERE true_item_id IS DISTINCT FROM live_item_id OR true_cnt <> live_cnt"""

TRENDING_ITEMS = f"""
WITH counts AS ({ITEM_WINDOW_COUNTS}),
compared AS (
    SELECT c.*, coalesce(p.cnt, 0) AS prev_cnt
    FROM counts c LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - INTERVAL 1 HOUR
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt - prev_cnt DESC, item_id) AS rank_no,
       item_id, cnt, prev_cnt
FROM compared WHERE cnt > prev_cnt QUALIFY rank_no <= 3"""

HOT_ITEM_STREAKS = f"""
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(rank_no) AS best_rank, max(cnt) AS peak_cnt
FROM (SELECT *, epoch_us(window_end) // {_SLIDE} - rank() OVER (PARTITION BY item_id ORDER BY window_end) AS streak
      FROM ({HOT_ITEMS}))
GROUP BY item_id, streak"""

HOT_ITEM_CONVERSION = f"""
SELECT make_timestamp(w) AS window_end,
       row_number() OVER (PARTITION BY w ORDER BY {_PAGE_VIEWS} DESC, item_id) AS rank_no, item_id,
       {_PAGE_VIEWS} AS page_views, count(DISTINCT user_id) FILTER (behavior = 'pv') AS viewers,
       count(*) FILTER (behavior = 'cart') AS carts, {_BUYS} AS buys, buys / page_views AS buy_rate
FROM {assign_windows(timed("behaviors", "item_id"), HOUR, _SLIDE)}
GROUP BY w, item_id HAVING page_views > 0 QUALIFY rank_no <= 3"""

RESTATE_HOT_ITEMS = f"""
WITH all_views AS (
    SELECT item_id, t FROM {_VIEWS}
    UNION ALL
    SELECT item_id, t FROM {filter_valid(parse_behavior_lines("behavior_files"))} ANTI JOIN {_VIEWS} USING (user_id, item_id, t)
    WHERE behavior = 'pv'
)
SELECT window_end, rank_no, was.item_id AS old_item_id, was.cnt AS old_cnt,
       now.item_id AS new_item_id, now.cnt AS new_cnt
FROM ({top_n_per_window(assign_windows("all_views", HOUR, _SLIDE), "item_id", 3)}) now
LEFT JOIN ({HOT_ITEMS}) was USING (window_end, rank_no)
WHERE old_item_id IS DISTINCT FROM new_item_id OR old_cnt <> new_cnt"""

ITEM_TOTALS_UPSERT_STREAM = f"""
SELECT item_id, {_BEHAVIOR_COUNTS}, make_timestamp(min(t)) AS first_ts, make_timestamp(max(t)) AS last_ts
FROM (SELECT DISTINCT topic_partition, msg_offset, item_id, behavior, t FROM {_TOPIC}) GROUP BY item_id"""

CART_ABANDONMENT_STREAM = f"""
SELECT DISTINCT user_id, item_id, make_timestamp(t) AS cart_ts, make_timestamp(t + {HOUR}) AS deadline_ts
FROM {_TOPIC} c
WHERE behavior = 'cart' AND NOT EXISTS (
    FROM {_TOPIC} b
    WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
      AND b.t >= c.t AND b.t < c.t + {HOUR})"""

VISITORS_TODAY_STREAM = f"""
SELECT make_timestamp(h) AS hour_start, count(*) AS views_today, count(DISTINCT user_id) AS visitors_today,
       visitors_today - count(DISTINCT user_id) FILTER (t < h) AS new_visitors
FROM (SELECT DISTINCT t - t % {HOUR} AS h FROM {TOPIC_VIEWS})
JOIN {TOPIC_VIEWS} ON t // {DAY} = h // {DAY} AND t < h + {HOUR} GROUP BY h"""

CATEGORY_WINDOW_STATS = f"""
SELECT make_timestamp(w) AS window_end, category_id, count(*) AS event_count, {_PAGE_VIEWS} AS page_views,
       {_BUYS} AS buys, count(DISTINCT user_id) AS active_users, count(DISTINCT item_id) AS active_items,
       make_timestamp(max(t)) AS last_ts
FROM {assign_windows(timed("behaviors", "category_id"), HOUR, _SLIDE)} GROUP BY w, category_id"""

SHOP_TRAFFIC_TOTALS = f"""
SELECT CASE WHEN h IS NOT NULL THEN 'hour' WHEN d IS NOT NULL THEN 'day' ELSE 'all' END AS grain,
       make_timestamp(coalesce(h, d)) AS period_start, {_PAGE_VIEWS} AS page_views, {_BUYS} AS buys,
       count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM (SELECT *, t - t % {HOUR} AS h, t - t % {DAY} AS d FROM {timed("behaviors")})
GROUP BY GROUPING SETS (h, d, ())"""

CATEGORY_REACH = f"""
SELECT category_id, make_timestamp(t + age * {DAY})::DATE AS event_date, count(*) FILTER (age = 0) AS page_views,
       count(DISTINCT user_id) FILTER (age = 0) AS day_users, count(DISTINCT user_id) AS week_users
FROM (SELECT *, unnest(range(7)) AS age FROM {timed("behaviors", "user_id", "category_id")} WHERE behavior = 'pv')
GROUP BY category_id, event_date HAVING page_views > 0"""

RETENTION_COHORTS = f"""
WITH visits AS (SELECT user_id, make_timestamp(t)::DATE AS seen FROM {timed("behaviors", "user_id")}),
members AS (
    SELECT user_id, min(seen) AS cohort_date, count(*) OVER (PARTITION BY min(seen)) AS cohort_size
    FROM visits GROUP BY user_id
)
SELECT cohort_date, seen - cohort_date AS day_offset, count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM visits JOIN members USING (user_id) GROUP BY cohort_date, day_offset, cohort_size"""

USER_SESSIONS = f"""
SELECT user_id, make_timestamp(min(t)) AS start_ts, make_timestamp(max(t)) AS end_ts, count(*) AS event_count,
       count(DISTINCT item_id) AS item_count, {_BUYS} AS buys
FROM {sessions(timed("behaviors", "user_id"), "user_id")} GROUP BY user_id, session"""

USER_BEHAVIOR_COUNTS = f"SELECT user_id, {_BEHAVIOR_COUNTS} FROM behaviors WHERE user_id IS NOT NULL GROUP BY user_id"

USER_PROFILES = f"""
WITH activity AS (
    SELECT *, t // {DAY} AS shopping_day, count(category_id) OVER (PARTITION BY user_id, category_id) AS in_category
    FROM {timed("behaviors", "user_id")}
    UNION ALL BY NAME SELECT * FROM {timed("login_events", "user_id")}
)
SELECT user_id, {_BEHAVIOR_COUNTS}, count(DISTINCT shopping_day) AS active_days,
       make_timestamp(max(t) FILTER (behavior = 'buy')) AS last_buy_ts,
       first(category_id ORDER BY in_category DESC NULLS LAST, category_id) AS top_category_id,
       count(*) FILTER (event_type = 'fail') AS failed_logins,
       count(DISTINCT ip) FILTER (event_type = 'success') AS login_ips
FROM activity GROUP BY user_id"""

PURCHASE_FUNNEL = f"""
SELECT category_id, count(*) AS viewed, count(*) FILTER (regexp_matches(story, 'p.*[cf]')) AS saved,
       count(*) FILTER (regexp_matches(story, 'p.*[cf].*b')) AS bought
FROM (SELECT category_id, string_agg(behavior[1], '' ORDER BY t, seq) AS story
      FROM {timed("behaviors", "user_id", "item_id", "category_id")}
      WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY category_id, user_id, item_id)
WHERE contains(story, 'p') GROUP BY category_id"""

ITEM_TRANSITIONS = f"""
SELECT user_id, lag(item_id) OVER history AS item_id, item_id AS next_item_id
FROM {_VIEWS} v WHERE user_id IS NOT NULL WINDOW history AS (PARTITION BY user_id ORDER BY t, seq)
QUALIFY t - lag(t) OVER history < {30 * MINUTE} AND lag(v.item_id) OVER history <> v.item_id"""

ITEMS_VIEWED_NEXT = f"""
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_item_id) AS rank_no,
       next_item_id, count(*) AS user_count
FROM (SELECT DISTINCT * FROM ({ITEM_TRANSITIONS})) GROUP BY item_id, next_item_id QUALIFY rank_no <= 5"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT DISTINCT user_id, category_id, count(DISTINCT user_id) OVER () AS total FROM behaviors
    WHERE behavior IN ('cart', 'fav', 'buy') AND user_id IS NOT NULL AND category_id IS NOT NULL
), held(user_id, members, total) AS (
    SELECT user_id, [category_id], total FROM baskets
    UNION ALL
    SELECT user_id, list_append(members, category_id), total FROM held JOIN baskets USING (user_id, total)
    WHERE category_id > members[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY members, category_id) >= greatest(500, total)
)
SELECT array_to_string(members, ',') AS categories, len(members) AS set_size, count(*) AS basket_count,
       basket_count / total AS support
FROM held WHERE len(members) >= 2 GROUP BY members, total"""

SIMILAR_ITEMS_APPROX = """
WITH audiences AS (
    SELECT item_id, user_id, count(*) OVER (PARTITION BY item_id) AS size FROM behaviors
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY item_id, user_id QUALIFY size >= 5
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared_users,
       shared_users / (a.size + b.size - shared_users) AS similarity
FROM audiences a JOIN audiences b USING (user_id) WHERE a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.size, b.size HAVING 5 * shared_users >= 2 * (a.size + b.size - shared_users)"""
