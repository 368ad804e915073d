"""Reference SQL (DuckDB dialect) for the final results of the streaming
jobs, computed over the whole input table in one pass."""

from tessera.plans.rating_sql import _VALID
from tessera.plans.review_sql import WORD_FREQUENCIES

_USABLE = "ts BETWEEN -62135596800 AND 253402300799"

STREAMING_MOVIE_STATS = f"""
WITH {_VALID}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id
"""

STREAMING_DAILY_RATINGS = f"""
WITH {_VALID}
SELECT make_timestamp(CAST(floor(ts / 86400) AS BIGINT) * 86400 * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts / 86400) AS BIGINT) + 1) * 86400 * 1000000) AS window_end,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid WHERE {_USABLE}
GROUP BY 1, 2
"""

STREAMING_HOURLY_ORDERS = """
SELECT date_trunc('hour', purchase_ts AT TIME ZONE 'UTC') AS window_start, order_status,
       count(*) AS n_orders
FROM shop_orders WHERE purchase_ts IS NOT NULL GROUP BY 1, 2
"""

STREAMING_CATEGORY_REVENUE = """
SELECT p.category, CAST(sum(l.price + l.freight) AS DOUBLE) AS revenue, count(*) AS units
FROM order_lines l JOIN products p USING (product_id) GROUP BY p.category
"""

STREAMING_RATINGS_DEDUP_SINK = """
SELECT DISTINCT user_id, movie_id, rating, ts, source_file FROM ratings
"""

STREAMING_USER_SESSIONS = f"""
WITH {_VALID},
pts AS (SELECT user_id, ts FROM valid WHERE {_USABLE}),
flagged AS (
  SELECT user_id, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS brk
  FROM pts
),
numbered AS (
  SELECT user_id, ts, sum(brk) OVER (PARTITION BY user_id ORDER BY ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts) * 1000000) AS session_end, count(*) AS n_ratings
FROM numbered GROUP BY user_id, sid
"""

BY_QUERY = {
    "streaming_movie_stats": STREAMING_MOVIE_STATS,
    "streaming_daily_ratings": STREAMING_DAILY_RATINGS,
    "streaming_review_word_counts": WORD_FREQUENCIES,
    "streaming_hourly_orders": STREAMING_HOURLY_ORDERS,
    "streaming_category_revenue": STREAMING_CATEGORY_REVENUE,
    "streaming_ratings_dedup_sink": STREAMING_RATINGS_DEDUP_SINK,
    "streaming_user_sessions": STREAMING_USER_SESSIONS,
}
