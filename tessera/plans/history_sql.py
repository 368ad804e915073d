"""Reference SQL (DuckDB dialect) for the analyses along time."""

RATING_PRIOR_MEANS = r"""
WITH r AS (SELECT user_id, movie_id, ts, CAST(trim(rating, E' \t\n\x0b\f\r') AS DOUBLE) AS rating FROM ratings
           WHERE regexp_full_match(trim(rating, E' \t\n\x0b\f\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             AND ts BETWEEN -62135596800 AND 253402300799)
SELECT *, count(*) OVER w AS n_before, avg(rating) OVER w AS mean_before FROM r
WINDOW w AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PEAK_OPEN_ORDERS = """
WITH o AS (SELECT country, purchase_ts AS start, coalesce(delivered_ts, estimated_ts) AS stop
           FROM shop_orders JOIN customer_list USING (customer_trx_id) WHERE purchase_ts < coalesce(delivered_ts, estimated_ts)),
e AS (SELECT country, moment, sum(step) AS step FROM (SELECT country, start AS moment, 1 AS step FROM o
      UNION ALL SELECT country, stop, -1 FROM o) GROUP BY ALL),
n AS (SELECT country, moment, CAST(sum(step) OVER (PARTITION BY country ORDER BY moment) AS BIGINT) AS n FROM e)
SELECT country, max(n) AS max_open, min(moment) AS first_at FROM (SELECT *, max(n) OVER (PARTITION BY country) AS top FROM n)
WHERE n = top GROUP BY country
"""

SUBSCRIBER_COHORTS = """
WITH m AS (SELECT DISTINCT subscriber_id, CAST(date_trunc('month', purchase_ts AT TIME ZONE 'UTC') AS DATE) AS month
           FROM shop_orders JOIN customer_list USING (customer_trx_id) WHERE purchase_ts IS NOT NULL AND subscriber_id IS NOT NULL),
c AS (SELECT subscriber_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS n_active,
       cohort_size, count(*) / cohort_size AS retention
FROM m JOIN c USING (subscriber_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

NEXT_ORDER_CATEGORIES = """
WITH p AS (SELECT DISTINCT subscriber_id, purchase_ts, category
           FROM shop_orders JOIN customer_list USING (customer_trx_id) JOIN order_lines USING (order_id) JOIN products USING (product_id)
           WHERE purchase_ts IS NOT NULL AND subscriber_id IS NOT NULL),
t AS (SELECT subscriber_id, purchase_ts, lead(purchase_ts) OVER (PARTITION BY subscriber_id ORDER BY purchase_ts) AS next_ts
      FROM (SELECT DISTINCT subscriber_id, purchase_ts FROM p)),
f AS (SELECT p.*, next_ts FROM p JOIN t USING (subscriber_id, purchase_ts) WHERE next_ts IS NOT NULL),
d AS (SELECT category, count(*) AS n FROM f GROUP BY 1)
SELECT f.category, q.category AS next_category, count(*) AS n_purchases, count(*) / any_value(d.n) AS share
FROM f JOIN p q ON q.subscriber_id = f.subscriber_id AND q.purchase_ts = f.next_ts
JOIN d ON d.category IS NOT DISTINCT FROM f.category GROUP BY 1, 2
"""

DELIVERY_PROMISE_REPORT = """
WITH o AS (SELECT country, CAST(delivered_ts AT TIME ZONE 'UTC' AS DATE) AS d, CAST(purchase_ts AT TIME ZONE 'UTC' AS DATE) AS p,
                  CAST(estimated_ts AT TIME ZONE 'UTC' AS DATE) AS e
           FROM shop_orders LEFT JOIN customer_list USING (customer_trx_id) WHERE purchase_ts IS NOT NULL AND delivered_ts IS NOT NULL)
SELECT country, count(*) AS n_orders, avg(d - p) AS avg_days, CAST(quantile_disc(d - p, 0.5) AS INTEGER) AS median_days,
       CAST(quantile_disc(d - p, 0.9) AS INTEGER) AS p90_days, avg(CASE WHEN d > e THEN 1 ELSE 0 END) AS late_share
FROM o GROUP BY country
"""

REVENUE_SUBTOTALS = """
SELECT country, category, CAST(date_trunc('month', purchase_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       grouping(CAST(date_trunc('month', purchase_ts AT TIME ZONE 'UTC') AS DATE)) = 1 AS all_months,
       CAST(sum(price + freight) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS n_orders
FROM order_lines JOIN shop_orders USING (order_id) JOIN customer_list USING (customer_trx_id) JOIN products USING (product_id)
GROUP BY CUBE (country, category, CAST(date_trunc('month', purchase_ts AT TIME ZONE 'UTC') AS DATE))
"""
