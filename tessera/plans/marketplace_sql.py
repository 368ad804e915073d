"""Reference SQL (DuckDB dialect) for the marketplace analyses, used by the
tests on the input tables registered as views under their own names.

Decimal means are rounded half up in exact integer cents; integer means
through a decimal cast.
"""

_V = "(l.price + l.freight)"


def _r2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def _money_mean(total: str, n: str) -> str:
    cents = f"CAST({total} * 100 AS BIGINT)"
    return (f"CASE WHEN {n} > 0 THEN CAST((2 * {cents} + {n}) // (2 * {n}) AS DOUBLE) / 100 END")


def _utc(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')"


PRODUCT_CATALOG_JOB = "SELECT * FROM products"

MARKETPLACE_TOTALS_JOB = """
SELECT 'orders' AS metric, CAST(count(*) AS BIGINT) AS value FROM shop_orders
UNION ALL
SELECT 'customers', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT subscriber_id FROM customer_list)
UNION ALL
SELECT 'sellers', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT seller_id FROM order_lines)
"""

ORDERS_BY_COUNTRY_JOB = """
SELECT c.country, count(o.order_id) AS n_orders
FROM shop_orders o JOIN customer_list c USING (customer_trx_id)
GROUP BY c.country
"""

ORDERS_BY_MONTH_JOB = f"""
SELECT CAST(year({_utc('purchase_ts')}) AS INTEGER) AS year,
       CAST(month({_utc('purchase_ts')}) AS INTEGER) AS month, count(order_id) AS n_orders
FROM shop_orders GROUP BY 1, 2
"""

REVIEW_SCORE_DISTRIBUTION_JOB = """
SELECT score, count(*) AS n_reviews FROM order_reviews
WHERE score BETWEEN 1 AND 5 GROUP BY score
"""

REVIEW_SCORE_AVERAGE_JOB = f"""
SELECT 'All' AS scope, {_r2('avg(score)')} AS avg_score FROM order_reviews
WHERE score BETWEEN 1 AND 5
"""

CATEGORY_REVENUE_JOB = f"""
SELECT p.category, CAST(sum({_V}) AS DOUBLE) AS revenue
FROM order_lines l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
WHERE year({_utc('o.purchase_ts')}) = 2024
GROUP BY p.category
"""

PRODUCT_SALES_RATINGS_JOB = f"""
WITH per AS (
  SELECT l.product_id, any_value(p.category) AS category, count(*) AS units_sold,
         {_r2('avg(r.score)')} AS avg_score
  FROM order_lines l LEFT JOIN products p USING (product_id)
  LEFT JOIN order_reviews r ON r.order_id = l.order_id
  GROUP BY l.product_id
), best AS (SELECT product_id FROM per ORDER BY units_sold DESC, product_id LIMIT 1)
SELECT product_id, category, units_sold, avg_score,
       product_id IN (SELECT product_id FROM best) AS is_best
FROM per
"""

PRODUCT_SALES_RATINGS_PER_ITEM = f"""
WITH ro AS (SELECT order_id, sum(score) AS s, count(score) AS c FROM order_reviews GROUP BY order_id)
SELECT l.product_id, any_value(p.category) AS category, count(*) AS units_sold,
       {_r2('sum(ro.s) / sum(ro.c)')} AS avg_score
FROM order_lines l LEFT JOIN products p USING (product_id) LEFT JOIN ro USING (order_id)
GROUP BY l.product_id
"""

_SHIPPED = f"""
shipped AS (
  SELECT l.*, o.carrier_ts,
         date_diff('day', CAST({_utc('l.ship_limit_ts')} AS DATE),
                   CAST({_utc('o.carrier_ts')} AS DATE)) AS d
  FROM shop_orders o JOIN order_lines l USING (order_id)
  WHERE o.carrier_ts IS NOT NULL AND l.ship_limit_ts IS NOT NULL
)"""

SHIPPING_PERFORMANCE_JOB = f"""
WITH {_SHIPPED}
SELECT order_id, carrier_ts, ship_limit_ts,
       CASE WHEN d > 0 THEN 'late' ELSE 'early' END AS status, CAST(abs(d) AS INTEGER) AS gap_days
FROM shipped
"""

CUSTOMER_SEGMENTS_JOB = f"""
WITH per AS (
  SELECT c.subscriber_id, count(DISTINCT o.order_id) AS n_orders,
         sum({_V}) AS total, count({_V}) AS n
  FROM customer_list c JOIN shop_orders o USING (customer_trx_id)
  JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY c.subscriber_id
)
SELECT subscriber_id, n_orders, {_money_mean('total', 'n')} AS avg_line_value,
       CAST(total AS DOUBLE) AS total_spend,
       CASE WHEN n_orders >= 3 AND total > 500 THEN 'VIP'
            WHEN n_orders >= 2 THEN 'loyal' ELSE 'potential' END AS segment
FROM per
"""

SELLER_RANKING_JOB = f"""
SELECT l.seller_id, count(DISTINCT l.order_id) AS n_orders, CAST(sum({_V}) AS DOUBLE) AS revenue
FROM order_lines l GROUP BY l.seller_id
"""

MONTHLY_REVENUE = f"""
SELECT CAST(year({_utc('o.purchase_ts')}) AS INTEGER) AS year,
       CAST(month({_utc('o.purchase_ts')}) AS INTEGER) AS month,
       CAST(sum({_V}) AS DOUBLE) AS revenue, count(DISTINCT l.order_id) AS n_orders,
       count(*) AS n_lines
FROM order_lines l JOIN shop_orders o USING (order_id)
GROUP BY 1, 2
"""

COUNTRY_REVENUE = f"""
SELECT c.country, CAST(sum({_V}) AS DOUBLE) AS revenue, count(DISTINCT o.order_id) AS n_orders,
       count(DISTINCT c.subscriber_id) AS n_subscribers
FROM customer_list c JOIN shop_orders o USING (customer_trx_id)
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY c.country
"""

SELLER_LATE_SHIPMENTS = f"""
WITH {_SHIPPED}
SELECT seller_id, count(*) AS n_lines, count(*) FILTER (WHERE d > 0) AS n_late,
       count(*) FILTER (WHERE d > 0) / count(*) AS late_share
FROM shipped GROUP BY seller_id
"""

CATEGORY_REVENUE_SCORES = f"""
WITH ro AS (
  SELECT order_id, sum(score) FILTER (WHERE score BETWEEN 1 AND 5) AS s,
         count(score) FILTER (WHERE score BETWEEN 1 AND 5) AS c
  FROM order_reviews GROUP BY order_id
)
SELECT p.category, CAST(sum({_V}) AS DOUBLE) AS revenue, count(*) AS units,
       {_r2('sum(ro.s) / nullif(sum(ro.c), 0)')} AS avg_score
FROM order_lines l JOIN products p USING (product_id) LEFT JOIN ro ON ro.order_id = l.order_id
GROUP BY p.category
"""

REVIEW_SCORE_BY_LATENESS = f"""
WITH {_SHIPPED},
st AS (SELECT order_id, bool_or(d > 0) AS late FROM shipped GROUP BY order_id)
SELECT CASE WHEN st.late THEN 'late' ELSE 'early' END AS status,
       count(DISTINCT r.order_id) AS n_orders, count(*) AS n_reviews,
       {_r2('avg(r.score)')} AS avg_score
FROM order_reviews r JOIN st USING (order_id)
WHERE r.score BETWEEN 1 AND 5
GROUP BY 1
"""

SELLER_MONTHLY_REVENUE = f"""
SELECT l.seller_id, CAST(year({_utc('o.purchase_ts')}) AS INTEGER) AS year,
       CAST(month({_utc('o.purchase_ts')}) AS INTEGER) AS month,
       CAST(sum({_V}) AS DOUBLE) AS revenue, count(DISTINCT l.order_id) AS n_orders
FROM order_lines l JOIN shop_orders o USING (order_id)
GROUP BY 1, 2, 3
"""

CATEGORY_YEAR_REVENUE = f"""
SELECT p.category, CAST(year({_utc('o.purchase_ts')}) AS INTEGER) AS year,
       CAST(sum({_V}) AS DOUBLE) AS revenue
FROM order_lines l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH per AS (
  SELECT p.category, l.product_id, count(*) AS units, CAST(sum({_V}) AS DOUBLE) AS revenue
  FROM order_lines l JOIN products p USING (product_id)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS rnk FROM per
)
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, units, revenue FROM ranked WHERE rnk <= 5
"""

BEST_SELLING_PRODUCT = f"""
SELECT l.product_id, any_value(p.category) AS category, count(*) AS units_sold,
       {_r2('avg(r.score)')} AS avg_score
FROM order_lines l LEFT JOIN products p USING (product_id)
LEFT JOIN order_reviews r ON r.order_id = l.order_id
GROUP BY l.product_id ORDER BY units_sold DESC, l.product_id LIMIT 1
"""

SELLER_REVIEW_SCORES = f"""
WITH pairs AS (SELECT DISTINCT order_id, seller_id FROM order_lines),
ro AS (
  SELECT order_id, sum(score) FILTER (WHERE score BETWEEN 1 AND 5) AS s,
         count(score) FILTER (WHERE score BETWEEN 1 AND 5) AS c
  FROM order_reviews GROUP BY order_id
),
late AS (
  WITH {_SHIPPED}
  SELECT seller_id, count(*) FILTER (WHERE d > 0) / count(*) AS late_share
  FROM shipped GROUP BY seller_id
)
SELECT p.seller_id, count(*) AS n_orders, CAST(coalesce(sum(ro.c), 0) AS BIGINT) AS n_reviews,
       {_r2('sum(ro.s) / nullif(sum(ro.c), 0)')} AS avg_score, any_value(late.late_share) AS late_share
FROM pairs p LEFT JOIN ro USING (order_id) LEFT JOIN late USING (seller_id)
GROUP BY p.seller_id
"""

BY_QUERY = {
    "seller_review_scores": SELLER_REVIEW_SCORES,
    "best_selling_product": BEST_SELLING_PRODUCT,
    "product_catalog_job": PRODUCT_CATALOG_JOB,
    "marketplace_totals_job": MARKETPLACE_TOTALS_JOB,
    "orders_by_country_job": ORDERS_BY_COUNTRY_JOB,
    "orders_by_month_job": ORDERS_BY_MONTH_JOB,
    "review_score_distribution_job": REVIEW_SCORE_DISTRIBUTION_JOB,
    "review_score_average_job": REVIEW_SCORE_AVERAGE_JOB,
    "category_revenue_job": CATEGORY_REVENUE_JOB,
    "product_sales_ratings_job": PRODUCT_SALES_RATINGS_JOB,
    "product_sales_ratings_per_item": PRODUCT_SALES_RATINGS_PER_ITEM,
    "shipping_performance_job": SHIPPING_PERFORMANCE_JOB,
    "customer_segments_job": CUSTOMER_SEGMENTS_JOB,
    "seller_ranking_job": SELLER_RANKING_JOB,
    "monthly_revenue": MONTHLY_REVENUE,
    "country_revenue": COUNTRY_REVENUE,
    "seller_late_shipments": SELLER_LATE_SHIPMENTS,
    "category_revenue_scores": CATEGORY_REVENUE_SCORES,
    "review_score_by_lateness": REVIEW_SCORE_BY_LATENESS,
    "seller_monthly_revenue": SELLER_MONTHLY_REVENUE,
    "category_year_revenue": CATEGORY_YEAR_REVENUE,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
}
