"""Reference SQL (DuckDB dialect) for the sales table."""

SALES_LINES = """
WITH s AS (SELECT order_id, avg(score) AS order_score FROM order_reviews WHERE score BETWEEN 1 AND 5 GROUP BY 1),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, line_no, product_id, seller_id, order_status, purchase_ts, subscriber_id, country, category,
       CAST(price + freight AS DOUBLE) AS line_value,
       CAST(carrier_ts AT TIME ZONE 'UTC' AS DATE) > CAST(ship_limit_ts AT TIME ZONE 'UTC' AS DATE) AS handed_over_late, order_score
FROM l LEFT JOIN shop_orders USING (order_id) LEFT JOIN customer_list USING (customer_trx_id)
LEFT JOIN products USING (product_id) LEFT JOIN s ON s.order_id = l.order_id
"""
