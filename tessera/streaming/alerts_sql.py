"""Reference SQL (DuckDB dialect) for the alerts."""

BAD_REVIEW_ALERTS = """
SELECT DISTINCT seller_id, order_id, review_id, score, created_ts
FROM order_reviews JOIN order_lines USING (order_id) WHERE score IN (1, 2)
"""
