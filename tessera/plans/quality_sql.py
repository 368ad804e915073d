"""Reference SQL (DuckDB dialect) for the cross-table quality checks."""


def _orphans(name: str, child: str, child_col: str, parent: str, parent_col: str) -> str:
    return (f"SELECT '{name}' AS check, CAST(count(*) AS BIGINT) AS n FROM {child} c "
            f"WHERE c.{child_col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{child_col})")


ORPHAN_REFERENCES_REPORT = "\nUNION ALL\n".join([
    _orphans("ratings_movie", "ratings", "movie_id", "movies", "movie_id"),
    _orphans("ratings_user", "ratings", "user_id", "users", "user_id"),
    _orphans("users_occupation", "users", "occupation_id", "occupations", "occupation_id"),
    _orphans("orders_customer", "shop_orders", "customer_trx_id", "customer_list",
             "customer_trx_id"),
    _orphans("lines_order", "order_lines", "order_id", "shop_orders", "order_id"),
    _orphans("lines_product", "order_lines", "product_id", "products", "product_id"),
    _orphans("reviews_order", "order_reviews", "order_id", "shop_orders", "order_id"),
])

BY_QUERY = {"orphan_references_report": ORPHAN_REFERENCES_REPORT}
