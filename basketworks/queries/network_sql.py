"""Expected results of the co-purchase network jobs, as DuckDB SQL reference queries."""

SHARED_ORDERS_CTE = """
held AS (
    SELECT DISTINCT order_id, product_name FROM retail_transactions
    WHERE order_id <> '' AND product_name <> ''
),
shared AS (
    SELECT a.product_name, b.product_name AS partner_name, count(*) AS shared_orders
    FROM held a JOIN held b USING (order_id) WHERE a.product_name <> b.product_name GROUP BY 1, 2
)"""

BOUGHT_TOGETHER = f"""
WITH {SHARED_ORDERS_CTE}
SELECT product_name,
    (row_number() OVER (PARTITION BY product_name ORDER BY shared_orders DESC, partner_name))::INT
        AS partner_rank,
    partner_name, shared_orders, shared_orders / n_orders AS confidence
FROM shared
JOIN (SELECT product_name, count(*) AS n_orders FROM held GROUP BY 1) USING (product_name)
WHERE shared_orders >= 2 QUALIFY partner_rank <= 5
"""

FREQUENT_PRODUCT_PAIRS = f"""
WITH {SHARED_ORDERS_CTE}
SELECT product_name AS product_a, partner_name AS product_b, shared_orders AS estimated_orders,
    (sum(shared_orders) OVER ())::BIGINT AS total_pairs
FROM shared WHERE product_name < partner_name QUALIFY shared_orders >= 0.00015 * total_pairs
"""
