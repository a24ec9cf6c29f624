"""Expected results of the data quality jobs, as DuckDB SQL reference queries."""

from basketworks.queries.common_sql import ORDER_DAY, parse_date_sql

FAILED_LINES_BY_CHECK = f"""
WITH dated AS (
    SELECT *, {ORDER_DAY} AS ordered, {parse_date_sql("ship_date")} AS shipped FROM retail_transactions
),
counts AS (
    SELECT count(*) AS n_lines,
        count(*) FILTER (coalesce(order_id, '') = '') AS missing_order_id,
        count(*) FILTER (order_id <> upper(trim(order_id, ' '))) AS padded_or_lower_case_order_id,
        count(*) FILTER (coalesce(product_name, '') = '') AS missing_product_name,
        count(*) FILTER (coalesce(sub_category, '') = '') AS missing_sub_category,
        count(*) FILTER (ordered IS NULL) AS unreadable_order_date,
        count(*) FILTER (shipped IS NULL) AS unreadable_ship_date,
        count(*) FILTER (shipped < ordered) AS shipped_before_ordered,
        count(*) FILTER (discount < 0 OR discount > 1) AS discount_outside_0_to_1,
        count(*) FILTER (quantity < 1) AS quantity_not_positive,
        count(*) FILTER (sales IS NULL OR NOT isfinite(sales)) AS sales_not_a_number
    FROM dated
)
SELECT check_name, n_failed, n_failed / greatest(n_lines, 1) AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_lines) INTO NAME check_name VALUE n_failed)"""

MIXED_ORDERS = f"""
SELECT order_id, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT lower(region)) AS n_regions, count(DISTINCT {ORDER_DAY}) AS n_days
FROM retail_transactions
GROUP BY order_id
HAVING n_customers > 1 OR n_regions > 1 OR n_days > 1"""

MISFILED_LINES = """
WITH usual AS (
    SELECT product_name, sub_category AS usual_sub_category, count(*) AS n_lines,
        count(*) / sum(count(*)) OVER (PARTITION BY product_name) AS usual_share
    FROM retail_transactions WHERE product_name <> '' GROUP BY 1, 2
)
SELECT order_id, product_name, sub_category, usual_sub_category, usual_share
FROM retail_transactions JOIN usual USING (product_name)
WHERE usual_sub_category <> '' AND n_lines >= 5 AND usual_share >= 0.8
    AND sub_category IS DISTINCT FROM usual_sub_category"""
