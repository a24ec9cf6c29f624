"""DuckDB reference queries for the basket jobs."""

from basketworks.queries.common_sql import WHOLE_ITEM, WORD_ITEM

_BASKETS_CTE = f"""
baskets AS (
    SELECT item_mode, order_id, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT 'whole' AS item_mode, order_id, {WHOLE_ITEM} AS item FROM retail_transactions
        UNION ALL
        SELECT 'word', order_id, {WORD_ITEM} FROM retail_transactions
    )
    GROUP BY item_mode, order_id
),
vocabularies AS (
    SELECT item_mode, list_sort(list_distinct(flatten(list(items)))) AS all_items
    FROM (VALUES ('whole'), ('word')) AS modes(item_mode) LEFT JOIN baskets USING (item_mode)
    GROUP BY item_mode
)"""

BASKET_TEXT = """
SELECT order_id, coalesce(string_agg(sub_category, ' ' ORDER BY sub_category), '') AS product_basket
FROM retail_transactions GROUP BY order_id
"""

BASKET_ITEMS = f"""
WITH {_BASKETS_CTE}
SELECT item_mode, order_id, array_to_string(items, ' || ') AS item_list, len(items)::INT AS n_items
FROM baskets
"""

BASKET_PROFILE = f"""
WITH {_BASKETS_CTE}
SELECT item_mode, count(items) AS n_baskets, count(*) FILTER (len(items) = 0) AS empty_baskets,
    len(all_items) AS n_items, array_to_string(all_items, ' || ') AS vocabulary,
    coalesce(avg(len(items)), 0) AS mean_size, coalesce(max(len(items)), 0)::INT AS max_size
FROM vocabularies LEFT JOIN baskets USING (item_mode) GROUP BY item_mode, all_items
"""

ITEMSET_LABELS = f"""
WITH {_BASKETS_CTE}
SELECT array_to_string(items, ', ') AS itemset, count(*) AS n_orders
FROM baskets WHERE item_mode = 'whole' GROUP BY items
"""

BASKET_ONE_HOT = f"""
WITH {_BASKETS_CTE}
SELECT order_id, coalesce(string_agg(digit, '' ORDER BY item), '') AS presence
FROM (
    SELECT order_id, item, list_contains(items, item)::INT::TEXT AS digit
    FROM baskets
    LEFT JOIN (SELECT item_mode, unnest(all_items) AS item FROM vocabularies) USING (item_mode)
    WHERE item_mode = 'word'
)
GROUP BY order_id
"""
