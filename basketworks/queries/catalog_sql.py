"""DuckDB reference queries for the catalog jobs. Fuzzy matching compares all pairs."""

from basketworks.queries.common_sql import (
    capitalize_sql,
    deduplicate_sql,
    enrich_sql,
    finite_or_null_sql,
    tokenize_sql,
    upper,
)

PRODUCT_CATALOG = f"""
WITH usual AS (
    SELECT product_name, sub_category FROM retail_transactions WHERE sub_category <> ''
    GROUP BY product_name, sub_category
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, sub_category) = 1
),
products AS (
    SELECT product_name, count(DISTINCT order_id) AS n_orders,
        count(DISTINCT customer_id) AS n_customers, median({finite_or_null_sql("list_price")}) AS median_price,
        min(landed_at) AS first_seen, max(landed_at) AS last_seen
    FROM retail_transactions WHERE product_name <> '' GROUP BY product_name
)
SELECT product_name, extracted_brand, extracted_product_type, extracted_attributes, sub_category,
    n_orders, n_customers, median_price, first_seen, last_seen
FROM {enrich_sql("products")} LEFT JOIN usual USING (product_name)
"""

UNIT_PRICES = rf"""
WITH packs AS (
    SELECT product_name, sub_category, median_price, regexp_extract(product_name,
        '(?i)(?:^|[^\pL\pN.])(?:([0-9]{{1,9}}) ?x ?)?([0-9]{{1,9}}(?:\.[0-9]{{1,9}})?) ?'
        || '(kg|g|ml|litre|l)(?:$|[^\pL\pN])', ['count', 'number', 'unit']) AS pack
    FROM ({PRODUCT_CATALOG})
),
priced AS (
    SELECT product_name, sub_category,
        coalesce(try_cast(pack.count AS DOUBLE), 1) * try_cast(pack.number AS DOUBLE)
            * if(lower(pack.unit) IN ('g', 'ml'), 1, 1000) AS pack_amount,
        CASE WHEN lower(pack.unit) IN ('g', 'kg') THEN 'g' WHEN pack.unit <> '' THEN 'ml' END
            AS pack_unit,
        if(median_price > 0 AND pack_amount > 0, 100 * median_price / pack_amount, NULL)
            AS price_per_100
    FROM packs
)
SELECT *, if(sub_category IS NULL, NULL,
    price_per_100 / median(price_per_100) OVER (PARTITION BY sub_category, pack_unit)
) AS price_index
FROM priced
"""

BRAND_TYPE_ROLLUP = f"""
SELECT extracted_brand, extracted_product_type, count(*) AS n_lines,
    count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum({finite_or_null_sql("sales")}), 0) AS sales_total,
    count(*) FILTER (lower(returned_status) = 'yes') AS returned_lines
FROM {enrich_sql(deduplicate_sql("retail_transactions"))}
GROUP BY ROLLUP (extracted_brand, extracted_product_type) HAVING count(*) > 0
"""

ATTRIBUTE_FACETS = f"""
WITH names AS (
    SELECT product_name, {tokenize_sql("product_name")} AS t, {capitalize_sql("t[2]")} AS kind,
        count(*) OVER (PARTITION BY kind) AS all_products
    FROM (SELECT DISTINCT product_name FROM retail_transactions)
),
counts AS (
    SELECT kind, attribute, all_products, count(DISTINCT product_name) AS n_products
    FROM (SELECT *, lower(unnest(t[3:])) AS attribute FROM names) GROUP BY ALL
)
SELECT kind AS extracted_product_type,
    (row_number() OVER (PARTITION BY kind ORDER BY n_products DESC, attribute))::INT AS facet_rank,
    attribute, n_products, n_products / all_products AS product_share
FROM counts QUALIFY facet_rank <= 10
"""

BRAND_SPELLING_VARIANTS = f"""
WITH brands AS (
    SELECT {upper(tokenize_sql("product_name") + "[1]")} AS brand, count(*) AS n_rows
    FROM retail_transactions GROUP BY 1 HAVING length(brand) >= 5
),
edits AS (
    SELECT a.brand AS extracted_brand, a.n_rows, b.brand AS suggested_brand,
        b.n_rows AS suggested_rows, unnest(range(length(a.brand) + 1)) AS same
    FROM brands a JOIN brands b ON b.n_rows > a.n_rows
    WHERE abs(length(a.brand) - length(b.brand)) <= 1
        AND (left(a.brand, 2) = left(b.brand, 2) OR right(a.brand, 2) = right(b.brand, 2))
)
SELECT * EXCLUDE (same) FROM edits
WHERE left(extracted_brand, same) = left(suggested_brand, same) AND (
    substr(extracted_brand, same + 2) = substr(suggested_brand, same + 2)
    OR substr(extracted_brand, same + 1) = substr(suggested_brand, same + 2)
    OR substr(extracted_brand, same + 2) = substr(suggested_brand, same + 1)
)
QUALIFY row_number() OVER (
    PARTITION BY extracted_brand ORDER BY suggested_rows DESC, suggested_brand) = 1
"""

PRODUCT_NAME_CLUSTERS = f"""
WITH RECURSIVE names AS MATERIALIZED (
    SELECT product_name, count(*) AS n_rows,
        row_number() OVER (ORDER BY n_rows DESC, product_name) AS id,
        list_distinct(list_transform({tokenize_sql("product_name")}, lambda t: lower(t))) AS members
    FROM retail_transactions WHERE product_name <> '' GROUP BY product_name
),
words AS (SELECT id, len(members) AS size, unnest(members) AS word FROM names),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM words a JOIN words b USING (word)
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(id, other) AS (
    SELECT id, id FROM names UNION SELECT id, b FROM reached JOIN links ON other = a
),
clusters AS (SELECT id, min(other) AS best, count(*) AS cluster_size FROM reached GROUP BY id)
SELECT own.product_name, standard.product_name AS standard_name, cluster_size
FROM clusters JOIN names own USING (id) JOIN names standard ON standard.id = best
"""
