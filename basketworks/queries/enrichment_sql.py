"""DuckDB reference queries for the enrichment jobs."""

from basketworks.queries.common_sql import (
    RETAIL_SELECT_LIST,
    enrich_sql,
    percentage_sql,
    tokenize_sql,
)

_DISTINCT_NAMES = "(SELECT DISTINCT product_name FROM retail_transactions)"
_WHITESPACE_TOKENS = r"""list_filter(regexp_split_to_array(coalesce(product_name, ''), '[ \t\r\n]+'),
    lambda piece: NOT regexp_full_match(piece, '\p{P}*'))"""

IS_FALLBACK = f"(product_name <> '' AND len({tokenize_sql('product_name')}) < 2)"
FALLBACK_COUNTS = f"""count(*) AS total_records_tokenized,
    count(*) FILTER ({IS_FALLBACK}) AS general_merchandise_fallbacks"""
FALLBACK_RATE = percentage_sql(
    "general_merchandise_fallbacks", "total_records_tokenized"
)

TOKENIZE_NAMES = f"""
SELECT product_name, (generate_subscripts(t, 1) - 1)::INT AS token_pos, unnest(t) AS token
FROM (SELECT product_name, {tokenize_sql("product_name")} AS t FROM {_DISTINCT_NAMES})
"""

ENRICH_PRODUCTS = f"SELECT * FROM {enrich_sql(f'(SELECT {RETAIL_SELECT_LIST} FROM retail_transactions)')}"

EXTRACT_BRAND = (
    f"SELECT product_name, extracted_brand FROM {enrich_sql(_DISTINCT_NAMES)}"
)

EXTRACT_PRODUCT_TYPE = (
    f"SELECT product_name, extracted_product_type FROM {enrich_sql(_DISTINCT_NAMES)}"
)

EXTRACT_ATTRIBUTES = (
    f"SELECT product_name, extracted_attributes FROM {enrich_sql(_DISTINCT_NAMES)}"
)

ENRICH_CUSTOM_TOKENIZER = f"""
SELECT 'supplied' AS tokenizer, * FROM {enrich_sql(_DISTINCT_NAMES, _WHITESPACE_TOKENS)}
UNION ALL
SELECT 'fallback', * FROM {enrich_sql(_DISTINCT_NAMES)}
"""

FALLBACK_ROWS = f"""
SELECT order_id, product_name, sub_category, extracted_brand
FROM ({ENRICH_PRODUCTS}) WHERE {IS_FALLBACK}
"""

ENRICHMENT_METRICS = f"""
SELECT *, {FALLBACK_RATE} AS fallback_rate_percentage
FROM (
    SELECT grouping(category) = 1 AS is_total, category, {FALLBACK_COUNTS},
        count(*) FILTER (coalesce(product_name, '') = '') AS missing_names
    FROM retail_transactions GROUP BY ROLLUP (category)
)
"""

EXTRACTION_ACCURACY = f"""
WITH compared AS (
    SELECT 'brand' AS field, lower({tokenize_sql("product_name")}[1]) AS token,
        list_transform({tokenize_sql("brand")}, lambda t: lower(t)) AS label
    FROM product_labels
    UNION ALL
    SELECT 'product_type', lower({tokenize_sql("product_name")}[2]),
        list_transform({tokenize_sql("product_type")}, lambda t: lower(t))
    FROM product_labels
)
SELECT field,
    CASE
        WHEN len(label) = 0 THEN 'unlabelled'
        WHEN token IS NULL THEN 'not_extracted'
        WHEN label = [token] THEN 'match'
        WHEN list_contains(label, token) THEN 'partial'
        ELSE 'wrong'
    END AS outcome,
    count(*) AS n_labels, count(*) / (SELECT count(*) FROM product_labels) AS label_share
FROM compared GROUP BY 1, 2
"""
