"""Expected results of the mining jobs, as DuckDB SQL reference queries."""

from basketworks.queries.cleaning_sql import CLEAN_LINES
from basketworks.queries.common_sql import (
    GOLD_SELECT_LIST,
    ORDER_DAY,
    RULE_SUMMARY,
    WHOLE_ITEM,
    WORD_ITEM,
    capitalize_sql,
    finite_or_null_sql,
    mining_ctes_sql,
    tokenize_sql,
    upper,
)

_BRIEF_RULE_SELECT_LIST = "antecedents, consequents, baskets, support, confidence, lift"
_PAIR_MEASURES = """together / n AS support, together / a.freq AS confidence,
    together * n / (a.freq * c.freq) AS lift"""
_PAIR_COUNTS_JOIN = """JOIN counts a ON a.item = antecedent JOIN counts c ON c.item = consequent
WHERE 200 * together >= n AND 20 * together >= a.freq"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {mining_ctes_sql()}
SELECT label AS itemset, len(items)::INT AS n_items, freq, freq / n AS support FROM itemsets
"""

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {mining_ctes_sql(item=WORD_ITEM)},
supersets AS (SELECT given AS items, max(freq) AS most FROM splits GROUP BY given)
SELECT label AS itemset, len(items)::INT AS n_items, freq, most IS NULL AS is_maximal
FROM itemsets LEFT JOIN supersets USING (items) WHERE most IS DISTINCT FROM freq
"""

ASSOCIATION_RULES = (
    f"WITH RECURSIVE {mining_ctes_sql()} SELECT {GOLD_SELECT_LIST}, baskets FROM rules"
)

CATEGORY_RULE_METRICS = f"""
WITH RECURSIVE {mining_ctes_sql(item="nullif(category, '')")}
SELECT {GOLD_SELECT_LIST}, baskets, antecedent_baskets, consequent_baskets, n_baskets FROM rules
"""

RULE_COUNT_AND_BEST_LIFT = (
    f"WITH RECURSIVE {mining_ctes_sql()} SELECT {RULE_SUMMARY} FROM rules"
)

PRODUCT_RULES = f"""
WITH RECURSIVE
{mining_ctes_sql(item="nullif(product_name, '')", support=0.001, min_baskets=3, separator=" || ")}
SELECT {_BRIEF_RULE_SELECT_LIST} FROM rules
"""

BRAND_RULES = f"""
WITH RECURSIVE {mining_ctes_sql(item=upper(tokenize_sql("product_name") + "[1]"))}
SELECT {_BRIEF_RULE_SELECT_LIST} FROM rules
"""

REGIONAL_RULES = f"""
WITH RECURSIVE {mining_ctes_sql(min_baskets=10, group="region")}
SELECT grp[1] AS region, {_BRIEF_RULE_SELECT_LIST} FROM rules
"""

MULTILEVEL_RULES = f"""
WITH members AS (
    SELECT DISTINCT * FROM (
        SELECT [order_id] AS basket, product_name, unnest([
            'category=' || nullif(category, ''),
            'sub_category=' || {WHOLE_ITEM},
            'type=' || {capitalize_sql(tokenize_sql("product_name") + "[2]")}
        ]) AS item
        FROM retail_transactions
    )
),
counts AS (SELECT item, count(DISTINCT basket) AS freq FROM members GROUP BY item),
pairs AS (
    SELECT a.item AS antecedent, c.item AS consequent, count(DISTINCT basket) AS together,
        (SELECT count(DISTINCT basket) FROM members) AS n
    FROM members a JOIN members c USING (basket)
    WHERE a.item <> c.item AND a.product_name IS DISTINCT FROM c.product_name
    GROUP BY 1, 2
)
SELECT antecedent, consequent, together AS baskets, {_PAIR_MEASURES} FROM pairs {_PAIR_COUNTS_JOIN}
"""

CUSTOMER_RULES = f"""
WITH members AS (
    SELECT customer_id, {WHOLE_ITEM} AS item, list_distinct(list(order_id)) AS orders
    FROM retail_transactions WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
counts AS (SELECT item, count(*) AS freq FROM members GROUP BY item),
pairs AS (
    SELECT a.item AS antecedent, c.item AS consequent, count(*) AS together,
        count(*) FILTER (list_has_any(a.orders, c.orders)) AS same_order_customers,
        (SELECT count(DISTINCT customer_id) FROM members) AS n
    FROM members a JOIN members c USING (customer_id) WHERE a.item <> c.item GROUP BY 1, 2
)
SELECT antecedent, consequent, together AS n_customers, same_order_customers, {_PAIR_MEASURES}
FROM pairs {_PAIR_COUNTS_JOIN}
"""

RETURN_RULES = f"""
WITH cases AS (
    SELECT lower(returned_status) = 'yes' AS returned, list_filter([
        'payment_mode=' || nullif(payment_mode, ''), 'region=' || nullif(region, ''),
        'segment=' || nullif(segment, ''), 'sub_category=' || nullif(sub_category, '')
    ], lambda met: met IS NOT NULL) AS met
    FROM ({CLEAN_LINES})
)
SELECT array_to_string(list_filter(met, lambda x, i: (mask >> (i - 1)) & 1 = 1), ' || ')
        AS conditions,
    count(*) AS n_lines, count(*) FILTER (returned) AS returned_lines,
    returned_lines / n_lines AS confidence,
    confidence / (SELECT avg(returned::INT) FROM cases) AS lift
FROM (SELECT *, unnest(range(1, 1 << len(met))) AS mask FROM cases)
GROUP BY 1 HAVING 200 * n_lines >= (SELECT count(*) FROM cases) AND 20 * returned_lines >= n_lines
"""

SUBSTITUTE_PAIRS = f"""
WITH RECURSIVE {mining_ctes_sql()},
singles AS (SELECT items[1] AS item, freq, n FROM itemsets WHERE len(items) = 1),
met AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS together
    FROM members a JOIN members b ON a.order_id IS NOT DISTINCT FROM b.order_id GROUP BY 1, 2
)
SELECT a.item AS item_a, b.item AS item_b, coalesce(together, 0) AS baskets,
    a.freq * b.freq / a.n AS expected_baskets, baskets / expected_baskets AS lift
FROM singles a JOIN singles b ON a.item < b.item
LEFT JOIN met ON met.item_a = a.item AND met.item_b = b.item
WHERE a.freq * b.freq >= 5 * a.n AND 2 * coalesce(together, 0) * a.n <= a.freq * b.freq
"""

PURCHASE_SEQUENCES = f"""
WITH RECURSIVE purchases AS MATERIALIZED (
    SELECT DISTINCT customer_id, sub_category AS item, {ORDER_DAY} AS day
    FROM retail_transactions WHERE customer_id IS NOT NULL AND item <> '' AND day IS NOT NULL
),
followed(customer_id, steps, reached, n, followers, began) AS (
    SELECT customer_id, []::VARCHAR[], DATE '-infinity', count(*) OVER (), 0::BIGINT, 0::BIGINT
    FROM purchases GROUP BY customer_id
    UNION ALL
    SELECT customer_id, list_append(steps, item), min(day), n,
        count(*) OVER (PARTITION BY steps, item) AS now_following, followers
    FROM followed JOIN purchases USING (customer_id) WHERE day > reached
    GROUP BY customer_id, steps, item, n, followers
    QUALIFY now_following >= 10 AND 20 * now_following >= n
)
SELECT array_to_string(steps, ' > ') AS purchase_sequence, len(steps)::INT AS n_steps,
    followers AS n_customers, followers / n AS support, followers / began AS confidence
FROM (SELECT DISTINCT steps, n, followers, began FROM followed) WHERE len(steps) >= 2
"""

RULE_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {mining_ctes_sql()},
grid AS (
    SELECT * FROM unnest([0.005, 0.01, 0.02, 0.05, 0.2]::DOUBLE[]) AS supports(min_support),
        unnest([0.05, 0.1, 0.3, 0.6]::DOUBLE[]) AS confidences(min_confidence)
)
SELECT min_support, min_confidence,
    (SELECT count(*) FROM itemsets WHERE freq / n >= min_support) AS n_itemsets, {RULE_SUMMARY}
FROM grid LEFT JOIN rules ON support >= min_support AND confidence >= min_confidence
GROUP BY min_support, min_confidence
"""

NON_REDUNDANT_RULES = f"""
WITH RECURSIVE {mining_ctes_sql()},
simpler AS (
    SELECT implied, s.given AS fewer, s.freq / a.freq AS confidence
    FROM splits s JOIN itemsets a ON a.items = s.given
    UNION ALL
    SELECT items, [], freq / n FROM itemsets
)
SELECT antecedents, consequents, rules.confidence,
    max(simpler.confidence) AS best_simpler_confidence, lift
FROM rules JOIN simpler USING (implied)
WHERE len(fewer) < len(given) AND list_has_all(given, fewer)
GROUP BY given, implied, antecedents, consequents, rules.confidence, lift
HAVING rules.confidence > best_simpler_confidence
"""

RULE_SIGNIFICANCE = f"""
WITH RECURSIVE {mining_ctes_sql()},
cells AS (
    SELECT antecedents, consequents, n_baskets, baskets AS a, antecedent_baskets - a AS b,
        consequent_baskets - a AS c, n_baskets - a - b - c AS d
    FROM rules
)
SELECT antecedents, consequents,
    a AS n_both, b AS n_antecedent_only, c AS n_consequent_only, d AS n_neither,
    coalesce(n_baskets * pow(a * d - b * c, 2)
        / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0), 0) AS chi_square,
    ((a + 0.5) * (d + 0.5))::DOUBLE / ((b + 0.5) * (c + 0.5)) AS odds_ratio,
    chi_square >= 10.828 AS is_significant
FROM cells
"""

_RECOUNT_EXPRS = """count(*) FILTER (list_has_all(basket, given)) AS with_given,
        count(*) FILTER (list_has_all(basket, implied)) AS with_implied,
        count(*) FILTER (list_has_all(basket, items)) AS with_both, count(basket) AS n_all"""

RULE_HOLDOUT_CHECK = f"""
WITH RECURSIVE dated AS (
    SELECT *, min(landed_at) OVER (PARTITION BY order_id) < '2025-07-01' AS is_training
    FROM retail_transactions
),
{mining_ctes_sql("(SELECT * FROM dated WHERE is_training)")},
later AS (
    SELECT list_distinct(list(sub_category)) AS basket FROM dated WHERE NOT is_training
    GROUP BY order_id
),
recounted AS (
    SELECT antecedents, consequents, confidence, lift, {_RECOUNT_EXPRS}
    FROM rules LEFT JOIN later ON true GROUP BY given, implied, 1, 2, 3, 4
)
SELECT antecedents, consequents, confidence AS train_confidence, lift AS train_lift,
    with_given AS test_antecedent_baskets, with_both AS test_baskets,
    with_both / nullif(with_given, 0) AS test_confidence,
    test_confidence / (nullif(with_implied, 0) / n_all) AS test_lift
FROM recounted
"""

RULE_TREND_BY_QUARTER = f"""
WITH RECURSIVE {mining_ctes_sql()},
dated AS (
    SELECT list_distinct(list(sub_category)) AS basket,
        date_trunc('quarter', min({ORDER_DAY}))::DATE AS quarter_start
    FROM retail_transactions GROUP BY order_id
),
recounted AS (
    SELECT given, implied, antecedents, consequents, quarter_start, {_RECOUNT_EXPRS}
    FROM rules JOIN dated ON quarter_start IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT antecedents, consequents, quarter_start, with_both AS baskets, with_both / n_all AS support,
    with_both / nullif(with_given, 0) AS confidence,
    confidence / (nullif(with_implied, 0) / n_all) AS lift,
    lag(lift) OVER (PARTITION BY given, implied ORDER BY quarter_start) AS previous_lift
FROM recounted
"""

WORD_SPLIT_ARTIFACTS = f"""
WITH RECURSIVE {mining_ctes_sql(item=WORD_ITEM)},
phrases AS (
    SELECT DISTINCT order_id, string_split(sub_category, ' ') AS words
    FROM retail_transactions WHERE contains(sub_category, ' ')
),
straddling AS (
    SELECT given, implied, count(DISTINCT [held.order_id]) AS n_straddling
    FROM rules JOIN held USING (items)
    JOIN phrases ON phrases.order_id IS NOT DISTINCT FROM held.order_id
    WHERE list_has_any(words, given) AND list_has_any(words, implied) GROUP BY given, implied
)
SELECT antecedents, consequents, baskets, coalesce(n_straddling, 0) AS straddling_baskets,
    straddling_baskets = baskets AS is_artifact
FROM rules LEFT JOIN straddling USING (given, implied)
"""

BUNDLE_REVENUE = f"""
WITH RECURSIVE lines AS MATERIALIZED ({CLEAN_LINES}), {mining_ctes_sql("lines")}
SELECT array_to_string(items, ', ') AS itemset, count(DISTINCT [held.order_id]) AS baskets,
    coalesce(sum({finite_or_null_sql("sales")}) FILTER (list_contains(items, sub_category)), 0) AS bundle_sales,
    coalesce(sum({finite_or_null_sql("sales")}), 0) AS order_sales
FROM held JOIN lines ON lines.order_id IS NOT DISTINCT FROM held.order_id
WHERE len(items) > 1 GROUP BY items
"""

CROSS_SELL_RECOMMENDATIONS = f"""
WITH RECURSIVE {mining_ctes_sql()},
fired AS (
    SELECT order_id, implied[1] AS sub_category, max(confidence) AS confidence, count(*) AS n_rules
    FROM held JOIN rules ON rules.given = held.items WHERE len(implied) = 1 GROUP BY 1, 2
)
SELECT order_id,
    (row_number() OVER (PARTITION BY order_id ORDER BY confidence DESC, sub_category))::INT
        AS suggestion_rank,
    sub_category, confidence, n_rules
FROM fired ANTI JOIN members
    ON members.order_id IS NOT DISTINCT FROM fired.order_id AND item = sub_category
QUALIFY suggestion_rank <= 3
"""
