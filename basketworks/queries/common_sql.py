"""Shared SQL fragments for the DuckDB reference queries.

The queries are written for clarity, share no logic with the Spark code, and reference input
tables by name. Each function returns an expression, a subquery or CTEs (``name AS (...)``).
"""

from basketworks.schemas import GOLD_COLUMNS, LINE_VALUE_COLUMNS, RETAIL_COLUMNS

RETAIL_SELECT_LIST = ", ".join(RETAIL_COLUMNS)
GOLD_SELECT_LIST = ", ".join(GOLD_COLUMNS)
DEDUPE_ORDER = ", ".join(f"{name} ASC NULLS LAST" for name in LINE_VALUE_COLUMNS)
FILL_DEFAULTS_CLAUSE = """REPLACE (
    coalesce(payment_mode, 'Unknown') AS payment_mode,
    coalesce(returned_status, 'No') AS returned_status
)"""

WHOLE_ITEM = "nullif(sub_category, '')"
WORD_ITEM = "nullif(unnest(string_split(coalesce(sub_category, ''), ' ')), '')"

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:[.''&][\p{L}\p{M}\p{N}]+)*|\p{S}"


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd or dd/MM/yyyy date, yielding null if it is invalid."""
    return rf"""CASE
    WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
    WHEN regexp_full_match({text}, '\d\d/\d\d/\d\d\d\d') THEN try_strptime({text}, '%d/%m/%Y')
END::DATE"""


def tokenize_sql(text: str) -> str:
    """Return SQL that splits ``text`` into a list of tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '{_TOKEN_PATTERN}')"


def upper(text: str) -> str:
    """Return SQL that uppercases ``text``.

    DuckDB's case mapping is one-to-one, so the sharp s is expanded to 'SS' first.
    """
    return f"upper(replace({text}, 'ß', 'SS'))"


def capitalize_sql(text: str) -> str:
    """Return SQL that uppercases the first character and lowercases the rest."""
    return f"(upper(left({text}, 1)) || lower(substr({text}, 2)))"


def finite_or_null_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(isfinite({value}), {value}, NULL)"


def percentage_sql(part: str, total: str) -> str:
    """Return SQL for 100 * part / total, rounded half-even to two places in integer arithmetic."""
    hundredths = f"(10000 * {part} // {total})"
    twice_remainder = f"2 * (10000 * {part} % {total})"
    round_up = f"({twice_remainder} + {hundredths} % 2 > {total})::INT"
    return f"if({total} = 0, 0, ({hundredths} + {round_up}) / 100)"


def deduplicate_sql(
    source: str, columns: str = RETAIL_SELECT_LIST, order_prefix: str = ""
) -> str:
    """Return a subquery that deduplicates by order and product, ranking by ``order_prefix`` first."""
    return f"""(
    SELECT {columns} FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_name ORDER BY {order_prefix} {DEDUPE_ORDER}) = 1
)"""


def enrich_sql(source: str, tokens_expr: str = tokenize_sql("product_name")) -> str:
    """Return a subquery that adds the extracted brand, product type and attributes to ``source``."""
    return f"""(
    SELECT * EXCLUDE (t, missing),
        if(missing, 'UNKNOWN_BRAND', coalesce({upper("t[1]")}, 'GENERIC')) AS extracted_brand,
        if(missing, 'Unknown_Item', coalesce({capitalize_sql("t[2]")}, 'General_merchandise'))
            AS extracted_product_type,
        if(missing, 'Standard_Spec', if(len(t) > 2, array_to_string(t[3:], '_'), 'Standard'))
            AS extracted_attributes
    FROM (SELECT *, {tokens_expr} AS t, coalesce(product_name, '') = '' AS missing FROM {source})
)"""


def mining_ctes_sql(
    source: str = "retail_transactions",
    item: str = WHOLE_ITEM,
    support: float = 0.005,
    min_baskets: int = 1,
    group: str = "0",
    separator: str = ", ",
) -> str:
    """Return ``WITH RECURSIVE`` CTEs that mine association rules from ``source`` per ``group``.

    ``held`` lists each order's frequent itemsets, ``itemsets`` counts them, and ``rules``
    contains the labelled rules with confidence of at least 0.05, plus their counts and metrics.
    """
    freq = "count(*) OVER (PARTITION BY h.grp, items, item)"
    return f"""
members AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT [{group}] AS grp, order_id, {item} AS item FROM {source})
),
sizes AS (SELECT grp, count(DISTINCT [order_id]) AS n FROM members GROUP BY grp),
held(grp, n, order_id, items) AS (
    SELECT grp, n, order_id, [item] FROM members JOIN sizes USING (grp)
    WHERE item IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY grp, item) / n >= {support}
    UNION ALL
    SELECT h.grp, n, h.order_id, list_append(items, item)
    FROM held h JOIN members m
        ON m.grp = h.grp AND m.order_id IS NOT DISTINCT FROM h.order_id AND item > items[-1]
    QUALIFY {freq} / n >= {support} AND {freq} >= {min_baskets}
),
itemsets AS MATERIALIZED (
    SELECT grp, n, items, array_to_string(items, '{separator}') AS label, count(*) AS freq
    FROM held GROUP BY ALL
),
splits AS (
    SELECT *,
        list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS given,
        list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 0) AS implied
    FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM itemsets)
),
rules AS MATERIALIZED (
    SELECT s.grp, s.items, given, implied, a.label AS antecedents, c.label AS consequents,
        s.freq AS baskets, a.freq AS antecedent_baskets, c.freq AS consequent_baskets,
        s.n AS n_baskets,
        a.freq / s.n AS antecedent_support, c.freq / s.n AS consequent_support,
        s.freq / s.n AS support, s.freq / a.freq AS confidence,
        s.freq * s.n / (a.freq * c.freq) AS lift,
        support - antecedent_support * consequent_support AS leverage,
        if(confidence = 1, 'inf'::DOUBLE, (1 - consequent_support) / (1 - confidence))
            AS conviction,
        coalesce(leverage / nullif(greatest(
            support * (1 - antecedent_support),
            antecedent_support * (consequent_support - support)), 0), 0) AS zhangs_metric
    FROM splits s
    JOIN itemsets a ON a.grp = s.grp AND a.items = given
    JOIN itemsets c ON c.grp = s.grp AND c.items = implied
    WHERE 20 * s.freq >= a.freq
)"""


ORDER_DAY = parse_date_sql("order_date")
RULE_SUMMARY = """count(lift) AS total_rules_discovered,
    round_even(coalesce(max(lift), 0), 4) AS max_lift_metric"""
