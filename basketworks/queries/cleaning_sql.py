"""DuckDB reference queries for the cleaning jobs."""

from basketworks.queries.common_sql import (
    FILL_DEFAULTS_CLAUSE,
    RETAIL_SELECT_LIST,
    deduplicate_sql,
)
from basketworks.schemas import LINE_VALUE_COLUMNS, RETAIL_COLUMNS

FILL_DEFAULTS = f"SELECT * {FILL_DEFAULTS_CLAUSE} FROM retail_transactions"

DROP_NOISE_COLUMNS = f"SELECT {RETAIL_SELECT_LIST}, landed_at FROM retail_transactions"

FILL_AND_DROP_NOISE = f"SELECT * {FILL_DEFAULTS_CLAUSE} FROM ({DROP_NOISE_COLUMNS})"

DEDUPE_BY_KEY = f"SELECT * FROM {deduplicate_sql('retail_transactions')}"

CLEAN_LINES = f"SELECT * {FILL_DEFAULTS_CLAUSE} FROM ({DEDUPE_BY_KEY})"

DEDUPE_AUDIT = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS rows_in, count(*) AS rows_out,
    rows_in - rows_out AS rows_removed,
    rows_in - (SELECT count(*) FROM (SELECT DISTINCT {RETAIL_SELECT_LIST} FROM retail_transactions))
        AS plain_repeats,
    count(*) FILTER (n > 1) AS repeated_keys
FROM (SELECT count(*) AS n FROM retail_transactions GROUP BY order_id, product_name)
"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in LINE_VALUE_COLUMNS
)

DUPLICATE_KEY_CONFLICTS = f"""
SELECT order_id, product_name, count(*) AS n_rows, count(DISTINCT row({RETAIL_SELECT_LIST})) AS versions,
    concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns,
    min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM retail_transactions GROUP BY order_id, product_name HAVING versions > 1
"""


def _column_profile_sql(name: str) -> str:
    text = f"if(typeof({name}) = 'VARCHAR', {name}::VARCHAR, NULL)"
    return f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_nulls,
    count(*) FILTER (regexp_full_match({text}, ' *')) AS n_blanks,
    count(DISTINCT {name}) AS n_distinct, max(length({text}))::INT AS max_length,
    n_nulls + n_blanks = n_rows AS is_empty
FROM retail_transactions
"""


COLUMN_PROFILE = "UNION ALL".join(
    map(
        _column_profile_sql,
        (*RETAIL_COLUMNS, "unnamed", "operational_notes", "landed_at"),
    )
)

LATEST_LINES = """
SELECT landed_at, order_id, product_name FROM retail_transactions
ORDER BY landed_at DESC, order_id NULLS LAST, product_name NULLS LAST LIMIT 5
"""
