"""What must be read back from stored tables and exports, in DuckDB SQL."""

from basketworks.queries.common_sql import RETAIL_SELECT_LIST
from basketworks.schemas import RETAIL_SCHEMA, TEXT

RETAIL_LINES = f"SELECT {RETAIL_SELECT_LIST} FROM retail_transactions"

SUB_CATEGORY_TOTALS = """
SELECT nullif(sub_category, '') AS sub_category, count(*) AS n_lines, sum(quantity)::BIGINT AS units
FROM retail_transactions GROUP BY 1
"""

_STRING_COLUMNS = [
    *(field.name for field in RETAIL_SCHEMA if field.dataType == TEXT),
    "operational_notes",
]

EXPORTED_LINES = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)})
FROM (SELECT {RETAIL_SELECT_LIST}, operational_notes FROM retail_transactions)
"""
