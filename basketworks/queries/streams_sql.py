"""Expected results of the streaming jobs after a full replay, as DuckDB SQL reference queries."""

from basketworks.queries.common_sql import mining_ctes_sql
from basketworks.queries.enrichment_sql import FALLBACK_COUNTS, FALLBACK_RATE
from basketworks.queries.landing_sql import FILES_CTE, RECORDS_CTE

AUDITED_FILES = f"""
WITH {FILES_CTE}
SELECT bucket, object_key, size_bytes, valid_utf8, preview FROM files
"""

TIMELY_NOTICES = f"""
WITH {RECORDS_CTE}
SELECT file_id, if(notice_id IS NULL, 'overdue', 'announced') AS status, notice_id, received_at
FROM landed_files f LEFT JOIN records r ON r.bucket = f.bucket AND r.object_key = f.object_key
    AND received_at BETWEEN landed_at - INTERVAL 1 MINUTE AND landed_at + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY received_at, notice_id) = 1
"""

WEEKLY_FALLBACK_RATE = f"""
SELECT *, {FALLBACK_RATE} AS fallback_rate_percentage
FROM (
    SELECT landed_at::DATE - days_in::INT AS window_start, {FALLBACK_COUNTS}
    FROM (SELECT *, unnest(range(7)) AS days_in FROM retail_transactions) GROUP BY 1
)
"""

BASKET_SESSIONS = """
WITH marked AS (
    SELECT order_id, landed_at, sub_category,
        landed_at > lag(landed_at) OVER (PARTITION BY order_id ORDER BY landed_at)
            + INTERVAL 30 MINUTE AS follows_pause
    FROM retail_transactions
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY order_id ORDER BY landed_at)
        AS session_no
    FROM marked
)
SELECT order_id, min(landed_at) AS first_at, max(landed_at) AS last_at, count(*) AS n_lines,
    array_to_string(list_sort(list_distinct(list(nullif(sub_category, '')))), ' || ') AS item_list
FROM numbered GROUP BY order_id, session_no
"""

PAIR_RULES = f"""
WITH RECURSIVE {mining_ctes_sql()}
SELECT antecedents AS antecedent, consequents AS consequent, baskets, support, confidence, lift
FROM rules WHERE len(items) = 2
"""
