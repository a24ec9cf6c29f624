"""DuckDB SQL for the expected contents of the medallion layers after each job."""

from basketworks.queries.cleaning_sql import CLEAN_LINES
from basketworks.queries.common_sql import (
    FILL_DEFAULTS_CLAUSE,
    GOLD_SELECT_LIST,
    ORDER_DAY,
    RETAIL_SELECT_LIST,
    RULE_SUMMARY,
    WORD_ITEM,
    deduplicate_sql,
    enrich_sql,
    mining_ctes_sql,
)
from basketworks.queries.landing_sql import RESPONSES_CTE, CSV_LINES_CTE, RECORDS_CTE

_MERGED_CTE = f"""
stored AS {deduplicate_sql("retail_transactions", f"{RETAIL_SELECT_LIST}, landed_at", "landed_at DESC,")},
resent AS {deduplicate_sql("retail_resends", f"{RETAIL_SELECT_LIST}, landed_at", "landed_at DESC,")},
merged AS (
    SELECT * EXCLUDE (is_resent) {FILL_DEFAULTS_CLAUSE},
        CASE
            WHEN NOT is_resent THEN 'kept'
            WHEN count(*) OVER same_key = 2 THEN 'updated'
            ELSE 'inserted'
        END AS merge_action
    FROM (SELECT *, false AS is_resent FROM stored UNION ALL SELECT *, true FROM resent)
    WINDOW same_key AS (PARTITION BY order_id, product_name)
    QUALIFY row_number() OVER (same_key ORDER BY landed_at DESC, is_resent) = 1
)"""


def gold_rules_sql(source: str, min_support: float = 0.005) -> str:
    """Return a subquery that computes the Gold table from the order lines in ``source``."""
    return f"(WITH RECURSIVE {mining_ctes_sql(source, WORD_ITEM, min_support)} SELECT {GOLD_SELECT_LIST} FROM rules)"


BRONZE_LOAD = f"WITH {CSV_LINES_CTE} SELECT * {FILL_DEFAULTS_CLAUSE} FROM {deduplicate_sql('csv_lines')}"

GOLD_RULES = f"SELECT * FROM {gold_rules_sql('retail_transactions')}"

GOLD_AFTER_TWO_RUNS = "UNION ALL".join(f"""
SELECT {run_no} AS run_no, {min_support}::DOUBLE AS min_support, count(*) AS stored_rows,
    '{GOLD_SELECT_LIST.replace(" ", "")}' AS stored_columns, {RULE_SUMMARY}
FROM {gold_rules_sql("retail_transactions", min_support)}
""" for run_no, min_support in ((1, 0.005), (2, 0.9)))

MEDALLION_GOLD = (
    f"WITH bronze AS ({BRONZE_LOAD}) SELECT * FROM {gold_rules_sql('bronze')}"
)

LAYER_SIZES = f"""
WITH bronze AS ({CLEAN_LINES})
SELECT 'bronze' AS layer, count(*) AS stored_rows FROM bronze
UNION ALL SELECT 'silver', count(*) FROM bronze
UNION ALL SELECT 'gold', count(*) FROM {gold_rules_sql("bronze")}
"""

RESUMED_LAYERS = f"""
SELECT *, if(layer = 'bronze', 1, 2) AS built_in_attempt,
    if(layer = 'bronze', 0, 1)::BIGINT AS finished_runs
FROM ({LAYER_SIZES})
"""

ARRIVAL_TO_BRONZE = f"""
WITH {RECORDS_CTE}, {CSV_LINES_CTE}, {RESPONSES_CTE},
announced AS (
    SELECT * FROM csv_lines
    WHERE file_id IN (SELECT file_id FROM answers WHERE status_code = 200 AND record_pos = 0)
)
SELECT * {FILL_DEFAULTS_CLAUSE}
FROM {deduplicate_sql("announced", f"{RETAIL_SELECT_LIST}, file_id", "landed_at DESC, file_id DESC,")}
"""

NOTIFICATION_OUTCOMES = f"""
WITH {RECORDS_CTE}, {CSV_LINES_CTE}, {RESPONSES_CTE},
judged AS (
    SELECT notice_id, received_at, bucket, object_key, file_id,
        CASE
            WHEN status_code = 400 THEN 'empty_records'
            WHEN status_code = 500 THEN error
            WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
            WHEN row_number() OVER (PARTITION BY file_id ORDER BY received_at, notice_id) = 1
                THEN 'loaded'
            ELSE 'already_loaded'
        END AS outcome
    FROM answers WHERE coalesce(record_pos, 0) = 0
)
SELECT judged.*, if(outcome = 'loaded', coalesce(n_lines, 0), 0) AS lines_read,
    if(outcome = 'loaded', coalesce(n_rows, 0), 0) AS rows_kept
FROM judged
LEFT JOIN (SELECT file_id, count(*) AS n_lines FROM csv_lines GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n_rows FROM ({ARRIVAL_TO_BRONZE}) GROUP BY 1) USING (file_id)
"""


def _layer_metrics_sql(source: str, *phases: str) -> str:
    return f"""(
WITH bronze AS {deduplicate_sql(source)}
SELECT layer, unnest({list(phases)}) AS phase, * EXCLUDE (layer) FROM (
    SELECT unnest(['bronze', 'silver']) AS layer, count(*) AS stored_rows,
        count(*) FILTER (returned_status = 'Yes') AS returned_lines, NULL AS max_lift FROM bronze
    UNION ALL SELECT 'gold', count(*), NULL, coalesce(max(lift), 0) FROM {gold_rules_sql("bronze")}
))"""


_ALL_LINES = "(FROM retail_transactions UNION ALL BY NAME FROM retail_resends)"

LAYER_METRICS_BY_REBUILD_PHASE = f"""
{_layer_metrics_sql("retail_transactions", "before", "after_failure")}
UNION ALL {_layer_metrics_sql(_ALL_LINES, "after_retry")}
"""

BRONZE_UPSERT = f"WITH {_MERGED_CTE} SELECT * FROM merged"

REFRESHED_SILVER = f"WITH {_MERGED_CTE} SELECT * FROM {enrich_sql(f'(SELECT {RETAIL_SELECT_LIST} FROM merged)')}"

RULE_CHANGES = f"""
WITH {_MERGED_CTE},
earlier AS (WITH RECURSIVE {mining_ctes_sql("stored")} SELECT * FROM rules),
later AS (WITH RECURSIVE {mining_ctes_sql("merged")} SELECT * FROM rules)
SELECT antecedents, consequents,
    CASE WHEN earlier.lift IS NULL THEN 'new' WHEN later.lift IS NULL THEN 'dropped' ELSE 'kept' END
        AS status,
    earlier.support AS support_before, later.support AS support_after,
    earlier.confidence AS confidence_before, later.confidence AS confidence_after,
    earlier.lift AS lift_before, later.lift AS lift_after
FROM earlier FULL JOIN later USING (antecedents, consequents)
"""

BACKFILLED_MONTHS = f"""
SELECT coalesce(strftime({ORDER_DAY}, '%Y-%m'), 'unknown') AS order_month,
    count(DISTINCT [order_id, product_name]) FILTER (landed_at < '2025-10-01') AS rows_before,
    count(DISTINCT [order_id, product_name]) AS rows_after, rows_after > rows_before AS rewritten
FROM retail_transactions GROUP BY 1
"""
