"""Expected results of the run ledger jobs, as DuckDB SQL reference queries."""

from basketworks.queries.common_sql import RULE_SUMMARY, finite_or_null_sql
from basketworks.queries.enrichment_sql import FALLBACK_COUNTS, FALLBACK_RATE
from basketworks.queries.layers_sql import GOLD_RULES

_LOGGED_METRICS_CTE = """
logged AS (
    SELECT run_id, run_name, experiment, status, started_at,
        entry.key AS metric, entry.value AS metric_value
    FROM (
        SELECT *, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS place
        FROM tracking_runs
    )
    WHERE metric IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run_id, metric)
)"""


def _last_value_sql(entries: str, key: str) -> str:
    return f"list_filter({entries}, lambda entry: entry.key = '{key}')[-1].value"


def _unpivot_metrics_sql(run_id: str, run_name: str, metrics_sql: str) -> str:
    return f"""
SELECT '{run_id}', '{run_name}', metric, metric_value
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({metrics_sql}))
    ON COLUMNS(*) INTO NAME metric VALUE metric_value)
"""


_SILVER_METRICS = f"""
SELECT *, {FALLBACK_RATE} AS fallback_rate_percentage
FROM (SELECT {FALLBACK_COUNTS} FROM retail_transactions)
"""
_GOLD_METRICS = f"SELECT {RULE_SUMMARY} FROM ({GOLD_RULES})"

LEDGER_METRICS = f"""
WITH {_LOGGED_METRICS_CTE}
SELECT run_id, run_name, metric, metric_value FROM logged
UNION ALL {_unpivot_metrics_sql("new_silver", "nlp_tokenization_execution", _SILVER_METRICS)}
UNION ALL {_unpivot_metrics_sql("new_gold", "apriori_market_basket_execution", _GOLD_METRICS)}
"""

RUN_COMPARISON = f"""
WITH runs AS (
    SELECT experiment, run_id, started_at,
        {finite_or_null_sql(f"try_cast({_last_value_sql('params', 'min_support')} AS DOUBLE)")} AS min_support,
        {finite_or_null_sql(f"try_cast({_last_value_sql('params', 'min_confidence')} AS DOUBLE)")} AS min_confidence,
        {finite_or_null_sql(_last_value_sql("metrics", "total_rules_discovered"))} AS n_rules,
        {finite_or_null_sql(_last_value_sql("metrics", "max_lift_metric"))} AS lift
    FROM tracking_runs WHERE status = 'FINISHED' AND run_name = 'apriori_market_basket_execution'
)
SELECT experiment, min_support, min_confidence, count(*) AS runs,
    count(*) FILTER (n_rules = 0) AS empty_runs, avg(n_rules) AS mean_rules, max(lift) AS best_lift,
    first(run_id ORDER BY lift DESC, started_at DESC, run_id) FILTER (lift IS NOT NULL)
        AS best_run_id
FROM runs GROUP BY 1, 2, 3
"""

RUN_METRIC_CHANGES = f"""
WITH {_LOGGED_METRICS_CTE}
SELECT run_id, metric, experiment, run_name, metric_value,
    lag(run_id) OVER series AS previous_run_id, lag(metric_value) OVER series AS previous_value,
    metric_value / nullif(previous_value, 0) AS change_ratio
FROM logged WHERE status = 'FINISHED' AND run_name IS NOT NULL AND isfinite(metric_value)
WINDOW series AS (PARTITION BY experiment, run_name, metric ORDER BY started_at, run_id)
"""
