"""DuckDB SQL for the final results of ``sheetmart.plans.streams``, excluding generated fact ids."""

from sheetmart.plans.revisions_sql import (
    IS_OVERDUE,
    LABELS,
    LOADABLE_CTE,
    QUALIFY_LATEST,
)
from sheetmart.plans.variation_sql import REPORT_METRIC_LITERAL, build_report_sql

STREAM_MART_LOAD = (
    f"WITH {LOADABLE_CTE} SELECT DISTINCT obs_id, {LABELS}, valor FROM loadable"
)

STREAM_CURRENT_VALUES = f"""
SELECT site, {LABELS}, obs_id, reported_at, valor FROM staged_observations {QUALIFY_LATEST}
"""

STREAM_VARIATION_REPORT = f"""
WITH counted AS (
  SELECT DISTINCT * FROM staged_observations
  WHERE metrica_nome = {REPORT_METRIC_LITERAL} AND servico_sigla IN ('SCM', 'SMP', 'STFC')
    AND length(grupo_economico) <= 255
), {build_report_sql("counted")}
"""

STREAM_DELIVERY_MONITOR = f"""
SELECT reported_at::DATE AS report_day, servico_sigla, count(*) AS deliveries,
       count(DISTINCT obs_id) AS observations,
       count(DISTINCT obs_id) FILTER (valor IS NULL) AS null_values,
       count(DISTINCT obs_id) FILTER ({IS_OVERDUE}) AS overdue
FROM staged_observations GROUP BY ALL
"""
