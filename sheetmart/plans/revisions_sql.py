"""DuckDB reference SQL for ``sheetmart.plans.revisions``."""

from sheetmart.plans.variation_sql import FLAT_FACTS_CTE, REPORT_METRIC_LITERAL

LABELS = "ano_mes, grupo_economico, servico_sigla, metrica_nome"

# Common table expression: the staged observations that are valid for loading.
LOADABLE_CTE = """
loadable AS (
  SELECT * FROM staged_observations
  WHERE length(grupo_economico) <= 255 AND length(metrica_nome) <= 500
    AND (servico_sigla IN ('SCM', 'SMP', 'STFC')
         OR servico_sigla IN (SELECT sigla FROM dim_servico))
)"""

# Deduplication clause: keep the latest observation per site and natural key.
QUALIFY_LATEST = f"""
QUALIFY row_number() OVER (PARTITION BY site, {LABELS} ORDER BY reported_at DESC, obs_id DESC) = 1
"""

IS_OVERDUE = "reported_at >= (ano_mes || '-01')::DATE + INTERVAL 2 MONTH"

REFRESH_DIFF = f"""
WITH {FLAT_FACTS_CTE}, {LOADABLE_CTE},
old AS (
  SELECT {LABELS}, list(valor ORDER BY valor) AS bag, count(*) AS n, sum(valor) AS total
  FROM flat GROUP BY ALL
),
new AS (
  SELECT {LABELS}, list(valor ORDER BY valor) AS bag, count(*) AS n, sum(valor) AS total
  FROM loadable GROUP BY ALL
)
SELECT {LABELS},
       CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       coalesce(old.n, 0) AS stored_rows, coalesce(new.n, 0) AS staged_rows,
       old.total AS stored_sum, new.total AS staged_sum
FROM old FULL JOIN new USING ({LABELS}) WHERE old.bag IS DISTINCT FROM new.bag
"""

RESTATEMENT_HISTORY = f"""
WITH reports AS (
  SELECT * FROM staged_observations
  QUALIFY row_number() OVER (PARTITION BY site, {LABELS}, reported_at ORDER BY obs_id DESC) = 1
),
openings AS (
  SELECT * FROM reports WINDOW w AS (PARTITION BY site, {LABELS} ORDER BY reported_at)
  QUALIFY row_number() OVER w = 1 OR valor IS DISTINCT FROM lag(valor) OVER w
)
SELECT site, {LABELS}, row_number() OVER w::INT AS version_no, valor, reported_at AS valid_from,
       lead(reported_at) OVER w AS valid_to
FROM openings WINDOW w AS (PARTITION BY site, {LABELS} ORDER BY reported_at)
"""

REPORT_REVISIONS = f"""
WITH rated AS (SELECT * FROM staged_observations WHERE metrica_nome = {REPORT_METRIC_LITERAL}),
prints AS (
  (SELECT true AS is_first, * FROM rated WHERE NOT {IS_OVERDUE} {QUALIFY_LATEST})
  UNION ALL
  (SELECT false, * FROM rated {QUALIFY_LATEST})
),
means AS (SELECT is_first, ano_mes, grupo_economico, avg(valor) AS mean FROM prints GROUP BY ALL)
SELECT ano_mes, count(mean) FILTER (is_first) AS groups_first,
       count(mean) FILTER (NOT is_first) AS groups_final,
       avg(mean) FILTER (is_first) AS baseline_first,
       avg(mean) FILTER (NOT is_first) AS baseline_final
FROM means GROUP BY ano_mes
"""

SITE_SCORECARD = f"""
WITH ordered AS (
  SELECT *, row_number() OVER w = 1 AS is_first, lead(obs_id) OVER w IS NULL AS is_last
  FROM staged_observations WINDOW w AS (PARTITION BY site, {LABELS} ORDER BY reported_at, obs_id)
),
second_versions AS (SELECT site FROM ({RESTATEMENT_HISTORY}) WHERE version_no = 2)
SELECT site, count(*) AS deliveries, count(*) FILTER (is_first) AS figures,
       count(*) FILTER (is_first AND {IS_OVERDUE}) AS overdue_figures,
       (SELECT count(*) FROM second_versions v WHERE v.site = o.site) AS restated_figures,
       count(*) FILTER (is_last AND valor IS NULL) AS null_figures, max(ano_mes) AS latest_month
FROM ordered o GROUP BY site
"""
