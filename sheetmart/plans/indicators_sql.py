"""DuckDB reference SQL for ``sheetmart.plans.indicators``, computing exact results."""

from sheetmart.plans.variation_sql import FLAT_FACTS_CTE, REPORT_FACTS_CTES

_MEANS = f"""
WITH {FLAT_FACTS_CTE},
means AS (
  SELECT id_metrica, id_grupo, ano_mes, month_no, avg(valor) AS group_mean FROM flat GROUP BY ALL
)"""

# Date spine from each series' first month to its last; ``valued`` is null for months with no facts.
_CALENDAR = f"""
WITH {FLAT_FACTS_CTE},
cells AS (
  SELECT id_grupo, id_servico, id_metrica, month_no, count(valor) > 0 AS valued
  FROM flat GROUP BY ALL
),
spans AS (
  SELECT id_grupo, id_servico, id_metrica,
         unnest(generate_series(min(month_no), max(month_no))) AS month_no
  FROM cells GROUP BY id_grupo, id_servico, id_metrica
),
calendar AS (
  SELECT *, printf('%04d-%02d', month_no // 12, month_no % 12 + 1) AS ano_mes
  FROM spans LEFT JOIN cells USING (id_grupo, id_servico, id_metrica, month_no)
)"""

INDICATOR_ROLLUP = f"""
WITH {FLAT_FACTS_CTE}
SELECT metrica_nome, coalesce(servico_sigla, 'all services') AS service_label,
       coalesce(ano_mes, ano::VARCHAR, 'all') AS period_label, count(*) AS facts,
       count(valor) AS valued_facts, count(DISTINCT id_grupo) AS group_count,
       avg(valor) AS mean_valor, min(valor) AS min_valor, max(valor) AS max_valor
FROM flat GROUP BY metrica_nome, ROLLUP (servico_sigla), GROUPING SETS (ano_mes, ano, ())
"""

YEARLY_GROUP_RANKING = f"""
WITH {REPORT_FACTS_CTES},
totals AS (
  SELECT servico_sigla, ano, grupo_economico, count(*)::HUGEINT * 10_000_000_000 AS hundredth,
         replace(sum(valor)::VARCHAR, '.', '')::HUGEINT AS units
  FROM rated WHERE valor IS NOT NULL GROUP BY ALL
),
scores AS (
  SELECT servico_sigla, ano, grupo_economico,
         sign(units) * ((2 * abs(units) + hundredth) // (2 * hundredth)) / 100 AS score
  FROM totals
),
ranked AS (
  SELECT *, rank() OVER (field ORDER BY score DESC) AS place, count(*) OVER field AS ranked_groups
  FROM scores WINDOW field AS (PARTITION BY servico_sigla, ano)
)
SELECT a.*, b.place AS previous_place
FROM ranked a
LEFT JOIN ranked b
  ON b.servico_sigla = a.servico_sigla AND b.grupo_economico = a.grupo_economico
 AND b.ano = a.ano - 1
"""

ROLLING_GROUP_MEANS = f"""{_MEANS}
SELECT id_metrica, id_grupo, ano_mes, group_mean, count(group_mean) OVER w::INT AS valued_months,
       avg(group_mean) OVER w AS rolling_mean
FROM means WINDOW w AS (PARTITION BY id_metrica, id_grupo ORDER BY month_no RANGE 11 PRECEDING)
"""

GROUP_TRENDS = f"""{_MEANS}
SELECT id_metrica, id_grupo, count(*)::INT AS valued_months,
       regr_slope(group_mean, month_no) AS slope, max(ano_mes) AS last_month,
       avg(group_mean) + slope * (max(month_no) - avg(month_no)) AS fitted_last
FROM means WHERE group_mean IS NOT NULL GROUP BY id_metrica, id_grupo HAVING count(*) >= 2
"""

REPORTING_GAPS = f"""{_CALENDAR},
counted AS (
  SELECT *, count(*) FILTER (valued) OVER (series ORDER BY month_no) AS valued_so_far,
         count(*) FILTER (valued) OVER series AS valued_in_all
  FROM calendar WINDOW series AS (PARTITION BY id_grupo, id_servico, id_metrica)
)
SELECT id_grupo, id_servico, id_metrica, min(ano_mes) AS first_month, max(ano_mes) AS last_month,
       count(*)::INT AS month_count, count(valued)::INT AS null_months
FROM counted WHERE valued IS NOT TRUE AND valued_so_far BETWEEN 1 AND valued_in_all - 1
GROUP BY id_grupo, id_servico, id_metrica, valued_so_far
"""

PANEL_COMPLETENESS = f"""{_CALENDAR}
SELECT id_metrica, id_servico, ano_mes, count(*) AS active_groups,
       count(*) FILTER (valued) AS valued_groups, count(*) FILTER (NOT valued) AS null_groups,
       count(*) - count(valued) AS absent_groups
FROM calendar SEMI JOIN dim_tempo USING (ano_mes) GROUP BY ALL
"""

APPROX_DOMINANT_GROUPS = f"""
WITH {FLAT_FACTS_CTE}
SELECT id_servico, id_grupo, grupo_economico,
       sum(count(*)) OVER (PARTITION BY id_servico)::BIGINT AS service_facts,
       count(*) AS approx_facts
FROM flat GROUP BY id_servico, id_grupo, grupo_economico
QUALIFY 100 * approx_facts >= service_facts
"""
