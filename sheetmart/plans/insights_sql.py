"""DuckDB reference SQL for ``sheetmart.plans.insights``, excluding trained model outputs."""

from sheetmart.plans.variation_sql import CLUSTER_CTES, REPORT_FACTS_CTES

_MEANS = f"""
WITH {REPORT_FACTS_CTES},
means AS (
  SELECT id_grupo, ano_mes, month_no, avg(valor) AS mean
  FROM rated WHERE valor IS NOT NULL GROUP BY ALL
)"""

GROUP_ALIAS_CLUSTERS = f"""
WITH RECURSIVE {CLUSTER_CTES}
SELECT id_grupo, nome, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM dim_grupo_economico JOIN clusters USING (id_grupo)
"""

METRIC_CORRELATIONS = """
WITH means AS (
  SELECT id_servico, id_grupo, id_tempo, id_metrica, avg(valor) AS mean
  FROM fato_indicador WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT id_servico, a.id_metrica AS id_metrica_a, b.id_metrica AS id_metrica_b, count(*) AS pairs,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean)
            THEN corr(a.mean, b.mean) END AS correlation
FROM means a JOIN means b USING (id_servico, id_grupo, id_tempo)
WHERE a.id_metrica < b.id_metrica GROUP BY ALL
"""

COMPOSITION_ADJUSTED_BASELINE = f"""{_MEANS}
SELECT ano_mes, count(*) AS valued_groups, avg(mean) AS baseline FROM means GROUP BY ano_mes
"""

FORECAST_GROUP_RATES = f"""{_MEANS}
SELECT id_grupo, ano_mes, mean AS actual,
       lag(mean) OVER (PARTITION BY id_grupo ORDER BY ano_mes) AS naive
FROM means QUALIFY naive IS NOT NULL AND dense_rank() OVER (ORDER BY ano_mes DESC) <= 6
"""

IMPUTE_MISSING_VALUES = f"WITH {REPORT_FACTS_CTES} SELECT id_fato, valor FROM rated"

CLUSTER_GROUP_PROFILES = f"""{_MEANS}
SELECT id_grupo, avg(mean) AS mean_level, stddev_pop(mean) AS volatility,
       regr_slope(mean, month_no) AS slope
FROM means GROUP BY id_grupo HAVING count(*) >= 12
"""
