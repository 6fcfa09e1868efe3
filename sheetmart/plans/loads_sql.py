"""DuckDB reference SQL for ``sheetmart.plans.loads``.

New surrogate keys are omitted because their assignment depends on the load implementation.
"""

from sheetmart.plans.revisions_sql import LABELS, LOADABLE_CTE, QUALIFY_LATEST
from sheetmart.plans.sheets_sql import SERVICE_VALUES
from sheetmart.plans.variation_sql import FLAT_FACTS_CTE

# Common table expression: the stored members of all dimensions.
MEMBERS_CTE = """
members AS (
  SELECT 'dim_tempo' AS dim_name, ano_mes AS natural_key, id_tempo AS member_id, ano, mes,
         NULL::VARCHAR AS service_name
  FROM dim_tempo
  UNION ALL SELECT 'dim_grupo_economico', nome, id_grupo, NULL, NULL, NULL FROM dim_grupo_economico
  UNION ALL SELECT 'dim_servico', sigla, id_servico, NULL, NULL, nome FROM dim_servico
  UNION ALL SELECT 'dim_metrica', nome, id_metrica, NULL, NULL, NULL FROM dim_metrica
)"""

LOAD_MART = f"""
WITH {FLAT_FACTS_CTE}, {LOADABLE_CTE}
SELECT {LABELS}, valor FROM loadable
UNION ALL
SELECT {LABELS}, valor FROM flat WHERE NOT EXISTS (FROM loadable)
"""

UPSERT_DIMENSIONS = f"""
WITH {MEMBERS_CTE},
incoming AS (
  SELECT 'dim_tempo' AS dim_name, ano_mes AS natural_key, ano_mes[1:4]::INT AS ano,
         ano_mes[6:7]::INT AS mes, NULL::VARCHAR AS service_name
  FROM staged_observations
  UNION
  SELECT 'dim_grupo_economico', grupo_economico, NULL, NULL, NULL
  FROM staged_observations WHERE length(grupo_economico) <= 255
  UNION
  SELECT 'dim_metrica', metrica_nome, NULL, NULL, NULL
  FROM staged_observations WHERE length(metrica_nome) <= 500
  UNION
  SELECT 'dim_servico', code, NULL, NULL, name FROM (VALUES {SERVICE_VALUES}) services(code, name)
)
SELECT dim_name, natural_key, member_id AS stored_id, ano, mes, service_name FROM members
UNION ALL BY NAME
SELECT * FROM incoming ANTI JOIN members USING (dim_name, natural_key)
"""

RESOLVE_FACT_KEYS = """
SELECT obs_id, id_tempo, id_grupo, id_servico, id_metrica, valor,
       list_count([id_tempo, id_grupo, id_servico, id_metrica]) < 4 AS is_orphan
FROM staged_observations
LEFT JOIN dim_tempo USING (ano_mes)
LEFT JOIN dim_grupo_economico g ON g.nome = grupo_economico
LEFT JOIN dim_servico s ON s.sigla = servico_sigla
LEFT JOIN dim_metrica m ON m.nome = metrica_nome
"""

RELOAD_MART_WITH_RESTART = f"""
WITH {FLAT_FACTS_CTE}, {LOADABLE_CTE},
arrivals AS (
  SELECT nome, id_grupo AS stored_id, 0 AS load FROM dim_grupo_economico
  UNION ALL
  SELECT grupo_economico, NULL, if(reported_at < '2020-04-01', 1, 2)
  FROM staged_observations WHERE length(grupo_economico) <= 255
),
names AS (SELECT nome, max(stored_id) AS stored_id, min(load) AS added_by FROM arrivals GROUP BY 1),
facts AS (
  SELECT grupo_economico AS nome, 0 AS load FROM flat
  UNION ALL
  SELECT grupo_economico, if(reported_at < '2020-04-01', 1, 2) FROM loadable
),
visible AS (
  SELECT nome, load = (SELECT max(load) FROM facts WHERE load < 2) AS after_first,
         load = (SELECT max(load) FROM facts) AS at_end
  FROM facts
)
SELECT nome, stored_id, added_by, count(*) FILTER (after_first) AS facts_first,
       count(*) FILTER (after_first) AS facts_stopped, count(*) FILTER (at_end) AS facts_final
FROM names LEFT JOIN visible USING (nome) GROUP BY ALL
"""

APPEND_VALID_BATCHES = """
WITH judged AS (
  SELECT batch_id,
         count(id_fato) OVER (PARTITION BY id_fato) = 1
         AND id_fato NOT IN (SELECT id_fato FROM fato_indicador)
         AND id_tempo IN (SELECT id_tempo FROM dim_tempo)
         AND id_grupo IN (SELECT id_grupo FROM dim_grupo_economico)
         AND id_servico IN (SELECT id_servico FROM dim_servico)
         AND id_metrica IN (SELECT id_metrica FROM dim_metrica) AS is_good
  FROM pending_facts
)
SELECT batch_id, count(*) AS offered_rows, count(*) FILTER (is_good IS NOT TRUE) AS bad_rows,
       bad_rows = 0 AS accepted, if(accepted, offered_rows, 0) AS loaded_rows
FROM judged GROUP BY batch_id
"""

REPLACE_MONTH_SLICES = f"""
WITH {FLAT_FACTS_CTE}, {LOADABLE_CTE},
old AS (SELECT ano_mes, servico_sigla, count(*) AS n FROM flat GROUP BY ALL),
afterwards AS (
  SELECT ano_mes, servico_sigla, valor, true AS delivered FROM loadable
  UNION ALL
  SELECT ano_mes, servico_sigla, valor, false
  FROM flat ANTI JOIN loadable USING (ano_mes, servico_sigla)
)
SELECT ano_mes, servico_sigla,
       CASE WHEN NOT delivered THEN 'kept' WHEN n > 0 THEN 'replaced' ELSE 'added' END AS outcome,
       coalesce(n, 0) AS facts_before, count(*) AS facts, count(*) - count(valor) AS null_facts,
       sum(valor) AS valor_sum
FROM afterwards LEFT JOIN old USING (ano_mes, servico_sigla) GROUP BY ALL
"""

MERGE_RESTATED_FACTS = f"""
WITH {FLAT_FACTS_CTE}, {LOADABLE_CTE}, latest AS (SELECT * FROM loadable {QUALIFY_LATEST})
SELECT id_fato AS kept_id, {LABELS}, valor, 'kept' AS outcome
FROM flat ANTI JOIN latest USING ({LABELS})
UNION ALL
SELECT NULL, {LABELS}, valor, 'updated' FROM latest SEMI JOIN flat USING ({LABELS})
UNION ALL
SELECT NULL, {LABELS}, valor, 'inserted' FROM latest ANTI JOIN flat USING ({LABELS})
"""
