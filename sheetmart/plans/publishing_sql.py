"""DuckDB reference SQL for ``sheetmart.plans.publishing``."""

from sheetmart.plans.loads_sql import MEMBERS_CTE
from sheetmart.plans.variation_sql import (
    FLAT_FACTS_CTE,
    REPORT_FACTS_CTES,
    VARIATION_REPORT,
)
from sheetmart.schema import TABLES

DATABASE_REPORT_VIEW = VARIATION_REPORT

# The data dictionary, excluding descriptions because they are stored only in the catalog.
CREATE_MART = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, name AS column_name, cid + 1 AS ordinal,
           replace(replace(lower(type), 'integer', 'int'), 'varchar', 'string') AS data_type,
           (SELECT count(*) FROM {table.name}) AS row_count
    FROM pragma_table_info('{table.name}')
    """ for table in TABLES)

MART_OVERVIEW = f"""
WITH {MEMBERS_CTE}, {REPORT_FACTS_CTES}
(SELECT dim_name AS table_name, member_id, natural_key,
        count(*) OVER (PARTITION BY dim_name) AS row_count
 FROM members
 QUALIFY dim_name <> 'dim_tempo' OR rank() OVER (PARTITION BY dim_name ORDER BY natural_key) <= 10)
UNION ALL SELECT 'fato_indicador', NULL, '', count(*) FROM fato_indicador
UNION ALL SELECT 'variation_report', NULL, '', count(DISTINCT ano_mes) FROM rated
"""

MART_DATABASE_EXPORT = f"""
WITH {FLAT_FACTS_CTE}
SELECT ano_mes, servico_sigla, metrica_nome, count(*) AS facts,
       count(*) - count(valor) AS null_facts, count(DISTINCT grupo_economico) AS group_count,
       sum(valor) AS valor_sum
FROM flat GROUP BY ALL
"""

EXPORT_FLAT_FACTS = f"""
WITH {FLAT_FACTS_CTE}
SELECT id_fato, ano, mes, ano_mes, grupo_economico, servico_sigla, servico_nome, metrica_nome, valor
FROM flat
"""

EXPORT_WIDE_SHEETS = f"""
WITH {FLAT_FACTS_CTE}
SELECT servico_sigla, ano, grupo_economico, metrica_nome,
       {", ".join(f"avg(valor) FILTER (mes = {month}) AS m{month:02d}" for month in range(1, 13))}
FROM flat GROUP BY ALL
"""
