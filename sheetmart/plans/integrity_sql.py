"""DuckDB reference SQL for ``sheetmart.plans.integrity``."""

from sheetmart.plans.variation_sql import REPORT_FACTS_CTES
from sheetmart.schema import DIMENSIONS, FACTS, TABLES

_PENDING_SOURCES = {
    FACTS: "pending_facts",
    **{
        dim: f"(FROM pending_members WHERE dim_name = '{dim.name}')"
        for dim in DIMENSIONS
    },
}
_UNIQUE_COLUMNS = [(table, table.id) for table in TABLES] + [
    (dim, dim.key) for dim in DIMENSIONS
]

CHECK_UNIQUE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value,
           count(*) FILTER (is_stored) AS stored_rows,
           count(*) FILTER (NOT is_stored) AS pending_rows
    FROM (SELECT {column}, true AS is_stored FROM {table.name}
          UNION ALL SELECT {column}, false FROM {_PENDING_SOURCES[table]})
    GROUP BY {column} HAVING count({column}) > 1
    """ for table, column in _UNIQUE_COLUMNS)

CHECK_COLUMN_RULES = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, row_id, '{field.name}' AS column_name,
           if({field.name} IS NULL, 'missing', 'too_long') AS violation,
           length({field.name}::VARCHAR)::INT AS text_length
    FROM {_PENDING_SOURCES[table]} WHERE {field.name} IS NULL OR text_length > {field.max_length or "NULL"}
    """ for table in TABLES for field in table.fields if field.required)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT row_id, '{dim.id}' AS column_name, batch_id, {dim.id} AS missing_id
    FROM pending_facts ANTI JOIN {dim.name} USING ({dim.id}) WHERE {dim.id} IS NOT NULL
    """ for dim in DIMENSIONS)

_CONSTRAINTS = [
    *(
        (table, field.name, "missing", f"count(*) - count({field.name})")
        for table in TABLES
        for field in table.fields
        if field.required
    ),
    *(
        (
            dim,
            field.name,
            "too_long",
            f"count_if(length({field.name}) > {field.max_length})",
        )
        for dim in DIMENSIONS
        for field in dim.fields
        if field.max_length
    ),
    *(
        (t, c, "duplicate", f"count({c}) - count(DISTINCT {c})")
        for t, c in _UNIQUE_COLUMNS
    ),
    *(
        (
            FACTS,
            dim.id,
            "unknown",
            f"count_if({dim.id} NOT IN (SELECT {dim.id} FROM {dim.name}))",
        )
        for dim in DIMENSIONS
    ),
]

CHECK_STORED_MART = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{violation}' AS violation,
           coalesce({count_expr}, 0)::BIGINT AS violations
    FROM {table.name}
    """ for table, column, violation, count_expr in _CONSTRAINTS)

CHECK_FACT_GRAIN = """
SELECT id_tempo, id_grupo, id_servico, id_metrica, count(*) AS facts,
       count(*) - count(valor) AS null_facts, count(DISTINCT valor) AS distinct_values,
       min(valor) AS min_valor, max(valor) AS max_valor
FROM fato_indicador GROUP BY ALL HAVING count(*) > 1
"""

UNUSED_DIMENSION_MEMBERS = " UNION ALL ".join(f"""
    SELECT '{dim.name}' AS dim_name, {dim.id} AS member_id, {dim.key} AS natural_key
    FROM {dim.name} ANTI JOIN fato_indicador USING ({dim.id})
    """ for dim in DIMENSIONS)

VALUE_OUTLIERS = """
WITH peers AS (
  SELECT id_metrica, id_servico, id_tempo, list(valor ORDER BY valor) AS sorted
  FROM fato_indicador WHERE valor IS NOT NULL GROUP BY ALL
),
quartiles AS (
  SELECT * EXCLUDE sorted, sorted[ceil(len(sorted) / 4)::BIGINT] AS q1,
         sorted[ceil(3 * len(sorted) / 4)::BIGINT] AS q3
  FROM peers
)
SELECT id_fato, id_grupo, valor, q1, q3, if(valor < q1, 'low', 'high') AS side
FROM fato_indicador JOIN quartiles USING (id_metrica, id_servico, id_tempo)
WHERE valor NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

FRACTION_PERCENT_MIXUPS = f"""
WITH {REPORT_FACTS_CTES}
SELECT grupo_economico, servico_sigla, ano,
       count(*) FILTER (valor > 0 AND valor <= 1) AS fraction_facts,
       count(*) FILTER (valor > 1) AS percent_facts, avg(valor) AS mean_as_stored,
       avg(valor * if(valor > 0 AND valor <= 1, 100, 1)) AS mean_rescaled
FROM rated WHERE id_grupo IN (SELECT id_grupo FROM rated WHERE valor > 1)
GROUP BY ALL HAVING fraction_facts > 0
"""
