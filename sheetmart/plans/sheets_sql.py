"""DuckDB SQL equivalents of the queries in ``sheetmart.plans.sheets``."""

from sheetmart.plans.variation_sql import REPORT_METRIC_LITERAL, build_gap_ctes
from sheetmart.settings import DEFAULTS

# The configured services as the rows of a VALUES list.
SERVICE_VALUES = ", ".join(f"('{code}', '{name}')" for code, name in DEFAULTS.services)


def _strip_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x85\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def _parse_number_sql(expr: str) -> str:
    is_number = (
        rf"regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    )
    return f"if({is_number}, try_cast({expr} AS DECIMAL(28, 12)), NULL)"


_SHEETS = rf"""
WITH judged AS (
  SELECT *, cells[1] IS NOT NULL AND cells[2] IS NOT NULL AS labelled,
         labelled AND NOT contains(cells[1], '{DEFAULTS.header_marker}') AS is_kept
  FROM sheet_rows
),
kept AS (
  SELECT *, {_strip_sql("cells[1]")} AS grupo_economico, service AS servico_sigla,
         {_strip_sql("cells[2]")} AS metrica_nome
  FROM judged WHERE is_kept
),
files AS (
  SELECT file_name, service, header, header_is_date, count(*) AS rows_read,
         count(*) FILTER (labelled) AS rows_labelled, count(*) FILTER (is_kept) AS rows_kept
  FROM judged GROUP BY ALL
),
headers AS (
  SELECT file_name, service, unnest(range(len(header)))::INT AS col_index,
         unnest(header) AS header_text, unnest(header_is_date) AS is_date
  FROM files
),
roles AS (
  SELECT *,
         CASE WHEN col_index = 0 THEN 'group'
              WHEN col_index = 1 THEN 'metric'
              WHEN header_text IS NULL THEN 'other'
              WHEN NOT is_date AND NOT regexp_full_match(header_text, '\d{{4}}[-/]\d\d')
                THEN 'other'
              WHEN col_index > min(col_index) OVER (PARTITION BY file_name, header_text, is_date)
                THEN 'repeat'
              WHEN header_text[6:7] NOT BETWEEN '01' AND '12' THEN 'invalid_month'
              ELSE 'month' END AS column_role,
         if(column_role = 'month', replace(header_text[1:7], '/', '-'), NULL) AS ano_mes
  FROM headers
),
months AS (SELECT * FROM roles WHERE column_role = 'month'),
service_months AS (SELECT DISTINCT service, header_text, is_date, ano_mes FROM months),
unpadded AS (
  SELECT *, cells[col_index + 1] AS raw_value, {_parse_number_sql("raw_value")} AS valor
  FROM kept JOIN months USING (file_name, service)
),
padded AS (
  SELECT m.ano_mes[1:4]::INT AS ano, m.ano_mes[6:7]::INT AS mes, m.ano_mes,
         k.grupo_economico, k.servico_sigla, k.metrica_nome, u.valor
  FROM kept k
  JOIN service_months m USING (service)
  LEFT JOIN unpadded u USING (file_name, row_index, header_text, is_date)
)"""

TRANSFORM_SHEETS = f"{_SHEETS} SELECT * FROM padded"

STAR_DIMENSIONS = f"""{_SHEETS}
SELECT 'dim_tempo' AS dim_name, ano_mes AS natural_key, ano, mes, NULL::VARCHAR AS service_name,
       count(*) AS observations
FROM padded GROUP BY ano_mes, ano, mes
UNION ALL
SELECT 'dim_grupo_economico', grupo_economico, NULL, NULL, NULL, count(*) FROM padded GROUP BY 2
UNION ALL
SELECT 'dim_metrica', metrica_nome, NULL, NULL, NULL, count(*) FROM padded GROUP BY 2
UNION ALL
SELECT 'dim_servico', code, NULL, NULL, name, count(servico_sigla)
FROM (VALUES {SERVICE_VALUES}) services(code, name) LEFT JOIN padded ON servico_sigla = code
WHERE EXISTS (FROM padded) GROUP BY code, name
"""

UNPIVOT_WITH_LINEAGE = f"""{_SHEETS}
SELECT file_name, row_index, col_index, ano_mes, grupo_economico, servico_sigla, metrica_nome,
       raw_value, valor
FROM unpadded
"""

HEADER_AUDIT = f"""{_SHEETS}
SELECT file_name, col_index, header_text, column_role, ano_mes,
       count(cells[col_index + 1]) AS filled_cells
FROM roles JOIN sheet_rows USING (file_name) GROUP BY ALL
"""

REJECTED_SHEET_ROWS = f"""{_SHEETS}
SELECT file_name, row_index, service,
       CASE WHEN list_count(cells) = 0 THEN 'blank'
            WHEN cells[1] IS NULL THEN 'no_group'
            WHEN cells[2] IS NULL THEN 'no_metric'
            ELSE 'repeated_header' END AS reason,
       list_count(cells[3:])::INT AS lost_cells
FROM judged WHERE NOT is_kept
"""

UNUSABLE_SHEETS = f"""{_SHEETS}
SELECT * FROM (
  SELECT file_name, service,
         CASE WHEN len(header) < 2 THEN 'too_narrow'
              WHEN file_name NOT IN (SELECT file_name FROM months) THEN 'no_months'
              WHEN rows_kept = 0 THEN 'no_rows' END AS reason,
         rows_read, service NOT IN (SELECT servico_sigla FROM padded) AS service_skipped
  FROM files
) WHERE reason IS NOT NULL
"""

UNPARSED_VALUES = f"""{_SHEETS}
SELECT service, raw_value, count(*) AS cell_count, count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file
FROM unpadded WHERE raw_value IS NOT NULL AND valor IS NULL GROUP BY ALL
"""

RECOVERABLE_VALUES = rf"""{_SHEETS},
typed AS (
  SELECT *, regexp_replace(replace({_strip_sql("raw_value")}, chr(160), ' '), ' ?%$', '') AS bare,
         if(regexp_full_match(bare, '[+-]?\d\d?\d?(( \d\d\d)+(,\d+)?|(\.\d\d\d)+,\d+)')
            OR regexp_full_match(bare, '[+-]?\d\d?\d?\.\d\d\d(\.\d\d\d)+'),
            translate(bare, ',. ', '.'), replace(bare, ',', '.')) AS plain
  FROM unpadded WHERE valor IS NULL
)
SELECT * FROM (
  SELECT file_name, row_index, col_index, ano_mes, grupo_economico, servico_sigla, metrica_nome,
         raw_value, {_parse_number_sql("plain")} AS valor
  FROM typed
) WHERE valor IS NOT NULL
"""

LABEL_SPELLINGS = f"""{_SHEETS},
spellings AS (
  SELECT 'group' AS label_kind, cells[1] AS raw_label, grupo_economico AS clean_label FROM kept
  UNION ALL
  SELECT 'metric', cells[2], metrica_nome FROM kept
)
SELECT label_kind, raw_label, clean_label, count(*) AS raw_rows,
       sum(count(*)) OVER (PARTITION BY label_kind, clean_label)::BIGINT AS label_rows
FROM spellings GROUP BY label_kind, raw_label, clean_label QUALIFY raw_label <> clean_label
"""

CLEANING_FUNNEL = f"""{_SHEETS}
SELECT file_name, service, rows_read, rows_labelled, rows_kept,
       (SELECT count(*) FROM unpadded u WHERE u.file_name = f.file_name) AS month_cells,
       (SELECT count(valor) FROM unpadded u WHERE u.file_name = f.file_name) AS numeric_cells,
       rows_kept * (
         (SELECT count(*) FROM service_months s WHERE s.service = f.service)
         - (SELECT count(*) FROM months m WHERE m.file_name = f.file_name)
       ) AS padded_nulls
FROM files f
"""

PADDING_EFFECT_ON_GAPS = f"""{_SHEETS},
variants AS (
  SELECT true AS pads, ano_mes, grupo_economico, valor FROM padded WHERE metrica_nome = {REPORT_METRIC_LITERAL}
  UNION ALL
  SELECT false, ano_mes, grupo_economico, valor FROM unpadded WHERE metrica_nome = {REPORT_METRIC_LITERAL}
),
{build_gap_ctes("variants", scope="pads")}
SELECT ano_mes, grupo_economico, max(gap) FILTER (scope) AS gap_padded,
       max(gap) FILTER (NOT scope) AS gap_unpadded
FROM gaps GROUP BY ALL
"""
