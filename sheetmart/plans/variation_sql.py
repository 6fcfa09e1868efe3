"""DuckDB SQL equivalents of the queries in ``sheetmart.plans.variation``."""

from sheetmart.settings import DEFAULTS

REPORT_METRIC_LITERAL = f"'{DEFAULTS.report_metric}'"

# CTE ``flat``: the facts joined to all four dimensions.
FLAT_FACTS_CTE = """
flat AS (
  SELECT f.*, t.ano, t.mes, t.ano_mes, t.ano * 12 + t.mes - 1 AS month_no,
         g.nome AS grupo_economico, s.sigla AS servico_sigla, s.nome AS servico_nome,
         m.nome AS metrica_nome
  FROM fato_indicador f
  JOIN dim_tempo t USING (id_tempo)
  JOIN dim_grupo_economico g USING (id_grupo)
  JOIN dim_servico s USING (id_servico)
  JOIN dim_metrica m USING (id_metrica)
)"""

# CTEs ``flat`` and ``rated``, which filters ``flat`` to the report metric.
REPORT_FACTS_CTES = f"{FLAT_FACTS_CTE}, rated AS (SELECT * FROM flat WHERE metrica_nome = {REPORT_METRIC_LITERAL})"

# Recursive CTEs ending in ``clusters``, which maps each group to its ``cluster_id``.
CLUSTER_CTES = """
folded AS (
  SELECT id_grupo, regexp_replace(upper(strip_accents(nome)), '[^A-Z0-9]', '', 'g') AS name
  FROM dim_grupo_economico
),
variants AS (
  SELECT *, unnest([name[:n] || name[n + 2:] FOR n IN range(length(name) + 1)]) AS variant
  FROM folded WHERE name <> ''
),
links AS (
  SELECT DISTINCT a.id_grupo AS source, b.id_grupo AS target
  FROM variants a JOIN variants b USING (variant)
  WHERE levenshtein(a.name, b.name) <= if(least(length(a.name), length(b.name)) >= 8, 1, 0)
),
reached AS (
  SELECT id_grupo, id_grupo AS other FROM folded
  UNION
  SELECT id_grupo, target FROM reached JOIN links ON source = other
),
clusters AS (SELECT id_grupo, min(other) AS cluster_id FROM reached GROUP BY id_grupo)"""


def build_gap_ctes(
    source: str, scope: str = "0", group: str = "grupo_economico"
) -> str:
    """Build the ``means``, ``levels``, ``market`` and ``gaps`` CTEs over ``source``."""
    return f"""
    means AS (
      SELECT scope, ano_mes, {group}, count(*) AS facts, count(valor) AS valued_facts,
             sum(valor)::DOUBLE / nullif(count(valor), 0) AS group_mean
      FROM (SELECT *, {scope} AS scope FROM {source}) GROUP BY ALL
    ),
    levels AS (
      SELECT scope, ano_mes, count(group_mean) AS valued_groups,
             if(abs(sum(group_mean)) < 1e-14 * max(abs(group_mean)), 0, avg(group_mean)) AS baseline
      FROM means GROUP BY ALL
    ),
    market AS (
      SELECT *, lag(baseline) OVER (PARTITION BY scope ORDER BY ano_mes) AS previous_baseline,
             coalesce(100 * (baseline / nullif(previous_baseline, 0) - 1), 0) AS baseline_change
      FROM levels
    ),
    gaps AS (
      SELECT *, lag(group_mean) OVER (PARTITION BY scope, {group} ORDER BY ano_mes) AS previous,
             coalesce(100 * (group_mean / nullif(previous, 0) - 1), 0) AS group_change,
             group_change - baseline_change AS gap
      FROM means JOIN market USING (scope, ano_mes)
    )"""


def round_for_report(expr: str) -> str:
    """Return SQL that rounds ``expr`` to the report's two decimal places."""
    return f"round(({expr})::DECIMAL(38, 12), 2)::DOUBLE"


def build_report_sql(source: str) -> str:
    """Build the trailing CTEs and final ``SELECT`` of the wide report query over ``source``."""
    columns = ", ".join(
        round_for_report(f"max(gap) FILTER (grupo_economico = '{group}')")
        + f" AS {group.lower()}"
        for group in DEFAULTS.report_groups
    )
    return f"""{build_gap_ctes(source)}
    SELECT ano_mes AS mes, {round_for_report("max(baseline_change)")} AS taxa_variacao_media, {columns}
    FROM gaps GROUP BY ano_mes ORDER BY ano_mes"""


_GAPS = f"WITH {REPORT_FACTS_CTES}, {build_gap_ctes('rated')}"

VARIATION_REPORT = f"WITH {REPORT_FACTS_CTES}, {build_report_sql('rated')}"

VARIATION_REPORT_DYNAMIC = f"""{_GAPS},
chosen AS (
  SELECT grupo_economico,
         row_number() OVER (ORDER BY count(*) DESC, grupo_economico)::INT AS column_no
  FROM rated GROUP BY grupo_economico QUALIFY column_no <= 20
),
cells AS (
  SELECT ano_mes, baseline_change, unnest((SELECT list(chosen) FROM chosen), recursive := true)
  FROM market
)
SELECT ano_mes AS mes, column_no, grupo_economico,
       {round_for_report("cells.baseline_change")} AS taxa_variacao_media, {round_for_report("gap")} AS gap
FROM cells LEFT JOIN gaps USING (ano_mes, grupo_economico)
"""

VARIATION_REPORT_REPAIRED = f"""
WITH {REPORT_FACTS_CTES},
scaled AS (SELECT * REPLACE (valor * if(valor > 0 AND valor <= 1, 100, 1) AS valor) FROM rated),
repaired AS (
  SELECT *, quantile_disc(valor, 0.25) OVER peers AS q1, quantile_disc(valor, 0.75) OVER peers AS q3
  FROM scaled WINDOW peers AS (PARTITION BY id_servico, id_tempo)
  QUALIFY valor IS NULL OR valor BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
), {build_report_sql("repaired")}
"""

GROUP_MONTHLY_MEANS = f"""{_GAPS}
SELECT ano_mes, grupo_economico, facts, valued_facts, group_mean FROM means
"""

BASELINE_CHANGES = f"""{_GAPS}
SELECT ano_mes, valued_groups, baseline, previous_baseline, baseline_change FROM market
"""

GROUP_CHANGE_GAPS = f"""{_GAPS}
SELECT ano_mes, grupo_economico, group_change, baseline_change, gap FROM gaps
"""

COMPANY_CHANGE_GAPS = f"""
WITH RECURSIVE {REPORT_FACTS_CTES}, {CLUSTER_CTES},
merged AS (
  SELECT ano_mes, g.nome AS grupo_economico, valor
  FROM rated JOIN clusters USING (id_grupo) JOIN dim_grupo_economico g ON g.id_grupo = cluster_id
), {build_gap_ctes("merged")}
SELECT ano_mes, grupo_economico, group_change, baseline_change, gap FROM gaps
"""

VARIATION_YEAR_OVER_YEAR = f"""{_GAPS},
paired AS (SELECT *, printf('%04d%s', ano_mes[1:4]::INT - 1, ano_mes[5:7]) AS year_ago FROM gaps)
SELECT *, group_change - baseline_change AS gap FROM (
  SELECT p.ano_mes, p.grupo_economico,
         coalesce(100 * (p.group_mean / nullif(m.group_mean, 0) - 1), 0) AS group_change,
         coalesce(100 * (p.baseline / nullif(l.baseline, 0) - 1), 0) AS baseline_change
  FROM paired p
  LEFT JOIN means m ON m.ano_mes = p.year_ago AND m.grupo_economico = p.grupo_economico
  LEFT JOIN levels l ON l.ano_mes = p.year_ago
)
"""

VARIATION_BY_SERVICE = f"""
WITH {REPORT_FACTS_CTES}, {build_gap_ctes("rated", scope="servico_sigla")}
SELECT scope AS servico_sigla, ano_mes, grupo_economico, group_change, baseline_change, gap
FROM gaps
"""

VARIATION_ALL_METRICS = f"""
WITH {FLAT_FACTS_CTE}, {build_gap_ctes("flat", scope="id_metrica", group="id_grupo")}
SELECT scope AS id_metrica, ano_mes, id_grupo, group_change, baseline_change, gap FROM gaps
"""

BASELINE_CHANGE_BREAKDOWN = f"""{_GAPS},
steps AS (
  SELECT ano_mes, valued_groups, lag(ano_mes) OVER w AS earlier,
         lag(valued_groups) OVER w AS earlier_groups, baseline - lag(baseline) OVER w AS total_move
  FROM levels WHERE valued_groups > 0 WINDOW w AS (ORDER BY ano_mes)
),
stayers AS (
  SELECT steps.*, count(a.group_mean - b.group_mean) AS staying,
         avg(a.group_mean - b.group_mean) AS staying_move
  FROM steps
  JOIN means a ON a.ano_mes = steps.ano_mes
  LEFT JOIN means b ON b.ano_mes = steps.earlier AND b.grupo_economico = a.grupo_economico
  GROUP BY ALL
)
SELECT ano_mes, staying, valued_groups - staying AS entering, earlier_groups - staying AS leaving,
       total_move, staying_move, total_move - staying_move AS mix_move
FROM stayers WHERE earlier IS NOT NULL
"""

_ROUNDED_GAPS = f"{_GAPS}, rounded AS (SELECT * REPLACE ({round_for_report('gap')} AS gap) FROM gaps)"

TOP_MOVERS = f"""{_ROUNDED_GAPS}
SELECT ano_mes, if(gap > 0, 'up', 'down') AS direction,
       row_number() OVER (
         PARTITION BY ano_mes, gap > 0 ORDER BY abs(gap) DESC, grupo_economico
       )::INT AS place,
       grupo_economico, gap
FROM rounded WHERE gap <> 0 QUALIFY place <= 10
"""

LAGGING_STREAKS = f"""{_ROUNDED_GAPS},
behind AS (SELECT *, (ano_mes || '-01')::DATE AS day FROM rounded WHERE gap < 0),
marked AS (
  SELECT *, date_diff('month', lag(day) OVER (PARTITION BY grupo_economico ORDER BY day), day)
            IS DISTINCT FROM 1 AS opens
  FROM behind
),
numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY grupo_economico ORDER BY day) AS streak FROM marked
)
SELECT grupo_economico, min(ano_mes) AS first_month, max(ano_mes) AS last_month,
       count(*)::INT AS month_count, min(gap) AS worst_gap
FROM numbered GROUP BY grupo_economico, streak HAVING count(*) >= 3
"""
