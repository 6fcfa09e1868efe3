"""DuckDB SQL equivalents of ``sheetmart.llm.queries``, for the results expressible in SQL."""

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
         ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
located AS (
  SELECT page_id, translate(regexp_extract(address, '://([^/?#]*)', 1), {_UPPER}, {_LOWER}) AS host,
         regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path
  FROM (SELECT page_id, coalesce(url, '') AS address FROM pages)
)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located l
LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BASE_QUALITY_MEASUREMENTS_SQL = f"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words
  FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
  FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
  SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) FROM repeated),
measured AS (
  SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
  FROM split
)
SELECT doc_id, len(words) AS n_words,
       length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(*) FROM covered c WHERE c.doc_id = m.doc_id) AS n_repeat_words
FROM measured m
"""
