"""DuckDB reference SQL for the ``sheetmart.plans.intake`` queries that need no document parsing."""

SOURCE_FOLDER_CHOICE = """
SELECT site, count(*) FILTER (folder = 'download') AS download_entries,
       count(*) FILTER (folder = 'manual') AS manual_entries,
       coalesce(bool_or(fetch_ok) FILTER (folder = 'download'), false) AS any_fetch_ok,
       CASE WHEN any_fetch_ok THEN 'download'
            WHEN manual_entries > 0 THEN 'manual' END AS chosen_folder
FROM workbook_files GROUP BY site
"""

FILE_TRIAGE = """
WITH coded AS (
  SELECT *, [code FOR code IN ['SCM', 'SMP', 'STFC'] IF contains(upper(file_name), code)] AS codes
  FROM workbook_files
)
SELECT file_id, site, folder, file_name,
       CASE WHEN file_name LIKE '%/%' THEN 'nested'
            WHEN file_name NOT LIKE '%.ods' THEN 'not_ods'
            WHEN file_name LIKE '.~%' THEN 'temporary'
            WHEN len(codes) = 0 THEN 'no_service'
            ELSE 'read' END AS decision,
       if(decision = 'read', codes[1], NULL) AS service
FROM coded
"""

DUPLICATE_WORKBOOKS = """
SELECT file_id, site, folder, file_name,
       first_value(file_id) OVER (same ORDER BY modified_at, file_id) AS original_file_id,
       count(*) OVER same AS copies
FROM workbook_files WHERE file_name LIKE '%.ods' AND octet_length(content) > 0
WINDOW same AS (PARTITION BY site, folder, content)
QUALIFY file_id <> original_file_id
"""
