"""I/O for folders, workbooks, portal pages, Parquet tables and databases."""
