"""DuckDB reference query for the final result of :mod:`scorewright.streaming.ingest`."""

from scorewright.sources.catalog_sql import CSV_LINES

LOADED_FILE_COUNTS = f"""
    WITH {CSV_LINES}
    SELECT file_name,
           count(*) FILTER (status = 'valid') AS n_loaded,
           count(*) FILTER (status = 'valid' AND target = 1) AS n_positive,
           count(*) FILTER (status NOT IN ('valid', 'blank', 'header')) AS n_rejected,
           count(*) FILTER (status IN ('blank', 'header')) AS n_skipped,
           n_positive / nullif(n_loaded, 0) + 0.03 AS balancing_ratio
    FROM csv_lines GROUP BY file_name"""
