"""DuckDB reference SQL for the exact final result of :mod:`scorewright.streaming.monitoring`."""

from scorewright.sources.catalog_sql import LABELLED_SCORES

DAILY_CONFUSION = f"""
    WITH {LABELLED_SCORES}
    SELECT run_id, scored_at::DATE AS score_date,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
    FROM rated WHERE scored_at IS NOT NULL GROUP BY run_id, score_date"""
