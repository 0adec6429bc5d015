"""DuckDB SQL reference implementation of :mod:`scorewright.jobs.naive_bayes`."""

from scorewright.sources.catalog_sql import CSV_LINES, areas, bucket, standardized_cells

HOLDOUT_BAYES_SCORES = f"""
    WITH {CSV_LINES},
    loaded AS (
        SELECT line_id, id, abs(target) AS label, features,
               {bucket("split", "id", 100)} < 60 AS trains
        FROM csv_lines WHERE status = 'valid'),
    standardized AS MATERIALIZED {standardized_cells("loaded")},
    varying AS (
        SELECT feature_no, var_pop(z) AS variance
        FROM standardized WHERE trains GROUP BY feature_no HAVING min(x) < max(x)),
    normals AS (
        SELECT feature_no, 2 * label - 1 AS side, avg(z) AS mean,
               var_pop(z) + 1e-9 * (SELECT max(variance) FROM varying) AS variance
        FROM standardized SEMI JOIN varying USING (feature_no)
        WHERE trains GROUP BY feature_no, label),
    scored AS (
        SELECT line_id, id, label, trains,
               (SELECT ln(sum(label) / sum(1 - label)) FROM loaded WHERE trains) - sum(
                   side * (ln(variance) + (z - mean) ** 2 / variance) / 2
                   ORDER BY feature_no, side) AS log_odds
        FROM standardized JOIN normals USING (feature_no)
        WHERE NOT trains GROUP BY line_id, id, label, trains)
    SELECT line_id, id, label, log_odds, (log_odds > 0)::DOUBLE AS prediction, auc
    FROM scored JOIN {areas("scored", "log_odds", "trains")} USING (trains)"""
