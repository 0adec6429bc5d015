"""DuckDB reference queries for the exact results of :mod:`scorewright.plans.training`."""

from scorewright.sources.catalog_sql import (
    CUSTOMERS,
    FEATURE_NAME,
    SPARSE_LINES,
    standardized_cells,
)

GAUSSIAN_BAYES_FIT = f"""
    WITH {CUSTOMERS},
    standardized AS {standardized_cells("customers")},
    overall AS (SELECT var_pop(z) AS variance FROM standardized GROUP BY feature_no)
    SELECT target AS label, {FEATURE_NAME} AS feature, count(*) AS n_rows,
           ln(count(*) / (SELECT count(*) FROM customers)) AS log_prior,
           avg(z) AS mean,
           var_pop(z) + 1e-9 * (SELECT max(variance) FROM overall) AS variance
    FROM standardized GROUP BY target, feature_no"""

MULTINOMIAL_BAYES_FIT = f"""
    WITH {SPARSE_LINES},
    classes AS (
        SELECT label, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
        FROM count_lines GROUP BY label),
    features AS (
        SELECT *, unnest(generate_series(1, (SELECT max(feature_index) FROM count_pairs)))
            AS feature_index
        FROM classes),
    totals AS (
        SELECT label, feature_index, log_prior, coalesce(sum(x), 0) AS total
        FROM features LEFT JOIN count_pairs USING (label, feature_index) GROUP BY ALL)
    SELECT label::INTEGER AS label, feature_index::INTEGER AS feature_index, total,
           ln((total + 1) / sum(total + 1) OVER (PARTITION BY label)) AS log_likelihood, log_prior
    FROM totals"""
