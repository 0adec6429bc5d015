"""DuckDB reference queries for the exact results of :mod:`scorewright.plans.diagnosis`."""

from scorewright.sources.catalog_sql import (
    FEATURE_LIST,
    FEATURE_NAME,
    LABELLED_SCORES,
    cells,
)

THRESHOLD_TUNING = f"""
    WITH {LABELLED_SCORES},
    ranked AS (
        SELECT *, sum(label) OVER descending::BIGINT AS tp,
               sum(1 - label) OVER descending::BIGINT AS fp,
               sum(label) OVER run::BIGINT - tp AS fn, sum(1 - label) OVER run::BIGINT - fp AS tn,
               2 * tp / (2 * tp + fp + fn) AS f1
        FROM rated
        WINDOW run AS (PARTITION BY run_id),
               descending AS (PARTITION BY run_id ORDER BY probability DESC)
        QUALIFY min(label) OVER run < max(label) OVER run)
    SELECT run_id, probability AS threshold, tn, fp, fn, tp, f1,
           2 * sum(label * prediction) OVER run / sum(label + prediction) OVER run AS default_f1,
           avg(tp / (tp + fp)) FILTER (label = 1) OVER run AS average_precision
    FROM ranked
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, probability DESC) = 1"""


def _placement_value(score_col: str) -> str:
    """Build the SQL expression for a row's DeLong placement value.

    The number of opposite-class rows with a lower score, counting ties as one half, equals the
    row's overall mid-rank minus its within-class mid-rank.
    """

    def mid_rank(partition_cols: str) -> str:
        n_ties = f"count(*) OVER (PARTITION BY {partition_cols}, {score_col})"
        return f"(rank() OVER (PARTITION BY {partition_cols} ORDER BY {score_col}) + {n_ties} / 2)"

    fraction_below = (
        f"({mid_rank('run_a, run_b')} - {mid_rank('run_a, run_b, label')}) / n_others"
    )
    return f"if(label = 1, {fraction_below}, 1 - {fraction_below})"


AUC_DIFFERENCE_TEST = f"""
    WITH {LABELLED_SCORES},
    latest AS (
        SELECT DISTINCT ON (run_id, id) run_id, id, label, probability
        FROM rated JOIN model_runs USING (run_id) WHERE search_id IS NULL ORDER BY score_id DESC),
    shared AS (
        SELECT a.run_id AS run_a, b.run_id AS run_b, label,
               a.probability AS score_a, b.probability AS score_b,
               count(*) OVER (PARTITION BY a.run_id, b.run_id)
                   - count(*) OVER (PARTITION BY a.run_id, b.run_id, label) AS n_others
        FROM latest AS a JOIN latest AS b USING (id, label) WHERE a.run_id < b.run_id),
    placed AS (SELECT *, {_placement_value("score_a")} AS a, {_placement_value("score_b")} AS b FROM shared)
    SELECT run_a, run_b,
           count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
           sqrt(var_samp(a - b) FILTER (label = 1) / n_positive
                + var_samp(a - b) FILTER (label = 0) / n_negative) AS std_error,
           round(abs(auc_a - auc_b), 9) > round(1.96 * std_error, 9) AS is_significant
    FROM placed WHERE n_others > 0
    GROUP BY run_a, run_b HAVING n_positive > 1 AND n_negative > 1"""

FEATURE_DRIFT = f"""
    WITH labelled AS (SELECT {FEATURE_LIST} AS features FROM satisfaction),
    feed AS (
        SELECT DISTINCT ON (snapshot_id) received_at::DATE AS feed_date, {FEATURE_LIST} AS features
        FROM customer_feed),
    sides AS (
        SELECT feed_date, features, true AS is_feed FROM feed
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT feed_date) FROM feed)), features, false FROM labelled),
    shares AS (
        SELECT *, count(x) FILTER (is_feed) OVER upwards AS feed_so_far,
               count(x) FILTER (NOT is_feed) OVER upwards AS baseline_so_far,
               count(x) FILTER (is_feed) OVER whole AS n_feed,
               count(x) FILTER (NOT is_feed) OVER whole AS n_baseline
        FROM (SELECT * REPLACE (if(isfinite(x), x, NULL) AS x) FROM {cells("sides")})
        WINDOW whole AS (PARTITION BY feed_date, feature_no),
               upwards AS (PARTITION BY feed_date, feature_no ORDER BY x))
    SELECT feed_date, {FEATURE_NAME} AS feature, n_baseline, n_feed,
           count(*) FILTER (is_feed) - n_feed AS n_missing,
           max(abs(feed_so_far / nullif(n_feed, 0) - baseline_so_far / nullif(n_baseline, 0)))
               AS distance
    FROM shares GROUP BY feed_date, feature_no, n_baseline, n_feed"""
