"""DuckDB SQL equivalents of the exact results in :mod:`scorewright.plans.scoring`."""

from scorewright.sources.catalog_sql import (
    SNAPSHOTS,
    SPARSE_LINES,
    bucket,
    cells,
    feature_numbers,
)

_N_FEATURES = f"(SELECT count(*) FROM {feature_numbers('customer_feed')})"

_SELECT_SCORES = """
    SELECT model_id, snapshot_id, id, raw_score, probability,
           (probability > 0.5)::DOUBLE AS prediction
    FROM (
        SELECT snapshot_id, id, unnest((SELECT list(model_id) FROM sound_models)) AS model_id
        FROM snapshots)
    LEFT JOIN scores USING (model_id, snapshot_id)"""

LINEAR_SCORES = f"""
    sound_models AS (
        SELECT * FROM linear_models
        WHERE len(centers) = {_N_FEATURES}
          AND len(spreads) = len(centers) AND len(weights) = len(centers)
          AND len(list_filter(centers || spreads || weights || [intercept], lambda x: isfinite(x)))
              = 3 * len(centers) + 1),
    terms AS (
        SELECT model_id, intercept, unnest(centers) AS center, unnest(spreads) AS spread,
               unnest(weights) AS weight, generate_subscripts(weights, 1) AS feature_no
        FROM sound_models),
    scores AS (
        SELECT model_id, snapshot_id,
               intercept + sum(if(spread = 0, 0, weight * (x - center) / spread)) AS raw_score,
               1 / (1 + exp(least(-raw_score, 700))) AS probability
        FROM {cells("complete_snapshots")} JOIN terms USING (feature_no)
        GROUP BY model_id, snapshot_id, intercept)"""

BATCH_SCORE_LINEAR = f"WITH {SNAPSHOTS}, {LINEAR_SCORES} {_SELECT_SCORES}"

BATCH_SCORE_TREES = f"""
    WITH RECURSIVE {SNAPSHOTS},
    nodes AS (
        SELECT model_id, family, unnest(nodes, recursive := true)
        FROM tree_models WHERE family IN ('tree', 'forest', 'boosted')),
    sound_models AS (
        SELECT model_id
        FROM (SELECT *, list(node_no) OVER (PARTITION BY model_id, tree_no) AS present FROM nodes)
        GROUP BY model_id
        HAVING bool_and(coalesce(
            tree_no IS NOT NULL AND list_unique(present) = len(present) AND 1 IN present AND if(
                feature_no IS NULL,
                isfinite(leaf_value),
                feature_no BETWEEN 1 AND {_N_FEATURES} AND isfinite(threshold)
                    AND list_has_all(present, [2 * node_no::BIGINT, 2 * node_no::BIGINT + 1])),
            false))),
    walks AS (
        SELECT snapshot_id, unnest(
            (SELECT list({{model_id: model_id, tree_no: tree_no, node_no: 1}})
             FROM nodes SEMI JOIN sound_models USING (model_id) WHERE node_no = 1),
            recursive := true)
        FROM complete_snapshots
        UNION ALL
        SELECT snapshot_id, model_id, tree_no,
               2 * node_no + (features[feature_no] > threshold)::INTEGER
        FROM walks
        JOIN nodes USING (model_id, tree_no, node_no)
        JOIN complete_snapshots USING (snapshot_id)
        WHERE feature_no IS NOT NULL),
    scores AS (
        SELECT model_id, snapshot_id, sum(leaf_value) AS raw_score,
               if(family = 'boosted', 1 / (1 + exp(-2 * raw_score)), avg(leaf_value)) AS probability
        FROM walks JOIN nodes USING (model_id, tree_no, node_no)
        WHERE feature_no IS NULL
        GROUP BY model_id, family, snapshot_id)
    {_SELECT_SCORES}"""


def bayes_log_likelihood_ratio(train_predicate: str, smoothing: float) -> str:
    """Build SQL for the naive Bayes log likelihood ratio of each held-out count vector."""
    return f"""(
        WITH totals AS (
            SELECT feature_index,
                   sum(if({train_predicate} AND label = 0, x, 0)) + {smoothing} AS negative,
                   sum(if({train_predicate} AND label = 1, x, 0)) + {smoothing} AS positive
            FROM (SELECT unnest(generate_series(1, max(feature_index))) AS feature_index
                  FROM count_pairs)
            LEFT JOIN count_pairs USING (feature_index)
            GROUP BY feature_index),
        ratios AS (
            SELECT feature_index,
                   ln(positive / sum(positive) OVER ())
                       - ln(negative / sum(negative) OVER ()) AS ratio
            FROM totals)
        SELECT line_id, label, coalesce(sum(x * ratio ORDER BY feature_index), 0) AS evidence
        FROM count_lines
        LEFT JOIN count_pairs USING (line_id, label)
        LEFT JOIN ratios USING (feature_index)
        WHERE NOT {train_predicate}
        GROUP BY line_id, label)"""


_IS_TRAINING = f"({bucket('split', 'line_id', 100)} < 60)"

MULTINOMIAL_BAYES_HOLDOUT = f"""
    WITH {SPARSE_LINES},
    prior AS (
        SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1))
        FROM count_lines WHERE {_IS_TRAINING})
    SELECT *, (log_odds > 0)::DOUBLE AS prediction
    FROM (
        SELECT line_id, label, evidence + (FROM prior) AS log_odds
        FROM {bayes_log_likelihood_ratio(_IS_TRAINING, 1.0)})"""
