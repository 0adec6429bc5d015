"""DuckDB SQL equivalents of the exact results in :mod:`scorewright.plans.evaluation`."""

from scorewright.sources.catalog_sql import LABELLED_SCORES, areas

PREDICTION_PAIRS = f"""
    WITH {LABELLED_SCORES}
    SELECT run_id, prediction::DOUBLE AS prediction, label::DOUBLE AS label FROM rated"""

AUC_BY_RUN = f"""
    WITH scored AS (SELECT * FROM score_log WHERE label IN (0, 1) AND isfinite(raw_score))
    SELECT * FROM {areas("scored", "raw_score", "run_id")}"""

ROC_CURVE = f"""
    WITH {LABELLED_SCORES},
    points AS (
        SELECT DISTINCT run_id, dense_rank() OVER descending AS point_no, probability AS threshold,
               sum(1 - label) OVER descending / sum(1 - label) OVER run AS fpr,
               sum(label) OVER descending / sum(label) OVER run AS tpr
        FROM rated
        WINDOW run AS (PARTITION BY run_id),
               descending AS (PARTITION BY run_id ORDER BY probability DESC)
        QUALIFY min(label) OVER run < max(label) OVER run)
    SELECT * FROM points
    UNION ALL SELECT run_id, 0, NULL, 0, 0 FROM points GROUP BY run_id
    UNION ALL SELECT run_id, max(point_no) + 1, NULL, 1, 1 FROM points GROUP BY run_id"""

HARD_LABEL_AUC = f"""
    WITH {LABELLED_SCORES}
    SELECT run_id, avg(prediction) FILTER (label = 1) AS tpr,
           avg(1 - prediction) FILTER (label = 0) AS tnr, (tpr + tnr) / 2 AS hard_auc
    FROM rated GROUP BY run_id"""

CONFUSION_MATRIX = f"""
    WITH {LABELLED_SCORES}
    SELECT run_id, label, prediction, count(score_id) AS n_rows
    FROM (
        SELECT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
        FROM (SELECT DISTINCT run_id FROM rated))
    LEFT JOIN rated USING (run_id, label, prediction)
    GROUP BY ALL"""

RUN_LEADERBOARD = f"""
    WITH {LABELLED_SCORES},
    scored AS (SELECT * FROM rated WHERE isfinite(raw_score))
    SELECT run_id, family, coalesce(soft.n_positive + soft.n_negative, 0) AS n_rows,
           soft.auc, raw.auc AS raw_auc, hard.auc AS hard_auc,
           if(soft.auc IS NULL, NULL,
              rank() OVER (ORDER BY round(soft.auc, 9) DESC NULLS LAST))::INTEGER AS place
    FROM model_runs
    LEFT JOIN {areas("scored", "probability", "run_id")} AS soft USING (run_id)
    LEFT JOIN {areas("scored", "raw_score", "run_id")} AS raw USING (run_id)
    LEFT JOIN {areas("scored", "prediction", "run_id")} AS hard USING (run_id)"""

BEST_CANDIDATE = f"""
    SELECT search_id, candidate, first(reg_param ORDER BY run_id) AS reg_param,
           first(elastic_net ORDER BY run_id) AS elastic_net,
           count(auc)::INTEGER AS n_folds, avg(auc) AS mean_auc
    FROM model_runs LEFT JOIN ({AUC_BY_RUN}) USING (run_id)
    WHERE search_id IS NOT NULL AND candidate IS NOT NULL
    GROUP BY search_id, candidate
    HAVING count(auc) > 0
    QUALIFY row_number() OVER (
        PARTITION BY search_id ORDER BY round(avg(auc), 9) DESC, candidate) = 1"""
