"""DeLong's test for two ROC AUCs on the same rows (DeLong, DeLong and Clarke-Pearson, 1988)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from scorewright.operators.lookup import salted_join
from scorewright.operators.ranking import cumulative_counts_by_score
from scorewright.run import Run

CRITICAL_Z = 1.96
DECIMALS = 9

_PAIR = ["run_a", "run_b"]


def compare_runs(run: Run, scores_df: DataFrame) -> DataFrame:
    """Compute each run pair's AUCs and the standard error and significance of their difference.

    ``scores_df`` has one ``score`` and ``label`` per ``run_id`` and ``id``. Runs are joined on
    ``id`` and ``label``; pairs that share fewer than two positives or two negatives are dropped.
    """
    run_a_df = scores_df.selectExpr(
        "id", "label", "run_id as run_a", "score as score_a"
    )
    run_b_df = scores_df.selectExpr(
        "id", "label", "run_id as run_b", "score as score_b"
    )
    paired_df = run.save(
        "shared_scores", run_a_df.join(run_b_df, ["id", "label"]).where("run_a < run_b")
    )
    unpivoted_df = paired_df.select(
        *_PAIR,
        "id",
        "label",
        posexplode(array("score_a", "score_b")).alias("side", "score"),
    )

    score_placements_df = cumulative_counts_by_score(
        unpivoted_df, [*_PAIR, "side"]
    ).selectExpr(
        *_PAIR,
        "side",
        "score",
        "(all_negatives - negatives_so_far + negatives / 2) / all_negatives as of_positive",
        "(positives_so_far - positives / 2) / all_positives as of_negative",
    )
    placement_expr = "if(label = 1, of_positive, of_negative)"
    placements_df = (
        salted_join(
            unpivoted_df, score_placements_df, [*_PAIR, "side", "score"], F.hash("id")
        )
        .groupBy(*_PAIR, "id", "label")
        .agg(
            *(
                expr(f"max({placement_expr}) filter (where side = {side}) as p{side}")
                for side in (0, 1)
            )
        )
    )

    variance_exprs = (
        f"try_divide(var_samp(p0 - p1) filter (where label = {label}), count_if(label = {label}))"
        for label in (0, 1)
    )
    auc_df = placements_df.groupBy(*_PAIR).agg(
        expr("count_if(label = 1) as n_positive"),
        expr("count_if(label = 0) as n_negative"),
        expr("avg(p0) filter (where label = 1) as auc_a"),
        expr("avg(p1) filter (where label = 1) as auc_b"),
        expr(f"sqrt({' + '.join(variance_exprs)}) as std_error"),
    )
    auc_diff = F.abs(col("auc_a") - col("auc_b"))
    margin_of_error = CRITICAL_Z * col("std_error")
    is_significant = F.round(auc_diff, DECIMALS) > F.round(margin_of_error, DECIMALS)
    testable_df = auc_df.where("n_positive > 1 and n_negative > 1")
    return testable_df.withColumn("is_significant", is_significant)
