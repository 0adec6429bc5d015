"""Test the CLI, output directories and physical query plans."""

import runpy
import sys
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from scorewright import Run, filesystem, launch
from scorewright.__main__ import discover_commands, main
from scorewright.models import stored
from scorewright.plans import (
    evaluation,
    evaluation_sql,
    ingest,
    preparation,
    scoring,
    scoring_sql,
    training,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def command_line(spark, monkeypatch):
    """Patch the CLI to reuse the test SparkSession and return a function that sets sys.argv."""
    monkeypatch.setattr(launch, "application", lambda name: nullcontext(spark))
    return lambda *args: monkeypatch.setattr(
        sys, "argv", ["scorewright", *map(str, args)]
    )


def executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_commands() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("name", "options", "n_rows"),
    [("row_counts", [], 1), ("stream_auc", ["--files-per-batch", 1], 7)],
)
def test_commands_write_their_result(
    command_line, odd_dir, tmp_path, name, options, n_rows
):
    command_line(name, "--data", odd_dir, "--output", tmp_path, *options)
    main()
    assert pq.read_table(tmp_path / "result").num_rows == n_rows


def test_non_empty_output_dir_is_not_overwritten(spark, tmp_path):
    Run(spark, "first", str(tmp_path)).save("result", spark.range(3))
    with pytest.raises(FileExistsError):
        Run(spark, "second", str(tmp_path)).save("result", spark.range(1))
    assert pq.read_table(tmp_path / "result").num_rows == 3


def test_scratch_dir_uses_checkpoint_dir_and_requires_shared_storage_on_cluster(spark):
    assert Run(spark, "test").folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="shared storage"):
        filesystem.create_scratch_dir(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )


def test_scoring_batches_models_and_logs_skipped_inputs(
    spark, odd_dir, monkeypatch, caplog
):
    monkeypatch.setattr(stored, "MODELS_PER_PASS", 3)
    scores_df = scoring.batch_score_trees(spark, odd_dir)
    assert_matches_sql(scores_df, scoring_sql.BATCH_SCORE_TREES, odd_dir)
    assert caplog.text.count("skipped model") == 12
    assert "skipped model 11: a node is repeated" in caplog.text
    assert "5 snapshots have missing" in caplog.text


def test_model_batches_respect_model_and_node_limits(spark, monkeypatch):
    monkeypatch.setattr(stored, "MODELS_PER_PASS", 3)
    monkeypatch.setattr(stored, "ELEMENTS_PER_PASS", 10)
    node_counts = [25, 6, 4, 1, 1, 1, 1, 10]
    models_df = spark.createDataFrame(
        [([0] * count,) for count in node_counts], "nodes array<int>"
    )
    batches = [
        [len(model.nodes) for model in batch]
        for batch in stored.batch_models(models_df)
    ]
    assert batches == [[25], [6, 4], [1, 1, 1], [1], [10]]


def test_best_candidate_matches_sql_above_max_listed_runs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(evaluation, "MAX_LISTED_RUNS", 1)
    best_candidates_df = evaluation.best_candidate(spark, odd_dir)
    assert_matches_sql(best_candidates_df, evaluation_sql.BEST_CANDIDATE, odd_dir)


def test_label_queries_prune_feature_columns(spark, small_dir, capsys):
    plan = executed_plan(preparation.class_weights(spark, small_dir), capsys)
    assert (
        "PushedFilters: [In(target, [0,1])], ReadSchema: struct<id:bigint,target:int>"
        in plan
    )


def test_lines_are_parsed_once(spark, small_dir, capsys):
    plan = executed_plan(
        ingest.csv_file_report(spark, small_dir).where("status = 'valid'"), capsys
    )
    assert plan.count("ArrowEvalPython") == 1


def test_roc_curve_scans_once_without_single_partition_or_broadcast(
    spark, small_dir, capsys
):
    plan = executed_plan(evaluation.roc_curve(spark, small_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan and "Broadcast" not in plan


def test_cached_dataframes_are_unpersisted(spark, odd_dir):
    training.logistic_weighted(spark, odd_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
