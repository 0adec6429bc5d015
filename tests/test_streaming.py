"""Test that streams match batch results regardless of arrival order, batching and crashes."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorewright import UnusableDataError, filesystem
from scorewright.sources.catalog_sql import LABELLED_SCORES, areas
from scorewright.streaming import (
    ingest,
    ingest_sql,
    learning,
    learning_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    sinks,
)
from scorewright.streaming.sinks import (
    N_RETAINED_SNAPSHOTS,
    DailyPartitionedTable,
    UpsertTable,
    SnapshotStore,
)
from tests import brute_force, made_up
from tests.comparison import assert_matches_sql

EXACT_AUC_SQL = (
    f"WITH {LABELLED_SCORES} SELECT * FROM {areas('rated', 'probability', 'run_id')}"
)

STREAMS = {
    ingest.stream_csv_load: ("satisfaction_csv", ingest_sql.LOADED_FILE_COUNTS, 1e-9),
    scoring.stream_score: ("customer_feed", scoring_sql.SNAPSHOT_SCORES, 1e-9),
    scoring.stream_latest_score: ("customer_feed", scoring_sql.LATEST_SCORES, 1e-9),
    learning.stream_scaler_stats: ("customer_feed", learning_sql.SNAPSHOT_SCALER, 1e-9),
    learning.stream_bayes_update: (
        "sparse_lines",
        learning_sql.UPDATED_BAYES_MODEL,
        1e-9,
    ),
    monitoring.stream_daily_confusion: (
        "score_log",
        monitoring_sql.DAILY_CONFUSION,
        1e-9,
    ),
    monitoring.stream_auc: ("score_log", EXACT_AUC_SQL, 0.0007),
}
parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


class IncrementalSource:
    """A source directory that receives one table incrementally as Parquet files."""

    def __init__(self, base_dir, source_dir, name, order_rows, n_pieces):
        self.data_dir = str(base_dir)
        self.output_dir = str(base_dir / "output")
        self._folder = base_dir / f"{name}.parquet"
        self._folder.mkdir()
        shutil.copyfile(
            f"{source_dir}/linear_models.parquet", base_dir / "linear_models.parquet"
        )
        self._table = pq.read_table(f"{source_dir}/{name}.parquet")
        self._pieces = enumerate(np.array_split(order_rows(self._table), n_pieces))

    def deliver(self, n_pieces):
        for _, (file_index, row_indices) in zip(range(n_pieces), self._pieces):
            pq.write_table(
                self._table.take(row_indices), self._folder / f"{file_index}.parquet"
            )


def shuffled(table):
    return np.random.default_rng(5).permutation(table.num_rows)


def run_with_restart_and_crash(spark, stream, source, monkeypatch):
    """Stop after the first of three files, crash after a write for the second, then recover."""

    def run_stream():
        return stream(spark, source.data_dir, source.output_dir, files_per_batch=1)

    def write_and_crash(*args, original_write=filesystem.write_table):
        original_write(*args)
        raise RuntimeError("made-up crash")

    source.deliver(1)
    run_stream()
    source.deliver(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(filesystem, "write_table", write_and_crash)
        run_stream()
    return run_stream()


@parametrize_streams
@pytest.mark.parametrize("folder", ["small_dir", "unusable_dir"])
def test_single_batch_matches_sql(spark, request, stream, folder):
    data_dir = request.getfixturevalue(folder)
    _, sql, tolerance = STREAMS[stream]
    assert_matches_sql(stream(spark, data_dir), sql, data_dir, tolerance)


@parametrize_streams
def test_output_is_exactly_once_across_restarts_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, stream
):
    table, sql, tolerance = STREAMS[stream]
    source = IncrementalSource(tmp_path, odd_dir, table, shuffled, n_pieces=3)
    result_df = run_with_restart_and_crash(spark, stream, source, monkeypatch)
    assert_matches_sql(result_df, sql, odd_dir, tolerance)


def test_file_counts_match_output_tables(spark, odd_dir, tmp_path):
    counts_pdf = ingest.stream_csv_load(spark, odd_dir, str(tmp_path)).toPandas()
    customers_pdf = pq.read_table(tmp_path / "customers").to_pandas()

    assert list(customers_pdf.columns[1:323]) == made_up.HEADER.split(",")
    assert len(customers_pdf) == sum(counts_pdf.n_loaded)
    assert sum(customers_pdf.TARGET) == sum(counts_pdf.n_positive)
    assert pq.read_table(tmp_path / "quarantine").num_rows == sum(counts_pdf.n_rejected)


def test_invalid_snapshots_are_quarantined_once(spark, odd_dir, tmp_path):
    source = IncrementalSource(tmp_path, odd_dir, "customer_feed", shuffled, n_pieces=3)
    source.deliver(3)
    scoring.stream_latest_score(
        spark, source.data_dir, source.output_dir, files_per_batch=1
    )
    quarantine_pdf = pq.read_table(tmp_path / "output" / "quarantine").to_pandas()
    assert quarantine_pdf.groupby("reason").snapshot_id.agg(sorted).to_dict() == {
        "bad_feature": [5, 18, 31, 44, 57],
        "no_taken_at": [0, 11, 22, 33, 55],
    }


def test_stored_confusion_table_has_one_row_per_run_and_day(spark, odd_dir, tmp_path):
    source = IncrementalSource(tmp_path, odd_dir, "score_log", shuffled, n_pieces=3)
    source.deliver(3)
    result_df = monitoring.stream_daily_confusion(
        spark, source.data_dir, source.output_dir, 1
    )
    stored_pdf = pq.read_table(tmp_path / "output" / "daily_confusion").to_pandas()
    assert (
        len(stored_pdf) == result_df.count()
        and not stored_pdf.duplicated(["run_id", "score_date"]).any()
    )


@parametrize_streams
def test_stream_can_start_with_empty_source(spark, small_dir, tmp_path, stream):
    table, sql, tolerance = STREAMS[stream]
    source = IncrementalSource(tmp_path, small_dir, table, shuffled, n_pieces=1)
    initial_df = stream(spark, source.data_dir, source.output_dir)
    assert initial_df.count() == (320 if stream is learning.stream_scaler_stats else 0)
    source.deliver(1)
    result_df = stream(spark, source.data_dir, source.output_dir)
    assert_matches_sql(result_df, sql, small_dir, tolerance)


def test_scoring_requires_valid_model(spark, tmp_path):
    tables = made_up.edge_case_tables()
    tables["linear_models"] = tables["linear_models"].slice(2)
    with pytest.raises(UnusableDataError, match="no stored linear model"):
        scoring.stream_score(spark, made_up.write_tables(tmp_path, tables))


def test_upsert_recovers_from_crash_during_partition_overwrite(spark, run, tmp_path):
    table = DailyPartitionedTable(run, "current", key="id", day="day")
    initial_df = spark.range(40).selectExpr("id", "1 AS version", "int(id % 8) AS day")
    updates_df = spark.range(30, 50).selectExpr(
        "id", "2 AS version", "int(id % 8) AS day"
    )
    table.upsert(initial_df, 0)
    table.upsert(updates_df, 1)
    # Simulate a crash after a daily partition is deleted but before it is replaced.
    shutil.rmtree(tmp_path / "output" / "current" / "day=3")
    table.upsert(updates_df, 1)

    expected = [(key, 1 + key // 30, key % 8) for key in range(50)]
    assert sorted(table.read(initial_df.schema).collect()) == expected


def test_small_upserts_write_few_rows_and_compaction_preserves_data(
    spark, run, monkeypatch
):
    monkeypatch.setattr(sinks, "RUNS_PER_LEVEL", 2)
    table = UpsertTable(run, "current", key="id", newest_by=["version"])
    rows_written = []
    original_write = filesystem.write_table
    table.upsert(spark.range(1000).selectExpr("id", "0 AS version"), 0)
    monkeypatch.setattr(
        filesystem,
        "write_table",
        lambda *args: rows_written.append(original_write(*args).count()),
    )
    for batch_id in (1, 2, 3, 3, 4, 5, 6):
        batch_df = spark.createDataFrame(
            [(batch_id, 1), (999, -1)], "id long, version int"
        )
        table.upsert(batch_df, batch_id)

    assert sorted(table.read().collect()) == [(key, 0 < key < 7) for key in range(1000)]
    assert rows_written[-4:] == [2, 2, 3, 2]


def test_only_latest_snapshots_are_retained(spark, run, tmp_path):
    snapshots = SnapshotStore(run, "model")
    for batch_id in range(5):
        snapshots.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert (snapshots.latest().first(), snapshots.before(4).first()) == ((4,), (3,))
    assert pq.read_table(tmp_path / "output" / "model").num_rows == N_RETAINED_SNAPSHOTS


def assert_close_to_batch_fit(model, data_dir, tolerance):
    sample = brute_force.customers(data_dir)
    std = brute_force.sample_std(sample.x)
    assert (model.n_rows, model.n_positive) == (len(sample.y), sample.y.sum())
    assert not np.array(model.coefficients)[std == 0].any()
    loss = brute_force.log_loss(
        sample.x @ model.coefficients + model.intercept, sample.y
    )
    objective = loss + brute_force.penalty(model.coefficients * std, 0.01, 0.0)
    assert (
        objective
        < (1 + tolerance) * brute_force.solve_logistic(sample, 0.01, 0.0).objective
    )


def test_logistic_model_is_close_to_batch_fit_when_input_is_sorted_by_label(
    spark, medium_dir, tmp_path, monkeypatch
):
    def argsort_by_label(table):
        return np.argsort(table["target"].to_numpy())

    source = IncrementalSource(
        tmp_path, medium_dir, "satisfaction", argsort_by_label, n_pieces=3
    )
    stream = learning.stream_logistic_update
    (model,) = run_with_restart_and_crash(spark, stream, source, monkeypatch).collect()

    assert_close_to_batch_fit(model, medium_dir, tolerance=0.04)
    assert pq.read_table(tmp_path / "output" / "model")["n_positive"].to_pylist()[
        :2
    ] == [0, 0]


def test_logistic_model_is_close_to_batch_fit_after_ten_large_batches(
    spark, large_dir, tmp_path
):
    source = IncrementalSource(
        tmp_path, large_dir, "satisfaction", shuffled, n_pieces=10
    )
    source.deliver(10)
    model = learning.stream_logistic_update(
        spark, source.data_dir, files_per_batch=1
    ).first()
    assert model.n_rows > 20_000
    assert_close_to_batch_fit(model, large_dir, tolerance=0.05)
