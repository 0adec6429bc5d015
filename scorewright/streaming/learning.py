"""Incrementally update scalers and models from mergeable statistics, without rereading old rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.frames import prevent_inlining, create_small_dataframe
from scorewright.functions.vectors import get_num_features
from scorewright.models.moment_logistic import update_moments, fit_from_moments
from scorewright.models.multinomial_bayes import (
    MultinomialBayes,
    merge_totals,
    count_totals,
)
from scorewright.operators.moments import (
    GroupedMoments,
    Moments,
    collect_grouped_moments,
    sparse_moments,
)
from scorewright.operators.scaling import SCALER_SCHEMA, scaler_rows
from scorewright.operators.screening import valid_cached, valid_for_one_pass
from scorewright.run import Run
from scorewright.settings import RIDGE, SMOOTHING
from scorewright.sources import catalog
from scorewright.sources.feature_tables import (
    has_finite_features,
    labelled_rows,
    feature_names_except,
    assemble_features,
)
from scorewright.sources.sparse_lines import parse_sparse_lines
from scorewright.streaming.redelivery import deduplicate_stream, use_rocksdb_state_store
from scorewright.streaming.sinks import (
    SnapshotStore,
    create_batch_run,
    process_available_batches,
)

MOMENTS_SCHEMA = (
    "part int, label int, n_rows bigint, mean array<double>, scatter array<double>"
)
MODEL_SCHEMA = (
    "n_rows bigint, n_positive bigint, intercept double, coefficients array<double>"
)


def stream_scaler_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each feature's mean and standard deviation over deduplicated, complete snapshots.

    Publishes ``scaler`` after every micro-batch.
    """
    run = Run(spark, "stream_scaler_stats", output_dir)
    scaler_store = SnapshotStore(run, "scaler")
    feed_df = catalog.stream_table(spark, data_dir, "customer_feed", files_per_batch)
    feature_names = catalog.snapshot_feature_names(feed_df)

    def publish_scaler(moments_df: DataFrame, batch_id: int) -> None:
        moments = collect_grouped_moments(moments_df, len(feature_names)).over()
        scaler_store.write(
            create_small_dataframe(
                spark, scaler_rows(feature_names, moments), SCALER_SCHEMA
            ),
            batch_id,
        )

    assembled_df = assemble_features(feed_df, feature_names).select(
        "snapshot_id", "features"
    )
    flagged_df = assembled_df.withColumn(
        "is_complete", prevent_inlining(has_finite_features(assembled_df))
    )
    snapshots_df = deduplicate_stream(flagged_df.where("is_complete"), "snapshot_id")
    with use_rocksdb_state_store(spark):
        process_available_batches(
            run, sparse_moments(snapshots_df), publish_scaler, mode="complete"
        )
    return scaler_store.latest()


def stream_bayes_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update multinomial naive Bayes from new LIBSVM lines, matching a full refit.

    Merges each micro-batch into the stored ``totals`` and publishes ``model`` from the result.
    """
    run = Run(spark, "stream_bayes_update", output_dir)
    totals_store = SnapshotStore(run, "totals")
    model_store = SnapshotStore(run, "model")

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_sparse_lines(batch_df, counts_only=True)
        with valid_for_one_pass(create_batch_run(run, batch_id), parsed_df) as valid_df:
            totals_df = count_totals(valid_df)
            if (previous_totals_df := totals_store.before(batch_id)) is not None:
                totals_df = merge_totals(totals_df.unionByName(previous_totals_df))
            totals_df = totals_store.write(totals_df, batch_id)
        model_store.write(MultinomialBayes(totals_df).likelihoods(SMOOTHING), batch_id)

    process_available_batches(
        run,
        catalog.stream_table(spark, data_dir, "sparse_lines", files_per_batch),
        update_model,
    )
    return model_store.latest()


def stream_logistic_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Update a ridge logistic model from new labelled customers, approximating a full refit.

    Merges each micro-batch into the stored ``moments`` and publishes ``model`` from the result.
    """
    run = Run(spark, "stream_logistic_update", output_dir)
    moments_store = SnapshotStore(run, "moments")
    model_store = SnapshotStore(run, "model")

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        previous_moments = _load_grouped_moments(
            moments_store.before(batch_id), get_num_features(batch_df)
        )
        with valid_cached(
            create_batch_run(run, batch_id), labelled_rows(batch_df)
        ) as valid_df:
            grouped_moments = update_moments(
                previous_moments, valid_df, RIDGE.reg_param
            )
        moments_store.write(_grouped_moments_to_df(spark, grouped_moments), batch_id)

        model = fit_from_moments(grouped_moments, RIDGE.reg_param)
        n_negative, n_positive = grouped_moments.class_counts()
        model_row = (
            n_negative + n_positive,
            n_positive,
            model.intercept,
            model.coefficients,
        )
        model_store.write(
            create_small_dataframe(spark, [model_row], MODEL_SCHEMA), batch_id
        )

    customers_df = catalog.stream_table(
        spark, data_dir, "satisfaction", files_per_batch
    )
    process_available_batches(
        run,
        assemble_features(
            customers_df, feature_names_except(customers_df, "id", "target")
        ),
        update_model,
    )
    return model_store.latest()


def _grouped_moments_to_df(
    spark: SparkSession, grouped_moments: GroupedMoments
) -> DataFrame:
    groups = grouped_moments.groups.items()
    rows = [
        (*key, n_rows, mean, scatter.ravel()) for key, (n_rows, mean, scatter) in groups
    ]
    return create_small_dataframe(spark, rows, MOMENTS_SCHEMA)


def _load_grouped_moments(
    moments_df: DataFrame | None, n_features: int
) -> GroupedMoments:
    rows = (
        []
        if moments_df is None
        else moments_df.toArrow().to_pandas().itertuples(index=False)
    )
    groups = {
        (part, label): Moments(n_rows, mean, scatter.reshape(n_features, n_features))
        for part, label, n_rows, mean, scatter in rows
    }
    return GroupedMoments(groups, (n_features, n_features))
