"""Evaluate the random forest with k-fold cross-validation and daily backtests that simulate production."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, rank

from clicksieve.functions.calendar import click_date
from clicksieve.jobs.training import PRODUCTION_SEED, PreparedClicks, training_set
from clicksieve.models.bagging import predict_with_models
from clicksieve.models.forest import to_bagged_model
from clicksieve.models.pipelines import PRODUCTION_FOREST
from clicksieve.operators.balancing import ClassCounts, LabelledRows, downsample
from clicksieve.operators.counts import build_count_table
from clicksieve.operators.evaluation import OUTCOMES, compute_all_metrics, hard_metrics
from clicksieve.operators.features import build_model_features, with_model_features
from clicksieve.operators.splitting import Split, k_fold_split
from clicksieve.operators.stacking import union_all, union_with_source
from clicksieve.operators.tickets import assign_random_keys
from clicksieve.schema import LABEL, MODEL_FEATURES
from clicksieve.session import map_concurrently, run_concurrently, create_small_df
from clicksieve.sources.scratch import materialize

BACKTEST_SCHEMA = (
    "test_date date, count_source string, n_history bigint, n_train bigint, n_test bigint, test_positives bigint,"
    " tp bigint, fp bigint, tn bigint, fn bigint, hard_auc double, soft_auc double"
)


def cross_validate_forest(
    clicks: DataFrame,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    folds: int,
    seed: int = PRODUCTION_SEED,
) -> DataFrame:
    """Cross-validate a hyperparameter grid and return one row per tree count, depth and fold.

    ``chosen`` marks the combination with the highest mean AUC, with ties going to the simpler model.

    Spark ML's ``CrossValidator`` is unsuitable because only the training folds may be downsampled, and the folds
    must be of equal size. A test fold is far larger than the training set, so all models score it in a single pass.
    """
    spark = clicks.sparkSession
    splits, features = run_concurrently(
        spark,
        lambda: k_fold_split(clicks, folds, seed),
        lambda: build_model_features(clicks),
    )
    forests = [
        replace(PRODUCTION_FOREST, trees=trees, depth=depth)
        for trees, depth in product(tree_counts, depths)
    ]
    param_columns = {
        "trees": lit([forest.trees for forest in forests])[col("model_no")],
        "depth": lit([forest.depth for forest in forests])[col("model_no")],
    }

    def evaluate_fold(indexed_split: tuple[int, Split]) -> DataFrame:
        fold, split = indexed_split
        data = PreparedClicks(split.downsampled(), features)
        training_data = data.training_set()
        models = map_concurrently(
            spark,
            lambda forest: to_bagged_model(spark, forest.fit(training_data)),
            forests,
        )
        predictions = predict_with_models(
            models, data.test_rows().select(*MODEL_FEATURES, LABEL)
        )
        metrics = materialize(hard_metrics(predictions, ["model_no"]))
        return metrics.withColumns({**param_columns, "fold": lit(fold)})

    results = union_all(
        map_concurrently(spark, evaluate_fold, enumerate(splits, start=1))
    )
    return (
        results.select("trees", "depth", "fold", "n_test", *OUTCOMES, "hard_auc")
        .withColumn(
            "mean_auc", avg("hard_auc").over(Window.partitionBy("trees", "depth"))
        )
        .withColumn(
            "chosen",
            rank().over(Window.orderBy(desc("mean_auc"), "trees", "depth")) == 1,
        )
    )


def backtest_forest(
    clicks: DataFrame, days: int, seed: int = PRODUCTION_SEED
) -> DataFrame:
    """Backtest the latest ``days`` click dates, training only on earlier dates and scoring once per count source.

    ``count_source`` is ``batch`` for count features computed within the test date, as in production, and ``history``
    for count features looked up from earlier dates. Dates with no prior downloads are skipped.
    """
    spark = clicks.sparkSession
    keyed_clicks, prior_counts = run_concurrently(
        spark,
        lambda: assign_random_keys(clicks, seed),
        lambda: _get_prior_class_counts(clicks, days),
    )
    results = map_concurrently(
        spark,
        lambda day: _backtest_day(clicks, keyed_clicks, day, prior_counts[day], seed),
        prior_counts,
    )
    empty_df = create_small_df(spark, [], BACKTEST_SCHEMA)
    return union_all(
        [empty_df, *(result.select(*empty_df.columns) for result in results)]
    )


def _get_prior_class_counts(clicks: DataFrame, days: int) -> dict[date, ClassCounts]:
    """Return cumulative class counts before each of the latest ``days`` dates, omitting dates with no prior downloads."""
    prior_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_counts = clicks.groupBy(click_date().alias("day")).agg(
        F.sum(LABEL).alias("positives"), count("*").alias("clicks")
    )
    prior_counts = daily_counts.select(
        "day", F.sum("positives").over(prior_window), F.sum("clicks").over(prior_window)
    )
    latest_rows = prior_counts.orderBy(desc("day")).limit(days).collect()
    return {
        day: ClassCounts(positives, total - positives)
        for day, positives, total in latest_rows
        if positives
    }


def _backtest_day(
    clicks: DataFrame,
    keyed_clicks: DataFrame,
    day: date,
    prior_counts: ClassCounts,
    seed: int,
) -> DataFrame:
    spark = clicks.sparkSession
    test_df = clicks.filter(click_date() == day)

    def sample_training_rows() -> LabelledRows:
        sample = downsample(
            LabelledRows(keyed_clicks.filter(click_date() < day), prior_counts), seed
        )
        return LabelledRows(
            materialize(sample.rows.select(*clicks.columns)), sample.counts
        )

    balanced_sample, history_counts, with_batch_counts = run_concurrently(
        spark,
        sample_training_rows,
        lambda: materialize(build_count_table(clicks.filter(click_date() < day))),
        lambda: with_model_features(test_df),
    )
    history_features = build_model_features(
        balanced_sample.rows.unionByName(test_df), counts=history_counts
    )
    model = PRODUCTION_FOREST.fit(training_set(balanced_sample, history_features))
    scoring_df = union_with_source(
        "count_source",
        {"batch": with_batch_counts, "history": history_features.attach(test_df)},
    )
    metadata_columns = {
        "test_date": lit(day.isoformat()).cast("date"),
        "n_history": lit(prior_counts.total).cast("bigint"),
        "n_train": lit(balanced_sample.counts.total).cast("bigint"),
        "test_positives": col("positives"),
    }
    return compute_all_metrics(model.predict(scoring_df), ["count_source"]).withColumns(
        metadata_columns
    )
