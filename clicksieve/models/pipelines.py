"""Spark ML classifiers: decision tree, random forest and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml import classification as spark_ml
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from clicksieve.models.bagging import BaggedModel, fit_forest, fit_single_tree
from clicksieve.models.base import with_prediction
from clicksieve.models.histograms import can_use_histograms, fit_histogram_forest
from clicksieve.models.training_set import (
    MAX_TRAINING_ROWS,
    FEATURE_VECTOR,
    WEIGHT,
    TrainingSet,
    build_assembler,
)
from clicksieve.schema import LABEL, PREDICTION, SCORE

# Maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30

# Maximum number of quantile bins per feature used as split candidates.
TREE_BINS = 500

# Spark ML builds one histogram per node, so training takes minutes once trees can have more leaves than this.
LARGE_TREE_LEAVES = 10_000


@dataclass(frozen=True)
class FittedPipeline:
    """A fitted Spark ML pipeline whose last stage is a classifier or a regressor on the 0/1 label."""

    pipeline: PipelineModel

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.pipeline.stages[0].getInputCols())

    @property
    def classifier(self) -> Transformer:
        return self.pipeline.stages[-1]

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows with the download probability, or the signed margin for non-probabilistic classifiers."""
        input_df = df.drop(SCORE, PREDICTION)
        model = self.classifier
        output_df = self.pipeline.transform(input_df)
        if model.hasParam("probabilityCol"):
            score = vector_to_array(output_df[model.getProbabilityCol()])[1]
            threshold = 0.5
        elif model.hasParam("rawPredictionCol"):
            score = vector_to_array(output_df[model.getRawPredictionCol()])[1]
            threshold = 0.0
        else:
            score = output_df[model.getPredictionCol()]
            threshold = 0.5
        return with_prediction(
            output_df.select(*input_df.columns, score.alias(SCORE)),
            col(SCORE),
            threshold,
        )


class FittedLogisticRegression(FittedPipeline):
    """Logistic regression scored with a native column expression to avoid assembling a vector for every row."""

    def predict(self, df: DataFrame) -> DataFrame:
        model = self.classifier
        terms = (
            col(name) * float(weight)
            for name, weight in zip(self.features, model.coefficients.toArray())
        )
        return with_prediction(df, 1 / (1 + exp(-sum(terms, lit(model.intercept)))))


@dataclass(frozen=True)
class DecisionTree:
    """An unpruned tree, grown until no split reduces the Gini impurity. The score is the leaf's download rate.

    Spark ML's classifier merges sibling leaves, so this fits a regressor on the 0/1 label, whose variance is half
    the Gini impurity. The tree has at most ``1 / min_leaf_share`` leaves. A large tree on a size-limited training
    set is fitted with the same rules in a single task, like the trees of a forest.
    """

    depth: int = MAX_TREE_DEPTH
    bins: int = TREE_BINS
    min_leaf_share: float = 0.0
    seed: int = 27

    def fit(self, training_set: TrainingSet) -> FittedPipeline | BaggedModel:
        if _should_fit_in_single_task(training_set, self.depth, self.min_leaf_share):
            return fit_single_tree(training_set, self.depth, self.bins)
        estimator = DecisionTreeRegressor(
            maxDepth=self.depth,
            maxBins=self.bins,
            minWeightFractionPerNode=self.min_leaf_share,
            seed=self.seed,
        )
        return _fit_pipeline(estimator, training_set.examples, training_set.features)


@dataclass(frozen=True)
class RandomForest:
    """Bagged trees with averaged leaf probabilities. Each tree samples the duplicates of a row independently.

    Training is parallelised by tree for large trees on a size-limited training set, and by row otherwise. Both use
    the same data, hyperparameters and algorithm, but produce different random samples for the same seed.

    Above ``max_single_rows`` rows, small trees sample all duplicates of a row at once instead of expanding them. They
    still train on every row, but the samples differ again and the result is not a Spark ML pipeline.
    """

    trees: int = 50
    depth: int = MAX_TREE_DEPTH
    bins: int = TREE_BINS
    min_leaf_share: float = 0.0
    seed: int = 27
    max_single_rows: int | None = None

    def fit(self, training_set: TrainingSet) -> FittedPipeline | BaggedModel:
        if _should_fit_in_single_task(training_set, self.depth, self.min_leaf_share):
            return fit_forest(
                training_set, self.trees, self.depth, self.bins, self.seed
            )
        exceeds_row_limit = (
            self.max_single_rows is not None
            and training_set.size > self.max_single_rows
        )
        params = (self.trees, self.depth, self.bins)
        if (
            exceeds_row_limit
            and not self.min_leaf_share
            and can_use_histograms(len(training_set.features), *params)
        ):
            return fit_histogram_forest(training_set, *params, self.seed)
        estimator = spark_ml.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minWeightFractionPerNode=self.min_leaf_share,
            seed=self.seed,
            # Cache each row's node ID to avoid sending the partially built trees to every task.
            cacheNodeIds=self.depth == MAX_TREE_DEPTH,
        )
        return _fit_pipeline(
            estimator, training_set.single_rows(), training_set.features
        )


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises ``cost`` times the summed logistic loss plus half the squared standardised coefficients."""

    cost: float = 1.0

    def fit(self, training_set: TrainingSet) -> FittedPipeline:
        # Spark ML averages the loss, so divide the regularisation strength by the row count.
        estimator = spark_ml.LogisticRegression(
            regParam=1 / (self.cost * training_set.size)
        )
        return FittedLogisticRegression(
            _fit_pipeline(
                estimator, training_set.examples, training_set.features
            ).pipeline
        )


PRODUCTION_FOREST = RandomForest(trees=10, depth=5, seed=1)


def _should_fit_in_single_task(
    training_set: TrainingSet, depth: int, min_leaf_share: float
) -> bool:
    is_large_tree = (
        not min_leaf_share and min(2**depth, training_set.size) > LARGE_TREE_LEAVES
    )
    return is_large_tree and training_set.size <= MAX_TRAINING_ROWS


def _fit_pipeline(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> FittedPipeline:
    model = (
        estimator.setFeaturesCol(FEATURE_VECTOR)
        .setLabelCol(LABEL)
        .setWeightCol(WEIGHT)
        .fit(train_df)
    )
    return FittedPipeline(PipelineModel([build_assembler(features), model]))
