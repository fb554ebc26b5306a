"""Boosted trees with logistic loss, where each tree is a damped Newton step (Friedman, Hastie and Tibshirani, 2000).

Training 1,000 trees of depth 15 takes 15,000 sequential steps. On a training set of bounded size, each step takes less
time than launching a Spark job. A single task therefore runs a whole stage of boosting rounds, and a failed task only
loses that stage. Sampling and merging the examples, evaluation and scoring all remain distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clicksieve.models.base import with_prediction
from clicksieve.models.newton_trees import (
    TREE_SCHEMA,
    RegressionTree,
    TreeParams,
    grow_tree,
)
from clicksieve.models.training_set import (
    EXAMPLE_ID,
    MAX_TRAINING_ROWS,
    WEIGHT,
    TrainingSet,
)
from clicksieve.models.tree_sums import RankEncoder, to_column_matrix, tree_score
from clicksieve.models.value_sums import ValueTable
from clicksieve.schema import LABEL
from clicksieve.session import map_concurrently, run_concurrently
from clicksieve.sources.scratch import materialize
from clicksieve.sources.shipping import ship_library

FULL_ROUNDS = 1000
MIN_ROUNDS = 20
PATIENCE = 20
ROUNDS_PER_STAGE = 250
MANY_EXAMPLES = 1_000

_MARGIN = "_margin"


class RoundLoss(NamedTuple):
    """The ensemble's log loss after a boosting round, macro-averaged over the classes."""

    round_no: int
    train_loss: float
    test_loss: float


@dataclass(frozen=True)
class BoostedModel:
    """A boosted tree ensemble whose leaf values sum to the log-odds of a download."""

    features: tuple[str, ...]
    trees: tuple[RegressionTree, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        return with_prediction(
            df, tree_score(df.sparkSession, self.trees, self.features, _sigmoid)
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A boosting learner with per-tree row and feature subsampling. Splits are exact, not binned.

    Each row that a weighted example represents is sampled independently. The examples must fit in one task, so a
    training set of more than ``max_rows`` rows is rejected.
    """

    rounds: int = FULL_ROUNDS
    rate: float = 0.1
    depth: int = 15
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_weight: float = 1.0
    leaf_penalty: float = 1.0
    max_rows: int = MAX_TRAINING_ROWS
    seed: int = 27

    def __post_init__(self):
        if self.rounds < MIN_ROUNDS:
            raise ValueError(f"boosting needs at least {MIN_ROUNDS} rounds")
        if not (
            0 < self.row_share <= 1
            and 0 < self.feature_share <= 1
            and self.leaf_penalty > 0
        ):
            raise ValueError(
                "boosting needs shares above 0 and at most 1, and a leaf penalty above 0"
            )

    def fit(self, training: TrainingSet) -> BoostedModel:
        return BoostedModel(
            training.features, tuple(chain.from_iterable(self._stages(training)))
        )

    def fit_and_predict(
        self, training: TrainingSet, build_df: Callable[[], DataFrame]
    ) -> tuple[BoostedModel, DataFrame]:
        """Return the same result as ``fit`` followed by ``predict``, but overlap training with scoring.

        While one task trains a stage, the rest of the cluster runs ``build_df`` or scores its rows with the previous
        stage. Only the last stage remains to be applied once the model is trained.
        """
        spark = training.examples.sparkSession
        features = training.features

        def apply_stage(
            margin_df: DataFrame, stage: Sequence[RegressionTree]
        ) -> DataFrame:
            return materialize(
                margin_df.withColumn(
                    _MARGIN, tree_score(spark, stage, features, start=_MARGIN)
                )
            )

        fit_next_stage = partial(next, self._stages(training))
        latest_stage, margin_df = run_concurrently(
            spark, fit_next_stage, lambda: build_df().withColumn(_MARGIN, lit(0.0))
        )
        trees = list(latest_stage)
        while len(trees) < self.rounds:
            latest_stage, margin_df = run_concurrently(
                spark, fit_next_stage, partial(apply_stage, margin_df, latest_stage)
            )
            trees += latest_stage
        scored_df = with_prediction(
            margin_df, tree_score(spark, latest_stage, features, _sigmoid, _MARGIN)
        )
        return BoostedModel(features, tuple(trees)), scored_df.drop(_MARGIN)

    def fit_until_stalled(
        self, training: TrainingSet, test_df: DataFrame, patience: int = PATIENCE
    ) -> tuple[BoostedModel, list[RoundLoss]]:
        """Fit with early stopping, ending when the test loss has not improved for ``patience`` consecutive rounds.

        Returns the model truncated to the best round and the losses of all rounds. The earliest possible stopping
        round is always known, so the trees up to it are trained first and then evaluated together in one pass.
        """
        columns = [*training.features, LABEL, WEIGHT]
        eval_dfs = [
            training.examples.select(columns),
            materialize(test_df.withColumn(WEIGHT, lit(1.0)).select(columns)),
        ]
        trees, margins, history, best_round = [], None, [], 1
        while remaining_rounds := min(best_round + patience, self.rounds) - len(trees):
            new_trees, margins = self._grow_stage(
                training, margins, len(trees), remaining_rounds
            )
            trees += new_trees
            losses = map_concurrently(
                test_df.sparkSession,
                lambda df: _compute_round_losses(df, trees, len(history)),
                eval_dfs,
            )
            history += map(RoundLoss, count(len(history) + 1), *losses)
            best_round = min(
                history, key=lambda round_loss: round_loss.test_loss
            ).round_no
        return BoostedModel(training.features, tuple(trees[:best_round])), history

    def drawn_weights(self, copies: np.ndarray, round_no: int) -> np.ndarray:
        """Return the number of copies of each example that are sampled for the given round."""
        return np.random.default_rng([self.seed, round_no, 0]).binomial(
            copies, self.row_share
        )

    def _stages(self, training: TrainingSet) -> Iterator[list[RegressionTree]]:
        margins = None
        for first_round in range(0, self.rounds, ROUNDS_PER_STAGE):
            new_trees, margins = self._grow_stage(
                training, margins, first_round, self.rounds - first_round
            )
            yield new_trees

    def _grow_stage(
        self,
        training: TrainingSet,
        prev_margins: np.ndarray | None,
        first_round: int,
        max_rounds: int,
    ) -> tuple[list[RegressionTree], np.ndarray]:
        """Return one stage of trees and the updated margins, so the next stage need not reapply all earlier trees."""
        if not 0 < training.size <= self.max_rows:
            raise ValueError(
                f"boosting takes 1 to {self.max_rows} training rows, not {training.size}"
            )
        broadcast_margins = _share(training.examples.sparkSession, prev_margins)
        rounds = range(first_round, first_round + min(max_rounds, ROUNDS_PER_STAGE))

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples = to_column_matrix(
                pa.Table.from_batches(batches).sort_by(EXAMPLE_ID).columns[1:]
            )
            margins = (
                broadcast_margins.value.copy()
                if first_round
                else np.zeros(examples.shape[1])
            )
            for round_no, tree in zip(rounds, self._grow(examples, margins, rounds)):
                fields = (*tree, margins if round_no == rounds[-1] else margins[:0])
                yield pa.record_batch(
                    [[field] for field in fields], [*RegressionTree._fields, "margins"]
                )

        train_df = training.examples.select(
            EXAMPLE_ID, *training.features, LABEL, WEIGHT
        )
        tree_table = (
            train_df.coalesce(1)
            .mapInArrow(fit_partition, f"{TREE_SCHEMA}, margins array<double>")
            .toArrow()
        )
        return trees_from_table(tree_table), tree_table["margins"][-1].values.to_numpy()

    def _grow(
        self, examples: np.ndarray, margins: np.ndarray, rounds: range
    ) -> Iterator[RegressionTree]:
        """Yield one tree per round, adding its leaf values to ``margins`` in place."""
        columns = examples[:-2]
        labels = examples[-2]
        copies = examples[-1].astype(np.int64)
        builder = (ValueTable if len(labels) > MANY_EXAMPLES else _ExactTreeBuilder)(
            columns
        )
        params = TreeParams(self.depth, self.min_leaf_weight, self.leaf_penalty)
        for round_no in rounds:
            shuffled_features = np.random.default_rng(
                [self.seed, round_no, 1]
            ).permutation(len(columns))
            features = shuffled_features[
                : max(1, int(self.feature_share * len(columns)))
            ]
            weights = self.drawn_weights(copies, round_no)
            probs = _sigmoid(margins)
            grad_hess = weights * (labels - probs + 1j * probs * (1 - probs))
            tree, leaves = builder.grow_tree(features, weights > 0, grad_hess, params)
            tree = tree._replace(step=self.rate * tree.step)
            margins += tree.step.take(leaves)
            yield tree


class _ExactTreeBuilder:
    """Builds trees row by row. Rounding errors accumulate across nodes, so it is only accurate on small datasets."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.by_value = np.argsort(columns, axis=1, kind="stable")

    def grow_tree(
        self,
        features: np.ndarray,
        sample_mask: np.ndarray,
        grad_hess: np.ndarray,
        params: TreeParams,
    ) -> tuple[RegressionTree, np.ndarray]:
        sorted_idx = self.by_value[features]
        tree = grow_tree(
            self.columns,
            features,
            sorted_idx[sample_mask[sorted_idx]].reshape(len(features), -1),
            grad_hess,
            params,
        )
        return tree, tree.leaves(self.columns)


def trees_from_table(table: pa.Table) -> list[RegressionTree]:
    """Deserialise one tree per row from the table's ``TREE_SCHEMA`` columns."""
    return [
        RegressionTree(*(field.values.to_numpy() for field in row))
        for row in zip(*map(table.column, RegressionTree._fields))
    ]


def _compute_round_losses(
    examples: DataFrame, trees: Sequence[RegressionTree], num_evaluated: int
) -> list[float]:
    """Return the loss after each tree, skipping the first ``num_evaluated``.

    ``examples`` must contain the feature, label and weight columns, in that order.
    """
    broadcast_trees = _share(examples.sparkSession, tuple(trees))

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = to_column_matrix(batch.columns)
            for label in np.unique(columns[-2]):
                class_columns = columns.compress(columns[-2] == label, axis=1)
                margins = _predict_margins(
                    broadcast_trees.value[:num_evaluated], class_columns
                )
                sums = []
                for tree in broadcast_trees.value[num_evaluated:]:
                    margins += tree.apply(class_columns)
                    sums.append(
                        (
                            len(sums),
                            label,
                            class_columns[-1]
                            @ np.logaddexp(0, (1 - 2 * label) * margins),
                            class_columns[-1].sum(),
                        )
                    )
                yield pa.record_batch(
                    list(map(list, zip(*sums))), ["no", "label", "loss", "weight"]
                )

    partial_sums_df = examples.mapInArrow(
        sum_losses, "no bigint, label double, loss double, weight double"
    )
    class_loss_df = partial_sums_df.groupBy("no", "label").agg(
        (F.sum("loss") / F.sum("weight")).alias("loss")
    )
    return [
        loss for _, loss in sorted(class_loss_df.groupBy("no").avg("loss").collect())
    ]


def _share(
    spark: SparkSession, state: Sequence[RegressionTree] | np.ndarray | None
) -> Broadcast:
    """Broadcast trees or margins. The trees' size is bounded by the rounds and depth, the margins' by ``max_rows``."""
    ship_library(spark)
    return spark.sparkContext.broadcast(state)


def _predict_margins(
    trees: Sequence[RegressionTree], columns: np.ndarray
) -> np.ndarray:
    encoder = RankEncoder.of_trees(trees, len(columns))
    return encoder.add_up(
        [encoder.pack(tree) for tree in trees], encoder.blocks(columns)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
