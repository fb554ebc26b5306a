"""The random forest used for serving, stored as a node table and evaluated as a native column expression."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, expr, lit, when

from clicksieve.functions.numbers import sql_double
from clicksieve.models import newton_trees
from clicksieve.models.bagging import BaggedModel
from clicksieve.models.base import with_prediction
from clicksieve.models.pipelines import FittedPipeline
from clicksieve.schema import MODEL_FEATURES
from clicksieve.session import create_small_df
from clicksieve.sources.scratch import scratch_path, scratch_scope

LEAF = "leaf"
NODE_SCHEMA = "tree_no bigint, node_no bigint, feature string, threshold double, download_share double"

# A forest is evaluated as a single expression that Spark must compile. Larger ones are served as Spark ML pipelines.
MAX_NODES = 20_000

_SPARK_ML_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >
"""


class Node(NamedTuple):
    """A tree node. The root is 1; node n routes values at or below its threshold to 2n and greater ones to 2n + 1."""

    tree_no: int
    node_no: int
    feature: str
    threshold: float
    download_share: float


@dataclass(frozen=True)
class Forest:
    """A random forest that scores a row as the mean ``download_share`` of the leaves it reaches."""

    nodes: tuple[Node, ...]
    features: tuple[str, ...] = MODEL_FEATURES

    def __post_init__(self):
        if not 0 < len(self.nodes) <= MAX_NODES:
            raise ValueError(
                f"a forest in service needs between 1 and {MAX_NODES} nodes"
            )
        required_keys = {(node.tree_no, 1) for node in self.nodes}
        for node in self.nodes:
            if node.feature in self.features:
                required_keys |= {
                    (node.tree_no, 2 * node.node_no),
                    (node.tree_no, 2 * node.node_no + 1),
                }
            elif node.feature != LEAF:
                raise ValueError(
                    f"the forest tests the unknown feature {node.feature!r}"
                )
        if missing_keys := required_keys - self._by_position.keys():
            raise ValueError("tree {} lacks node {}".format(*min(missing_keys)))

    @classmethod
    def from_pipeline(
        cls, spark: SparkSession, fitted_pipeline: FittedPipeline
    ) -> Forest:
        with scratch_scope(spark):
            rows = (
                _read_spark_ml_nodes(spark, fitted_pipeline)
                .limit(MAX_NODES + 1)
                .collect()
            )
        if len(rows) > MAX_NODES:
            raise ValueError(f"a forest in service may have at most {MAX_NODES} nodes")
        saved_nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in rows}

        def convert_subtree(
            tree_no: int, saved_id: int, node_no: int
        ) -> Iterator[Node]:
            node = saved_nodes[tree_no, saved_id]
            downloads = sum(node.impurityStats[1:])
            clicks = sum(node.impurityStats)
            download_rate = downloads / clicks if clicks else 0.0
            if node.leftChild < 0:
                yield Node(tree_no, node_no, LEAF, 0.0, download_rate)
                return
            feature = fitted_pipeline.features[node.split.featureIndex]
            threshold = node.split.leftCategoriesOrThreshold[0]
            yield Node(tree_no, node_no, feature, threshold, download_rate)
            yield from convert_subtree(tree_no, node.leftChild, 2 * node_no)
            yield from convert_subtree(tree_no, node.rightChild, 2 * node_no + 1)

        tree_ids = {tree_no for tree_no, _ in saved_nodes}
        return cls(
            tuple(
                sorted(
                    node
                    for tree_no in tree_ids
                    for node in convert_subtree(tree_no, 0, 1)
                )
            ),
            fitted_pipeline.features,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.nodes, NODE_SCHEMA)

    def predict(self, df: DataFrame) -> DataFrame:
        tree_exprs = [
            self._walk(root, lambda leaf: sql_double(leaf.download_share))
            for root in self._roots
        ]
        return with_prediction(
            df, expr(f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}")
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``base_probability``, the additive per-feature ``contributions``, and ``main_reason``.

        Each split on the decision path attributes the change in ``download_share`` to its split feature. The main
        reason is the feature with the most negative contribution (the first on ties), or null if none is negative.
        """
        tree_contribs = [
            self._credits(root, [0.0] * len(self.features)) for root in self._roots
        ]
        leaf_index_cols = {
            f"_leaf_{i}": expr(
                self._walk(root, lambda leaf: str(list(leaf_contribs).index(leaf)))
            )
            for i, (root, leaf_contribs) in enumerate(zip(self._roots, tree_contribs))
        }

        def build_contribution_col(feature_idx: int) -> Column:
            values_by_col = {
                col_name: [contribs[feature_idx] for contribs in leaf_contribs.values()]
                for col_name, leaf_contribs in zip(leaf_index_cols, tree_contribs)
            }
            terms = [
                f"array({', '.join(map(sql_double, values))})[{col_name}]"
                for col_name, values in values_by_col.items()
                if any(values)
            ]
            return expr(" + ".join(["0D", *terms])) / len(tree_contribs)

        explained_df = df.withColumns(leaf_index_cols).select(
            *df.columns,
            lit(
                sum(root.download_share for root in self._roots) / len(tree_contribs)
            ).alias("base_probability"),
            array(*map(build_contribution_col, range(len(self.features)))).alias(
                "contributions"
            ),
        )
        min_contrib = array_min("contributions")
        min_feature = lit(list(self.features))[
            array_position("contributions", min_contrib) - 1
        ]
        return explained_df.withColumn(
            "main_reason", when(min_contrib < 0, min_feature)
        )

    @cached_property
    def _by_position(self) -> dict[tuple[int, int], Node]:
        return {(node.tree_no, node.node_no): node for node in self.nodes}

    @property
    def _roots(self) -> list[Node]:
        return [node for node in self.nodes if node.node_no == 1]

    def _children(self, node: Node) -> list[Node]:
        return [
            self._by_position[node.tree_no, 2 * node.node_no + offset]
            for offset in (0, 1)
        ]

    def _credits(
        self, node: Node, path_contribs: list[float]
    ) -> dict[Node, list[float]]:
        """Map each leaf under ``node`` to the per-feature contributions accumulated along its decision path."""
        if node.feature == LEAF:
            return {node: path_contribs}
        leaf_contribs = {}
        for child in self._children(node):
            child_contribs = list(path_contribs)
            child_contribs[self.features.index(node.feature)] += (
                child.download_share - node.download_share
            )
            leaf_contribs |= self._credits(child, child_contribs)
        return leaf_contribs

    def _walk(self, root: Node, leaf_to_sql: Callable[[Node], str]) -> str:
        """Build a SQL expression that evaluates to the ``leaf_to_sql`` value of the leaf a row reaches."""

        def node_to_sql(node: Node) -> str:
            if node.feature == LEAF:
                return leaf_to_sql(node)
            left_sql, right_sql = map(node_to_sql, self._children(node))
            return f"CASE WHEN `{node.feature}` <= {sql_double(node.threshold)} THEN {left_sql} ELSE {right_sql} END"

        # Repeat the expression so that subexpression elimination compiles each tree into its own method. A single
        # method for all trees would be too large for the JVM to optimise, and about five times slower.
        return "greatest({0}, {0})".format(node_to_sql(root))


def to_bagged_model(
    spark: SparkSession, forest: FittedPipeline | BaggedModel
) -> BaggedModel:
    """Convert a fitted random forest of any size to array-backed trees, which score without a vector per row."""
    if isinstance(forest, BaggedModel):
        return forest
    with scratch_scope(spark):
        nodes_df = _read_spark_ml_nodes(spark, forest).select("treeID", "nodeData.*")
        node_table = nodes_df.selectExpr(
            "treeID",
            "id",
            f"if(leftChild < 0, {newton_trees.LEAF}, split.featureIndex) AS feature",
            "if(leftChild < 0, 0D, split.leftCategoriesOrThreshold[0]) AS threshold",
            "greatest(leftChild, 0) AS lower",
            "greatest(rightChild, 0) AS upper",
            "coalesce(try_divide(get(impurityStats, 1), impurityStats[0] + get(impurityStats, 1)), 0D) AS step",
        ).toArrow()
    _, node_ids, *fields = (
        column.to_numpy()
        for column in node_table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    root_idx = np.flatnonzero(node_ids == 0)
    return BaggedModel(
        forest.features,
        tuple(
            map(
                newton_trees.RegressionTree,
                *(np.split(field, root_idx[1:]) for field in fields),
            )
        ),
    )


def _read_spark_ml_nodes(
    spark: SparkSession, fitted_pipeline: FittedPipeline
) -> DataFrame:
    """Save the classifier and read back its nodes. The saved model is the only public source of their class counts."""
    if [type(stage) for stage in fitted_pipeline.pipeline.stages[1:]] != [
        RandomForestClassificationModel
    ]:
        raise ValueError(
            "only an assembler and a random forest can be turned into a table of nodes"
        )
    model_path = scratch_path(spark, "forest")
    fitted_pipeline.classifier.save(model_path)
    return spark.read.schema(_SPARK_ML_NODE_SCHEMA).parquet(f"{model_path}/data")
