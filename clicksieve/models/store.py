"""Save and load models of any type.

Each model is stored as a single Parquet file, so one rename replaces it atomically and a failed save leaves the
previous model intact. Externally created models can also be loaded: a forest node table or a saved Spark ML pipeline.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.models.bagging import BaggedModel
from clicksieve.models.base import Model
from clicksieve.models.boosting import BoostedModel, trees_from_table
from clicksieve.models.forest import MAX_NODES, NODE_SCHEMA, Forest, Node
from clicksieve.models.linear import LinearModel
from clicksieve.models.newton_trees import TREE_SCHEMA, RegressionTree
from clicksieve.models.pipelines import FittedPipeline
from clicksieve.schema import MODEL_FEATURES
from clicksieve.session import create_small_df
from clicksieve.sources import files
from clicksieve.sources.scratch import scratch_path, scratch_scope

MODEL_FILE = "model.parquet"

_LINEAR_SCHEMA = "means array<double>, scales array<double>, weights array<double>, intercept double, objective double"
_PIPELINE_SCHEMA = "path string, content binary"
_TREE_MODEL_CLASSES = {"boosted_trees": BoostedModel, "bagged_trees": BaggedModel}

# Each model type writes the metadata columns plus its own. Reading with the combined schema loads any type in one scan.
_METADATA_SCHEMA = "kind string, model_id string, feature_order array<string>"
_MODEL_FILE_SCHEMA = ", ".join(
    [
        _METADATA_SCHEMA,
        NODE_SCHEMA,
        f"tree struct<{TREE_SCHEMA}>",
        _LINEAR_SCHEMA,
        _PIPELINE_SCHEMA,
    ]
)


class StoredModel(NamedTuple):
    """A loaded model and its ID. ``model_id`` is unique per save, and None for externally created models."""

    model: Model
    model_id: str | None


def save_model(spark: SparkSession, model: Model, path: str) -> str:
    """Save a model and its feature order, overwriting any existing model, and return the new model ID."""
    kind, model_df = _serialize_model(spark, model)
    model_id = uuid4().hex
    metadata = {
        "kind": kind,
        "model_id": model_id,
        "feature_order": list(model.features),
    }
    with files.ManagedFolder(spark, path, "_staging") as staging_dir:
        output_df = model_df.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        output_df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(staging_dir)
        files.swap_in(
            spark,
            files.find_last_match(spark, staging_dir, "part-*"),
            f"{path}/{MODEL_FILE}",
        )
    return model_id


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model at ``path`` for scoring. The stored format determines the model class."""
    return load_stored_model(spark, path).model


def load_stored_model(spark: SparkSession, path: str) -> StoredModel:
    if files.exists(spark, f"{path}/{MODEL_FILE}"):
        path = f"{path}/{MODEL_FILE}"
    elif files.exists(spark, f"{path}/stages"):
        return StoredModel(_load_pipeline(spark, path), None)
    model_df = spark.read.schema(_MODEL_FILE_SCHEMA).parquet(path)
    # Collecting one row past the node limit is enough to reject an oversized external table.
    table = (
        model_df if path.endswith(MODEL_FILE) else model_df.limit(MAX_NODES + 1)
    ).toArrow()
    if not table.num_rows:
        raise ValueError(f"{path} holds no model")
    kind, model_id, feature_order = (column[0].as_py() for column in table.columns[:3])
    features = tuple(feature_order or MODEL_FEATURES)

    def select_rows(*names: str) -> list[tuple]:
        return list(zip(*(table[name].to_pylist() for name in names)))

    if kind in _TREE_MODEL_CLASSES:
        trees = pa.Table.from_struct_array(table.sort_by("tree_no")["tree"])
        model = _TREE_MODEL_CLASSES[kind](features, tuple(trees_from_table(trees)))
    elif kind == "linear":
        model = LinearModel(
            features,
            *select_rows("means", "scales", "weights", "intercept", "objective")[0],
        )
    elif kind == "pipeline":
        with scratch_scope(spark):
            pipeline_dir = scratch_path(spark, "pipeline")
            files.write_folder(
                spark, pipeline_dir, dict(select_rows("path", "content"))
            )
            model = _load_pipeline(spark, pipeline_dir)
    else:
        model = Forest(
            tuple(sorted(Node(*row) for row in select_rows(*Node._fields))), features
        )
    return StoredModel(model, model_id)


def _serialize_model(spark: SparkSession, model: Model) -> tuple[str, DataFrame]:
    if isinstance(model, Forest):
        return "forest", model.to_frame(spark)
    for kind, model_type in _TREE_MODEL_CLASSES.items():
        if isinstance(model, model_type):
            return kind, _trees_to_df(spark, model.trees)
    if isinstance(model, LinearModel):
        return "linear", create_small_df(spark, [astuple(model)[1:]], _LINEAR_SCHEMA)
    if isinstance(model, FittedPipeline):
        with scratch_scope(spark):
            pipeline_dir = scratch_path(spark, "pipeline")
            model.pipeline.save(pipeline_dir)
            return "pipeline", create_small_df(
                spark, files.read_folder(spark, pipeline_dir).items(), _PIPELINE_SCHEMA
            )
    raise TypeError(f"cannot store a {type(model).__name__}")


def _trees_to_df(spark: SparkSession, trees: Sequence[RegressionTree]) -> DataFrame:
    """Return one row per tree. Trees are broadcast because millions of nodes exceed the task message size limit."""
    broadcast_trees = spark.sparkContext.broadcast([tree._asdict() for tree in trees])
    schema = StructType.fromDDL(f"tree_no long, tree struct<{TREE_SCHEMA}>")

    def generate_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_no in batch["id"].to_pylist():
                yield pa.record_batch(
                    [[tree_no], [broadcast_trees.value[tree_no]]],
                    schema=to_arrow_schema(schema),
                )

    return spark.range(len(trees), numPartitions=1).mapInArrow(
        generate_tree_batches, schema
    )


def _load_pipeline(spark: SparkSession, path: str) -> FittedPipeline:
    return FittedPipeline(PipelineModel.read().session(spark).load(path))
