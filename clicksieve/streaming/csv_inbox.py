"""Streams over incoming CSV files for ingestion, scoring and model quality monitoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from clicksieve.functions.calendar import click_date
from clicksieve.jobs.loading import append_lines
from clicksieve.jobs.scoring import score_uploads
from clicksieve.models.store import load_model
from clicksieve.operators.evaluation import OUTCOMES, count_outcomes
from clicksieve.schema import (
    LINE_NO,
    PREDICTION_COLUMNS,
    QUARANTINE_SCHEMA,
    SCORE_LAYOUT,
    TRAIN_LAYOUT,
    UPLOAD_ID,
    build_schema,
)
from clicksieve.session import run_concurrently
from clicksieve.sources.csv_files import (
    parse_scanned_lines,
    scan_files,
    parse_upload_id,
)
from clicksieve.sources.tables import BatchId, MergeRule
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.base import (
    MAX_BYTES_PER_BATCH,
    FileSourceStream,
    CompleteUploadStream,
)

_SCORED_LINE_COLUMNS = (UPLOAD_ID, LINE_NO, *PREDICTION_COLUMNS)
_DAILY_SCHEMA = (
    "click_date date, tp bigint, fp bigint, tn bigint, fn bigint, hard_auc double"
)
_HARD_AUC_SQL = (
    "(try_divide(sum(tp), sum(tp + fn)) + try_divide(sum(tn), sum(tn + fp))) / 2"
)
_DAILY_METRICS_RULE = MergeRule(
    ["click_date"],
    {**{name: f"sum({name})" for name in OUTCOMES}, "hard_auc": _HARD_AUC_SQL},
)


class TrainingFileStream(FileSourceStream):
    """Ingests labelled files, appending valid lines to ``clicks`` and rejected lines to ``quarantine``."""

    def __init__(self, warehouse: Warehouse, name: str = "training_log"):
        super().__init__(warehouse, name)
        self.clicks = warehouse.click_table(TRAIN_LAYOUT, name)
        self.quarantine = warehouse.quarantine(TRAIN_LAYOUT, name)

    def result(self) -> DataFrame:
        return self.clicks.read()

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return scan_files(
            reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH), input_dir
        )

    def process(self, df: DataFrame, batch: BatchId) -> None:
        append_lines(
            self.warehouse, parse_scanned_lines(df, TRAIN_LAYOUT), self.name, batch
        )


class CsvUploadStream(CompleteUploadStream):
    """Base class for CSV streams. Each file is a separate upload unless its path identifies it as part of one."""

    def read(self, patterns: list[str]) -> DataFrame:
        return scan_files(self.spark.read, patterns)

    def upload_spans(self, paths: Sequence[str]) -> Mapping[str, tuple[int, int]]:
        return {
            path: (upload_id, upload_id)
            for path in paths
            if (upload_id := parse_upload_id(path)) is not None
        }


class ScoringFileStream(CsvUploadStream):
    """Scores unlabelled files and appends the results to ``predictions``. Count features are computed per file.

    The model is reloaded for every micro-batch, so a retrained model is picked up without a restart.
    """

    def __init__(
        self, warehouse: Warehouse, model_path: str, name: str = "file_predictions"
    ):
        super().__init__(warehouse, name)
        self.model_location = model_path
        self.predictions = warehouse.table(name, build_schema(*_SCORED_LINE_COLUMNS))
        self.quarantine = warehouse.table(f"{name}_quarantine", QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        return self.predictions.read()

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        parsed_lines = parse_scanned_lines(df, SCORE_LAYOUT)

        def write_predictions() -> None:
            scored_df = score_uploads(
                parsed_lines.good(), load_model(self.spark, self.model_location)
            )
            self.predictions.append(scored_df.select(*_SCORED_LINE_COLUMNS), batch)

        run_concurrently(
            self.spark,
            write_predictions,
            lambda: self.quarantine.append(parsed_lines.rejected(), batch),
        )


class DailyQualityStream(CsvUploadStream):
    """Scores each labelled file independently and maintains a confusion matrix per click date in ``days``."""

    def __init__(
        self, warehouse: Warehouse, model_path: str, name: str = "daily_quality"
    ):
        super().__init__(warehouse, name)
        self.model_location = model_path
        self.days = warehouse.merged_table(name, _DAILY_SCHEMA, _DAILY_METRICS_RULE)

    def result(self) -> DataFrame:
        return self.days.read()

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        scored_df = score_uploads(
            parse_scanned_lines(df, TRAIN_LAYOUT).good(),
            load_model(self.spark, self.model_location),
        )
        self.days.merge(
            _DAILY_METRICS_RULE(
                count_outcomes(
                    scored_df.withColumn("click_date", click_date()), ["click_date"]
                )
            ),
            batch,
        )
