"""Single user-facing entry point: submit a file in Offline mode to retrain, or in Online mode to score."""

from __future__ import annotations

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from clicksieve.jobs.loading import append_lines, export_table
from clicksieve.jobs.scoring import PREDICTIONS_TABLE, publish_predictions, score_batch
from clicksieve.jobs.training import train_and_save
from clicksieve.models.store import load_model
from clicksieve.schema import PREDICTION, SCORE_LAYOUT, TRAIN_LAYOUT
from clicksieve.sources import files
from clicksieve.sources.csv_files import read_uploads
from clicksieve.sources.scratch import materialize, scratch_scope
from clicksieve.sources.tables import BatchId
from clicksieve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Expected file layout for each submission mode.
MODE_LAYOUTS = {"Offline": TRAIN_LAYOUT, "Online": SCORE_LAYOUT}

TRAINED = "trained"
SCORED = "scored"
SKIPPED = "skipped"
FAILED = "failed"


class SubmissionResult(NamedTuple):
    """Result of a submission. ``model_upload_id`` identifies the submission that trained the scoring model."""

    upload_id: int
    action: str
    input_rows: int = 0
    model_upload_id: int | None = None
    predicted_downloads: int | None = None
    note: str = ""

    @property
    def status(self) -> str:
        return "done" if self.action in (TRAINED, SCORED) else self.action


class SubmissionProcessor:
    """Processes submissions sequentially and records their results in a journal in the warehouse.

    Scoring uses the model at ``initial_model_location`` until a submission has trained a new one.
    """

    def __init__(self, warehouse: Warehouse, initial_model_location: str | None = None):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.initial_model_location = initial_model_location or warehouse.model_location
        self.journal = self._read_journal()

    def submit(
        self,
        upload_id: int,
        mode: str | None,
        csv_location: str | None,
        table_name: str | None,
    ) -> SubmissionResult:
        """Load a file into the named table, then retrain or score on the full table.

        Idempotent per ``upload_id``: a completed submission returns its recorded result, and an incomplete one
        resumes without loading its file twice. To recover from an interruption, replay all submissions in the
        same order. Failures are recorded and re-raised.
        """
        completed_results = {
            result.upload_id: result
            for result in self.journal
            if result.action != FAILED
        }
        if upload_id in completed_results:
            return completed_results[upload_id]
        try:
            with scratch_scope(self.spark):
                result = self._handle(upload_id, mode, csv_location, table_name)
        except Exception as error:
            self._record(SubmissionResult(upload_id, FAILED, note=str(error)))
            raise
        self._record(result)
        return result

    def _handle(
        self,
        upload_id: int,
        mode: str | None,
        csv_location: str | None,
        table_name: str | None,
    ) -> SubmissionResult:
        layout = MODE_LAYOUTS.get(mode)
        if not (layout and csv_location and table_name):
            return SubmissionResult(
                upload_id,
                SKIPPED,
                note="it needs the mode Offline or Online, a file and a table name",
            )
        batch = BatchId.upload(upload_id)
        lines = read_uploads(self.spark, csv_location, layout, upload_id)
        valid_count, rejected_count = lines.tally()
        if not valid_count:
            self.warehouse.quarantine(layout, table_name).append(
                lines.rejected(), batch
            )
            return SubmissionResult(
                upload_id,
                SKIPPED,
                note=f"the file has no good line and {rejected_count} rejected ones",
            )
        append_lines(self.warehouse, lines, table_name, batch)
        clicks = materialize(export_table(self.warehouse, layout, table_name))
        return (
            self._train(upload_id, clicks)
            if layout is TRAIN_LAYOUT
            else self._score(upload_id, clicks)
        )

    def _train(self, upload_id: int, clicks: DataFrame) -> SubmissionResult:
        run = train_and_save(clicks, self.warehouse.model_location)
        return SubmissionResult(
            upload_id,
            TRAINED,
            run.data.split.total_rows,
            note=f"hard AUC {run.metrics.hard_auc}",
        )

    def _score(self, upload_id: int, clicks: DataFrame) -> SubmissionResult:
        model_upload_id = next(
            (
                entry.upload_id
                for entry in reversed(self.journal)
                if entry.action == TRAINED
            ),
            None,
        )
        model_location = (
            self.initial_model_location
            if model_upload_id is None
            else self.warehouse.model_location
        )
        model = load_model(self.spark, model_location)
        predictions_df = publish_predictions(
            score_batch(clicks, model), self.warehouse.table(PREDICTIONS_TABLE)
        )
        row_count, predicted_downloads = predictions_df.agg(
            count("*"), count_if(col(PREDICTION) == 1)
        ).first()
        return SubmissionResult(
            upload_id, SCORED, row_count, model_upload_id, predicted_downloads
        )

    def _read_journal(self) -> list[SubmissionResult]:
        journal_dir = self.warehouse.journal_location
        file_names = [
            name
            for name in files.list_names(self.spark, journal_dir)
            if name.endswith(".json")
        ]
        return [
            SubmissionResult(
                **json.loads(files.read_text(self.spark, f"{journal_dir}/{name}"))
            )
            for name in file_names
        ]

    def _record(self, result: SubmissionResult) -> None:
        entry_path = f"{self.warehouse.journal_location}/{len(self.journal):09d}.json"
        files.create_text(self.spark, entry_path, json.dumps(result._asdict()))
        self.journal.append(result)
        logger.info("submission %d %s: %s", result.upload_id, result.status, result)
