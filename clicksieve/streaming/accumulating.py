"""Stateful streams whose results accumulate across uploads.

The input is Parquet files of unlabelled clicks with an ``upload_id``. Uploads that arrive together are processed in
ascending order. A late upload, or a late part of one, is processed after everything that arrived before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, when

from clicksieve.jobs.scoring import score_uploads
from clicksieve.models.store import load_model
from clicksieve.operators.blocking import count_clicks_by_ip
from clicksieve.operators.cleaning import filter_complete_clicks
from clicksieve.operators.counts import (
    COUNT_MERGE_RULE,
    COUNT_TABLE_KEY,
    COUNT_TABLE_SCHEMA,
    build_count_table,
)
from clicksieve.operators.features import with_model_features
from clicksieve.operators.stacking import union_all
from clicksieve.schema import PREDICTION_COLUMNS, SCORE_LAYOUT, UPLOAD_ID, build_schema
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize, materialize_partitions
from clicksieve.sources.tables import BatchId, MergeRule
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.base import CompleteUploadStream

MIN_CLICKS_TO_BLOCK = 20
MIN_FLAGGED_SHARE_TO_BLOCK = 0.9

_BLOCK_STATUS_SCHEMA = "ip long, upload_id long, clicks long, flagged long, blocked boolean, first_blocked_upload_id long"

# Totals increase monotonically, so an IP's latest block status is the row with the most clicks.
_LATEST_BLOCK_STATUS_RULE = MergeRule(
    ["ip"],
    {
        name: f"max_by({name}, clicks)"
        for name in (
            UPLOAD_ID,
            "clicks",
            "flagged",
            "blocked",
            "first_blocked_upload_id",
        )
    },
)


class UploadScoringStream(CompleteUploadStream):
    """Base class for streams that score complete uploads with the currently saved model."""

    def __init__(self, warehouse: Warehouse, model_path: str, name: str):
        super().__init__(warehouse, name)
        self.model_location = model_path

    def read(self, patterns: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            build_schema(*SCORE_LAYOUT.fields, UPLOAD_ID)
        ).option("recursiveFileLookup", "true")
        return filter_complete_clicks(reader.parquet(*patterns))

    def upload_spans(self, paths: Sequence[str]) -> Mapping[str, tuple[int, int]]:
        df = self.read(list(map(files.escape_glob, paths))).select(
            "_metadata.file_path", UPLOAD_ID
        )
        id_ranges = (
            df.groupBy("file_path").agg(F.min(UPLOAD_ID), F.max(UPLOAD_ID)).collect()
        )
        return {unquote(path): (min_id, max_id) for path, min_id, max_id in id_ranges}


class CumulativeScoringStream(UploadScoringStream):
    """Appends scored uploads to ``predictions``, using the cumulative click counts maintained in ``counts``."""

    def __init__(
        self,
        warehouse: Warehouse,
        model_path: str,
        name: str = "cumulative_predictions",
    ):
        super().__init__(warehouse, model_path, name)
        self.predictions = warehouse.table(
            name, build_schema(UPLOAD_ID, *PREDICTION_COLUMNS)
        )
        self.counts = warehouse.merged_table(
            f"{name}_counts", COUNT_TABLE_SCHEMA, COUNT_MERGE_RULE
        )

    def result(self) -> DataFrame:
        return self.predictions.read()

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        new_counts_df = materialize(build_count_table(df, by=[UPLOAD_ID]))
        # Commit predictions before counts, so a retry never scores with stored counts that already include this step.
        if not self.predictions.holds(batch):
            features_df = with_model_features(
                df,
                by=[UPLOAD_ID],
                counts=materialize(self._counts_to_date(new_counts_df)),
            )
            scored_df = load_model(self.spark, self.model_location).predict(features_df)
            self.predictions.append(
                scored_df.select(UPLOAD_ID, *PREDICTION_COLUMNS), batch
            )
        self.counts.merge(COUNT_MERGE_RULE(new_counts_df), batch)

    def _counts_to_date(self, new_counts_df: DataFrame) -> DataFrame:
        existing_df = self.counts.read_keys(new_counts_df.select(*COUNT_TABLE_KEY))
        running_window = Window.partitionBy(*COUNT_TABLE_KEY).orderBy(
            asc_nulls_first(UPLOAD_ID)
        )
        combined_df = new_counts_df.unionByName(existing_df, allowMissingColumns=True)
        return combined_df.withColumn(
            "clicks", F.sum("clicks").over(running_window)
        ).filter(col(UPLOAD_ID).isNotNull())


class BlockListStream(UploadScoringStream):
    """Maintains running totals per IP in ``verdicts``, blocking and unblocking IPs as their totals change.

    An IP is blocked while it has at least ``min_clicks`` clicks and at least ``min_flagged_share`` of them
    are flagged. ``upload_id`` is the last upload that contained the IP.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        model_path: str,
        name: str = "block_list",
        min_clicks: int = MIN_CLICKS_TO_BLOCK,
        min_flagged_share: float = MIN_FLAGGED_SHARE_TO_BLOCK,
    ):
        super().__init__(warehouse, model_path, name)
        self.min_clicks = min_clicks
        self.min_flagged_share = Fraction(min_flagged_share).limit_denominator(10_000)
        self.verdicts = warehouse.merged_table(
            name, _BLOCK_STATUS_SCHEMA, _LATEST_BLOCK_STATUS_RULE
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        scored_df = score_uploads(df, load_model(self.spark, self.model_location))
        counts_by_upload = materialize_partitions(
            count_clicks_by_ip(scored_df, [UPLOAD_ID]), UPLOAD_ID
        )
        step_ids = {upload_id: batch.step(upload_id) for upload_id in counts_by_upload}
        pending_dfs = [
            counts_df
            for upload_id, counts_df in counts_by_upload.items()
            if not self.verdicts.holds(step_ids[upload_id])
        ]
        if pending_dfs:
            for upload_id, status_df in materialize_partitions(
                self._verdicts_after_each_upload(union_all(pending_dfs)), UPLOAD_ID
            ).items():
                self.verdicts.merge(status_df, step_ids[upload_id])

    def _verdicts_after_each_upload(self, counts_df: DataFrame) -> DataFrame:
        existing_df = self.verdicts.read_keys(counts_df.select("ip")).drop(
            UPLOAD_ID, "blocked"
        )
        running_window = Window.partitionBy("ip").orderBy(asc_nulls_first(UPLOAD_ID))
        totals_df = counts_df.unionByName(
            existing_df, allowMissingColumns=True
        ).withColumns(
            {name: F.sum(name).over(running_window) for name in ("clicks", "flagged")}
        )
        clicks = col("clicks")
        min_share = self.min_flagged_share
        is_blocked = (clicks >= self.min_clicks) & (
            col("flagged") * min_share.denominator >= clicks * min_share.numerator
        )
        first_blocked_id = F.min(
            coalesce("first_blocked_upload_id", when(is_blocked, col(UPLOAD_ID)))
        ).over(running_window)
        return totals_df.select(
            "ip",
            UPLOAD_ID,
            "clicks",
            "flagged",
            is_blocked.alias("blocked"),
            first_blocked_id.alias("first_blocked_upload_id"),
        ).filter(col(UPLOAD_ID).isNotNull())
