"""Base classes for file source streams, with support for backfilling from stored uploads."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from clicksieve.schema import UPLOAD_ID
from clicksieve.sources import files
from clicksieve.sources.scratch import scratch_path, scratch_scope
from clicksieve.sources.tables import BatchId
from clicksieve.sources.warehouse import Warehouse

# Soft limit on how much of a backlog is processed at once. A larger upload is still processed in full.
MAX_BYTES_PER_BATCH = 256 * 2**30

REPLAY_DELIVERIES = 2

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FileSourceStream(ABC):
    """Incrementally updates tables from the files that arrive in an input directory.

    Spark checkpoints each micro-batch's file list under the stream's ``name``, and each table records the
    micro-batches it has committed. A restart retries the unfinished micro-batch, and no table commits it twice.

    Files must be fully written before they are moved into the input directory. A multi-file upload must be moved
    in as a single directory.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stream's main output table."""

    @abstractmethod
    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return a streaming DataFrame over the files in ``input_dir``."""

    @abstractmethod
    def process(self, df: DataFrame, batch: BatchId) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def watch(self, input_dir: str, interval: str = "1 minute") -> StreamingQuery:
        """Start the stream and poll for new files every ``interval`` until it is stopped."""
        return self._start(input_dir, processingTime=interval)

    def drain(self, input_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self._start(input_dir, availableNow=True).awaitTermination()

    def replay(
        self, upload_dirs: Mapping[int, str], num_batches: int = REPLAY_DELIVERIES
    ) -> None:
        """Backfill by moving scratch upload directories into a new input directory in batches, in upload ID order."""
        input_dir = scratch_path(self.spark, "inbox")
        files.make_folder(self.spark, input_dir)
        upload_ids = sorted(upload_dirs)
        batch_size = max(1, math.ceil(len(upload_ids) / num_batches))
        for start in range(0, len(upload_ids), batch_size):
            for upload_id in upload_ids[start : start + batch_size]:
                files.move(
                    self.spark,
                    upload_dirs[upload_id],
                    f"{input_dir}/{UPLOAD_ID}={upload_id}",
                )
            self.drain(input_dir)

    def _start(self, input_dir: str, **trigger_options) -> StreamingQuery:
        stream_df = self.source(
            self.spark.readStream.option("recursiveFileLookup", "true"), input_dir
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.warehouse.stream_location(self.name)
        )
        return (
            writer.foreachBatch(self._process_in_scope)
            .trigger(**trigger_options)
            .start()
        )

    def _process_in_scope(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(df, BatchId(f"stream {self.name}", batch_id))


class CompleteUploadStream(FileSourceStream):
    """Base class for streams that must process all files of an upload together.

    Spark's micro-batch size limit could split an upload across batches. Instead, each micro-batch only lists the new
    files, which are then processed in steps of about ``bytes_per_step`` aligned to upload boundaries.
    """

    bytes_per_step = MAX_BYTES_PER_BATCH

    @abstractmethod
    def read(self, patterns: list[str]) -> DataFrame:
        """Read the files that match the glob patterns."""

    @abstractmethod
    def upload_spans(self, paths: Sequence[str]) -> Mapping[str, tuple[int, int]]:
        """Return the min and max upload ID per file. Omitted files must not share an upload with any other file."""

    @abstractmethod
    def apply(self, df: DataFrame, batch: BatchId) -> None:
        """Process one step of a micro-batch. Implementations must be idempotent."""

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return (
            reader.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .load(input_dir)
            .select("path", "length")
        )

    def process(self, df: DataFrame, batch: BatchId) -> None:
        for step_index, paths in enumerate(self._steps(dict(df.collect()))):
            with scratch_scope(self.spark):
                self.apply(
                    self.read(list(map(files.escape_glob, paths))),
                    batch.step(step_index),
                )

    def _steps(self, file_sizes: Mapping[str, int]) -> Iterator[list[str]]:
        """Yield groups of file paths in ascending upload order, splitting only at upload boundaries."""
        id_ranges = (
            self.upload_spans(list(file_sizes))
            if sum(file_sizes.values()) > self.bytes_per_step
            else {}
        )
        step_paths = []
        step_bytes = 0
        max_seen_id = -math.inf
        for path in sorted(
            file_sizes, key=lambda path: (id_ranges.get(path, ()), path)
        ):
            min_id, max_id = id_ranges.get(path, (math.inf, -math.inf))
            if (
                step_paths
                and step_bytes + file_sizes[path] > self.bytes_per_step
                and min_id > max_seen_id
            ):
                yield step_paths
                step_paths, step_bytes = [], 0
            step_paths.append(path)
            step_bytes = step_bytes + file_sizes[path]
            max_seen_id = max(max_seen_id, max_id)
        if step_paths:
            yield step_paths
