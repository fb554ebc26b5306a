"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class ManagedFolder:
    """A uniquely named folder under ``parent``. The library only ever deletes managed folders.

    As a context manager, it returns its path and deletes the folder on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._own(spark, unique_child_path(parent, prefix))

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> str:
        """Create the folder, register it for deletion on application exit, and return its path."""
        self._system.mkdirs(self._hadoop_path)
        self._system.deleteOnExit(self._hadoop_path)
        return self.path

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self.remove()

    def _own(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.name = path.rpartition("/")[2]
        self._system, self._hadoop_path = _resolve_path(spark, path)


class ManagedCheckpoint(ManagedFolder):
    """Checkpoints ``df`` and manages the resulting checkpoint folder."""

    def __init__(self, df: DataFrame):
        self.rows = df.checkpoint()
        self._own(
            df.sparkSession,
            self.rows._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )


def unique_child_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves the same way in every application."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in a folder that matches a glob pattern, or None."""
    fs, path = _resolve_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(path)
    return (
        f"{folder}/{matches[len(matches) - 1].getPath().getName()}" if matches else None
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    return read_file(spark, location).decode()


def read_file(spark: SparkSession, location: str) -> bytes:
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically. Fails if it already exists."""
    temp_path = unique_child_path(location.rpartition("/")[0], ".draft")
    fs, path = _resolve_path(spark, temp_path)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, location)


def read_folder(spark: SparkSession, folder: str) -> dict[str, bytes]:
    """Recursively read a small folder into a mapping of relative path to file content."""
    contents = {}
    for name in list_names(spark, folder):
        fs, path = _resolve_path(spark, f"{folder}/{name}")
        if fs.getFileStatus(path).isDirectory():
            contents |= {
                f"{name}/{subpath}": data
                for subpath, data in read_folder(spark, f"{folder}/{name}").items()
            }
        else:
            contents[name] = read_file(spark, f"{folder}/{name}")
    return contents


def write_folder(
    spark: SparkSession, folder: str, contents: Mapping[str, bytes]
) -> None:
    """Write a mapping of relative path to file content to a new folder. The inverse of ``read_folder``."""
    for name, data in contents.items():
        if ".." in name.split("/"):
            raise ValueError(f"{name} lies outside its folder")
        create_file(spark, f"{folder}/{name}", data)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def swap_in(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite ``target`` with the fully written file ``source`` in a single rename."""
    fs, target_path = _resolve_path(spark, target)
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(_resolve_path(spark, source)[1], target_path, options)


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, location: str):
    path = _get_hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
