"""Utilities for small control files on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def require_unused_paths(spark: SparkSession, *targets: str) -> None:
    """Fail fast if any output path is an existing file or a non-empty folder."""
    for target in targets:
        if list_names(spark, target):
            raise FileExistsError(f"{target} is in use; choose a new output folder")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def read_json(spark: SparkSession, file: str) -> dict:
    """Load a JSON document."""
    return json.loads(read_text(spark, file))


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, file: str, document: dict) -> None:
    """Save a JSON document as a new file."""
    write_text(spark, file, json.dumps(document))


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    folder, _, name = file.rpartition("/")
    temp_file = f"{folder}/_{name}.{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_file)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_file, file)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, source), _resolve_hadoop_path(
        spark, target
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(target)


class OwnedFolder:
    """A uniquely named folder that only this run writes to and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        name = f"{prefix}{uuid.uuid4().hex}"
        self.draft = f"{parent}/.{name}"
        self._revealed = f"{parent}/{name}"

    def reveal(self) -> None:
        """Publish the hidden staging folder, ``draft``, by renaming it to its final path."""
        move(self._spark, self.draft, self._revealed)

    def remove(self) -> None:
        """Delete the published folder."""
        fs, path = _resolve_hadoop_path(self._spark, self._revealed)
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
