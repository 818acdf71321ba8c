"""File utilities for small documents, such as requests and models, on any Hadoop-compatible file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a regular file exists at `location`."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path in `directory` matches a glob pattern."""
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory)
    file_system, path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    return len(file_system.globStatus(path) or []) > 0


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the file and subdirectory names in `directory`, non-recursively."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def get_total_bytes(spark: SparkSession, *directories: str) -> int:
    """Return the total size in bytes of all files under `directories`, recursively."""
    resolved = (_get_filesystem_and_path(spark, directory) for directory in directories)
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in resolved
    )


def is_within_dir(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether `location` is `directory` or a path under it."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, directory).rstrip('/')}/"
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI so that equivalent paths compare equal."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_json(spark: SparkSession, location: str) -> dict | list:
    """Read a JSON document from a single file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: dict) -> None:
    """Write a JSON document to a temporary file and rename it, so that readers never see a partial write."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    hadoop = spark._jvm.org.apache.hadoop.fs
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document, indent=1).encode()))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, path, options)


def make_dir(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a fully written directory to `destination`, which must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, destination)
    if file_system.exists(path) or not file_system.rename(
        _get_filesystem_and_path(spark, source)[1], path
    ):
        raise FileExistsError(f"Could not rename {source} to {destination}.")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
