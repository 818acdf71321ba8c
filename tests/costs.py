"""Helpers for measuring the disk usage of Spark workloads."""

from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from entitylink.runtime import get_shared_dir


def measure_disk_usage(
    spark: SparkSession, func: Callable[[], object]
) -> tuple[object, int]:
    """Call `func` and return its result and the total bytes of the shuffle files, checkpoints and tables it added."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    directories = [
        *block_manager.localDirsString(),
        urlparse(get_shared_dir(spark)).path,
    ]

    def list_paths() -> set[Path]:
        return {
            path for directory in directories for path in Path(directory).rglob("*")
        }

    existing_paths, result = list_paths(), func()
    return result, sum(map(_size, list_paths() - existing_paths))


def _size(path: Path) -> int:
    """Return the file size in bytes, or 0 for a directory or missing file (Spark may delete files at any time)."""
    try:
        return path.stat().st_size if path.is_file() else 0
    except FileNotFoundError:
        return 0
