"""Spark session setup, the shared working directory, and lineage truncation that tolerates executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName("entitylink").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="entitylink-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory, for use when the caller specifies no output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to the shared directory. Use instead of `materialize` for iterative state.

    A checkpoint retains its plan's size estimate, which every join multiplies. After a few iterations the estimate
    has millions of digits and query planning stalls, whereas reading a written table resets the statistics.
    """
    spark = rows.sparkSession
    location = new_output_path(spark, "table")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages: the shuffle partition count, but at least one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or "0"
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def repartition_fixed(
    rows: DataFrame, *cols: Column | str, row_count: int = 0
) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions.

    AQE sizes partitions by input bytes, which leaves too few tasks for stages dominated by pair generation.
    An estimated `row_count` raises the partition count as needed for each partition to be sorted in memory.
    """
    return rows.repartition(
        max(parallelism(rows.sparkSession), row_count // ROWS_PER_TASK), *cols
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few in-memory rows, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], schema=to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run a few independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item using `run_concurrently`."""
    return run_concurrently(spark, *[partial(func, item) for item in items])


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, tables)
