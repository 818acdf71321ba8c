"""Helpers for stateful streaming queries and their output tables.

State is looked up by key, so the cost of a micro-batch depends on the keys it touches, not on the total state size.
Spark commits state together with the stream offsets. Tables are outputs: each batch writes its changes to a new
partition, and snapshots save readers from scanning the full history. There is no watermark, because late rows must
never be dropped.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from entitylink.functions.columns import column
from entitylink.operators.ordering import top_per_group
from entitylink.runtime import union_all
from entitylink.sources.files import get_total_bytes, exists, make_dir, list_dir, rename

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_SETTINGS = {
    # The default store keeps all state on the heap and copies it for every batch.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because a watermark could drop rows between them. No watermark is used.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # A Python worker buffers output and state until an Arrow batch is full, and one row holds an entire block.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}
# Snapshot after the minimum batch count once their total size reaches the last snapshot's, and always at the maximum.
FEWEST_BATCHES_PER_SNAPSHOT = 8
MOST_BATCHES_PER_SNAPSHOT = 1_000
_BATCH_COLUMN = "micro_batch"


def create_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for stateful streams with the caller's config plus `STATE_SETTINGS`. `spark` is not modified."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | STATE_SETTINGS).items():
        if initial_conf.get(name) != value and (
            name not in initial_conf or session.conf.isModifiable(name)
        ):
            session.conf.set(name, value)
    return session


def read_file_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can only stream a single file if its path is a glob pattern.
    parent, name = location.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}")


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that calls `process_batch` on each micro-batch's new and updated rows.

    The query checkpoints under `location`. With a trigger `interval` such as "1 minute" it runs indefinitely;
    otherwise it stops after processing all available data.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{location}/_progress")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per micro-batch. Its stream's checkpoint is kept in the same directory.

    Each partition is written to a staging path and then renamed, so it is published atomically and exactly once.

    With a `key`, rows are upserts and the highest `version` wins: by default, the most recently added. Keyed tables
    take snapshots as they grow. Old partitions are retained, since downstream streams may still need to read them.
    """

    spark: SparkSession
    location: str
    key: Sequence[str] = ()
    version: Sequence[str] = (_BATCH_COLUMN,)

    def follow(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        interval: str | None = None,
        get_partition_id: Callable[[int], int] = int,
    ) -> StreamingQuery:
        """Write each micro-batch's new and updated rows, applying the optional batch `transform` first.

        `get_partition_id` maps a batch ID to a partition ID, and must return the same ID when the batch is replayed.
        """
        start_id = self._starts()[-1]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if exists(
                self.spark,
                path := self._partition(
                    partition_id := start_id + get_partition_id(batch_id)
                ),
            ):
                # A replayed batch must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                self._publish(transform(batch_df) if transform else batch_df, path)
            if self.key and self._is_snapshot_due():
                self._publish(
                    self._latest(self._recent()),
                    f"{self._snapshots}/{_BATCH_COLUMN}={partition_id}",
                )

        return for_each_batch(stream_df, write_batch, self.state_folder(), interval)

    def start_over(self) -> None:
        """Make the next `follow` reprocess its stream from the beginning, with empty state.

        `current` returns the existing data until the first batch of that run is published and replaces all of it.
        """
        make_dir(
            self.spark,
            f"{self.location}/_starts/{_BATCH_COLUMN}={max(self.numbers(), default=-1) + 1}",
        )

    def state_folder(self) -> str:
        """Return the state directory used since the last `start_over`. Files added there need an underscore prefix."""
        return (
            f"{self.location}/_starts/{_BATCH_COLUMN}={start_id}"
            if (start_id := self._starts()[-1])
            else self.location
        )

    def add(self, partition_id: int, df: DataFrame) -> None:
        """Write a partition directly, unless it already exists."""
        if not exists(self.spark, path := self._partition(partition_id)):
            self._publish(df, path)

    def numbers(self) -> list[int]:
        """Return the partition IDs in ascending order."""
        return self._numbers_in(self.location)

    def batch(self, partition_id: int) -> DataFrame:
        """Read a single partition."""
        return self.spark.read.parquet(self._partition(partition_id))

    def rows(self) -> DataFrame:
        """Read all rows from all partitions."""
        return self.spark.read.parquet(self.location).drop(_BATCH_COLUMN)

    def has_batches(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self.numbers())

    def current(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key. `key_filter` may drop entire keys before the shuffle."""
        return self._latest(key_filter(self._recent())).drop(_BATCH_COLUMN)

    def as_stream(self, schema: StructType | None = None) -> DataFrame:
        """Read the table as a stream via `create_state_session`. `schema` is required until the first batch exists."""
        make_dir(self.spark, self.location)
        reader = create_state_session(self.spark).readStream.schema(
            schema or self.rows().schema
        )
        return reader.option("recursiveFileLookup", True).parquet(self.location)

    @property
    def _snapshots(self) -> str:
        return f"{self.location}/_snapshots"

    def _partition(self, partition_id: int) -> str:
        return f"{self.location}/{_BATCH_COLUMN}={partition_id}"

    def _publish(self, df: DataFrame, location: str) -> None:
        staging_path = f"{location.rsplit('/', 1)[0]}/_drafts/{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        rename(self.spark, staging_path, location)

    def _numbers_in(self, directory: str) -> list[int]:
        names = list_dir(self.spark, directory) if exists(self.spark, directory) else []
        return sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(f"{_BATCH_COLUMN}=")
        )

    def _starts(self) -> list[int]:
        return [0, *self._numbers_in(f"{self.location}/_starts")]

    def _recent_folders(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of newer partitions, since the last reset."""
        partition_ids = self.numbers()
        start_id = max(set(self._starts()).intersection(partition_ids), default=0)
        snapshot_ids = [
            id_ for id_ in self._numbers_in(self._snapshots)[-1:] if id_ >= start_id
        ]
        newer_ids = [
            id_
            for id_ in partition_ids
            if id_ > max(snapshot_ids, default=start_id - 1)
        ]
        return [
            f"{self._snapshots}/{_BATCH_COLUMN}={id_}" for id_ in snapshot_ids
        ], list(map(self._partition, newer_ids))

    def _recent(self) -> DataFrame:
        snapshot, partitions = self._recent_folders()
        newer_dfs = (
            [self.spark.read.option("basePath", self.location).parquet(*partitions)]
            if partitions
            else []
        )
        return union_all([*map(self.spark.read.parquet, snapshot), *newer_dfs])

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_per_group(
            df, self.key, [column(name).desc() for name in self.version], 1
        )

    def _is_snapshot_due(self) -> bool:
        snapshot, partitions = self._recent_folders()
        if (
            not FEWEST_BATCHES_PER_SNAPSHOT
            <= len(partitions)
            < MOST_BATCHES_PER_SNAPSHOT
        ):
            return len(partitions) >= MOST_BATCHES_PER_SNAPSHOT
        return get_total_bytes(self.spark, *partitions) >= get_total_bytes(
            self.spark, *snapshot
        )
