"""Test incremental clustering results, per-batch cost and snapshots. All test data is synthetic."""

import random
import uuid
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from entitylink.plans.similarity_rule import SimilarityRule
from entitylink.streaming import clusters, state
from entitylink.streaming.state import (
    BatchTable,
    read_file_stream,
    create_state_session,
)
from tests.brute_force import basics as b
from tests.comparing import assert_same_rows

RULE = SimilarityRule(("venue",), "title", 0.9)
SCHEMA = pa.schema({"key": pa.int64(), "venue": pa.string(), "title": pa.string()})


class PaperStreamHarness:
    """Test harness that feeds papers to an incremental clusterer through a file stream."""

    def __init__(self, spark, base_dir):
        self._folder, self._held = base_dir / "papers", {}
        self._folder.mkdir()
        self.stream = read_file_stream(
            create_state_session(spark),
            str(self._folder),
            "key long, venue string, title string",
        )
        self.clusters = clusters.IncrementalClusterer(
            spark, f"{base_dir}/clusters", RULE, "key", lambda df: df
        )

    def deliver(self, rows):
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
        )
        pq.write_table(table, self._folder / f"{uuid.uuid4().hex}.parquet")
        self._held |= {row[0]: row for row in rows if row[0] is not None}

    def absorb(self, rows):
        """Ingest and cluster `rows`, then return the block state operator's progress metrics."""
        self.deliver(rows)
        self.clusters.admit(self.stream).awaitTermination()
        query = self.clusters.cluster()
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    def expected(self):
        blocks = b.grouped(
            (row[1], row) for row in self._held.values() if None not in row
        )
        pairs = (pair for rows in blocks.values() for pair in combinations(rows, 2))
        links = [
            (x[0], y[0])
            for x, y in pairs
            if round(b.jaro_winkler(x[2], y[2]), 6) >= RULE.threshold
        ]
        return b.components(self._held, links).items()


def test_clusters_stay_correct_when_blocks_exceed_state_limits(
    spark, tmp_path, monkeypatch
):
    """The last batch merges two clusters per venue. Blocks overflow immediately, gradually or due to a long title."""
    monkeypatch.setattr(clusters, "MAX_HELD_RECORDS", 5)
    monkeypatch.setattr(clusters, "MAX_HELD_CHARACTERS", 200)
    keys = iter(random.Random(1).sample(range(2**62, 2**62 + 99), 99))
    seed_titles = ["abcdefghijkl", "abcdefghwxyz"]
    bridge_title = "abcdefghijyz"
    venues = ["small", "sudden", "gradual", "long", None]
    first_batch = [
        (venue, title)
        for venue in venues
        for title in [*seed_titles, seed_titles[0], None]
    ] + [("sudden", "editorial")] * 4
    second_batch = (
        [("gradual", "editorial")] * 2
        + [("long", "very " * 50)]
        + [(venue, bridge_title) for venue in venues]
    )
    batches = [
        [(next(keys), *row) for row in rows] for rows in (first_batch, second_batch)
    ]
    harness = PaperStreamHarness(spark, tmp_path)
    cluster_counts = []
    for rows in batches:
        harness.absorb([*rows, *batches[0][:3], (None, "small", bridge_title)])
        assert_same_rows(harness.clusters.members(), harness.expected())
        cluster_counts.append(
            len({dict(harness.expected())[key] for key, *_ in batches[0]})
        )
    assert cluster_counts[0] - cluster_counts[1] == 4


def test_micro_batch_avoids_table_scans_and_has_constant_cost_as_state_grows(
    spark, tmp_path, monkeypatch
):
    harness = PaperStreamHarness(spark, tmp_path)
    metrics = []
    with monkeypatch.context() as patch:
        patch.delattr(BatchTable, "current")
        for keys in (range(100), range(100, 1000)):
            harness.absorb(
                [(key, f"venue {key // 5}", f"{key % 2} paper") for key in keys]
            )
            progress = harness.absorb(
                [(-keys.stop - i, f"venue {i}", "0 papers") for i in range(3)]
            )
            accesses = (
                progress.customMetrics["rocksdbGetCount"]
                + progress.customMetrics["rocksdbPutCount"]
            )
            metrics.append((progress.numRowsTotal, accesses))
    (initial_state_rows, accesses), (final_state_rows, final_accesses) = metrics
    assert (
        final_state_rows == 10 * initial_state_rows
        and 0 < final_accesses == accesses < initial_state_rows
    )
    assert_same_rows(harness.clusters.members(), harness.expected())


def test_snapshot_reads_skip_older_batches_and_preserve_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "FEWEST_BATCHES_PER_SNAPSHOT", 2)
    harness = PaperStreamHarness(spark, tmp_path)
    table = BatchTable(spark, f"{tmp_path}/latest", ["key"])
    history = []
    for batch_id in range(5):
        rows = [
            (key, "venue", f"version {batch_id}")
            for key in range(batch_id, batch_id + 3)
        ]
        harness.deliver(rows)
        table.follow(harness.stream).awaitTermination()
        history += rows
        assert_same_rows(table.current(), {row[0]: row for row in history}.values())
    scanned_partitions = {
        path.split("/latest/")[1].rsplit("/", 1)[0]
        for path in table.current().inputFiles()
    }
    assert scanned_partitions == {"_snapshots/micro_batch=3", "micro_batch=4"}

    replica = BatchTable(spark, f"{tmp_path}/copy")
    replica.follow(table.as_stream()).awaitTermination()
    assert_same_rows(replica.rows(), history)
