"""Tests for the Arrow batch size sent to Python workers in streaming queries."""

import pyarrow as pa

from entitylink.streaming.state import create_state_session


def test_state_session_limits_arrow_batch_size_without_affecting_caller_session(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    def get_max_batch_size(session):
        return max(
            session.range(5_000, numPartitions=1)
            .mapInArrow(get_batch_sizes, "size long")
            .collect()
        )["size"]

    assert (
        get_max_batch_size(create_state_session(spark)),
        get_max_batch_size(spark),
    ) == (1_000, 5_000)
