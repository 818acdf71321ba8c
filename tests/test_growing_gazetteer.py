"""Tests for the gazetteer in the state store: hot-key pagination, idempotent replay and per-batch cost."""

import hashlib
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from entitylink.streaming import state_index
from entitylink.streaming.state_index import StateIndex
from tests.comparing import assert_same_rows, collect_rows

ARRIVAL_SCHEMA = pa.schema(
    [("key", pa.int64()), ("week", pa.int64()), ("name", pa.string())]
)


def make_name(number):
    return hashlib.md5(str(number).encode()).hexdigest()


def deliver(base_dir, rows):
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(ARRIVAL_SCHEMA.names, row)) for row in rows], ARRIVAL_SCHEMA
        ),
        base_dir / "draft",
    )
    (base_dir / "draft").rename(base_dir / f"in/{uuid.uuid4().hex}.parquet")


def test_hot_key_is_paginated_and_step_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_index, "RECORDS_PER_PAGE", 20)
    entries = spark.range(1000).selectExpr(
        "IF(id % 3 > 0, -1, id % 50) AS key", "struct(id) AS record"
    )
    steps = [(0, 0, 10), (1, 10, 30), (2, 30, 900), (2, 30, 900), (3, 900, 1000)]
    for run_steps in (steps[:3], steps[3:]):
        with StateIndex(spark, str(tmp_path), entries.schema) as index:
            for step, start, end in run_steps:
                assert_same_rows(
                    index.get(step, entries),
                    collect_rows(entries.filter(f"record.id < {start}")),
                )
                index.add(
                    step, entries.filter(f"record.id >= {start} AND record.id < {end}")
                )
    assert (
        spark.read.parquet(f"{tmp_path}/answers")
        .selectExpr("max(size(records))")
        .first()[0]
        <= 40
    )
