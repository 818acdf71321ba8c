"""Tests for job storage: round trips, reruns and partially failed commits."""

import json

import pytest
from pyspark.sql.types import StructType
from entitylink.jobs.inputs import load_packaged_config
from entitylink.jobs.labels import read_label_files
from entitylink.operators.classifier import PairClassifier
from entitylink.operators.features import Field
from entitylink.operators.predicates import Predicate
from entitylink.plans.matcher import Matcher
from entitylink.runtime import (
    materialize,
    get_shared_dir,
    create_small_dataframe,
    stored,
)
from entitylink.sources import label_files
from entitylink.sources.csv_uploads import read_uploads, parse_upload_cells
from entitylink.sources.files import qualify_path
from entitylink.sources.tables import (
    partition_by_hash,
    read_table,
    read_written_csv,
    write_csv,
    write_partitioned,
)
from tests.brute_force.files import Files
from tests.comparing import assert_same_rows

NAME_PREFIX = Predicate.of("p", "name", "prefix")
NAME_MATCHER = Matcher(
    PairClassifier((Field("name"),), -8, {"name_sim": 12}), predicates=(NAME_PREFIX,)
)


def test_checkpoints_are_written_to_shared_dir(spark):
    assert materialize(spark.range(5)).count() == 5
    assert spark.sparkContext.getCheckpointDir().startswith(
        qualify_path(spark, get_shared_dir(spark))
    )


def test_stored_resets_inflated_size_estimates(spark, capsys):
    df = spark.range(10_000).selectExpr("id", "id AS other")
    stored(df.join(df.toDF("id", "b"), "id").join(df.toDF("id", "c"), "id")).explain(
        "cost"
    )
    assert "KiB" in capsys.readouterr().out


def test_write_csv_round_trips_and_overwrites_previous_output(spark, tmp_path):
    rows = list(
        enumerate(
            [
                " pad ",
                'a "b"',
                "x\r\ny\rz\n",
                "back\\",
                "#",
                ",",
                "null",
                '\\"',
                None,
                "中🛒",
            ]
        )
    )
    df = create_small_dataframe(spark, rows, "n int, text string")
    for output_df in (df.limit(2), df):
        write_csv(output_df, str(tmp_path / "out"))
    assert_same_rows(read_written_csv(spark, str(tmp_path / "out"), df.schema), rows)


@pytest.mark.parametrize("target", ["notes [old]", "notes [old]/todo.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes [old]").mkdir()
    (tmp_path / "notes [old]" / "todo.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes [old]" / "todo.txt").read_text() == "keep"


def test_hash_partitioning_colocates_equal_values(spark, tmp_path):
    written_df = write_partitioned(
        spark.range(500).selectExpr("id % 40 AS v"),
        partition_by_hash("v", 4),
        str(tmp_path),
    )
    assert (
        written_df.count(),
        written_df.distinct().count(),
        len(list(tmp_path.glob("partition_no=*"))),
    ) == (500, 40, 4)


def test_files_can_be_read_as_uploads(spark, tmp_path):
    (tmp_path / "a.csv").write_text('k,size\n1,6.9" wide\n2,"x\ny"\n')
    cells_df = parse_upload_cells(read_uploads(spark, str(tmp_path)), "key").select(
        "record_no", "column_name", "field_value"
    )
    assert_same_rows(
        cells_df,
        [
            (1, "key", "1"),
            (1, "size", '6.9" wide'),
            (2, "key", "2"),
            (2, "size", "x\ny"),
        ],
    )


@pytest.mark.parametrize(
    "last, is_split",
    [('6.9" wide,"a ""b"", c"', True), ('6.9" wide,"two\nlines"', False)],
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, last, is_split
):
    (tmp_path / "large.csv").write_text("k,v\n" + f'1,"{"x" * 1000}"\n' * 10_000 + last)
    df = read_table(spark, str(tmp_path / "large.csv"))
    assert (df.rdd.getNumPartitions() > 1, df.count()) == (is_split, 10_001)


def test_unreadable_label_files_are_reported(spark, odd_dir, brute_force, tmp_path):
    read_label_files(spark, odd_dir, str(tmp_path))
    skipped_df = read_written_csv(
        spark, str(tmp_path / "skipped_files"), "file_id bigint"
    )
    assert {row.file_id for row in skipped_df.collect()} == brute_force(
        Files, odd_dir
    ).skipped_files


def test_python_fallback_only_receives_label_files_spark_cannot_parse(
    spark, monkeypatch
):
    valid_json = '{"match": [{"__value__": [{"name": "a"}, {"name": "b"}]}]}'

    def fallback_spy(texts, fallback=label_files._without_repeated_keys):
        assert valid_json not in texts.to_pylist()
        return fallback(texts)

    monkeypatch.setattr(
        label_files, "_without_repeated_keys", lambda texts: fallback_spy(texts)
    )
    # These suffixes are deliberately malformed; some close the JSON array that wraps each file during parsing.
    malformed = [
        None,
        "",
        valid_json[:-1],
        *(valid_json + suffix for suffix in ("x", "]", ", {}", ',"0"]', valid_json)),
    ]
    parseable = [valid_json, f"\n{valid_json}\n", '{"match": [], ' + valid_json[1:]]
    documents_df = create_small_dataframe(
        spark, enumerate(parseable + malformed), "number int, json_text string"
    )
    parsed_df = label_files.parse_documents(
        documents_df, StructType.fromDDL("name string")
    )
    assert_same_rows(
        label_files.extract_labelled_pairs(parsed_df, ["number"]).select(
            "number", "r.name"
        ),
        enumerate("bbb"),
    )


def test_matcher_save_load_round_trip(spark, tmp_path):
    for matcher in (
        Matcher.from_dict(load_packaged_config("store_matcher")),
        NAME_MATCHER,
    ):
        matcher.save(spark, str(tmp_path))
        assert Matcher.load(spark, str(tmp_path)) == matcher
