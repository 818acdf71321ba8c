"""Job output checks. Each is named after its job and validates the output folder against the rows the job returned."""

import csv
import json
from collections import Counter

import pyarrow.dataset as ds

from tests.brute_force import basics as b


def read_csv_rows(folder):
    rows = []
    for path in folder.glob("part-*"):
        with open(path, newline="") as file:
            rows += csv.DictReader(file)
    return rows


def count_labels(folder):
    documents = [
        json.loads(text) for path in folder.glob("part-*") if (text := path.read_text())
    ]
    return [
        sum(len(document[label]) for document in documents)
        for label in ("match", "distinct")
    ]


def _read_json(path):
    return json.loads(path.read_text())


def _assert_csv_matches(folder, rows, *columns):
    expected = Counter(
        tuple("" if row[name] is None else str(row[name]) for name in columns)
        for row in rows
    )
    assert (
        expected
        and Counter(
            tuple(row[name] for name in columns) for row in read_csv_rows(folder)
        )
        == expected
    )


def _assert_trained(model_dir):
    assert (
        _read_json(model_dir / "matcher.json")["blocking_recall"] >= 0.97
        and min(count_labels(model_dir / "labels")) > 0
    )


def probabilistic_dedupe_stores(folder, rows):
    _assert_csv_matches(
        folder / "stores/probabilistic_record_linkage",
        rows,
        "unique_id_l",
        "unique_id_r",
    )


probabilistic_link_stores = range_rule_dedupe_stores = probabilistic_dedupe_stores


def probabilistic_dedupe_publications(folder, rows):
    _assert_csv_matches(
        folder / "scored_pairs", rows, "unique_id_l", "unique_id_r", "gamma_title"
    )


def probabilistic_dedupe_titles(folder, rows):
    scores = [
        round(float(row["match_probability"]), 6)
        for row in read_csv_rows(folder / "scored_pairs")
    ]
    assert len(scores) > sum(score > 0.95 for score in scores) == len(rows)


def supervised_dedupe_stores(folder, rows):
    _assert_csv_matches(
        folder / "stores/supervised_deduplication",
        rows,
        "row_no",
        "store_name",
        "cluster_id",
    )
    assert [
        method["status"]
        for method in _read_json(folder / "stores/run.json")["methods"].values()
    ] == ["SUCCEEDED"]


def supervised_link_stores(folder, rows):
    for constraint, links in b.grouped(
        (row.link_constraint, row) for row in rows
    ).items():
        _assert_csv_matches(
            folder / "stores/supervised_deduplication" / constraint, links, "df1", "df2"
        )


def supervised_dedupe_publications(folder, rows):
    _assert_csv_matches(folder / "clusters", rows, "unique_id", "title", "cluster_id")
    _assert_trained(folder / "model")


def dedupe_with_canonical_records(folder, rows):
    _assert_csv_matches(
        folder / "clusters", rows, "unique_id", "cluster_id", "canonical_store_name"
    )
    _assert_trained(folder / "model")
    cluster_sizes = Counter(row.cluster_id for row in rows).values()
    assert _read_json(folder / "summary.json")["duplicate_sets"] == sum(
        size > 1 for size in cluster_sizes
    )


def gazetteer_match_offers(folder, rows):
    _assert_csv_matches(
        folder / "matches", rows, "source_file", "record_no", "cluster_id", "title"
    )
    _assert_trained(folder / "model")


def gazetteer_table_merge(folder, rows):
    assert set(_read_json(folder / "tables/manifest.json")) == {
        "messy",
        "gazetteer",
        "block_index",
    }
    assert _read_json(folder / "summary.json")["updated"] == sum(
        row.canonical_id is not None for row in rows
    )


def build_catalog_index(folder, rows):
    assert ds.dataset(folder / "block_index").count_rows() == len(rows)


def learn_blocking_predicates(folder, rows):
    saved_predicates = _read_json(folder / "predicates.json")["blocking_predicates"]
    assert [predicate["name"] for predicate in saved_predicates] == [
        row.predicate for row in sorted(rows)
    ]


def fit_store_linkage_model(folder, rows):
    assert _read_json(folder / "model/model.json")


score_citations_with_saved_model = fit_store_linkage_model


def active_labelling_session(folder, rows):
    assert sorted(
        int(row["queue_rank"]) for row in read_csv_rows(folder / "queue")
    ) == list(range(1, 21))
    assert (
        _read_json(folder / "model/matcher.json")["blocking_predicates"]
        and min(count_labels(folder / "labels")) > 0
    )


def link_labelling_session(folder, rows):
    num_answered = sum(row.answer in ("match", "distinct") for row in rows)
    assert sum(
        count_labels(folder / "labels")
    ) > num_answered and "corpus_size" in _read_json(folder / "model/matcher.json")


def ingest_csv_uploads(folder, rows):
    cells_by_record = b.grouped(
        (row[:2], (row.column_name, row.field_value or ""))
        for row in sorted(rows, key=lambda r: r[:3])
    )
    written_records = Counter()
    for path in folder.glob("records/layout=*/part-*"):
        with open(path, newline="") as file:
            header, *records = csv.reader(file)
        written_records.update(
            tuple(zip(header, record, strict=True)) for record in records
        )
    assert written_records == Counter(map(tuple, cells_by_record.values()))


def unblocked_fuzzy_dedupe(folder, rows):
    assert _read_json(folder / "summary.json")["pairs_scored"] in map(
        b.pairs_of, range(100, 1000)
    )


def learn_similarity_blocking(folder, rows):
    saved_predicates = _read_json(folder / "predicates.json")["index_predicates"]
    assert {row[2:4] for row in rows} == set(
        enumerate(
            map("{column}:{measure}{bound}".format_map, saved_predicates), start=1
        )
    )


def resolve_invoice_articles(folder, rows):
    _assert_csv_matches(
        folder / "clusters",
        rows,
        "invoice_no",
        "description",
        "cluster_id",
        "canonical_description",
    )
    _assert_trained(folder / "model")


def progressive_recall_by_budget(folder, rows):
    pairs = read_csv_rows(folder / "comparisons")
    assert sorted(int(pair["place"]) for pair in pairs) == list(
        range(1, max(rows).comparisons + 1)
    )
    assert sum(pair["is_match"] == "true" for pair in pairs) == max(rows).matches_found


def centroid_merge_tree(folder, rows):
    clusters = {
        int(row["unique_id"]): int(row["cluster_id"])
        for row in read_csv_rows(folder / "clusters")
    }
    assert clusters == b.components(
        clusters, [(row.group_l, row.group_r) for row in rows if row.applied]
    )
