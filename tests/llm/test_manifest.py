import random

import pytest
from pyspark.sql import functions as F

from entitylink.llm.bitmap_rank import build_rank_index, with_ranks
from entitylink.llm.manifest import MerkleLayout, Manifest
from entitylink.runtime import create_small_dataframe, stored
from tests.llm.brute_force import root_from_proof, leaf_digest, merkle_manifest
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, table

LAYOUT = MerkleLayout(("doc_id", "text", "source"), "source", fan_out=3)


def expected_manifest(rows):
    return merkle_manifest(
        [(row[2], row[0], leaf_digest(row)) for row in rows], LAYOUT.fan_out
    )


def test_ranks_match_sort_order_for_dense_and_sparse_ids(spark):
    rng = random.Random(1)
    boundary_ids = [
        -(2**63),
        -4097,
        -4096,
        -65,
        -64,
        -1,
        0,
        63,
        64,
        4095,
        4096,
        2**63 - 1,
    ]
    groups = {
        "dense": list(range(-70, 9000)),
        "edges": boundary_ids,
        "sparse": sorted(rng.sample(range(2**60), 300)),
    }
    ids_df = create_small_dataframe(
        spark,
        [(name, n) for name, ids in groups.items() for n in ids],
        "group string, doc_id long",
    )
    index = stored(build_rank_index(ids_df))
    missing_keys = [("edges", 1), ("edges", 200), ("edges", 10**9), ("other", 0)]
    actual = with_ranks(
        ids_df.union(create_small_dataframe(spark, missing_keys, ids_df.schema)), index
    ).collect()
    expected = {
        (name, n): rank for name, ids in groups.items() for rank, n in enumerate(ids)
    }
    assert {row[:2]: row.rank for row in actual} == expected | dict.fromkeys(
        missing_keys
    )
    assert index.filter("group = 'dense'").count() == 4


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """Return rows and their manifest.

    The groups cover a single leaf, one full set of siblings, a full tree plus one leaf, and every kind of sort-key tie.
    """
    sizes = {None: 2, "": 1, "Z": 3, "a": 28, "～": 9, "😀": 4}
    ids = iter(random.Random(2).sample(range(-9000, 9000), 200))
    rows = [
        (next(ids), f"text {n}", group)
        for group, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (next(ids), text, "odd") for text in [*EDGE_CASE_TEXTS, "-", "long " * 300_000]
    ]
    rows += [(n, text, "ties") for n in (None, 5) for text in ("same", "same", "other")]
    rows += [(n, "alone", "ties") for n in (4, 6, 64, -1)]
    return rows, Manifest.write(
        table(spark, rows), str(tmp_path_factory.mktemp("manifest")), LAYOUT
    )


def test_root_and_proofs_match_brute_force(spark, dataset):
    rows, manifest = dataset
    root, leaves = expected_manifest(rows)
    first_leaf_by_key = {leaf[:2]: leaf for leaf in reversed(leaves)}
    results = manifest.verify(table(spark, rows)).collect()
    assert manifest.root == root and all(
        row.verified and row.root == row.folded_root == root for row in results
    )
    actual = [
        (row.doc_id, row.leaf, row.subroot, list(map(tuple, row.proof)))
        for row in results
    ]
    assert sorted(actual, key=repr) == sorted(
        (first_leaf_by_key[leaf[:2]] for leaf in leaves), key=repr
    )


def test_reloaded_manifest_verifies_intact_rows_and_rejects_modified_or_unknown_rows(
    spark, dataset
):
    rows, saved_manifest = dataset
    manifest = Manifest.load(spark, saved_manifest.location)
    inputs = [
        (4, "alone", "ties"),
        (5, "forged", "ties"),
        (6, None, "ties"),
        (7, "alone", "ties"),
        (64, "alone", "new"),
    ]
    results = by_id(manifest.verify(table(spark, inputs)))
    assert manifest == saved_manifest and [row.verified for row in results] == [
        True,
        False,
        False,
        False,
        False,
    ]
    stored_digests = [
        min(leaf_digest(row) for row in rows if row[::2] == (n, "ties"))
        for n in (4, 5, 6)
    ]
    assert [row.leaf for row in results] == [*stored_digests, None, None]
    assert (
        results[2].folded_root
        == root_from_proof(leaf_digest(inputs[2]), results[2].proof)
        != manifest.root
    )


def test_audit_and_manifest_diff_detect_removed_added_and_altered_rows(
    spark, dataset, tmp_path
):
    rows, manifest = dataset
    moved = rows[3]
    added = [(6, "alone", "ties"), (-(2**63), None, "new"), (2**63 - 1, "", None)]
    updated_rows = [*rows, *added, (5, "forged", "ties"), (*moved[:2], "a")]
    for removed in (
        rows[0],
        moved,
        (None, "same", "ties"),
        (5, "same", "ties"),
        (-1, "alone", "ties"),
    ):
        updated_rows.remove(removed)
    expected = {key: (1, 0, "removed") for key in (rows[0][0], None, -1)} | {
        row[0]: (0, 1, "added") for row in added
    }
    expected |= {key: (1, 1, "altered") for key in (5, moved[0])}
    updated_manifest = Manifest.write(table(spark, updated_rows), str(tmp_path), LAYOUT)
    for changes_df in (
        manifest.audit(table(spark, updated_rows)),
        updated_manifest.changes_since(spark, manifest),
    ):
        assert {row.doc_id: row[1:] for row in changes_df.collect()} == expected
    assert updated_manifest.changes_since(spark, updated_manifest).isEmpty()
    assert manifest.audit(table(spark, [])).agg(F.sum("n_removed")).first()[0] == len(
        rows
    )
    with pytest.raises(ValueError, match="different columns"):
        updated_manifest.changes_since(
            spark, Manifest(manifest.location, MerkleLayout(), manifest.root)
        )


def test_single_row_root_equals_leaf_digest(spark, tmp_path):
    docs = table(spark, [(1, "text", None)])
    manifest = Manifest.write(docs, str(tmp_path), LAYOUT)
    (row,) = manifest.verify(docs.withColumn("rank", F.lit(0))).collect()
    assert (
        row.leaf == row.subroot == row.root == leaf_digest((1, "text", None))
        and row.proof == []
        and row.verified
    )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    manifest = Manifest.write(table(spark, []), str(tmp_path), LAYOUT)
    assert manifest.root is None and manifest.verify(table(spark, [])).collect() == []
    assert [
        row.verified for row in manifest.verify(table(spark, [(1, "text")])).collect()
    ] == [False]
    assert manifest.audit(table(spark, [(1, "text")])).collect() == [(1, 0, 1, "added")]
