"""Test that searching a persisted index matches a direct search without shuffling the index."""

import re

import pytest

from entitylink.jobs.store_pairs import store_matcher
from entitylink.jobs.store_records import load_cleaned_listings
from entitylink.plans import gazetteer_index
from entitylink.plans.gazetteer_index import GazetteerIndex
from entitylink.sources.files import read_json, write_json
from tests.brute_force import basics as b
from tests.brute_force.stores import Stores
from tests.comparing import assert_same_rows, get_executed_plan


@pytest.fixture
def search(spark, odd_dir, brute_force, tmp_path):
    """Return a function that builds a registry index, reopens it as an unregistered table and verifies a search."""

    def search_and_verify(condition="true"):
        registry_df = load_cleaned_listings(spark, odd_dir, "registry_stores")
        stores_df = load_cleaned_listings(spark, odd_dir)
        GazetteerIndex.build(
            store_matcher(spark), registry_df, "unique_id", str(tmp_path)
        )
        layout = read_json(spark, f"{tmp_path}/entries/_layout.json")
        write_json(
            spark,
            f"{tmp_path}/entries/_layout.json",
            {**layout, "table": f"{layout['table']}_elsewhere"},
        )
        query_df = stores_df.filter(condition)
        matches_df = (
            GazetteerIndex.open(spark, str(tmp_path))
            .search(query_df, 0.5)
            .select("id_l", "id_r", "score")
        )
        keys = {row.unique_id for row in query_df.collect()}
        links = brute_force(Stores, odd_dir).link_many_to_many()
        assert_same_rows(
            matches_df,
            [
                link
                for link in b.greedy_links(links, both_sides=False)
                if link[0] in keys
            ],
        )
        return matches_df

    return search_and_verify


def test_bucketed_index_is_joined_without_shuffle(search, without_broadcasts):
    plan = (
        get_executed_plan(search("unique_id % 9 = 0"))
        .split("== Initial Plan ==")[-1]
        .splitlines()
    )
    scan_idx = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    nodes = [re.search(r"\w+", line) for line in reversed(plan[1 : scan_idx + 1])]
    ancestors = [
        node.group()
        for i, node in enumerate(nodes)
        if all(node.start() < other.start() for other in nodes[:i])
    ]
    assert (
        "Exchange" not in ancestors[: ancestors.index("SortMergeJoin")]
        and "PushedFilters: [In(block" in plan[scan_idx]
    )


def test_skewed_blocks_on_either_side_do_not_change_matches(search, monkeypatch):
    monkeypatch.setattr(gazetteer_index, "CROWDED_BLOCK", 10)
    monkeypatch.setattr(gazetteer_index, "MAX_NAMED_BLOCKS", 10)
    search()


def test_open_returns_none_for_empty_directory(spark, tmp_path):
    assert GazetteerIndex.open(spark, str(tmp_path)) is None
