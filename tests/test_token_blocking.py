"""Tests that token blocking prunes most non-matching candidate pairs without dropping any matches."""

import random
from itertools import combinations

from entitylink.operators import token_blocking
from entitylink.operators.token_blocking import (
    prune_pairs_by_sketch,
    build_rare_term_blocks,
    with_term_sketches,
)
from entitylink.runtime import create_small_dataframe
from tests.brute_force.basics import jaccard
from tests.comparing import collect_rows


def test_sketches_prune_most_candidates_and_keep_all_matches(spark, monkeypatch):
    monkeypatch.setattr(token_blocking, "PREVIEWED_SHARE", 0.9)
    rng = random.Random(4)
    term_sets = [{"the", *map(str, rng.sample(range(300), 8))} for _ in range(150)]
    # Sharing 6 of 12 distinct terms puts these pairs exactly at the Jaccard threshold of 0.5.
    term_sets += [
        {*sorted(terms)[3:], f"a{n}", f"b{n}", f"c{n}"}
        for n, terms in enumerate(term_sets[:30])
    ] + [set(), set()]
    rare_terms = {
        term
        for term in set().union(*term_sets)
        if sum(term in terms for terms in term_sets) <= 6
    }
    overlap_counts = {
        (x, y): len(term_sets[x] & term_sets[y] & rare_terms)
        for x, y in combinations(range(len(term_sets)), 2)
    }
    candidates = {(*pair, count) for pair, count in overlap_counts.items() if count}
    matches = {
        candidate
        for candidate in candidates
        if jaccard(term_sets[candidate[0]], term_sets[candidate[1]]) >= 0.5
    }

    terms_df = create_small_dataframe(
        spark, enumerate(map(sorted, term_sets)), "id int, terms array<string>"
    )
    retained_pairs = set(
        collect_rows(
            prune_pairs_by_sketch(
                build_rare_term_blocks(with_term_sketches(terms_df), 6), 0.5
            )
        )
    )
    assert (
        matches
        and matches <= retained_pairs <= candidates
        and len(retained_pairs) < 0.1 * len(candidates)
    )
