"""Quality checks for jobs with learned, sampled or approximate output. Each check is named after its job."""

from collections import Counter
from itertools import combinations

from tests.brute_force import basics as b
from tests.brute_force.files import Files
from tests.brute_force.products import Products, cosine
from tests.brute_force.publications import Publications
from tests.brute_force.stores import CANDIDATE_RULES, FIELDS, Stores
from tests.brute_force.titles import Titles


def _assert_separates_labels(labels, predict_match, at_least, at_most):
    true_positives = [
        predict_match(*pair) for pair, is_match in labels.items() if is_match
    ]
    false_positives = [
        predict_match(*pair) for pair, is_match in labels.items() if not is_match
    ]
    print(
        f"together: {sum(true_positives) / len(true_positives):.3f} of matches, {sum(false_positives) / len(false_positives):.3f} of the others"
    )
    assert sum(true_positives) >= at_least * len(true_positives)
    assert sum(false_positives) <= at_most * len(false_positives)


def _same_cluster_predicate(rows):
    cluster_by_id = {row.unique_id: row.cluster_id for row in rows}
    return lambda x, y: x in cluster_by_id and cluster_by_id[x] == cluster_by_id.get(y)


def _check_and_group_clusters(rows):
    """Group rows by cluster, asserting that cluster IDs are contiguous from zero with singletons last."""
    clusters = b.grouped((row.cluster_id, row) for row in rows)
    assert sorted(clusters) == list(range(len(clusters)))
    is_singleton = [len(clusters[cluster_id]) == 1 for cluster_id in sorted(clusters)]
    assert is_singleton == sorted(is_singleton)
    return clusters.values()


def supervised_dedupe_stores(rows, stores: Stores):
    same_cluster = _same_cluster_predicate(rows)
    _assert_separates_labels(stores.settled(), same_cluster, 0.75, 0.15)
    assert all(
        same_cluster(*pair) for pair in b.blocked_pairs(stores.records, [FIELDS[:3]])
    )
    assignments = {
        (row.unique_id, row.cluster_id, row.confidence_score) for row in rows
    }
    output_ids = {row.unique_id for row in rows}
    assert len(assignments) == len(output_ids)
    assert min(Counter(cluster_id for _, cluster_id, _ in assignments).values()) >= 2
    assert all(
        0 <= confidence == round(confidence, 2) <= 1 for _, _, confidence in assignments
    )
    raw_rows = [
        tuple(vars(row).values()) for row in stores.rows if row.unique_id in output_ids
    ]
    assert Counter(row[:6] for row in rows) == Counter(raw_rows)


def supervised_link_stores(rows, stores: Stores):
    links = b.grouped(
        (row.link_constraint, (int(row.df1), int(row.df2), row.confidence_score))
        for row in rows
    )
    pairs = {link[:2] for link in links["many-to-many"]}
    _assert_separates_labels(
        stores.settled("link"), lambda *pair: pair in pairs, 0.75, 0.10
    )
    assert pairs >= set(b.blocked_pairs(stores.records, [FIELDS[:3]], stores.registry))
    assert all(0.5 <= row.confidence_score <= 1 for row in rows)
    assert sorted(links["many-to-one"]) == sorted(
        b.greedy_links(links["many-to-many"], both_sides=False)
    )
    assert sorted(links["one-to-one"]) == sorted(
        b.greedy_links(links["many-to-many"], both_sides=True)
    )


def dedupe_with_canonical_records(rows, stores: Stores):
    same_cluster = _same_cluster_predicate(rows)
    _assert_separates_labels(stores.settled(), same_cluster, 0.80, 0.25)
    assert all(
        same_cluster(*pair) for pair in b.blocked_pairs(stores.records, [FIELDS])
    )
    assert sorted(row.unique_id for row in rows) == sorted(stores.records)
    for members in _check_and_group_clusters(rows):
        if len(members) == 1:
            assert members[0][2:] == (None,) * 5
        else:
            assert {row[3:] for row in members} == {
                stores.canonical([row.unique_id for row in members])
            }
            assert all(0 <= row.confidence_score <= 1 for row in members)


def supervised_dedupe_publications(rows, publications: Publications):
    same_cluster = _same_cluster_predicate(rows)
    _assert_separates_labels(
        {row[:2]: row[3] for row in publications.publication_label_scores()},
        same_cluster,
        0.70,
        0.15,
    )
    cleaned = {
        id_: b.map_fields(row, b.clean, ["venue", "title"])
        for id_, row in publications.papers.items()
    }
    assert all(
        same_cluster(*pair) for pair in b.blocked_pairs(cleaned, [["venue", "title"]])
    )
    raw_rows = [tuple(vars(row).values()) for row in publications.stored.values()]
    assert Counter(row[:5] for row in rows) == Counter(raw_rows)
    for members in _check_and_group_clusters(rows):
        assert all(
            0
            <= row.confidence_score
            == round(row.confidence_score, 2)
            <= (len(members) > 1)
            for row in members
        )


def gazetteer_match_offers(rows, products: Products):
    offer_nos = sorted(products.offers)
    offers = {row.record_no: row for row in rows if row.source_file == 0}
    catalog_rows = [row for row in rows if row.source_file == 1]
    assert sorted(offers) == offer_nos and len(rows) == len(offers) + len(catalog_rows)
    assert {row.record_no for row in catalog_rows} == set(products.products)
    assert all(
        row.title == (products.raw_offers, products.raw_products)[row[0]][row[1]].title
        for row in rows
    )
    matches = b.grouped(
        (offer_nos[row.cluster_id], row)
        for row in catalog_rows
        if row.cluster_id is not None
    )
    for index, offer_no in enumerate(offer_nos):
        scores = [row.link_score for row in matches[offer_no]]
        assert len(scores) <= 2 and all(0.5 <= score <= 1 for score in scores)
        assert offers[offer_no][2:4] == (
            (index, max(scores)) if scores else (None, None)
        )

    predicted_ids = {
        n: [products.products[row.record_no].unique_id for row in matches[n]]
        for n in offer_nos
    }
    true_ids = {n: row.unique_id for n, row in products.offers.items() if row.unique_id}
    recall_hits = [
        true_ids[n] in predicted_ids[n]
        for n in {link[0] for link in products.known_product_links()}
    ]
    precision_hits = [
        id_ == true_ids[n] for n in true_ids for id_ in predicted_ids[n] if id_
    ]
    print(
        f"recall {sum(recall_hits) / len(recall_hits):.3f}, precision {sum(precision_hits) / len(precision_hits):.3f}"
    )
    assert sum(recall_hits) >= 0.75 * len(recall_hits)
    assert sum(precision_hits) >= 0.60 * len(precision_hits)


def cross_validate_offer_matcher(rows, products: Products):
    pairs = [row[:2] for row in products.offer_pair_features()]
    true_ids = {
        (n, p): (products.offers[n].unique_id, products.products[p].unique_id)
        for n, p in pairs
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (*pair, x == y) for pair, (x, y) in true_ids.items() if x and y
    )
    folds = {(row.offer_no, row.fold) for row in rows}
    assert len(folds) == len(dict(folds))
    assert all(
        0.1 <= sum(fold == fold_no for _, fold in folds) / len(folds) <= 0.3
        for fold_no in range(5)
    )
    confusion = Counter((row.is_match, row.score >= 0.5) for row in rows)
    f1 = (
        2
        * confusion[True, True]
        / (2 * confusion[True, True] + confusion[True, False] + confusion[False, True])
    )
    print(f"F1 {f1:.3f}")
    assert f1 >= 0.85


def active_labelling_session(rows, stores: Stores):
    assert [row.matches + row.distinct_pairs + row.unsure for row in rows] == [
        20,
        40,
        60,
        80,
    ]
    assert all(
        row.matches + row.distinct_pairs + row.held_out_pairs == len(stores.settled())
        for row in rows
    )
    assert all(
        0 < row.uncertain_pairs < row.candidate_pairs >= len(stores.scores)
        for row in rows
    )
    print("accuracy", [round(row.accuracy, 3) for row in rows])
    assert rows[-1].accuracy >= 0.93


def link_labelling_session(rows, products: Products):
    assert sorted(row[:2] for row in rows) == sorted(
        (n, p) for n, ps in products.candidates.items() for p in ps
    )

    def get_true_label(row):
        true_ids = (
            products.offers[row.offer_no].unique_id,
            products.products[row.product_no].unique_id,
        )
        return (
            "unsure"
            if not all(true_ids)
            else "match" if true_ids[0] == true_ids[1] else "distinct"
        )

    labelled = [row for row in rows if row.question_no]
    unlabelled = [row for row in rows if not row.question_no]
    assert sorted(row.question_no for row in labelled) == list(range(1, 91))
    assert all(
        row.answer == get_true_label(row) and not row.queued for row in labelled
    ) and not any(r.answer for r in unlabelled)
    margins = b.grouped((row.queued, abs(row.score - 0.5)) for row in unlabelled)
    assert (
        len(margins[True]) == 20 and max(margins[True]) <= min(margins[False]) + 1e-12
    )
    confusion = Counter((get_true_label(row), row.score >= 0.5) for row in unlabelled)
    f1 = (
        2
        * confusion["match", True]
        / (
            2 * confusion["match", True]
            + confusion["match", False]
            + confusion["distinct", True]
        )
    )
    print(f"F1 {f1:.3f}")
    assert f1 >= 0.75


def training_pair_sample(rows, stores: Stores):
    pair_ranks = {
        pair: rank
        for rank, pair in enumerate(
            sorted(b.blocked_pairs(stores.records, CANDIDATE_RULES))
        )
    }
    assert len({row[:2] for row in rows}) == len(rows) == min(15_000, len(pair_ranks))
    assert all(
        row[2:] == tuple(stores.records[id_].store_name for id_ in row[:2])
        for row in rows
    )
    decile_counts = Counter(10 * pair_ranks[row[:2]] // len(pair_ranks) for row in rows)
    assert all(
        0.085 <= decile_counts[decile] / len(rows) <= 0.115 for decile in range(10)
    )


def clerical_label_sample(rows, titles: Titles):
    director_by_id = {
        id_: titles.records[id_].director for row in rows for id_ in row[:2]
    }
    assert len(director_by_id) == min(300, len(titles.records))
    pairs = combinations(sorted(director_by_id), 2)
    labels = {
        (y, x): director_by_id[x] is not None and director_by_id[x] == director_by_id[y]
        for x, y in pairs
    }
    assert sorted(rows) == sorted(
        (*pair, float(score)) for pair, score in labels.items()
    )
    first_half = sorted(titles.records)[: len(titles.records) // 2]
    assert 0.35 <= len(director_by_id.keys() & first_half) / len(director_by_id) <= 0.65


def approx_similar_titles(rows, publications: Publications):
    titles = sorted(
        set(filter(None, (b.clean(row.title) for row in publications.papers.values())))
    )
    char_bags = {
        title: {(c, n) for c, count in Counter(title).items() for n in range(count)}
        for title in titles
    }

    def passes_prefilter(x, y):
        """Prune by shared characters, an upper bound on Jaro matches. Jaro-Winkler >= 0.94 requires Jaro >= 0.9."""
        return len(char_bags[x] & char_bags[y]) * (1 / len(x) + 1 / len(y)) >= 1.699

    expected = {
        pair
        for pair in combinations(titles, 2)
        if passes_prefilter(*pair) and round(b.jaro_winkler(*pair), 6) >= 0.94
    }
    actual = {row[:2] for row in rows}
    print(f"found {len(actual)} of {len(expected)}")
    assert len(actual) == len(rows) and actual <= expected
    assert all(abs(row.similarity - b.jaro_winkler(*row[:2])) < 1e-9 for row in rows)
    assert len(expected - actual) <= max(5, 0.1 * len(expected))


def approx_catalog_text_search(rows, products: Products):
    matches = {row.offer_no: row for row in rows}
    assert len(matches) == len(rows)
    for offer_no, offer in products.offers.items():
        similarities = {
            p: cosine(offer.title_weights, row.title_weights)
            for p, row in products.products.items()
        }
        assert (offer_no in matches) == (max(similarities.values()) >= 0.6)
        if offer_no in matches:
            assert (
                abs(matches[offer_no].title_cosine - max(similarities.values())) < 1e-9
            )
            assert (
                abs(
                    matches[offer_no].title_cosine
                    - similarities[matches[offer_no].product_no]
                )
                < 1e-9
            )


def approx_field_profile(rows, files: Files):
    assert sorted(row.column_name for row in rows) == sorted(vars(files.lines[0]))
    for column_name, non_null_count, approx_distinct, heavy_hitters in rows:
        counts = Counter(
            value
            for line in files.lines
            if (value := getattr(line, column_name)) is not None
        )
        assert non_null_count == counts.total()
        assert abs(approx_distinct - len(counts)) <= max(2, 0.05 * len(counts))
        assert {
            value for value in counts if counts[value] >= 0.02 * non_null_count
        } <= set(heavy_hitters)
        assert len(set(heavy_hitters)) == len(heavy_hitters) and all(
            counts[value] >= 0.01 * non_null_count for value in heavy_hitters
        )


def partition_by_column(rows, files: Files):
    counts = Counter(line.stock_code for line in files.lines)
    assert sorted(row.partition_no for row in rows) == list(range(8))
    assert sum(row.row_count for row in rows) == counts.total()
    assert sum(row.value_count for row in rows) == len(counts)
    assert max(row.top_value_rows for row in rows) == max(counts.values())


def run_linkage_request(rows, stores: Stores):
    assert {row.algo_name: (row.status, row.rows_written) for row in rows} == {
        "Probabilistic record linkage": (
            "SUCCEEDED",
            len(stores.probabilistic_dedupe_stores()),
        ),
        "Schema Based": ("SUCCEEDED", len(stores.records)),
    }


def resolve_invoice_articles(rows, files: Files):
    assert Counter(row[:8] for row in rows) == Counter(
        tuple(vars(line).values()) for line in files.lines
    )
    contingency = Counter(
        (row.cluster_id, row.stock_code)
        for row in rows
        if row.stock_code and b.clean(row.description)
    )
    marginals = [
        Counter(cell[axis] for cell in contingency.elements()) for axis in (0, 1)
    ]
    precision, recall = (
        sum(n * n / marginals[axis][cell[axis]] for cell, n in contingency.items())
        for axis in (0, 1)
    )
    assert (
        precision >= 0.9 * contingency.total() and recall >= 0.97 * contingency.total()
    )

    groups = b.grouped(
        (tuple(map(b.clean, (row.description, row.country, row.quantity))), row)
        for row in rows
    )
    assert all(
        len({row.cluster_id for row in duplicates}) == 1
        for key, duplicates in groups.items()
        if all(key)
    )
    for members in _check_and_group_clusters(rows):
        texts = [b.clean(row.description) for row in members]
        if len(members) == 1:
            assert members[0][-2:] == (None, None)
        else:
            _, medoid = min(
                (sum(b.levenshtein(text, other) for other in texts), text)
                for text in set(texts)
            )
            assert all(
                row.canonical_description == medoid and 0 <= row.confidence_score <= 1
                for row in members
            )


def score_with_saved_pipeline(rows, stores: Stores):
    valid_labels = [
        row
        for row in stores.labels
        if row.verdict in ("match", "distinct") and row.record_l and row.record_r
    ]
    assert sorted(row.label_id for row in rows) == sorted(
        row.label_id for row in valid_labels
    )
    holdout_hits = [row.prediction == row.label for row in rows if row.task == "link"]
    assert sum(holdout_hits) >= 0.9 * len(holdout_hits) and all(
        row.prediction == (row.score >= 0.5) for row in rows
    )
