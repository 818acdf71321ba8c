"""Brute-force reference implementations of the store listing jobs."""

import math
import re
from collections import Counter
from fractions import Fraction
from functools import cached_property
from itertools import combinations

from tests.brute_force import basics as b

FIELDS = ["store_name", "address", "zip_code", "phone"]
BLOCKING = ["store_name", "zip_code", "phone"]
CANDIDATE_RULES = [["zip_code"], ["phone"]]
COMPARISONS = {"store_name": 4, "address": 2, "zip_code": 2}


def features(x, y):
    similarities = map(
        b.edit_similarity,
        (x.store_name, x.address, x.phone),
        (y.store_name, y.address, y.phone),
    )
    zips = (x.zip_code, y.zip_code)
    phones = (x.phone, y.phone)
    return (
        *similarities,
        int(None not in zips and x.zip_code == y.zip_code),
        int(None in zips),
        int(None in phones),
    )


def score(x, y):
    return round(
        b.sigmoid(-11 + sum(w * f for w, f in zip((5, 5, 5, 1, 1, 3), features(x, y)))),
        6,
    )


def block_keys(name=None, address=None, zip_code=None, phone=None):
    name_tokens = b.tokens(name)
    address_tokens = b.tokens(address)
    keys = {
        "name_whole": [name],
        "name_prefix": [(name or "")[:7]],
        "name_first_token": name_tokens[:1],
        "name_sorted_tokens": [" ".join(sorted(name_tokens))],
        "name_soundex": [
            b.soundex(token)
            for token in name_tokens[:1]
            if re.fullmatch("[a-z]+", token)
        ],
        "address_bigram": [
            f"{x} {y}" for x, y in zip(address_tokens, address_tokens[1:])
        ],
        "address_integer": re.findall("[0-9]+", address or ""),
        "zip_whole": [zip_code],
        "phone_digits": ["".join(re.findall("[0-9]", phone or ""))],
    }
    return {predicate: set(filter(None, values)) for predicate, values in keys.items()}


class Stores:
    def __init__(self, data_dir):
        self.rows = b.read(data_dir, "stores")
        self.registry_rows = b.read(data_dir, "registry_stores")
        self.labels = b.read(data_dir, "store_labels")
        self.raw, self.raw_registry = self._latest(self.rows), self._latest(
            self.registry_rows
        )
        self.records = {
            id_: b.map_fields(row, b.clean, FIELDS) for id_, row in self.raw.items()
        }
        self.registry = {
            id_: b.map_fields(row, b.clean, FIELDS)
            for id_, row in self.raw_registry.items()
        }

    @staticmethod
    def _latest(rows):
        ordered = sorted(rows, key=lambda row: row.row_no)
        return {
            row.unique_id: b.blanks_to_null(row)
            for row in ordered
            if row.unique_id is not None
        }

    def _values(self, id_):
        return [getattr(self.records[id_], name) for name in FIELDS]

    @cached_property
    def scores(self):
        return {
            (x, y): score(self.records[x], self.records[y])
            for x, y in b.blocked_pairs(self.records, CANDIDATE_RULES)
        }

    @cached_property
    def linkage(self):
        return b.Linkage(self.raw, [["store_name"]], COMPARISONS)

    def settled(self, task="dedupe"):
        rows = self.consolidate_store_labels()
        return {
            (x, y): s == "match"
            for t, x, y, _, _, s in rows
            if t == task and s in ("match", "distinct")
        }

    def clusters(self, threshold=0.5):
        return b.components(
            self.records,
            [pair for pair, prob in self.scores.items() if prob >= threshold],
        )

    def _sets(self):
        return b.grouped((cluster, id_) for id_, cluster in self.clusters().items())

    def canonical(self, members):
        columns = [
            list(filter(None, values)) for values in zip(*map(self._values, members))
        ]
        distances = [
            [(sum(b.levenshtein(x, y) for y in values), x) for x in set(values)]
            for values in columns
        ]
        return tuple(
            min(candidates)[1] if candidates else None for candidates in distances
        )

    def clean_store_records(self):
        return [
            (id_, row.row_no, *self._values(id_)) for id_, row in self.records.items()
        ]

    def transliterate_store_records(self):
        for id_, row in self.raw.items():
            values = [b.clean_to_ascii(getattr(row, name)) for name in FIELDS]
            yield id_, row.row_no, *values, values != self._values(id_)

    def profile_store_fields(self):
        for table, rows in (
            ("stores", self.rows),
            ("registry_stores", self.registry_rows),
        ):
            for name in ["unique_id", *FIELDS]:
                counts = Counter(
                    str(getattr(row, name))
                    for row in rows
                    if getattr(row, name) is not None
                )
                mode = min(
                    counts, key=lambda value: (-counts[value], value), default=None
                )
                max_length = max(map(len, counts), default=None)
                yield table, name, len(rows), counts.total(), len(counts), mode, counts[
                    mode
                ], max_length

    def store_name_frequencies(self):
        names = [row.store_name for row in self.raw.values() if row.store_name]
        weights = b.frequency_weights(names)
        return [
            (name, count, count / len(names), weights[name])
            for name, count in Counter(names).items()
        ]

    def blocking_pair_budget(self):
        seen = set()
        budget = 100 * len(self.records)
        total_pairs = b.pairs_of(len(self.records))
        for rule_no, name in enumerate(BLOCKING):
            pairs = set(b.blocked_pairs(self.records, [[name]]))
            yield rule_no, len(pairs), len(pairs - seen), len(pairs) > budget
            seen |= pairs
        yield 3, total_pairs, total_pairs - len(seen), total_pairs > budget

    def block_size_report(self):
        for name in BLOCKING:
            sizes = Counter(
                filter(None, (getattr(row, name) for row in self.records.values()))
            )
            total_pairs = sum(map(b.pairs_of, sizes.values()))
            ranked = sorted(
                (value for value in sizes if sizes[value] > 1),
                key=lambda value: (-sizes[value], value),
            )
            for rank, value in enumerate(ranked[:20], 1):
                yield name, rank, value, sizes[value], b.pairs_of(
                    sizes[value]
                ), b.pairs_of(sizes[value]) / total_pairs

    def consolidate_store_labels(self):
        votes = b.grouped([])
        for row in self.labels:
            pair = (row.unique_id_l, row.unique_id_r)
            is_valid = row.task == "link" or (
                row.task == "dedupe" and pair[0] != pair[1]
            )
            if is_valid and row.verdict in ("match", "distinct"):
                votes[
                    row.task, *(sorted(pair) if row.task == "dedupe" else pair)
                ].append(row.verdict)
        for (task, x, y), verdicts in votes.items():
            ids_exist = x in self.records and y in (
                self.registry if task == "link" else self.records
            )
            status = (
                "unknown_id"
                if not ids_exist
                else "conflict" if len(set(verdicts)) > 1 else verdicts[0]
            )
            yield task, x, y, verdicts.count("match"), verdicts.count(
                "distinct"
            ), status

    def export_label_files(self):
        valid_rows = [
            row
            for row in self.labels
            if row.verdict in ("match", "distinct") and row.record_l and row.record_r
        ]
        return {
            (row.task, row.verdict, *row.record_l.values(), *row.record_r.values())
            for row in valid_rows
        }

    def fingerprint_stores(self):
        keys = {id_: block_keys(*self._values(id_)) for id_ in self.records}
        return [
            (id_, name, key)
            for id_ in keys
            for name, values in keys[id_].items()
            for key in values
        ]

    def _coverage(self):
        labels = self.settled()
        keys = {id_: block_keys(*self._values(id_)) for pair in labels for id_ in pair}
        sizes = Counter((name, key) for _, name, key in self.fingerprint_stores())
        costs = {
            name: sum(
                b.pairs_of(n)
                for (predicate, _), n in sizes.items()
                if predicate == name
            )
            for name in block_keys()
        }
        covered = {
            name: {(x, y) for x, y in labels if keys[x][name] & keys[y][name]}
            for name in costs
        }
        return {pair for pair, is_match in labels.items() if is_match}, covered, costs

    def predicate_coverage(self):
        matches, covered, costs = self._coverage()
        for name, pairs in covered.items():
            tp = len(pairs & matches)
            yield name, tp, len(pairs - matches), b.safe_divide(
                tp, len(matches)
            ), costs[name]

    def learn_blocking_predicates(self):
        matches, covered, costs = self._coverage()
        uncovered, step = set(matches), 0
        while 20 * len(uncovered) > len(matches):
            eligible = [
                name
                for name in costs
                if costs[name] <= 100 * len(self.records) and covered[name] & uncovered
            ]
            if not eligible:
                return
            _, name = min(
                (-Fraction(len(covered[name] & uncovered), costs[name]), name)
                for name in eligible
            )
            gain, uncovered, step = (
                len(covered[name] & uncovered),
                uncovered - covered[name],
                step + 1,
            )
            yield step, name, gain, costs[name], 1 - len(uncovered) / len(matches)

    def learn_similarity_blocking(self):
        covered, selected = {}, {}
        for name in FIELDS:
            ids = b.grouped(
                (getattr(row, name), id_) for id_, row in self.records.items()
            )
            predicates = [
                ("edit", 0),
                ("edit", 1),
                ("edit", 2),
                ("cosine", 60),
                ("cosine", 80),
            ]
            for metric, threshold in (
                predicates if name in FIELDS[:2] else predicates[:2]
            ):
                value_pairs = b.similar_value_pairs(
                    [getattr(row, name) for row in self.records.values()],
                    metric,
                    threshold,
                )
                pairs = {
                    (x, y)
                    for left, right in value_pairs
                    for x in ids[left]
                    for y in ids[right]
                    if x < y
                }
                covered[f"{name}:{metric}{threshold}"] = pairs
        matches = {pair for pair, is_match in self.settled().items() if is_match}
        for step in range(1, len(covered) + 1):
            uncovered = matches - selected.keys()
            eligible = {
                name: pairs
                for name, pairs in covered.items()
                if len(pairs) <= 100 * len(self.records)
            }
            gains = [
                (-Fraction(len(pairs & uncovered), len(pairs)), name)
                for name, pairs in eligible.items()
                if pairs & uncovered
            ]
            if gains and 100 * len(uncovered) > 3 * len(matches):
                _, name = min(gains)
                selected = (
                    dict.fromkeys(covered[name], (step, name, len(covered[name])))
                    | selected
                )
        return [(*pair, *step) for pair, step in selected.items()]

    def store_pair_features(self):
        return [
            (x, y, *features(self.records[x], self.records[y])) for x, y in self.scores
        ]

    def score_store_pairs(self):
        return [(*pair, prob) for pair, prob in self.scores.items()]

    def stream_store_matches(self):
        matches = [row for row in self.score_store_pairs() if row[2] >= 0.5]
        return [
            (x, y, self.records[x].row_no, self.records[y].row_no, prob)
            for x, y, prob in matches
        ]

    def best_store_threshold(self):
        return [
            (weight, *best)
            for weight in (1, 2)
            if (best := b.best_threshold(self.scores.values(), weight))
        ]

    def store_precision_recall(self):
        points = b.threshold_curve(
            [
                (self.scores.get(pair, 0), is_match)
                for pair, is_match in self.settled().items()
            ]
        )
        return [
            (t, tp, fp, n_pos - tp, tp / (tp + fp), b.safe_divide(tp, n_pos))
            for t, tp, fp, n_pos, _ in points
        ]

    def link_many_to_many(self):
        pairs = b.blocked_pairs(self.records, CANDIDATE_RULES, self.registry)
        return [
            (x, y, prob)
            for x, y in pairs
            if (prob := score(self.records[x], self.registry[y])) >= 0.5
        ]

    def link_many_to_one(self):
        best = {
            x: link
            for x, *link in b.greedy_links(self.link_many_to_many(), both_sides=False)
        }
        for row in self.rows:
            yield row.row_no, row.unique_id, row.store_name, *best.get(
                row.unique_id, (None, None)
            )

    def stream_registry_links(self):
        links = b.greedy_links(self.link_many_to_many(), both_sides=False)
        best = {x: (y, self.registry[y].row_no, prob) for x, y, prob in links}
        return [
            (id_, row.row_no, *best.get(id_, [None] * 3))
            for id_, row in self.records.items()
        ]

    def link_one_to_one(self):
        return b.greedy_links(self.link_many_to_many(), both_sides=True)

    def store_components(self):
        return b.with_cluster_sizes(self.clusters())

    def partition_stores(self):
        members, clusters = self._sets(), self.clusters()
        scores = b.grouped(
            (id_, s)
            for (x, y), s in self.scores.items()
            if clusters[x] == clusters[y]
            for id_ in (x, y)
        )
        ordered = sorted(
            members, key=lambda cluster: (len(members[cluster]) == 1, cluster)
        )
        for cluster_no, cluster in enumerate(ordered):
            yield from (
                (id_, cluster_no, b.safe_divide(sum(scores[id_]), len(scores[id_])))
                for id_ in members[cluster]
            )

    def refine_store_clusters(self):
        scores = {pair: b.micro(prob) for pair, prob in self.scores.items()}
        for component, members in self._sets().items():
            assignments = b.with_cluster_sizes(
                b.average_linkage(members, scores, 500_000)
            )
            yield from (
                (id_, component, cluster, size) for id_, cluster, size in assignments
            )

    def centroid_merge_tree(self):
        scores = {pair: b.micro(prob) for pair, prob in self.scores.items()}
        return [
            (cluster, *merge)
            for cluster, ids in self._sets().items()
            for merge in b.centroid_merges(ids, scores)
        ]

    def canonical_store_records(self):
        return [
            (cluster, len(ids), *self.canonical(ids))
            for cluster, ids in self._sets().items()
            if len(ids) > 1
        ]

    def duplicate_set_sizes(self):
        sizes = Counter(len(ids) for ids in self._sets().values() if len(ids) > 1)
        return [
            (size, n, size * n, size * n - n, size * n / len(self.records))
            for size, n in sizes.items()
        ]

    def evaluate_store_clusters(self):
        for percent in (50, 70, 90):
            clusters = self.clusters(percent / 100)
            sizes = [size for size in Counter(clusters.values()).values() if size > 1]
            confusion = Counter(
                (is_match, clusters[x] == clusters[y])
                for (x, y), is_match in self.settled().items()
            )
            tp = confusion[True, True]
            fp = confusion[False, True]
            fn = confusion[True, False]
            pair_count = sum(map(b.pairs_of, sizes))
            yield percent, len(sizes), pair_count, tp, fp, fn, b.safe_divide(
                tp, tp + fp
            ), b.safe_divide(tp, tp + fn)

    def probabilistic_dedupe_stores(self):
        return [(p.a, p.b, *p.gamma, p.weight, p.p) for p in self.linkage.above(0.5)]

    def range_rule_dedupe_stores(self):
        digits = {
            id_: "".join(re.findall("[0-9]", row.phone or ""))
            for id_, row in self.raw.items()
        }
        phones = {
            id_: int(phone)
            for id_, phone in sorted(digits.items())
            if 1 <= len(phone) <= 18
        }
        range_pairs = [
            (x, y)
            for x, y in combinations(phones, 2)
            if abs(phones[x] - phones[y]) < 1000
        ]
        lowercased = {
            id_: b.map_fields(row, str.lower, ["store_name"])
            for id_, row in self.raw.items()
            if row.store_name
        }
        candidates = dict.fromkeys(
            b.blocked_pairs(lowercased, [["zip_code", "store_name"]]), 1
        ) | dict.fromkeys(range_pairs, 0)
        return [
            (p.a, p.b, p.rule, *p.gamma, p.weight, p.p)
            for p in b.Linkage(self.raw, candidates, COMPARISONS).pairs
        ]

    def typo_rule_dedupe_stores(self):
        def filter_within_one_edit(pairs, texts):
            return [
                (x, y)
                for x, y in pairs
                if texts[x]
                and texts[y]
                and b.within_edit_distance(texts[x], texts[y], 1)
            ]

        digits = {
            id_: "".join(re.findall("[0-9]", row.phone or ""))
            for id_, row in self.raw.items()
        }
        addresses = {id_: row.address for id_, row in self.raw.items()}
        candidates = dict.fromkeys(
            filter_within_one_edit(
                b.blocked_pairs(self.raw, [["store_name"]]), addresses
            ),
            1,
        )
        candidates |= dict.fromkeys(
            filter_within_one_edit(combinations(sorted(digits), 2), digits), 0
        )
        return [
            (p.a, p.b, p.rule, *p.gamma, p.weight, p.p)
            for p in b.Linkage(self.raw, candidates, COMPARISONS).pairs
        ]

    def probabilistic_link_stores(self):
        linkage = b.Linkage(self.raw, [["store_name"]], COMPARISONS, self.raw_registry)
        return [(p.a, p.b, *p.gamma, p.weight, p.p) for p in linkage.above(0.5)]

    def fit_store_linkage_model(self):
        model = self.linkage.model
        for name, m_probs, u_probs in zip(COMPARISONS, model.m, model.u):
            yield from (
                (name, g, m, u, math.log2(m / u), model.share)
                for g, (m, u) in enumerate(zip(m_probs, u_probs))
            )

    def store_linkage_convergence(self):
        return [
            (iteration, *step)
            for iteration, step in enumerate(self.linkage.model.history)
        ]

    def compare_dedupe_methods(self):
        linkage_matches = {(p.a, p.b): p.p for p in self.linkage.above(0.5)}
        classifier_matches = {
            pair: prob for pair, prob in self.scores.items() if prob >= 0.5
        }
        for pair in linkage_matches.keys() | classifier_matches.keys():
            found_by = (
                "classifier"
                if pair not in linkage_matches
                else "both" if pair in classifier_matches else "probabilistic"
            )
            yield *pair, found_by, linkage_matches.get(pair), classifier_matches.get(
                pair
            )

    def uncertain_store_pairs(self):
        labelled = {
            tuple(sorted((row.unique_id_l, row.unique_id_r)))
            for row in self.labels
            if row.task == "dedupe"
        }
        queue = sorted(
            (abs(b.micro(s) - 500_000), *pair, s)
            for pair, s in self.scores.items()
            if pair not in labelled
        )
        for rank, (_, x, y, prob) in enumerate(queue[:100], 1):
            left, right = self.records[x], self.records[y]
            yield rank, x, y, prob, left.store_name, right.store_name, left.address, right.address

    def train_store_classifier(self):
        labels = {pair: int(is_match) for pair, is_match in self.settled().items()}
        if len(set(labels.values())) < 2:
            return []
        rows = [features(self.records[x], self.records[y]) for x, y in labels]
        return [
            (*pair, labels[pair], p)
            for pair, p in zip(
                labels, b.logistic_regression(rows, list(labels.values()))
            )
        ]

    def schema_based_resolution(self):
        terms = {
            id_: {
                (name, token)
                for name in FIELDS
                for token in b.tokens(getattr(row, name))
            }
            for id_, row in self.records.items()
        }
        blocks = b.grouped((term, id_) for id_ in terms for term in terms[id_]).values()
        pairs = {
            (x, y)
            for ids in blocks
            if len(ids) <= 20
            for x in ids
            for y in ids
            if x < y
        }
        return b.with_cluster_sizes(
            b.components(
                terms,
                [(x, y) for x, y in pairs if b.jaccard(terms[x], terms[y]) >= 0.5],
            )
        )
