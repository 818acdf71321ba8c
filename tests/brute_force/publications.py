"""Brute-force reference implementations of the publication and citation jobs."""

from collections import Counter
from fractions import Fraction
from functools import cached_property
from itertools import combinations

from tests.brute_force import basics as b

RULES = [["venue", "pub_year"], ["venue", "title"]]
COMPARISONS = {"title": 3, "venue": 2}


def words(paper):
    texts = paper.venue, paper.pub_year, paper.title, paper.authors
    return {token for text in texts for token in b.tokens(b.clean(text))}


def rare_blocks(token_sets):
    blocks = b.grouped(
        (token, id_) for id_ in sorted(token_sets) for token in token_sets[id_]
    )
    return [ids for ids in blocks.values() if 2 <= len(ids) <= 20]


def scheduled_pairs(token_sets):
    """Return (pair, first shared token) for each pair that shares a token, smallest blocks first."""
    blocks = b.grouped(
        (token, id_) for id_ in sorted(token_sets) for token in token_sets[id_]
    )
    first_token = {}
    for token in sorted(blocks, key=lambda token: (len(blocks[token]), token)):
        for pair in combinations(blocks[token], 2):
            first_token.setdefault(pair, token)
    return list(first_token.items())


class Publications:
    def __init__(self, data_dir):
        self.stored = {row.unique_id: row for row in b.read(data_dir, "publications")}
        self.papers = {id_: b.blanks_to_null(row) for id_, row in self.stored.items()}
        self.citations = {
            row.unique_id: b.blanks_to_null(row)
            for row in b.read(data_dir, "citations")
        }
        self.judgements = b.read(data_dir, "publication_labels")
        self.words = {id_: words(paper) for id_, paper in self.papers.items()}

    @cached_property
    def linkage(self):
        return b.Linkage(
            self.papers, RULES, COMPARISONS, convergence=0.09, iterations=98320
        )

    @cached_property
    def stacked(self):
        sources = {"df_1": self.papers, "df_2": self.citations}
        return {
            (source, id_): row
            for source, rows in sources.items()
            for id_, row in rows.items()
        }

    @cached_property
    def stacked_linkage(self):
        return b.Linkage(self.stacked, RULES, {"title": 2, "venue": 2})

    @cached_property
    def token_pairs(self):
        blocks = rare_blocks(self.words)
        block_counts = Counter(id_ for ids in blocks for id_ in ids)
        shared_counts = Counter(pair for ids in blocks for pair in combinations(ids, 2))
        return [
            (x, y, n, Fraction(n, block_counts[x] + block_counts[y] - n))
            for (x, y), n in shared_counts.items()
        ]

    def _alike(self, x, y):
        return b.jaccard(self.words[x], self.words[y]) >= 0.5

    def probabilistic_dedupe_publications(self):
        return [(p.a, p.b, p.rule, *p.gamma, p.weight, p.p) for p in self.linkage.pairs]

    def strongest_publication_pairs(self):
        for rank, p in enumerate(
            sorted(self.linkage.pairs, key=lambda p: (-round(p.weight, 6), p.a, p.b))[
                :40
            ],
            1,
        ):
            x, y = self.stored[p.a], self.stored[p.b]
            yield rank, p.a, p.b, x.title, y.title, x.authors, y.authors, p.weight, p.p

    def unblocked_linkage_patterns(self):
        values = [(row.title, row.pub_year, row.venue) for row in self.papers.values()]
        patterns = Counter(
            tuple(map(b.level, x, y, (2, 2, 2))) for x, y in combinations(values, 2)
        )
        model = b.FellegiSunter(patterns, [2, 2, 2])
        return [
            (*g, count, model.weight(g), b.weight_to_probability(model.weight(g)))
            for g, count in patterns.items()
        ]

    def unblocked_fuzzy_dedupe(self):
        linkage = b.Linkage(self.papers, [[]], {"title": 3, "pub_year": 2, "venue": 2})
        patterns = Counter(p.gamma for p in linkage.pairs)
        return [
            (p.a, p.b, *p.gamma, patterns[p.gamma], p.weight, p.p)
            for p in linkage.above(0.9)
        ]

    def unblocked_fuzzy_link(self):
        linkage = b.Linkage(
            self.papers, [[]], {"title": 3, "authors": 3, "pub_year": 2}, self.citations
        )
        patterns = Counter(p.gamma for p in linkage.pairs)
        return [
            (p.a, p.b, *p.gamma, patterns[p.gamma], p.weight, p.p)
            for p in linkage.above(0.9)
        ]

    def link_and_dedupe_publications(self):
        return [
            (*p.a, *p.b, p.rule, *p.gamma, p.weight, p.p)
            for p in self.stacked_linkage.pairs
        ]

    def cross_source_entities(self):
        entities = b.components(
            self.stacked, [(p.a, p.b) for p in self.stacked_linkage.above(0.9)]
        )
        counts = Counter((entity, source) for (source, _), entity in entities.items())
        return [
            (*id_, *entity, counts[entity, "df_1"], counts[entity, "df_2"])
            for id_, entity in entities.items()
        ]

    def score_citations_with_saved_model(self):
        linkage = b.Linkage(
            self.citations, RULES, COMPARISONS, self.papers, fitted=self.linkage
        )
        return [(p.a, p.b, p.gamma[0], p.weight, p.p) for p in linkage.above(0.9)]

    def publication_label_scores(self):
        predicted = {(p.a, p.b): p.p for p in self.linkage.pairs}
        labelled_rows = [
            row for row in self.judgements if row.clerical_match_score is not None
        ]
        scores_by_pair = b.grouped(
            (
                tuple(sorted((row.unique_id_l, row.unique_id_r))),
                row.clerical_match_score,
            )
            for row in labelled_rows
            if 0 <= row.clerical_match_score <= 1
        )
        for (x, y), scores in scores_by_pair.items():
            if x != y and x in self.papers and y in self.papers:
                yield x, y, max(scores), max(scores) >= 0.5, (
                    x,
                    y,
                ) in predicted, predicted.get((x, y), 0.0)

    def publication_roc(self):
        points = b.threshold_curve(
            [
                (p, is_match)
                for _, _, _, is_match, _, p in self.publication_label_scores()
            ]
        )
        return [
            (t, tp, fp, b.safe_divide(tp, n_pos), b.safe_divide(fp, n_neg))
            for t, tp, fp, n_pos, n_neg in points
        ]

    def rule_dedupe_publications(self):
        titles = {
            id_: row.title.lower() for id_, row in self.papers.items() if row.title
        }
        pairs = [
            (x, y)
            for x, y in b.blocked_pairs(self.papers, RULES[:1])
            if x in titles and y in titles
        ]
        links = [
            (x, y)
            for x, y in pairs
            if round(b.jaro_winkler(titles[x], titles[y]), 6) >= 0.8
        ]
        return b.with_cluster_sizes(b.components(self.papers, links))

    def stream_publication_clusters(self):
        return [row[:2] for row in self.rule_dedupe_publications()]

    def token_blocking_pairs(self):
        return [
            (x, y, shared, float(weight)) for x, y, shared, weight in self.token_pairs
        ]

    def meta_blocking_mean_weight(self):
        mean = Fraction(
            sum(pair[2] for pair in self.token_pairs), len(self.token_pairs) or 1
        )
        return [
            (x, y, shared, float(mean))
            for x, y, shared, _ in self.token_pairs
            if shared >= mean
        ]

    def meta_blocking_top_neighbours(self):
        adjacency = b.grouped(
            (p, (-weight, q))
            for x, y, _, weight in self.token_pairs
            for p, q in ((x, y), (y, x))
        )
        top_edges = {
            (id_, neighbour)
            for id_, edges in adjacency.items()
            for _, neighbour in sorted(edges)[:5]
        }
        for x, y, _, weight in self.token_pairs:
            if (x, y) in top_edges or (y, x) in top_edges:
                yield x, y, float(weight), (x, y) in top_edges and (y, x) in top_edges

    def sorted_neighbourhood_pairs(self):
        ordered = sorted(
            (b.clean(row.title), id_)
            for id_, row in self.papers.items()
            if b.clean(row.title)
        )
        return [
            (x[1], y[1], distance)
            for distance in range(1, 6)
            for x, y in zip(ordered, ordered[distance:])
        ]

    def schema_agnostic_resolution(self):
        matches = [
            (x, y) for x, y, *_ in self.meta_blocking_mean_weight() if self._alike(x, y)
        ]
        return b.with_cluster_sizes(b.components(self.papers, matches))

    def progressive_resolution(self):
        match_count = 0
        ranked_pairs = sorted((-weight, x, y) for x, y, _, weight in self.token_pairs)
        for rank, (neg_weight, x, y) in enumerate(ranked_pairs[: len(self.papers)], 1):
            match_count += self._alike(x, y)
            yield rank, x, y, float(-neg_weight), self._alike(x, y), match_count

    def progressive_recall_by_budget(self):
        true_matches = {row[:2] for row in self.publication_label_scores() if row[3]}
        for budget in (1, 2, 5, 10, 20):
            compared = dict(scheduled_pairs(self.words)[: budget * len(self.papers)])
            predicted = {pair for pair in compared if self._alike(*pair)}
            last_token = [None, *compared.values()][-1]
            counts = (
                len(predicted),
                len(true_matches & compared.keys()),
                len(true_matches & predicted),
            )
            yield budget, len(compared), last_token, *counts, b.safe_divide(
                counts[-1], len(true_matches)
            )

    def token_link_citations(self):
        tokens = {id_: words(row) for id_, row in self.stacked.items()}
        pairs = {
            (x, y)
            for ids in rare_blocks(tokens)
            for x, y in combinations(ids, 2)
            if x[0] != y[0]
        }
        links = [
            (y[1], x[1], similarity)
            for x, y in pairs
            if (similarity := b.jaccard(tokens[x], tokens[y])) >= 0.5
        ]
        best = {
            x: (y, float(similarity))
            for x, y, similarity in b.greedy_links(links, both_sides=False)
        }
        return [(id_, *best.get(id_, (None, None))) for id_ in self.citations]

    def blocking_quality(self):
        methods = {
            "rules": self.probabilistic_dedupe_publications(),
            "tokens": self.token_pairs,
            "mean_weight": self.meta_blocking_mean_weight(),
            "top_neighbours": self.meta_blocking_top_neighbours(),
            "sorted": self.sorted_neighbourhood_pairs(),
        }
        matches = {row[:2] for row in self.publication_label_scores() if row[3]}
        total_pairs = b.pairs_of(len(self.papers))
        for method, rows in methods.items():
            pairs = {tuple(sorted(row[:2])) for row in rows}
            tp = len(pairs & matches)
            yield method, len(pairs), tp, b.safe_divide(
                tp, len(matches)
            ), b.safe_divide(total_pairs - len(pairs), total_pairs)

    def custom_author_comparator(self):
        authors_by_id = {
            id_: map(b.tokens, (b.clean(row.authors) or "").split(","))
            for id_, row in self.papers.items()
        }
        surnames = {
            id_: {author[-1] for author in authors if author}
            for id_, authors in authors_by_id.items()
        }
        for x, y in b.blocked_pairs(self.papers, RULES[:1]):
            if surnames[x] and surnames[y]:
                yield x, y, len(surnames[x] & surnames[y]), float(
                    b.jaccard(surnames[x], surnames[y])
                )
            else:
                yield x, y, None, None
