"""Brute-force reference implementations of the film catalogue jobs."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

from tests.brute_force import basics as b


class Titles:
    def __init__(self, data_dir):
        self.stored = {row.unique_id: row for row in b.read(data_dir, "screen_titles")}
        self.records = {id_: b.blanks_to_null(row) for id_, row in self.stored.items()}
        self.linkage = b.Linkage(
            self.records, [["title_type", "director"]], {"title": 4, "director": 2}
        )

    def title_comparison_vectors(self):
        for p in self.linkage.pairs:
            titles = self.records[p.a].title, self.records[p.b].title
            yield p.a, p.b, b.jaro_winkler(*titles), *(
                b.level(*titles, levels) for levels in (2, 3, 4)
            )

    def affine_gap_titles(self):
        for p in self.linkage.pairs:
            x = b.clean(self.records[p.a].title)
            y = b.clean(self.records[p.b].title)
            yield p.a, p.b, *(
                (b.affine_gap(x, y), b.affine_gap(x, y) / len(x + y))
                if x and y
                else (None, None)
            )

    def probabilistic_dedupe_titles(self):
        for p in self.linkage.above(0.95):
            x, y = self.stored[p.a], self.stored[p.b]
            yield p.a, p.b, x.title, y.title, x.director, p.gamma[0], p.weight, p.p

    def explain_title_pairs(self):
        for p in self.linkage.above(0.95):
            prior, title, director = self.linkage.model.terms(p.gamma)
            terms = {
                "prior": prior,
                "title": title,
                "title_frequency": p.rarity,
                "director": director,
            }
            for step, (term, cumulative_weight) in enumerate(
                zip(terms, accumulate(terms.values()))
            ):
                yield p.a, p.b, step, term, terms[term], b.weight_to_probability(
                    cumulative_weight
                )

    def title_clusters_at_thresholds(self):
        loose, strict = (
            b.components(self.records, [(p.a, p.b) for p in self.linkage.above(t)])
            for t in (0.5, 0.9)
        )
        return [(id_, loose[id_], strict[id_]) for id_ in self.records]

    def title_score_histogram(self):
        counts = Counter(min(b.micro(p.p) // 10_000, 99) for p in self.linkage.pairs)
        return [
            (
                n,
                n / 100,
                (n + 1) / 100,
                counts[n],
                b.safe_divide(counts[n], counts.total()),
            )
            for n in range(100)
        ]

    def symmetric_score_histogram(self):
        weights = [b.micro(p.weight) for p in self.linkage.pairs]
        max_abs_weight = max(map(abs, weights))
        for n in range(100):
            low, high = Fraction(max_abs_weight * (n - 50), 50), Fraction(
                max_abs_weight * (n - 49), 50
            )
            count = sum(
                low <= weight < high or weight == high == max_abs_weight
                for weight in weights
            )
            yield n, float(low / 10**6), float(high / 10**6), count, count / len(
                weights
            )
