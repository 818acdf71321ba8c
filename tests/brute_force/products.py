"""Brute-force reference implementations of the offer and product catalogue jobs."""

import math
import re
from collections import Counter
from functools import cached_property

from tests.brute_force import basics as b


def block_keys(title):
    tokens = b.tokens(title)
    code_keys = {
        f"c:{token}"
        for token in tokens
        if len(token) >= 7 and re.search("[0-9]", token)
    }
    return code_keys | ({f"w:{tokens[0]} {tokens[1]}"} if len(tokens) > 1 else set())


def cosine(x, y):
    norm_product = math.hypot(*x.values()) * math.hypot(*y.values())
    return (
        sum(x[token] * y[token] for token in x.keys() & y.keys()) / norm_product
        if norm_product
        else 0.0
    )


def features(x, y):
    has_prices = bool(x.price and y.price)
    return (
        b.edit_similarity(x.title, y.title),
        cosine(x.title_weights, y.title_weights),
        cosine(x.description_weights, y.description_weights),
        int(None in (x.description, y.description)),
        abs(math.log(x.price) - math.log(y.price)) if has_prices else 0.0,
        int(not has_prices),
    )


def score(x, y):
    return round(
        b.sigmoid(
            -10 + sum(w * f for w, f in zip((2, 8, 5, 3, -3, -0.5), features(x, y)))
        ),
        6,
    )


class Products:
    def __init__(self, data_dir):
        self.raw_offers = {row.offer_no: row for row in b.read(data_dir, "offers")}
        self.raw_products = {
            row.product_no: row for row in b.read(data_dir, "catalog_products")
        }
        self.offers = {
            offer_no: self._cleaned(row) for offer_no, row in self.raw_offers.items()
        }
        self.products = {
            product_no: self._cleaned(row)
            for product_no, row in self.raw_products.items()
        }
        records = [*self.offers.values(), *self.products.values()]
        corpus = [row.description for row in records if row.description]
        doc_freq = Counter(token for text in corpus for token in set(b.tokens(text)))

        def compute_tfidf(text):
            return {
                t: n * math.log(1 + len(corpus) / (doc_freq[t] or 1))
                for t, n in Counter(b.tokens(text)).items()
            }

        for row in records:
            row.title_weights, row.description_weights = compute_tfidf(
                row.title
            ), compute_tfidf(row.description)

    @staticmethod
    def _cleaned(row):
        row = b.map_fields(row, b.clean_product, ["title", "description", "price"])
        amount = (row.price or "")[1:]
        row.price = (
            float(amount) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", amount) else None
        )
        return row

    @cached_property
    def candidates(self):
        index = b.grouped(self.build_catalog_index())
        return {
            n: sorted({p for key in block_keys(row.title) for p in index[key]})
            for n, row in self.offers.items()
        }

    @cached_property
    def ranked(self):
        """Map each offer to its (score, product_no) candidates, sorted by descending score."""
        scored = {
            n: [(score(self.offers[n], self.products[p]), p) for p in ps]
            for n, ps in self.candidates.items()
        }
        return {
            n: sorted(candidates, key=lambda candidate: -candidate[0])
            for n, candidates in scored.items()
        }

    def load_product_tables(self):
        for source, rows in enumerate((self.offers, self.products)):
            for position, id_ in enumerate(sorted(rows)):
                yield source, id_, position, rows[id_].title, rows[
                    id_
                ].description, rows[id_].price

    def build_catalog_index(self):
        return [
            (key, product_no)
            for product_no, row in self.products.items()
            for key in block_keys(row.title)
        ]

    def offer_candidates(self):
        return [
            (n, len(ps), ps, [self.products[p].title for p in ps])
            for n, ps in self.candidates.items()
            if ps
        ]

    def offer_pair_features(self):
        return [
            (n, p, *features(self.offers[n], self.products[p]))
            for n, ps in self.candidates.items()
            for p in ps
        ]

    def known_product_links(self):
        by_code = b.grouped(
            (row.unique_id, product_no)
            for product_no, row in self.products.items()
            if row.unique_id
        )
        return [
            (n, p, row.unique_id)
            for n, row in self.offers.items()
            for p in by_code[row.unique_id]
        ]

    def search_catalog(self):
        for offer, candidates in self.ranked.items():
            yield from (
                (offer, rank, p, prob)
                for rank, (prob, p) in enumerate(candidates[:2], 1)
                if prob >= 0.5
            )

    search_catalog_index = search_catalog

    def gazetteer_evaluation(self):
        truth = {row[:2] for row in self.known_product_links()}
        matches = [(offer, product) for offer, _, product, _ in self.search_catalog()]
        predicted = {
            (n, p)
            for n, p in matches
            if self.offers[n].unique_id and self.products[p].unique_id
        }
        tp = len(predicted & truth)
        precision_recall = b.safe_divide(tp, len(predicted)), b.safe_divide(
            tp, len(truth)
        )
        return [
            (
                len(predicted),
                len(truth),
                tp,
                len(predicted - truth),
                len(truth - predicted),
                *precision_recall,
            )
        ]

    def gazetteer_table_merge(self):
        best = b.best_threshold(
            [prob for candidates in self.ranked.values() for prob, _ in candidates], 1
        )
        for id_, row in self.products.items():
            yield "gazetteer", f"product:{id_}", row.title, row.description, row.price, None
        for id_, row in self.offers.items():
            match = next(
                (
                    f"product:{p}"
                    for prob, p in self.ranked[id_]
                    if best and prob >= best[0]
                ),
                None,
            )
            for table in ["messy"] if match else ["messy", "gazetteer"]:
                yield table, f"offer:{id_}", row.title, row.description, row.price, match

    gazetteer_database_sync = gazetteer_table_merge

    def evaluate_product_clusters(self):
        clusters = {row[1]: row[5] or row[1] for row in self.gazetteer_table_merge()}
        sources = {"offer": self.offers, "product": self.products}
        assignments = [
            (row.unique_id, clusters[f"{src}:{n}"])
            for src in sources
            for n, row in sources[src].items()
        ]
        entities = b.grouped(
            (code, cluster) for code, cluster in assignments if code
        ).values()
        sizes = Counter(cluster for ids in entities for cluster in ids)
        for size, group in b.grouped((len(ids), ids) for ids in entities).items():
            errors = [
                (
                    len(set(ids)) > 1,
                    any(sizes[cluster] > ids.count(cluster) for cluster in ids),
                )
                for ids in group
            ]
            bcubed = [
                (ids.count(cluster) / sizes[cluster], ids.count(cluster) / size)
                for ids in group
                for cluster in ids
            ]
            means = [sum(values) / len(bcubed) for values in zip(*bcubed)]
            yield size, len(group), errors.count((False, False)), *map(
                sum, zip(*errors)
            ), *means

    def stream_catalog_search(self):
        best = {
            offer: (product, prob)
            for offer, rank, product, prob in self.search_catalog()
            if rank == 1
        }
        return [(offer, *best.get(offer, (None, None))) for offer in self.offers]

    def stream_daily_match_counts(self):
        dates = {
            offer_no: row.listed_at and row.listed_at.date()
            for offer_no, row in self.offers.items()
        }
        by_date = b.grouped(
            (dates[offer], product is not None)
            for offer, product, _ in self.stream_catalog_search()
        )
        return [
            (date, len(matched), matched.count(True), matched.count(False))
            for date, matched in by_date.items()
        ]

    def stream_gazetteer_growth(self):
        index = b.grouped(
            (key, (0, product_no)) for key, product_no in self.build_catalog_index()
        )
        sources = (self.products, self.offers)
        source_names = ("product", "offer")
        for batch, offer_nos in sorted(
            b.grouped((row.batch_no, n) for n, row in self.offers.items()).items()
        ):
            new_entries = []
            for offer_no in offer_nos:
                offer = self.offers[offer_no]
                candidates = {
                    candidate
                    for key in block_keys(offer.title)
                    for candidate in index[key]
                }
                best = min(
                    ((-score(offer, sources[src][n]), src, n) for src, n in candidates),
                    default=(0,),
                )
                if best[0] <= -0.5:
                    yield offer_no, batch, f"{source_names[best[1]]}:{best[2]}", -best[
                        0
                    ], False
                else:
                    new_entries += [
                        (key, (1, offer_no)) for key in block_keys(offer.title)
                    ]
                    yield offer_no, batch, None, None, True
            for key, entry in new_entries:
                index[key].append(entry)
