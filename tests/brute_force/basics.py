"""Reference implementations of the string metrics, graph algorithms and models."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, product
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

# Letters grouped by Soundex digit, starting at 1.
SOUNDEX_GROUPS = ["bfpv", "cgjkqsxz", "dt", "l", "mn", "r"]
# ASCII transliterations for the letters and quotes in the test tables that accent stripping does not handle.
TRANSLITERATIONS = {
    **dict(zip("øłđðæœþ’ё", "o l d d ae oe th ' io".split())),
    **dict(zip("абвгдежзийклмноп", "a b v g d e zh z i i k l m n o p".split())),
    **dict(zip("рстуфхцчшщъыьэюя", "r s t u f kh ts ch sh shch ' y ' e iu ia".split())),
    **dict(zip("カキクケコサシスセソ", "ka ki ku ke ko sa shi su se so".split())),
    **dict(zip("タチツテトナニヌネノ", "ta chi tsu te to na ni nu ne no".split())),
}


def read(directory, table_name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()
    ]


def map_fields(row, func, fields):
    return SimpleNamespace(
        **{
            name: func(value) if name in fields else value
            for name, value in vars(row).items()
        }
    )


def blanks_to_null(row):
    return map_fields(row, lambda value: None if value == "" else value, vars(row))


def fold(text):
    return "".join(
        c
        for c in unicodedata.normalize("NFKD", text)
        if unicodedata.category(c) != "Mn"
    ).replace("ß", "ss")


def clean(text):
    normalized = re.sub(" +", " ", fold(text or "")).replace("\n", " ")
    return (
        normalized.strip(" \t\r\n").strip('"').strip("'").lower().strip(" \t\r\n")
        or None
    )


def clean_to_ascii(text):
    transliterated = "".join(
        TRANSLITERATIONS.get(c, c)
        for c in unicodedata.normalize("NFKC", text or "").lower()
    )
    return clean("".join(filter(str.isascii, fold(transliterated))))


def clean_product(text):
    normalized = fold(text or "").translate(str.maketrans("\n/:", "   ", "-',"))
    return (
        re.sub(" +", " ", normalized).strip(" \t\r").strip('"').lower().strip(" \t\r")
        or None
    )


def tokens(text):
    return [
        "".join(run)
        for is_token, run in groupby(text or "", lambda c: c.isalpha() or c.isdecimal())
        if is_token
    ]


def soundex(word):
    digit_by_letter = {
        letter: str(digit)
        for digit, letters in enumerate(SOUNDEX_GROUPS, 1)
        for letter in letters
    }
    codes = [
        digit_by_letter.get(letter) for letter in word[0] + re.sub("[hw]", "", word[1:])
    ]
    return (
        word[0].upper()
        + "".join(filter(None, [code for code, _ in groupby(codes)][1:]))
        + "000"
    )[:4]


@cache
def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def within_edit_distance(a, b, max_edits):
    """Check that the edit distance is at most `max_edits` by recursively trying each edit at the first mismatch."""
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    n = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        within_edit_distance(a[n + i :], b[n + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def similar_value_pairs(values, metric, threshold):
    """Return the pairs of non-null values that meet the threshold, in both orders and including self-pairs."""
    texts = [value for value in values if value is not None]
    doc_freq = Counter(word for text in texts for word in set(tokens(text)))
    vectors = {}
    for text in texts:
        weights = {
            word: n * math.log1p(len(texts) / doc_freq[word])
            for word, n in Counter(tokens(text)).items()
        }
        vectors[text] = {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def is_similar(a, b):
        if metric == "edit":
            return within_edit_distance(a, b, threshold)
        return (
            round(
                sum(
                    weight * vectors[b].get(word, 0)
                    for word, weight in vectors[a].items()
                ),
                6,
            )
            >= threshold / 100
        )

    return {
        pair
        for a in vectors
        for b in vectors
        if a <= b and is_similar(a, b)
        for pair in ((a, b), (b, a))
    }


def edit_similarity(a, b):
    return (
        0.0 if a is None or b is None else 1 - levenshtein(a, b) / max(len(a), len(b))
    )


@cache
def jaro_winkler(a, b):
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    match_window = max(max(len(a), len(b)) // 2 - 1, 0)
    matches = {}
    for i, x in enumerate(a):
        for j in range(max(i - match_window, 0), min(i + match_window + 1, len(b))):
            if b[j] == x and j not in matches:
                matches[j] = x
                break
    if not matches:
        return 0.0
    m = len(matches)
    transpositions = (
        sum(b[j] != x for j, x in zip(sorted(matches), matches.values())) // 2
    )
    jaro = (m / len(a) + m / len(b) + (m - transpositions) / m) / 3
    prefix_len = max(
        size for size in range(min(4, len(a), len(b)) + 1) if a[:size] == b[:size]
    )
    return jaro + 0.1 * prefix_len * (1 - jaro) if round(jaro, 6) >= 0.7 else jaro


@cache
def affine_gap(a, b):
    aligned, gap_a, gap_b = (defaultdict(lambda: math.inf) for _ in range(3))
    aligned[0, 0] = 0.0
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            if i and j:
                diagonal = (i - 1, j - 1)
                aligned[i, j] = min(
                    aligned[diagonal], gap_a[diagonal], gap_b[diagonal]
                ) + (a[i - 1] != b[j - 1])
            if i:
                gap_a[i, j] = min(
                    aligned[i - 1, j] + 1, gap_a[i - 1, j] + 0.5, gap_b[i - 1, j] + 1
                )
            if j:
                gap_b[i, j] = min(
                    aligned[i, j - 1] + 1, gap_a[i, j - 1] + 1, gap_b[i, j - 1] + 0.5
                )
    return min(table[len(a), len(b)] for table in (aligned, gap_a, gap_b))


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b))


def level(a, b, levels):
    if a is None or b is None:
        return -1
    if levels == 2:
        return int(a == b)
    return sum(
        round(jaro_winkler(a, b), 6) >= cutoff
        for cutoff in (0.94, 0.88, 0.70)[: levels - 1]
    )


def micro(score):
    return round(round(score, 6) * 1_000_000)


def sigmoid(z):
    return 1 / (1 + math.exp(-z))


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def pairs_of(count):
    return count * (count - 1) // 2


def grouped(items):
    groups = defaultdict(list)
    for key, value in items:
        groups[key].append(value)
    return groups


def blocked_pairs(first, rules, second=None):
    """Map each candidate ID pair to the index of its first matching blocking rule (a list of exact-match columns)."""

    def build_blocks(records, rule):
        keyed_ids = (
            (tuple(getattr(records[id_], name) for name in rule), id_)
            for id_ in sorted(records)
        )
        return grouped((key, id_) for key, id_ in keyed_ids if None not in key)

    pairs = {}
    for rule_index, rule in enumerate(rules):
        right_blocks = None if second is None else build_blocks(second, rule)
        for key, ids in build_blocks(first, rule).items():
            for pair in (
                combinations(ids, 2)
                if second is None
                else [(a, b) for a in ids for b in right_blocks[key]]
            ):
                pairs.setdefault(pair, rule_index)
    return pairs


def components(nodes, edges):
    neighbours = grouped(edge for a, b in edges for edge in ((a, b), (b, a)))
    labels = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def with_cluster_sizes(labels):
    sizes = Counter(labels.values())
    return [(node, cluster, sizes[cluster]) for node, cluster in labels.items()]


def average_linkage(nodes, scores, threshold):
    """Return each node's cluster ID under average linkage. `scores` maps ordered pairs to integer millionths."""
    clusters = {node: [node] for node in nodes}
    totals = {pair: scores.get(pair, 0) for pair in combinations(sorted(nodes), 2)}
    while totals:
        means = {
            (a, b): Fraction(total, len(clusters[a]) * len(clusters[b]))
            for (a, b), total in totals.items()
        }
        low, high = min(means, key=lambda pair: (-means[pair], pair))
        if means[low, high] < threshold:
            break
        clusters[low] += clusters.pop(high)
        del totals[low, high]
        for other in set(clusters) - {low}:
            totals[min(low, other), max(low, other)] += totals.pop(
                (min(high, other), max(high, other))
            )
    return {
        node: cluster_id for cluster_id, members in clusters.items() for node in members
    }


def centroid_merges(nodes, scores, max_sq_distance=Fraction(1, 4)):
    """Yield (step, left ID, right ID, size, squared distance, applied) for each centroid-linkage merge.

    `scores` maps ordered pairs to integer millionths.
    """

    @cache
    def mean_sq_dist(first, second):
        dists = [
            1_000_000 - scores.get((min(x, y), max(x, y)), 0)
            for x, y in product(first, second)
            if x != y
        ]
        return Fraction(
            sum(dist**2 for dist in dists), len(first) * len(second) * 10**12
        )

    clusters = [(node,) for node in sorted(nodes)]
    applied = True
    for step in range(1, len(nodes)):
        candidates = combinations(sorted(clusters), 2)
        sq_distance, low, high = min(
            (mean_sq_dist(x, y) - mean_sq_dist(x, x) / 2 - mean_sq_dist(y, y) / 2, x, y)
            for x, y in candidates
        )
        clusters = [low + high, *set(clusters) - {low, high}]
        applied = applied and sq_distance <= max_sq_distance
        yield step, low[0], high[0], len(low + high), float(sq_distance), applied


def greedy_links(links, both_sides):
    matched_l, matched_r, selected = set(), set(), []
    for a, b, score in sorted(links, key=lambda link: (-link[2], link[0], link[1])):
        if a not in matched_l and not (both_sides and b in matched_r):
            matched_l.add(a)
            matched_r.add(b)
            selected.append((a, b, score))
    return selected


def best_threshold(scores, beta):
    counts = Counter(map(micro, scores))
    total = sum(score * count for score, count in counts.items())
    cum_score = 0
    cum_count = 0
    candidates = []
    for score in sorted(counts, reverse=True) if total else []:
        cum_score = cum_score + score * counts[score]
        cum_count = cum_count + counts[score]
        p = Fraction(cum_score, cum_count * 1_000_000)
        r = Fraction(cum_score, total)
        candidates.append(
            (
                (1 + beta**2) * p * r / (r + beta**2 * p),
                score / 1e6,
                cum_count,
                float(p),
                float(r),
            )
        )
    return max(candidates)[1:] if candidates else None


def threshold_curve(labelled):
    """Return (threshold, true positives, false positives, matches, non-matches) rows from (score, is_match) pairs."""
    scores = [
        [micro(score) for score, is_match in labelled if is_match == label]
        for label in (True, False)
    ]
    return [
        (
            threshold,
            *(
                sum(score >= threshold for score in class_scores)
                for class_scores in scores
            ),
            *map(len, scores),
        )
        for threshold in set(scores[0] + scores[1])
    ]


def logistic_regression(features, labels):
    """Fit by Newton's method with a unit L2 penalty and return the fitted probabilities."""
    x = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - labels) + penalty @ weights
        )
    return p.tolist()


class FellegiSunter:
    """Fellegi-Sunter model fitted by expectation maximisation over a Counter of comparison-level patterns."""

    def __init__(self, patterns, levels, convergence=0.01, iterations=4):
        self.share = 0.3
        self.m = [
            [(1 + 8 * g) / sum(1 + 8 * h for h in range(n)) for g in range(n)]
            for n in levels
        ]
        self.u = [probs[::-1] for probs in self.m]
        self.history = [(self.share, self._log_likelihood(patterns), None)]
        for _ in range(iterations if patterns else 0):
            prev_params = self._flat()
            matches = {
                g: count * weight_to_probability(self.weight(g))
                for g, count in patterns.items()
            }
            non_matches = {
                g: count * weight_to_probability(-self.weight(g))
                for g, count in patterns.items()
            }
            self.share = self._estimate(
                sum(matches.values()), sum(patterns.values()), self.share
            )
            for table, counts in ((self.m, matches), (self.u, non_matches)):
                for k, probs in enumerate(table):
                    observed = sum(value for g, value in counts.items() if g[k] >= 0)
                    for v, old in enumerate(probs):
                        probs[v] = self._estimate(
                            sum(value for g, value in counts.items() if g[k] == v),
                            observed,
                            old,
                        )
            max_change = max(abs(a - b) for a, b in zip(prev_params, self._flat()))
            self.history.append(
                (self.share, self._log_likelihood(patterns), max_change)
            )
            if max_change < convergence:
                break

    def terms(self, pattern):
        log_bayes_factors = [
            0.0 if g < 0 else math.log2(m[g] / u[g])
            for g, m, u in zip(pattern, self.m, self.u)
        ]
        return [math.log2(self.share / (1 - self.share)), *log_bayes_factors]

    def weight(self, pattern):
        return sum(self.terms(pattern))

    def _log_likelihood(self, patterns):
        def likelihood(table, pattern):
            return math.prod(probs[g] for probs, g in zip(table, pattern) if g >= 0)

        mixture = {
            g: self.share * likelihood(self.m, g)
            + (1 - self.share) * likelihood(self.u, g)
            for g in patterns
        }
        return math.fsum(count * math.log(mixture[g]) for g, count in patterns.items())

    def _flat(self):
        return [self.share, *sum(self.m + self.u, [])]

    @staticmethod
    def _estimate(numerator, denominator, fallback):
        return (
            min(max(numerator / denominator, 1e-9), 1 - 1e-9)
            if denominator
            else fallback
        )


def weight_to_probability(weight):
    return 1 / (1 + 2**-weight)


def frequency_weights(values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    frequencies = {value: count / total for value, count in counts.items()}
    sum_of_squares = sum(frequency**2 for frequency in frequencies.values())
    return {
        value: math.log2(sum_of_squares / frequency)
        for value, frequency in frequencies.items()
    }


class Linkage:
    """Compares and scores all candidate pairs, with a term frequency adjustment on the first comparison.

    `rules` is either a list of blocking rules (lists of exact-match columns) or a dict of candidate pair to rule index.
    """

    def __init__(
        self, first, rules, comparisons, second=None, fitted=None, **fit_kwargs
    ):
        right = first if second is None else second
        rule_by_pair = (
            rules if isinstance(rules, dict) else blocked_pairs(first, rules, second)
        )
        gammas = {
            (a, b): tuple(
                level(getattr(first[a], name), getattr(right[b], name), n)
                for name, n in comparisons.items()
            )
            for a, b in rule_by_pair
        }
        name = next(iter(comparisons))
        values = [
            getattr(row, name) for row in [*first.values(), *(second or {}).values()]
        ]
        self.model = (
            fitted.model
            if fitted
            else FellegiSunter(
                Counter(gammas.values()), comparisons.values(), **fit_kwargs
            )
        )
        self.rarity = fitted.rarity if fitted else frequency_weights(values)
        self.pairs = []
        for (a, b), gamma in gammas.items():
            value = getattr(first[a], name)
            tf_adjustment = (
                self.rarity[value]
                if value is not None and value == getattr(right[b], name)
                else 0.0
            )
            weight = self.model.weight(gamma) + tf_adjustment
            scores = {
                "rarity": tf_adjustment,
                "weight": weight,
                "p": weight_to_probability(weight),
            }
            self.pairs.append(
                SimpleNamespace(
                    a=a, b=b, rule=rule_by_pair[a, b], gamma=gamma, **scores
                )
            )

    def above(self, threshold):
        return [pair for pair in self.pairs if round(pair.p, 6) > threshold]
