"""Hierarchical clustering with centroid linkage, producing a full dendrogram for each component.

The distance between two records is 1 minus their score, or 1 if they were never compared. Their *affinity* is 1 minus
the squared distance, so it is nonzero only for compared pairs. If S is the summed affinity between two groups of a and
b records, the squared distance between their centroids is S(A,A) / (2a^2) + S(B,B) / (2b^2) - S(A,B) / (ab). Merging
only adds these sums. This is the Lance-Williams (1967) update in integer arithmetic, so distances compare exactly.

A merge can reduce the distance between groups, even those with no compared pair, so each component is merged
sequentially in a single task. That task holds the component's ids and the compared pairs of its *distinct* records.
Because ties go to the smaller id, only two copies of a record are active at a time, however many there are.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from entitylink.functions.scores import MILLION, to_millionths
from entitylink.operators.component_tasks import COMPONENT_COL, solve_small_components

_MAX_AFFINITY = MILLION**2
# For group sizes below 2 ** 32, distinct fractions remain distinct when floored to this many fractional bits.
_EXACT_DECIMAL_PLACES = 260


def build_dendrograms(
    members: DataFrame, scored_pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per merge: `component_id`, `merge_no`, `group_l` < `group_r`, `merged_size`, `squared_distance`.

    `members` holds each record's `id`, `profile` and `cluster_id`. `scored_pairs` holds the profile pairs within each
    `cluster_id`, including a self-pair for each profile with copies. A group is identified by its smallest id, and ties
    go to the smaller ids. Merges are numbered from 1, and `applied` is true until the first merge whose groups are
    further apart than two records scoring `threshold`.
    """
    records = members.selectExpr(
        f"cluster_id AS {COMPONENT_COL}",
        "profile AS id_l",
        "id AS id_r",
        "bigint(NULL) AS score",
    )
    pairs = scored_pairs.select(
        "cluster_id", "id_l", "id_r", to_millionths(F.col("score"))
    )
    id_exprs = "id AS component_id", "0 AS merge_no", "id AS group_l", "id AS group_r"
    schema = members.selectExpr(
        *id_exprs, "0L AS merged_size", "0D AS squared_distance", "true AS applied"
    ).schema
    arrow_schema = to_arrow_schema(schema)
    max_squared_distance = (1 - Fraction(str(threshold))) ** 2

    def compute_merges(table: pa.Table) -> pa.Table:
        merges = [
            dict(zip(arrow_schema.names, merge))
            for merge in _iter_merges(table, max_squared_distance)
        ]
        return pa.Table.from_pylist(merges, arrow_schema)

    return solve_small_components(
        records.union(pairs), compute_merges, schema, max_edges=math.inf
    )[0]


def _iter_merges(table: pa.Table, max_squared_distance: Fraction) -> Iterator[tuple]:
    components = defaultdict(_ComponentGroups)
    columns = (
        table[name].to_pylist() for name in (COMPONENT_COL, "id_l", "id_r", "score")
    )
    for component, id_l, id_r, score in zip(*columns):
        if score is None:
            components[component].copies[id_l].append(id_r)
        else:
            components[component].affinities[id_l, id_r] = (
                _MAX_AFFINITY - (MILLION - score) ** 2
            )
    for component, groups in components.items():
        is_applied = True
        for merge_no, (low_id, high_id, size, squared_distance) in enumerate(
            groups.merged(), start=1
        ):
            is_applied = is_applied and squared_distance <= max_squared_distance
            yield component, merge_no, low_id, high_id, size, float(
                squared_distance
            ), is_applied


class _ComponentGroups:
    """Clustering state for one component. A profile's last copy stores the affinity sums for its pending copies."""

    def __init__(self):
        self.copies = defaultdict(list)
        self.affinities = {}
        self._sizes = {}
        self._inner = {}
        self._between = defaultdict(dict)
        self._profile_of = {}
        self._by_distance, self._by_compactness = [], []

    def merged(self) -> Iterator[tuple[Hashable, Hashable, int, Fraction]]:
        """Merge the two nearest groups until one remains, yielding their ids, combined size and squared distance."""
        for pending_ids in self.copies.values():
            pending_ids.sort(reverse=True)
        for (profile_l, profile_r), affinity in self.affinities.items():
            if profile_l != profile_r:
                self._link(
                    self.copies[profile_l][0], self.copies[profile_r][0], affinity
                )
        for profile in 2 * list(self.copies):
            self._admit_copy(profile)
        while len(self._sizes) > 1:
            low_id, high_id = self._nearest()
            yield low_id, high_id, self._sizes[low_id] + self._sizes[high_id], Fraction(
                *self._distance(low_id, high_id)
            ) / _MAX_AFFINITY
            self._merge(low_id, high_id)

    def _distance(self, low_id: Hashable, high_id: Hashable) -> tuple[int, int]:
        a = self._sizes[low_id]
        b = self._sizes[high_id]
        cross_affinity = self._between[low_id].get(high_id, 0)
        return (
            self._inner[low_id] * b * b
            + self._inner[high_id] * a * a
            - 2 * cross_affinity * a * b,
            2 * (a * b) ** 2,
        )

    def _nearest(self) -> tuple[Hashable, Hashable]:
        """Return the ids of the two nearest groups.

        No pair with zero affinity is nearer than the two least compact groups, so only that extra pair is checked.
        """
        least_compact = []
        while len(least_compact) < 2:
            entry = _, group_id, size = heapq.heappop(self._by_compactness)
            if self._sizes.get(group_id) == size:
                least_compact.append(entry)
        for entry in least_compact:
            heapq.heappush(self._by_compactness, entry)
        self._offer(least_compact[0][1], least_compact[1][1])
        while True:
            _, low_id, high_id, sizes = heapq.heappop(self._by_distance)
            if sizes == (self._sizes.get(low_id), self._sizes.get(high_id)):
                return low_id, high_id

    def _merge(self, low_id: Hashable, high_id: Hashable) -> None:
        inner_affinity = (
            self._inner[low_id]
            + self._inner.pop(high_id)
            + 2 * self._between[low_id].get(high_id, 0)
        )
        for neighbour_id, affinity in self._between.pop(high_id, {}).items():
            del self._between[neighbour_id][high_id]
            if neighbour_id != low_id:
                self._link(
                    low_id,
                    neighbour_id,
                    affinity + self._between[low_id].get(neighbour_id, 0),
                )
        self._enter(
            low_id, self._sizes[low_id] + self._sizes.pop(high_id), inner_affinity
        )
        for group_id in (low_id, high_id):
            if group_id in self._profile_of:
                self._admit_copy(self._profile_of.pop(group_id))

    def _admit_copy(self, profile: Hashable) -> None:
        if not (pending_ids := self.copies[profile]):
            return
        group_id = pending_ids.pop()
        if pending_ids:
            for neighbour_id, affinity in list(self._between[pending_ids[0]].items()):
                self._link(group_id, neighbour_id, affinity)
            self._link(
                group_id, pending_ids[0], self.affinities.get((profile, profile), 0)
            )
        self._profile_of[group_id] = profile
        self._enter(group_id, 1, _MAX_AFFINITY)

    def _enter(self, group_id: Hashable, size: int, inner_affinity: int) -> None:
        self._sizes[group_id], self._inner[group_id] = size, inner_affinity
        heapq.heappush(
            self._by_compactness,
            ((inner_affinity << _EXACT_DECIMAL_PLACES) // size**2, group_id, size),
        )
        for neighbour_id in self._between[group_id]:
            if neighbour_id in self._sizes:
                self._offer(group_id, neighbour_id)

    def _offer(self, first_id: Hashable, second_id: Hashable) -> None:
        low_id, high_id = sorted((first_id, second_id))
        numerator, denominator = self._distance(low_id, high_id)
        sizes = self._sizes[low_id], self._sizes[high_id]
        heapq.heappush(
            self._by_distance,
            (
                (numerator << _EXACT_DECIMAL_PLACES) // denominator,
                low_id,
                high_id,
                sizes,
            ),
        )

    def _link(self, first_id: Hashable, second_id: Hashable, affinity: int) -> None:
        self._between[first_id][second_id] = self._between[second_id][first_id] = (
            affinity
        )
