"""Rule-based clustering without a model: exact match on some columns and fuzzy match on one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from entitylink.functions.alignment import jaro_winkler
from entitylink.functions.columns import pair_columns, left, right
from entitylink.functions.scores import round_score
from entitylink.operators.blocking import generate_pairs_by_rules
from entitylink.operators.clusters import assign_clusters_from_profiles
from entitylink.operators.components import connected_components
from entitylink.operators.copies import DeduplicatedRecords
from entitylink.operators.rules import Rule


@dataclass(frozen=True)
class SimilarityRule:
    """Links records that match exactly on the `equal` columns and meet a Jaro-Winkler threshold on `similar`."""

    equal: tuple[str, ...]
    similar: str
    threshold: float

    @property
    def columns(self) -> list[str]:
        """All columns used by the rule."""
        return [*self.equal, self.similar]

    @property
    def blocking(self) -> list[Rule]:
        """The blocking rule on the `equal` columns."""
        return [Rule.on(*self.equal)]

    def links(
        self, left_df: DataFrame, key: str, right_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the matching pairs (`id_l`, `id_r`) within `left_df` or across the two tables."""
        pairs = generate_pairs_by_rules(left_df, key, self.blocking, right_df)
        similarity = round_score(jaro_winkler(left(self.similar), right(self.similar)))
        return pairs.filter(similarity >= self.threshold).select(
            *pair_columns(key, "id")
        )

    def clusters(self, records: DataFrame, key: str) -> DataFrame:
        """Return each record's `id`, with the smallest key in its connected component as `cluster_id`."""
        deduplicated = DeduplicatedRecords(records, key, self.columns)
        return assign_clusters_from_profiles(
            deduplicated, connected_components(self.links(deduplicated.profiles, key))
        )
