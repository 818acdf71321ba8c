"""Match streaming records against a static gazetteer and count the outcomes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entitylink.functions.columns import column
from entitylink.plans.gazetteer_index import GazetteerIndex
from entitylink.runtime import stored
from entitylink.streaming.state import BatchTable


@dataclass(frozen=True)
class GazetteerSearch:
    """Emits one row per key, with the cleaned `kept` columns and the best `match` and `score` (null if unmatched)."""

    index: GazetteerIndex
    clean: Callable[[DataFrame], DataFrame]
    threshold: float
    kept: Sequence[str] = ()

    def start(
        self, stream_df: DataFrame, sink: BatchTable, interval: str | None = None
    ) -> StreamingQuery:
        """Start matching a stream. The state store tracks the keys seen, so even late duplicates are dropped."""
        return sink.follow(
            stream_df.dropDuplicates([self.index.key]), self._outcomes, interval
        )

    def _outcomes(self, batch_df: DataFrame) -> DataFrame:
        key = self.index.key
        cleaned_df = stored(self.clean(batch_df))
        matches_df = (
            self.index.search(cleaned_df, self.threshold)
            .select("id_l", "id_r", "score")
            .toDF(key, "match", "score")
        )
        return cleaned_df.select(*map(column, [key, *self.kept])).join(
            matches_df, key, "left"
        )


def count_matches(outcomes_df: DataFrame, group_column: str) -> DataFrame:
    """Compute `matched_count` and `unmatched_count` per group. For a stream, only updated groups are emitted."""
    counts = F.count("match").alias("matched_count"), F.count_if(
        F.isnull("match")
    ).alias("unmatched_count")
    return outcomes_df.groupBy(column(group_column)).agg(*counts)
