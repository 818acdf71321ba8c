"""Match streaming records against a gazetteer, adding unmatched records to it.

The keys seen and the gazetteer's blocks are kept in Spark's state store, so the cost of a delivery depends only on the
blocks it touches. The tables are only outputs, and are committed atomically.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entitylink.functions.columns import column, quoted
from entitylink.operators.blocking import BLOCK_KEYS
from entitylink.operators.copies import limit_copies
from entitylink.plans.gazetteer import block_index, search_prepared
from entitylink.plans.matcher import Matcher
from entitylink.runtime import create_small_dataframe, stored
from entitylink.sources.table_set import Change, TableSet, append, replace
from entitylink.streaming.state import for_each_batch
from entitylink.streaming.state_index import StateIndex

CANONICAL = "canonical"
BLOCK_INDEX = "block_index"
OUTCOMES = "outcomes"
PROGRESS = "progress"
_ID_COLUMN = "_id"
_MIN_DELIVERY = -(2**63)


@dataclass(frozen=True)
class IncrementalGazetteer:
    """Appends each record's best match to `outcomes` exactly once, and promotes unmatched records to the gazetteer.

    An outcome contains the record's key and delivery, plus `match` and `score`, which are null if unmatched. `match` is
    a struct of the canonical record's `key` and whether it was `promoted` from the stream. Rows are deduplicated by
    key: only the first is processed, however late its duplicates arrive.

    The integer column `delivery` orders the deliveries, nulls first. Records are matched against the gazetteer as of
    the start of their delivery, even if the delivery spans micro-batches or shares one with other deliveries. Outcomes
    are final: an out-of-order delivery does not revise those already processed.
    """

    tables: TableSet
    key: str
    clean: Callable[[DataFrame], DataFrame]
    threshold: float
    delivery: str

    @property
    def is_set_up(self) -> bool:
        """Whether `set_up` has finished, in this run or an earlier one."""
        return PROGRESS in self.tables

    def set_up(self, matcher: Matcher, canonical_df: DataFrame, key: str) -> None:
        """Persist the matcher, its token weights and the initial canonical records.

        Incoming records must have the same column types as the canonical records. The search uses only persisted data,
        so a record's scores do not depend on when it arrives.
        """
        if CANONICAL in self.tables:
            raise FileExistsError(f"{self.tables.location} already holds a gazetteer.")
        matcher.save(self.tables.spark, self.tables.location)
        prepared_df = matcher.prepare(
            _with_source_ids(canonical_df, key, matcher, promoted=False), _ID_COLUMN
        )
        with self._index(prepared_df) as index:
            self.tables.commit(
                self._additions(index, prepared_df, step=0, batch=None, delivery=None)
            )

    @contextmanager
    def running(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> Iterator[StreamingQuery]:
        """Start or resume matching a stream read via `create_state_session`, and stop the query on context exit."""
        with self._index(self.tables.read(CANONICAL)) as index:
            deduplicated_df = stream_df.dropDuplicates([self.key])
            query = for_each_batch(
                deduplicated_df,
                partial(self._absorb, index),
                self.tables.location,
                interval,
            )
            try:
                yield query
            finally:
                query.stop()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Match all records that have arrived since the last run, and return all outcomes so far."""
        with self.running(stream_df) as query:
            query.awaitTermination()
        return self.tables.read(OUTCOMES)

    @cached_property
    def _matcher(self) -> Matcher:
        return Matcher.load(self.tables.spark, self.tables.location)

    def _index(self, prepared_df: DataFrame) -> StateIndex:
        return StateIndex(
            self.tables.spark,
            f"{self.tables.location}/blocks",
            _build_index_entries(prepared_df, None).schema,
        )

    def _absorb(self, index: StateIndex, batch_df: DataFrame, batch: int) -> None:
        """Match and commit one delivery at a time. A replayed batch resumes after its last committed delivery."""
        records_df = _with_source_ids(
            self.clean(batch_df),
            self.key,
            self._matcher,
            column(self.delivery),
            promoted=True,
        )
        incoming_df = self._matcher.prepare(stored(records_df), _ID_COLUMN)
        delivery_order = F.coalesce(
            column(self.delivery).cast("long"), F.lit(_MIN_DELIVERY)
        )
        step, last_batch, delivery = self.tables.read(PROGRESS).first()
        pending_df = (
            incoming_df.filter(delivery_order > delivery)
            if batch == last_batch
            else incoming_df
        )
        # Run once even if the first batch is empty, so that the outcomes table is created.
        while (
            delivery := pending_df.agg(F.min(delivery_order)).first()[0]
        ) is not None or OUTCOMES not in self.tables:
            step = step + 1
            pending_df = incoming_df.filter(delivery_order > delivery)
            results_df = self._matched(
                index, incoming_df.filter(delivery_order == delivery), step, delivery
            )
            unmatched_df = results_df.filter("_match IS NULL").drop(
                self.delivery, "_match", "_score"
            )
            outcomes_df = results_df.select(
                f"{_ID_COLUMN}.key", column(self.delivery), "_match", "_score"
            )
            changes = self._additions(index, unmatched_df, step, batch, delivery)
            self.tables.commit(
                {
                    OUTCOMES: append(
                        outcomes_df.toDF(self.key, self.delivery, "match", "score")
                    )
                }
                | changes
            )

    def _matched(
        self, index: StateIndex, delivery_df: DataFrame, step: int, delivery: int | None
    ) -> DataFrame:
        """Return the delivery's records with their best `_match` and its `_score`."""
        candidates_df = index.get(step, block_index(delivery_df).toDF("key")).select(
            "record.*"
        )
        visible_df = candidates_df.filter(
            F.isnull("_added_in") | (F.col("_added_in") < delivery)
        ).drop("_added_in")
        canonical_df = stored(visible_df.dropDuplicates([_ID_COLUMN]))
        matches_df = search_prepared(
            self._matcher, delivery_df, canonical_df, _ID_COLUMN, self.threshold
        ).select("id_l", "id_r", "score")
        return stored(
            delivery_df.join(
                matches_df.toDF(_ID_COLUMN, "_match", "_score"), _ID_COLUMN, "left"
            )
        )

    def _additions(
        self,
        index: StateIndex,
        prepared_df: DataFrame,
        step: int,
        batch: int | None,
        delivery: int | None,
    ) -> dict[str, Change]:
        """Index new canonical records and return the table changes to commit.

        All records are added to the gazetteer, but only the first of any duplicates is indexed, as it wins every tie.
        """
        entries_df = stored(
            _build_index_entries(
                limit_copies(prepared_df, _ID_COLUMN, self._matcher.columns, 1),
                delivery,
            )
        )
        index.add(step, entries_df)
        progress_df = create_small_dataframe(
            self.tables.spark,
            [(step, batch, delivery)],
            "step long, batch long, delivery long",
        )
        block_index_df = entries_df.selectExpr(
            "key AS block_key", f"record.{_ID_COLUMN}", "record._added_in AS added_in"
        )
        return {
            CANONICAL: append(prepared_df),
            BLOCK_INDEX: append(block_index_df),
            PROGRESS: replace(progress_df),
        }


def _with_source_ids(
    df: DataFrame, key: str, matcher: Matcher, *extra_columns: Column, promoted: bool
) -> DataFrame:
    """Assign a composite ID that is unique across both sources and breaks ties in favour of original records."""
    composite_id = F.struct(F.lit(promoted).alias("promoted"), column(key).alias("key"))
    return df.select(
        composite_id.alias(_ID_COLUMN), *map(quoted, matcher.columns), *extra_columns
    )


def _build_index_entries(prepared_df: DataFrame, delivery: int | None) -> DataFrame:
    versioned_df = prepared_df.withColumn("_added_in", F.lit(delivery).cast("long"))
    return versioned_df.selectExpr("struct(*) AS record").selectExpr(
        f"explode(record.{BLOCK_KEYS}) AS key", "record"
    )
