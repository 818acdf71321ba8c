"""A persisted gazetteer index that is built once and reused across searches.

Each prepared canonical record is stored once per block, in a table bucketed and sorted by block.
A search shuffles only the query records, and a small search reads only the pages that contain its blocks. Blocks that
are too large for one task, on either side, use a salted join instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.columns import quoted
from entitylink.operators.assignment import top_links_per_record
from entitylink.operators.features import with_upper_bound_inputs
from entitylink.operators.rule_blocks import per_block
from entitylink.operators.skew import MAX_SALTED_KEYS, salted_block_join, lookup
from entitylink.plans.gazetteer import prepare_canonical_records
from entitylink.plans.matcher import Matcher
from entitylink.runtime import stored
from entitylink.sources.bucketed import read_bucketed, write_bucketed
from entitylink.sources.files import exists, read_json, write_json
from entitylink.sources.tables import write_parquet

# Blocks with more records than this on either side are treated as skewed and salted.
CROWDED_BLOCK = 2_000
# Searches with at most this many blocks push a block filter down to the scan.
MAX_NAMED_BLOCKS = 1_000


@dataclass(frozen=True)
class GazetteerIndex:
    """A matcher with its token weights and the indexed records, split into `entries` and any skewed (`crowded`) blocks."""

    matcher: Matcher
    key: str
    max_matches: int
    entries: DataFrame
    crowded: DataFrame | None

    @classmethod
    def build(
        cls,
        matcher: Matcher,
        canonical_df: DataFrame,
        key: str,
        location: str,
        max_matches: int = 1,
    ) -> "GazetteerIndex":
        """Index cleaned canonical records. The metadata file is written last to mark the index as complete."""
        spark = canonical_df.sparkSession
        prepared = prepare_canonical_records(
            matcher,
            canonical_df.select(*map(quoted, [key, *matcher.columns])),
            key,
            max_matches,
        )
        entries = _build_index_entries(matcher, prepared, "r")
        skewed_blocks = stored(
            entries.groupBy("block").count().filter(F.col("count") > CROWDED_BLOCK)
        )
        if has_skew := not skewed_blocks.isEmpty():
            write_parquet(
                lookup(entries, skewed_blocks, ["block"], "semi", skewed_blocks),
                f"{location}/crowded",
            )
            entries = lookup(entries, skewed_blocks, ["block"], "anti", skewed_blocks)
        write_bucketed(entries.select("block", "r"), "block", f"{location}/entries")
        matcher.save(spark, location)
        write_json(
            spark,
            f"{location}/index.json",
            {"key": key, "max_matches": max_matches, "crowded": has_skew},
        )
        return cls.open(spark, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "GazetteerIndex | None":
        """Load an index written by `build`, or return None if it does not exist."""
        if not exists(spark, f"{location}/index.json"):
            return None
        metadata = read_json(spark, f"{location}/index.json")
        entries = read_bucketed(spark, f"{location}/entries")
        skewed_entries = (
            spark.read.schema(entries.schema).parquet(f"{location}/crowded")
            if metadata["crowded"]
            else None
        )
        return cls(
            Matcher.load(spark, location),
            metadata["key"],
            metadata["max_matches"],
            entries,
            skewed_entries,
        )

    def search(
        self, query_df: DataFrame, threshold: float, count: int = 1
    ) -> DataFrame:
        """Find the top matches per record, like `gazetteer.search`. `query_df` must be cleaned and is read more than once."""
        if count > self.max_matches:
            raise ValueError(
                f"This index was built for at most {self.max_matches} matches per record."
            )
        index_schema = self.entries.schema["r"].dataType
        if any(
            query_df.schema[name].dataType != index_schema[name].dataType
            for name in self.matcher.columns
        ):
            raise ValueError(
                "The compared columns must have the types that they have in the index."
            )
        prepared = self.matcher.prepare(
            query_df.select(*map(quoted, [self.key, *self.matcher.columns])), self.key
        )
        pairs = self._meet(_build_index_entries(self.matcher, prepared, "l")).filter(
            self.matcher.first_block() == F.col("via")
        )
        return top_links_per_record(
            self.matcher.matches_among(pairs, self.key, threshold), count
        )

    def _meet(self, query_entries: DataFrame) -> DataFrame:
        block_counts = (
            query_entries.groupBy("block")
            .count()
            .orderBy(F.desc("count"))
            .limit(MAX_SALTED_KEYS)
            .toArrow()
            .to_pylist()
        )
        block_filter = (
            _block_filter_sql([row["block"] for row in block_counts])
            if len(block_counts) <= MAX_NAMED_BLOCKS
            else "true"
        )
        skewed_blocks = [
            row["block"] for row in block_counts if row["count"] > CROWDED_BLOCK
        ]
        pairs = query_entries.filter(f"NOT {_block_filter_sql(skewed_blocks)}").join(
            self.entries.filter(block_filter), "block"
        )
        if skewed_blocks:
            skewed_dfs = [
                df.filter(_block_filter_sql(skewed_blocks))
                for df in (query_entries, self.entries)
            ]
            pairs = pairs.unionByName(salted_block_join(*skewed_dfs, ["block"]))
        if self.crowded is not None:
            pairs = pairs.unionByName(
                salted_block_join(
                    query_entries, self.crowded.filter(block_filter), ["block"]
                )
            )
        return pairs


def _build_index_entries(matcher: Matcher, prepared: DataFrame, side: str) -> DataFrame:
    return per_block(
        matcher.with_blocks(
            with_upper_bound_inputs(prepared, matcher.classifier.fields), side
        )
    )


def _block_filter_sql(blocks: list[int]) -> str:
    return (
        f"block IN ({', '.join(f'{block}L' for block in blocks)})"
        if blocks
        else "false"
    )
