"""Co-locate documents that share a hash bucket for comparison, without materialising candidate pairs.

Documents are indexed in several hash tables. The smallest key in a bucket is its *leader*, and all buckets with the
same leader form a *neighbourhood*. Near-duplicates share most of their buckets, so each text is shuffled to one or two
neighbourhoods rather than once per table or pair. A large neighbourhood is split into blocks (the `piece` column), and
each pair of blocks forms a bounded-size *tile*. A candidate pair is assigned to the first table in which it shares a
bucket, so it is compared in exactly one tile.

A very large neighbourhood can be probed first by comparing all of its blocks with just one of them. If that puts most
members in one cluster, comparisons within it are skipped, which keeps the work linear in the size of a near-duplicate
cluster.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.llm.corpus import prefilter_by_keys
from entitylink.operators.components import connected_components
from entitylink.operators.skew import OVERSPLIT_FACTOR, lookup
from entitylink.runtime import parallelism, repartition_fixed, stored

MAX_TABLES = 63
# Small blocks spread a neighbourhood across tasks. Once there are enough tiles, larger blocks replicate fewer texts.
PIECE_ROWS, MAX_PIECE_ROWS = 128, 768
TILE_BLOCK_BYTES = 2 << 20
# Above this many members, probing a neighbourhood for clusters first is cheaper than processing all of its tiles.
LARGE_GROUP_THRESHOLD = 8_000
# Above this many members, it is worth pruning those that cannot match anything.
HOT_BUCKET_THRESHOLD = 500
_NEIGHBOURHOOD_KEYS = ["level", "leader"]
_OPEN_TILE_COUNT_EXPR = "IF(settled, open_pieces, pieces)"
_FIRST_BLOCK_TILE_COUNT_EXPR = "IF(piece = 0, pieces, 1)"

TileFunction = Callable[[pa.RecordBatch], pa.Table]


class DistinctTexts:
    """Deduplicates the output of `with_row_keys` by exact text, so that each text is compared only once.

    `profiles` has one row per distinct text, with its smallest `key`, number of `copies`, `n_bytes` and `signature`.
    """

    def __init__(self, keyed_docs: DataFrame, signature: Column):
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        n_bytes = F.octet_length("text").alias("n_bytes")
        self._signed = stored(
            keyed_docs.select(
                "key", "doc_id", digest, n_bytes, signature.alias("signature")
            )
        )
        text_aggs = [F.first(name).alias(name) for name in ("n_bytes", "signature")]
        texts = self._signed.groupBy("digest").agg(
            F.min("key").alias("key"), F.count("*").alias("copies"), *text_aggs
        )
        self.profiles = stored(texts)

    def classes(self, matches: DataFrame) -> DataFrame:
        """Return each row's `key`, `doc_id`, `class_key` (the smallest key in its connected component) and `n_links`.

        `matches` maps a text's `key` to a `centre` in the same cluster and counts its `links` to rows with other texts.
        """
        link_counts = matches.groupBy("key").agg(F.sum("links").alias("links"))
        texts = self.profiles.join(
            _find_connected_components(matches), "key", "left"
        ).join(link_counts, "key", "left")
        cluster_exprs = [
            "coalesce(cluster_id, key) AS class_key",
            "coalesce(links, 0) + copies - 1 AS n_links",
        ]
        digest_counts = self.profiles.selectExpr("digest", "copies AS count")
        members = self._signed.select("key", "doc_id", "digest")
        return lookup(
            members,
            texts.selectExpr("digest", *cluster_exprs),
            ["digest"],
            demand=digest_counts,
        ).drop("digest")


def with_cluster_columns(members: DataFrame) -> DataFrame:
    """Add `class_id` (the cluster's smallest `doc_id`), `class_size` and `kept` (true for its smallest `key`)."""
    members = stored(members)
    aggs = F.min("doc_id").alias("class_id"), F.count("*").alias("count")
    clusters = stored(members.groupBy("class_key").agg(*aggs).filter("count > 1"))
    return lookup(
        members, clusters, ["class_key"], "left", demand=clusters
    ).withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "class_size": F.coalesce("count", F.lit(1)),
            "kept": F.col("key") == F.col("class_key"),
        }
    )


class Neighbourhoods:
    """Applies a function to each tile: profile rows with their text, `level`, `leader` and `piece`, sorted by key.

    Members of the same `group` are never compared. Members of a neighbourhood's largest group are flagged as `settled`
    and assigned to separate blocks, which are never paired with each other.
    """

    def __init__(self, members: DataFrame, texts: DataFrame):
        self._texts = texts
        self._members = stored(members)
        self._grids = stored(
            _grids(self._members).filter("pieces > 1 OR open_pieces = 0")
        )

    @classmethod
    def of(
        cls, entries: DataFrame, profiles: DataFrame, texts: DataFrame
    ) -> "Neighbourhoods":
        """Build neighbourhoods from `entries`, which map each `key` to a `bucket` in a `table`.

        Each `level` is searched independently. Buckets with no entry flagged as `searching` are skipped.
        """
        return cls(
            _with_singleton_groups(_members(entries).join(profiles, "key")), texts
        )

    @classmethod
    def gathered(
        cls, entries: DataFrame, profiles: DataFrame, texts: DataFrame
    ) -> "Neighbourhoods":
        """Like `of`, but for members with many leaders. Texts and signatures are materialised once per key."""
        members = stored(_members(entries))
        member_profiles = stored(profiles.join(members.select("key"), "key", "semi"))
        member_texts = stored(
            prefilter_by_keys(texts, member_profiles).join(
                member_profiles.select("key", "signature"), "key"
            )
        )
        return cls(
            _with_singleton_groups(
                members.join(member_profiles.select("key", "n_bytes"), "key")
            ),
            member_texts,
        )

    def search(self, tile_fn: TileFunction, schema: str) -> DataFrame:
        """Apply `tile_fn` to every tile and return the combined results."""
        return self._on_tiles(
            self._members, self._grids, _OPEN_TILE_COUNT_EXPR, tile_fn, schema
        )

    def thinned(
        self, find_unmatchable: Callable[[DataFrame], DataFrame]
    ) -> "Neighbourhoods":
        """Prune hot neighbourhoods by removing each `key` that `find_unmatchable` returns, given all of their texts."""
        hot_neighbourhoods = self._grids.filter(
            F.col("count") > HOT_BUCKET_THRESHOLD
        ).select(*_NEIGHBOURHOOD_KEYS, F.lit(True).alias("crowded"))
        if hot_neighbourhoods.isEmpty():
            return self
        members = stored(
            lookup(
                self._members,
                hot_neighbourhoods,
                _NEIGHBOURHOOD_KEYS,
                "left",
                demand=self._grids,
            )
        )
        hot_keys = stored(members.filter("crowded").select("key").distinct())
        unmatchable = stored(
            find_unmatchable(
                prefilter_by_keys(self._texts, hot_keys).join(hot_keys, "key")
            ).withColumn("crowded", F.lit(True))
        )
        if unmatchable.isEmpty():
            return self
        return Neighbourhoods(
            members.join(unmatchable, ["key", "crowded"], "anti").drop("crowded"),
            self._texts,
        )

    def probe(self, tile_fn: TileFunction, schema: str) -> DataFrame | None:
        """Apply `tile_fn` to the first block's tiles in each large neighbourhood. Return None if none is large."""
        large_grids = self._grids.filter(F.col("count") > LARGE_GROUP_THRESHOLD)
        if large_grids.isEmpty():
            return None
        members = stored(
            lookup(
                self._members,
                large_grids,
                _NEIGHBOURHOOD_KEYS,
                "semi",
                demand=self._grids,
            )
        )
        return self._on_tiles(
            members, large_grids, _FIRST_BLOCK_TILE_COUNT_EXPR, tile_fn, schema
        )

    def grouped(self, labels: DataFrame) -> "Neighbourhoods":
        """Exclude pairs whose `key`s share a `cluster_id` in `labels`. A cluster id must be one of its member keys."""
        labelled = stored(
            self._members.join(labels.select("key", "cluster_id"), "key", "left")
        )
        sizes = (
            labelled.filter("cluster_id IS NOT NULL")
            .groupBy(*_NEIGHBOURHOOD_KEYS, "cluster_id")
            .count()
        )
        largest = sizes.groupBy(*_NEIGHBOURHOOD_KEYS).agg(
            F.expr("max_by(cluster_id, struct(count, cluster_id)) AS largest")
        )
        group_cols = {
            "group": F.coalesce("cluster_id", "key"),
            "settled": F.expr("(cluster_id = largest) IS TRUE"),
        }
        members = lookup(
            labelled, largest, _NEIGHBOURHOOD_KEYS, "left", demand=self._grids
        ).withColumns(group_cols)
        return Neighbourhoods(members.drop("cluster_id", "largest"), self._texts)

    def connect(self, tile_fn: TileFunction, schema: str) -> DataFrame:
        """Like `search` for a `tile_fn` that emits (`key`, `centre`) edges, but skip pairs connected by `probe`."""
        probe_edges = self.probe(tile_fn, schema)
        if probe_edges is None:
            return self.search(tile_fn, schema)
        return probe_edges.union(
            self.grouped(_find_connected_components(probe_edges)).search(
                tile_fn, schema
            )
        )

    def connect_from_leaders(
        self, is_match: Callable[[Column, Column], Column], tile_fn: TileFunction
    ) -> DataFrame:
        """Like `connect`, but first compare each text with the leader it shares the most buckets with.

        This costs one comparison per text and connects most of each cluster, leaving only the remainder for the tiles.
        """
        best_leader = F.expr(
            "max_by(leader, struct(bit_count(tables), ~leader)) AS centre"
        )
        candidates = stored(
            self._members.filter("key <> leader").groupBy("key").agg(best_leader)
        )
        texts = self._texts.select("key", "text").hint("merge")
        leader_counts = candidates.groupBy("centre").count()
        pairs = lookup(
            candidates.join(texts, "key"),
            texts.toDF("centre", "centre_text"),
            ["centre"],
            demand=leader_counts,
        )
        compared = repartition_fixed(pairs, "key").select(
            "key", "centre", is_match(F.col("text"), F.col("centre_text"))
        )
        leader_edges = (
            stored(compared.toDF("key", "centre", "linked"))
            .filter("linked")
            .drop("linked")
        )
        return leader_edges.union(
            self.grouped(_find_connected_components(leader_edges)).search(
                tile_fn, "key long, centre long"
            )
        )

    def _on_tiles(
        self,
        members: DataFrame,
        grids: DataFrame,
        tile_count_expr: str,
        tile_fn: TileFunction,
        schema: str,
    ) -> DataFrame:
        """Replicate each member to the tiles pairing its block with the first `tile_count_expr` blocks; run `tile_fn`."""
        with_grids = lookup(
            members, grids.drop("count"), _NEIGHBOURHOOD_KEYS, "left", demand=grids
        ).fillna(1, ["pieces", "open_pieces"])
        block_expr = "IF(settled, open_pieces + pmod(xxhash64(key), pieces - open_pieces), pmod(xxhash64(key), open_pieces))"
        with_blocks = with_grids.withColumn("piece", F.expr(block_expr)).filter(
            f"{tile_count_expr} > 0"
        )
        with_texts = prefilter_by_keys(self._texts, members).join(with_blocks, "key")
        tile_keys = {
            "low": F.least("piece", "other"),
            "high": F.greatest("piece", "other"),
        }
        replicated = with_texts.withColumn(
            "other", F.expr(f"explode(sequence(0, {tile_count_expr} - 1))")
        ).withColumns(tile_keys)
        tiles = repartition_fixed(replicated, *_NEIGHBOURHOOD_KEYS, *tile_keys).groupBy(
            *_NEIGHBOURHOOD_KEYS, *tile_keys
        )

        def process_tile(tile: pa.Table) -> pa.Table:
            return tile_fn(tile.sort_by("key").combine_chunks().to_batches()[0])

        return stored(tiles.applyInArrow(process_tile, schema))


def get_tile_pairs(
    tile: pa.RecordBatch, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of this tile's candidate pairs. `buckets` has shape (rows, tables, hash values)."""
    block_ids = tile["piece"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_rows = np.flatnonzero(block_ids == low)
    right_rows = np.flatnonzero(block_ids == high)
    bucket_ids = encode_bucket_ids(buckets)
    groups = tile["group"].to_numpy()
    collisions = bucket_ids[left_rows, None] == bucket_ids[None, right_rows]
    pair_mask = collisions.any(axis=2) & (
        tile["tables"].to_numpy()[left_rows, None] >> collisions.argmax(axis=2) & 1 == 1
    )
    pair_mask &= groups[left_rows, None] != groups[None, right_rows]
    left, right = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
    return left_rows[left], right_rows[right]


def encode_bucket_ids(buckets: np.ndarray) -> np.ndarray:
    """Encode the hash values of each row and table as a single integer bucket id."""
    bucket_keys = (
        np.ascontiguousarray(buckets)
        .view(f"V{buckets.shape[2] * buckets.itemsize}")
        .ravel()
    )
    return np.unique(bucket_keys, return_inverse=True)[1].reshape(buckets.shape[:2])


def _members(entries: DataFrame) -> DataFrame:
    """Return one row per `key`, `level` and `leader`, with a bitmask of the `tables` in which it has that leader."""
    aggs = (
        F.min("key").alias("leader"),
        F.count("*").alias("count"),
        F.bool_or("searching").alias("searched"),
    )
    buckets = stored(
        entries.groupBy("level", "table", "bucket").agg(*aggs).filter("count > 1")
    )
    with_leaders = lookup(
        entries,
        buckets.filter("searched"),
        ["level", "table", "bucket"],
        demand=buckets,
    )
    return with_leaders.groupBy("key", "level", "leader").agg(
        F.expr("bit_or(shiftleft(1L, table)) AS tables")
    )


def _with_singleton_groups(members: DataFrame) -> DataFrame:
    return members.withColumns({"group": F.col("key"), "settled": F.lit(False)})


def _grids(members: DataFrame) -> DataFrame:
    """Compute each neighbourhood's member `count` and number of blocks (`pieces`).

    The first `open_pieces` blocks hold the members that are not `settled`.
    """

    def count_blocks(condition: Column) -> Column:
        n_rows = F.count_if(condition)
        n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
        blocks_for_balance = F.least(
            n_rows / PIECE_ROWS,
            F.lit(math.sqrt(OVERSPLIT_FACTOR * parallelism(members.sparkSession))),
        )
        return F.least(
            F.ceil(
                F.greatest(
                    blocks_for_balance,
                    n_rows / MAX_PIECE_ROWS,
                    n_bytes / TILE_BLOCK_BYTES,
                )
            ),
            n_rows,
        )

    open_blocks = count_blocks(~F.col("settled"))
    total_blocks = open_blocks + count_blocks(F.col("settled"))
    aggs = (
        F.count("*").alias("count"),
        open_blocks.alias("open_pieces"),
        total_blocks.alias("pieces"),
    )
    return members.groupBy(*_NEIGHBOURHOOD_KEYS).agg(*aggs)


def _find_connected_components(matches: DataFrame) -> DataFrame:
    """Label each `key` that is linked to another with the smallest key in its connected component, as `cluster_id`."""
    edges = matches.filter("key <> centre").selectExpr("key AS id_l", "centre AS id_r")
    return connected_components(edges).withColumnRenamed("id", "key")
