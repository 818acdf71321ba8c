"""Similarity self-join and clustering of documents by the Jaccard similarity of their word n-grams.

The search starts at the leaves of an LSH forest and verifies the colliding pairs exactly. The observed similarities
give an estimate, per document and depth, of the probability of missing a similar link. Each document is then searched
at shallower depths (shorter hash prefixes) until that probability is low enough, and the additional candidates are
verified too. Most documents stop at the leaves; those with many low-similarity links need the shortest prefixes. Links
are counted in the task that finds them and are never materialised as an edge list.

A very large group of near-duplicates has a core: the members so close to its consensus that every pair of them must be
linked. Their link counts follow from the core size, so only pairs with a member outside the core are compared.

Documents generated from the same template also create hot buckets, without being near-duplicates. A document with too
many shingles that are unique within such a bucket cannot match there, and is pruned before pair generation.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.llm.batches import matrix_to_list_array, slice_batches
from entitylink.llm.corpus import with_row_keys, prefilter_by_keys
from entitylink.llm.lsh_forest import LSHForest, tries_to_hash_tables
from entitylink.llm.neighbourhoods import (
    DistinctTexts,
    Neighbourhoods,
    encode_bucket_ids,
    with_cluster_columns,
    get_tile_pairs,
)
from entitylink.llm.shingles import jaccard, is_near_consensus, find_shingle_owners
from entitylink.operators.components import find_component_roots
from entitylink.operators.skew import lookup
from entitylink.runtime import stored

# `risks` holds the expected number of missed links at each search depth, indexed from 0.
_MATCH_SCHEMA = "key long, centre long, links long, risks array<double>"


def cluster_similar_documents(
    docs: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns, for each row, `doc_id`, `class_id` (the smallest id in its cluster), `class_size`, `n_links` (the number of
    other rows it is linked to) and `kept` (true for the first row of the cluster). Exact duplicates and repeated rows
    are linked, as are all texts that contain no words.
    """
    members = _assign_clusters(with_row_keys(docs), forest, classes_only=False)
    return with_cluster_columns(members).select(
        "doc_id", "class_id", "class_size", "n_links", "kept"
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Return the one row per cluster that `cluster_similar_documents` keeps, without having to find every link."""
    rows = with_row_keys(docs)
    return rows.join(
        _assign_clusters(rows, forest, classes_only=True).filter("key <> class_key"),
        "key",
        "anti",
    ).select("doc.*")


def _assign_clusters(
    rows: DataFrame, forest: LSHForest, classes_only: bool
) -> DataFrame:
    distinct = DistinctTexts(rows, forest.signature("text"))
    min_depth = forest.depth_for(links=max(distinct.profiles.count(), 1))
    tries = stored(forest.tries(distinct.profiles, min_depth))
    candidates = stored(tries.select("key").distinct())
    texts = stored(
        prefilter_by_keys(rows.select("key", "text"), candidates).join(
            candidates, "key"
        )
    )

    def build_buckets(
        from_depth: int, to_depth: int, with_stop: Callable[[DataFrame], DataFrame]
    ) -> Neighbourhoods:
        entries = with_stop(
            tries_to_hash_tables(tries, from_depth, to_depth)
        ).withColumn("searching", F.expr("stop <= level"))
        buckets = Neighbourhoods.of(
            entries, with_stop(distinct.profiles.drop("digest")), texts
        )
        return buckets.thinned(partial(_find_unmatchable_keys, forest))

    max_depth = forest.depth
    verify = partial(_verify_candidates, forest)
    leaf_buckets = build_buckets(
        max_depth, max_depth, lambda df: df.withColumn("stop", F.lit(max_depth))
    )
    core_links = None if classes_only else _find_core_links(leaf_buckets, forest)

    def search(buckets: Neighbourhoods) -> DataFrame:
        if core_links is not None:
            buckets = buckets.grouped(
                core_links.withColumnRenamed("centre", "cluster_id")
            )
        return (buckets.connect if classes_only else buckets.search)(
            verify, _MATCH_SCHEMA
        )

    matches = search(leaf_buckets)
    stop_depths = stored(
        _compute_stop_depths(matches, forest, min_depth).filter(
            F.col("stop") < max_depth
        )
    )
    if not stop_depths.isEmpty():
        inner_buckets = build_buckets(
            min_depth,
            max_depth - 1,
            lambda df: df.join(stop_depths, "key", "left").fillna({"stop": max_depth}),
        )
        matches = matches.union(search(inner_buckets))
    return distinct.classes(
        matches if core_links is None else matches.union(core_links)
    )


def _find_unmatchable_keys(forest: LSHForest, texts: DataFrame) -> DataFrame:
    """Return the keys of texts that would fall below the threshold even if all their shared shingles matched.

    The bound is conservative: a hash collision or a repeated shingle can only prevent a text from being pruned.
    """
    owners = texts.mapInArrow(
        partial(_emit_shingle_owners, forest), "shingle long, key long, size long"
    )
    shingles = owners.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("key").alias("key"), F.min("size")
    )
    unshared = (
        shingles.filter("count = 1 AND key IS NOT NULL")
        .groupBy("key", F.col("min(size)").alias("size"))
        .count()
    )
    return unshared.filter(F.expr("(size - count) / size") < forest.threshold).select(
        "key"
    )


def _emit_shingle_owners(
    forest: LSHForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle with its text's key. A shingle shared within a slice is emitted once, with a null key."""
    for batch in slice_batches(batches):
        hashes, rows, sizes = find_shingle_owners(batch["text"], forest.shingle_words)
        keys = batch["key"].take(pa.array(rows, mask=rows < 0))
        yield pa.record_batch(
            {"shingle": hashes.view(np.int64), "key": keys, "size": sizes[rows]}
        )


def _find_core_links(buckets: Neighbourhoods, forest: LSHForest) -> DataFrame | None:
    """Return the matches within the core of each very large group, or None if there are no such groups.

    A text that belongs to several cores is assigned to only one.
    """
    probed = buckets.probe(
        partial(_find_core_members, forest), "key long, copies long, leader long"
    )
    if probed is None:
        return None
    members = stored(
        probed.groupBy("key", "copies").agg(F.min("leader").alias("leader"))
    )
    aggregates = (
        F.min("key").alias("centre"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("count"),
    )
    cores = members.groupBy("leader").agg(*aggregates)
    links = F.expr("rows - copies AS links")
    zero_risks = F.lit([0.0] * (forest.depth + 1)).alias("risks")
    return stored(
        lookup(members, cores, ["leader"], demand=cores).select(
            "key", "centre", links, zero_risks
        )
    )


def _find_core_members(forest: LSHForest, tile: pa.RecordBatch) -> pa.Table:
    """Return a tile's core members. Every tile of a probe includes piece 0, so all compute the same consensus."""
    piece = tile["piece"].to_numpy()
    is_near = is_near_consensus(
        tile["text"], piece == 0, forest.shingle_words, forest.threshold
    )
    return pa.table(tile.select(["key", "copies", "leader"])).filter(
        is_near & (piece == tile["high"].to_numpy())
    )


def _compute_stop_depths(
    matches: DataFrame, forest: LSHForest, min_depth: int
) -> DataFrame:
    """Return the `stop` depth of each matched `key`: the greatest depth that meets the target recall."""
    qualifying_depths = [
        F.when(F.sum(F.col("risks")[depth]) <= 1 - forest.target_recall, depth)
        for depth in range(forest.depth, min_depth, -1)
    ]
    return matches.groupBy("key").agg(
        F.coalesce(*qualifying_depths, F.lit(min_depth)).alias("stop")
    )


def _verify_candidates(forest: LSHForest, tile: pa.RecordBatch) -> pa.Table:
    """Verify the candidate pairs that collide at the tile's depth but no deeper, and aggregate their links per key."""
    depth = tile["level"][0].as_py()
    paths = forest.paths(tile["signature"])
    is_active = tile["stop"].to_numpy() <= depth
    left, right = get_tile_pairs(tile, paths[..., :depth])
    if depth < paths.shape[2]:
        nodes = encode_bucket_ids(paths[..., : depth + 1])
        collides_deeper = np.any(
            [tree[left] == tree[right] for tree in nodes.T], axis=0
        )
        is_new = (is_active[left] | is_active[right]) & ~collides_deeper
        left, right = left[is_new], right[is_new]
    similarity = jaccard(tile["text"], left, right, forest.shingle_words)
    is_link = similarity >= forest.threshold
    left, right, similarity = left[is_link], right[is_link], similarity[is_link]

    keys = tile["key"].to_numpy()
    src = np.append(left, right)
    dst = np.append(right, left)
    links = np.bincount(src, tile["copies"].to_numpy()[dst], len(keys)).astype(np.int64)
    miss_probs = (
        np.tile(forest.miss_chance(similarity, level), 2)
        for level in range(paths.shape[2] + 1)
    )
    risks = np.column_stack(
        [np.bincount(src, probs, len(keys)) for probs in miss_probs]
    ).astype(float)
    roots = keys[find_component_roots(left, right, len(keys))]
    return pa.table(
        {
            "key": keys,
            "centre": roots,
            "links": links,
            "risks": matrix_to_list_array(risks),
        }
    ).filter(links > 0)
