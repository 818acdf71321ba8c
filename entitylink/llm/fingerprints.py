"""Near-duplicate detection: generate candidate pairs from fingerprint bands, then verify them by edit distance."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.llm.batches import binary_array_to_matrix
from entitylink.llm.corpus import with_row_keys, text_or_empty
from entitylink.llm.edit_distance import within_edit_distance, edit_distance
from entitylink.llm.edit_embedding import EditEmbedding
from entitylink.llm.neighbourhoods import (
    MAX_TABLES,
    DistinctTexts,
    Neighbourhoods,
    with_cluster_columns,
    get_tile_pairs,
)

# An edit can permanently misalign a walk, so search needs more walks and narrower bands than pairwise comparison.
SEARCH_EMBEDDING = EditEmbedding(walks=15, bands_per_walk=4, band_width=8)


def with_fingerprint(
    text: Column | str, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Return a struct of `text` and its `fingerprint`. Null text is treated as empty."""
    return F.struct(
        text_or_empty(text).alias("text"),
        embedding.fingerprint(text).alias("fingerprint"),
    )


def compare_fingerprints(
    first: Column, second: Column, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Compare two `with_fingerprint` structs by fingerprint only, returning `likeness` and `shared_bands`."""
    fingerprints = first["fingerprint"], second["fingerprint"]
    similarity = embedding.likeness(*fingerprints)
    shared_bands = embedding.shared_bands(*fingerprints)
    return F.struct(similarity.alias("likeness"), shared_bands.alias("shared_bands"))


def verified_edit_distance(
    first: Column,
    second: Column,
    max_edits: int | None = None,
    embedding: EditEmbedding = EditEmbedding(),
) -> Column:
    """Compute the exact edit distance of two `with_fingerprint` structs that share a band. This is the expensive step.

    Returns null if no band matches or the distance exceeds `max_edits`, which defaults to `MAX_EDIT_RATIO` times the
    length of the longer text.
    """
    shared_bands = embedding.shared_bands(first["fingerprint"], second["fingerprint"])

    # Spark's built-in bounded edit distance is quadratic in the text length, even for a small threshold.
    def compute_distances(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
        return pa.array(
            [None if a is None else edit_distance(a, b, max_edits) for a, b in pairs],
            pa.int32(),
        )

    return F.arrow_udf(compute_distances, "int")(
        *[F.when(shared_bands > 0, side["text"]) for side in (first, second)]
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    embedding: EditEmbedding = SEARCH_EMBEDDING,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs that are within `max_edits` character edits.

    `max_edits` defaults to `MAX_EDIT_RATIO` times the text length.

    Returns, for each row, `doc_id`, `class_id` (the smallest id in its cluster), `class_size` and `kept` (true for the
    first row of the cluster). Exact duplicates and repeated rows share a cluster, as do null and empty texts. There are
    no false positives, but a link may be missed if the number of edits is large relative to the text length.
    """
    if embedding.bands > MAX_TABLES:
        raise ValueError(f"A search takes at most {MAX_TABLES} bands.")
    rows = with_row_keys(docs)
    distinct = DistinctTexts(rows, embedding.fingerprint("text"))
    bands = F.posexplode(embedding.band_values(F.col("signature"))).alias(
        "table", "bucket"
    )
    entries = distinct.profiles.select(
        "key", bands, F.lit(0).alias("level"), F.lit(True).alias("searching")
    )
    verify = partial(_verify_candidates, embedding.bands, max_edits)
    neighbourhoods = Neighbourhoods.gathered(
        entries, distinct.profiles, rows.select("key", "text")
    )
    matches = neighbourhoods.connect_from_leaders(
        partial(_is_near_duplicate, max_edits), verify
    )
    members = distinct.classes(matches.withColumn("links", F.lit(0)))
    return with_cluster_columns(members).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def _is_near_duplicate(max_edits: int | None, first: Column, second: Column) -> Column:
    def is_within_distance(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts, right_texts)
        return pa.array(
            [
                within_edit_distance(a.as_py(), [b.as_py()], max_edits)[0]
                for a, b in pairs
            ],
            pa.bool_(),
        )

    return F.arrow_udf(is_within_distance, "boolean")(first, second)


def _verify_candidates(
    bands: int, max_edits: int | None, tile: pa.RecordBatch
) -> pa.Table:
    """Verify a tile's candidate pairs and map each group to the smallest group in its component within the tile.

    Pairs that are already connected are skipped. Each text is first compared with one candidate per component, and with
    that component's remaining candidates only if the first does not match.
    """
    texts = tile["text"].to_numpy(zero_copy_only=False)
    groups, labels = np.unique(tile["group"], return_inverse=True)
    lefts, rights = get_tile_pairs(
        tile,
        binary_array_to_matrix(tile["signature"]).reshape(tile.num_rows, bands, -1),
    )
    unique_lefts, starts = np.unique(lefts, return_index=True)
    for left, candidates in zip(unique_lefts, np.split(rights, starts[1:])):
        first_indices = np.unique(labels[candidates], return_index=True)[1]
        for subset in (candidates[first_indices], np.delete(candidates, first_indices)):
            if len(unlinked := subset[labels[subset] != labels[left]]):
                merged = labels[
                    [
                        left,
                        *unlinked[
                            within_edit_distance(
                                texts[left], texts[unlinked], max_edits
                            )
                        ],
                    ]
                ]
                labels[np.isin(labels, merged)] = merged.min()
    return pa.table({"key": tile["group"], "centre": groups[labels]}).filter(
        pc.field("key") != pc.field("centre")
    )
