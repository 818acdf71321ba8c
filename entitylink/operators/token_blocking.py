"""Token blocking, and meta-blocking to prune the resulting candidate pairs (Papadakis et al. 2014)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.columns import column, prevent_pushdown
from entitylink.functions.similarity import jaccard
from entitylink.functions.text import tokens
from entitylink.operators.ordering import top_per_group
from entitylink.runtime import materialize, repartition_fixed, stored

# Fraction of records sampled to detect frequent terms up front, and the maximum number of such terms to broadcast.
PREVIEWED_SHARE = 0.05
MAX_PREVIEWED_TERMS = 100_000


def build_term_sets(
    records: DataFrame, key: str, fields: Sequence[str], per_column: bool = False
) -> DataFrame:
    """Return each record's `id` and distinct tokens as `terms`. With `per_column`, tokens are scoped to their column."""

    def tokenize_field(index: int, name: str) -> Column:
        field_tokens = tokens(F.coalesce(column(name), F.lit("")))
        return (
            F.transform(field_tokens, lambda token: F.concat(F.lit(f"{index}:"), token))
            if per_column
            else field_tokens
        )

    terms = F.array_distinct(
        F.concat(*[tokenize_field(index, name) for index, name in enumerate(fields)])
    )
    return stored(records.select(column(key).alias("id"), terms.alias("terms")))


def build_rare_term_blocks(terms: DataFrame, max_block_size: int) -> DataFrame:
    """Return the sorted `ids` for each term in 2 to `max_block_size` records. More frequent terms are not selective.

    At most `max_block_size + 1` IDs are collected per term, which is enough to detect an oversized block. Terms that
    already exceed the limit in a sample are dropped before sorting. `terms` is scanned twice.
    """
    sample_counts = (
        terms.sample(PREVIEWED_SHARE, seed=0)
        .select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
    )
    frequent_terms = (
        sample_counts.filter(F.col("count") > max_block_size)
        .orderBy(F.desc("count"))
        .limit(MAX_PREVIEWED_TERMS)
    )
    postings = terms.select("id", F.explode("terms").alias("term")).join(
        F.broadcast(frequent_terms), "term", "anti"
    )
    blocks = top_per_group(postings, ["term"], ["id"], max_block_size + 1).groupBy(
        "term"
    )
    ids = blocks.agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids")
    return ids.filter(F.size("ids").between(2, max_block_size))


def count_co_occurrences(blocks: DataFrame) -> DataFrame:
    """Count the `shared_blocks` of each pair (`id_l` < `id_r`) that shares at least one block."""
    members = blocks.selectExpr("ids", "posexplode(ids) AS (place, id_l)")
    neighbours = repartition_fixed(
        members.selectExpr("id_l", "slice(ids, place + 2, size(ids)) AS later"), "id_l"
    )
    pairs = neighbours.selectExpr("id_l", "explode(later) AS id_r")
    return pairs.groupBy("id_l", "id_r").agg(
        F.count("*").cast("int").alias("shared_blocks")
    )


def with_term_sketches(terms: DataFrame) -> DataFrame:
    """Replace `id` in `build_term_sets` output with a struct of `key`, term set `size` and term hash bitmap `bits`."""
    bitmap_expr = (
        "aggregate(terms, 0L, (bits, term) -> bits | shiftleft(1L, hash(term) & 63))"
    )
    return terms.selectExpr(
        f"struct(id AS key, size(terms) AS size, {bitmap_expr} AS bits) AS id", "terms"
    )


def prune_pairs_by_sketch(blocks: DataFrame, min_similarity: float) -> DataFrame:
    """Count co-occurrences for the pairs whose Jaccard similarity could reach `min_similarity`.

    `blocks` must be built from `with_term_sketches` output. Each bit that differs between two sketches implies a term
    missing from one record, so pruning introduces no false negatives.
    """
    members = blocks.selectExpr("ids", "posexplode(ids) AS (place, l)")
    pairs = members.selectExpr("l", "explode(slice(ids, place + 2, size(ids))) AS r")
    total_size = F.expr("l.size + r.size")
    hamming_dist = F.expr("bit_count(l.bits ^ r.bits)")
    candidates = pairs.filter(
        (total_size - hamming_dist) / (total_size + hamming_dist) >= min_similarity
    ).selectExpr("l.key id_l", "r.key id_r")
    return candidates.groupBy("id_l", "id_r").agg(
        F.count("*").cast("int").alias("shared_blocks")
    )


def compute_edge_weights(blocks: DataFrame) -> DataFrame:
    """Return co-occurrence counts with `block_jaccard`: shared blocks divided by blocks containing either record."""
    blocks = materialize(blocks)
    block_counts = blocks.selectExpr("explode(ids) AS id").groupBy("id").count()
    return (
        count_co_occurrences(blocks)
        .join(block_counts.toDF("id_l", "blocks_l"), "id_l")
        .join(block_counts.toDF("id_r", "blocks_r"), "id_r")
        .withColumn(
            "block_jaccard",
            F.expr("shared_blocks / (blocks_l + blocks_r - shared_blocks)"),
        )
        .select("id_l", "id_r", "shared_blocks", "block_jaccard")
    )


def prune_edges_by_mean_weight(
    pairs: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Apply weighted edge pruning: keep the pairs whose `shared_blocks` is at least the `mean_weight`.

    The mean is computed over `among`. If omitted, it defaults to `pairs`, which is then scanned twice.
    """
    among = pairs if among is None else among
    count, total = among.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(shared_blocks), 0)"
    ).first()
    min_weight = -(-total // count)
    return pairs.filter(F.col("shared_blocks") >= min_weight).withColumn(
        "mean_weight", F.lit(total / count)
    )


def top_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    """Apply cardinality node pruning: keep pairs in either record's top `count`, flagged `mutual` if in both."""
    directed_edges = pairs.selectExpr(
        "block_jaccard", "stack(2, id_l, id_r, id_r, id_l) AS (id, partner)"
    )
    top_edges = top_per_group(
        directed_edges, ["id"], [F.desc("block_jaccard"), "partner"], count
    )
    pair_ids = F.least("id", "partner").alias("id_l"), F.greatest(
        "id", "partner"
    ).alias("id_r")
    return top_edges.groupBy(*pair_ids, "block_jaccard").agg(
        (F.count("*") == 2).alias("mutual")
    )


def with_term_similarity(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the Jaccard `similarity` of the two records' full term sets."""
    # Shuffle terms as one string, since array overhead exceeds the size of such short tokens. Terms contain no spaces.
    packed = terms.select("id", F.array_join("terms", " "))
    joined = pairs.join(packed.toDF("id_l", "terms_l"), "id_l").join(
        packed.toDF("id_r", "terms_r"), "id_r"
    )
    joined = joined.withColumns(
        {
            name: F.array_remove(F.split(name, " "), "")
            for name in ("terms_l", "terms_r")
        }
    )
    return joined.select(
        *pairs.columns,
        prevent_pushdown(jaccard(F.col("terms_l"), F.col("terms_r"))).alias(
            "similarity"
        ),
    )
