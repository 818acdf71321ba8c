"""Rank ids within their group using compressed bitmaps, without sorting the rows.

Each group has one bit per id. Tasks merge their bits into 64-bit words, and 64 words form a container. Only non-zero
words are stored, with a mask identifying them, so the index size does not depend on the gaps between ids. Two rank
directories store the number of rows before each container and before each word within it (Jacobson 1989). The rank of
an id is the sum of two directory entries and one population count.

A container covers at most 4,096 ids, so even a heavily skewed group is distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylink.operators.ordering import with_position, with_running_totals
from entitylink.operators.skew import lookup
from entitylink.runtime import stored

# All null ids map to the first bit of a sentinel container that sorts after those of all non-null ids.
_BIT_ADDRESS_EXPRS = {
    "container": "coalesce(shiftright(doc_id, 12), shiftleft(1L, 52))",
    "word": "int(coalesce(shiftright(doc_id, 6) & 63, 0))",
    "bit": "int(coalesce(doc_id & 63, 0))",
}
_CONTAINER_KEYS = ["group", "container"]


def build_rank_index(df: DataFrame) -> DataFrame:
    """Build a rank index with one row per container. `df` must have a non-null `group` and a bigint `doc_id`.

    Each container also has `group_size` and `group_no`, the position of its group in ascending order.
    """
    word_aggs = F.expr("bit_or(shiftleft(1L, bit)) AS bits"), F.count("*").alias(
        "count"
    )
    words = _with_bit_address(df).groupBy(*_CONTAINER_KEYS, "word").agg(*word_aggs)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_CONTAINER_KEYS).orderBy("word")
    ) - F.col("count")
    containers = (
        words.withColumn("before", preceding_count)
        .groupBy(*_CONTAINER_KEYS)
        .agg(
            F.expr("bit_or(shiftleft(1L, word)) AS mask"),
            F.expr(
                "sort_array(collect_list(struct(word, bits, before, count))) AS words"
            ),
            F.sum("count").alias("count"),
        )
    )
    running_totals = stored(
        with_running_totals(
            stored(containers), _CONTAINER_KEYS, {"through": F.col("count")}
        )
    )
    group_aggs = F.expr("min(through - count) AS group_start"), F.sum("count").alias(
        "group_size"
    )
    groups = with_position(
        running_totals.groupBy("group").agg(*group_aggs), ["group"], "group_no"
    )
    return lookup(running_totals, groups, ["group"]).selectExpr(
        *_CONTAINER_KEYS,
        "mask",
        "words",
        "count",
        "through - count - group_start AS before",
        "group_no",
        "group_size",
    )


def with_ranks(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add `group_no`, `group_size`, `tied` and `rank`, the number of indexed rows in the group with a smaller id.

    Ids missing from the index get a null rank. One bit cannot represent multiple rows, so a word containing a
    duplicate id is marked `tied`, and all its ids get the rank of its first id.
    """
    joined = lookup(_with_bit_address(df), index, _CONTAINER_KEYS, "left").withColumn(
        "entry",
        F.expr(
            f"IF(getbit(mask, word) = 1, get(words, {_count_bits_below('mask', 'word')}), NULL)"
        ),
    )
    tied_expr = "entry.count > bit_count(entry.bits)"
    rank_expr = f"before + entry.before + IF({tied_expr}, 0, {_count_bits_below('entry.bits', 'bit')})"
    new_cols = (
        "group_no",
        "group_size",
        f"IF(getbit(entry.bits, bit) = 1, {rank_expr}, NULL) AS rank",
        f"{tied_expr} AS tied",
    )
    return joined.selectExpr(*df.columns, *new_cols)


def decode_rank_index(index: DataFrame) -> DataFrame:
    """Invert `with_ranks`: return `group`, `doc_id`, `group_no` and `rank` for each set bit, excluding tied words."""
    words = index.withColumn("entry", F.explode("words")).filter(
        "entry.count = bit_count(entry.bits)"
    )
    set_bits_expr = "filter(sequence(0, 63), bit -> getbit(entry.bits, bit) = 1)"
    doc_id_expr = "shiftleft(nullif(container, shiftleft(1L, 52)), 12) | shiftleft(entry.word, 6) | bit AS doc_id"
    bits = words.selectExpr("*", f"posexplode({set_bits_expr}) AS (place, bit)")
    return bits.selectExpr(
        "group", doc_id_expr, "group_no", "before + entry.before + place AS rank"
    )


def _with_bit_address(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _BIT_ADDRESS_EXPRS.items()}
    )


def _count_bits_below(bits: str, position: str) -> str:
    return f"bit_count({bits} & ~shiftleft(-1L, {position}))"
