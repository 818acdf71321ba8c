"""Salted joins for skewed join keys.

Both joins first count rows per key, using map-side aggregation, and then salt only the skewed keys. Salting changes
the partitioning but never the join result. Without skewed keys, they fall back to a plain equi-join.

Skewed keys are tracked by hash to keep the list compact. A hash collision only causes another key to be salted too.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entitylink.functions.columns import column, quoted
from entitylink.runtime import ROWS_PER_TASK, parallelism, create_small_dataframe

# Keys or blocks above these thresholds are split into chunks of roughly the threshold size.
ROWS_PER_SALT = 10_000
PAIRS_PER_TILE = 100_000
ROWS_PER_PIECE = 1_000
# Hash partitioning distributes chunks unevenly. Several chunks per task and several tasks per core balance the load.
OVERSPLIT_FACTOR = 8
# Caps the broadcast list of salted keys. A key beyond the cap is smaller than this many others, so it accounts for
# less than 1 / MAX_SALTED_KEYS of the work.
MAX_SALTED_KEYS = 20_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup `table` with few rows per key.

    Rows with a skewed key are salted, and their `table` rows are replicated per salt. `how` is inner, left, semi or
    anti. `rows` is scanned twice unless `demand` provides a precomputed row `count` for each value of `on`.
    """
    key_hash = _key_hash(rows, on)
    sizes = (
        rows.groupBy(key_hash).count()
        if demand is None
        else demand.select(key_hash, "count")
    )
    return SkewedKeys(sizes).join(rows, table, on, how)


class SkewedKeys:
    """Keys that need salting, computed once from the `count` per `_hash` and reusable across joins."""

    def __init__(self, sizes: DataFrame):
        max_salts = OVERSPLIT_FACTOR * parallelism(sizes.sparkSession)
        skewed_keys = _collect_heaviest_keys(sizes, "count", ROWS_PER_SALT)
        self._salts = [
            (row["_hash"], min(math.ceil(row["count"] / ROWS_PER_SALT), max_salts))
            for row in skewed_keys
        ]

    def join(
        self, rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run the same join as `lookup`, using the precomputed salt counts."""
        if not self._salts:
            return rows.join(table, list(on), how)
        key_hash = _key_hash(rows, on)
        salt_counts = create_small_dataframe(
            rows.sparkSession, self._salts, "_hash bigint, _salts int"
        )
        salted = _with_salt_columns(
            rows,
            key_hash,
            salt_counts,
            _salt=_deterministic_salt("_salts", rows, F.spark_partition_id()),
        )
        replicated = _with_salt_columns(
            table, key_hash, salt_counts, _salt=_explode_salts("_salts")
        )
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def find_skewed_ids(pairs: DataFrame) -> SkewedKeys:
    """Find the IDs that appear in enough pairs to skew a join on `id_l` or `id_r`."""
    id_hashes = F.array(_key_hash(pairs, ["id_l"]), _key_hash(pairs, ["id_r"]))
    return SkewedKeys(
        pairs.select(F.explode(id_hashes).alias("_hash")).groupBy("_hash").count()
    )


def salted_block_join(
    first: DataFrame, second: DataFrame, on: Sequence[str], mirrored: bool = False
) -> DataFrame:
    """Inner join two DataFrames whose blocks (rows sharing a value of `on`) may be large on both sides.

    A skewed block is split into a grid of tiles. Each row of `first` is assigned one grid row and replicated across
    all grid columns, and vice versa for `second`, so each pair is produced in exactly one tile.

    Set `mirrored` when both inputs contain the same records. Only the upper triangle of the grid is then used, which
    partitions both sides identically and lets Spark reuse the shuffle.
    """
    spark = first.sparkSession
    key_hash = _key_hash(first, on)
    sizes = _block_sizes(first, second, key_hash, mirrored).selectExpr(
        "*", "(rows_l + 1D) * (rows_r + 1D) AS work"
    )
    skewed_keys = _collect_heaviest_keys(sizes, "work", PAIRS_PER_TILE)
    num_partitions = parallelism(spark)
    if not skewed_keys:
        return _sort_merge_join(first, second, list(on), num_partitions)

    tile_counts = [
        min(
            math.ceil(row["work"] / PAIRS_PER_TILE),
            OVERSPLIT_FACTOR**2 * num_partitions,
        )
        for row in skewed_keys
    ]
    num_partitions = min(
        max(sum(tile_counts), num_partitions), OVERSPLIT_FACTOR * num_partitions
    )
    grids = [
        (row["_hash"], *_grid_shape(row["rows_l"], row["rows_r"], count))
        for row, count in zip(skewed_keys, tile_counts)
    ]
    salt_counts = create_small_dataframe(
        spark, grids, "_hash bigint, _height int, _width int"
    )
    tile_keys = [*on, "_row", "_col"]
    if not mirrored:
        salted_left = _with_salt_columns(
            first,
            key_hash,
            salt_counts,
            _row=_deterministic_salt("_height", first),
            _col=_explode_salts("_width"),
        )
        salted_right = _with_salt_columns(
            second,
            key_hash,
            salt_counts,
            _row=_explode_salts("_height"),
            _col=_deterministic_salt("_width", second),
        )
        return _sort_merge_join(
            salted_left, salted_right, tile_keys, num_partitions
        ).drop("_row", "_col")

    def assign_triangular_tiles(df: DataFrame, salt_col: str) -> DataFrame:
        salted = _with_salt_columns(
            df,
            key_hash,
            salt_counts,
            _row=_deterministic_salt("_height", df),
            _col=_explode_salts("_height"),
        )
        tile_coords = {
            "_row": F.least("_row", "_col"),
            "_col": F.greatest("_row", "_col"),
        }
        return salted.withColumns({salt_col: F.col("_row"), **tile_coords})

    # Rows with the same salt share all their tiles. Keep such pairs only in the diagonal tile to avoid duplicates.
    joined = _sort_merge_join(
        assign_triangular_tiles(first, "_piece_l"),
        assign_triangular_tiles(second, "_piece_r"),
        tile_keys,
        num_partitions,
    )
    return joined.filter("_piece_l <> _piece_r OR _row = _col").drop(
        "_row", "_col", "_piece_l", "_piece_r"
    )


def partition_into_sorted_tiles(
    rows: DataFrame, on: Sequence[str], order: str
) -> DataFrame:
    """Partition rows into tiles as in a mirrored `salted_block_join`, for tasks that generate pairs themselves.

    A skewed block is salted, and each tile (`_row` <= `_col`) holds the rows whose salt, `_piece`, equals either
    coordinate. A tile's rows are contiguous within one partition, sorted by `_piece` and then by `order`.
    """
    spark = rows.sparkSession
    key_hash = _key_hash(rows, on)
    skewed_keys = _collect_heaviest_keys(
        rows.groupBy(key_hash).count(), "count", ROWS_PER_PIECE
    )
    grids = [
        (row["_hash"], math.ceil(row["count"] / ROWS_PER_PIECE)) for row in skewed_keys
    ]
    if grids:
        salt_counts = create_small_dataframe(spark, grids, "_hash bigint, _height int")
        salted = _with_salt_columns(
            rows,
            key_hash,
            salt_counts,
            _piece=_deterministic_salt("_height", rows),
            _col=_explode_salts("_height"),
        )
    else:
        salted = rows.withColumns({"_piece": F.lit(0), "_col": F.lit(0)})
    tiles = salted.withColumns(
        {"_row": F.least("_piece", "_col"), "_col": F.greatest("_piece", "_col")}
    )
    num_partitions = parallelism(spark)
    tile_keys = [*map(column, on), "_row", "_col"]
    num_partitions = min(
        max(sum(height**2 // 2 for _, height in grids), num_partitions),
        OVERSPLIT_FACTOR * num_partitions,
    )
    num_partitions = max(num_partitions, rows.count() // ROWS_PER_TASK)
    # Sorting by hash first is much faster when keys share a common prefix.
    return tiles.repartition(num_partitions, *tile_keys).sortWithinPartitions(
        F.xxhash64(*tile_keys), *tile_keys, "_piece", column(order)
    )


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key. The cast keeps hashes consistent when the other side of the join has narrower types."""
    return F.xxhash64(
        *[column(name).cast(rows.schema[name].dataType) for name in on]
    ).alias("_hash")


def _collect_heaviest_keys(sizes: DataFrame, weight: str, threshold: int) -> list[Row]:
    return (
        sizes.filter(F.col(weight) > threshold)
        .orderBy(F.desc(weight))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )


def _block_sizes(
    first: DataFrame, second: DataFrame, key: Column, mirrored: bool
) -> DataFrame:
    if mirrored:
        return (
            first.groupBy(key)
            .count()
            .selectExpr("_hash", "count AS rows_l", "count AS rows_r")
        )
    combined = first.select(key, F.lit(True).alias("is_left")).union(
        second.select(key, F.lit(False))
    )
    return combined.groupBy("_hash").agg(
        F.expr("count_if(is_left) AS rows_l"), F.expr("count_if(NOT is_left) AS rows_r")
    )


def _grid_shape(left_count: int, right_count: int, num_tiles: int) -> tuple[int, int]:
    """Return the grid height and width that give roughly square tiles, which minimizes row replication."""
    width = min(
        max(round(math.sqrt(num_tiles * (right_count + 1) / (left_count + 1))), 1),
        num_tiles,
    )
    return math.ceil(num_tiles / width), width


def _with_salt_columns(
    rows: DataFrame, key: Column, salt_counts: DataFrame, **salt_exprs: Column
) -> DataFrame:
    joined = rows.select("*", key).join(F.broadcast(salt_counts), "_hash", "left")
    return joined.select(
        *map(quoted, rows.columns),
        *[expr.alias(name) for name, expr in salt_exprs.items()],
    )


def _deterministic_salt(
    salt_count_col: str, rows: DataFrame, offset: Column | int = 0
) -> Column:
    """Derive a salt from the row's content rather than its position, so a retried task assigns the same salt.

    Pass the partition ID as `offset` to spread identical rows from different partitions across salts.
    """
    return F.coalesce(
        F.pmod(
            F.hash(*_hashable_fields(rows.schema)) % F.col(salt_count_col) + offset,
            F.col(salt_count_col),
        ),
        F.lit(0),
    )


def _hashable_fields(schema: StructType, scope: str = "") -> Iterator[str]:
    """Yield the paths of fields that contain no maps, recursing into structs. Spark cannot hash maps."""
    for field in schema:
        if "map<" not in field.dataType.simpleString():
            yield scope + quoted(field.name)
        elif isinstance(field.dataType, StructType):
            yield from _hashable_fields(field.dataType, f"{scope}{quoted(field.name)}.")


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.expr(f"sequence(0, coalesce({salt_count_col}, 1) - 1)"))


def _sort_merge_join(
    first: DataFrame, second: DataFrame, on: list[str], num_partitions: int
) -> DataFrame:
    """Sort-merge join with a fixed partition count, because the cost depends on output pairs rather than input size."""
    return first.repartition(num_partitions, *on).join(
        second.repartition(num_partitions, *on).hint("merge"), on
    )
