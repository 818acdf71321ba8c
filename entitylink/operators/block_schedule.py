"""Progressive block scheduling: generate pairs up to a budget, rarest shared term first (Simonini et al. 2018).

Blocks are sorted by size and then term, and pairs within a block by their smaller and then their larger id. This gives
every pair in every block a *slot*, a global position computed from block sizes alone. A pair is emitted only for the
first block that contains it, so filling a budget takes somewhat more slots than pairs. The scanned slot range doubles
until enough pairs are found, and it may end anywhere inside a block, regardless of block size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.columns import prevent_pushdown
from entitylink.functions.scores import count_pairs_within
from entitylink.operators.ordering import with_position, with_running_totals
from entitylink.operators.skew import salted_block_join, lookup
from entitylink.runtime import repartition_fixed, stored, union_all

INITIAL_SLOTS_PER_PAIR = 1.5
# Blocks up to this size are collected into one row, so their records are shuffled once. Larger ones use a salted join.
MAX_GATHERED_RECORDS = 500
# Pairs are numbered within runs of this many slots, then offset by the cumulative pair count of earlier runs.
SLOTS_PER_RUN = 100_000


class BlockSchedule:
    """Ordered blocks over `build_term_sets` output. `formed` counts the pairs generated so far, including duplicates."""

    def __init__(self, term_sets: DataFrame):
        postings = term_sets.select(
            "id", F.size("terms").alias("n_terms"), F.explode("terms").alias("term")
        )
        block_sizes = stored(postings.groupBy("term").count().filter("count > 1"))
        running_totals = {
            "block": F.lit(1),
            "members_through": F.col("count"),
            "slots_through": count_pairs_within(F.col("count")),
        }
        self._blocks = stored(
            with_running_totals(block_sizes, ["count", "term"], running_totals)
        )
        block_postings = lookup(
            postings, self._blocks.select("term", "block"), ["term"], demand=block_sizes
        )
        self._records = stored(
            block_postings.groupBy("id", "n_terms").agg(
                F.collect_list("block").alias("blocks")
            )
        )
        self.formed = 0

    def first_pairs(self, budget: int) -> DataFrame:
        """Return the first `budget` pairs: 0-based `place`, `term`, `id_l` < `id_r`, and term Jaccard `similarity`."""
        total_slots = int(self._blocks.agg(F.max("slots_through")).first()[0] or 0)
        batches, n_pairs, start = [], 0, 0
        while not batches or (n_pairs < budget and start < total_slots):
            end = min(
                max(2 * start, round(INITIAL_SLOTS_PER_PAIR * budget)), total_slots
            )
            batches.append(stored(self._new_pairs(start, end)))
            n_pairs, self.formed, start = (
                n_pairs + batches[-1].count(),
                self.formed + end - start,
                end,
            )
        return self._numbered(union_all(batches), budget, start).select(
            "place", "term", "id_l", "id_r", "similarity"
        )

    @staticmethod
    def _numbered(pairs: DataFrame, budget: int, n_slots: int) -> DataFrame:
        """Number the pairs from the first `n_slots` slots in slot order as `place`, and keep the first `budget`."""
        pairs = pairs.withColumn("run", F.expr(f"slot DIV {SLOTS_PER_RUN}"))
        run_counts = with_running_totals(
            pairs.groupBy("run").count(), ["run"], {"through": F.col("count")}
        )
        run_offsets = run_counts.selectExpr("run", "through - count AS before").filter(
            F.col("before") < budget
        )
        candidates = repartition_fixed(
            pairs.join(F.broadcast(run_offsets), "run"),
            "run",
            row_count=min(budget, n_slots),
        )
        position = (
            F.col("before")
            + F.row_number().over(Window.partitionBy("run").orderBy("slot"))
            - 1
        )
        return candidates.withColumn("place", position).filter(F.col("place") < budget)

    def _new_pairs(self, start: int, end: int) -> DataFrame:
        """Return the pairs in slots [`start`, `end`), excluding those that also occur in an earlier block."""
        block_end = F.col("slots_through")
        is_small = F.col("count") <= MAX_GATHERED_RECORDS
        blocks = self._blocks.filter(
            (block_end > start) & (block_end - count_pairs_within(F.col("count")) < end)
        )
        pairs = self._gathered_pairs(blocks.filter(is_small))
        if not blocks.filter(~is_small).isEmpty():
            pairs = pairs.unionByName(
                self._tiled_pairs(blocks.filter(~is_small), start, end)
            )
        return (
            pairs.filter(f"l.id < r.id AND slot >= {start} AND slot < {end}")
            .withColumn(
                "shared", prevent_pushdown(F.array_intersect("l.blocks", "r.blocks"))
            )
            .filter("block = array_min(shared)")
            .withColumn(
                "similarity",
                F.expr("size(shared) / (l.n_terms + r.n_terms - size(shared))"),
            )
            .selectExpr("slot", "term", "l.id AS id_l", "r.id AS id_r", "similarity")
        )

    def _members(self, blocks: DataFrame) -> tuple[DataFrame, int, int]:
        """Return the (`block`, record `r`) rows of consecutive blocks, their count, and the count in earlier blocks."""
        stats = blocks.selectExpr(
            "min(block)", "max(block)", "sum(count)", "min(members_through - count)"
        ).first()
        first_block, last_block, n_members, member_offset = (
            value or 0 for value in stats
        )
        memberships = self._records.selectExpr(
            "explode(blocks) AS block", "struct(id, n_terms, blocks) AS r"
        )
        return (
            memberships.filter(F.col("block").between(first_block, last_block)),
            n_members,
            member_offset,
        )

    def _gathered_pairs(self, blocks: DataFrame) -> DataFrame:
        memberships, n_members, _ = self._members(blocks)
        grouped = repartition_fixed(memberships, "block", row_count=n_members).groupBy(
            "block"
        )
        members = grouped.agg(F.sort_array(F.collect_list("r")).alias("members")).join(
            blocks, "block"
        )
        first_slot = (
            F.col("slots_through") - count_pairs_within(F.expr("count - place"))
        ).cast("long")
        left_records = members.selectExpr(
            "*", "posexplode(members) AS (place, l)"
        ).withColumn("first_slot", first_slot)
        pairs = left_records.selectExpr(
            "*", "posexplode(slice(members, place + 2, size(members))) AS (step, r)"
        )
        return pairs.selectExpr("block", "term", "l", "r", "first_slot + step AS slot")

    def _tiled_pairs(self, blocks: DataFrame, start: int, end: int) -> DataFrame:
        memberships, _, member_offset = self._members(blocks)
        block_members = stored(lookup(memberships, blocks, ["block"], demand=blocks))
        members = with_position(block_members, ["block", "r.id"], "position")

        # Each member pairs with the later members of its block. Its slots directly precede those of the pairs among them.
        block_end = F.col("slots_through")
        n_later = F.expr(f"members_through - {member_offset} - position - 1")
        first_slot = block_end - count_pairs_within(n_later + 1)
        next_slot = block_end - count_pairs_within(n_later)
        left_records = members.filter(
            (n_later > 0) & (first_slot < end) & (next_slot > start)
        ).select(
            "block",
            "term",
            F.col("r").alias("l"),
            (first_slot.cast("long") - F.col("position") - 1).alias("shift"),
        )
        pairs = salted_block_join(
            left_records, members.select("block", "r", "position"), ["block"]
        )
        return pairs.selectExpr("block", "term", "l", "r", "shift + position AS slot")
