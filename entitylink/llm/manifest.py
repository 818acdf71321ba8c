"""A Merkle manifest: a root digest that commits to a whole dataset, with a short inclusion proof for each document.

Every row is a leaf. The leaves of each group, ordered by id, form a subtree whose root is the group's *subroot*. The
subroots, ordered by group, form the top-level tree under the *root*. Digests are SHA-256 in lower-case hex and are
hashed as text.

A rank index assigns each leaf its position, which determines its *run* (a block of sibling nodes) and its slot in that
run. Each level is therefore a single aggregation of the level below into bounded-size arrays. Proofs are then
propagated top-down and stored once per run of leaves.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.llm.bitmap_rank import decode_rank_index, build_rank_index, with_ranks
from entitylink.operators.ordering import with_group_position
from entitylink.operators.skew import lookup
from entitylink.runtime import stored, union_all
from entitylink.sources.files import read_json, write_json
from entitylink.sources.tables import write_parquet

# A proof has one step per level, holding the concatenated digests of the left siblings and of the right siblings.
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"
_RUN_KEYS = ["tree", "run"]


@dataclass(frozen=True)
class MerkleLayout:
    """The columns hashed into each leaf, the grouping column, and the maximum number of children per node."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("A node needs room for two children.")

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's `group`, `doc_id` and `digest`. Fields are encoded as `<bytes>:<text>`, or `-` if null."""
        texts = [column(name).cast("string") for name in self.fields]
        encoded = [
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
            for text in texts
        ]
        # Wrap the group in a struct so that null joins and sorts like any other value.
        group = F.struct(column(self.group).alias("value")).alias("group")
        return stored(
            docs.select(
                group,
                F.col("doc_id").cast("long"),
                F.sha2(F.concat(*encoded), 256).alias("digest"),
            )
        )


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in the directory `location`. `root` is None for an empty dataset."""

    location: str
    layout: MerkleLayout
    root: str | None

    @classmethod
    def write(
        cls, docs: DataFrame, location: str, layout: MerkleLayout = MerkleLayout()
    ) -> "Manifest":
        """Build and write a manifest for all rows of `docs`. The input is read once and no text is shuffled.

        Null hashes differently from every value, including the empty string. The null group sorts first and null ids
        sort last. Rows with the same group and id each get a leaf, ordered by digest. Columns outside the layout are
        ignored.
        """
        leaves = layout.leaves(docs)
        ranked = stored(
            with_ranks(
                leaves, write_parquet(build_rank_index(leaves), f"{location}/index")
            )
        )
        ties = write_parquet(
            _break_rank_ties(ranked.filter("tied")), f"{location}/ties"
        )
        nodes = ranked.filter("NOT tied").unionByName(ties)
        levels = _levels(
            nodes.selectExpr(
                "group_no AS tree", "group_size AS width", "rank", "digest"
            ),
            layout.fan_out,
        )

        subroots = stored(_find_roots(levels, layout.fan_out))
        top_leaves = subroots.selectExpr(
            "0L AS tree",
            f"{subroots.count()}L AS width",
            "tree AS rank",
            "top AS digest",
        )
        top_levels = _levels(top_leaves, layout.fan_out)
        root = _find_roots(top_levels, layout.fan_out).withColumn(
            "proof", F.expr(_EMPTY_PROOF)
        )
        top_proofs = _explode_children(
            _with_proofs(top_levels, root, layout.fan_out), layout.fan_out
        )
        subroot_proofs = stored(
            top_proofs.selectExpr("rank AS tree", "digest AS top", "proof")
        )
        write_parquet(
            _with_proofs(levels, subroot_proofs, layout.fan_out), f"{location}/runs"
        )

        manifest = cls(location, layout, root.agg(F.max("top")).first()[0])
        write_json(
            docs.sparkSession,
            f"{location}/manifest.json",
            {"root": manifest.root, **asdict(layout)},
        )
        return manifest

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Manifest":
        """Load a manifest saved by `write`."""
        metadata = read_json(spark, f"{location}/manifest.json")
        return cls(
            location,
            MerkleLayout(
                tuple(metadata["fields"]), metadata["group"], metadata["fan_out"]
            ),
            metadata["root"],
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify the whole dataset, or any subset of its rows, against the manifest.

        Returns, per row: `doc_id`; the `leaf` recorded for its group and id, with its `subroot`, `proof` and the
        `root`; the `folded_root` recomputed from that proof and the row's current contents; and a `verified` flag. A
        row with no recorded leaf gets nulls and is not verified. If there are several recorded leaves, the row is
        compared with the first one that has the same digest, falling back to the first.
        """
        read_parquet = docs.sparkSession.read.parquet
        fan_out = self.layout.fan_out
        ranked = with_ranks(
            self.layout.leaves(docs), read_parquet(f"{self.location}/index")
        )
        positioned = _adjust_tied_ranks(
            ranked, read_parquet(f"{self.location}/ties")
        ).selectExpr(
            "doc_id",
            "digest",
            "group_no AS tree",
            f"rank DIV {fan_out} AS run",
            f"int(rank % {fan_out}) AS slot",
        )
        proofs = lookup(
            stored(positioned),
            read_parquet(f"{self.location}/runs").hint("merge"),
            _RUN_KEYS,
            "left",
        ).withColumns(
            {
                "leaf": F.get("slots", "slot"),
                "root": F.lit(self.root).cast("string"),
                "proof": _child_proof(),
            }
        )
        recomputed = proofs.withColumn(
            "folded_root", fold(F.col("digest"), F.col("proof"))
        )
        verified_expr = "(folded_root = root) IS TRUE AS verified"
        return recomputed.selectExpr(
            "doc_id",
            "leaf",
            "top AS subroot",
            "root",
            "proof",
            "folded_root",
            verified_expr,
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Diff a full dataset against the manifest. Unlike `verify`, this also detects missing and duplicated rows.

        Returns one row per changed `doc_id`, with all null ids grouped together: `n_removed` counts recorded rows that
        are missing, `n_added` counts unrecorded rows, and `change` is "removed", "added" or, if both apply, "altered".
        """
        return _diff_documents(
            self._recorded(self._groups(docs.sparkSession)), self.layout.leaves(docs)
        )

    def changes_since(self, spark: SparkSession, previous: "Manifest") -> DataFrame:
        """Return the same diff as `previous.audit`, using only the manifests. Skips groups with equal subroots."""
        if (*self.layout.fields, self.layout.group) != (
            *previous.layout.fields,
            previous.layout.group,
        ):
            raise ValueError("The two manifests commit to different columns.")
        old, new = previous._groups(spark), self._groups(spark)
        old, new = (
            stored(left.join(right, ["group", "top"], "anti"))
            for left, right in ((old, new), (new, old))
        )
        return _diff_documents(previous._recorded(old), self._recorded(new))

    def _groups(self, spark: SparkSession) -> DataFrame:
        """Read each `group` with its `tree` number and its subroot as `top`."""
        first_entries = spark.read.parquet(f"{self.location}/index").filter(
            "before = 0"
        )
        subroots = (
            spark.read.parquet(f"{self.location}/runs")
            .filter("run = 0")
            .select("tree", "top")
        )
        return stored(
            first_entries.selectExpr("group", "group_no AS tree").join(subroots, "tree")
        )

    def _recorded(self, groups: DataFrame) -> DataFrame:
        """Read the `group`, `doc_id` and `digest` of every recorded leaf in `groups`, a subset of `_groups`."""

        def read_filtered(name: str, tree_col: str) -> DataFrame:
            df = groups.sparkSession.read.parquet(f"{self.location}/{name}")
            return lookup(
                df, groups.select(F.col("tree").alias(tree_col)), [tree_col], "semi"
            )

        slots = read_filtered("runs", "tree").select(
            "*", F.posexplode("slots").alias("slot", "digest")
        )
        digests = slots.selectExpr(
            "tree AS group_no", f"run * {self.layout.fan_out} + slot AS rank", "digest"
        )
        untied = decode_rank_index(read_filtered("index", "group_no")).join(
            digests.hint("merge"), ["group_no", "rank"]
        )
        return union_all(
            df.select("group", "doc_id", "digest")
            for df in (untied, read_filtered("ties", "group_no"))
        )


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def _diff_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    signed = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    deltas = (
        signed.groupBy("group", "doc_id", "digest")
        .agg(F.sum("sign").alias("more"))
        .filter("more <> 0")
    )
    count_exprs = (
        "sum(greatest(-more, 0)) AS n_removed",
        "sum(greatest(more, 0)) AS n_added",
    )
    change_expr = "CASE WHEN n_added = 0 THEN 'removed' WHEN n_removed = 0 THEN 'added' ELSE 'altered' END"
    return (
        deltas.groupBy("doc_id")
        .agg(*map(F.expr, count_exprs))
        .withColumn("change", F.expr(change_expr))
    )


def _break_rank_ties(tied: DataFrame) -> DataFrame:
    """Assign consecutive ranks to rows that share a rank. These are the only rows that need sorting."""
    if tied.isEmpty():
        return tied
    keyed = tied.withColumns(
        {"tie": F.struct("group_no", "rank"), "copy": F.monotonically_increasing_id()}
    )
    positioned = with_group_position(
        stored(keyed), "tie", ["doc_id", "digest", "copy"], "place"
    )
    return positioned.withColumn("rank", F.expr("rank + place")).select(*tied.columns)


def _adjust_tied_ranks(ranked: DataFrame, ties: DataFrame) -> DataFrame:
    """Set each tied row's rank to the lowest recorded for its id, then to the lowest for its id and digest, if any."""
    for join_keys in (
        [] if ties.isEmpty() else (["group", "doc_id"], ["group", "doc_id", "digest"])
    ):
        min_ranks = ties.groupBy(F.struct(*join_keys).alias("tie")).agg(
            F.min("rank").alias("first")
        )
        joined = lookup(
            ranked.withColumn("tie", F.struct(*join_keys)), min_ranks, ["tie"], "left"
        )
        ranked = stored(
            joined.withColumn("rank", F.coalesce("first", "rank")).drop("tie", "first")
        )
    return ranked


def _levels(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build the levels bottom-up, with `slots` per `tree` and `run`. `width` is the tree's node count at that level."""
    levels = []
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    slot_map = F.expr(
        f"map_from_entries(collect_list(struct(int(rank % {fan_out}), digest))) AS filled"
    )
    slots_expr = (
        "transform(sequence(0, size(filled) - 1), slot -> filled[slot]) AS slots"
    )
    while not levels or max_width > fan_out ** len(levels):
        runs = nodes.groupBy("tree", F.expr(f"rank DIV {fan_out} AS run"), "width").agg(
            slot_map
        )
        levels.append(stored(runs.selectExpr(*_RUN_KEYS, "width", slots_expr)))
        parent = (
            F.expr(f"(width + {fan_out - 1}) DIV {fan_out} AS width"),
            F.col("run").alias("rank"),
            _parent_node(),
        )
        nodes = levels[-1].filter(F.col("width") > fan_out).select("tree", *parent)
    return levels


def _parent_node() -> Column:
    """Compute the digest of a run's parent node. In a single-leaf tree, the leaf is the root."""
    return F.expr("IF(width = 1, slots[0], sha2(array_join(slots, ''), 256)) AS digest")


def _find_roots(levels: Sequence[DataFrame], fan_out: int) -> DataFrame:
    """Return each `tree` with its root digest as `top`, computed at the level where the tree fits in a single run."""
    return (
        union_all(levels)
        .filter(F.col("width") <= fan_out)
        .select("tree", _parent_node().alias("top"))
    )


def _with_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, fan_out: int
) -> DataFrame:
    """Return the leaf-level runs with their tree's `top` and their parent's `proof`, which ends with that of `top`."""
    runs = levels[-1].join(roots, "tree")
    for level in reversed(levels[:-1]):
        parents = (
            _explode_children(stored(runs), fan_out)
            .selectExpr("tree", "rank AS run", "top", "proof")
            .hint("merge")
        )
        runs = level.join(parents, _RUN_KEYS).unionByName(
            level.filter(F.col("width") <= fan_out).join(roots, "tree")
        )
    return runs


def _explode_children(runs: DataFrame, fan_out: int) -> DataFrame:
    slots = runs.select("*", F.posexplode("slots").alias("slot", "digest"))
    return slots.select(
        "tree",
        F.expr(f"run * {fan_out} + slot AS rank"),
        "digest",
        "top",
        _child_proof(),
    )


def _child_proof() -> Column:
    left_siblings = "slice(slots, 1, slot)"
    right_siblings = "slice(slots, slot + 2, size(slots))"
    step = f"struct(array_join({left_siblings}, '') AS before, array_join({right_siblings}, '') AS after)"
    return F.expr(f"IF(width = 1, proof, concat(array({step}), proof)) AS proof")
