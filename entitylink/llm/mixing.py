"""Resample sources to match target weights, with a cap on the number of epochs per source.

Sources are never collected to the driver, so there can be any number of them. Running totals use a range-partitioned
sort, which handles skew when one source holds most of the documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.llm.corpus import with_row_keys
from entitylink.operators.ordering import with_position, with_running_totals
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, with sources sorted by code point, nulls last."""
    sources = with_position(
        materialize(docs.select("source").distinct()),
        [F.asc_nulls_last("source")],
        "place",
    )
    index = (F.col("place") % len(weights)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document go into a mix of `fraction` times the corpus word count.

    `weights` has `source` and `weight` columns. Null is treated as a regular source, and sources without a positive
    weight are not sampled. Each source is repeated for as many full epochs as fit within its target. A partial epoch
    then adds documents in seeded random order while that reduces the gap to the target, so the error is at most half a
    document. Texts with no words are never sampled, and duplicate rows are treated as separate documents.

    Returns, per document: `doc_id`, `size` in words, its source's `source_size` and `target`, `taken` (words sampled),
    `copies` and `source`.
    """
    plan = _build_mix_plan(with_row_keys(docs), weights, fraction, max_epochs, seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "origin.*",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs`, each repeated according to its `copies` in `plan_mix`."""
    keyed_docs = with_row_keys(docs)
    sampled = (
        _build_mix_plan(keyed_docs, weights, fraction, max_epochs, seed)
        .filter("copies > 0")
        .select("key", "copies")
    )
    return (
        keyed_docs.join(sampled, "key")
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Find the water level, in words per unit of `weight`, that allocates `budget` words subject to each `cap`.

    Sources that exceed their cap are clamped and the excess is redistributed by weight, until no source exceeds it.
    If the caps sum to less than the budget, returns a level at which every source is clamped.
    """
    level = 0.0
    while True:
        is_clamped = F.col("weight") * level >= F.col("cap")
        totals = F.sum(F.when(is_clamped, F.col("cap"))), F.sum(
            F.when(~is_clamped, F.col("weight"))
        )
        clamped_words, unclamped_weight = sources.agg(*totals).first()
        if (
            not unclamped_weight
            or (next_level := (budget - (clamped_words or 0)) / unclamped_weight)
            <= level
        ):
            return level
        level = next_level


def _build_mix_plan(
    keyed_docs: DataFrame,
    weights: DataFrame,
    fraction: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    # Wrap the source in a struct to make the join null-safe.
    source_key = F.struct(F.col("doc.source").cast("string").alias("source")).alias(
        "origin"
    )
    sizes = stored(
        keyed_docs.select(
            "key",
            "doc_id",
            source_key,
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources = _targets(sizes, weights, fraction, max_epochs)
    cumulative = with_running_totals(
        sizes,
        ["origin", F.xxhash64("key", F.lit(seed)), "key"],
        {"through": F.col("size")},
    )

    full_epochs = F.floor(F.try_divide("target", "source_size"))
    midpoint = F.col("through") - F.col("words_before") - F.col("size") / 2
    in_partial_epoch = midpoint < F.col("target") - full_epochs * F.col("source_size")
    copies = F.when(
        F.col("size") > 0, full_epochs + in_partial_epoch.cast("long")
    ).otherwise(0)
    return lookup(cumulative, sources, ["origin"], demand=sources).withColumn(
        "copies", copies
    )


def _targets(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's document `count`, `source_size`, `target` and `words_before` (words in earlier sources)."""
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    source_weights = weights.groupBy(source_key).agg(F.max("weight").alias("weight"))
    totals = sizes.groupBy("origin").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    limits = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "cap": F.col("source_size") * max_epochs,
    }
    sources = materialize(
        totals.join(source_weights, "origin", "left").withColumns(limits)
    )
    level = solve_water_filling(
        sources, fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    return with_running_totals(
        sources, ["origin"], {"words_through": F.col("source_size")}
    ).select(
        "origin",
        "count",
        "source_size",
        F.least(F.col("weight") * level, F.col("cap").cast("double")).alias("target"),
        F.expr("words_through - source_size AS words_before"),
    )
