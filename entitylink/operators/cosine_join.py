"""Exact similarity self-join of texts on a TF-IDF cosine threshold (Bayardo, Ma and Srikant 2007).

The join uses prefix filtering, with tokens ordered from rare to common. The cosine of two texts is at most the product
of their suffix norms (`tail`): the norms of their unit vectors from the first shared token onwards. A text is therefore
indexed only under tokens whose suffix norm reaches the threshold, which keeps common tokens out of the index unless a
text has no others.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.columns import pair_columns, prevent_pushdown
from entitylink.functions.scores import MILLION, round_score
from entitylink.functions.similarity import cosine
from entitylink.functions.text import tokens
from entitylink.operators.skew import salted_block_join, lookup
from entitylink.operators.tfidf import Corpus
from entitylink.runtime import repartition_fixed, stored


def cosine_join(
    values: DataFrame, corpus: Corpus, threshold: float, *passthrough_cols: str
) -> DataFrame:
    """Return all pairs `value_l` < `value_r` of the distinct texts in `value` whose `cosine` is at least `threshold`.

    The columns in `passthrough_cols` are included for both sides.
    """
    lower_bound = threshold - 1 / MILLION
    token_index = stored(
        _build_token_index(values.select("value", *passthrough_cols), corpus).filter(
            F.col("tail") >= lower_bound
        )
    )
    text_struct = F.struct(
        "value", "weights", "norm", "tail", "earlier", *passthrough_cols
    )
    sides = [token_index.select("token", text_struct.alias(side)) for side in "lr"]
    candidates = salted_block_join(*sides, ["token"], mirrored=True).filter(
        f"l.tail * r.tail >= {lower_bound!r}D AND l.value < r.value AND NOT arrays_overlap(l.earlier, r.earlier)"
    )
    similarity = cosine(F.col("l.weights"), F.col("r.weights")) / F.expr(
        "l.norm * r.norm"
    )
    extra_cols = [col for name in passthrough_cols for col in pair_columns(name)]
    scored_pairs = candidates.select(
        *pair_columns("value"),
        prevent_pushdown(similarity).alias("cosine"),
        *extra_cols,
    )
    return scored_pairs.filter(round_score(F.col("cosine")) >= threshold)


def _build_token_index(values: DataFrame, corpus: Corpus) -> DataFrame:
    """Build an inverted index with one row per text and distinct token.

    Each row has the text's TF-IDF `weights`, their `norm`, the suffix norm (`tail`) and preceding tokens (`earlier`).
    """
    occurrences = values.select("*", F.explode(tokens(F.col("value"))).alias("token"))
    with_doc_freq = repartition_fixed(
        lookup(occurrences, corpus.counts, ["token"], "left").fillna({"texts": 1}),
        "value",
    )
    weight = (F.count("*") * F.log1p(corpus.size / F.col("texts"))).alias("weight")
    rarest_first = Window.partitionBy("value").orderBy("texts", "token")
    full_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = rarest_first.rowsBetween(Window.unboundedPreceding, -1)
    sum_squares = F.sum(F.expr("weight * weight"))
    window_cols = {
        "weights": F.map_from_entries(
            F.collect_list(F.struct("token", "weight")).over(full_window)
        ),
        "norm": F.sqrt(sum_squares.over(full_window)),
        "tail": F.sqrt(
            1
            - F.coalesce(sum_squares.over(prefix_window), F.lit(0.0))
            / sum_squares.over(full_window)
        ),
        "earlier": F.collect_list("token").over(prefix_window),
    }
    return (
        with_doc_freq.groupBy(*values.columns, "texts", "token")
        .agg(weight)
        .withColumns(window_cols)
    )
