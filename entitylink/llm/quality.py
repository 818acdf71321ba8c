"""Score document quality with boosted trees that use only text statistics as features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from entitylink.llm.batches import matrix_to_list_array, map_texts
from entitylink.llm.boosted_trees import BoostedTrees, BoostingParams, fit_trees
from entitylink.llm.text_statistics import compute_text_statistics

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a binary classifier on a hash-based sample of at most `max_rows` labeled documents.

    `labels` maps `doc_id` to a `quality` of 0 or 1. Other label values and null or unknown ids are ignored. Labels are
    deduplicated, and a document with conflicting labels counts toward both classes. Without labels, the model scores
    every text 0.5.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id", "quality"
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    sample = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    features = map_texts(
        lambda texts: matrix_to_list_array(_extract_features(texts)),
        "text",
        ArrayType(FloatType()),
    ).alias("features")
    labeled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features)
    )
    examples = labeled.orderBy(*sort_keys, "features").limit(max_rows).toArrow()
    return fit_trees(
        np.array(list(examples["features"].to_numpy())),
        examples["quality"].to_numpy(),
        params,
    )


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the predicted probability that a text is high quality. Null texts get the same score as empty ones."""
    return map_texts(
        lambda texts: pa.array(model.probabilities(_extract_features(texts))),
        text,
        DoubleType(),
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Filter `docs` to the rows that score at least `min_quality`. Does not shuffle."""
    return docs.filter(quality_score(model) >= min_quality)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )
