"""The supervised pair classifier: a logistic regression over pair features.

Only the fitted weights are kept after training, so scoring is a plain column expression inside the blocking join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.scores import logistic, round_score
from entitylink.operators.features import Field, feature_upper_bounds, pair_features
from entitylink.runtime import map_concurrently, materialize

EXAMPLES_PER_TASK = 200_000
MAX_NEWTON_STEPS = 100


class InsufficientLabelsError(ValueError):
    """Raised when the training data does not contain both a matching and a non-matching pair."""


@dataclass(frozen=True)
class PairClassifier:
    """A logistic regression model: the compared fields, an intercept and one weight per feature."""

    fields: tuple[Field, ...]
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def train(
        cls, examples: DataFrame, fields: Sequence[Field], l2_penalty: float = 1.0
    ) -> "PairClassifier":
        """Fit the model to the output of `build_training_examples`, without sampling.

        Minimises the summed log loss plus `l2_penalty` times half the squared weights. MLlib runs a Spark job per
        iteration, so a training set that fits in one task is solved on the driver instead.
        """
        num_examples, num_matches = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if num_matches in (0, num_examples):
            raise InsufficientLabelsError(
                f"Found {num_matches} matching and {num_examples - num_matches} distinct labelled pairs."
            )
        # Sort so that the floating-point sums, and therefore the weights, do not depend on shuffle order.
        sorted_examples = examples.coalesce(
            math.ceil(num_examples / EXAMPLES_PER_TASK)
        ).sortWithinPartitions("features", "label")
        if num_examples <= EXAMPLES_PER_TASK:
            features, labels = (
                column.to_numpy()
                for column in sorted_examples.select("features", "label").toArrow()
            )
            intercept, *weights = _fit_logistic_regression(
                np.stack(features), labels, l2_penalty
            ).tolist()
        else:
            estimator = LogisticRegression(
                regParam=l2_penalty / num_examples,
                standardization=False,
                tol=1e-12,
                maxIter=500,
            )
            model = estimator.fit(
                sorted_examples.select(
                    "label", array_to_vector(F.col("features")).alias("features")
                )
            )
            intercept = model.intercept
            weights = model.coefficients.toArray().tolist()
        return cls(tuple(fields), intercept, dict(zip(pair_features(fields), weights)))

    def score(self, in_bulk: bool = False) -> Column:
        """Return the match probability of a prepared record pair, to six decimals. See `Comparator.bulk_measures`."""
        return round_score(
            self._probability(pair_features(self.fields, in_bulk=in_bulk))
        )

    def score_ceiling(self) -> Column:
        """Return a cheap upper bound on `score`. The records must also include the inputs for the feature bounds."""
        bounds = {
            name: bound
            for name, bound in feature_upper_bounds(self.fields).items()
            if self.weights.get(name, 0) > 0
        }
        return round_score(self._probability({**pair_features(self.fields), **bounds}))

    def example_probability(self) -> Column:
        """Return the unrounded match probability for a row of `build_training_examples`."""
        feature_names = pair_features(self.fields)
        return self._probability(
            {name: F.expr(f"features[{i}]") for i, name in enumerate(feature_names)}
        )

    def to_dict(self) -> dict:
        """Return the classifier as a JSON-serializable dict."""
        fields = [field.to_dict() for field in self.fields]
        return {
            "fields": fields,
            "intercept": self.intercept,
            "weights": dict(self.weights),
        }

    @classmethod
    def from_dict(cls, data: Mapping) -> "PairClassifier":
        """Build a classifier from the output of `to_dict`."""
        return cls(
            tuple(map(Field.from_dict, data["fields"])),
            data["intercept"],
            data["weights"],
        )

    def _probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            features[name] * float(weight) for name, weight in self.weights.items()
        )
        return logistic(sum(terms, F.lit(float(self.intercept))))


def build_training_examples(pairs: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace the prepared records `l` and `r` with a `features` array, and materialize the result for reuse."""
    features = F.array(
        *[feature.cast("double") for feature in pair_features(fields).values()]
    )
    return materialize(pairs.withColumn("features", features).drop("l", "r"))


def cross_validate(
    examples: DataFrame, fields: Sequence[Field], num_folds: int
) -> DataFrame:
    """Add an out-of-fold `score` to each example, using the folds assigned in the `fold` column.

    If the training folds contain only one class, no model can be fitted and that label is used as the score.
    """

    def out_of_fold_score(fold: int) -> Column:
        train_df = examples.filter(F.col("fold") != fold)
        try:
            return PairClassifier.train(train_df, fields).example_probability()
        except InsufficientLabelsError:
            return F.lit(train_df.selectExpr("coalesce(avg(label), 0.5D)").first()[0])

    scores = map_concurrently(
        examples.sparkSession, out_of_fold_score, range(num_folds)
    )
    return examples.withColumn(
        "score",
        F.coalesce(
            *[F.when(F.col("fold") == i, score) for i, score in enumerate(scores)]
        ),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit by Newton's method with step halving, and return the intercept followed by the weights."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalties = np.array([0.0] + [l2_penalty] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (probabilities - labels) + penalties * weights
        )[0]
        while loss(weights - step) > loss(weights) * (1 + 1e-12):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return weights
