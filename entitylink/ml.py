"""`pyspark.ml` Pipeline stages for supervised pair scoring, with standard tuning and persistence support.

Each input row is a record pair in the struct columns `l` and `r`. Fitting also requires a `label` of 1 or 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasPredictionCol,
    HasRegParam,
    HasThreshold,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.functions.text import fold_accents
from entitylink.operators.classifier import PairClassifier, build_training_examples
from entitylink.operators.features import Field
from entitylink.operators.rules import rules_from_sql
from entitylink.plans.matcher import Matcher
from entitylink.plans.supervised import DEFAULT_THRESHOLD, clean_pair_record
from entitylink.plans.training import L2_PENALTY, build_corpus, prepare_labelled_pairs
from entitylink.runtime import stored


class _HasFields(Params):
    fields = Param(
        Params._dummy(),
        "fields",
        "the compared fields, as in a request",
        TypeConverters.toList,
    )

    def _typed_fields(self) -> list[Field]:
        return list(map(Field.from_dict, self.getOrDefault(self.fields)))


class PairCleaner(
    Transformer, _HasFields, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces both records with their cleaned `fields`, transliterated to ASCII if `transliterate` is set."""

    transliterate = Param(
        Params._dummy(),
        "transliterate",
        "spell other alphabets in ASCII",
        TypeConverters.toBoolean,
    )

    def __init__(self, *, fields: Sequence[Mapping] = (), transliterate: bool = False):
        super().__init__()
        self._set(fields=fields, transliterate=transliterate)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fold = transliterate if self.getOrDefault(self.transliterate) else fold_accents
        return dataset.withColumns(
            {
                side: clean_pair_record(side, self._typed_fields(), fold=fold)
                for side in "lr"
            }
        )


class _ScorerParams(
    _HasFields, HasLabelCol, HasPredictionCol, HasRegParam, HasThreshold
):
    blockingRules = Param(
        Params._dummy(),
        "blockingRules",
        "SQL rules for whole tables",
        TypeConverters.toListString,
    )


class PairScorer(
    Estimator, _ScorerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a logistic regression on the `fields` of cleaned pairs. `regParam` is the L2 penalty coefficient."""

    def __init__(
        self,
        *,
        fields: Sequence[Mapping] = (),
        blockingRules: Sequence[str] = (),
        regParam: float = L2_PENALTY,
        threshold: float = DEFAULT_THRESHOLD,
    ):
        super().__init__()
        self._set(
            fields=fields,
            blockingRules=blockingRules,
            regParam=regParam,
            threshold=threshold,
        )

    def _fit(self, dataset: DataFrame) -> "PairScorerModel":
        fields = self._typed_fields()
        labelled_pairs = stored(
            dataset.select(
                "l", "r", F.col(self.getLabelCol()).cast("int").alias("label")
            )
        )
        corpus = build_corpus(
            [labelled_pairs.select("l.*"), labelled_pairs.select("r.*")], fields
        )
        examples = build_training_examples(
            prepare_labelled_pairs(labelled_pairs, fields, corpus), fields
        )
        classifier = PairClassifier.train(examples, fields, self.getRegParam())
        matcher = Matcher(
            classifier,
            rules_from_sql(self.getOrDefault(self.blockingRules)),
            corpus=corpus,
        )
        return self._copyValues(PairScorerModel(matcher))


class PairScorerModel(
    Model, _ScorerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a `score` column and a prediction column that is 1 where the score is at least the threshold.

    The underlying `matcher` can also be applied to whole tables. It is saved in the `matcher` subfolder, which a
    request can reference as its `model`.
    """

    def __init__(self, matcher: Matcher | None = None):
        super().__init__()
        self.matcher = matcher

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params, model weights and token weights."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a model saved with `write`."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fields = self.matcher.classifier.fields
        if all(field.prepared == field.name for field in fields):
            scored_pairs = dataset.withColumn("score", self.matcher.score())
        else:
            indexed_pairs = stored(
                dataset.drop("score").withColumn(
                    "_number", F.monotonically_increasing_id()
                )
            )
            prepared_pairs = prepare_labelled_pairs(
                indexed_pairs.selectExpr("l", "r", "_number AS label"),
                fields,
                self.matcher.corpus,
            )
            scores = prepared_pairs.select(
                F.col("label").alias("_number"), self.matcher.score().alias("score")
            )
            scored_pairs = indexed_pairs.join(scores, "_number").drop("_number")
        return scored_pairs.withColumn(
            self.getPredictionCol(),
            (F.col("score") >= self.getThreshold()).cast("double"),
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.matcher.save(self.sparkSession, f"{path}/matcher")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> PairScorerModel:
        model = super().load(path)
        model.matcher = Matcher.load(self.sparkSession, f"{path}/matcher")
        return model
