"""Train a language model on a corpus and score documents by log probability and perplexity.

A token's probability is its add-one smoothed unigram probability, multiplied by a factor that a log-bilinear network
computes from the two preceding tokens, and normalised over the vocabulary. All out-of-vocabulary words map to a single
unknown word with count 0, to which the network applies no factor. The probabilities thus sum to 1 for every context.

Every token is used for both counting and training. The count table grows with the corpus, so only the most frequent
words are broadcast. The network has a fixed size: each task trains a replica on its own documents, and the parameters
are averaged several times during a single epoch (McDonald, Hall and Mann 2010).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from entitylink.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    matrix_to_list_array,
    map_texts,
)
from entitylink.llm.corpus import MAX_BROADCAST_KEYS, with_row_keys
from entitylink.llm.log_bilinear import LogBilinear, TrainingParams
from entitylink.llm.vocabulary import (
    SYMBOL_DTYPE,
    VocabularySizes,
    WordList,
    tokenize_texts,
    count_words,
)
from entitylink.operators.skew import lookup
from entitylink.runtime import parallelism, stored
from entitylink.sources.files import read_json, write_json
from entitylink.sources.tables import write_parquet

AVERAGING_ROUNDS = 4
# A replica that sees fewer tokens than this per averaging round learns too little to justify a task.
TOKENS_PER_COPY = 1_000_000
# Number of examples that are shuffled together and used as negative samples for each other.
SHUFFLE_BUFFER_TOKENS = 1 << 21
# Parameters are summed in fixed point at this resolution, so that the result does not depend on summation order.
_RESOLUTION = 2.0**-20
# Fraction of documents sampled to detect the unlisted words that are skewed join keys and need salting.
_SKEW_SAMPLE_FRACTION = 0.02
_PARTIAL_SCORES_SCHEMA = "n_tokens long, log_counts double, gain double, unlisted array<struct<word: string, gain: float>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the `count` of each `word`, total and distinct token counts, the word list and the network."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    listed: WordList
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sizes: VocabularySizes = VocabularySizes(),
        training: TrainingParams = TrainingParams(),
    ) -> "LanguageModel":
        """Fit a model on all of `docs`, which is scanned twice. Duplicate rows all count, and null text is empty.

        The result is deterministic for the same documents and number of shuffle partitions. With an empty corpus, every
        word is unknown and has probability 1.
        """
        counts = stored(count_words(docs))
        tokens, distinct_tokens = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        word_list = WordList.of(counts, tokens, sizes)
        return cls(
            counts,
            tokens,
            distinct_tokens,
            word_list,
            _train_model(docs, tokens, word_list, training),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training), scores and `perplexity`.

        `score` is the log10 probability under the full model, and `base_score` under the smoothed unigram model alone.
        A null or blank text has only the end-of-text token. Rows are scored independently, regardless of their ids.
        """
        normalisers = self.network.log_normalisers(self._symbol_shares())
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.listed, self.network, normalisers)
        )
        scores = map_texts(
            partial(_compute_partial_scores, model_bc),
            "text",
            StructType.fromDDL(_PARTIAL_SCORES_SCHEMA),
        )
        partials = docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )
        partials = stored(
            partials.withColumns(
                {
                    "row": F.monotonically_increasing_id(),
                    "n_unlisted": F.size("unlisted"),
                }
            )
        )

        joined = partials.join(self._unlisted_sums(partials), "row", "left").fillna(
            0, ["seen", "more_counts", "more_gain"]
        )
        base_score = F.expr("log_counts + more_counts") - F.col(
            "n_tokens"
        ) * math.log10(self._smoothed_total)
        score = base_score + F.expr("gain + more_gain") / math.log(10)
        return joined.select(
            "doc_id",
            "n_tokens",
            F.expr("n_tokens - n_unlisted + seen AS n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def drop_improbable(self, docs: DataFrame, max_perplexity: float) -> DataFrame:
        """Drop rows whose perplexity exceeds `max_perplexity`, preserving all columns. Rows are scored independently."""
        rows = with_row_keys(docs)
        scored = self.score(rows.selectExpr("key AS doc_id", "text"))
        rejected = stored(
            scored.filter(F.col("perplexity") > max_perplexity).selectExpr(
                "doc_id AS key"
            )
        )
        strategy = "broadcast" if rejected.count() <= MAX_BROADCAST_KEYS else "merge"
        return (
            rows.select("key", "doc")
            .join(rejected.hint(strategy), "key", "anti")
            .select("doc.*")
        )

    def save(self, location: str) -> None:
        """Save the model to a directory. `model.json` is written last, so its presence marks a complete save."""
        spark = self.counts.sparkSession
        weights = self.network.table
        write_parquet(self.counts, f"{location}/counts")
        rows = pa.table(
            {"row": np.arange(len(weights)), "values": matrix_to_list_array(weights)}
        )
        write_parquet(spark.createDataFrame(rows), f"{location}/network")
        totals = {"tokens": self.tokens, "distinct_tokens": self.distinct_tokens}
        write_json(
            spark,
            f"{location}/model.json",
            {**totals, "sizes": asdict(self.listed.sizes)},
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageModel":
        """Load a model written by `save`."""
        metadata = read_json(spark, f"{location}/model.json")
        counts = spark.read.parquet(f"{location}/counts")
        word_list = WordList.of(
            counts, metadata["tokens"], VocabularySizes(**metadata["sizes"])
        )
        rows = spark.read.parquet(f"{location}/network").toArrow().sort_by("row")
        network = LogBilinear(
            np.stack(rows["values"].to_numpy()), word_list.sizes.context_symbols
        )
        return cls(
            counts, metadata["tokens"], metadata["distinct_tokens"], word_list, network
        )

    @property
    def _smoothed_total(self) -> int:
        return self.tokens + self.distinct_tokens + 1

    def _symbol_shares(self) -> np.ndarray:
        """Return the add-one smoothed unigram probability of each symbol, summed over its words."""
        word_list_bc = self.counts.sparkSession.sparkContext.broadcast(self.listed)

        def look_up_symbols(words: pa.Array) -> pa.Array:
            return pa.array(word_list_bc.value.look_up(words)[1], pa.int32())

        symbol = F.arrow_udf(look_up_symbols, "int")("word").alias("symbol")
        totals = (
            self.counts.select(symbol, "count")
            .groupBy("symbol")
            .agg(F.expr("sum(count + 1) AS total"))
            .toArrow()
        )
        return (
            np.bincount(totals["symbol"], totals["total"], self.listed.sizes.symbols)
            / self._smoothed_total
        )

    def _unlisted_sums(self, partials: DataFrame) -> DataFrame:
        """Sum, per `row`, the score contributions of words that were seen in training but are not in the word list."""
        sample = partials.sample(_SKEW_SAMPLE_FRACTION, seed=0).selectExpr(
            "explode(unlisted.word) AS word"
        )
        key_counts = sample.groupBy("word").agg(
            (F.count("*") / _SKEW_SAMPLE_FRACTION).alias("count")
        )
        seen = lookup(
            partials.select("row", F.inline("unlisted")),
            self.counts.hint("merge"),
            ["word"],
            demand=key_counts,
        )
        aggregates = (
            "count(*) AS seen",
            "sum(log10(count + 1)) AS more_counts",
            "sum(gain) AS more_gain",
        )
        return seen.groupBy("row").agg(*map(F.expr, aggregates))


def _train_model(
    docs: DataFrame, tokens: int, listed: WordList, training: TrainingParams
) -> LogBilinear:
    """Train the network by iterative parameter averaging.

    Documents are hash-partitioned into rounds and tasks, so each replica sees an unbiased sample in a repeatable order.
    """
    spark, sizes = docs.sparkSession, listed.sizes
    word_list_bc = spark.sparkContext.broadcast(listed)
    encoded = docs.select(
        "doc_id",
        map_texts(partial(_encode_texts, word_list_bc), "text", BinaryType()).alias(
            "symbols"
        ),
    )
    encoded = stored(
        encoded.select(
            "symbols",
            F.xxhash64("doc_id", "symbols", F.lit(training.seed)).alias("lot"),
        )
    )
    num_replicas = min(
        max(tokens // (AVERAGING_ROUNDS * TOKENS_PER_COPY), 1), parallelism(spark)
    )
    replica_id = F.expr(f"int(pmod(lot DIV {AVERAGING_ROUNDS}, {num_replicas}))")

    network = LogBilinear.untrained(sizes.symbols, sizes.context_symbols, training)
    columns = [f"value_{i}" for i in range(network.table.shape[1])]
    for round_id in range(AVERAGING_ROUNDS):
        round_docs = encoded.filter(
            F.pmod("lot", F.lit(AVERAGING_ROUNDS)) == round_id
        ).repartitionById(num_replicas, replica_id)
        train = partial(
            _train_replica,
            word_list_bc,
            spark.sparkContext.broadcast(network),
            training,
            columns,
        )
        replicas = round_docs.sortWithinPartitions("lot").mapInArrow(
            train, " long, ".join(["row", *columns]) + " long"
        )
        means = (
            replicas.groupBy("row")
            .agg(*[F.avg(name).alias(name) for name in columns])
            .toArrow()
            .sort_by("row")
        )
        if means.num_rows:
            weights = np.column_stack([means[name] for name in columns]) * _RESOLUTION
            network = LogBilinear(weights.astype(np.float32), sizes.context_symbols)
    return network


def _encode_texts(listed: Broadcast, texts: pa.Array) -> pa.Array:
    words, offsets = tokenize_texts(texts)
    return to_binary_array(listed.value.look_up(words)[1], offsets)


def _train_replica(
    listed: Broadcast,
    start: Broadcast,
    training: TrainingParams,
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its weights. Empty partitions are excluded from the average."""
    network = None
    for batch in batches:
        network = network or LogBilinear(
            start.value.table.copy(), start.value.context_symbols
        )
        symbols = flatten_bytes(batch["symbols"])[0].view(SYMBOL_DTYPE)
        examples = np.vstack([listed.value.contexts(symbols), symbols])
        for chunk in np.array_split(
            examples, -(-len(symbols) // SHUFFLE_BUFFER_TOKENS), axis=1
        ):
            network.learn(chunk[:-1], chunk[-1], training)
    if network:
        quantised = np.rint(network.table.T.astype(float) / _RESOLUTION).astype(
            np.int64
        )
        yield pa.record_batch(
            [np.arange(len(network.table)), *quantised], names=["row", *names]
        )


def _compute_partial_scores(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Compute the score terms that need only the broadcast model.

    The gains of unlisted words are returned separately, since they apply only to words that were seen in training.
    """
    word_list, network, normalisers = shared.value
    words, offsets = tokenize_texts(texts)
    indices, symbols = word_list.look_up(words)
    contexts = word_list.contexts(symbols)
    is_unlisted = indices < 0
    gains = network.gains(contexts, symbols)
    log_counts = np.append(np.log10(word_list.counts + 1), 0)[indices]
    normalised_gains = np.where(is_unlisted, 0, gains) - normalisers[tuple(contexts)]
    sums = [
        np.add.reduceat(values, offsets[:-1], dtype=float)
        for values in (log_counts, normalised_gains)
    ]
    unlisted = pa.StructArray.from_arrays(
        [words.filter(is_unlisted), gains[is_unlisted]], ["word", "gain"]
    )
    columns = (
        np.diff(offsets),
        *sums,
        pa.ListArray.from_arrays(sizes_to_offsets(is_unlisted)[offsets], unlisted),
    )
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "log_counts", "gain", "unlisted"]
    )
