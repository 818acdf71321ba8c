"""Text similarity search for cases that blocking rules do not cover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.alignment import jaro_winkler
from entitylink.functions.columns import pair_columns, column, left, right
from entitylink.functions.minhash import minhash_bands, sampled_bands
from entitylink.functions.scores import round_score
from entitylink.functions.similarity import cosine
from entitylink.operators.assignment import top_links_per_record
from entitylink.operators.blocking import BLOCK_KEYS, generate_pairs_by_block_key
from entitylink.operators.skew import lookup
from entitylink.runtime import materialize, repartition_fixed, stored

# Two typos change about twelve shingles. At this rate, a band excludes all of them with probability of about 1/9.
SAMPLING_RATE = 1 / 6
ROUNDING_MARGIN = 1e-9


def find_similar_texts(
    texts: DataFrame, threshold: float, bands: int = 20, band_width: int = 5
) -> DataFrame:
    """Find pairs of distinct `text` values whose Jaro-Winkler `similarity` meets a high threshold.

    Candidates share either a MinHash band, which tolerates a proportion of edits, or a sampled band, which tolerates
    a fixed number. Every candidate is verified, so false negatives are possible but false positives are not.
    Increase `bands` to improve recall, or `band_width` to generate fewer candidates.
    """
    distinct_texts = stored(
        repartition_fixed(
            texts.select("text").filter("text IS NOT NULL").distinct(), "text"
        )
    )
    text = F.col("text")
    keys = F.array_union(
        minhash_bands(text, bands, band_width),
        sampled_bands(text, 2 * bands, SAMPLING_RATE, seed=1),
    )
    pairs = generate_pairs_by_block_key(
        materialize(_with_deduplicated_block_keys(distinct_texts, keys, 3 * bands)),
        "text",
    )
    scored = pairs.select(
        *pair_columns("text"),
        jaro_winkler(left("text"), right("text")).alias("similarity")
    )
    return scored.filter(round_score(F.col("similarity")) >= threshold)


def _with_deduplicated_block_keys(
    texts: DataFrame, keys: Column, keys_per_text: int
) -> DataFrame:
    """Return the texts that share any of their `keys`, with deduplicated `BLOCK_KEYS` that yield the same pairs.

    Most keys occur in only one text, while near-duplicates share dozens. Deriving each block key from its members'
    IDs collapses blocks with identical membership into one.
    """
    texts_with_id = texts.withColumn("id", F.xxhash64("text"))
    postings = repartition_fixed(
        texts_with_id.select("id", F.explode(keys).alias("key")),
        "key",
        row_count=texts.count() * keys_per_text,
    )
    key_window = Window.partitionBy("key")
    blocks = postings.withColumns(
        {
            "block": F.bit_xor("id").over(key_window),
            "size": F.count("*").over(key_window),
        }
    )
    shared_blocks = blocks.filter("size > 1").select("id", "block").distinct()
    return texts_with_id.join(
        shared_blocks.groupBy("id").agg(F.collect_list("block").alias(BLOCK_KEYS)), "id"
    ).drop("id")


def nearest_by_cosine(
    queries: DataFrame, targets: DataFrame, key: str, vector_col: str, threshold: float
) -> DataFrame:
    """For each query (`id_l`), return the target (`id_r`) with the highest cosine `score`, if it meets the threshold.

    The search is exact and uses prefix filtering (Bayardo et al. 2007). With terms ordered by ascending frequency, a
    suffix whose norm is below the threshold cannot produce a match alone, so two similar vectors must share a prefix
    term. Only these rare prefix terms are used as block keys.
    """
    target_terms = targets.select(
        F.explode(F.map_keys(column(vector_col))).alias("term")
    )
    doc_frequencies = materialize(target_terms.groupBy("term").count())
    suffix_window = Window.partitionBy("id").orderBy(F.desc("count"), "term")

    def with_prefix_terms(records: DataFrame) -> DataFrame:
        vectors = records.select(
            column(key).alias("id"), column(vector_col).alias("vector")
        )
        terms = lookup(
            vectors.select("id", F.explode("vector").alias("term", "weight")),
            doc_frequencies,
            ["term"],
        )
        suffix_norms = terms.withColumn(
            "tail", F.sqrt(F.sum(F.expr("weight * weight")).over(suffix_window))
        )
        prefix_terms = suffix_norms.filter(F.col("tail") >= threshold - ROUNDING_MARGIN)
        keys = prefix_terms.groupBy("id").agg(
            F.sort_array(F.collect_list("term")).alias(BLOCK_KEYS)
        )
        return materialize(vectors.join(keys, "id"))

    pairs = generate_pairs_by_block_key(
        with_prefix_terms(queries), "id", with_prefix_terms(targets)
    )
    scored = pairs.select(
        *pair_columns("id"), cosine(left("vector"), right("vector")).alias("score")
    )
    return (
        top_links_per_record(scored)
        .filter(F.col("score") >= threshold - ROUNDING_MARGIN)
        .drop("match_rank")
    )
