"""Predefined queries over the `documents` and `labels` tables in a data directory, one per operator. Large outputs are
replaced with checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.llm.boosted_trees import BoostedTrees
from entitylink.llm.corpus import text_or_empty
from entitylink.llm.encoding import Encoder, resolve_tokenizer_path
from entitylink.llm.exact_dedup import exact_copies
from entitylink.llm.fingerprints import cluster_by_edit_distance
from entitylink.llm.jaccard_join import cluster_similar_documents
from entitylink.llm.language_model import LanguageModel
from entitylink.llm.line_dedup import repeated_line_runs
from entitylink.llm.mixing import assign_cyclic_weights, plan_mix
from entitylink.llm.packing import pack_chunks, tokenize_into_chunks
from entitylink.llm.quality import MIN_QUALITY, fit_quality_model, quality_score
from entitylink.llm.substring_dedup import remove_repeated_substrings
from entitylink.llm.token_counts import token_count
from entitylink.llm.token_files import read_token_files, write_token_files
from entitylink.runtime import new_output_path

TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 1024
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
NUM_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 7
LANGUAGE_MODEL_HELD_OUT = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_training_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the encoder used for packed sequences and token files."""
    return Encoder.load(
        spark,
        resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_words=True,
    )


def is_held_out(num_folds: int = NUM_FOLDS, fold: int = 0) -> Column:
    """Return whether `doc_id` is in the fold held out from training. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality model on the labels in `data_dir`, excluding the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_quality_model(documents(spark, data_dir), labels.filter(~is_held_out()))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = tokenize_into_chunks(
        docs, load_training_encoder(docs.sparkSession, tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens and return the position of each chunk."""
    return build_sequence_layout(documents(spark, data_dir), tokenizer_dir)


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location and checksum."""
    output_dir = output or new_output_path(spark, "tokens")
    write_token_files(
        documents(spark, data_dir),
        load_training_encoder(spark, tokenizer_dir),
        output_dir,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which of its exact duplicates is kept: the latest, i.e. the largest id."""
    duplicates = exact_copies(
        documents(spark, data_dir),
        keep="largest",
        describe=lambda text: F.sha2(text, 256),
    )
    return duplicates.withColumnRenamed("description", "text_sha256")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    n_tokens = token_count(
        spark, resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir), by_words=True
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    counts = documents(spark, data_dir).select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out from training."""
    score = quality_score(train_quality_model(spark, data_dir))
    scored = documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS w FROM documents),
starts AS (SELECT doc_id, list_transform(range(1, greatest(len(w) - 3, 2)), lambda i: w[i:i + 4]) AS s FROM words),
shingles AS (SELECT DISTINCT doc_id, unnest(s) AS shingle FROM starts),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT l.doc_id, r.doc_id AS other, count(*) AS common
    FROM shingles l JOIN shingles r ON l.shingle = r.shingle AND l.doc_id <> r.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes l ON l.doc_id = shared.doc_id JOIN sizes r ON r.doc_id = other
    WHERE 5 * common >= 4 * (l.size + r.size - common)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, min(member) AS class_id, count(*) AS class_size,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links, doc_id = min(member) AS kept
FROM reached GROUP BY doc_id
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return cluster_similar_documents(documents(spark, data_dir))


def edited_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that differ in up to 20% of their characters, using fingerprint bands to find candidates."""
    return cluster_by_edit_distance(documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier from each document, and report each run's position and source."""
    return repeated_line_runs(documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier substrings of 100+ bytes, with a checksum of the remainder."""
    return remove_repeated_substrings(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of the corpus's seven folds."""
    docs = documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS, LANGUAGE_MODEL_HELD_OUT)
    model = LanguageModel.fit(docs.filter(~held_out))
    scored = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")}
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )
