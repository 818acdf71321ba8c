"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. Every stage except the last preserves the columns
of `docs`. Null text is treated as empty, each row counts as a document even if its id is null or duplicated, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.llm.corpus import text_or_empty
from entitylink.llm.jaccard_join import drop_near_duplicates
from entitylink.llm.line_dedup import drop_repeated_lines
from entitylink.llm.mixing import assign_cyclic_weights, mix
from entitylink.llm.packing import pack_chunks_with_ids, tokenize_into_chunks
from entitylink.llm.quality import drop_low_quality
from entitylink.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    documents,
    train_quality_model,
    load_training_encoder,
)
from entitylink.runtime import build_session, stored
from entitylink.sources.tables import write_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line spans, drop documents that contain only duplicates, and update `n_chars` if present."""
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length(text_or_empty()).cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match source weights that cycle through 1, 2, 3."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, once per repetition, to a 4,096-token sequence.

    Each chunk includes its token `ids`, so `packing.assemble_sequences` can build the sequences from this result alone.
    """
    return pack_chunks_with_ids(
        tokenize_into_chunks(docs, load_training_encoder(spark))
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result in shared storage."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the placed pieces and their token ids, as Parquet"
    )
    options = parser.parse_args()
    write_parquet(run(build_session(), options.tables), options.output)


if __name__ == "__main__":
    main()
