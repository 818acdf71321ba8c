"""Count the words in a corpus and map them to a fixed-size symbol vocabulary for a neural network.

Tokens are split on ASCII whitespace, with ASCII letters lowercased. The empty word is the end-of-text token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylink.llm.batches import (
    flatten_bytes,
    mix_bits,
    slice_batches,
    split_words_with_terminator,
)
from entitylink.llm.corpus import text_or_empty

SYMBOL_DTYPE = np.dtype("<u2")
END = 0
MAX_LISTED_BYTES = 64
ENDING_BYTES = 2
# Tasks pre-aggregate counts before the shuffle, flushing once about this many are buffered.
COUNT_MERGE_THRESHOLD = 1_000_000
# Minimum relative frequency of a listed word. At most 1 / MIN_LISTED_SHARE words therefore need to be sorted.
MIN_LISTED_SHARE = 2.0**-22


@dataclass(frozen=True)
class VocabularySizes:
    """Size limits on the vocabulary held by each task. No words are dropped: the full counts remain in a table."""

    listed_words: int = 200_000
    """Number of most frequent words whose counts are broadcast. Counts for other words are looked up with a join."""
    endings: int = 512
    """Number of leading symbols reserved as hash buckets. Words without a dedicated symbol are bucketed by suffix."""
    context_symbols: int = 1024
    """Number of symbols distinguished when used as context. Higher symbols fall back to their suffix bucket."""
    symbols: int = 16_384

    def __post_init__(self):
        if (
            not 2
            <= self.endings
            <= self.context_symbols
            <= self.symbols
            <= np.iinfo(SYMBOL_DTYPE).max
        ):
            raise ValueError(
                "Endings, context symbols and symbols must ascend, from 2 to at most 65,535."
            )


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the offsets that delimit each text."""
    return split_words_with_terminator(pc.ascii_lower(texts))


def count_words(docs: DataFrame) -> DataFrame:
    """Return one row per distinct token in the documents, with columns `word` and `count`."""
    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    return (
        texts.mapInArrow(_count_words_in_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class WordList:
    """The most frequent words and their counts, in descending order. Both list length and bytes per word are capped."""

    words: pa.Array
    counts: np.ndarray
    sizes: VocabularySizes

    @classmethod
    def of(
        cls, word_counts: DataFrame, total_tokens: int, sizes: VocabularySizes
    ) -> "WordList":
        """Build the list from the output of `count_words`, whose counts sum to `total_tokens`."""
        frequent_words = word_counts.filter(
            F.col("count") >= total_tokens * MIN_LISTED_SHARE
        )
        eligible_words = frequent_words.filter(
            F.octet_length("word") <= MAX_LISTED_BYTES
        )
        top_words = (
            eligible_words.orderBy(F.desc("count"), "word")
            .limit(sizes.listed_words)
            .toArrow()
        )
        return cls(
            top_words["word"].combine_chunks(), top_words["count"].to_numpy(), sizes
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in the list (-1 if absent) and its symbol."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        word_symbols = indices + self.sizes.endings
        suffix_symbols = self._endings(words)
        has_word_symbol = (
            (indices >= 0)
            & (word_symbols < self.sizes.symbols)
            & (suffix_symbols != END)
        )
        return indices, np.where(has_word_symbol, word_symbols, suffix_symbols).astype(
            SYMBOL_DTYPE
        )

    def contexts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the context symbols at lags 1 and 2. Expects complete texts; each is left-padded with `END`."""
        context_map = np.arange(self.sizes.symbols, dtype=SYMBOL_DTYPE)
        sizes = self.sizes
        suffix_symbols = self._endings(
            self.words[
                sizes.context_symbols - sizes.endings : sizes.symbols - sizes.endings
            ]
        )
        context_map[sizes.context_symbols :][: len(suffix_symbols)] = suffix_symbols
        previous = np.roll(context_map[symbols], 1)
        return np.stack(
            [previous, np.where(previous == END, END, np.roll(previous, 1))]
        )

    def _endings(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        padded = np.concatenate([np.zeros(4, dtype=np.uint8), data])
        last_four_bytes = np.ndarray(len(data) + 1, ">u4", padded, strides=1)[
            offsets[1:]
        ]
        suffix_lengths = np.minimum(np.diff(offsets), ENDING_BYTES).astype(np.uint64)
        hashes = mix_bits(last_four_bytes & (1 << 8 * suffix_lengths) - 1) >> 32
        return np.where(
            suffix_lengths == 0, END, 1 + (hashes * (self.sizes.endings - 1) >> 32)
        ).astype(SYMBOL_DTYPE)


def _count_words_in_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for batch in slice_batches(batches):
        buffered_counts.append(
            pa.RecordBatch.from_struct_array(
                pc.value_counts(tokenize_texts(batch["text"])[0])
            )
        )
        if sum(map(len, buffered_counts)) >= COUNT_MERGE_THRESHOLD:
            yield from _merge_word_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from _merge_word_counts(buffered_counts)


def _merge_word_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = (
        pa.Table.from_batches(partial_counts)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return (
        totals.select(["values", "counts_sum"])
        .rename_columns(["word", "count"])
        .to_batches(1 << 16)
    )
