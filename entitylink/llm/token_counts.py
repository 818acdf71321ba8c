"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

import heapq
import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import LongType

from entitylink.llm.batches import sizes_to_offsets, map_texts
from entitylink.llm.encoding import load_tokenizer, map_words

MergeRanks = Mapping[tuple[str, str], int]

# These options break the assumption that a word's token count is its symbol count minus the number of merges.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
    "fuse_unk",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def token_count(
    spark: SparkSession, path: str, text: Column | str = "text", by_words: bool = False
) -> Column:
    """Return a column of token counts for the byte-level BPE in a `tokenizers` file. Null or empty text counts as 0.

    No special tokens, truncation or padding are applied, and a special token found in the text counts as one. The
    tokenizer's own normalizer and pre-tokenizer split the text into words, and `count_bpe_tokens` counts the tokens
    in each. See `Encoder.load` for `by_words`.
    """
    tokenizer = load_tokenizer(path, by_words)
    config = json.loads(tokenizer.to_str())
    _check_supported(config)
    word_suffix = config["model"]["end_of_word_suffix"] or ""
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_token_pattern = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    )
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    merge_ranks = {
        tuple(pair): rank for rank, pair in enumerate(config["model"]["merges"])
    }
    broadcast_state = spark.sparkContext.broadcast((merge_ranks, {}))

    def count_tokens(string: str) -> int:
        ranks, _ = broadcast_state.value
        segments = special_token_pattern.split(string)
        total = len(segments) - 1
        for segment in segments:
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(segment) if normalizer else segment
            ):
                total += count_bpe_tokens([*word[:-1], word[-1] + word_suffix], ranks)
        return total

    def count_tokens_batch(texts: pa.Array) -> pa.Array:
        if not by_words:
            return pa.array(map(count_tokens, texts.to_pylist()), pa.int64())
        _, cache = broadcast_state.value
        counts, offsets = map_words(
            texts, lambda words: list(map(count_tokens, words)), cache, pa.int64()
        )
        prefix_sums = sizes_to_offsets(counts.to_numpy())
        return pa.array(prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]])

    return map_texts(count_tokens_batch, text, LongType())


def count_bpe_tokens(symbols: list[str], ranks: MergeRanks) -> int:
    """Count the symbols left after repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Uses a linked list of symbols and a heap of candidate pairs, so a word of n symbols takes O(n log n).
    """
    n_symbols = len(symbols)
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapq.heapify(heap)
    # The extra node is a sentinel for both ends of the list. Like a node removed by a merge, it is None and never pairs.
    nodes: list[str | None] = [*symbols, None]
    next_index = [*range(1, n_symbols + 1), n_symbols]
    prev_index = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((nodes[left], nodes[right])) != rank:
            continue
        nodes[left], nodes[right] = nodes[left] + nodes[right], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        n_merges += 1
        for pair_start in (prev_index[left], left):
            if (
                new_rank := ranks.get(
                    (nodes[pair_start], nodes[next_index[pair_start]])
                )
            ) is not None:
                heapq.heappush(heap, (new_rank, pair_start))
    return n_symbols - n_merges


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Tokens can be counted only for a byte-level BPE.")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if unsupported:
        raise ValueError(
            f"Tokens cannot be counted for a tokenizer that sets {', '.join(sorted(set(unsupported)))}."
        )
