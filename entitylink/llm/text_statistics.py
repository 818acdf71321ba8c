"""Language-agnostic text quality statistics: character, word, line and repetition features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from entitylink.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    run_start_mask,
    split_words,
)

_SENTENCE_PUNCTUATION = ".,;:"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "sentence_mark": _SENTENCE_PUNCTUATION.encode(),
    "symbol": bytes(
        set(string.punctuation.encode()) - set(_SENTENCE_PUNCTUATION.encode())
    ),
    "non_ascii": bytes(range(128, 256)),
}
SHORT_WORD, LONG_WORD, SHORT_LINE = 3, 20, 30


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics by name, each with one finite value per text. Values do not depend on the other texts."""
    return {
        **_byte_statistics(texts),
        **_word_statistics(texts),
        **_line_statistics(texts),
    }


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    frequencies = counts / np.maximum(np.diff(offsets), 1)[:, None]
    return {
        "bytes": np.diff(offsets),
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{
            f"{name}_share": frequencies[:, sorted(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    word_ids = words.indices.to_numpy().astype(np.int64)
    lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    previous_ids = np.roll(word_ids, 1)
    previous_ids[offsets[:-1]] = -1
    bigram_ids = (
        pa.array(previous_ids << 32 | word_ids).dictionary_encode().indices.to_numpy()
    )
    distinct_word_ratio, top_word_ratio = _distinct_and_mode_ratios(word_ids, offsets)
    distinct_bigram_ratio, top_bigram_ratio = _distinct_and_mode_ratios(
        bigram_ids, offsets
    )
    return {
        "words": np.diff(offsets),
        "mean_word_length": _mean_per_text(lengths, offsets),
        "short_word_share": _mean_per_text(lengths <= SHORT_WORD, offsets),
        "long_word_share": _mean_per_text(lengths >= LONG_WORD, offsets),
        "plain_word_share": _mean_per_text(
            _matches_pattern(words, r"^\pL\p{Ll}*[.,]?$"), offsets
        ),
        "stutter_share": _mean_per_text(word_ids == previous_ids, offsets),
        "distinct_word_share": distinct_word_ratio,
        "commonest_word_share": top_word_ratio,
        "distinct_pair_share": distinct_bigram_ratio,
        "commonest_pair_share": top_bigram_ratio,
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    offsets = sizes_to_offsets(lines_per_text.value_lengths().to_numpy())
    line_ids = lines.indices.to_numpy()
    lengths = pc.utf8_length(lines.dictionary).to_numpy()[line_ids]
    return {
        "mean_line_length": _mean_per_text(lengths, offsets),
        "short_line_share": _mean_per_text(lengths <= SHORT_LINE, offsets),
        "sentence_line_share": _mean_per_text(
            _matches_pattern(lines, r"[.?!]\s*$"), offsets
        ),
        "distinct_line_share": _distinct_and_mode_ratios(line_ids, offsets)[0],
    }


def _matches_pattern(items: pa.DictionaryArray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(items.dictionary, pattern).to_numpy(
        zero_copy_only=False
    )[items.indices]


def _mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Average `values` per text. Relies on every text having at least one (possibly empty) word and line."""
    return np.add.reduceat(values, offsets[:-1], dtype=np.int64) / np.diff(offsets)


def _distinct_and_mode_ratios(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and the count of its most frequent item, both divided by its item count."""
    sizes = np.diff(offsets)
    run_starts = np.flatnonzero(
        run_start_mask(np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | ids))
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    run_lengths = np.diff(run_starts, append=len(ids))
    return (
        np.diff(run_offsets) / sizes,
        np.maximum.reduceat(run_lengths, run_offsets[:-1]) / sizes,
    )
