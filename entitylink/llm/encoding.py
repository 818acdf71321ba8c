"""Encode text as token ids using a `tokenizers` file, with a per-worker cache of encoded words."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from entitylink.llm.batches import to_binary_array, flatten_bytes

# Token ids are passed between operators as binary values of packed little-endian uint32.
TOKEN_ID = np.dtype("<u4")
# Limits on the per-worker word cache. Evicting a word only costs the time to re-encode it.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
# Lead bytes of the UTF-8 ranges that contain non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str, by_words: bool = False) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    With `by_words`, also validate that its added tokens are safe for word-by-word encoding.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for added_token in [
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if by_words
    ]:
        if added_token.strip().isalpha() or len(
            _find_word_ends(np.frombuffer(f"a{added_token}".encode(), np.uint8))
        ):
            raise ValueError(
                f"The added token {added_token!r} could be missed when going word by word."
            )
    return tokenizer


@dataclass(frozen=True)
class Encoder:
    """Encodes documents as token ids on executors, appending `end_id` but no other special tokens."""

    shared: Broadcast
    vocabulary_size: int
    end_id: int
    by_words: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, by_words: bool = False
    ) -> "Encoder":
        """Load and broadcast a tokenizer, so that executors do not need a copy of the file.

        `by_words` is several times faster. It produces the same ids if the tokenizer adds no prefix and never merges
        a word with the whitespace or punctuation that follows it, which is typical of byte-level BPE.
        """
        tokenizer = load_tokenizer(path, by_words)
        size = max(tokenizer.get_vocab_size(), end_id + 1)
        return cls(
            spark.sparkContext.broadcast(
                (tokenizer, _build_character_map(tokenizer), {})
            ),
            size,
            end_id,
            by_words,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets of each text."""
        tokenizer, char_map, cache = self.shared.value
        if self.by_words:
            parts, part_offsets = map_words(
                texts,
                partial(_encode_words, tokenizer, char_map),
                cache,
                pa.large_binary(),
            )
        else:
            strings = _decode_utf8(texts.cast(pa.binary()).to_pylist())
            parts = pa.array(
                [_encode_text(tokenizer, text) for text in strings], pa.large_binary()
            )
            part_offsets = np.arange(len(texts) + 1)
        data, byte_offsets = flatten_bytes(parts)
        offsets = byte_offsets[part_offsets] // TOKEN_ID.itemsize
        return np.insert(
            data.view(TOKEN_ID), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def map_words(
    texts: pa.Array,
    func: Callable[[list[str]], list],
    cache: dict,
    return_type: pa.DataType,
) -> tuple[pa.Array, np.ndarray]:
    """Map each word, including its leading whitespace, to a value. Return the values and each text's word offsets.

    `func` receives only the distinct words that are not already in `cache`.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = is_boundary[_find_word_ends(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()

    # Evict in LIFO order, since frequent words tend to be cached early.
    while len(cache) > MAX_CACHED_WORDS:
        cache.popitem()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    values = list(map(cache.get, distinct_words))
    cache_misses = [i for i, value in enumerate(values) if value is None]
    for i, value in zip(
        cache_misses, func(_decode_utf8([distinct_words[i] for i in cache_misses]))
    ):
        values[i] = value
        if len(distinct_words[i]) <= MAX_CACHED_WORD_BYTES:
            cache[distinct_words[i]] = value
    return pa.array(values, return_type).take(words.indices), np.searchsorted(
        boundaries, offsets
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which words end.

    A word ends at a space or line feed that follows a character known not to be whitespace, or at a punctuation mark
    that follows an ASCII letter.
    """
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_start = spaces - 1
    for _ in range(3):
        prev_start -= (data[prev_start] & 0xC0 == 0x80) & (prev_start > 0)
    lead = data[prev_start]
    punct = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    prev_lower = data[punct - 1] | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return np.concatenate(
        [
            spaces[(lead > ord(" ")) & ~np.isin(lead, _WHITESPACE_LEAD_BYTES)],
            punct[after_letter],
        ]
    )


def _decode_utf8(values: list[bytes]) -> list[str]:
    return [value.decode(errors="replace") for value in values]


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
    ).tobytes()


def _encode_words(
    tokenizer: Tokenizer, spelling: dict[int, str], words: list[str]
) -> list[bytes]:
    """Encode each word. Plain Latin words skip normalisation and pre-tokenization, which dominate the runtime."""
    is_plain = re.compile(
        f" [{''.join(map(chr, spelling)).strip()}]+" if spelling else "(?!)"
    ).fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_plain(word: str) -> bytes:
        tokens = tokenize(word.translate(spelling))
        return b"".join(
            [token.id.to_bytes(TOKEN_ID.itemsize, "little") for token in tokens]
        )

    return [
        encode_plain(word) if is_plain(word) else _encode_text(tokenizer, word)
        for word in words
    ]


def _build_character_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each Latin letter that never splits a word, to its normalised, pre-tokenized form."""

    def preprocess(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    if (
        tokenizer.pre_tokenizer is None
        or preprocess("a") != ["a"]
        or len(preprocess(" a")) != 1
    ):
        return {}
    space = preprocess(" a")[0].removesuffix("a")
    forms = {letter: "".join(preprocess(letter)) for letter in _LATIN_LETTERS}
    safe = {
        c: form
        for c, form in forms.items()
        if preprocess(f" {c}{c}a{c}") == [f"{space}{form}{form}a{form}"]
    }
    return str.maketrans({" ": space, **safe}) if safe else {}
