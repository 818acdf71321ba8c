"""Functions that derive a blocking key, or an array of keys, from cleaned text. Null or empty means no key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from entitylink.functions.text import TOKEN_PATTERN, tokens

AFFIX_LENGTH = 7
MODEL_CODE_LENGTH = 7


def whole(text: Column) -> Column:
    """Return the text unchanged."""
    return text


def prefix(text: Column) -> Column:
    """Return the first seven characters."""
    return F.left(text, F.lit(AFFIX_LENGTH))


def suffix(text: Column) -> Column:
    """Return the last seven characters."""
    return F.right(text, F.lit(AFFIX_LENGTH))


def first_token(text: Column) -> Column:
    """Return the first token."""
    return F.regexp_extract(text, TOKEN_PATTERN, 0)


def sorted_tokens(text: Column) -> Column:
    """Sort and join the tokens, making the key independent of word order."""
    return F.array_join(F.sort_array(tokens(text)), " ")


def soundex(text: Column) -> Column:
    """Return the Soundex code of the first token if it contains only the letters a-z."""
    token = F.regexp_extract(text, TOKEN_PATTERN, 0)
    return F.soundex(F.regexp_extract(token, r"\A[a-z]+\z", 0))


def digits(text: Column) -> Column:
    """Keep only the ASCII digits, e.g. to ignore phone number formatting."""
    return F.regexp_replace(text, "[^0-9]+", "")


def integers(text: Column) -> Column:
    """Extract each run of ASCII digits, such as a house number."""
    return F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))


def first_half(text: Column) -> Column:
    """Return the first half of the text, in two lengths if needed to share a key with a text one character shorter.

    A single typo leaves at least one half intact, and a half stays selective even when all values share a prefix.
    """
    return F.array_remove(
        F.array(*[F.left(text, length) for length in _half_lengths(text)]), ""
    )


def second_half(text: Column) -> Column:
    """Return the second half of the text. See `first_half`."""
    return F.array_remove(
        F.array(*[F.right(text, length) for length in _half_lengths(text)]), ""
    )


def bigrams(text: Column) -> Column:
    """Return all pairs of adjacent tokens."""
    return F.regexp_extract_all(
        _join_tokens(text), F.lit("(?=([^ ]++ [^ ]++))[^ ]++ "), F.lit(1)
    )


def leading_words(text: Column) -> Column:
    """Return the first two tokens if both exist. In product titles these are usually the brand and product line."""
    return F.regexp_extract(_join_tokens(text), r"\A[^ ]+ [^ ]+", 0)


def model_codes(text: Column) -> Column:
    """Extract tokens of at least seven characters that contain an ASCII digit."""
    pattern = f"(?<![^ ])(?=[^ ]*[0-9])[^ ]{{{MODEL_CODE_LENGTH},}}"
    return F.regexp_extract_all(_join_tokens(text), F.lit(pattern), F.lit(0))


# Saved models reference the functions above by these names.
SINGLE_KEY_FUNCTIONS = {
    "whole": whole,
    "prefix": prefix,
    "suffix": suffix,
    "first_token": first_token,
    "sorted_tokens": sorted_tokens,
    "soundex": soundex,
    "digits": digits,
    "leading_words": leading_words,
}
MULTI_KEY_FUNCTIONS = {
    "words": tokens,
    "integers": integers,
    "first_half": first_half,
    "second_half": second_half,
    "bigrams": bigrams,
    "model_codes": model_codes,
}


def _half_lengths(text: Column) -> list[Column]:
    return [F.shiftright(F.length(text) - offset, 1) for offset in (0, 1)]


def _join_tokens(text: Column) -> Column:
    return F.array_join(tokens(text), " ")
