"""Similarity metrics built from native Spark functions. Each returns null if either input is null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def equality(first: Column, second: Column) -> Column:
    """Return 1 if the values are equal, otherwise 0."""
    return (first == second).cast("int")


def edit_similarity(
    first: Column, second: Column, distance: Callable[..., Column] = F.levenshtein
) -> Column:
    """Return 1 minus the Levenshtein `distance` normalised by the length of the longer string."""
    normalised_distance = distance(first, second) / F.greatest(
        F.length(first), F.length(second), F.lit(1)
    )
    return F.when(first == second, 1.0).otherwise(1.0 - normalised_distance)


def character_bag(text: Column) -> Column:
    """Return a struct of the text's `length` and a bitmap of its characters, `bits`.

    Bit c is set if at least one character has code point c modulo 32, and bit 32 + c if at least two do.
    """

    def add_char(acc: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.expr("1L"), F.ascii(char) % 32)
        return acc.bitwiseOR(bit).bitwiseOR(F.shiftleft(acc.bitwiseAND(bit), 32))

    bits = F.when(text == "", 0).otherwise(
        F.aggregate(F.split(text, ""), F.expr("0L"), add_char)
    )
    return F.struct(bits.alias("bits"), F.length(text).alias("length"))


def edit_similarity_ceiling(first: Column, second: Column) -> Column:
    """Return an upper bound on `edit_similarity` from two `character_bag`s: each unmatched character needs an edit."""
    min_overflow = F.least(
        *[bag["length"] - F.bit_count(bag["bits"]) for bag in (first, second)]
    )
    max_matches = F.bit_count(first["bits"].bitwiseAND(second["bits"])) + min_overflow
    max_length = F.greatest(first["length"], second["length"])
    return 1.0 - (max_length - max_matches) / F.greatest(max_length, F.lit(1))


def log_gap(first: Column, second: Column) -> Column:
    """Return the absolute difference between the natural logs of two positive numbers."""
    return F.abs(F.ln(first) - F.ln(second))


def shared_count(first: Column, second: Column) -> Column:
    """Count the distinct elements that two arrays have in common."""
    return F.array_size(F.array_intersect(first, second))


def jaccard(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements, or null if both are empty."""
    intersection_size = shared_count(first, second)
    return F.try_divide(
        intersection_size,
        F.array_size(first) + F.array_size(second) - intersection_size,
    )


def cosine(first: Column, second: Column) -> Column:
    """Return the cosine similarity (dot product) of two sparse unit vectors, each a map from term to weight."""
    common_terms = F.array_intersect(F.map_keys(first), F.map_keys(second))
    return F.aggregate(
        common_terms, F.lit(0.0), lambda acc, term: acc + first[term] * second[term]
    )
