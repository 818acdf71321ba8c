"""Score arithmetic.

Scores are compared with thresholds and each other at six decimal places, so floating-point error never decides a match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000
# Pair counts grow quadratically with block size and can overflow a bigint when summed.
WIDE_INTEGER = "decimal(38,0)"


def to_millionths(score: Column) -> Column:
    """Convert a score to an integer number of millionths."""
    return F.floor(score * float(MILLION) + 0.5)


def round_score(score: Column) -> Column:
    """Round a score to six decimal places. Much faster than `round`, which converts through a decimal string."""
    return to_millionths(score) / float(MILLION)


def logistic(log_odds: Column) -> Column:
    """Convert natural log odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def weight_to_probability(weight: Column) -> Column:
    """Convert a match weight (base-2 log odds) to a probability."""
    return 1.0 / (1.0 + F.pow(F.lit(2.0), -weight))


def count_pairs_within(count: Column) -> Column:
    """Return the number of unordered pairs among `count` records, as a `WIDE_INTEGER`."""
    return (count.cast("decimal(15,0)") * (count - 1).cast("decimal(15,0)") / 2).cast(
        WIDE_INTEGER
    )


def count_pairs_between(left_count: Column, right_count: Column) -> Column:
    """Return the number of pairs between two record sets of the given sizes, as a `WIDE_INTEGER`."""
    return left_count.cast(WIDE_INTEGER) * right_count
