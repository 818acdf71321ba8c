"""Comparison levels (gamma) for how well a pair agrees on a column: 0 is the lowest, and -1 means a value is null."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitylink.functions.alignment import jaro_winkler
from entitylink.functions.columns import column, left, right
from entitylink.functions.scores import round_score
from entitylink.functions.similarity import equality

# Minimum Jaro-Winkler similarity for each level above 0, keyed by number of levels. Two levels means exact match.
DEFAULT_CUTOFFS = {2: (), 3: (0.88, 0.94), 4: (0.70, 0.88, 0.94)}


@dataclass(frozen=True)
class Comparison:
    """Defines how a column is compared: by exact match, or by ascending similarity `cutoffs`."""

    column: str
    cutoffs: tuple[float, ...] = ()
    term_frequency: bool = False
    """Whether to apply a term frequency adjustment, so that matches on rare values weigh more than common ones."""

    @classmethod
    def at_levels(
        cls, column: str, num_levels: int, term_frequency: bool = False
    ) -> "Comparison":
        """Create a comparison with the default cutoffs for two, three or four levels."""
        if num_levels not in DEFAULT_CUTOFFS:
            raise ValueError(
                f"{column}: a comparison has 2, 3 or 4 levels, not {num_levels}."
            )
        return cls(column, DEFAULT_CUTOFFS[num_levels], term_frequency)

    @property
    def levels(self) -> int:
        """The number of levels, excluding the null level -1."""
        return max(len(self.cutoffs) + 1, 2)

    @property
    def gamma(self) -> str:
        """The name of the column that holds a pair's comparison level."""
        return f"gamma_{self.column}"

    @property
    def frequency_weight(self) -> str:
        """The name of the column that holds the term frequency weight."""
        return f"frequency_weight_{self.column}"


def similarity_level(similarity: Column, cutoffs: Sequence[float]) -> Column:
    """Return the number of cutoffs the similarity meets or exceeds, or -1 if it is null."""
    return F.coalesce(
        sum((round_score(similarity) >= cutoff).cast("int") for cutoff in cutoffs),
        F.lit(-1),
    )


def equality_level(left_col: Column, right_col: Column) -> Column:
    """Return 1 if the values are equal, 0 if they differ, or -1 if either is null."""
    return F.coalesce(equality(left_col, right_col), F.lit(-1))


def with_comparison_levels(
    pairs: DataFrame,
    comparisons: Sequence[Comparison],
    known_equal: Collection[str] = (),
) -> DataFrame:
    """Add a gamma column for each comparison. Columns in `known_equal` get their highest level without being read."""
    level_cols, similarity_cols = {}, {}
    for comparison in comparisons:
        values = left(comparison.column), right(comparison.column)
        if comparison.column in known_equal:
            level_cols[comparison.gamma] = F.lit(comparison.levels - 1)
        elif comparison.cutoffs:
            similarity_cols[f"_similarity_{comparison.column}"] = jaro_winkler(*values)
            level_cols[comparison.gamma] = similarity_level(
                column(f"_similarity_{comparison.column}"), comparison.cutoffs
            )
        else:
            level_cols[comparison.gamma] = equality_level(*values)
    return (
        pairs.withColumns(similarity_cols)
        .withColumns(level_cols)
        .drop(*similarity_cols)
    )
