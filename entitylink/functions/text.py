"""Text normalisation and tokenisation. All expressions run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
WHITESPACE = " \t\r\n"
# Characters that tend to break downstream tools when used in column names.
SPECIAL_NAME_CHARACTERS = "@!#$%^&*()<>?/|}{~:"


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null so that two missing values never match."""
    return F.nullif(text, F.lit(""))


def fold_accents(text: Column) -> Column:
    """Apply Unicode NFKD, remove nonspacing marks and replace `ß` with `ss`. Non-Latin letters are preserved.

    Spark SQL has no normalisation function, so non-ASCII values are passed to the ICU library bundled with Spark. Spark
    allows this call in projections and filters but not in join conditions, so clean the text before joining.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    folded = F.replace(
        F.regexp_replace(decomposed, r"\p{Mn}+", ""), F.lit("ß"), F.lit("ss")
    )
    return F.when(F.octet_length(text) > F.length(text), folded).otherwise(text)


def tidy_text(text: Column) -> Column:
    """Normalise whitespace, strip surrounding quotes and lowercase. Return null if the result is empty."""
    single_line = F.replace(_collapse_spaces(text), F.lit("\n"), F.lit(" "))
    return _lower_or_null(_strip(_strip(_strip(single_line, WHITESPACE), '"'), "'"))


def tidy_product_text(text: Column) -> Column:
    """Normalise like `tidy_text`, and also remove model code punctuation: `KX-12/B` becomes `kx12 b`."""
    unpunctuated = F.regexp_replace(F.regexp_replace(text, "[-',]", ""), "[\n/:]", " ")
    return _lower_or_null(
        _strip(_strip(_collapse_spaces(unpunctuated), WHITESPACE), '"')
    )


def clean_text(text: Column) -> Column:
    """Apply `fold_accents` followed by `tidy_text` in a single expression."""
    return tidy_text(fold_accents(text))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal number preceded by a one-character currency symbol. Return null for any other format."""
    return F.regexp_extract(text, r"(?s)\A.([0-9]+(?:\.[0-9]+)?)\z", 1).try_cast(
        "double"
    )


def tokens(text: Column) -> Column:
    """Tokenise text into maximal runs of Unicode letters or decimal digits, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def extract_last_names(authors: Column) -> Column:
    """Return the distinct last tokens of a comma-separated list of names, or null if there are none."""
    last_names = F.transform(
        F.split(authors, ","),
        lambda author: F.try_element_at(tokens(author), F.lit(-1)),
    )
    return F.nullif(
        F.array_distinct(F.array_compact(last_names)), F.array().cast("array<string>")
    )


def has_special_character(name: Column) -> Column:
    """Check whether a column name contains any of `SPECIAL_NAME_CHARACTERS`."""
    return F.translate(name, SPECIAL_NAME_CHARACTERS, "") != name


def needs_json_escape(text: Column) -> Column:
    """Check for characters that ASCII-only JSON must escape: quotes, backslashes or anything not printable ASCII."""
    return text.rlike(r'["\\]|[^ -~]')


def _collapse_spaces(text: Column) -> Column:
    return F.regexp_replace(text, " {2,}", " ")


def _strip(text: Column, characters: str) -> Column:
    return F.btrim(text, F.lit(characters))


def _lower_or_null(text: Column) -> Column:
    return blank_to_null(_strip(F.lower(text), WHITESPACE))
