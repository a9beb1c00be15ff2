"""Normalization and fuzzy matching of game titles.

Spark has no Unicode case folding and decomposition or Ratcliff/Obershelp matching, so those two
steps run as pandas UDFs, and only on values that built-in functions cannot handle.
"""

import difflib
import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    least,
    length,
    lit,
    octet_length,
    pandas_udf,
    regexp_count,
    regexp_extract_all,
    translate,
    try_divide,
    when,
)

# Legal marks that stores add to titles. Strip them before NFKD can decompose them into letters.
LEGAL_MARKS = "™®©℠"


def normalize_title(title: Column) -> Column:
    """Normalize a title to lowercase ASCII alphanumeric words. Null becomes an empty string."""

    @pandas_udf("string")
    def normalize_unicode(titles: pd.Series) -> pd.Series:
        def strip_marks(text: str) -> str:
            decomposed = (
                unicodedata.normalize("NFKD", c) for c in text if c not in LEGAL_MARKS
            )
            return "".join(
                c
                for chars in decomposed
                for c in chars
                if unicodedata.combining(c) == 0
            )

        return titles.map(lambda text: strip_marks(text.casefold()), na_action="ignore")

    non_ascii_title = when(octet_length(title) > length(title), title)
    # Equivalent to lower() for ASCII, but avoids the seconds lower() first spends loading Unicode tables.
    lowercased = translate(title, string.ascii_uppercase, string.ascii_lowercase)
    casefolded = coalesce(normalize_unicode(non_ascii_title), lowercased, lit(""))
    return array_join(regexp_extract_all(casefolded, lit("[0-9a-z]+"), 0), " ")


def word_count(normalized_title: Column) -> Column:
    """Count the words in a normalized title."""
    return regexp_count(normalized_title, lit("[^ ]+"))


def is_edition(expected: Column, actual: Column) -> Column:
    """Return whether the normalized title ``actual`` is ``expected`` followed by more words.

    A single-word ``expected`` never matches, since any game starting with that word would qualify.
    """
    return expected.contains(" ") & actual.startswith(concat(expected, lit(" ")))


def contained_ratio(expected: Column, actual: Column) -> Column:
    """Compute :func:`title_ratio` when one title is a substring of the other."""
    lengths = length(expected), length(actual)
    return coalesce(try_divide(2 * least(*lengths), lengths[0] + lengths[1]), lit(1.0))


def title_ratio(expected: Column, actual: Column) -> Column:
    """Return the Ratcliff/Obershelp similarity (0 to 1) of two normalized titles.

    The score is not symmetric. Two empty titles score 1.
    """

    @pandas_udf("double")
    def compute_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        ratios = [
            (
                difflib.SequenceMatcher(a=a, b=b, autojunk=False).ratio()
                if a and b
                else None
            )
            for a, b in zip(left, right)
        ]
        return pd.Series(ratios, dtype="float64")

    needs_fuzzy_match = ~actual.contains(expected) & ~expected.contains(actual)
    return coalesce(
        compute_similarity(when(needs_fuzzy_match, expected), actual),
        contained_ratio(expected, actual),
    )
