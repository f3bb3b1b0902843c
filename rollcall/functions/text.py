"""Text cleaning and comparison functions. *Blank* means null or empty; whitespace is not blank."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    exists,
    length,
    levenshtein,
    lit,
    nullif,
    overlay,
    regexp_replace,
    replace,
    reverse,
    sequence,
    substring,
    upper,
    when,
)


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def as_text(column: str) -> Column:
    """Cast a column to its string form in files: ISO dates, decimal integers, null for blanks."""
    return blank_to_null(col(column).cast("string"))


def upper_or_empty(text: Column | str) -> Column:
    """Uppercase using full Unicode rules, without trimming. Null becomes an empty string."""
    return upper(coalesce(text, lit("")))


def extract_digits(text: Column | str) -> Column:
    """Remove every character that is not an ASCII digit."""
    return regexp_replace(text, "[^0-9]", "")


def remove_chars(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def is_repeated_char(text: Column | str) -> Column:
    """Check whether the text is a single character, alone or repeated, e.g. ``9999999999``."""
    return replace(text, substring(text, 1, 1)) == ""


def is_one_edit_apart(left: Column | str, right: Column | str) -> Column:
    """Check if strings differ by one insertion, deletion, substitution or adjacent transposition."""
    distance = levenshtein(left, right, 2)

    def matches_when_transposed(position: Column) -> Column:
        transposed = reverse(substring(left, position, 2))
        return equal_null(overlay(left, transposed, position), right)

    # Levenshtein counts a transposition as two edits, so only those pairs need to be checked.
    may_be_transposition = (distance == 2) & (length(left) == length(right))
    is_transposition = exists(
        sequence(lit(1), length(left) - 1), matches_when_transposed
    )
    return when(may_be_transposition, is_transposition).otherwise(distance == 1)
