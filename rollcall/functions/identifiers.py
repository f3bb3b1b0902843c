"""Validation of national patient identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    sequence,
    substring,
    when,
)

from rollcall.functions.text import is_repeated_char, remove_chars

NHS_NUMBER_LENGTH = 10


def get_nhs_number_error(nhs_number: Column | str) -> Column:
    """Return an NHS number's validation error, or null if valid. Spaces and commas are ignored.

    The first error that applies is returned: ``blank``, ``format`` (not ten digits), ``filler``
    (one repeated digit) or ``check_digit`` (the digit sum, weighted 10 down to 1, is not a multiple
    of 11).
    """
    digits = remove_chars(coalesce(nhs_number, lit("")), " ,")

    def add_digit(acc: Column, pos: Column) -> Column:
        return acc + substring(digits, pos, 1).try_cast("int") * (
            NHS_NUMBER_LENGTH + 1 - pos
        )

    weighted_sum = aggregate(
        sequence(lit(1), lit(NHS_NUMBER_LENGTH)), lit(0), add_digit
    )
    return (
        when(digits == "", "blank")
        .when(~digits.rlike(rf"\A[0-9]{{{NHS_NUMBER_LENGTH}}}\z"), "format")
        .when(is_repeated_char(digits), "filler")
        .when(weighted_sum % 11 != 0, "check_digit")
    )


def is_plausible_identifier(digits: Column | str) -> Column:
    """Return whether a digit string has an NHS number's length and is not one repeated digit."""
    return (length(digits) == NHS_NUMBER_LENGTH) & ~is_repeated_char(digits)
