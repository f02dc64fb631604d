"""Numeric helpers: exact percentages and parsing numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a numeric field may hold under the inference rule: digits, '.', '+', '-'.
NON_NUMERIC_CHAR = r"[^0-9.+\-]"
# Any character that is not an ASCII digit.
NON_DIGIT_CHAR = r"[^0-9]"
# Plain decimal text: optional sign, digits with at most one '.', at least one digit.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Plain decimal text with an optional exponent, as numbers in feeds are written.
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# More than two decimals of which a later one is not zero: rounding changes the value.
BEYOND_TWO_DECIMALS = r"\.[0-9]{2}[0-9]*[1-9]"

INFERRED_DECIMAL = "decimal(10,2)"
INFERRED_INT = "int"
INFERRED_STRING = "string"


def percent_hundredths(n: Column, total: Column) -> Column:
    """``100 * n / total`` in hundredths, rounded half-up, in exact integer arithmetic.

    Works for counts up to about 4e14 rows without overflow and, unlike a
    floating-point round, never misses a tie.
    """
    numerator = n.cast("long") * 20000 + total.cast("long")
    denominator = total.cast("long") * 2
    # Integer floor division: the difference below is an exact multiple of the denominator.
    whole = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)") / denominator.cast("decimal(38,0)")
    return F.when(total > 0, whole.cast("long"))


def percent_double(n: Column, total: Column) -> Column:
    """Percentage of ``total`` as a double holding exactly two decimals."""
    return percent_hundredths(n, total).cast("double") / F.lit(100.0)


def percent_decimal(n: Column, total: Column) -> Column:
    """Percentage of ``total`` as ``decimal(10,2)``, rounded half-up."""
    return (percent_hundredths(n, total).cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def parse_number_text(text: Column) -> Column:
    """Text as a double when it is a plain number after trimming spaces, else NULL.

    Accepts an optional sign, digits with at most one '.', and an optional
    exponent; thousands separators, currency signs and words give NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_WITH_EXPONENT), trimmed.try_cast("double"))


def parse_plain_decimal_text(text: Column) -> Column:
    """Text as a double when it is the plain decimal text of a number, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def nonempty(text: Column) -> Column:
    return text.isNotNull() & (text != F.lit(""))


def lost_as_decimal(text: Column) -> Column:
    """True when casting non-empty text to ``decimal(10,2)`` nulls or rounds it."""
    cast = text.try_cast(INFERRED_DECIMAL)
    return nonempty(text) & (cast.isNull() | ~text.rlike(PLAIN_DECIMAL) | text.rlike(BEYOND_TWO_DECIMALS))


def lost_as_int(text: Column) -> Column:
    """True when casting non-empty text to ``int`` gives NULL."""
    return nonempty(text) & text.try_cast(INFERRED_INT).isNull()
