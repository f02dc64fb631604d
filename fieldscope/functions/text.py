"""Splitting delimited text lines into fields with Spark expressions.

The rules are those of the feed files a profiler receives: a line is split on
its file's delimiter (one or more characters); a trailing carriage return is
not data; a field wrapped in double quotes may hold the delimiter, with a
doubled quote standing for one quote; empty fields are NULL and all other
text is kept exactly, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex metacharacters escaped when a delimiter is used inside a pattern.
_REGEX_SPECIALS = r"([\\^$.|?*+()\[\]{}])"
# A field that is wholly wrapped in quotes, inner quotes doubled.
_QUOTED_FIELD = r'\A"[^"]*+(?:""[^"]*+)*+"\z'


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for a line that is empty once its trailing carriage return is removed."""
    return strip_carriage_return(line) == F.lit("")


def _escaped(sep: Column) -> Column:
    return F.regexp_replace(sep, _REGEX_SPECIALS, r"\\$1")


def raw_tokens(line: Column, sep: Column) -> Column:
    """Fields of a line, still with their wrapping quotes.

    Each match starts at a delimiter (one is put in front of the line). A
    quoted field is taken when its closing quote is followed by a delimiter
    or the end; otherwise the field runs to the next delimiter.
    """
    q = _escaped(sep)
    # Possessive repeats keep no way back, so a field may have any length.
    quoted, plain = r'("[^"]*+(?:""[^"]*+)*+"(?=', r"|\z)|(?:(?!"
    pattern = F.concat(F.lit("(?s)"), q, F.lit(quoted), q, F.lit(plain), q, F.lit(").)*+)"))
    return F.regexp_extract_all(F.concat(sep, strip_carriage_return(line)), pattern, F.lit(1))


def split_fields(line: Column, sep: Column) -> Column:
    """``array<string>`` of the fields of a line: quotes removed, empty fields NULL.

    Lines without a double quote, the usual case, take a plain split on the
    escaped delimiter; only lines holding a quote go through the field regex.
    """

    def clean(token: Column) -> Column:
        unquoted = F.replace(F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"'))
        return (
            F.when(token == F.lit(""), F.lit(None).cast("string"))
            .when(token.rlike(_QUOTED_FIELD), unquoted)
            .otherwise(token)
        )

    text = strip_carriage_return(line)
    plain = F.transform(F.split(text, _escaped(sep), -1), lambda t: F.nullif(t, F.lit("")))
    quoted = F.transform(raw_tokens(line, sep), clean)
    return F.when(F.instr(text, '"') == 0, plain).otherwise(quoted)
