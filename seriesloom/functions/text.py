"""Column expressions for the text side of n-gram lines and queries.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field of a triple: optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the end of a line (Windows line ends)."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def token_field(line: Column) -> Column:
    """The text before the first TAB, which holds the tokens."""
    return F.substring_index(line, "\t", 1)


def split_tokens(text: Column) -> Column:
    """Tokens of a text split on runs of spaces, empty tokens dropped.

    Tokens are kept byte for byte: case, quotes, backslashes and Unicode form
    all distinguish tokens.
    """
    return F.filter(F.split(text, " +"), lambda t: t != F.lit(""))


def join_tokens(tokens: Column) -> Column:
    """The n-gram text: tokens joined by one space."""
    return F.array_join(tokens, " ")


def collapse_whitespace(text: Column) -> Column:
    """Trim all outer whitespace and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r"^ | $", "")


def left_child(tokens: Column) -> Column:
    """All tokens but the last, joined: the left (n-1)-gram child."""
    return F.array_join(F.slice(tokens, 1, F.size(tokens) - 1), " ")


def right_child(tokens: Column) -> Column:
    """All tokens but the first, joined: the right (n-1)-gram child."""
    return F.array_join(F.slice(tokens, 2, F.size(tokens) - 1), " ")


def as_integer(text: Column, kind: str = "bigint") -> Column:
    """The integer written in ``text``, or NULL when it is not an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))
