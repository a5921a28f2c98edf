"""Tokenising and case functions for text values.

Splitting follows the classic split-with-limit-zero rule of JVM strings:
leading and inner empty tokens are kept, trailing empty tokens are
dropped, an empty text gives one empty token and a text made only of
separators gives none.  Spark's ``split`` keeps trailing empties, so the
trailing separators are cut first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"


def split_tokens(text: Column, separator: str = SPACE) -> Column:
    """Array of tokens of ``text`` split on the regex ``separator``.

    Null text gives null.  See the module docstring for the empty-token rule.
    """
    trimmed = F.regexp_replace(text, f"(?:{separator})+\\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when((trimmed == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, separator, -1)))


def upper_text(text: Column) -> Column:
    """Upper case with full Unicode mappings (``ß`` becomes ``SS``)."""
    return F.upper(text)


def lower_text(text: Column) -> Column:
    """Lower case with full Unicode mappings."""
    return F.lower(text)


def text_length(text: Column) -> Column:
    """Number of code points."""
    return F.length(text)


def or_null_text(value: Column) -> Column:
    """The value, or the text ``null`` when it is null (string formatting rule)."""
    return F.coalesce(value.cast("string"), F.lit("null"))
