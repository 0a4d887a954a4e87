"""Tokenizing and word normalization for subtitle and other text lines.

Tokens follow single-space splitting with the conventions of Java's
``String.split(" ")``: empty tokens between spaces or before a leading space are
kept, trailing empty tokens are dropped, an empty line is one empty token and a
non-empty line of only spaces has no token. Tabs and other characters never
split. A word keeps only the ASCII letters of its token, lower-cased, so it may
be the empty word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """``array<string>`` of the line's tokens (see the module docstring)."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)  # Spark's rtrim strips U+0020 only, like the split rule
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def normalize_word(token: Column | str) -> Column:
    """ASCII letters of the token, lower-cased. Letters are kept before
    lower-casing so that no non-ASCII character can turn into an ASCII one."""
    token = F.col(token) if isinstance(token, str) else token
    return F.lower(F.regexp_replace(token, "[^A-Za-z]", ""))
