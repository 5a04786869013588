"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An HTML/XML tag: '<' up to the next '>', or an unclosed '<' to the end of the text.
TAG_PATTERN = r"<[^>]*>|<[^>]*$"


def strip_tags(col: Column) -> Column:
    """Remove markup tags; an unclosed '<' removes the rest of the text."""
    return F.regexp_replace(col, TAG_PATTERN, "")


def trim_blank(col: Column, chars: str = " \t\n\r\u0000\u000b") -> Column:
    """Remove the given characters from both ends (default: spaces, tabs, CR, LF, NUL, VT)."""
    return F.btrim(col, F.lit(chars))
