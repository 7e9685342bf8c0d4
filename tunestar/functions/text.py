"""Text cleaning rules applied when raw values are staged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widest text a staged column keeps, in UTF-8 bytes.
DEFAULT_WIDTH = 256

# White space recognised by the cleaning rules: space, tab, newline, carriage return.
WHITE_SPACE = " \t\n\r"


def _ws() -> Column:
    return F.lit(WHITE_SPACE)


def trim_ws(c: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` alone only removes spaces)."""
    return F.btrim(c, _ws())


def blank_to_null(c: Column) -> Column:
    """Empty text or text made only of white space becomes NULL; other text is kept as is.

    Only the beginning is trimmed: that ends at the first other character, where trimming the end reads the whole text.
    """
    return F.when(F.ltrim(c, _ws()) != "", c)


def is_blank(c: Column) -> Column:
    """Non-empty text made only of white space."""
    return (c != "") & (trim_ws(c) == "")


def is_padded(c: Column) -> Column:
    """Text that is not blank but begins or ends with white space."""
    t = trim_ws(c)
    return (t != "") & (t != c)


def truncate_utf8(c: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Longest whole-character prefix of ``c`` that fits in ``width`` UTF-8 bytes.

    Short values pass through after one length check.  For long ones the byte
    prefix is decoded leniently; a character cut in half turns into one
    replacement mark at the end, so the wanted prefix of the original text has
    either as many characters as the decoded bytes or one fewer.
    """
    cut = F.substring(F.encode(c, "UTF-8"), 1, width)
    chars = F.char_length(F.make_valid_utf8(cut.cast("string")))
    whole = c.substr(F.lit(1), chars)
    fitted = F.when(F.octet_length(whole) <= width, whole).otherwise(c.substr(F.lit(1), chars - 1))
    return F.when(F.octet_length(c) <= width, c).otherwise(fitted)


def clean_text(c: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Staging rule for text: blank to NULL, then cut to ``width`` bytes."""
    return truncate_utf8(blank_to_null(c), width)
