"""Column expressions for text normalisation and tokenisation.

Two tokeniser profiles exist because the word-frequency jobs come in two
flavours:

* ``clean``: lower-case, delete ASCII punctuation, split on Unicode white
  space (the set Python's ``str.split`` uses, which adds U+001C..U+001F to
  Unicode's White_Space property);
* ``raw``: lower-case and split on ASCII white space only; punctuation stays
  part of the token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION_CLASS = r"\p{Punct}"

# Runs of Unicode white space plus the four information separators U+001C..U+001F.
UNICODE_SPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
# Runs of ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = r"[ \t\n\x{0B}\f\r]+"

PROFILES = ("clean", "raw")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: str | Column) -> Column:
    """Lower-case text (Unicode aware)."""
    return F.lower(_col(c))


def strip_punctuation(c: str | Column) -> Column:
    """Delete the 32 ASCII punctuation marks without leaving a space."""
    return F.regexp_replace(_col(c), PUNCTUATION_CLASS, "")


def strip_unicode_space(c: str | Column) -> Column:
    """Trim Unicode white space (and U+001C..U+001F) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def strip_control_space(c: str | Column) -> Column:
    """Trim every character up to U+0020 at both ends (spaces, tabs, CR, ...)."""
    return F.regexp_replace(_col(c), r"^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$", "")


def normalized_text(c: str | Column, profile: str) -> Column:
    """The text a profile splits: folded, and for ``clean`` without punctuation."""
    if profile == "clean":
        return strip_punctuation(fold_case(c))
    if profile == "raw":
        return fold_case(c)
    raise ValueError(f"unknown tokenizer profile {profile!r}; expected one of {PROFILES}")


def split_tokens(c: str | Column, profile: str) -> Column:
    """Array of tokens of the normalised text (may hold ``''`` at either end)."""
    sep = UNICODE_SPACE_RUN if profile == "clean" else ASCII_SPACE_RUN
    return F.split(normalized_text(c, profile), sep)
