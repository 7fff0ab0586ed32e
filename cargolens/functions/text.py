"""Text column expressions: description cleaning, tokens and n-grams.

All are single JVM regular expressions, so they run inside whole-stage codegen
and handle texts of any length (no alternation that recurses per character).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the cleaner: letters, letter numerals and other numerals
# (so '²' and '½' stay while decimal digits, underscores and punctuation go).
NON_WORD_RUN = r"[^\p{L}\p{Nl}\p{No}]+"

# Unicode White_Space characters, written out so other engines can use the same class.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Runs of other characters than these; Java tests this spelling several times faster than the class above.
TOKEN = r"(?U)\S+"

# The 32 ASCII punctuation characters: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"

UNKNOWN = "[UNK]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Each run of non-letter, non-numeral characters becomes one space; no trim."""
    return F.regexp_replace(_col(c), NON_WORD_RUN, " ")


def fill_unknown(c: str | Column) -> Column:
    """Null text becomes ``[UNK]``."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def normalize_text(c: str | Column) -> Column:
    """Clean, mark unknown, then upper-case by full Unicode rules ('ß' -> 'SS')."""
    return F.upper(fill_unknown(clean_text(c)))


def standardize_ascii(c: str | Column) -> Column:
    """Lower-case; ASCII punctuation and digits become spaces (legacy model standardizer)."""
    return F.regexp_replace(F.lower(_col(c)), r"[!-@\[-`{-~]", " ")


def strip_punctuation(c: str | Column) -> Column:
    """Lower-case by Unicode rules and delete every ASCII punctuation character."""
    return F.regexp_replace(F.lower(_col(c)), ASCII_PUNCTUATION, "")


def tokens(c: str | Column) -> Column:
    """Lower-cased, punctuation-deleted, white-space-split tokens; null stays null."""
    return F.regexp_extract_all(strip_punctuation(c), F.lit(TOKEN), 0)


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; null stays null."""
    return F.regexp_count(_col(c), F.lit(TOKEN))


def bigrams(tok: str | Column) -> Column:
    """Adjacent token pairs joined by one space, in order.

    Pass a column reference (not an expression): the array is read twice.
    """
    t = _col(tok)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def unigrams_and_bigrams(tok: str | Column) -> Column:
    """Tokens in order followed by their bigrams in order."""
    t = _col(tok)
    return F.concat(t, bigrams(t))
