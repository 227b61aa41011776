"""Text helpers: trimming, punctuation cleaning, token splitting and string hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed by trim_ws (space, tab, newline, carriage return, vertical tab, form feed).
WHITESPACE = " \t\n\r\x0b\x0c"

# Punctuation that log-message cleaning replaces with one space each.
LOG_PUNCTUATION = "/':[](){}.\",="


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space; null stays null."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def replace_chars_with_space(c, chars: str) -> Column:
    """Replace each character of ``chars`` with one space (length is kept)."""
    return F.translate(_col(c), chars, " " * len(chars))


def clean_log_text(c) -> Column:
    """Log-message cleaning: each character of LOG_PUNCTUATION becomes a space."""
    return replace_chars_with_space(c, LOG_PUNCTUATION)


def split_words(c) -> Column:
    """Split on runs of white space and drop empty tokens (case kept)."""
    return F.filter(F.split(_col(c), r"\s+"), lambda t: t != F.lit(""))


def java_string_hash(c) -> Column:
    """Java ``String.hashCode`` of a string, as a signed 32-bit integer (bigint column).

    ``sum(u_i * 31^(n-1-i))`` over the UTF-16 code units ``u_i``, modulo 2^32.
    The code units come from the string's UTF-16BE encoding, four hex digits each.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_col(c), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(4294967296)),
    )
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded)
