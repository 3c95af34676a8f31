"""String normalization. Trimming removes only ASCII spaces, not tabs or non-breaking spaces."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces. The result is never null."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def default_if_blank(text: Column | str, default: Column | str | None) -> Column:
    """Return the trimmed text, or `default` (a literal or an expression) if it is blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed).otherwise(default)


def sentence_case(text: Column | str) -> Column:
    """Trim the text and convert it to sentence case: ' sAN jOSE' becomes 'San jose'."""
    trimmed = F.trim(text)
    return F.concat(
        F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substr(trimmed, F.lit(2)))
    )


def as_code(text: Column | str) -> Column:
    """Lowercase the text and strip trailing spaces for comparison with lowercase codes."""
    return F.lower(F.rtrim(text))


def collation_key(text: Column | str) -> Column:
    """Return a comparison key that ignores case, accents and trailing spaces.

    Accents are the combining marks of the Unicode decomposition. Spark's accent-insensitive
    collations are looser: they ignore control characters and equate letters such as 'ø' and 'o'.
    """
    lowered = F.lower(text)
    unaccented = F.regexp_replace(
        F.translate(lowered, *_build_accent_mapping()), r"\p{M}", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.rtrim(F.when(is_ascii, lowered).otherwise(unaccented))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build `translate` arguments for lowercase characters that decompose to one base character."""
    base_chars = {"ς": "σ"}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        parts = unicodedata.normalize("NFD", character)
        base = "".join(part for part in parts if unicodedata.category(part)[0] != "M")
        if len(base) == 1 and base != character and character == character.lower():
            base_chars[character] = base
    return "".join(base_chars), "".join(base_chars.values())
