"""Text normalization and matching for names and statuses."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    concat_ws,
    decode,
    floor,
    like,
    lit,
    lower,
    nullifzero,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    unhex,
    when,
)

# Unicode has no canonical decomposition beyond its third plane.
_DECOMPOSABLE_CODE_POINTS = range(0x80, 0x30000)
_HANGUL_SYLLABLE_PATTERN = r"[\uAC00-\uD7A3]"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map decomposable lowercase or caseless characters to base letters."""
    base_by_char = {"ς": "σ"}
    for character in filter(
        unicodedata.decomposition, map(chr, _DECOMPOSABLE_CODE_POINTS)
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character == character.lower():
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(text: Column) -> Column:
    """Decompose each Hangul syllable into its two or three jamo using the standard Unicode algorithm."""

    def to_jamo(character: Column) -> Column:
        index = F.ascii(character) - 0xAC00
        codes = (
            0x1100 + floor(index / 588),
            0x1161 + floor(index % 588 / 28),
            0x11A7 + nullifzero(index % 28),
        )
        jamo = decode(unhex(concat_ws("", *map(F.hex, codes))), "UTF-16BE")
        return when(character.rlike(_HANGUL_SYLLABLE_PATTERN), jamo).otherwise(
            character
        )

    return when(
        text.rlike(_HANGUL_SYLLABLE_PATTERN),
        array_join(transform(split(text, ""), to_jamo), ""),
    ).otherwise(text)


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and stripping accents. Whitespace is preserved."""
    lowered = lower(text)
    unaccented = translate(
        regexp_replace(_decompose_hangul(lowered), r"\p{M}", ""),
        *_build_accent_translation(),
    )
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lowered).otherwise(unaccented)


def matches_term(normalized_name: Column, term: str) -> Column:
    """Check whether a normalized name contains a search term.

    The term is trimmed, and a blank term matches nothing. ``%`` matches any sequence of characters and ``_`` matches
    exactly one; all other characters, including backslash, match literally.
    """
    pattern = term.strip().replace("\\", "\\\\")
    return (
        like(normalized_name, normalize_name(lit(f"%{pattern}%")))
        if pattern
        else lit(False)
    )


def has_status(column: Column | str, status: str) -> Column:
    """Check whether the lowercased column equals ``status``. The comparison is null-safe, so null yields false."""
    return lower(column).eqNullSafe(status)
