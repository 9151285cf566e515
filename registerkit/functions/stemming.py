"""The Snowball stemming algorithm for Dutch, implemented as a chain of regular expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_V, _C = "[aeiouyè]", "[^aeiouyè]"
# Prefixes that must precede a suffix for it to fall in the Snowball regions R1 and R2.
_R1 = f"^((?>.*?{_V}{_C}).*?)"
_R2 = f"^((?>.*?{_V}{_C}.*?{_V}{_C}).*?)"
_MIN_PREFIX_LOOKBEHIND = "(?<=...)"
_DOUBLE_CONSONANT = "(?:(?<=k)k|(?<=d)d|(?<=t)t)?"
_EN_SUFFIX = f"{_DOUBLE_CONSONANT}{_MIN_PREFIX_LOOKBEHIND}(?<={_C})(?<!gem)en"
_E_SUFFIX = f"{_DOUBLE_CONSONANT}{_MIN_PREFIX_LOOKBEHIND}(?<={_C})e"

# (pattern, replacement) for each step. I and Y mark vowels that act as consonants, and #
# marks a position for the next step.
_STEPS = (
    (f"(^(?=y)|{_V})(y|i(?={_V}))", "$1#$2"),
    ("#y", "Y"),
    ("#i", "I"),
    (f"{_R1}{_MIN_PREFIX_LOOKBEHIND}heden$", "$1heid"),
    (
        f"{_R1}(?:{_EN_SUFFIX}e?|{_MIN_PREFIX_LOOKBEHIND}(?<={_C})(?<!j)se?)(?<!heden)$",
        "$1",
    ),
    (f"{_R2}bare$", "$1baar"),
    (f"{_R1}{_E_SUFFIX}$", "$1"),
    (f"{_R2}(?<!c)heid$", "$1#"),
    (f"{_R1}(?:{_EN_SUFFIX})?#$", "$1"),
    (
        f"{_R2}(?:(?<!e)ig(?:end|ing)?|{_DOUBLE_CONSONANT}(?:end|ing)|(?:{_E_SUFFIX})?lijk|baar)$",
        "$1",
    ),
    (rf"(?<={_C})([aeou])\1([^aeiouyèI])$", "$1$2"),
)


def dutch_stem(word: Column | str) -> Column:
    """Stem a lowercase Dutch word, e.g. ``straten`` and ``straat`` both become ``strat``."""
    unaccented = F.translate(word, "äëïöüáéíóú", "aeiouaeiou")
    stem = reduce(lambda text, step: F.regexp_replace(text, *step), _STEPS, unaccented)
    return F.translate(stem, "IY", "iy")
