"""Text expressions for forum posts: placeholder fill, symbol strip and tokenising.

Tokenising runs as native higher-order functions (regexp_extract_all, transform, filter), so
it stays inside the JVM and whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default English stop list for term counts.
DEFAULT_STOP_WORDS = (
    "a about all an and are at be but can do for from has have i if in is it just more my no "
    "not of on or our so that the they this to was we will with you"
).split()

PLACEHOLDER_TEXT = "No text"

# A word: a run of Unicode letters or numbers, extended across single -, ', ., / or _
# characters that join further such runs (so re-use, 3.5 and 24/7 stay whole).
WORD_PATTERN = r"[\p{L}\p{N}]+(?:[-'./_][\p{L}\p{N}]+)*"
# Contractions cut from the end of a word, in any case.
CLITIC_PATTERN = r"(?i)(n't|'s|'re|'ve|'ll|'d|'m)$"
# Kept words consist of letters and numbers only.
ALNUM_PATTERN = r"^[\p{L}\p{N}]+$"
# Everything but ASCII letters and '#'.
NON_ASCII_LETTER_PATTERN = r"[^A-Za-z#]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_default_text(text: Column | str, default: str = PLACEHOLDER_TEXT) -> Column:
    """Replace a null or empty body with the placeholder; white space is kept as is."""
    c = _col(text)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def strip_symbols(text: Column | str) -> Column:
    """Turn every character other than an ASCII letter or '#' into a space."""
    return F.regexp_replace(_col(text), NON_ASCII_LETTER_PATTERN, " ")


def rejoin_words(text: Column | str, lower: bool = False) -> Column:
    """Collapse every run of white space to one space and trim the ends (optionally
    lower-cased), the form in which word lists are compared or joined into one text."""
    joined = F.array_join(F.split(F.trim(_col(text)), r"\s+"), " ")
    return F.lower(joined) if lower else joined


def tokenize(text: Column | str, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> Column:
    """Words of a text, case kept, without stop words and non-alphanumeric tokens.

    1. extract words (WORD_PATTERN); 2. cut a trailing contraction; 3. drop words whose
    lower-case form is a stop word; 4. keep words made only of letters and numbers.
    Null text gives an empty array.
    """
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]) if stop_words else None
    words = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_PATTERN), 0)
    cut = F.transform(words, lambda w: F.regexp_replace(w, CLITIC_PATTERN, ""))
    if stops is not None:
        cut = F.filter(cut, lambda w: ~F.array_contains(stops, F.lower(w)))
    return F.filter(cut, lambda w: w.rlike(ALNUM_PATTERN))
