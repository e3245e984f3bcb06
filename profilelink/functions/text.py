"""Text expressions: local names, scrubbing, tokenizing and stop-word removal.

All of them are compositions of built-in Spark functions, so they stay inside
whole-stage code generation.  ``\\z`` (absolute end of input) is used instead
of ``$`` because literals may end in a newline, where ``$`` would also match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from profilelink.functions.stopwords import ENGLISH_STOP_WORDS

# The six white-space characters a token boundary may be: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\u000B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_name(iri: Column | str) -> Column:
    """Text after the last '/' once trailing '/' are removed; the whole IRI if it has none."""
    return F.regexp_extract(_col(iri), r"([^/]*)/*\z", 1)


def strip_one_trailing_space(text: Column) -> Column:
    return F.regexp_replace(text, r" \z", "")


def scrub_value(value: Column | str) -> Column:
    """Fact value scrub: every ',' becomes a space, then one trailing space is removed."""
    return strip_one_trailing_space(F.translate(_col(value), ",", " "))


def scrub_row_text(text: Column | str) -> Column:
    """Row text scrub: ',' to space, one trailing space removed, '/' removed, ' - ' to a space."""
    t = scrub_value(text)
    t = F.regexp_replace(t, "/", "")
    return F.regexp_replace(t, " - ", " ")


def char_dedupe(text: Column | str) -> Column:
    """Drop every character (code point) already seen earlier in the text."""
    return F.array_join(F.array_distinct(F.regexp_extract_all(_col(text), F.lit("(?s)(.)"), 1)), "")


def tokenize(text: Column | str) -> Column:
    """Lower-case, split at every single white-space character, drop empty tokens; null gives []."""
    parts = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), WHITESPACE_CLASS)
    return F.filter(parts, lambda w: w != "")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, comparing case-insensitively, keeping order and repeats."""
    stop = sorted(set(w.lower() for w in stop_words))
    return F.filter(_col(tokens), lambda w: ~F.lower(w).isin(*stop))
