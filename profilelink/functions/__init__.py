"""Column expressions shared by the operators (all built-in Spark functions)."""

from profilelink.functions.stopwords import ENGLISH_STOP_WORDS
from profilelink.functions.text import (
    char_dedupe,
    local_name,
    remove_stop_words,
    scrub_row_text,
    scrub_value,
    tokenize,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "char_dedupe",
    "local_name",
    "remove_stop_words",
    "scrub_row_text",
    "scrub_value",
    "tokenize",
]
