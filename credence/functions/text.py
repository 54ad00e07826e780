"""Text expressions: query normalization, phrase matching and tokenizing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 181 English stop words dropped before counting terms, in their usual order.
# They are Spark's default English list, which the saved model's stop-word stage also used.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these",
    "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while",
    "of", "at", "by", "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each",
    "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's",
    "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's", "ought",
    "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]

# A word character for phrase boundaries: any letter, any digit or '_'.  The most frequent ones are named first, which is quicker to match.
WORD_CHARS = r"a-z0-9_\p{L}\p{N}"
# White space as the tokenizer splits it: space, tab, LF, VT, FF, CR.
TOKEN_SPACE = r"[ \t\n\x0B\f\r]"


def strip_space(c: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_query(c: Column, lower: bool = True) -> Column:
    """Trim, drop one pair of surrounding double quotes, trim again, lower-case.

    Readers type the same search as ``"Power Outage"``, ``power outage`` or
    `` power outage ``; all three become ``power outage``.
    """
    q = strip_space(F.regexp_replace(strip_space(c), r'(?s)^"(.*)"$', "$1"))
    return F.lower(q) if lower else q


def java_regex_escape(text: str) -> str:
    """Escape a literal for a Java regular expression."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def phrase_pattern(q: str) -> str:
    """Pattern that finds ``q`` as a whole phrase, bounded by non-word characters."""
    return f"(^|[^{WORD_CHARS}]){java_regex_escape(q)}([^{WORD_CHARS}]|$)"


def phrase_pattern_col(q: Column) -> Column:
    """Per-row version of :func:`phrase_pattern` for a column of queries."""
    escaped = F.regexp_replace(q, r"([\\^$.|?*+()\[\]{}])", r"\\\\$1")
    return F.concat(F.lit(f"(^|[^{WORD_CHARS}])"), escaped, F.lit(f"([^{WORD_CHARS}]|$)"))


def match_atoms(text: Column) -> Column:
    """Distinct atoms of a text: runs of word characters and single other symbols.

    Every atom of a query occurs as an atom of any text the query matches as a
    phrase, so an equi-join on one atom finds all candidate posts.
    """
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"([{WORD_CHARS}]+|[^{WORD_CHARS}\\s])"), 1)
    )


def tokenize(text: Column) -> Column:
    """Lower-case and split at each white-space character.

    Inner empty tokens stay and trailing ones go; empty text gives one empty
    token and text of white space alone gives none.  NULL reads as empty.
    """
    # These two letters would otherwise turn into a final sigma, or into two characters.
    t = F.lower(F.translate(F.coalesce(text, F.lit("")), "Σİ", "σi"))
    parts = F.split(F.regexp_replace(t, TOKEN_SPACE + r"+\z", ""), TOKEN_SPACE, -1)
    only_space = F.regexp_like(t, F.lit("^" + TOKEN_SPACE + r"+\z"))
    return F.when(only_space, F.array().cast("array<string>")).otherwise(parts)
