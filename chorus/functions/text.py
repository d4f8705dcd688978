"""Column expressions over post text: full text, retweet flag, cleaning.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it, spelled out because Java's
# \s and (?U)\s disagree with it on U+00A0 and U+001F.  The same text is a
# valid character-class body in Java and RE2 regular expressions.
WHITESPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# One character that is no whitespace, or is.  Java tries a class's parts in
# order, so visible ASCII comes first and most characters take one comparison.
NON_SPACE = rf"[!-~[^{WHITESPACE}]]"
SPACE = rf"[[^!-~]&&[{WHITESPACE}]]"

# Cleaning patterns: a retweet prefix, mention, https link or hashtag marker
# together with the non-whitespace run after it; runs of spaces and line
# feeds, except a single space, which stays as it is; trailing whitespace.
ENTITY = rf"(?:RT @|https|[@#]){NON_SPACE}+"
SPACES = r"\n[ \n]*| [ \n]+"
TRAILING = rf"{SPACE}+\z"

# The retweet prefixes: the loose rule matches any text starting with "R"
# (the producer's pattern "RT*" allows zero Ts), the strict one "RT @".
RETWEET_LOOSE = "R"
RETWEET_STRICT = "RT @"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_text(truncated: Column | str = "truncated",
              extended: Column | str = "extended_tweet",
              text: Column | str = "text") -> Column:
    """The whole body: ``extended_tweet.full_text`` when truncated, else ``text``.

    A null ``truncated`` counts as false.
    """
    return F.when(_col(truncated), _col(extended).getField("full_text")).otherwise(_col(text))


def retweet_flag(text: Column | str = "text", strict: bool = False) -> Column:
    """True when the short text starts with the retweet prefix; null for null text."""
    prefix = RETWEET_STRICT if strict else RETWEET_LOOSE
    return F.startswith(_col(text), F.lit(prefix))


def strip_entities(c: Column | str) -> Column:
    """Delete retweet prefixes, mentions, https links and hashtags with their run."""
    return F.regexp_replace(_col(c), ENTITY, "")


def collapse_spaces(c: Column | str) -> Column:
    """Replace each run of spaces and line feeds by one space."""
    return F.regexp_replace(_col(c), SPACES, " ")


def trim_trailing(c: Column | str) -> Column:
    """Delete trailing whitespace (leading whitespace stays)."""
    return F.regexp_replace(_col(c), TRAILING, "")


def clean_text(c: Column | str) -> Column:
    """The consumer's cleaning: entities, then spaces and line feeds, then the end.

    Null stays null.
    """
    return trim_trailing(collapse_spaces(strip_entities(c)))


def whitespace_tokens(c: Column | str) -> Column:
    """Non-empty runs of non-whitespace characters, in order."""
    return F.filter(F.split(_col(c), f"[{WHITESPACE}]+"), lambda t: t != F.lit(""))
