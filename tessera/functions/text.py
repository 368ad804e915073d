"""String and token helpers, all native Column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII white space: space, tab, line feed, vertical tab, form feed,
# carriage return. Review cleaning splits on these.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"

# Token delimiters of the word counts: space, double quote, comma, opening
# and closing parenthesis, asterisk. Tabs and full stops stay inside tokens.
TOKEN_DELIMITERS = '[ ",()*]+'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space characters, as a set for trimming.
ASCII_WHITESPACE_CHARS = " \t\n\x0b\f\r"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, line feed,
    vertical tab, form feed, carriage return)."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE_CHARS))


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing white space and control characters
    (every code point up to U+0020)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def lower_text(c: Column | str) -> Column:
    """Unicode lower case."""
    return F.lower(_col(c))


def tokenize(c: Column | str) -> Column:
    """Split text into word tokens at spaces, double quotes, commas,
    parentheses and asterisks, dropping empty tokens. Null gives null, which
    ``explode`` turns into no rows."""
    return F.array_remove(F.split(_col(c), TOKEN_DELIMITERS), "")


def split_whitespace(c: Column | str) -> Column:
    """Split on runs of ASCII white space, dropping empty pieces."""
    return F.array_remove(F.split(_col(c), ASCII_WHITESPACE), "")


def clean_text(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Lower-case, split on white space, drop stop words, rejoin with single
    spaces. Keeps order, repeats and punctuation; null stays null and a text
    made only of stop words becomes ''.

    ``stop_words`` must already be normalised (see
    ``tessera.plans.reviews.normalised_stopwords``); it is embedded in the
    expression, so callers bound its size.
    """
    words = sorted(set(stop_words))
    pieces = split_whitespace(lower_text(c))
    if words:
        pieces = F.filter(pieces, lambda w: ~w.isin(words))  # looked up in a hashed set
    return F.array_join(pieces, " ")


def split_tags(c: Column | str, sep_regex: str = r"\|") -> Column:
    """Split a delimited tag list, strip each tag, drop empty tags and repeats
    (first appearance kept, case-sensitive). Null gives an empty list."""
    tags = F.transform(F.split(_col(c), sep_regex), lambda t: strip_whitespace(t))
    tags = F.array_distinct(F.filter(tags, lambda t: t != ""))
    return F.coalesce(tags, F.array().cast("array<string>"))


def format_bag(pairs: Column | str, first: str, second: str) -> Column:
    """Render an array of structs as ``{(a,1),(b,2)}``, the nested-bag text
    form of tab-separated reports."""
    items = F.transform(_col(pairs), lambda p: F.concat(
        F.lit("("), p[first].cast("string"), F.lit(","), p[second].cast("string"), F.lit(")")))
    return F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))


def format_row(template: str, *cols: Column | str) -> Column:
    """printf-style formatting on executors; widths pad but never truncate."""
    return F.format_string(template, *[_col(c) for c in cols])


def split_field(c: Column | str, sep_regex: str, index: int, limit: int = -1) -> Column:
    """Field ``index`` (0-based) of text split on ``sep_regex``; null when the
    line has fewer fields."""
    return F.get(F.split(_col(c), sep_regex, limit), index)
