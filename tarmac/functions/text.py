"""Line splitting and tokenizing as built-in Spark expressions.

Three tokenizing modes are supported, all on exact text (no case folding or
normalisation):

``words``
    Maximal runs of characters other than space, tab, LF, CR and FF; never an
    empty token.
``regex``
    A line split on runs of ASCII whitespace (space, tab, LF, VT, FF, CR).  A
    leading run yields one empty first token, trailing empty tokens are
    dropped, an empty line yields one empty token and a non-empty line of
    only whitespace yields none.
``space``
    A line split at every single space.  Inner empty tokens are kept,
    trailing ones dropped; an empty line yields one empty token and a line of
    only spaces none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("words", "regex", "space")

WORD_CHARS = r"[^ \t\n\r\f]+"
NON_ASCII_SPACE = r"[^ \t\n\x0B\f\r]+"
ASCII_SPACE_START = r"^[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text) -> Column:
    """Lines of a text: split at every LF, one final empty piece after a
    trailing LF dropped; an empty text is one empty line."""
    pieces = F.split(_col(text), "\n", -1)
    n = F.size(pieces)
    return F.when(
        (n > 1) & (F.element_at(pieces, -1) == ""), F.slice(pieces, 1, n - 1)
    ).otherwise(pieces)


def tokens(line, mode: str) -> Column:
    """Array of the tokens of a line (or text) in one of :data:`MODES`."""
    line = _col(line)
    empty_token = F.array(F.lit(""))
    if mode == "words":
        return F.regexp_extract_all(line, F.lit(WORD_CHARS), 0)
    if mode == "regex":
        runs = F.regexp_extract_all(line, F.lit(NON_ASCII_SPACE), 0)
        lead = line.rlike(ASCII_SPACE_START) & (F.size(runs) > 0)
        return (
            F.when(line == "", empty_token)
            .when(lead, F.concat(empty_token, runs))
            .otherwise(runs)
        )
    if mode == "space":
        trimmed = F.regexp_replace(line, r" +\z", "")
        return (
            F.when(line == "", empty_token)
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1))
        )
    raise ValueError(f"unknown tokenizing mode {mode!r}; expected one of {MODES}")


def initial_class(word) -> Column:
    """``'lower'`` for an ASCII a-z initial, ``'upper'`` for A-Z, else
    ``'other'`` (including the empty token)."""
    word = _col(word)
    return (
        F.when(word.rlike("^[a-z]"), F.lit("lower"))
        .when(word.rlike("^[A-Z]"), F.lit("upper"))
        .otherwise(F.lit("other"))
    )


def initial(word) -> Column:
    """First character of a word; NULL for the empty token."""
    word = _col(word)
    return F.when(F.length(word) > 0, F.substring(word, 1, 1))
