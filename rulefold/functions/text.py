"""Column functions for splitting text: lines, word tokens, delimited fields and integers.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are ASCII letters, digits and underscore (Java's default \w), so an
# accented letter ends a word.
# The lookbehind and the possessive run keep the search linear: each run is tried once.
TRAILING_NON_WORD = r"(?<!\W)\W++\z"
NON_WORD = r"\W"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: Column | str) -> Column:
    """Split text at line feeds, keeping empty lines (also a last empty line after a final feed)."""
    return F.split(_col(text), "\n", -1)


def line_tokens(line: Column | str) -> Column:
    """Tokens of one line, as Java's ``String.split("[^\\w]")`` yields them.

    The trailing run of non-word characters is removed first, then the line is split
    at every single non-word character. Inner and leading empty tokens are kept; an
    empty line gives one empty token; a non-empty line made only of non-word
    characters gives none.
    """
    line = _col(line)
    stripped = F.regexp_replace(line, TRAILING_NON_WORD, "")
    return F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, NON_WORD, -1)
    )


def text_tokens(text: Column | str) -> Column:
    """All tokens of a multi-line text: the text is split into lines first."""
    return F.flatten(F.transform(split_lines(text), line_tokens))


# Characters with a meaning in Java regular expressions. A single separator character is
# passed as itself, or escaped with one backslash when it is one of these, because Java
# splits at such patterns without compiling a regular expression for every row.
REGEX_META = ".$|()[{^?*+\\"


def _quoted(sep: Column | str) -> Column:
    """A regular expression matching ``sep`` literally."""
    if isinstance(sep, str):
        if len(sep) == 1:
            return F.lit("\\" + sep if sep in REGEX_META else sep)
        return F.lit(r"\Q" + sep + r"\E")
    single = F.length(sep) == 1
    return (
        F.when(single & sep.isin(*REGEX_META), F.concat(F.lit("\\"), sep))
        .when(single, sep)
        .otherwise(F.concat(F.lit(r"\Q"), sep, F.lit(r"\E")))
    )


def split_fields(line: Column | str, sep: Column | str) -> Column:
    """Split at a literal separator the way Java's ``String.split`` does.

    Inner empty fields stay ``''``, trailing empty fields are dropped, an empty line is
    one empty field, and a line of separators only has no fields. ``sep`` may be a
    string or a per-row column (one separator per file).
    """
    line = _col(line)
    q = _quoted(sep)
    stripped = F.regexp_replace(line, F.concat(F.lit("(?<!"), q, F.lit(")(?:"), q, F.lit(r")++\z")), F.lit(""))
    return F.when(line == F.lit(""), F.array(F.lit(""))).when(
        stripped == F.lit(""), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, q, -1))


def split_all_fields(line: Column | str, sep: Column | str) -> Column:
    """Split at a literal separator keeping every field, trailing empty ones included."""
    return F.split(_col(line), _quoted(sep), -1)


def pad_fields(fields: Column, width: Column | int) -> Column:
    """Exactly ``width`` fields: missing ones are NULL, extra ones are ignored."""
    width = F.lit(width) if isinstance(width, int) else width
    padded = F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))), lambda i: F.get(fields, i - 1))
    return F.when(width > 0, padded).otherwise(F.array().cast("array<string>"))


def strict_int(s: Column | str) -> Column:
    """An optionally signed base-10 integer in 32-bit range, else NULL.

    Unlike a cast, this refuses decimals such as ``12.7``, padding, and words.
    """
    s = _col(s)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


def slice_fixed(line: Column | str, start: int, width: int) -> Column:
    """Characters ``start`` to ``start + width - 1`` (1-based), trimmed of spaces.

    A slice that starts beyond the end of the line is NULL; a blank slice is ``''``.
    """
    line = _col(line)
    return F.when(F.length(line) >= start, F.trim(F.substring(line, start, width)))
