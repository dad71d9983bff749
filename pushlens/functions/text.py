"""Text normalisation: ASCII-only forms, emoji flags and the two match keys.

All of these are built-in JVM expressions (``regexp_replace``, ``rlike``,
``lower``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character above U+007F: emoji, curly quotes, accents, CJK.
NON_ASCII = r"[^\x00-\x7F]"
# White space at either end of a text: space, tab, line feed, carriage return,
# form feed and vertical tab.  ``\z`` anchors at the very end, so a final line
# feed is part of the match rather than a place where ``$`` may stop.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z"
# Everything that is not an ASCII letter.
NON_LETTER = r"[^A-Za-z]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and line feeds."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def ascii_text(c: Column | str) -> Column:
    """Delete every non-ASCII character, then trim white space; NULL stays NULL."""
    return strip_edge_space(F.regexp_replace(_col(c), NON_ASCII, ""))


def has_non_ascii(c: Column | str) -> Column:
    """True when the text holds a character above U+007F; false for NULL."""
    return F.coalesce(_col(c).rlike(NON_ASCII), F.lit(False))


def ascii_key(c: Column | str) -> Column:
    """Strict match key: the ASCII-only text, lower-cased."""
    return F.lower(ascii_text(c))


def letters_key(c: Column | str) -> Column:
    """Loose match key: ASCII letters only, lower-cased; may be ''; NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(c), NON_LETTER, ""))


def _accented_letters() -> tuple[str, str]:
    """Every character whose canonical decomposition holds an ASCII letter, and those letters."""
    bases = {c: b for c in map(chr, range(0x80, sys.maxunicode + 1))
             if (b := unicodedata.normalize("NFD", c)[0]) < "\x80" and b.isalpha()}
    return "".join(bases), "".join(bases.values())


ACCENTED, UNACCENTED = _accented_letters()
# A line feed that the app or the vendor wrote out as a backslash and the letter n.
WRITTEN_LINE_FEED = r"\\[nN]"


def repaired_key(c: Column | str) -> Column:
    """The letters key of a text without written-out line feeds and with accented letters as plain ones."""
    return letters_key(F.translate(F.regexp_replace(_col(c), WRITTEN_LINE_FEED, ""), ACCENTED, UNACCENTED))


def utf8_hex(c: Column | str) -> Column:
    """The UTF-8 bytes of a text as lower-case hexadecimal, two digits per byte."""
    return F.lower(F.hex(F.encode(_col(c), "UTF-8")))


def contains_ignore_case(c: Column | str, word: str) -> Column:
    """Case-insensitive substring test on the lower-cased text."""
    return F.lower(_col(c)).contains(word.lower())


def ordered_terms_pattern(terms: list[str]) -> str:
    """A regular expression that finds ``terms`` in order, each after the previous one ends."""
    import re

    return "".join(".*?" + re.escape(t) if i else re.escape(t) for i, t in enumerate(terms))


def contains_in_order(c: Column | str, terms: list[str], ignore_case: bool) -> Column:
    """True when every term occurs, in the given order, without overlapping.

    A LIKE pattern such as ``%a%b%`` states exactly this; ``(?s)`` lets the
    gaps span line feeds, as ``%`` does.
    """
    col = _col(c)
    if ignore_case:
        col = F.lower(col)
        terms = [t.lower() for t in terms]
    return col.rlike("(?s)" + ordered_terms_pattern(terms))
