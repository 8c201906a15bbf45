"""Text normalisation: edge trimming and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every text value: Unicode white space
# plus the information separators U+001C-U+001F. Written as one regex class that
# both Java regexes and RE2 accept.
EDGE_SPACE_CLASS = (
    r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
EDGE_SPACE = rf"^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$"

# The same characters as a plain string, for trimming without a regex.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Split point before every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space; a blank value becomes ''."""
    return F.btrim(c, F.lit(EDGE_SPACE_CHARS))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    ``o'NEIL`` gives ``O'Neil`` and ``mary-jane`` gives ``Mary-Jane``, unlike
    ``initcap``, which only starts words after spaces.
    """
    pieces = F.split(c, _WORD_START)
    return F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")
