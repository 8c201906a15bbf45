"""Mixed-format date parsing, day-first, to timestamps without a zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts tried in order; the first that parses wins. Day-first comes before
# month-first, so 03/04/2024 is 3 April while 04/13/2024 still reads as 13 April.
# yy is the years 2000-2099. Each layout may carry a ' H:mm' or ' H:mm:ss' time.
DATE_FORMATS = [
    "d/M/yyyy",
    "M/d/yyyy",
    "d-M-yyyy",
    "M-d-yyyy",
    "d.M.yyyy",
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyyMMdd",
    "d MMM yyyy",
    "d MMMM yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d/M/yy",
]
TIME_SUFFIX = "[ H:mm[:ss]]"
# Tried last: ISO date and time joined by 'T'.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


_TOKENS = [
    ("MMMM", "[A-Za-z]+"),
    ("MMM", "[A-Za-z]+"),
    ("yyyy", "[0-9]{4}"),
    ("MM", "[0-9]{2}"),
    ("dd", "[0-9]{2}"),
    ("yy", "[0-9]{2}"),
    ("HH", "[0-9]{2}"),
    ("mm", "[0-9]{2}"),
    ("ss", "[0-9]{2}"),
    ("M", "[0-9]{1,2}"),
    ("d", "[0-9]{1,2}"),
    ("H", "[0-9]{1,2}"),
]


def layout_shape(fmt: str) -> str:
    """An anchored regex every text that a layout accepts must match.

    Optional sections become optional groups and quoted text is literal. A value
    is parsed only with layouts whose shape it has, so hopeless parses are skipped
    without changing which layout wins; the shape also holds yyyy to four digits.
    """
    out, i = [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "[":
            out.append("(?:")
            i += 1
        elif ch == "]":
            out.append(")?")
            i += 1
        elif ch == "'":
            end = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1 : end]))
            i = end + 1
        else:
            for token, pattern in _TOKENS:
                if fmt.startswith(token, i):
                    out.append(pattern)
                    i += len(token)
                    break
            else:
                out.append(re.escape(ch))
                i += 1
    return "^" + "".join(out) + "$"


def _parse_with(c: Column, fmt: str) -> Column:
    # try_to_timestamp tells whether the text fits; to_timestamp_ntz then reads
    # the wall-clock value without passing through the session time zone.
    return F.when(
        c.rlike(layout_shape(fmt)) & F.try_to_timestamp(c, F.lit(fmt)).isNotNull(),
        F.to_timestamp_ntz(c, F.lit(fmt)),
    )


def parse_mixed_date(c: Column, formats: list[str] | None = None) -> Column:
    """Parse text in any of ``formats`` (default :data:`DATE_FORMATS`); null when none fits."""
    layouts = [f + TIME_SUFFIX for f in (formats or DATE_FORMATS)] + [ISO_FORMAT]
    return F.coalesce(*[_parse_with(c, f) for f in layouts])
