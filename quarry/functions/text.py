"""Text clean-up expressions.

Java's ``\\s`` only knows ASCII white space; the extracts also carry tabs,
no-break spaces and other Unicode spaces, so every pattern here runs with the
``(?U)`` flag, which makes ``\\s`` the Unicode White_Space class.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded UTF-8 as it appears after a cp1252 round trip: an en dash shows up
# as these three characters; any other U+00E2 U+0080 x triple is a broken quote
# or similar punctuation and carries no text.
MISDECODED_DASH = "â\u0080\u0093"
EN_DASH = "–"
MISDECODED_TRIPLE = "(?s)â\u0080."

# Station-name suffixes removed by canonical_station, longest first within a start.
STATION_SUFFIX = r"(?U)(?s)\s+(?:STATION|BD STATION|YUS STATION|TO .*)$"


def snake_case(name: str) -> str:
    """Trimmed, lower-case name with spaces and hyphens turned into '_'."""
    return re.sub(r"[\s\-]+", "_", name.strip()).lower()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (Unicode aware) at both ends; null stays null."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def remove_ws(c: str | Column) -> Column:
    """Remove every white-space character (Unicode aware)."""
    return F.regexp_replace(_col(c), r"(?U)\s+", "")


def normalize_code(c: str | Column) -> Column:
    """Code key: all white space removed, upper case."""
    return F.upper(remove_ws(c))


def repair_text(c: str | Column) -> Column:
    """Undo mis-decoded dashes, drop other mis-decoded triples, keep real accents, strip."""
    x = _col(c)
    x = F.replace(x, F.lit(MISDECODED_DASH), F.lit("-"))
    x = F.replace(x, F.lit(EN_DASH), F.lit("-"))
    x = F.regexp_replace(x, MISDECODED_TRIPLE, "")
    return strip_ws(x)


def canonical_station(c: str | Column) -> Column:
    """Upper-cased station with one trailing STATION / BD STATION / YUS STATION / TO ... span removed.

    The earliest-starting span that reaches the end of the text wins, so
    ``UNION STATION TO KING`` gives ``UNION STATION``; a trailing space keeps
    ``STATION`` from matching.
    """
    return strip_ws(F.regexp_replace(F.upper(_col(c)), STATION_SUFFIX, ""))
