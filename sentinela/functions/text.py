"""Text keys: the compact city key and the normalized geocoder match key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.split() sees it, in Java regex syntax.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def city_key(name: Column) -> Column:
    """Split on runs of white space, capitalize each word, join without spaces.

    Accents and hyphens stay: '  rio   VERDE ' -> 'RioVerde',
    'são joão del-rei' -> 'SãoJoãoDel-rei', '' -> ''.
    """
    words = F.filter(F.split(name, WHITESPACE_CLASS + "+"), lambda w: w != F.lit(""))
    capped = F.transform(
        words,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.array_join(capped, "")


def match_key(text: Column) -> Column:
    """Geocoder match key: trimmed, lower-cased, each white-space run made one space."""
    collapsed = F.regexp_replace(text, WHITESPACE_CLASS + "+", " ")
    return F.lower(F.trim(collapsed))
