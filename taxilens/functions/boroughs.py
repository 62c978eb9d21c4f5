"""Borough name to code mapping used by scores, reports and ride ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Borough names and their codes, matched exactly and case-sensitively.
BOROUGH_CODES = {"Manhattan": 1, "Brooklyn": 2, "Queens": 3, "Staten Island": 4, "Bronx": 5}
#: Code for any other name, and for points in no zone.
UNKNOWN_BOROUGH = 6
#: Codes of the five known boroughs.
KNOWN_BOROUGHS = (1, 2, 3, 4, 5)


def _literal_map(mapping: dict) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def borough_code(name: Column, codes: dict | None = None, other: int = UNKNOWN_BOROUGH) -> Column:
    """Code of a borough name; unknown or null names give ``other``."""
    return F.coalesce(F.try_element_at(_literal_map(codes or BOROUGH_CODES), name), F.lit(other))


def borough_name(code: Column, codes: dict | None = None) -> Column:
    """Name of a borough code; codes outside the map give null."""
    inverse = {v: k for k, v in (codes or BOROUGH_CODES).items()}
    return F.try_element_at(_literal_map(inverse), code)
