"""Text matching rules for free-form, padded, mixed-case values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space (tabs and newlines too, not only spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def norm_key(col: Column | str) -> Column:
    """Trimmed, upper-cased text: the grouping key for case and padding variants."""
    return F.upper(strip_ws(col))


def equals_ignore_case(col: Column | str, value: str) -> Column:
    """Trimmed value equals ``value`` ignoring case; NULL never matches."""
    return F.coalesce(F.lower(strip_ws(col)) == F.lit(value.strip().lower()), F.lit(False))


def in_ignore_case(col: Column | str, values: Iterable[str]) -> Column:
    """Trimmed value equals any of ``values`` ignoring case; NULL never matches."""
    wanted = sorted({v.strip().lower() for v in values})
    return F.coalesce(F.lower(strip_ws(col)).isin(wanted), F.lit(False))


def starts_with_letter(col: Column | str, letter: str) -> Column:
    """Value, without leading white space, starts with ``letter`` in either case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.regexp_replace(c, r"^\s+", "")).startswith(letter.lower()),
                      F.lit(False))


def ends_with_letter(col: Column | str, letter: str) -> Column:
    """Value, without trailing white space, ends with ``letter`` in either case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.regexp_replace(c, r"\s+$", "")).endswith(letter.lower()),
                      F.lit(False))


def contains_letter(col: Column | str, letter: str) -> Column:
    """Value contains ``letter`` in either case; accented forms are other letters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.contains(letter.lower()) | c.contains(letter.upper()), F.lit(False))
