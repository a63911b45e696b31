"""Season year and season type parsed from an export file name.

Export files are named ``<yyyy-yy>_<reg|po>_<name>.csv``.  The year is the last
``-`` piece of the text before the first ``_``, prefixed with ``20`` (so the
century is fixed: ``1998-99`` reads as 2099, the exports' own convention).
The season type is found by a case-sensitive substring test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REG_SEASON = "Reg Season"
PLAYOFFS = "Playoffs"
UNKNOWN = "Unknown"

# File-name markers of the season type, tested in this order.
REG_MARKER = "_reg_"
PO_MARKER = "_po_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_year(file_name: str | Column, century: str = "20") -> Column:
    """``'2023-24_reg_x.csv'`` -> 2024; null when the piece is not an integer."""
    head = F.substring_index(_col(file_name), "_", 1)
    last_piece = F.substring_index(head, "-", -1)
    return F.concat(F.lit(century), last_piece).try_cast("bigint")


def season_type(file_name: str | Column) -> Column:
    """``'Reg Season'``, ``'Playoffs'`` or ``'Unknown'`` (case-sensitive markers).

    ``contains`` is a plain substring test; ``LIKE`` would treat ``_`` as a
    wildcard.
    """
    name = _col(file_name)
    return (F.when(name.contains(REG_MARKER), F.lit(REG_SEASON))
             .when(name.contains(PO_MARKER), F.lit(PLAYOFFS))
             .otherwise(F.lit(UNKNOWN)))


def is_known_season_type(file_name: str | Column) -> Column:
    name = _col(file_name)
    return name.contains(REG_MARKER) | name.contains(PO_MARKER)
