"""Bucket labels of the tracking exports and the numbers they are recoded to.

Each bucket label is replaced by a representative number (mostly the middle
of its range), kept as the text of that number.  Replacement is exact: case
and spaces count, and labels outside a map (and nulls) pass through unchanged.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closest defender distance label -> recoded value.
CLOSE_DEF_DIST = {
    "0-2 Feet - Very Tight": "1",
    "2-4 Feet - Tight": "3",
    "4-6 Feet - Open": "5",
    "6+ Feet - Wide Open": "7",
}

# Shot clock remaining label -> recoded value.
SHOT_CLOCK = {
    "4-0 Very Late": "2",
    "7-4 Late": "5.5",
    "15-7 Average": "11",
    "18-15 Early": "16.5",
    "22-18 Very Early": "20",
    "24-22": "23",
}

# Touch time label -> recoded value (the shortest bucket maps to 2, not a midpoint).
TOUCH_TIME = {
    "Touch < 2 Seconds": "2",
    "Touch 2-6 Seconds": "4",
    "Touch 6+ Seconds": "6",
}

# Dribble count label -> recoded value.
DRIBBLE_RANGE = {
    "0 Dribbles": "0",
    "1 Dribble": "1",
    "2 Dribbles": "2",
    "3-6 Dribbles": "4.5",
    "7+ Dribbles": "7",
}

# Shot type name -> recoded value.
ATTEMPT_TYPE = {
    "Under 10 ft 2 Pt": "1",
    "Over 10 ft 2 Pt": "2",
    "3 Pt": "3",
}

# Bucket column of the export -> its recode map.
BUCKET_MAPS = {
    "close_def_dist": CLOSE_DEF_DIST,
    "shot_clock": SHOT_CLOCK,
    "touch_time": TOUCH_TIME,
    "dribble_range": DRIBBLE_RANGE,
}

BUCKET_COLUMNS = list(BUCKET_MAPS)

# The three shot types of an export line: (name, makes column, attempts column).
SHOT_TYPES = [
    ("Under 10 ft 2 Pt", "u10_ft_fg2m", "u10_ft_fg2a"),
    ("Over 10 ft 2 Pt", "o10_ft_fg2m", "o10_ft_fg2a"),
    ("3 Pt", "fg3m", "fg3a"),
]

COUNT_COLUMNS = [c for _, m, a in SHOT_TYPES for c in (m, a)]


def map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def recode(column: str | Column, mapping: dict[str, str]) -> Column:
    """Exact-match replacement; unmapped values and nulls pass through."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.try_element_at(map_literal(mapping), c), c)


def recode_number(column: str | Column, mapping: dict[str, str]) -> Column:
    """The recoded value as a double; null for anything outside the map."""
    c = F.col(column) if isinstance(column, str) else column
    return F.try_element_at(map_literal(mapping), c).cast("double")


def is_known_label(column: str | Column, mapping: dict[str, str]) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.isin(list(mapping)), F.lit(False))
