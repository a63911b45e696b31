"""Small column expressions used by the modelling and name-recovery jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAKE = "Make"
MISS = "Miss"

# Profile page address of a player: this prefix, then the id in decimal.
PLAYER_PAGE_PREFIX = "https://stats.example.org/player/"


def encode_label(column: str | Column, true_value: str = MAKE) -> Column:
    """Outcome text to boolean: true exactly for ``true_value``; null stays null."""
    c = F.col(column) if isinstance(column, str) else column
    return c == F.lit(true_value)


def none_of(*indicators: Column) -> Column:
    """True when no indicator is set; a null indicator counts as not set."""
    any_set = F.lit(False)
    for ind in indicators:
        any_set = any_set | F.coalesce(ind, F.lit(False))
    return ~any_set


def format_key(template: str, *columns: str | Column) -> Column:
    """``format_string`` over columns, for dataset names and page addresses."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in columns])


def player_page_url(player_id: str | Column, prefix: str = PLAYER_PAGE_PREFIX) -> Column:
    c = F.col(player_id) if isinstance(player_id, str) else player_id
    return F.concat(F.lit(prefix), c.cast("string"))
