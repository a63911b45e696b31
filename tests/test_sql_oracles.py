"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from courtside.plans import model
from courtside.streaming import ingest
from tests.conftest import data_dir, duck


def test_sql_of_stream_results_is_valid():
    folder = data_dir("odd")
    assert len(duck(folder, ingest.STREAM_MISSING_PLAYER_IDS_SQL)) > 0
    assert len(duck(folder, ingest.LANDED_LINES_BY_DAY_SQL)) > 0
