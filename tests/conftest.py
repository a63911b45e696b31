import os
import tempfile

import duckdb
import pytest

from courtside.session import get_session

TABLES = ["shot_buckets", "teams", "players", "player_pages", "player_seasons", "season_averages"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets (no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = get_session(app_name="courtside-tests", master="local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()
