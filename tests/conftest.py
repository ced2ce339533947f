import math
import os
import tempfile
import time

import duckdb
import pytest

from nacelle.session import build_session, checkpoint_root

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["turbine_readings", "fleet", "signal_feed", "sink_messages", "maintenance_orders"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


# The small scales and the copy with nulls, repeats and repeated keys.
SMALL_DIRS = [d for d in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="nacelle-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if checkpoint_root(session) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nacelle-tests-"))
    yield session


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


class Close(float):
    """A float that equals another within a relative 1e-12 (unrounded averages)."""

    def __eq__(self, other):
        if isinstance(other, float):
            return math.isclose(self, other, rel_tol=1e-12, abs_tol=1e-9)
        return NotImplemented

    __hash__ = float.__hash__


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else Close(v + 0.0)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=_key)


def sql_rows(folder: str, sql: str, drop_idx=()):
    out = duck(folder).execute(sql).fetchall()
    return sorted((tuple(_norm(x) for i, x in enumerate(r) if i not in drop_idx) for r in out), key=_key)
