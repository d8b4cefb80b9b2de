import datetime as dt
import math
import os

import pytest

from keyfall.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(master="local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": folder})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def normalize_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    if hasattr(v, "item"):
        return normalize_value(v.item())
    return v


def normalize_rows(rows):
    """Rows as sortable tuples with floats rounded and timestamps in naive UTC."""
    out = [tuple(normalize_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
