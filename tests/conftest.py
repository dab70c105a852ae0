import math
import os
import tempfile
import datetime as dt
from decimal import Decimal

import pytest

from storelens.session import get_session


@pytest.fixture(scope="session")
def spark():
    # Catalog databases made by tests go to a fresh folder, not the working directory.
    catalog_dir = tempfile.mkdtemp(prefix="storelens-catalog-")
    session = get_session("local[4]", shuffle_partitions=4, **{"spark.sql.warehouse.dir": catalog_dir})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def norm(value):
    """Comparable form of a result value: decimals and floats to 6 places, NaN as NULL."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))
