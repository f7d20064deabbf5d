import tempfile

import pytest

from curbside.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "curbside-tests",
        master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="curbside-case-")
